"""A Merkle manifest of a table: one root digest, and for every row the proof that it belongs.

Every row is a leaf.  The leaves of one group (a source, say) are ordered by id and
combined, three consecutive nodes at a time, to the group's subroot; the subroots,
ordered by group, are combined likewise to the root.

A leaf's place comes from rank queries instead of a sort.  The ids of a group form a
bitmap of 64-bit words, of which only those with a bit set exist, and a directory
holds the number of leaves before each word; the bits below an id give the rest.
Nodes then lie in slots of blocks of 3**7, which tasks reduce seven levels at a
time (``block_levels``), so neither a large group nor very many small ones gather in a task.

Odd rows: leaves without a group form the first group, and leaves without an id come
first in theirs.  Leaves that share group and id follow each other by digest, and
equal rows have a slot each.  An empty table gives an empty result.  Other columns
are carried along.
"""

from __future__ import annotations

import math
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vectorwatch.llm.storage import cut_lineage
from vectorwatch.session import ship_package

ARITY = 3
TASK_NODES = 50_000
# Ids have words from -2**57 on; this one lies before them.
NO_ID_WORD = -2 ** 57 - 1
PATH = "array<struct<before:string,after:string>>"


def row_digest(*values: str | Column) -> Column:
    """SHA-256 (hex) of a row's values, each with its length so that none runs into the next."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along its path of siblings."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


# ------------------------------------------------------------------ places of the leaves


def _counted_before(counts: DataFrame) -> DataFrame:
    """``counts`` (``tree``, ``at``, ``n``) with ``before``, the sum of ``n`` over smaller ``at`` of the tree.

    A directory of levels: each window holds at most 4,096 rows, however the places are spread.
    """
    low, high = counts.agg(F.min("at"), F.max("at")).first()
    counts = counts.withColumn("parent", F.shiftright(F.col("at") - F.lit(low or 0), 12))
    earlier = Window.partitionBy("tree", "parent").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    inside = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    if low is None or high - low < 4096:
        return inside.drop("parent")
    above = _counted_before(cut_lineage(counts.groupBy("tree", F.col("parent").alias("at")).agg(F.sum("n").alias("n"))))
    above = above.select("tree", F.col("at").alias("parent"), F.col("before").alias("before_parent"))
    return (inside.join(above, ["tree", "parent"]).withColumn("before", F.col("before") + F.col("before_parent"))
            .drop("parent", "before_parent"))


def _placed(rows: DataFrame) -> DataFrame:
    """``rows`` (``tree``, ``id``, ``digest``, ``row``, ``copies``) with the ``slot`` of their first copy."""
    rows = rows.withColumns({"word": F.coalesce(F.shiftright("id", 6), F.lit(NO_ID_WORD)),
                             "bit": F.coalesce(F.col("id").bitwiseAND(F.lit(63)), F.lit(0)).cast("int")})
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))
    bitmaps = cut_lineage(rows.groupBy("tree", F.col("word").alias("at"))
                          .agg(F.bit_or(mask).alias("bits"), F.sum("copies").alias("n")))
    directory = _counted_before(bitmaps).withColumnRenamed("at", "word")
    found = rows.join(directory, ["tree", "word"])
    below = F.bit_count(F.col("bits").bitwiseAND(F.call_function("shiftleft", F.lit(-1).cast("long"), F.col("bit"))
                                                 .bitwiseXOR(F.lit(-1).cast("long"))))
    single = F.col("n") == F.bit_count("bits")
    # Only where an id has several rows does the order within the word need their digests.
    order = Window.partitionBy("tree", "word").orderBy("bit", "digest", "row").rowsBetween(Window.unboundedPreceding, -1)
    ranked = found.filter(single).withColumn("within", below.cast("long"))
    repeated = found.filter(~single).withColumn("within", F.coalesce(F.sum("copies").over(order), F.lit(0)))
    return (ranked.unionByName(repeated)
            .select("tree", "digest", "row", "copies", (F.col("before") + F.col("within")).alias("slot")))


# ------------------------------------------------------------------ the tree


def _reduced(digests: list[str]) -> list[str]:
    return [sha256("".join(digests[i:i + ARITY]).encode()).hexdigest() for i in range(0, len(digests), ARITY)]


def _blocks(nodes: pa.Table, block_levels: int):
    """The tree, number, tree's number of blocks, node digests and levels of each block in a sorted table."""
    most = ARITY ** block_levels
    trees, slots, sizes = (nodes[c].to_pylist() for c in ("tree", "slot", "size"))
    digests = nodes["digest"].to_pylist()
    start = 0
    while start < len(slots):
        end = start + min(most, sizes[start] - slots[start])
        levels = next(n for n in range(block_levels + 1) if n == block_levels or ARITY ** n >= sizes[start])
        yield trees[start], slots[start] // most, -(-sizes[start] // most), digests[start:end], levels
        start = end


def _in_order(nodes: pa.Table) -> pa.Table:
    return nodes.sort_by([("tree", "ascending"), ("slot", "ascending")])


def _block_roots(nodes: pa.Table, block_levels: int) -> pa.Table:
    found = []
    for tree, block, blocks, digests, levels in _blocks(_in_order(nodes), block_levels):
        for _ in range(levels):
            digests = _reduced(digests)
        found.append((tree, block, blocks, digests[0]))
    columns = list(zip(*found)) or [()] * 4
    return pa.table({name: pa.array(column, kind) for name, column, kind in zip(
        ("tree", "slot", "size", "digest"), columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))})


def _block_paths(nodes: pa.Table, above: pa.Table, block_levels: int) -> pa.Table:
    """The nodes with their ``path`` to the root: the block's levels, then the path of the block's own root."""
    nodes = _in_order(nodes)
    onwards = {(r["tree"], r["slot"]): r for r in above.to_pylist()}
    before, after, subroots, places, lengths = [], [], [], [], []
    for tree, block, _, digests, levels in _blocks(nodes, block_levels):
        count, columns = len(digests), []
        leaves = np.arange(count)
        for level in range(levels):
            columns.append(len(before) + leaves // ARITY ** level)
            for i in range(len(digests)):
                first = i - i % ARITY
                before.append("".join(digests[first:i]))
                after.append("".join(digests[i + 1:first + ARITY]))
            digests = _reduced(digests)
        upper = onwards[tree, block]
        for step in upper["path"]:
            columns.append(np.full(count, len(before)))
            before.append(step["before"])
            after.append(step["after"])
        places.append(np.column_stack(columns).ravel() if columns else np.zeros(0, int))
        lengths += [len(columns)] * count
        subroots += [upper["subroot"]] * count
    at = pa.array(np.concatenate([np.zeros(0, int), *places]))
    steps = pa.StructArray.from_arrays([pa.array(before, pa.string()).take(at), pa.array(after, pa.string()).take(at)],
                                       names=["before", "after"])
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return (nodes.drop_columns(["part", "size"]).append_column("subroot", pa.array(subroots, pa.string()))
            .append_column("path", pa.ListArray.from_arrays(ends, steps)))


def _part(block: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64("tree", block.cast("long")), F.lit(parts)).alias("part")


def _climbed(nodes: DataFrame, block_levels: int) -> list[DataFrame]:
    """Nodes (``tree``, ``slot``, ``size``, ``digest``), then the roots of their blocks, and so on up to one per tree."""
    block = ARITY ** block_levels
    levels = [nodes]
    count, size = nodes.agg(F.count(F.lit(1)), F.max("size")).first()
    while (size or 0) > 1:
        parts = math.ceil(count / TASK_NODES)
        below = levels[-1].select("tree", "slot", "size", "digest", _part(F.floor(F.col("slot") / block), parts))
        levels.append(cut_lineage(below.groupBy("part").applyInArrow(
            lambda part: _block_roots(part, block_levels), "tree string, slot long, size long, digest string")))
        size = math.ceil(size / block)
    return levels


def _descended(levels: list[DataFrame], above: DataFrame, block_levels: int) -> DataFrame:
    """The lowest level's nodes with ``subroot`` and ``path``, given those of the trees' roots."""
    for number, nodes in reversed(list(enumerate(levels[:-1]))):
        parts = math.ceil(nodes.count() / TASK_NODES)
        kept = [f for f in nodes.schema.fields if f.name != "size"]
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept) + f", subroot string, path {PATH}"
        left = nodes.select("*", _part(F.floor(F.col("slot") / ARITY ** block_levels), parts)).groupBy("part")
        right = above.select("tree", "slot", "subroot", "path", _part(F.col("slot"), parts)).groupBy("part")
        above = left.cogroup(right).applyInArrow(lambda part, upper: _block_paths(part, upper, block_levels), schema)
        if number:
            above = cut_lineage(above)
    return above


def merkle_manifest(leaves: DataFrame, id_col: str = "doc_id", group_col: str = "source",
                    leaf_col: str = "leaf", block_levels: int = 7) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``path``.

    The path has a step per level, from the leaf to the root: the digests of the
    siblings ``before`` and ``after`` the node, joined.  ``leaf_col`` has hex digests.
    """
    ship_package(leaves.sparkSession)
    group = F.coalesce(F.concat(F.lit("="), F.col(f"row.`{group_col}`").cast("string")), F.lit(""))
    rows = cut_lineage(leaves.groupBy(F.struct(*[F.col(f"`{c}`") for c in leaves.columns]).alias("row"))
                       .agg(F.count(F.lit(1)).alias("copies"))
                       .select(group.alias("tree"), F.col(f"row.`{id_col}`").cast("long").alias("id"),
                               F.col(f"row.`{leaf_col}`").alias("digest"), "row", "copies"))
    sizes = rows.groupBy("tree").agg(F.sum("copies").alias("size"))
    nodes = cut_lineage(
        _placed(rows).withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
        .withColumn("slot", F.col("slot") + F.col("copy")).join(sizes.repartition(F.xxhash64("tree")), "tree")
        .select("tree", "slot", "size", "digest", "row"))
    levels = _climbed(nodes, block_levels)

    # Sorted once, the subroots are numbered by their partition's first place and their own place in it.
    placed = F.monotonically_increasing_id()
    in_order = (cut_lineage(levels[-1].select(F.col("tree").alias("name"), "digest").orderBy("name"))
                .withColumn("at", placed).withColumn("partition", F.shiftright("at", 33)))
    earlier = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    partitions = (in_order.groupBy("partition").agg(F.count(F.lit(1)).alias("n"))
                  .select("partition", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    trees = in_order.count()
    subroots = cut_lineage(in_order.join(partitions, "partition").select(
        F.lit("").alias("tree"), (F.col("before") + F.col("at").bitwiseAND(F.lit(2 ** 33 - 1))).alias("slot"),
        F.lit(trees).cast("long").alias("size"), "digest", "name"))
    top = _climbed(subroots, block_levels)
    root = top[-1].first()
    end = top[-1].select("tree", "slot", F.lit(None).cast("string").alias("subroot"), F.array().cast(PATH).alias("path"))
    joined = _descended(top, end, block_levels)
    if len(top) == 1:
        joined = end.join(subroots.drop("size"), ["tree", "slot"])
    above = cut_lineage(joined.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("slot"),
                                      F.col("digest").alias("subroot"), "path"))
    if len(levels) == 1:
        found = nodes.join(above, ["tree", "slot"])
    else:
        found = _descended(levels, above, block_levels)
    return found.select("row.*", "subroot", F.lit(root["digest"] if root else None).cast("string").alias("root"), "path")

"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

A document's 64-bit fingerprint takes, bit by bit, the majority over the hashes
of its word shingles.  Fingerprints within ``radius`` bits are found with
2^(radius+1) - 1 tables.  Every bit position gets a non-zero vector of
radius + 1 bits, and table ``v`` keeps the positions whose vector has an odd
product with ``v``.  Up to ``radius`` positions can never span the whole vector
space, so for any of them some table ignores them all: every pair within the
radius has equal keys in some table, without exception.

Equal fingerprints are one node.  A bucket with more nodes than ``block_rows``
is cut into blocks that are compared pair by pair in separate tasks, and each
comparison returns only the links of a spanning forest, so no group is ever
gathered whole or expanded into all of its pairs.

Odd rows: a null text counts as empty; texts without words have fingerprint zero
and are linked like any others.  Rows with one id are separate documents that
share the id.  A component of null ids only has a null component id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorwatch.llm.components import connected_components
from vectorwatch.llm.storage import cut_lineage, dealt_anew
from vectorwatch.session import ship_package

SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """Majority bits over the XXH64 hashes of a text's word shingles, as a signed integer.

    ASCII letters are lower-cased and words are split at ASCII white space; a
    text with fewer words than a shingle has one shingle of all its words.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        stop = min(total, start + SHINGLES_AT_ONCE)
        shingles = map(b" ".join, zip(*(words[start + i:stop + i] for i in range(size))))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), ">u8", stop - start)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def covering_masks(radius: int) -> list[int]:
    """One 64-bit mask per table, as signed integers."""
    vectors = 2 ** (radius + 1)
    masks = []
    for v in range(1, vectors):
        mask = sum(1 << bit for bit in range(64) if (v & (bit % (vectors - 1) + 1)).bit_count() % 2)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def spanning_links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links within ``radius`` that join the fingerprints exactly as all links would.

    Each fingerprint is compared once with those not yet reached.
    """
    links, left = [], np.unique(prints)
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            node = frontier.pop()
            near = np.bitwise_count((left ^ node).view(np.uint64)) <= radius
            if near.any():
                found = left[near]
                links += zip(repeat(int(node)), found.tolist())
                frontier += list(found)
                left = left[~near]
    return links


def _bucket_links(radius: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = batch.column(0)
            values, ends = buckets.flatten().to_numpy(), np.cumsum(buckets.value_lengths())
            found = []
            for start, end in zip(np.r_[0, ends[:-1]].tolist(), ends.tolist()):
                found += spanning_links(values[start:end], radius)
            a, b = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return links


def fingerprint_links(prints: DataFrame, radius: int, block_rows: int = 4096) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``radius`` bits.

    ``prints`` has one column of distinct fingerprints.
    """
    ship_package(prints.sparkSession)
    column = F.col(prints.columns[0])
    tables = F.array(*[F.struct(F.lit(i).alias("table"), column.bitwiseAND(F.lit(m)).alias("key"))
                       for i, m in enumerate(covering_masks(radius))])
    keyed = prints.select(column.alias("print"), F.explode(tables).alias("t")).select("t.*", "print")
    large = (keyed.groupBy("table", "key").count().filter(F.col("count") > block_rows)
             .select("table", "key", F.ceil(F.col("count") / block_rows).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    other = F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")
    placed = (keyed.join(dealt_anew(large, "table", "key"), ["table", "key"], "left")
              .select("table", "key", "print", F.pmod(F.xxhash64("print"), blocks).cast("int").alias("own"), other)
              .groupBy("table", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
              .agg(F.collect_list("print").alias("prints"))
              .filter(F.size("prints") > 1))
    return placed.select("prints").mapInArrow(_bucket_links(radius), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """One row per document: the id, ``fingerprint`` (hexadecimal), ``component_id`` and ``text_hash``.

    ``component_id`` is the smallest id that links of at most ``radius``
    differing bits lead to, the document's own included.  ``text_hash`` is the
    XXH64 of the text as it is, which tells apart documents that share an id.
    """
    ship_package(docs.sparkSession)
    prints = cut_lineage(docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                                     fingerprint(F.col(text_col), shingle_words).alias("print")))
    nodes = cut_lineage(prints.groupBy("print").agg(F.min("id").alias("low")))
    roots = connected_components(fingerprint_links(nodes.select("print"), radius))
    rooted = (nodes.join(roots, nodes["print"] == roots["node"], "left")
              .select("print", "low", F.coalesce("root", "print").alias("root")))
    lowest = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    components = rooted.join(lowest, "root").select("print", "component_id")
    return prints.join(components, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id", "text_hash")

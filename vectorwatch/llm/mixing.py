"""Mixing sources to target weights by balanced sampling of whole documents.

Each source gets a target size.  Where the target is a multiple of what the
source holds, every document is taken that many whole times, and the fraction
left over is every document's probability of one more copy.  The cube method
turns those probabilities into yes or no: of three open documents at a time it
moves the probabilities along the one direction that changes neither the words
nor the number of documents taken, until one of them reaches 0 or 1.

Sources are cut into blocks of bounded size that are worked on side by side.
Each leaves two documents open at most; these meet in the next, smaller step, and
the last block of a source rounds what is still open and exchanges documents
while that brings the words taken nearer to the target.

Odd rows: null texts have size 0; rows without a source form a source of their
own, ordered last; rows with one id, and exact repeats, are separate documents.
"""

from __future__ import annotations

import random
import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vectorwatch.llm.storage import cut_lineage
from vectorwatch.session import ship_package

EPS = 1e-9


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0),
                   total_share: float = 1.5, most_repeats: float = 2.0) -> DataFrame:
    """``target`` of each source from its ``source_size``.

    Sources, in code-point order with null last, take the weights in turn and
    share ``total_share`` of all sizes.  None gets more than ``most_repeats``
    times its own size; what it can't take is shared by weight among the others.
    ``sizes`` has one row per source.
    """
    total_share = min(total_share, most_repeats)
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    full = F.col("source_size") * most_repeats
    weighted = sizes.select("source", "source_size", weight.alias("weight"), full.alias("full"))
    # Sources fill up in the order of full / weight.  Below the level of the first
    # that doesn't, all are full, and the others share the rest by weight.
    rising = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").isNull(), "source")
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    onwards = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * total_share
              - F.coalesce(F.sum("full").over(before), F.lit(0.0))) / F.sum("weight").over(onwards))
    levels = weighted.select("*", level.alias("level"))
    final = F.max(F.when(F.col("level") * F.col("weight") <= F.col("full"), F.col("level"))).over(everything)
    return levels.select("source", "source_size",
                         F.least(F.coalesce(final * F.col("weight"), "full"), "full").alias("target"))


def _flight(sizes: list[int], chances: list[float], rng: random.Random) -> list[float]:
    """Moves the chances to 0 or 1, all but two at most, keeping words and documents taken."""
    chances, open_units = list(chances), []
    for unit, chance in enumerate(chances):
        if not EPS < chance < 1 - EPS:
            continue
        open_units.append(unit)
        if len(open_units) < 3:
            continue
        a, b, c = (sizes[u] for u in open_units)
        direction = (b - c, c - a, a - b) if not a == b == c else (1, -1, 0)
        up, down = (min((((1 - chances[u]) if sign * d > 0 else chances[u]) / abs(d)
                         for u, d in zip(open_units, direction) if d)) for sign in (1, -1))
        step = up if rng.random() * (up + down) < down else -down
        for u, d in zip(open_units, direction):
            moved = chances[u] + step * d
            chances[u] = 0.0 if moved < EPS else 1.0 if moved > 1 - EPS else moved
        open_units = [u for u in open_units if 0 < chances[u] < 1]
    return chances


def _land(sizes: list[int], chances: list[float], aim: float) -> list[float]:
    """Rounds what is open, then exchanges documents, largest first, that bring the words nearer."""
    taken = [float(chance >= 0.5) for chance in chances]
    error = sum(s for s, t in zip(sizes, taken) if t) - aim
    for unit in sorted(range(len(sizes)), key=lambda u: -sizes[u]):
        change = -sizes[unit] if taken[unit] else sizes[unit]
        if abs(error + change) < abs(error):
            taken[unit], error = 1 - taken[unit], error + change
    return taken


def _sample_block(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["order", "id", "size"], kind="stable")
    sizes, chances = rows["size"].tolist(), rows["chance"].tolist()
    aim = sum(s * c for s, c in zip(sizes, chances))
    seed = zlib.crc32(f"{rows['source'].iloc[0]} {rows['block'].iloc[0]}".encode())
    chances = _flight(sizes, chances, random.Random(seed))
    return rows.assign(chance=_land(sizes, chances, aim) if rows["last"].iloc[0] else chances)


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (5.0, 2.0, 1.0), total_share: float = 1.5,
                most_repeats: float = 2.0, block_rows: int = 5_000) -> DataFrame:
    """One row per document: how many words of it the mix takes.

    Returns the id, ``size``, ``source_size``, ``target`` (of the source),
    ``copies`` (whole times that the document is taken) and ``taken``
    (``copies`` times ``size``).  The choice depends on the rows alone.
    """
    ship_package(docs.sparkSession)
    # Ids go through Python as text, where a column with nulls would lose digits.
    rows = cut_lineage(docs.select(F.col(id_col).cast("string").alias("id"), F.col(source_col).alias("source"),
                                   word_count(F.col(text_col)).alias("size")))
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = source_targets(sources, weights, total_share, most_repeats).select(
        F.col("source").alias("of"), "source_size", "target", ratio.alias("ratio"))
    units = (rows.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("whole", F.floor(F.col("ratio") + EPS))
             .withColumn("chance", F.greatest(F.col("ratio") - F.col("whole"), F.lit(0.0)))
             .withColumn("order", F.xxhash64("id", "size")).drop("ratio"))
    settled, step = [], 0
    while True:
        counts = units.groupBy("source").count().select(
            F.col("source").alias("of"), F.ceil(F.col("count") / block_rows).cast("int").alias("blocks"))
        placed = (units.join(counts, F.col("source").eqNullSafe(F.col("of"))).drop("of")
                  .withColumn("block", F.pmod(F.xxhash64("order", F.lit(step)), "blocks").cast("int"))
                  .withColumn("last", F.col("blocks") == 1).drop("blocks"))
        done = cut_lineage(placed.groupBy("source", "block").applyInPandas(_sample_block, placed.schema)
                           .drop("block", "last"))
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        settled.append(done.filter(~is_open))
        units, step = done.filter(is_open), step + 1
        if units.isEmpty():
            break
    result = settled[0]
    for more in settled[1:]:
        result = result.union(more)
    copies = (F.col("whole") + F.col("chance")).cast("long")
    return result.select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "size", "source_size", "target",
                         copies.alias("copies"), (copies * F.col("size")).alias("taken"))

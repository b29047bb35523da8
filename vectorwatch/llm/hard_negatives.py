"""Hard negatives for contrastive training, by a vertical scan of the vectors' dimensions.

An anchor's positives are the rows of its label with the highest inner products.
For each positive, the hard negatives are the best rows of other labels whose score
lies between two shares of the positive's.

A block of rows is stored by dimension.  An anchor reads the dimensions in falling
order of its own components.  After each few, what the others can still add lies
between the sums of their least and greatest contributions, so every candidate's
score has bounds; one that can no longer enter a window, or the first places in it,
leaves the bitmap.  The few that remain are scored in full, so results are exact.

Blocks of anchors meet blocks of rows in tasks of their own, and a block returns its
first places per anchor only.

Components count as ``floor(scale * x)``.  Odd rows: a row takes no part if its
label or vector is null or a component is null or not finite.  Vectors are compared
only with those of their length.  Rows that share an id are different rows; a null
id comes last among equal scores and is never an anchor.  Scores are exact up to
2**53.  An empty table gives an empty result, and other columns are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vectorwatch.llm.storage import cut_lineage
from vectorwatch.session import ship_package

DIMENSIONS_AT_ONCE = 8
FEW = 64


def best_in_windows(anchor: np.ndarray, columns: np.ndarray, candidates: np.ndarray,
                    windows: list[tuple[float, float]], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows (and their scores) among which are the first ``k`` of every window, ties included.

    ``columns`` has a row per dimension, ``candidates`` is a bitmap of its columns, and a
    window is the least and the greatest score.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = anchor[:, None] * np.column_stack([columns.min(1), columns.max(1)])
    # What the dimensions from each place of the order on can add, at least and at most.
    rest = np.vstack([np.sort(ends, 1)[order][::-1].cumsum(0)[::-1], [0, 0]])
    alive = np.flatnonzero(candidates)
    scores = np.zeros(len(alive))
    for start in range(0, len(order), DIMENSIONS_AT_ONCE):
        few = len(alive) <= FEW
        now = order[start:] if few else order[start:start + DIMENSIONS_AT_ONCE]
        scores = scores + anchor[now] @ columns[now[:, None], alive]
        if few:
            break
        least, most = (scores + r for r in rest[start + len(now)])
        kept = np.zeros(len(alive), bool)
        for low, high in windows:
            possible = (most >= low) & (least <= high)
            certain = least[(least >= low) & (most <= high)]
            if len(certain) > k:
                possible &= most >= np.partition(certain, -k)[-k]
            kept |= possible
        alive, scores = alive[kept], scores[kept]
    return alive, scores


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def _scaled(vectors: pa.ChunkedArray, scale: float) -> np.ndarray:
    values = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(values.reshape(len(vectors), -1) * scale)


def _search(k: int, scale: float, shares: tuple[int, int] | None):
    """Best rows of a block for each anchor: of its label, or, given ``shares``, of others for each of its positives."""
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = {"anchor": [], "place": [], "row": [], "score": []}
        if len(rows) and len(anchors):
            columns = np.ascontiguousarray(_scaled(rows["vector"], scale).T)
            labels, keys = (rows[c].to_numpy() for c in ("label", "key"))
            ids = rows["id"].fill_null(np.iinfo(np.int64).max).to_numpy()
            positives = anchors["positives"].to_pylist() if shares else [[None]] * len(anchors)
            for at, (vector, label, key, own) in enumerate(zip(
                    _scaled(anchors["vector"], scale), anchors["label"].to_pylist(), anchors["key"].to_pylist(), positives)):
                windows = [(-math.inf, math.inf)]
                if shares:
                    windows = [(-(-shares[0] * p["score"] // 100), shares[1] * p["score"] // 100) for p in own]
                candidates = labels != label if shares else (labels == label) & (keys != key)
                alive, scores = best_in_windows(vector, columns, candidates, windows, k)
                for place, (low, high) in enumerate(windows):
                    inside = np.flatnonzero((scores >= low) & (scores <= high))
                    best = inside[_first(scores[inside], ids[alive[inside]], k)]
                    found["anchor"] += [at] * len(best)
                    found["place"] += [place] * len(best)
                    found["row"] += alive[best].tolist()
                    found["score"] += scores[best].tolist()
        at, row = (pa.array(found[c], pa.int64()) for c in ("anchor", "row"))
        return pa.table({"anchor": anchors["key"].take(at), "anchor_id": anchors["id"].take(at),
                         "place": pa.array(found["place"], pa.int32()), "id": rows["id"].take(row),
                         "score": pa.array(np.array(found["score"], np.int64))})

    return search


FOUND = "anchor long, anchor_id long, place int, id long, score long"


def hard_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", scale: float = 256, positives: int = 5, negatives: int = 10,
                   shares: tuple[int, int] = (30, 90), block_rows: int = 4_000) -> DataFrame:
    """Up to ``negatives`` rows per anchor and positive, best first.

    ``anchors`` is a condition on ``vectors``.  A negative's score is at least
    ``shares[0]`` and at most ``shares[1]`` percent of the positive's.  Returns
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.
    """
    ship_package(vectors.sparkSession)
    vector = F.col(vector_col)
    usable = F.col(label_col).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = cut_lineage(vectors.filter(usable).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), vector.alias("vector"),
        F.coalesce(anchors & F.col(id_col).isNotNull(), F.lit(False)).alias("is_anchor")))
    rows = rows.withColumns({"key": F.monotonically_increasing_id(), "length": F.size("vector")})
    count, anchor_count = rows.agg(F.count(F.lit(1)), F.count_if("is_anchor")).first()
    row_blocks, anchor_blocks = (max(1, math.ceil(n / block_rows)) for n in (count, anchor_count))

    def numbers(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def own_block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int")

    keys = ["length", "row_block", "anchor_block"]
    placed = (rows.drop("is_anchor").withColumn("row_block", own_block(row_blocks))
              .withColumn("anchor_block", numbers(anchor_blocks)).groupBy(*keys))

    def searched(those: DataFrame, k: int, limits: tuple[int, int] | None) -> DataFrame:
        """First ``k`` rows over all blocks, with their ``rank``."""
        # Spark can only tell the two sides of a cogroup apart by columns of their own.
        spread = (those.select(*[F.col(c).alias(c) for c in those.columns])
                  .withColumn("anchor_block", own_block(anchor_blocks))
                  .withColumn("row_block", numbers(row_blocks)).groupBy(*keys))
        found = placed.cogroup(spread).applyInArrow(_search(k, scale, limits), FOUND)
        best = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)

    asked = rows.filter("is_anchor").drop("is_anchor")
    matches = (searched(asked, positives, None).groupBy("anchor")
               .agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("positives")))
    asked = cut_lineage(asked.join(matches, asked["key"] == matches["anchor"]).drop("anchor"))
    of = asked.select(F.col("key").alias("anchor"), F.posexplode("positives").alias("place", "positive"))
    return (searched(asked, negatives, shares).join(of, ["anchor", "place"])
            .select("anchor_id", F.col("positive.id").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
                    F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score")))

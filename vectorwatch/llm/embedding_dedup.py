"""Near-duplicate vectors by an inverted multi-index.

The two halves of a unit vector are quantised by codebooks of their own, and the
pairs of their centroids form a grid of cells.  A vector lies in its nearest cell
and looks for near-duplicates in others, nearest first: a cell counts as far as
the vector would have to move, in both halves, to fall into it.  The traversal
ends where a neighbour at the similarity limit lies with less than the chance
that the target recall leaves.  Every pair found is then checked by its cosine in
double precision.

Equal vectors are compared once.  A cell with many vectors is cut into blocks that
are compared pair by pair in separate tasks, and a comparison returns sums and one
link per vector, not its pairs.  Codebooks are fitted to a bounded sample
(``sample_rows``); every vector is indexed.

Odd rows: vectors are compared only within one label and one length.  Null labels,
null or zero vectors and vectors with a null or non-finite component link with
nothing.  Rows that share an id are one node.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorwatch.llm.components import connected_components
from vectorwatch.llm.storage import cut_lineage
from vectorwatch.session import ship_package

VECTORS_AT_ONCE = 500


def unit_rows(vectors: pd.Series, width: int | None = None) -> np.ndarray:
    """Vectors as rows of length 1, cut or filled with zeros to ``width``."""
    rows = [np.asarray(v, float) for v in vectors]
    width = width or max(map(len, rows))
    out = np.zeros((len(rows), width))
    for row, vector in zip(out, rows):
        row[:len(vector)] = (vector / np.abs(vector).max())[:width]
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-300)


def fit_codebook(points: np.ndarray, centroids: int, steps: int = 12, seed: int = 5) -> np.ndarray:
    """Centroids of ``points`` by k-means."""
    points = np.unique(points, axis=0)
    centres = np.random.default_rng(seed).permutation(points)[:centroids]
    for _ in range(steps):
        nearest = squared_distances(points, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return np.unique(centres, axis=0)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points ** 2).sum(1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(1)


def margins(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared way from each point to the border of each centroid's region (0 for its own)."""
    distances = squared_distances(points, centres)
    nearest = distances.argmin(1)
    apart = np.sqrt(np.maximum(squared_distances(centres[nearest], centres), 1e-300))
    way = (distances - distances.min(1, keepdims=True)) / (2 * apart)
    way[np.arange(len(points)), nearest] = 0
    return way ** 2


def nearest_cells(first: np.ndarray, second: np.ndarray, limit: float) -> Iterator[tuple[int, int]]:
    """Cells of the grid in rising order of the two ways' sum, up to ``limit``."""
    rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    queue = [(first[rows[0]] + second[columns[0]], 0, 0)]
    while queue and queue[0][0] <= limit:
        _, i, j = heapq.heappop(queue)
        yield int(rows[i]), int(columns[j])
        if j + 1 < len(columns):
            heapq.heappush(queue, (first[rows[i]] + second[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(queue, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))


def _compare(min_cosine: float):
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        """Links between the cell's own vectors and those that visit it."""
        here, seen = rows[rows["visits"]], rows[~rows["visits"]]
        if not len(here) or not len(seen):
            return pd.DataFrame({"node": [], "links": [], "other": []}).astype("int64")
        width = max(rows["vector"].map(len))
        near = unit_rows(here["vector"], width) @ unit_rows(seen["vector"], width).T >= min_cosine
        a, b = here["node"].to_numpy(), seen["node"].to_numpy()
        near &= a[:, None] != b
        # A visitor counts what it finds.  The vector found counts the visitor too,
        # unless it visits the visitor's cell and so finds it there.
        homes, home = np.unique(here["home"], return_inverse=True)
        returns = np.array([np.isin(homes, cells) for cells in seen["cells"]])
        once = near & ~returns[:, home].T
        found_by_a = near @ seen["copies"].to_numpy(float)
        found_by_b = here["copies"].to_numpy(float) @ once
        low_a, low_b = a.copy(), b.copy()
        while True:
            next_b = np.minimum(low_b, np.where(near, low_a[:, None], np.iinfo(np.int64).max).min(0))
            next_a = np.minimum(low_a, np.where(near, next_b, np.iinfo(np.int64).max).min(1))
            if (next_a == low_a).all() and (next_b == low_b).all():
                break
            low_a, low_b = next_a, next_b
        out = pd.DataFrame({"node": np.r_[a, b], "links": np.r_[found_by_a, found_by_b].astype("int64"),
                            "other": np.r_[low_a, low_b]})
        return out[(out["links"] > 0) | (out["node"] != out["other"])]

    return links


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", min_cosine: float = 0.98, recall: float = 0.999,
                           sample_rows: int = 20_000, block_rows: int = 1_000) -> DataFrame:
    """One row per vector: the id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors of the label with a cosine of at least
    ``min_cosine``; ``component_id`` is the smallest id that links lead to, and
    the vector with that id is kept.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.col(label_col).isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), vector.alias("vector"),
                          F.coalesce(usable, F.lit(False)).alias("usable"))
    classes = cut_lineage(rows.filter("usable").groupBy("label", "vector")
                          .agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")))
    sample = (classes.select("vector").orderBy(F.xxhash64("vector")).limit(sample_rows).toPandas())["vector"]
    own = F.col("usable") & F.col("vector").isNotNull()
    alone = rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                        F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    if not len(sample):
        return alone
    points = unit_rows(sample)
    width, half = points.shape[1], points.shape[1] // 2
    # Cells grow in number with the square root of the vectors.
    centroids = max(2, round(classes.count() ** 0.25))
    books = [fit_codebook(points[:, :half], centroids), fit_codebook(points[:, half:], centroids)]
    # A neighbour at the limit is this far away in any one direction, by standard deviation.
    spread = np.sqrt((2 - 2 * min_cosine) / width)
    limit = (NormalDist().inv_cdf(recall) * spread) ** 2

    @F.pandas_udf("array<int>")
    def cells(batch: pd.Series) -> pd.Series:
        out = []
        for start in range(0, len(batch), VECTORS_AT_ONCE):
            part = unit_rows(batch[start:start + VECTORS_AT_ONCE], width)
            ways = zip(margins(part[:, :half], books[0]), margins(part[:, half:], books[1]))
            out += [[i * len(books[1]) + j for i, j in nearest_cells(a, b, limit)] for a, b in ways]
        return pd.Series(out, dtype=object)

    indexed = cut_lineage(classes.withColumn("cells", cells("vector")).withColumn("home", F.get("cells", F.lit(0))))
    keys = ["label", "length", "cell"]
    visitors = indexed.withColumn("cell", F.explode("cells")).withColumn("visits", F.lit(True))
    residents = indexed.withColumn("cell", F.col("home")).withColumn("visits", F.lit(False))
    placed = visitors.unionByName(residents).withColumn("length", F.size("vector"))
    counts = placed.groupBy(*keys).agg(F.ceil(F.count_if("visits") / block_rows).cast("int").alias("visitor_blocks"),
                                       F.ceil(F.count_if(~F.col("visits")) / block_rows).cast("int").alias("own_blocks"))
    blocks = placed.join(counts.filter("own_blocks > 0"), keys)
    mine = F.when(F.col("visits"), F.col("visitor_blocks")).otherwise(F.col("own_blocks"))
    others = F.when(F.col("visits"), F.col("own_blocks")).otherwise(F.col("visitor_blocks"))
    split = (blocks.withColumn("mine", F.pmod(F.xxhash64("vector"), mine).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), others - 1)))
             .withColumn("i", F.when(F.col("visits"), F.col("mine")).otherwise(F.col("other")))
             .withColumn("j", F.when(F.col("visits"), F.col("other")).otherwise(F.col("mine")))
             .select(*keys, "i", "j", "visits", "node", "copies", "home", "cells", "vector"))
    found = cut_lineage(split.groupBy(*keys, "i", "j")
                        .applyInPandas(_compare(min_cosine), "node long, links long, other long"))
    roots = connected_components(found.select("node", "other").filter("node != other"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = (classes.join(links, "node", "left").join(roots, "node", "left")
             .select(F.col("label").alias("of_label"), F.col("vector").alias("of_vector"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("root", "node").alias("component_id")))
    same = own & (F.col("label") == F.col("of_label")) & (F.col("vector") == F.col("of_vector"))
    component = F.coalesce("component_id", "id")
    return rows.join(named, same, "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"))

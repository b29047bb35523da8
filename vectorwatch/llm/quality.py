"""Quality scores from document statistics.

A text is reduced to a few statistics (lengths, shares of character classes,
repetition).  Random Fourier features of these approximate a Gaussian kernel, so a
linear fit on them is a kernel fit.  Its normal equations are sums over rows:
every partition adds up its own, and the sums are solved by ridge regression.
Isotonic regression on labelled rows that the fit has not seen turns the scores
into probabilities.

Every labelled row counts.  Odd rows: null and empty texts have statistics of zero
length and are scored like others; rows without a label teach nothing; with labels
of one kind only, or none, every score is the share of ones (0.5 without labels).
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorwatch.session import ship_package

CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\t\n\r",
           b".,;:'\"-", b"!?", b"()[]{}<>/\\|_=+*&%$#@^~`", bytes(range(128, 256)))
SCORE_STEPS = 500


def text_statistics(text: str | None) -> list[float]:
    """The statistics of one whole text."""
    raw = (text or "").encode()
    words, lines = (text or "").split(), [line for line in (text or "").split("\n") if line]
    n, m, counts = max(len(raw), 1), max(len(words), 1), Counter(words)
    shares = [1 - len(raw.translate(None, members)) / n for members in CLASSES] if raw else [0.0] * len(CLASSES)
    return [np.log1p(len(raw)), np.log1p(len(words)), len(raw) / m if words else 0.0, *shares,
            len(counts) / m, np.log1p(len(counts)) / np.log1p(m), max(counts.values(), default=0) / m,
            sum(map(eq, words, words[1:])) / m, len(set(lines)) / max(len(lines), 1),
            np.log1p(len(lines)) / np.log1p(m), len(zlib.compress(raw, 1)) / n]


def statistics(spark, text: Column) -> Column:
    """``text_statistics`` as a column of arrays."""
    ship_package(spark)

    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(t) for t in texts], dtype=object)

    return of(text)


@dataclass
class QualityModel:
    """Scaling, random frequencies, ridge weights and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw_scores: np.ndarray
    shares: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        scaled = np.clip((rows - self.mean) / self.scale, -5, 5)
        waves = np.cos(scaled @ self.frequencies + self.phases)
        return np.hstack([waves * np.sqrt(2 / len(self.phases)), np.ones((len(rows), 1))])

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(rows), self.raw_scores, self.shares)


def isotonic(ones: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-decreasing shares of ones nearest to the observed ones, by pooling adjacent steps."""
    pools: list[list[float]] = []
    for one, count in zip(ones, counts):
        pools.append([one, count, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.concatenate([np.full(int(steps), one / count) for one, count, steps in pools])


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), float)


def _normal_equations(train: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Sums of features times features and of features times label over all rows."""
    size = len(model.phases) + 1

    def partition_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            if len(batch):
                z = model.features(_matrix(batch["statistics"]))
                total += z.T @ np.column_stack([z, batch["label"].to_numpy(float)])
        yield pd.DataFrame({"row": range(size), "sums": list(total)})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": rows["row"].iloc[:1], "sums": [_matrix(rows["sums"]).sum(0)]})

    schema = "row int, sums array<double>"
    summed = train.mapInPandas(partition_sums, schema).groupBy("row").applyInPandas(add, schema)
    total = np.array([r["sums"] for r in summed.orderBy("row").collect()])
    return total[:, :-1], total[:, -1]


def fit_quality(labelled: DataFrame, features: int = 256, bandwidth: float = 3.0, ridge: float = 1e-3,
                seed: int = 7) -> QualityModel:
    """Fit on ``labelled``: ``id``, ``statistics`` and ``label`` (0 or 1).

    A quarter of the rows, chosen by a hash of the id, is kept for calibration.
    """
    ship_package(labelled.sparkSession)
    labelled = labelled.filter("label IS NOT NULL")
    width = len(text_statistics(""))
    held = F.pmod(F.xxhash64("id"), F.lit(4)) == 0
    moments = labelled.agg(F.count(F.lit(1)), F.avg("label"), *[
        f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop) for i in range(width)]).first()
    count, share = moments[0], moments[1]
    rng = np.random.default_rng(seed)
    mean, scale = np.array(moments[2:], float).reshape(2, width) if count else (np.zeros(width), np.ones(width))
    model = QualityModel(mean, np.where(scale > 1e-9, scale, 1.0), rng.normal(size=(width, features)) / bandwidth,
                         rng.uniform(0, 2 * np.pi, features), np.zeros(features + 1), np.array([0.0]),
                         np.array([0.5 if share is None else float(share)]))
    if share in (None, 0.0, 1.0):
        return model
    squares, products = _normal_equations(labelled.filter(~held), model)
    model.weights = np.linalg.solve(squares + ridge * max(count, 1) * np.eye(features + 1) / features, products)

    @F.pandas_udf("double")
    def raw_score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.raw(_matrix(rows)) if len(rows) else [], dtype=float)

    step = F.floor(F.least(F.greatest(raw_score("statistics"), F.lit(-0.5)), F.lit(1.5)) * SCORE_STEPS)
    steps = (labelled.filter(held).select(step.alias("step"), "label").groupBy("step")
             .agg(F.sum("label").alias("ones"), F.count(F.lit(1)).alias("n")).orderBy("step").collect())
    if steps:
        ones, counts = (np.array([r[c] for r in steps], float) for c in ("ones", "n"))
        model.raw_scores = (np.array([r["step"] for r in steps]) + 0.5) / SCORE_STEPS
        model.shares = isotonic(ones, counts)
    return model


def quality(spark, model: QualityModel, rows: Column) -> Column:
    """Score (0 to 1, higher is better) for a column of statistics."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def of(batch: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(_matrix(batch)) if len(batch) else [], dtype=float)

    return of(rows)

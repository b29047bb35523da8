"""Uses of the forecasting model: the next weeks' cases, and the choice of its settings.

Every job here lays out its variants as series of one fit, which are fitted side by side.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vectorwatch.experiments import SHORT, Experiment
from vectorwatch.functions.weeks import iso_week, iso_year
from vectorwatch.plans import model as M

DRAWS = 40_000


def _count_quantile(chance: float):
    """A quantile of the count itself, from draws (with a fixed seed) of the posterior's components."""
    @F.pandas_udf("double")
    def of(weights: pd.Series, means: pd.Series, variances: pd.Series, sizes: pd.Series) -> pd.Series:
        found = []
        for weight, mean, variance, size in zip(weights, means, variances, sizes):
            rng = np.random.default_rng(7)
            at = rng.choice(len(weight), DRAWS, p=weight / weight.sum())
            mu = np.exp(np.clip(rng.normal(mean[at], np.sqrt(variance[at])), -30, 30))
            found.append(np.quantile(rng.poisson(np.minimum(rng.gamma(size[at], mu / size[at]), 1e15)), chance))
        return pd.Series(found, dtype=float)

    return of


def next_weeks(training: DataFrame, weeks: int = 12, experiment: Experiment = SHORT) -> DataFrame:
    """Expected cases of the weeks after a training set, with 95% bounds of the count.

    A forecast h weeks ahead may only use what is known h weeks before, so each
    horizon has a model of its own in which every week takes its covariates from the
    week h weeks earlier; weeks without that week take no part.  A year without
    population takes the latest earlier one.
    """
    last = training.agg(F.max("date")).first()[0]
    horizon = F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("horizon")
    plain = ["date", "cases", "population"]
    known = training.select(*plain, horizon)
    future = (training.sparkSession.range(1).select(horizon).select(
        F.date_add(F.lit(last), F.col("horizon") * 7).alias("date"), F.lit(None).cast("bigint").alias("cases"),
        F.lit(None).cast("bigint").alias("population"), "horizon"))
    earlier = training.select(*experiment.bins, horizon, "date").withColumn("date", F.date_add("date", F.col("horizon") * 7))
    so_far = Window.partitionBy("horizon").orderBy("date")
    rows = (known.unionByName(future)
            .withColumn("population", F.last("population", ignorenulls=True).over(so_far))
            .join(earlier, ["horizon", "date"])
            .withColumns({"series": F.col("horizon").cast("string"), "year": iso_year("date"), "eweek": iso_week("date")}))
    parts = [f"posterior.{part}" for part in ("weight", "eta", "var", "size")]
    return (M.fit(rows, experiment).weeks.filter(F.col("date") > F.lit(last))
            .select("horizon", "year", "eweek", "date", "mean", _count_quantile(0.025)(*parts).alias("lower"),
                    _count_quantile(0.975)(*parts).alias("upper")))


def setting_search(masked: DataFrame, grid: DataFrame, windows: Sequence[int], lags: Sequence[int],
                   experiment: Experiment = SHORT) -> DataFrame:
    """Forecast errors of the model without each of its terms, and with other windows and lags.

    ``grid`` has the climate features for every window and lag (``features.feature_grid``).
    One row per candidate: ``mae``, ``rmse`` and ``coverage`` over the masked weeks with
    known cases, and ``waic`` over the labelled ones.
    """
    features = {name: next(f for f in ("max_t", "nino34", "days_no_rain") if name.startswith(f))
                for name in experiment.bins if name != "days_since_switch"}
    candidates = [(term.name, None, None) for term in experiment.terms]
    candidates += [(name, window, lag) for name in features for window in windows for lag in lags]
    kinds = {"series": "string", "term": "string", "window": "int", "lag": "int", "feature": "string"}
    choice = F.explode(F.array(*[
        F.struct(*[F.lit(v).cast(kind).alias(name)
                   for v, (name, kind) in zip((str(number), *c, features.get(c[0])), kinds.items())])
        for number, c in enumerate(candidates)])).alias("choice")
    rows = (masked.select("*", choice).select(*masked.columns, "choice.*")
            .join(grid, ["year", "eweek", "feature", "window", "lag"], "left"))
    # A covariate that is unknown everywhere leaves its term out.
    own = {name: F.when(F.col("term") == name, F.col("value")).otherwise(F.col(name)) for name in experiment.bins}
    rows = rows.withColumns(own | {"without": F.when(F.col("window").isNull(), F.col("term"))})
    fitted = M.fit(rows.drop("value", "feature"), experiment)
    error = F.col("mean") - F.col("cases_actual")
    covered = F.col("cases_actual").between(F.col("lower"), F.col("upper")).cast("double")
    accuracy = (fitted.weeks.filter("cases IS NULL AND cases_actual IS NOT NULL").groupBy("series", "term", "window", "lag")
                .agg(F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error ** 2)).alias("rmse"), F.avg(covered).alias("coverage")))
    waic = M.weekly_criteria(fitted).groupBy("series").agg((-2 * (F.sum("log_lik_mean") - F.sum("var_ll"))).alias("waic"))
    return accuracy.join(waic, "series").drop("series")

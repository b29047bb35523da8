"""Negative-binomial additive forecasting of weekly cases, fitted with Spark.

An experiment masks the test weeks' labels, bins the covariates into equal-width
right-closed bins (each value replaced by its bin's median), lays out one design
row per week (offset plus the level of every term), fits the model to the
labelled weeks and scores every week, masked ones included.

The terms, their kinds and priors come from the experiment's file.  Their precisions
and the dispersion are integrated over on a small grid, so the bounds hold their
uncertainty too.

Any number of series is fitted side by side.  Each step sums the statistics of
all weeks with one Spark aggregation, dealt out by series, and solves for every
series' coefficients; what is solved has the size of the coefficients, not the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from vectorwatch.experiments import LONG, SHORT, Experiment
from vectorwatch.operators import negbin as nb
from vectorwatch.session import ship_package, stored

BINS = SHORT.bins
BIN_COLUMNS = {
    "days_since_switch": "bin_days_since_switch",
    "max_t_scale_12_wk_avg_0": "bin_max_t",
    "nino34_12_wk_avg_4": "bin_nino34",
    "days_no_rain_12_wk_total_0": "bin_days_no_rain",
}


# ------------------------------------------------------------------ binning


def covariate_binning(masked: DataFrame, by: tuple[str, ...] = (),
                      counts: dict[str, int] = BINS) -> DataFrame:
    """Equal-width right-closed bins over all weeks; values become bin medians.

    For ``n`` bins over ``[lo, hi]`` the bin is ``ceil((x - lo) / width)``
    clamped to ``1..n`` (all values in bin 1 when ``hi == lo``); the bin value
    is the exact median of the feature's values in that bin.
    """
    pairs = ", ".join(f"'{f}', CAST(`{f}` AS DOUBLE)" for f in counts)
    long = masked.selectExpr(*by, "year", "eweek",
                             f"stack({len(counts)}, {pairs}) AS (feature, value)")
    bins = F.create_map(*[x for f, n in counts.items() for x in (F.lit(f), F.lit(n))])
    # Windows per feature (and series): each holds one feature's weekly values,
    # so the masked set is scanned once and no join is needed.
    per_feature = Window.partitionBy(*by, "feature")
    with_stats = long.withColumns({"lo": F.min("value").over(per_feature),
                                   "hi": F.max("value").over(per_feature)})
    n = bins[F.col("feature")]
    width = (F.col("hi") - F.col("lo")) / n
    raw = F.ceil((F.col("value") - F.col("lo")) / width)
    b = (F.when(F.col("value").isNull(), F.lit(None))
         .when(F.col("hi") == F.col("lo"), F.lit(1))
         .otherwise(F.least(F.greatest(raw, F.lit(1)), n)))
    binned = with_stats.withColumn("bin", b.cast("int"))
    per_bin = Window.partitionBy(*by, "feature", "bin")
    med = F.when(F.col("bin").isNotNull(), F.median("value").over(per_bin))
    return binned.select(*by, "feature", "year", "eweek", "value", "bin", med.alias("bin_value"))


def design_table(masked: DataFrame, binned: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per week: masked label, exposure offset and every term's level."""
    wide = (binned.groupBy(*by, "year", "eweek").pivot("feature", list(BINS))
            .agg(F.first("bin")))
    wide = wide.select(*by, "year", "eweek",
                       *[F.col(f).alias(BIN_COLUMNS[f]) for f in BINS])
    base = masked.select(*by, "year", "eweek", "cases",
                         F.log(F.col("population") / F.lit(100000.0)).alias("offset"))
    out = base.join(wide, [*by, "year", "eweek"], "left")
    return out.select(*by, "year", "eweek", F.col("cases").cast("bigint"), "offset",
                      *[F.col(c).cast("int") for c in BIN_COLUMNS.values()],
                      F.col("year").cast("int").alias("year_level"),
                      F.col("eweek").cast("int").alias("week_level"))


# ------------------------------------------------------------------ fitting

# A fit normally needs about 12 steps; one that is not done after these has failed.
MAX_STEPS = 100
# The largest change of a coefficient in a last step; settings may change by ten times as much.
TOLERANCE = 3e-3
# Series whose statistics are summed by one task.
SERIES_AT_ONCE = 4

STATE_SCHEMA = ("series string, point int, locations array<double>, beta array<double>, settings array<double>, "
                "reach double, value double, log_weight double, covariance array<double>, converged boolean")


@dataclass
class Fit:
    """Fitted models, one per series.

    ``state`` has one row per series and grid point of the settings, with its
    ``weight``.  ``weeks`` has the masked rows with the expected count's ``mean``,
    ``lower`` and ``upper``, the mean ``size``, and the ``posterior``: by grid point,
    the weight, the mean and variance of the linear predictor, and the size.
    ``rows`` has every week's label and coefficients.
    """

    slots: nb.Slots
    state: DataFrame
    weeks: DataFrame
    rows: DataFrame


def _far(x: Column) -> Column:
    """Gamma functions are taken by their series at ``x + 6`` and by recurrence from there."""
    return x + 6


def _log_gamma(x: Column) -> Column:
    far = _far(x)
    series = ((far - 0.5) * F.log(far) - far + 0.5 * math.log(2 * math.pi) + 1 / (12 * far) - 1 / (360 * far ** 3)
              + 1 / (1260 * far ** 5))
    return series - sum(F.log(x + j) for j in range(6))


def _digamma(x: Column) -> Column:
    far = _far(x)
    tail = F.log(far) - 1 / (2 * far) - 1 / (12 * far ** 2) + 1 / (120 * far ** 4) - 1 / (252 * far ** 6)
    return tail - sum(1 / (x + j) for j in range(6))


def _trigamma(x: Column) -> Column:
    far = _far(x)
    tail = 1 / far + 1 / (2 * far ** 2) + 1 / (6 * far ** 3) - 1 / (30 * far ** 5) + 1 / (42 * far ** 7)
    return tail + sum(1 / (x + j) ** 2 for j in range(6))


@cache
def _cell_columns() -> tuple[Column, list[Column], Column]:
    """The mean, the weighted terms at it, and a row's cells, built once as they are large."""
    effects = F.aggregate("slots", F.lit(0.0), lambda total, i: total + F.get("beta", i))
    eta = F.greatest(F.least(F.col("offset") + effects, F.lit(30.0)), F.lit(-30.0))
    y, mu, size = F.col("y"), F.col("mu"), F.col("size")
    weight = mu * size / (mu + size)
    slope = _digamma(y + size) - _digamma(size) + F.log(size / (size + mu)) + 1 - (y + size) / (size + mu)
    bend = _trigamma(y + size) - _trigamma(size) + 1 / size - 2 / (size + mu) + (y + size) / (size + mu) ** 2
    terms = [weight.alias("w"), (weight * mu / (mu + size)).alias("w1"),
             (weight * mu * (mu - size) / (mu + size) ** 2).alias("w2"), (size * (y - mu) / (mu + size)).alias("s"),
             (size * mu * (y - mu) / (mu + size) ** 2).alias("s1"),
             (_log_gamma(y + size) - _log_gamma(size) + size * F.log(size / (size + mu))
              + y * F.log(mu / (size + mu))).alias("l"),
             (slope * size).alias("l1"), (bend * size ** 2 + slope * size).alias("l2")]

    def cell(i: Column, j: Column, *values: str) -> Column:
        return F.struct(i.alias("i"), j.alias("j"), *[F.col(v).alias(name) for v, name in zip(values, "abc")])

    none = F.lit(-1)
    gram = F.flatten(F.transform("slots", lambda i: F.transform(
        F.filter("slots", lambda j: j >= i), lambda j: cell(i, j, "w", "w1", "w2"))))
    # The scores have two values only.
    cells = F.concat(gram, F.transform("slots", lambda i: cell(i, none, "s", "s1", "s1")),
                     F.array(cell(none, none, "l", "l1", "l2")))
    return F.exp(eta), terms, F.explode(cells).alias("cell")


def summed_statistics(rows: DataFrame, state: DataFrame) -> DataFrame:
    """The statistics of ``negbin.Sums`` per series and point, as cells of three values.

    Cells (i, j) hold the Gram matrices' upper triangles, cells (i, -1) the scores and
    (-1, -1) the likelihood.  Every row has few coefficients that are not 0, so it adds
    a few cells.
    """
    mean, terms, cells = _cell_columns()
    points = state.select("series", F.col("point").alias("point"), "beta",
                          F.exp(F.element_at("settings", -1)).alias("size"))
    # A merge join keeps the rows dealt out by series, so the many cells are summed where they arise.
    return (rows.join(points.hint("merge"), "series").withColumn("mu", mean).select("series", "point", "slots", *terms)
            .select("series", "point", cells).groupBy("series", "point", "cell.i", "cell.j")
            .agg(F.sum("cell.a").alias("a"), F.sum("cell.b").alias("b"), F.sum("cell.c").alias("c")))


def _matrices(sums: pd.DataFrame, n: int) -> nb.Sums:
    i, j = sums["i"].to_numpy(), sums["j"].to_numpy()
    values = sums[["a", "b", "c"]].to_numpy()
    pair, single = j >= 0, (j < 0) & (i >= 0)
    grams, scores = np.zeros((3, n, n)), np.zeros((2, n))
    grams[:, i[pair], j[pair]] = grams[:, j[pair], i[pair]] = values[pair].T
    scores[:, i[single]] = values[single, :2].T
    return nb.Sums(*grams, *scores, values[i < 0].sum(0))


def _covariance(i: Column | int, j: Column | int, n: int) -> Column:
    """The covariance of coefficients ``i`` and ``j``, not below ``i``: only the upper triangle is stored."""
    return F.get("covariance", F.shiftright(i * (2 * n - 1 - i), 1) + j)


def _stepper(slots: nb.Slots, tolerance: float):
    upper = np.triu_indices(slots.count)

    def step(sums: pd.DataFrame, row: pd.Series) -> pd.DataFrame:
        """What follows one series' point, given its summed statistics."""
        locations = np.array(row["locations"], float)
        point = nb.Point(np.array(row["beta"]), np.array(row["settings"]), row["reach"], row["value"],
                         None if pd.isna(row["log_weight"]) else row["log_weight"])
        found = nb.fitting_step(slots, locations, _matrices(sums, slots.count), point, tolerance)
        return pd.DataFrame([{
            "series": row["series"], "point": row["point"] if len(found) == 1 else number, "locations": row["locations"],
            "beta": p.beta, "settings": p.settings, "reach": p.reach, "value": p.value, "log_weight": p.log_weight,
            "covariance": [] if p.covariance is None else p.covariance[upper], "converged": p.covariance is not None,
        } for number, p in enumerate(found, 1)])

    def steps(sums: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
        """The steps of all points of one series."""
        of_point = dict(iter(sums.groupby("point")))
        return pd.concat([step(of_point[row["point"]], row) for _, row in state.iterrows()])

    return steps


def _slots(masked: DataFrame, experiment: Experiment) -> nb.Slots:
    """Places of the coefficients, given the levels that occur in the data."""
    found = [t.name for t in experiment.terms if not t.bins and not t.levels]
    ends = masked.agg(F.count(F.lit(1)), *[f(name) for name in found for f in (F.min, F.max)]).first()
    if not ends[0]:
        raise ValueError("there are no weeks to fit")
    return nb.Slots(experiment, {name: (ends[2 * k + 1], ends[2 * k + 2]) for k, name in enumerate(found)})


def _design_rows(masked: DataFrame, binned: DataFrame, slots: nb.Slots) -> DataFrame:
    """Every week's label ``y``, ``offset`` and sorted ``slots``; an unknown level has none.

    A column ``without`` may name a term that a row's series leaves out.
    """
    keys = ["series", "year", "eweek"]
    without = F.col("without") if "without" in masked.columns else F.lit(None).cast("string")
    starts = {name: start - first for name, (start, _, first) in slots.terms.items()}
    plain = F.array_compact(F.array(F.lit(0), *[
        F.when(~without.eqNullSafe(F.lit(t.name)), F.col(t.name) + starts[t.name])
        for t in slots.experiment.terms if not t.bins]).cast("array<int>"))
    rows = masked.select(*keys, F.col("cases").cast("double").alias("y"),
                         F.log(F.col("population") / 100000.0).alias("offset"), plain.alias("slots"))
    if not slots.experiment.bins:
        return rows.withColumn("slots", F.array_sort("slots"))
    start = F.create_map(*[F.lit(x) for name in slots.experiment.bins for x in (name, starts[name])])
    levels = (binned.filter("bin IS NOT NULL").groupBy(*keys)
              .agg(F.collect_list((start[F.col("feature")] + F.col("bin")).cast("int")).alias("levels")))
    own = F.coalesce("levels", F.array().cast("array<int>"))
    return rows.join(levels, keys, "left").select(*keys, "y", "offset", F.array_sort(F.concat("slots", own)).alias("slots"))


def _locations(binned: DataFrame, slots: nb.Slots) -> tuple[DataFrame, Column]:
    """Medians of each series' bins by slot, and from them the places of all coefficients."""
    nan = float("nan")
    starts = {name: slots.terms[name][0] for name in slots.experiment.bins}
    levels = [nan if name in starts else float(first + k) for name, (_, size, first) in slots.terms.items()
              for k in range(size)]
    start = F.create_map(*[F.lit(x) for name in starts for x in (name, starts[name])]) if starts else None
    slot = start[F.col("feature")] + F.col("bin") - 1 if starts else F.lit(0)
    medians = (binned.filter("bin IS NOT NULL").groupBy("series", slot.alias("slot"))
               .agg(F.first("bin_value").alias("median")).groupBy("series")
               .agg(F.map_from_entries(F.collect_list(F.struct("slot", "median"))).alias("medians")))
    fixed = F.array(*[F.lit(x) for x in levels])
    return medians, F.transform(F.sequence(F.lit(1), F.lit(len(levels))),
                                lambda i: F.coalesce(F.try_element_at("medians", i), F.get(fixed, i - 1)))


def fit(masked: DataFrame, experiment: Experiment = SHORT, max_steps: int = MAX_STEPS,
        tolerance: float = TOLERANCE) -> Fit:
    """Fit one model to the labelled weeks of every ``series`` and score all of its weeks.

    All series, and all grid points of their settings, are fitted side by side.  Each
    step is one Spark job; what is solved per point has the size of its coefficients.
    A series that does not converge within ``max_steps`` is an error.
    """
    ship_package(masked.sparkSession)
    masked = stored(masked)
    slots = _slots(masked, experiment)
    binned = stored(covariate_binning(masked, ("series",), experiment.bins) if experiment.bins else
                    masked.selectExpr("series", "year", "eweek", "'' AS feature", "0 AS bin", "0D AS bin_value").limit(0))
    rows = stored(_design_rows(masked, binned, slots))
    labelled = rows.filter("y IS NOT NULL AND offset IS NOT NULL")
    medians, locations = _locations(binned, slots)
    rate = F.log((F.sum("y") + 0.5) / F.sum(F.exp("offset")))
    active = stored(labelled.groupBy("series").agg(rate.alias("rate")).join(medians, "series", "left").select(
        F.col("series").alias("series"), F.lit(0).alias("point"), locations.alias("locations"),
        F.concat(F.array("rate"), F.array_repeat(F.lit(0.0), slots.count - 1)).alias("beta"),
        F.array_repeat(F.lit(3.0), len(experiment.terms) + 1).alias("settings"), F.lit(1.0).alias("reach"),
        F.lit(float("-inf")).alias("value"), F.lit(None).cast("double").alias("log_weight")))

    # A series' weekly rows are far fewer than the cells of its statistics, so the rows are what is shuffled.
    labelled = labelled.repartition(-(-max(active.count(), 1) // SERIES_AT_ONCE), "series")
    steps, keys, finished = _stepper(slots, tolerance), ["series", "point"], []
    for _ in range(max_steps):
        progress = Observation()
        moved = (summed_statistics(labelled, active).groupBy("series").cogroup(active.groupBy("series"))
                 .applyInPandas(steps, STATE_SCHEMA))
        moved = stored(moved.observe(progress, F.count_if("converged").alias("done"), F.count(F.lit(1)).alias("all")))
        if progress.get["done"]:
            finished.append(moved.filter("converged"))
        if progress.get["done"] == progress.get["all"]:
            break
        active = moved.filter("NOT converged")
    else:
        raise RuntimeError(f"a fit did not converge within {max_steps} steps")
    done = reduce(DataFrame.union, finished)
    # A few points per series.  The covariances are large, so they stay where they were written.
    of_series = Window.partitionBy("series")
    log_share = F.col("value") + F.col("log_weight")
    share = F.exp(log_share - F.max(log_share).over(of_series))
    weights = stored(done.select(*keys, share.alias("share"))
                     .select(*keys, (F.col("share") / F.sum("share").over(of_series)).alias("weight")))
    state = done.drop("reach", "converged").join(weights, keys)
    weeks = stored(masked.join(_scores(rows, state, slots), ["series", "year", "eweek"], "left"))
    return Fit(slots, state, weeks, rows)


def _quantile(chance: float):
    """A quantile of mixtures of normal distributions, given as arrays of weights, means and variances."""
    @F.pandas_udf("double")
    def of(weights: pd.Series, means: pd.Series, variances: pd.Series) -> pd.Series:
        return pd.Series(nb.mixture_quantile(chance, *map(np.stack, (weights, means, variances))) if len(weights) else [])

    return of


def _scores(rows: DataFrame, state: DataFrame, slots: nb.Slots) -> DataFrame:
    """Expected count of every week, with 95% bounds, and the posterior behind it.

    A week reads the few cells it needs from its series' covariance matrices in place.
    """
    keys, n = ["series", "year", "eweek"], slots.count
    scored = rows.filter("offset IS NOT NULL")
    most = scored.agg(F.coalesce(F.max(F.size("slots")), F.lit(0))).first()[0]
    own = [F.get("slots", F.lit(k)) for k in range(most)]

    def total(cells: Iterator[Column]) -> Column:
        return reduce(Column.__add__, [F.coalesce(cell, F.lit(0.0)) for cell in cells], F.lit(0.0))

    eta = F.col("offset") + total(F.get("beta", i) for i in own)
    var = (total(_covariance(i, i, n) for i in own)
           + 2 * total(_covariance(i, j, n) for i, j in combinations(own, 2)))
    points = state.select("series", "point", "weight", "beta", "covariance", F.exp(F.element_at("settings", -1)).alias("size"))
    posterior = (scored.join(points, "series").select(*keys, "point", "weight", "size", eta.alias("eta"), var.alias("var"))
                 .groupBy(*keys, "point").agg(F.first("weight").alias("weight"), F.first("eta").alias("eta"),
                                              F.sum("var").alias("var"), F.first("size").alias("size"))
                 .groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("point", "weight", "eta", "var", "size")))
                                     .alias("posterior")))
    mean = F.aggregate("posterior", F.lit(0.0), lambda total, p: total + p["weight"] * F.exp(p["eta"] + p["var"] / 2))
    size = F.aggregate("posterior", F.lit(0.0), lambda total, p: total + p["weight"] * F.log(p["size"]))
    parts = ("posterior.weight", "posterior.eta", "posterior.var")
    return posterior.withColumns({"mean": mean, "lower": F.exp(_quantile(0.025)(*parts)),
                                  "upper": F.exp(_quantile(0.975)(*parts)), "size": F.exp(size)})


def fit_national(masked: DataFrame, experiment: Experiment = SHORT, **limits) -> Fit:
    """Fit the model to one national series."""
    return fit(masked.withColumn("series", F.lit(experiment.name)), experiment, **limits)


# ------------------------------------------------------------------ results


def term_effects(fitted: Fit) -> DataFrame:
    """What every level of every term adds to the log of the expected count.

    One row per series and level that occurs in its weeks: ``value`` (a bin's median),
    ``weeks`` with a label, and the posterior ``effect`` with its 95% bounds, in which
    the settings' uncertainty is included.
    """
    slots = fitted.slots
    names = F.array(*[F.struct(F.lit(term).alias("term"), F.lit(level).cast("int").alias("level"))
                      for term, level in [("intercept", None)] + [
                          (name, first + k) for name, (_, size, first) in slots.terms.items() for k in range(size)]])
    slot = F.col("slot")
    binned = F.array(*[F.lit(name) for name in slots.experiment.bins]).cast("array<string>")
    seen = (fitted.rows.select("series", F.explode("slots").alias("slot"), (F.col("y") + F.col("offset")).alias("label"))
            .groupBy("series", "slot").agg(F.count("label").alias("weeks")))
    posterior = (fitted.state.select("series", "point", "weight", "locations", "covariance",
                                     F.posexplode("beta").alias("slot", "mean"))
                 .select("series", "slot", F.get("locations", slot - 1).alias("location"),
                         F.struct("point", "weight", "mean", _covariance(slot, slot, slots.count).alias("var")).alias("p"))
                 .groupBy("series", "slot").agg(F.first("location").alias("location"),
                                                F.array_sort(F.collect_list("p")).alias("posterior")))
    parts = ("posterior.weight", "posterior.mean", "posterior.var")
    return seen.join(posterior, ["series", "slot"]).select(
        "series", names[slot]["term"].alias("term"), names[slot]["level"].alias("level"),
        F.when(F.array_contains(binned, names[slot]["term"]), F.col("location")).alias("value"), "weeks",
        F.aggregate("posterior", F.lit(0.0), lambda total, p: total + p["weight"] * p["mean"]).alias("effect"),
        _quantile(0.025)(*parts).alias("lower"), _quantile(0.975)(*parts).alias("upper"))


def coefficient_table(fitted: Fit) -> DataFrame:
    """Every effect with its bounds, then the precisions and the dispersion with theirs."""
    names = [f"precision:{term.name}" for term in fitted.slots.experiment.terms] + ["size"]
    settings = (fitted.state.select("weight", F.posexplode("settings").alias("at", "value"))
                .groupBy("at").agg(F.sum(F.col("weight") * F.col("value")).alias("mean"),
                                   F.sum(F.col("weight") * F.col("value") ** 2).alias("square"))
                .withColumn("spread", 1.959963984540054 * F.sqrt(F.greatest(F.col("square") - F.col("mean") ** 2, F.lit(0)))))
    settings = settings.select(F.array(*map(F.lit, names))[F.col("at")].alias("term"), F.exp("mean").alias("effect"),
                               F.exp(F.col("mean") - F.col("spread")).alias("lower"),
                               F.exp(F.col("mean") + F.col("spread")).alias("upper"))
    return term_effects(fitted).drop("series").unionByName(settings, allowMissingColumns=True)


CRITERIA_SCHEMA = ("series string, year int, eweek int, mean_ll double, log_lik_mean double, var_ll double, "
                   "log_cpo double, ll_at_mean double")


def weekly_criteria(fitted: Fit) -> DataFrame:
    """Every labelled week's part in the model comparison criteria.

    The log-likelihood is integrated over the posterior of the linear predictor and
    the size on executors.
    """
    labelled = (fitted.weeks.filter("cases IS NOT NULL AND posterior IS NOT NULL")
                .select("series", "year", "eweek", F.col("cases").cast("double").alias("cases"),
                        *[F.col(f"posterior.{part}").alias(part) for part in ("weight", "eta", "var", "size")]))

    def terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                found = nb.criteria_terms(pdf["cases"].to_numpy(),
                                          *(np.stack(pdf[c]) for c in ("weight", "eta", "var", "size")))
                yield pdf[["series", "year", "eweek"]].assign(**found)

    return labelled.mapInPandas(terms, CRITERIA_SCHEMA)


def model_criteria(fitted: Fit) -> DataFrame:
    """DIC, WAIC and per-week conditional predictive ordinates of labelled weeks."""
    per_row = weekly_criteria(fitted)
    weekly = per_row.select(F.lit("cpo").alias("criterion"), "year", "eweek",
                            F.exp("log_cpo").alias("value"))
    totals = per_row.agg(
        (-2 * F.sum("mean_ll")).alias("d_bar"), (-2 * F.sum("ll_at_mean")).alias("d_hat"),
        F.sum("log_lik_mean").alias("lppd"), F.sum("var_ll").alias("p_waic"),
        F.sum("log_cpo").alias("log_score"))
    model = totals.selectExpr(
        "stack(6, 'dic', d_bar + (d_bar - d_hat), 'p_d', d_bar - d_hat, "
        "'waic', -2 * (lppd - p_waic), 'p_waic', p_waic, 'lppd', lppd, "
        "'sum_log_cpo', log_score) AS (criterion, value)")
    model = model.select("criterion", F.lit(None).cast("int").alias("year"),
                         F.lit(None).cast("int").alias("eweek"), "value")
    return model.unionByName(weekly)


def observed_vs_predicted(weeks: DataFrame) -> DataFrame:
    """Observed weekly cases and fitted values stacked under one label.

    Observed rows carry ``lower = upper = 0``.
    """
    observed = weeks.select(
        "date", F.lit("observed").alias("label"),
        F.col("cases_actual").cast("double").alias("cases"),
        F.lit(0.0).alias("lower"), F.lit(0.0).alias("upper"))
    predicted = weeks.select("date", F.lit("predicted").alias("label"),
                             F.col("mean").alias("cases"), "lower", "upper")
    return observed.unionByName(predicted)


def accuracy_by_horizon(weeks: DataFrame, experiment: Experiment) -> DataFrame:
    """Error and interval coverage of the masked weeks, one by one and up to each horizon.

    The horizon counts weeks from the last one before the test range.
    """
    before = F.date_sub(F.trunc(F.lit(experiment.test[0]).cast("date"), "week"), 7)
    masked = weeks.filter("cases IS NULL AND cases_actual IS NOT NULL").select(
        F.lit(experiment.name).alias("experiment"), (F.datediff("date", before) / 7).cast("int").alias("horizon"),
        "date", F.col("cases_actual").alias("cases"), "mean", "lower", "upper",
        (F.col("mean") - F.col("cases_actual")).alias("error"),
        F.col("cases_actual").between(F.col("lower"), F.col("upper")).alias("covered"))
    # One test range per experiment: the window holds its weeks.
    so_far = Window.partitionBy("experiment").orderBy("horizon")
    return masked.withColumns({
        "mae": F.avg(F.abs("error")).over(so_far), "rmse": F.sqrt(F.avg(F.col("error") ** 2).over(so_far)),
        "coverage": F.avg(F.col("covered").cast("double")).over(so_far)})


def yearly_backtest(training: DataFrame, first: int, last: int, experiment: Experiment = LONG) -> DataFrame:
    """Every year from ``first`` to ``last`` forecast from the weeks before it, beside a seasonal mean.

    A year's model sees the training set up to that year's end, with its own
    cases blanked.  Features look back only, and bins are made per year, so
    nothing later takes part; the centre of the temperature feature shifts all
    of its bins alike and changes no fit.
    """
    forecast = F.explode(F.sequence(F.greatest("year", F.lit(first)), F.lit(last)))
    masked = (training.filter(F.col("year") <= last).withColumn("cases_actual", F.col("cases"))
              .withColumn("forecast", forecast)
              .withColumn("cases", F.when(F.col("year") < F.col("forecast"), F.col("cases")))
              .withColumn("series", F.col("forecast").cast("string")))
    known = masked.groupBy("forecast", "eweek").agg(F.avg("cases").alias("baseline"))
    weeks = fit(masked, experiment).weeks.filter("year = forecast")
    return weeks.join(known, ["forecast", "eweek"], "left").select(
        "year", "eweek", F.col("cases_actual").alias("cases"), "baseline", "mean", "lower", "upper")

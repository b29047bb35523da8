"""Weekly climate features.

Each feature first reduces station-days to one row per series and ISO week
(hash aggregation), and only then applies windows, which therefore touch at
most 53 rows per series and year.  The date range is applied before any window
because frames and centring depend on it.

Feature columns are named from their parameters, e.g. ``max_t_scale_12_wk_avg_0``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorwatch.functions.weeks import iso_week, iso_year
from vectorwatch.operators import aggregates as agg
from vectorwatch.operators.windows import (check_window, lagged, mean_center, rolling_mean,
                                           rolling_sum, series_window)

DEFAULT_START = "2020-01-01"
DEFAULT_END = "2023-12-31"
WEEK_ORDER = ("year", "eweek")


def temperature_column(window: int, lag: int) -> str:
    return f"max_t_scale_{window}_wk_avg_{lag}"


def nino34_column(window: int, lag: int) -> str:
    return f"nino34_{window}_wk_avg_{lag}"


def dry_days_column(window: int, lag: int) -> str:
    return f"days_no_rain_{window}_wk_total_{lag}"


def weekly_mean_temperature(temp: DataFrame, start=DEFAULT_START, end=DEFAULT_END,
                            by: Sequence[str] = ()) -> DataFrame:
    """Mean daily maximum per ISO week, pooled over all station-days in range."""
    rows = agg.in_range(temp, start, end).select(*by, "date", "dbt_max")
    return agg.weekly_mean(rows, "dbt_max", "dbt_max_mean", by)


def temperature_anomaly_feature(temp: DataFrame, start=DEFAULT_START, end=DEFAULT_END,
                                window: int = 12, lag: int = 0,
                                by: Sequence[str] = ()) -> DataFrame:
    """Centred weekly mean maximum, rolling mean over past rows, then lagged.

    The centre is the mean over every week in range, test weeks included.
    """
    return anomaly_of_weeks(weekly_mean_temperature(temp, start, end, by), window, lag, by)


def anomaly_of_weeks(weekly: DataFrame, window: int = 12, lag: int = 0, by: Sequence[str] = ()) -> DataFrame:
    """:func:`temperature_anomaly_feature` of weekly means."""
    check_window(window)
    name = temperature_column(window, lag)
    centred = weekly.withColumn("centred", mean_center("dbt_max_mean", by))
    rolled = centred.withColumn("rolled", rolling_mean("centred", window, by, WEEK_ORDER))
    out = rolled.withColumn(name, lagged("rolled", lag, by, WEEK_ORDER).cast("double"))
    return out.select(*by, "year", "eweek", name)


def nino34_feature(sst_index: DataFrame, start=DEFAULT_START, end=DEFAULT_END,
                   window: int = 12, lag: int = 4, by: Sequence[str] = ()) -> DataFrame:
    """Rolling mean of the weekly anomaly over past rows, lagged, keyed by ISO week.

    The index has one row per week already, so there is no weekly grouping.
    """
    check_window(window)
    name = nino34_column(window, lag)
    rows = agg.in_range(sst_index, start, end).select(*by, "date", "ssta")
    rolled = rows.withColumn("rolled", rolling_mean("ssta", window, by, ["date"]))
    out = rolled.withColumn(name, lagged("rolled", lag, by, ["date"]).cast("double"))
    return out.select(*by, iso_year("date").alias("year"), iso_week("date").alias("eweek"), name)


def daily_rain_total(rain: DataFrame, start=DEFAULT_START, end=DEFAULT_END,
                     by: Sequence[str] = ()) -> DataFrame:
    """Rainfall summed over stations per day, with the day's row count."""
    rows = agg.in_range(rain, start, end).select(*by, "date", "rainfall_amt_total")
    return agg.daily_total(rows, "rainfall_amt_total", by)


def weekly_dry_days(rain: DataFrame, start=DEFAULT_START, end=DEFAULT_END,
                    by: Sequence[str] = ()) -> DataFrame:
    """Dry days per ISO week: days whose total is 0 or NULL."""
    return agg.weekly_dry_days(daily_rain_total(rain, start, end, by), by)


def dry_day_feature(rain: DataFrame, start=DEFAULT_START, end=DEFAULT_END, window: int = 12,
                    lag: int = 0, reset_yearly: bool = True,
                    by: Sequence[str] = ()) -> DataFrame:
    """Rolling dry-day count over past week rows, optionally restarting each ISO year.

    The lag runs across years even when the sum restarts.
    """
    check_window(window)
    name = dry_days_column(window, lag)
    weekly = weekly_dry_days(rain, start, end, by)
    sum_by = [*by, "year"] if reset_yearly else list(by)
    order = ["eweek"] if reset_yearly else list(WEEK_ORDER)
    rolled = weekly.withColumn("rolled", rolling_sum("dry_days", window, sum_by, order))
    out = rolled.withColumn(name, lagged("rolled", lag, by, WEEK_ORDER).cast("int"))
    return out.select(*by, "year", "eweek", name)


def feature_grid(temp: DataFrame, rain: DataFrame, sst_index: DataFrame, start, end,
                 windows: Sequence[int], lags: Sequence[int]) -> DataFrame:
    """Every climate feature for every (window, lag) in one long table.

    Each feature is aggregated to weeks once; all windows and lags are then
    columns of one projection over the weekly rows, unpivoted with ``stack``.
    The result for one (feature, window, lag) equals that feature run alone.
    """
    for w in windows:
        check_window(w)
    weekly_t = weekly_mean_temperature(temp, start, end)
    weekly_t = weekly_t.withColumn("centred", mean_center("dbt_max_mean"))
    t_rolled = {w: rolling_mean("centred", w, (), WEEK_ORDER) for w in windows}
    idx = agg.in_range(sst_index, start, end).select(
        "date", "ssta", iso_year("date").alias("year"), iso_week("date").alias("eweek"))
    n_rolled = {w: rolling_mean("ssta", w, (), ["date"]) for w in windows}
    dry = weekly_dry_days(rain, start, end)
    d_rolled = {w: rolling_sum("dry_days", w, ["year"], ["eweek"]).cast("double")
                for w in windows}
    parts = [
        _grid_part(weekly_t, "max_t", t_rolled, lags, WEEK_ORDER),
        _grid_part(idx, "nino34", n_rolled, lags, ["date"]),
        _grid_part(dry, "days_no_rain", d_rolled, lags, WEEK_ORDER),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _grid_part(weekly: DataFrame, feature: str, rolled: dict, lags: Sequence[int],
               order) -> DataFrame:
    with_rolled = weekly.withColumns({f"r_{w}": c for w, c in rolled.items()})
    values = {f"v_{w}_{lag}": lagged(f"r_{w}", lag, (), order).cast("double")
              for w in rolled for lag in lags}
    wide = with_rolled.withColumns(values)
    pairs = ", ".join(f"{w}, {lag}, v_{w}_{lag}" for w in rolled for lag in lags)
    long = wide.selectExpr(
        "year", "eweek", f"stack({len(values)}, {pairs}) as (`window`, `lag`, `value`)")
    return long.select(F.lit(feature).alias("feature"), F.col("window").cast("int"),
                       F.col("lag").cast("int"), "year", "eweek", F.col("value").cast("double"))


__all__ = [
    "temperature_anomaly_feature", "nino34_feature", "dry_day_feature", "weekly_dry_days",
    "daily_rain_total", "weekly_mean_temperature", "feature_grid", "series_window",
]

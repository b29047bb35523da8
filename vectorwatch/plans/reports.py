"""Dashboard datasets and charts as DataFrame reports.

Every chart shares one query shape (:func:`time_series`): optional filters, a
day or week grain, a SUM or AVG metric, a row limit by metric and an optional
pivot by a series column.  Limits keep the rows with the largest metric (ties
by the keys), not the latest dates; Spark plans an ordered limit as a
per-partition top-k followed by a final merge, so no full sort is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorwatch.charts import Chart
from vectorwatch.functions.weeks import week_monday, yyyymm
from vectorwatch.operators.aggregates import daily_valid_mean, in_range

DASHBOARD_SINCE = "2020-01-01"
PREMISE_TYPES = ["HDB_RESIDENTIAL", "LANDED_RESIDENTIAL", "RCT_RESIDENTIAL"]


def top_by_metric(df: DataFrame, metric: str, n: int, keys: Sequence[str]) -> DataFrame:
    """The ``n`` rows with the largest metric, ties broken by ascending keys."""
    order = [F.col(metric).desc_nulls_last(), *[F.col(k).asc_nulls_first() for k in keys]]
    return df.orderBy(*order).limit(n)


def time_series(df: DataFrame, time_col: str, metric_col: str, agg: str = "sum",
                grain: str = "day", series: str | None = None,
                series_values: Sequence[str] | None = None, filters: Sequence[Column] = (),
                time_range: tuple[str | None, str | None] = (None, None),
                limit: int | None = None, metric_name: str | None = None) -> DataFrame:
    """The shared chart query.

    ``grain`` is ``"day"`` or ``"week"`` (Monday-start).  With ``series`` and
    ``series_values`` the result is pivoted to one column per series value,
    after the limit, as the chart tool does; with ``series`` alone it stays
    long.
    """
    if agg not in ("sum", "avg"):
        raise ValueError(f"agg must be 'sum' or 'avg', got {agg!r}")
    if grain not in ("day", "week"):
        raise ValueError(f"grain must be 'day' or 'week', got {grain!r}")
    rows = df
    for f in filters:
        rows = rows.filter(f)
    rows = in_range(rows, time_range[0], time_range[1], time_col)
    t = F.col(time_col) if grain == "day" else week_monday(time_col)
    name = metric_name or f"{agg}_{metric_col}"
    fn = F.sum if agg == "sum" else F.avg
    keys = ["time"] + ([series] if series else [])
    grouped = rows.groupBy(t.alias("time"), *([F.col(series)] if series else [])).agg(
        fn(metric_col).alias(name))
    if limit is not None:
        grouped = top_by_metric(grouped, name, limit, keys)
    if series and series_values is not None:
        grouped = (grouped.groupBy("time").pivot(series, list(series_values))
                   .agg(F.first(name)))
    return grouped


def dashboard(datasets: dict[str, DataFrame], charts: Sequence[Chart],
              time_range: tuple[str | None, str | None] = (None, None)) -> DataFrame:
    """All points of the charts, in one long table, under a shared time range.

    The range is half-open.  It limits the single dates of datasets that have a
    ``date``, before any grouping or row limit; others stay whole.
    """
    parts = []
    for chart in charts:
        rows = datasets[chart.dataset]
        if "date" in rows.columns:
            rows = in_range(rows, *time_range, "date")
        points = time_series(rows, chart.time, chart.metric, chart.aggregate, chart.grain, chart.series,
                             limit=chart.row_limit, metric_name="value")
        series = F.col(chart.series) if chart.series else F.lit(None)
        parts.append(points.select(F.lit(chart.name).alias("chart"), F.col("time").cast("string").alias("x"),
                                   series.cast("string").alias("series"), F.col("value").cast("double").alias("value")))
    return reduce(DataFrame.unionByName, parts)


def daily_rainfall_mean(rain: DataFrame, since: str = DASHBOARD_SINCE) -> DataFrame:
    """Mean valid rainfall over stations for each day since ``since``."""
    return daily_valid_mean(rain.select("date", "rainfall_amt_total"), "rainfall_amt_total", since)


def daily_temperature_mean(temp: DataFrame, since: str = DASHBOARD_SINCE) -> DataFrame:
    """Mean valid daily mean temperature over stations for each day since ``since``."""
    return daily_valid_mean(temp.select("date", "dbt_mean"), "dbt_mean", since)


def daily_rainfall_chart(daily_mean: DataFrame, limit: int = 1000) -> DataFrame:
    """Daily SUM of the daily mean, keeping the wettest ``limit`` days."""
    out = time_series(daily_mean, "date", "avg", "sum", "day", limit=limit, metric_name="sum_avg")
    return out.select(F.col("time").alias("date"), "sum_avg")


def weekly_temperature_chart(daily_mean: DataFrame, limit: int = 1000) -> DataFrame:
    """Weekly AVG of daily means (days weigh equally), keeping the ``limit`` warmest weeks."""
    out = time_series(daily_mean, "date", "avg", "avg", "week", limit=limit,
                      metric_name="avg_avg")
    return out.select(F.col("time").alias("week"), "avg_avg")


def ssta_chart(sst_index: DataFrame, limit: int = 10000) -> DataFrame:
    """Daily SUM of the anomaly of the stored index, keeping the ``limit`` largest."""
    out = time_series(sst_index, "date", "ssta", "sum", "day", limit=limit, metric_name="sum_ssta")
    return out.select(F.col("time").alias("date"), "sum_ssta")


def monthly_releases(sites: DataFrame) -> DataFrame:
    """Dwellings reached per release month (``yyyymm``) and premise type."""
    dated = sites.filter(F.col("release_date").isNotNull())
    return (dated.groupBy(yyyymm("release_date").alias("release_time"), "premise_type")
            .agg(F.sum("total_dwelling").cast("bigint").alias("ndwellings")))


def release_pivot_chart(monthly: DataFrame, limit: int = 100,
                        premise_types: Sequence[str] = PREMISE_TYPES) -> DataFrame:
    """The ``limit`` largest month-type values, one column per premise type."""
    kept = top_by_metric(monthly, "ndwellings", limit, ["release_time", "premise_type"])
    wide = kept.groupBy("release_time").pivot("premise_type", list(premise_types)).agg(
        F.first("ndwellings"))
    return wide.select("release_time", *[F.col(p).cast("bigint") for p in premise_types])


def weekly_station_rain_chart(rain: DataFrame, since: str = DASHBOARD_SINCE,
                              limit: int = 1000) -> DataFrame:
    """Weekly rainfall totals per station (long form), the ``limit`` largest."""
    valid = rain.filter(F.col("rainfall_amt_total").isNotNull()
                        & ~F.isnan("rainfall_amt_total"))
    out = time_series(valid, "date", "rainfall_amt_total", "sum", "week", series="station_id",
                      time_range=(since, None), limit=limit, metric_name="value")
    return out.select(F.col("time").alias("week"), "station_id", "value")

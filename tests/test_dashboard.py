"""Charts from their definition files, and the filters and pivot of the shared chart query."""

from __future__ import annotations

from pyspark.sql import functions as F

from vectorwatch.plans import jobs
from vectorwatch.plans import reports as R


def points(df, x, value):
    return sorted((str(r[x]), r[value]) for r in df.collect())


def test_dashboard_without_a_range_has_the_rows_of_the_single_charts(spark, sf001):
    found = jobs.dashboard_refresh(spark, sf001, None).cache()
    for name, single, x, value in (("Daily Rainfall", jobs.daily_rainfall_chart, "date", "sum_avg"),
                                   ("Temperature", jobs.weekly_temperature_chart, "week", "avg_avg"),
                                   ("SSTA", jobs.ssta_chart, "date", "sum_ssta")):
        assert points(found.filter(F.col("chart") == name), "x", "value") == points(single(spark, sf001), x, value)
    releases = {(r.x, r.series): r.value for r in found.filter("chart LIKE 'Release%'").collect()}
    wide = jobs.release_pivot_chart(spark, sf001).collect()
    assert releases and releases == {(str(r.release_time), kind): r[kind] for r in wide for kind in R.PREMISE_TYPES
                                     if r[kind] is not None} | {k: v for k, v in releases.items() if k[1] is None}


def test_a_range_limits_single_dates(spark, sf001):
    found = jobs.dashboard_refresh(spark, sf001, ("2023-01-04", "2023-01-10"))
    weeks = points(found.filter("chart = 'Temperature'"), "x", "value")
    daily = jobs.daily_temperature_mean(spark, sf001).filter("date >= '2023-01-04' AND date < '2023-01-10'")
    means = daily.groupBy(F.trunc("date", "week").alias("x")).agg(F.avg("avg").alias("value"))
    assert [w for w, _ in weeks] == ["2023-01-02", "2023-01-09"]
    assert all(abs(a[1] - b[1]) < 1e-9 for a, b in zip(weeks, points(means, "x", "value")))
    assert found.filter("chart LIKE 'Release%'").count() > 0


def test_filters_and_pivot_of_the_chart_query(spark):
    rows = spark.sql("""SELECT * FROM VALUES (date'2023-01-02', 'a', 1), (date'2023-01-03', 'a', 2), (date'2023-01-03', 'b', 5),
                        (date'2023-01-09', 'b', 7), (date'2023-01-09', 'c', 9) AS t (day, kind, n)""")
    wide = R.time_series(rows, "day", "n", grain="week", series="kind", series_values=["a", "b"],
                         filters=[F.col("kind") != "c", F.col("n") > 1]).orderBy("time")
    assert [(str(r.time), r.a, r.b) for r in wide.collect()] == [("2023-01-02", 2, 5), ("2023-01-09", None, 7)]

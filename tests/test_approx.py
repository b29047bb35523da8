"""Approximate queries against exact brute-force answers."""

from __future__ import annotations

import math

from helpers import duck

from vectorwatch.plans import cases, jobs


def test_distinct_postals_within_tolerance(spark, sf001):
    got = {(r.year, r.eweek): (r.cases, r.postals)
           for r in jobs.weekly_distinct_postals_approx(spark, sf001).collect()}
    exact = duck(sf001).sql(
        "SELECT isoyear(onset_date), week(onset_date), count(DISTINCT case_id), "
        "count(DISTINCT postal) FROM case_records WHERE onset_date IS NOT NULL "
        "AND postal IS NOT NULL GROUP BY ALL").fetchall()
    assert len(got) == len(exact)
    for y, w, cases, postals in exact:
        gc, gp = got[(y, w)]
        assert gc == cases
        assert abs(gp - postals) <= 0.06 * postals + 1e-9


def test_more_records_are_dealt_to_more_tasks(spark, monkeypatch):
    """5,000 made-up records of 2,500 cases, at most 500 records a task."""
    monkeypatch.setattr(cases, "CASES_PER_TASK", 500)
    records = spark.range(5000).selectExpr("concat('E', id % 2500) AS case_id", "DATE '2023-01-04' AS onset_date", "id % 7 AS postal")
    counted = cases.weekly_distinct_postals(records)
    assert ", 10), REPARTITION_BY_NUM" in counted._jdf.queryExecution().executedPlan().toString()
    assert [tuple(row) for row in counted.collect()] == [(2023, 1, 2500, 7)]


def test_rain_quantiles_rank_within_one_percent(spark, sf001):
    rows = duck(sf001).sql(
        "SELECT station_id, list(rainfall_amt_total ORDER BY rainfall_amt_total) FROM rain_obs "
        "WHERE rainfall_amt_total > 0 AND NOT isnan(rainfall_amt_total) GROUP BY 1").fetchall()
    amounts = dict(rows)
    got = jobs.station_rain_quantiles_approx(spark, sf001).collect()
    assert sorted(r.station_id for r in got) == sorted(amounts)
    for r in got:
        vals = amounts[r.station_id]
        n = len(vals)
        assert r.wet_days == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            # Some rank held by the value lies within 1% of n of the exact rank.
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1

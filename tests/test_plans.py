"""Plan checks: filters and column pruning reach the Parquet scan; no Python in hot paths."""

from __future__ import annotations

from vectorwatch.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_scan_prunes_columns_and_pushes_range(spark, sf001):
    plan = _plan(jobs.weekly_mean_temperature(spark, sf001))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date," in plan
    assert "ReadSchema: struct<date:date,dbt_max:double>" in plan


def test_training_set_is_native(spark, sf001):
    training = jobs.national_set(spark, sf001)
    training.collect()  # adaptive execution settles the joins while it runs
    plan = _plan(training)
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "BroadcastHashJoin" in plan


def test_case_joins_aggregate_before_joining(spark, sf001):
    plan = _plan(jobs.sector_weekly_cases(spark, sf001))
    assert "Python" not in plan
    assert plan.count("HashAggregate") >= 4

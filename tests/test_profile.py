"""The column profile of the case line list."""

from __future__ import annotations

from vectorwatch.plans import cases


def test_profile_shuffles_each_column_by_itself(spark):
    # Made-up cases with nulls and a repeated row.
    rows = spark.createDataFrame(
        [("E1", None, None, "D1", "HDB", 10), ("E1", None, None, "D1", "HDB", 10), ("E2", "C", None, None, "hdb ", 9)],
        "case_id string, cluster_id string, onset_date date, serotype string, residential string, postal long")
    profile = cases.column_profile(rows)
    assert sorted(map(tuple, profile.collect())) == [
        ("case_id", 3, 0, 2, "E2"), ("cluster_id", 3, 2, 1, "C"), ("onset_date", 3, 3, 0, None),
        ("postal", 3, 0, 2, "10"), ("residential", 3, 0, 2, "hdb "), ("serotype", 3, 1, 1, "D1")]
    # One aggregation of all columns would send every row once per column, with all columns in it.
    assert "Expand" not in profile._jdf.queryExecution().optimizedPlan().toString()
    assert [r["rows"] for r in cases.column_profile(rows.limit(0)).collect()] == [0] * 6

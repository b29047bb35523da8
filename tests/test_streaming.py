"""Streams and keyed loads: restarts, replays and reruns insert nothing twice."""

from __future__ import annotations

import os
import tempfile

from helpers import assert_same

from vectorwatch.operators import cleaning as C
from vectorwatch.plans import ingest as I
from vectorwatch.plans import ingest_sql, jobs
from vectorwatch.sources import store
from vectorwatch.sources.tables import read_table
from vectorwatch.streaming import ingest as S


def _split_files(spark, df, folder, parts):
    """Land ``df`` as ``parts`` Parquet files, in reverse order of landing."""
    chunks = df.randomSplit([1.0] * parts, seed=7)
    for k, chunk in enumerate(reversed(chunks)):
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"part{k:02d}"))
    return [os.path.join(folder, f"part{k:02d}") for k in range(parts)]


def test_rain_stream_with_restart_equals_batch_load(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="run-")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    batch = read_table(spark, sf001, "rain_batch")
    # Land the rows in two waves; the second wave repeats one file (a file landed twice).
    staged = os.path.join(scratch, "staged")
    parts = _split_files(spark, batch, staged, 4)
    stored = os.path.join(scratch, "store")
    archive = read_table(spark, sf001, "rain_obs")

    def land(paths):
        for p in paths:
            for name in os.listdir(p):
                if name.endswith(".parquet"):
                    os.link(os.path.join(p, name),
                            os.path.join(landing, f"{os.path.basename(p)}-{len(os.listdir(landing))}-{name}"))

    land(parts[:2])
    S.ingest_weather_stream(spark, landing, batch.schema, stored, archive, "rain",
                            file_glob="*.parquet", max_files_per_trigger=1)
    land(parts[2:] + parts[:1])
    out = S.ingest_weather_stream(spark, landing, batch.schema, stored, archive, "rain",
                                  file_glob="*.parquet", max_files_per_trigger=1)
    assert_same(out.select(*I.RAIN_COLUMNS), sf001, ingest_sql.RAINFALL_CONSOLIDATION_SQL)
    landed = spark.read.schema(batch.schema).parquet(landing)
    expected = C.parse_rain_batch(landed).filter("date is null").count()
    assert S.dropped_null_dates(spark, stored) == expected


def test_case_count_stream_resumes(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="run-")
    landing = os.path.join(scratch, "landing")
    records = read_table(spark, sf001, "case_records")
    a, b = records.randomSplit([1.0, 1.0], seed=3)
    a.write.parquet(os.path.join(landing, "a"))
    out_dir = os.path.join(scratch, "counts")
    S.run_case_count_stream(spark, os.path.join(landing, "*"), records.schema, out_dir,
                            max_files_per_trigger=2)
    b.write.parquet(os.path.join(landing, "b"))
    out = S.run_case_count_stream(spark, os.path.join(landing, "*"), records.schema, out_dir,
                                  max_files_per_trigger=2)
    assert_same(out, sf001, ingest_sql.CASE_STREAM_WEEKLY_COUNTS_SQL)


def test_keyed_load_rerun_inserts_nothing(spark, sf001):
    first = jobs.rainfall_consolidation(spark, sf001).count()
    again = jobs.rainfall_consolidation(spark, sf001).count()
    assert first == again
    stored = tempfile.mkdtemp(prefix="run-")
    rows = read_table(spark, sf001, "release_sites")
    report1 = I.load_sites(spark, rows, stored)
    report2 = I.load_sites(spark, rows, stored)
    assert report1.counts["inserted"] > 0 and report2.counts["inserted"] == 0
    assert report2.counts["skipped"] == report1.counts["inserted"]


def test_publish_replaces_previous_version(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    store.publish(spark.range(3), folder)
    store.publish(spark.range(5), folder)
    assert store.read_published(spark, folder).count() == 5


def test_load_reports_are_kept(spark, sf001):
    stored = tempfile.mkdtemp(prefix="run-")
    archive = read_table(spark, sf001, "rain_obs")
    parsed = C.parse_rain_batch(read_table(spark, sf001, "rain_batch"))
    report = I.consolidate_weather(spark, parsed, stored, archive, I.RAIN_COLUMNS,
                                   ["rainfall_amt_total", "rainfall_duration_min"], "rainfall")
    kept = {r.measure: r.value for r in store.read_published(spark, f"{stored}/_reports").collect()}
    assert kept["dropped_null_date"] == parsed.filter("date is null").count()
    assert kept["inserted"] + kept["skipped"] == C.first_row_per_key(C.dated_rows(parsed)).count()
    assert report.counts == kept

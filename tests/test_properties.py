"""Properties: series runs equal separate runs; results ignore partitioning."""

from __future__ import annotations

from helpers import normalized_rows
from pyspark.sql import functions as F

from vectorwatch.plans import features as feat
from vectorwatch.plans import jobs
from vectorwatch.sources.tables import read_table


def test_per_station_run_equals_separate_runs(spark, sf001):
    temp = read_table(spark, sf001, "temp_obs")
    rain = read_table(spark, sf001, "rain_obs")
    many_t = feat.temperature_anomaly_feature(temp, by=("station_id",))
    many_r = feat.dry_day_feature(rain, by=("station_id",))
    for sid in [r[0] for r in temp.select("station_id").distinct().limit(3).collect()]:
        alone = feat.temperature_anomaly_feature(temp.filter(F.col("station_id") == sid))
        grouped = many_t.filter(F.col("station_id") == sid).drop("station_id")
        assert normalized_rows(alone.collect()) == normalized_rows(grouped.collect())
    for sid in [r[0] for r in rain.select("station_id").distinct().limit(3).collect()]:
        alone = feat.dry_day_feature(rain.filter(F.col("station_id") == sid))
        grouped = many_r.filter(F.col("station_id") == sid).drop("station_id")
        assert normalized_rows(alone.collect()) == normalized_rows(grouped.collect())


def test_training_set_ignores_partitioning(spark, sf001):
    base = normalized_rows(jobs.national_set(spark, sf001).collect())
    from vectorwatch.plans import training as T
    from vectorwatch.operators import serotypes as sero
    from vectorwatch.sources.sst_text import parse_index_lines

    def shuffled(name):
        return read_table(spark, sf001, name).repartition(13, F.rand(5))

    again = T.national_training_set(
        shuffled("temp_obs"), shuffled("rain_obs"), parse_index_lines(shuffled("sst_lines")),
        sero.serotype_weekly(sero.case_table(shuffled("case_records"))), shuffled("population"))
    assert normalized_rows(again.collect()) == base

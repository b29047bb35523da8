"""Keyed loads: nothing new to add, interrupted appends and rows without a key."""

from __future__ import annotations

import datetime as dt
import os

from vectorwatch.operators.cleaning import repeated_key_rows
from vectorwatch.sources import store

DAY = dt.date(2023, 1, 2)
SCHEMA = "station_id string, date date, amount double"


def test_first_batch_without_new_keys_keeps_the_table_readable(spark, tmp_path):
    table = str(tmp_path / "t")
    rows = spark.createDataFrame([("S1", DAY, 1.0)], SCHEMA)
    store.ensure_seeded(spark, table, rows)
    assert store.insert_new_keys(spark, rows, table, ["station_id", "date"]) == {"inserted": 0, "skipped": 1}
    assert store.read_keyed(spark, table).count() == 1


def test_interrupted_first_append_is_read_as_nothing(spark, tmp_path):
    table = str(tmp_path / "t")
    store.ensure_seeded(spark, table, spark.createDataFrame([("S1", DAY, 1.0)], SCHEMA))
    os.makedirs(f"{table}/appends/_temporary/0")
    assert store.read_keyed(spark, table).count() == 1


def test_rows_without_a_station_are_inserted_once(spark, tmp_path):
    table = str(tmp_path / "t")
    store.ensure_seeded(spark, table, spark.createDataFrame([("S1", DAY, 1.0)], SCHEMA))
    batch = spark.createDataFrame([(None, DAY, 2.0)], SCHEMA)
    for inserted in (1, 0):
        assert store.insert_new_keys(spark, batch, table, ["station_id", "date"])["inserted"] == inserted
    assert store.read_keyed(spark, table).count() == 2


def test_repeated_rows_without_a_station_are_listed(spark):
    rows = spark.createDataFrame([(None, DAY, 1.0), (None, DAY, 2.0), ("S1", DAY, 1.0)], SCHEMA)
    found = repeated_key_rows(rows, ["amount"]).collect()
    assert [(r.station_id, r.key_rows, r.distinct_values) for r in found] == [(None, 2, 2)] * 2


def test_archive_is_read_in_place(spark, tmp_path):
    table, keys = str(tmp_path / "t"), ["station_id", "date"]
    archive = spark.createDataFrame([("S1", DAY, 1.0)], SCHEMA)
    batch = spark.createDataFrame([("S1", DAY, 5.0), ("S2", DAY, 2.0)], SCHEMA)
    for inserted in (1, 0):
        assert store.insert_new_keys(spark, batch, table, keys, sort_col="date", archive=archive)["inserted"] == inserted
    # The archive changes later: new values show, and its own S2 replaces the one that was loaded.
    changed = spark.createDataFrame([("S1", DAY, 7.0), ("S2", DAY, 8.0), ("S3", DAY, 9.0)], SCHEMA)
    for rows, amounts in ((archive, [1.0, 2.0]), (changed, [7.0, 8.0, 9.0])):
        assert sorted(r.amount for r in store.read_keyed(spark, table, rows, keys).collect()) == amounts

"""Daily sums kept between refreshes.  Stations and readings are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from vectorwatch.plans import daily_sums

DAYS = [dt.date(2023, 1, d) for d in range(1, 6)]


def add_file(rows, folder, kind):
    schema = {"obs": "station_id string, date date, rainfall_amt_total double, rainfall_duration_min double",
              "batch": "file_name string, row_no bigint, station_code string, date_text string, "
                       "amount_text string, duration_text string"}[kind]
    SparkSession.active().createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(folder))


def landed(day, station, amount):
    return ("Weekly Rain 20230101-20230107.csv", 1, station, f"{day.day}/{day.month}/{day.year}", amount, None)


@pytest.fixture
def tables(spark, tmp_path):
    archive, batch = tmp_path / "rain_obs.parquet", tmp_path / "rain_batch.parquet"
    add_file([("S1", DAYS[0], 1.5, None), ("S2", DAYS[0], float("nan"), None), ("S1", DAYS[1], None, None)], archive, "obs")
    add_file([landed(DAYS[0], "S1", "9"), landed(DAYS[2], "S1", "2")], batch, "batch")

    def refreshed():
        days = daily_sums.refresh(spark, daily_sums.RAINFALL, str(archive), str(batch), str(tmp_path / "stored"))
        return {r.date.day: (r.total, r.readable) for r in days.collect()}
    return archive, batch, refreshed


FIRST = {1: (1.5, 1), 2: (None, 0), 3: (2.0, 1)}


def spoil(folder: Path) -> None:
    """Make the files of a folder unreadable, but leave their size and time of change."""
    for file in folder.glob("*.parquet"):
        stat = file.stat()
        file.write_bytes(bytes(stat.st_size))
        os.utime(file, ns=(stat.st_atime_ns, stat.st_mtime_ns))


def test_later_refreshes_read_only_new_files(tables):
    archive, batch, refreshed = tables
    assert refreshed() == FIRST
    spoil(archive), spoil(batch)
    assert refreshed() == FIRST
    add_file([("S3", DAYS[0], 4.0, None), ("S3", DAYS[4], 0.0, None)], archive, "obs")
    assert refreshed() == FIRST | {1: (5.5, 2), 5: (0.0, 1)}


def test_landed_station_days_count_once(tables):
    _, batch, refreshed = tables
    refreshed()
    add_file([landed(DAYS[2], "S1", "7"), landed(DAYS[2], "S2", "3"), landed(DAYS[3], "S1", "n/a")], batch, "batch")
    for _ in range(2):
        assert refreshed() == FIRST | {3: (5.0, 2), 4: (None, 0)}


def test_archive_replaces_what_was_loaded(tables):
    archive, _, refreshed = tables
    refreshed()
    add_file([("S1", DAYS[2], 8.0, None)], archive, "obs")
    assert refreshed() == FIRST | {3: (8.0, 1)}


def test_changed_files_are_summed_afresh(tables):
    archive, _, refreshed = tables
    refreshed()
    for file in archive.glob("*.parquet"):
        os.rename(file, file.with_name("renamed.parquet"))
    add_file([("S9", DAYS[1], 6.0, None)], archive, "obs")
    assert refreshed() == FIRST | {2: (6.0, 1)}


def test_interrupted_refresh_is_made_up_for(tables, monkeypatch):
    _, batch, refreshed = tables
    refreshed()
    add_file([landed(DAYS[3], "S1", "4")], batch, "batch")
    with monkeypatch.context() as broken, pytest.raises(OSError):
        def stop(*_):
            raise OSError("stopped")
        broken.setattr(daily_sums.store, "publish", stop)
        refreshed()
    assert refreshed() == FIRST | {4: (4.0, 1)}

"""Sums of station readings per day, kept between refreshes.

A refresh loads the landed files it has not seen and adds their new station-days, and
those of new archive files, to the stored sums.  Earlier station-days are read again
only as keys, in the range of dates that landed.  The sums and the list of files they
cover are one published table, so a refresh that is stopped half-way is made up for by
the next one, and nothing counts twice.

Everything is summed afresh when a file that the sums cover has changed or gone, or
when a new archive file holds station-days that were loaded before: the archive's
readings then take the place of the loaded ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorwatch.functions.parsing import nan_to_null
from vectorwatch.operators import cleaning as C
from vectorwatch.plans import history
from vectorwatch.plans import ingest as I
from vectorwatch.sources import store


@dataclass(frozen=True)
class Readings:
    """One kind of weather: how its landed rows are read, and the reading that is summed."""

    parse: Callable[[DataFrame], DataFrame]
    columns: Sequence[str]
    values: Sequence[str]
    summed: str


RAINFALL = Readings(C.parse_rain_batch, I.RAIN_COLUMNS, history.RAIN_VALUES, "rainfall_amt_total")
TEMPERATURE = Readings(C.parse_temp_batch, I.TEMP_COLUMNS, history.TEMP_VALUES, "dbt_max")


def _files(spark: SparkSession, path: str) -> dict[tuple, str]:
    """Paths of the files below ``path``, by path, size and time of change; their content is not read."""
    if not store.path_exists(spark, path):
        return {}
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select("path", "length", F.unix_micros("modificationTime").alias("changed")))
    return {tuple(r): r.path for r in found.collect()}


def _station_days(spark: SparkSession, files: Iterable[str], columns: Sequence[str]) -> DataFrame:
    schema = ", ".join(f"{c} {I.WEATHER_TYPES[c]}" for c in columns)
    files = list(files)
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)


def _stored_sums(spark: SparkSession, sums_dir: str) -> tuple[DataFrame | None, set[tuple]]:
    """The sums of the last refresh and the files they cover."""
    if store.current_version(spark, sums_dir) is None:
        return None, set()
    table = store.read_published(spark, sums_dir)
    covered = table.filter("file IS NOT NULL").select("file.*").collect()
    return table.filter("file IS NULL").drop("file"), {tuple(r) for r in covered}


def refresh(spark: SparkSession, kind: Readings, archive_path: str, landed_path: str, stored_dir: str) -> DataFrame:
    """Load what landed; ``date``, ``total`` and the number of ``readable`` readings of every day.

    ``total`` is NULL on a day without a readable reading.  ``stored_dir`` keeps the
    station-days loaded from landed files, and the sums.
    """
    sums_dir, loads = f"{stored_dir}/_daily_sums", f"{stored_dir}/appends"
    archive_files, landed_files, loaded = (_files(spark, p) for p in (archive_path, landed_path, loads))
    sums, covered = _stored_sums(spark, sums_dir)
    new_archive = archive_files.keys() - covered
    if not covered <= {*archive_files, *landed_files, *loaded}:
        sums, covered = None, set()
    elif covered and new_archive and loaded:
        old = _station_days(spark, loaded.values(), history.KEYS)
        if not old.join(_station_days(spark, (archive_files[f] for f in new_archive), history.KEYS),
                        history.KEYS, "left_semi").isEmpty():
            sums, covered = None, set()

    new_landed = [path for file, path in landed_files.items() if file not in covered]
    if new_landed:
        landed = kind.parse(spark.read.parquet(*new_landed)).filter("station_id IS NOT NULL AND date IS NOT NULL")
        batch = history.one_per_station_day(landed.withColumn("generation", F.lit(2)), kind.values)
        store.insert_new_keys(spark, I.by_year(batch, kind.columns), stored_dir, history.KEYS, partition_col="year",
                              sort_col="date", archive=I.by_year(spark.read.parquet(archive_path), kind.columns))
        loaded = _files(spark, loads)

    if sums is None:
        added = I.read_weather_store(spark, stored_dir, spark.read.parquet(archive_path), kind.columns)
    else:
        new = [path for file, path in {**archive_files, **loaded}.items() if file not in covered]
        if not new and not new_landed:
            return sums
        added = _station_days(spark, new, ["date", kind.summed])
    reading = nan_to_null(kind.summed)
    days = added.groupBy("date").agg(F.sum(reading).alias("total"), F.count(reading).alias("readable"))
    if sums is not None:
        days = days.unionByName(sums).groupBy("date").agg(F.sum("total").alias("total"),
                                                          F.sum("readable").alias("readable"))
    files = spark.createDataFrame([(f,) for f in {**archive_files, **landed_files, **loaded}],
                                  "file struct<path: string, length: bigint, changed: bigint>")
    store.publish(days.unionByName(files, allowMissingColumns=True), sums_dir)
    return _stored_sums(spark, sums_dir)[0]

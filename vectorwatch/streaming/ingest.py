"""Structured Streaming ingestion of landed rows into the stored keyed tables.

Landed weather rows arrive as a stream of Parquet files in any order and in any
number of micro-batches.  Each micro-batch is parsed, rows without a
resolvable date are counted and dropped, and the best row per station-day
within the batch (smallest ``(file_name, row_no)``) is appended, tagged with
the batch id, to a *candidates* table.  Appends are idempotent in effect: a
micro-batch replayed after a failure appends the same rows again, and the
stored table keeps the minimum per key over all candidates, which duplicates
do not change.  The stream's checkpoint keeps the offsets, so a restart
resumes where it stopped without losing or re-reading input.

The stored table is the archive, read where it lies, plus, for every station-day the
archive lacks, the best candidate.

Weekly case counts keep per-(week, case id) deduplication state in the
streaming state store and emit updated counts per week; each batch's updates
are appended with the batch id, and the latest count per week is the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorwatch.functions.weeks import iso_week, iso_year
from vectorwatch.operators import cleaning as C
from vectorwatch.plans import ingest as I
from vectorwatch.sources import store

KEYS = ["station_id", "date"]


def _candidates_dir(stored_dir: str) -> str:
    return f"{stored_dir}/_stream/candidates"


def _drops_dir(stored_dir: str) -> str:
    return f"{stored_dir}/_stream/dropped_null_dates"


def weather_batch_writer(stored_dir: str, parse, columns: list[str]):
    """``foreachBatch`` function appending the batch's best rows per key."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            _write(batch, batch_id)
        finally:
            batch.unpersist()

    def _write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse(batch)
        dropped = parsed.filter(F.col("date").isNull()).agg(F.count(F.lit(1)).alias("rows"))
        (dropped.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("append").parquet(_drops_dir(stored_dir)))
        dated = C.dated_rows(parsed)
        if dated.filter(F.col("station_id").isNull()).limit(1).count():
            raise ValueError("a landed row has a NULL or empty station")
        best = C.first_row_per_key(dated)
        out = I.conform(best, ["file_name", "row_no", *columns],
                        {**I.WEATHER_TYPES, "file_name": "string", "row_no": "bigint"})
        (out.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("append").parquet(_candidates_dir(stored_dir)))

    return write


def _reader(spark: SparkSession, source_schema, file_glob: str | None,
            max_files_per_trigger: int | None):
    reader = spark.readStream.schema(source_schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader


def start_weather_stream(spark: SparkSession, source_dir: str, source_schema, stored_dir: str,
                         parse, columns: list[str], checkpoint: str,
                         file_glob: str | None = None,
                         max_files_per_trigger: int | None = None):
    """Start (or resume) the stream over landed Parquet files in ``source_dir``
    (those matching ``file_glob``); returns the query."""
    rows = _reader(spark, source_schema, file_glob, max_files_per_trigger).parquet(source_dir)
    return (rows.writeStream.foreachBatch(weather_batch_writer(stored_dir, parse, columns))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def stored_weather(spark: SparkSession, stored_dir: str, archive: DataFrame, columns: list[str]) -> DataFrame:
    """The archive, read in place, plus the best candidate of every station-day it lacks."""
    archive = I.conform(archive, columns, I.WEATHER_TYPES)
    cand_dir = _candidates_dir(stored_dir)
    if not store.path_exists(spark, cand_dir):
        return archive
    cands = spark.read.parquet(cand_dir).drop("batch_id")
    best = C.first_row_per_key(cands).select(*columns)
    new = best.join(archive.select(*KEYS), KEYS, "left_anti")
    return archive.unionByName(new)


def dropped_null_dates(spark: SparkSession, stored_dir: str) -> int:
    """Rows dropped for a NULL date, counted once per micro-batch id."""
    path = _drops_dir(stored_dir)
    if not store.path_exists(spark, path):
        return 0
    per_batch = spark.read.parquet(path).groupBy("batch_id").agg(F.max("rows").alias("rows"))
    return int(per_batch.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0])


def ingest_weather_stream(spark: SparkSession, source_dir: str, source_schema,
                          stored_dir: str, archive: DataFrame, kind: str,
                          file_glob: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream to the end of the available input and return the stored table."""
    parse, columns = ((C.parse_rain_batch, I.RAIN_COLUMNS) if kind == "rain"
                      else (C.parse_temp_batch, I.TEMP_COLUMNS))
    query = start_weather_stream(spark, source_dir, source_schema, stored_dir, parse, columns,
                                 f"{stored_dir}/_stream/checkpoint", file_glob,
                                 max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return stored_weather(spark, stored_dir, archive, columns)


# ------------------------------------------------------------------- cases


def _counts_dir(out_dir: str) -> str:
    return f"{out_dir}/weekly_counts"


def start_case_count_stream(spark: SparkSession, source_dir: str, source_schema, out_dir: str,
                            file_glob: str | None = None,
                            max_files_per_trigger: int | None = None):
    """Running distinct case counts per ISO onset week, with restartable state.

    No watermark: late rows with old onset dates must still update their week,
    so the deduplication state keeps every (week, case id) seen; it lives in
    the checkpointed state store.
    """
    reader = _reader(spark, source_schema, file_glob, max_files_per_trigger)
    rows = reader.parquet(source_dir).filter(F.col("onset_date").isNotNull())
    keyed = rows.select(iso_year("onset_date").alias("year"),
                        iso_week("onset_date").alias("eweek"), "case_id")
    counts = (keyed.dropDuplicates(["year", "eweek", "case_id"])
              .groupBy("year", "eweek").agg(F.count(F.lit(1)).alias("cases")))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("append").parquet(_counts_dir(out_dir)))

    return (counts.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", f"{out_dir}/_checkpoint")
            .trigger(availableNow=True).start())


def weekly_case_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest count of every week emitted so far."""
    updates = spark.read.parquet(_counts_dir(out_dir))
    latest = updates.groupBy("year", "eweek").agg(
        F.max_by("cases", "batch_id").alias("cases"))
    return latest.select(F.col("year").cast("int"), F.col("eweek").cast("int"),
                         F.col("cases").cast("bigint"))


def run_case_count_stream(spark: SparkSession, source_dir: str, source_schema, out_dir: str,
                          file_glob: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    query = start_case_count_stream(spark, source_dir, source_schema, out_dir, file_glob,
                                    max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return weekly_case_counts(spark, out_dir)

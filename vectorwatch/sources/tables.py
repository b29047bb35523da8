"""Stored tables: reads by name from a folder of Parquet tables.

Each surveillance table is one Parquet dataset ``<folder>/<name>.parquet``.
Reads are lazy, so filters and column selections of the jobs reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SURVEILLANCE_TABLES = (
    "rain_obs", "temp_obs", "rain_batch", "temp_batch", "sst_lines",
    "release_sites", "case_records", "population",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """A table's path as a pattern, which a stream reads whether it is one file or a folder of them."""
    return table_path(tables_dir, name)[:-1] + "[t]"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table by name."""
    return spark.read.parquet(table_path(tables_dir, name))

"""Stored tables: versioned publishes and keyed, append-only loads.

Nothing here deletes files.  A *published* table is replaced by writing a new
version folder next to the old ones; readers take the newest version whose
write committed (``_SUCCESS`` present), so a reader never sees a half-written
table and a failed write leaves the previous version current.  A *keyed*
table only ever grows by appends of keys it lacks, so rerunning a load after a
failure inserts nothing twice.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "v-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``, sorted; none when it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def _versions(spark: SparkSession, table_dir: str) -> list[str]:
    return [n for n in list_folders(spark, table_dir) if n.startswith(VERSION_PREFIX)]


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest committed version of a published table, if any."""
    for name in reversed(_versions(spark, table_dir)):
        path = f"{table_dir.rstrip('/')}/{name}"
        if committed(spark, path):
            return path
    return None


def publish(df: DataFrame, table_dir: str, fmt: str = "parquet",
            options: dict | None = None, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as the new current version of a table; returns its path."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{table_dir.rstrip('/')}/{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_published(spark: SparkSession, table_dir: str, fmt: str = "parquet",
                   schema: str | None = None, options: dict | None = None) -> DataFrame:
    path = current_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def publish_and_read(df: DataFrame, table_dir: str) -> DataFrame:
    """Publish a table and return its read-back (which also cuts the lineage)."""
    path = publish(df, table_dir)
    return df.sparkSession.read.parquet(path)


def ensure_seeded(spark: SparkSession, table_dir: str, seed: DataFrame,
                  partition_by: Sequence[str] = ()) -> None:
    """Create a keyed table from ``seed`` when it does not exist yet.

    The seed is written to a version folder and only a committed seed counts,
    so a seed interrupted half-way is written afresh on the next run.
    """
    if current_version(spark, table_dir) is None:
        publish(seed, table_dir, partition_by=partition_by)


def _same_keys(keys: Sequence[str]):
    """Equality with the columns of :func:`_renamed_keys`; NULL keys match each other."""
    return reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])


def _renamed_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.select(*[F.col(k).alias(f"_of_{k}") for k in keys]).distinct()


def appended_rows(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """Every committed append, read with the table's schema: a load that had nothing
    to add, or was interrupted, leaves a folder without any file to infer one from."""
    appends = f"{table_dir.rstrip('/')}/appends"
    if not path_exists(spark, appends):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(appends)


def read_keyed(spark: SparkSession, table_dir: str, archive: DataFrame | None = None,
               keys: Sequence[str] = ()) -> DataFrame:
    """A keyed table: what it started from plus every committed append.

    It starts from its seed or, when ``archive`` is given, from those rows where
    they lie.  An archive may change later: its rows then take the place of
    appended ones with the same ``keys``.
    """
    if archive is None:
        seed = current_version(spark, table_dir)
        if seed is None:
            raise FileNotFoundError(f"keyed table {table_dir} does not exist")
        stored = spark.read.parquet(seed)
        return stored.unionByName(appended_rows(spark, table_dir, stored.schema))
    added = appended_rows(spark, table_dir, archive.schema)
    # The appended keys are few next to the archive's, so they are what is sent around.
    replaced = _renamed_keys(archive.join(_renamed_keys(added, keys), _same_keys(keys), "left_semi"), keys)
    return archive.unionByName(added.join(replaced, _same_keys(keys), "left_anti"))


def insert_new_keys(spark: SparkSession, batch: DataFrame, table_dir: str, keys: Sequence[str],
                    partition_col: str | None = None, sort_col: str | None = None,
                    archive: DataFrame | None = None) -> dict:
    """Append the batch rows whose key the stored table lacks; leave the rest alone.

    ``batch`` must hold at most one row per key.  Appends are partitioned by
    ``partition_col`` and sorted by ``sort_col``, a key: then only stored rows in
    the batch's range of it are read.  ``archive`` holds stored rows that lie
    elsewhere.  Returns ``{"inserted": n, "skipped": m}``.
    """
    if archive is None:
        stored = read_keyed(spark, table_dir)
    else:
        stored = archive.unionByName(appended_rows(spark, table_dir, archive.schema))
    if sort_col:
        low, high = batch.agg(F.min(sort_col), F.max(sort_col)).first()
        stored = stored.filter(F.col(sort_col).between(F.lit(low), F.lit(high)))
    known = _renamed_keys(stored, keys).withColumn("_stored", F.lit(True))
    marked = batch.join(known, _same_keys(keys), "left").select(*batch.columns, "_stored")
    obs = Observation("keyed_insert")
    observed = marked.observe(
        obs,
        F.count_if(F.col("_stored").isNull()).alias("inserted"),
        F.count_if(F.col("_stored").isNotNull()).alias("skipped"))
    new_rows = observed.filter(F.col("_stored").isNull()).drop("_stored")
    order = [c for c in (partition_col, sort_col) if c]
    if order:
        new_rows = new_rows.sortWithinPartitions(*order)
    writer = new_rows.write.mode("append")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(f"{table_dir.rstrip('/')}/appends")
    metrics = obs.get
    return {"inserted": int(metrics.get("inserted", 0) or 0),
            "skipped": int(metrics.get("skipped", 0) or 0)}


def check_unique_keys(df: DataFrame, keys: Sequence[str], what: str) -> None:
    """Raise when a batch has a NULL key or a key on two rows."""
    bad_null = F.lit(False)
    for k in keys:
        bad_null = bad_null | F.col(k).isNull()
    nulls = df.filter(bad_null).limit(1).count()
    if nulls:
        raise ValueError(f"{what}: NULL key in batch")
    repeats = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).count()
    if repeats:
        raise ValueError(f"{what}: repeated key in batch")

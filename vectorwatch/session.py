"""Session settings and the shared store folder.

Jobs that must persist a table (a keyed load, a published training set, a
stream's progress) write below one *store root*.  On a cluster that root is the
shared folder named by ``spark.checkpoint.dir`` (or ``spark.vectorwatch.store.dir``
when the store should live elsewhere); it is read from the running session and
never invented here, because a machine-local folder would not survive the loss
of an executor or of the driver host.
"""

from __future__ import annotations

import hashlib
import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

STORE_CONF = "spark.vectorwatch.store.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "vectorwatch", extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, ANSI, adaptive execution."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    value = sc.getConf().get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        current = sc.getCheckpointDir()
    except Exception:
        current = None
    if current:
        # setCheckpointDir appends a per-application folder; keep its parent so
        # that stores survive restarts of the application.
        return os.path.dirname(current.rstrip("/"))
    return None


def store_root(spark: SparkSession) -> str:
    """The shared folder below which jobs keep their stored tables."""
    explicit = spark.conf.get(STORE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = _checkpoint_dir(spark)
    if not base and spark.sparkContext.master.startswith("local"):
        # A single-machine session (tests, a laptop) with nothing configured:
        # a fresh scratch folder is shared by construction.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        base = _checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir (or "
            f"{STORE_CONF}) to a folder every executor and the driver can reach")
    return base.rstrip("/") + "/vectorwatch_store"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once below the shared store and read back.

    Unlike ``checkpoint``, this gives the optimizer the real size.  A loop that
    joins its own last result would otherwise square the estimate in every step,
    until planning takes longer than running.
    """
    path = f"{store_root(df.sparkSession)}/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dataset_tag(tables_dir: str) -> str:
    """A stable folder name for the store of one input folder.

    Stores are namespaced by their input so that loads from different inputs
    never mix, while a rerun over the same input finds its earlier state.
    """
    norm = tables_dir.rstrip("/")
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    base = os.path.basename(norm) or "tables"
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in base)
    return f"{safe}-{digest}"


def job_store(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The store folder of one job over one input folder."""
    return f"{store_root(spark)}/{job}/{dataset_tag(tables_dir)}"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark context).

    Jobs with pandas functions (``mapInPandas``, ``applyInPandas``) run library
    code on executors; the package is zipped once on the driver and shipped
    with ``addPyFile``, as for any PySpark dependency.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="vectorwatch-pkg-")
    archive = shutil.make_archive(os.path.join(out_dir, "vectorwatch"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="vectorwatch")
    sc.addPyFile(archive)
    _SHIPPED.add(key)

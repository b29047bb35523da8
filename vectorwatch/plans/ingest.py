"""Loads from landed files into the stored keyed tables.

A load parses the landed rows, drops what cannot be keyed (and reports it),
keeps one row per key by a fixed priority and appends only the keys the stored
table lacks.  Stored rows are never rewritten, so a rerun, or a restart after
a failure, inserts nothing twice.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vectorwatch.functions import parsing as P
from vectorwatch.operators import cleaning as C
from vectorwatch.operators import serotypes as sero
from vectorwatch.sources import store

RAIN_COLUMNS = ["station_id", "date", "rainfall_amt_total", "rainfall_duration_min"]
TEMP_COLUMNS = ["station_id", "date", "dbt_max", "dbt_min", "dbt_mean", "rh_max", "rh_min",
                "rh_mean"]
SITE_KEYS = ["postal", "premise_type", "sector_id", "release_date"]


@dataclass
class LoadReport:
    """What a load did: counts plus the paths of any side tables it wrote."""

    counts: dict = field(default_factory=dict)
    side_tables: dict = field(default_factory=dict)

    def publish(self, spark: SparkSession, stored_dir: str) -> str:
        """Keep the counts next to the stored table, one version per load."""
        rows = [(k, int(v)) for k, v in sorted(self.counts.items())]
        df = spark.createDataFrame(rows, "measure string, value bigint")
        path = store.publish(df.coalesce(1), f"{stored_dir}/_reports")
        self.side_tables["report"] = path
        return path


# ---------------------------------------------------------------- weather


def conform(df: DataFrame, columns: list[str], types: dict[str, str]) -> DataFrame:
    """Select canonical columns in order, adding absent ones as typed NULLs."""
    present = set(df.columns)
    return df.select(*[F.col(c).cast(types[c]) if c in present
                       else F.lit(None).cast(types[c]).alias(c) for c in columns])


WEATHER_TYPES = {"station_id": "string", "date": "date", "rainfall_amt_total": "double",
                 "rainfall_duration_min": "double", "dbt_max": "double", "dbt_min": "double",
                 "dbt_mean": "double", "rh_max": "double", "rh_min": "double",
                 "rh_mean": "double"}


def batch_to_load(parsed: DataFrame, columns: list[str]) -> tuple[DataFrame, Observation]:
    """Rows with a resolvable date, one per station-day by (file_name, row_no).

    The returned observation counts the rows dropped for a NULL date once the
    result has been computed by an action.
    """
    obs = Observation("dropped_null_dates")
    counted = parsed.observe(obs, F.count_if(F.col("date").isNull()).alias("dropped_null_date"),
                             F.count(F.lit(1)).alias("batch_rows"))
    best = C.first_row_per_key(C.dated_rows(counted))
    return conform(best, columns, WEATHER_TYPES), obs


def _require_stations(rows: DataFrame, what: str) -> None:
    if rows.filter(F.col("station_id").isNull()).limit(1).count():
        raise ValueError(f"{what}: a landed row has a NULL or empty station")


def consolidate_weather(spark: SparkSession, parsed: DataFrame, stored_dir: str, archive: DataFrame,
                        columns: list[str], value_cols: list[str], what: str) -> LoadReport:
    """Append landed station-days that neither ``archive`` nor earlier loads hold.

    The archive is read in place, and only in the batch's range of dates.  Every
    batch row whose station-day repeats is written to a side table before
    deduplication.
    """
    report = LoadReport()
    dated = C.dated_rows(parsed)
    _require_stations(dated, what)
    repeats_dir = f"{stored_dir}/_audit/repeated_keys"
    repeats = C.repeated_key_rows(dated, value_cols)
    report.side_tables["repeated_keys"] = store.publish(repeats, repeats_dir)
    batch, obs = batch_to_load(parsed, columns)
    batch = batch.withColumn("year", F.year("date"))
    counts = store.insert_new_keys(spark, batch, stored_dir, ["station_id", "date"], partition_col="year",
                                   sort_col="date", archive=by_year(archive, columns))
    report.counts.update(counts)
    report.counts.update({k: int(v) for k, v in obs.get.items()})
    report.publish(spark, stored_dir)
    return report


def by_year(archive: DataFrame, columns: list[str]) -> DataFrame:
    """Archive rows in the stored table's columns."""
    return conform(archive, columns, WEATHER_TYPES).withColumn("year", F.year("date"))


def read_weather_store(spark: SparkSession, stored_dir: str, archive: DataFrame,
                       columns: list[str]) -> DataFrame:
    """The archive plus every station-day loaded since."""
    stored = store.read_keyed(spark, stored_dir, by_year(archive, columns), ["station_id", "date"])
    return conform(stored, columns, WEATHER_TYPES)


def keyed_upsert_report(first_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Per batch station-day: insert or skip, the stored amount and whether it differs.

    Equality is NULL-safe and NaN equals NaN, as in Spark's comparison rules.
    """
    keys = ["station_id", "date"]
    st = stored.select(*keys, F.col("rainfall_amt_total").alias("stored_amt"),
                       F.lit(True).alias("_present"))
    joined = first_rows.select(*keys, "rainfall_amt_total").join(st, keys, "left")
    present = F.col("_present").isNotNull()
    return joined.select(
        *keys,
        F.when(present, F.lit("skip")).otherwise(F.lit("insert")).alias("action"),
        "rainfall_amt_total",
        F.when(present, F.col("stored_amt")).alias("stored_amt"),
        F.when(present, ~F.col("rainfall_amt_total").eqNullSafe(F.col("stored_amt")))
        .alias("differs"),
    )


# ------------------------------------------------------------ release sites


def normalize_sites(rows: DataFrame) -> DataFrame:
    """Typed release-site rows, repeats kept; invalid release dates become NULL."""
    out = rows.select(
        "workbook", "row_no", F.col("postal").cast("bigint"), "premise_type", "sector_id",
        P.iso_date_text("release_date_text").alias("release_date"),
        F.col("total_dwelling").cast("int"))
    valid = F.lit(True)
    for k in SITE_KEYS:
        valid = valid & F.col(k).isNotNull()
    return out.withColumn("valid", valid)


def rollup_sites(normalized: DataFrame, keep_unreleased: bool = False) -> DataFrame:
    """Dwellings summed per workbook and site key; an all-NULL sum is 0.

    Rows with a NULL postal, premise type or sector are dropped; a NULL
    release date drops the row too unless ``keep_unreleased``.
    """
    required = ["postal", "premise_type", "sector_id"] + ([] if keep_unreleased
                                                           else ["release_date"])
    kept = normalized
    for k in required:
        kept = kept.filter(F.col(k).isNotNull())
    return (kept.groupBy("workbook", *SITE_KEYS)
            .agg(F.coalesce(F.sum("total_dwelling"), F.lit(0)).cast("bigint")
                 .alias("total_dwelling")))


def site_table(rows: DataFrame) -> DataFrame:
    """The site table: one row per postal code over all workbooks."""
    groups = rollup_sites(normalize_sites(rows))
    return groups.select("postal", "sector_id", "premise_type", "release_date", "total_dwelling")


def check_one_row_per_postal(sites: DataFrame) -> None:
    if sites.groupBy("postal").count().filter(F.col("count") > 1).limit(1).count():
        raise ValueError("release sites: a postal code falls in two site groups")


def load_sites(spark: SparkSession, rows: DataFrame, stored_dir: str) -> LoadReport:
    """Create the site table if absent and insert the postal codes it lacks."""
    sites = site_table(rows)
    check_one_row_per_postal(sites)
    empty = spark.createDataFrame([], sites.schema)
    store.ensure_seeded(spark, stored_dir, empty)
    counts = store.insert_new_keys(spark, sites, stored_dir, ["postal"])
    report = LoadReport(counts=counts)
    report.publish(spark, stored_dir)
    return report


# ------------------------------------------------------------------ cases


def load_cases(spark: SparkSession, records: DataFrame, stored_dir: str) -> LoadReport:
    """Insert consistent case ids the stored case table lacks; quarantine conflicts.

    Conflicting rows are published to a side table; repeated rows are counted.
    """
    resolved = sero.resolve_cases(records).persist()
    try:
        counts = resolved.agg(
            F.coalesce(F.sum(F.when(F.col("consistent"), F.col("rows") - 1)), F.lit(0)).alias("repeated"),
            F.count_if(~F.col("consistent")).alias("quarantined")).first()
        q_path = store.publish(sero.conflicting_rows(records, resolved), f"{stored_dir}/_quarantine")
        cases = resolved.filter("consistent").select(*sero.CASE_COLUMNS)
        store.ensure_seeded(spark, stored_dir, spark.createDataFrame([], cases.schema))
        ins = store.insert_new_keys(spark, cases, stored_dir, ["case_id"])
    finally:
        resolved.unpersist()
    report = LoadReport(counts={**ins, "repeated": int(counts["repeated"]),
                                "quarantined": int(counts["quarantined"])})
    report.side_tables["quarantine"] = q_path
    report.publish(spark, stored_dir)
    return report

"""Case line-list normalisation and the dominant-strain feature.

The dominant-strain logic is expressed with windows over weekly rows (no Python
loop): rank strains per week, collect the tied leaders, carry the previous
week's single leader through one tied week, flag switches and count seven days
per row since the last switch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vectorwatch.functions.parsing import cluster_number, serotype_list, strain_code, strain_number
from vectorwatch.functions.weeks import iso_week, iso_year, week_monday
from vectorwatch.operators.aggregates import in_range
from vectorwatch.operators.windows import series_window

CASE_COLUMNS = ["case_id", "cluster_id", "date", "serotype", "residential", "postal"]


def normalize_case_rows(records: DataFrame) -> DataFrame:
    """Exported attribute rows to typed case rows (one output row per input row)."""
    return records.select(
        F.col("case_id"),
        cluster_number("cluster_id").alias("cluster_id"),
        F.col("onset_date").alias("date"),
        serotype_list("serotype").alias("serotype"),
        F.col("residential"),
        F.col("postal").cast("bigint").alias("postal"),
    )


def resolve_cases(records: DataFrame) -> DataFrame:
    """One row per case id: its values, ``rows`` (raw rows) and ``consistent``.

    Exact repeats count once; an id whose normalised rows still differ is not
    consistent, and its values mean nothing.  Rows are compared by a 64-bit hash,
    and every column is carried on its own, so a query shuffles only the columns
    that it uses, combined map-side.
    """
    norm = normalize_case_rows(records)
    values = CASE_COLUMNS[1:]
    # Hashing skips NULLs, so the hash also takes in which values are missing.
    row = F.xxhash64(*values, *[F.col(c).isNull() for c in values])
    return norm.withColumn("row", row).groupBy("case_id").agg(
        *[F.max(c).alias(c) for c in values], F.count(F.lit(1)).alias("rows"),
        (F.min("row") == F.max("row")).alias("consistent"))


def case_table(records: DataFrame) -> DataFrame:
    """The keyed case table: one row per case id whose rows agree."""
    return resolve_cases(records).filter("consistent").select(*CASE_COLUMNS)


def conflicting_rows(records: DataFrame, resolved: DataFrame) -> DataFrame:
    """Distinct normalised rows of the case ids that ``resolved`` finds inconsistent."""
    conflicts = resolved.filter("NOT consistent").select("case_id")
    return normalize_case_rows(records).join(conflicts, "case_id", "left_semi").distinct()


def serotype_weekly(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per Monday-start week and strain: strain count, total and typed cases.

    A case counts once per distinct strain.  A week with cases but no typed
    case has one row with a NULL strain and count 0.  The cases are first counted
    per week and set of strains; both sides of the join come from these counts.
    """
    sets = (cases.filter(F.col("date").isNotNull())
            .groupBy(*by, week_monday("date").alias("week"), F.array_distinct("serotype").alias("strains"))
            .agg(F.count(F.lit(1)).alias("n")))
    weekly = sets.groupBy(*by, "week").agg(
        F.sum("n").alias("cases_total"),
        F.coalesce(F.sum(F.when(F.size("strains") > 0, F.col("n"))), F.lit(0)).alias("cases_serotyped"))
    strains = (sets.select(*by, "week", "n", F.explode("strains").alias("k"))
               .groupBy(*by, "week", "k").agg(F.sum("n").alias("serotype_count")))
    joined = weekly.join(strains, [*by, "week"], "left")
    return joined.select(
        *by,
        F.col("week").alias("date"),
        F.when(F.col("k").isNotNull(), strain_code("k")).alias("serotype_strain"),
        F.coalesce("serotype_count", F.lit(0)).cast("bigint").alias("serotype_count"),
        F.col("cases_total").cast("bigint"),
        F.col("cases_serotyped").cast("bigint"),
    )


def tied_leading_strains(weekly: DataFrame, start=None, end=None,
                         by: Sequence[str] = ()) -> DataFrame:
    """Per week, the sorted strains sharing the highest count (NULL counts rank first)."""
    typed = in_range(weekly, start, end).filter(F.col("serotype_strain").isNotNull())
    # max() skips NULL while a NULL count ranks first, so a week with any NULL
    # count has the NULL-count strains as its leaders.
    per_week = typed.groupBy(*by, "date").agg(
        F.max("serotype_count").alias("top"),
        F.count_if(F.col("serotype_count").isNull()).alias("null_counts"))
    ranked = typed.join(per_week, [*by, "date"])
    leads = ranked.filter(
        F.when(F.col("null_counts") > 0, F.col("serotype_count").isNull())
        .otherwise(F.col("serotype_count") == F.col("top")))
    return (leads.groupBy(*by, "date")
            .agg(F.array_sort(F.collect_set(strain_number("serotype_strain"))).alias("leaders"))
            .withColumn("n_leaders", F.size("leaders").cast("int")))


def dominant_strain(leaders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Dominant set after the carry-over tie rule, and whether it switched.

    On a tie, the previous week's *unedited* leaders carry when they were a
    single strain that is among the tied ones; so a leader carries for one
    tied week only.
    """
    w = series_window(by, ["date"])
    prev = F.lag("leaders", 1).over(w)
    carry = ((F.size("leaders") >= 2) & prev.isNotNull() & (F.size(prev) == 1)
             & F.array_contains("leaders", F.try_element_at(prev, F.lit(1))))
    dom = leaders.withColumn("dominant", F.when(carry, prev).otherwise(F.col("leaders")))
    switched = ~F.col("dominant").eqNullSafe(F.lag("dominant", 1).over(w))
    return dom.select(*by, "date", "dominant", switched.alias("switched"))


def days_since_switch(dominant: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """0 on a switch row, then 7 more per row whatever the calendar gap."""
    w = series_window(by, ["date"])
    rn = F.row_number().over(w)
    with_rn = dominant.withColumn("rn", rn)
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    last = F.max(F.when(F.col("switched"), F.col("rn"))).over(running)
    out = with_rn.withColumn("days_since_switch", (7 * (F.col("rn") - last)).cast("int"))
    return out.select(*by, iso_year("date").alias("year"), iso_week("date").alias("eweek"),
                      "date", "days_since_switch")


def weekly_case_target(weekly: DataFrame, start=None, end=None,
                       by: Sequence[str] = ()) -> DataFrame:
    """Total cases per ISO week of the week's Monday, taken once per week."""
    rows = in_range(weekly, start, end)
    per_week = rows.groupBy(*by, "date").agg(F.max("cases_total").alias("cases"))
    return per_week.select(*by, iso_year("date").alias("year"), iso_week("date").alias("eweek"),
                           F.col("cases").cast("bigint"))

"""Case line-list analytics: epidemic curve, clusters, residences, sectors, sites.

Joins of cases to sites first reduce cases to counts per postal code (and week
or day), so a postal code or cluster holding a large share of all cases is
combined map-side before any shuffle and the join sees at most one row per
postal and period.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vectorwatch.functions.parsing import strip_ws
from vectorwatch.functions.weeks import iso_week, iso_year, week_monday

CASE_RECORD_COLUMNS = ["case_id", "cluster_id", "onset_date", "serotype", "residential", "postal"]
# Records whose case ids one task tells apart: about 100 MB of them.
CASES_PER_TASK = 500_000


def daily_case_counts(cases: DataFrame, after: str = "2019-01-01") -> DataFrame:
    """Cases per onset date strictly after ``after``."""
    dated = cases.filter(F.col("date") > F.lit(after).cast("date"))
    return dated.groupBy("date").agg(F.count(F.lit(1)).alias("ncases"))


def cluster_case_counts(cases: DataFrame) -> DataFrame:
    """Size, span, spread and typed cases of every cluster."""
    clustered = cases.filter(F.col("cluster_id").isNotNull())
    return clustered.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("cases"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_distinct("postal").alias("postals"),
        F.count_if(F.size("serotype") > 0).alias("typed"))


def case_residence_profile(cases: DataFrame) -> DataFrame:
    """Cases per normalised residence type and calendar year."""
    res = F.upper(strip_ws("residential"))
    return cases.groupBy(F.when(res != "", res).alias("residence"),
                         F.year("date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("cases"))


def column_profile(records: DataFrame) -> DataFrame:
    """Rows, NULLs, distinct values and maximum of every case-record column.

    Each column is reduced to its distinct values and their numbers of rows by itself,
    so nothing else is shuffled; maxima of numbers compare as numbers and are rendered
    as plain decimals, dates as ``yyyy-MM-dd``.
    """
    types, value, n = dict(records.dtypes), F.col("value"), F.col("n")
    parts = []
    for c in CASE_RECORD_COLUMNS:
        values = records.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        top = F.date_format(F.max(value), "yyyy-MM-dd") if types[c] == "date" else F.max(value).cast("string")
        parts.append(values.agg(F.coalesce(F.sum(n), F.lit(0)).alias("rows"),
                                F.coalesce(F.sum(F.when(value.isNull(), n)), F.lit(0)).alias("nulls"),
                                F.count(value).alias("distinct_values"), top.alias("max_value"))
                     .select(F.lit(c).alias("column_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def weekly_distinct_postals(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact distinct cases and approximate distinct postal codes per onset week.

    The postal count is a HyperLogLog++ sketch with relative standard error
    ``rsd``.  It has an aggregation of its own: together with the exact count, Spark
    would shuffle a sketch per case instead of one per week and task.  Cases are dealt
    out before they are told apart, to more tasks the more records there are, so the
    memory of a task does not grow with the table.
    """
    week = ["year", "eweek"]
    rows = (records.filter(F.col("onset_date").isNotNull() & F.col("postal").isNotNull())
            .select(iso_year("onset_date").alias("year"), iso_week("onset_date").alias("eweek"), "case_id", "postal"))
    tasks = math.ceil(records.count() / CASES_PER_TASK) or 1
    cases = rows.repartition(tasks, *week, "case_id").groupBy(*week).agg(F.count_distinct("case_id").alias("cases"))
    return cases.join(rows.groupBy(*week).agg(F.approx_count_distinct("postal", rsd).alias("postals")), week)


def sector_weekly_cases(cases: DataFrame, sites: DataFrame) -> DataFrame:
    """Weekly cases per release sector, through the site of each case's postal."""
    dated = cases.filter(F.col("date").isNotNull() & F.col("postal").isNotNull())
    per_postal = dated.groupBy("postal", iso_year("date").alias("year"),
                               iso_week("date").alias("eweek")).agg(
        F.count(F.lit(1)).alias("cases"),
        F.count_if(F.size("serotype") > 0).alias("typed"))
    joined = per_postal.join(sites.select("postal", "sector_id"), "postal", "inner")
    return joined.groupBy("sector_id", "year", "eweek").agg(
        F.sum("cases").cast("bigint").alias("cases"),
        F.sum("typed").cast("bigint").alias("typed"))


def release_site_case_counts(cases: DataFrame, sites: DataFrame, days: int = 364) -> DataFrame:
    """Cases at each released site's postal in the ``days`` before and after release.

    Cases are first reduced to counts per (postal, date); the equi-join on
    postal then meets at most one row per postal and day, and the date window
    is a filter on the joined rows.
    """
    released = sites.filter(F.col("release_date").isNotNull())
    per_day = (cases.filter(F.col("date").isNotNull() & F.col("postal").isNotNull())
               .groupBy("postal", "date").agg(F.count(F.lit(1)).alias("n")))
    joined = released.select("postal", "release_date").distinct().join(per_day, "postal", "inner")
    before = ((F.col("date") >= F.date_sub("release_date", days))
              & (F.col("date") < F.col("release_date")))
    after = ((F.col("date") >= F.col("release_date"))
             & (F.col("date") < F.date_add("release_date", days)))
    windowed = joined.filter(before | after).groupBy("postal", "release_date").agg(
        F.sum(F.when(before, F.col("n")).otherwise(0)).alias("cases_before"),
        F.sum(F.when(after, F.col("n")).otherwise(0)).alias("cases_after"))
    out = released.join(windowed, ["postal", "release_date"], "left")
    return out.select(
        "postal", "premise_type", "release_date", F.col("total_dwelling").cast("bigint"),
        F.coalesce("cases_before", F.lit(0)).cast("bigint").alias("cases_before"),
        F.coalesce("cases_after", F.lit(0)).cast("bigint").alias("cases_after"))


def sector_release_exposure(cases: DataFrame, groups: DataFrame, first_day: str = "2010-01-01",
                            last_day: str = "2024-12-31") -> DataFrame:
    """Per sector and ISO week: dwellings and cases where releases had begun, and elsewhere.

    ``groups`` are release-site groups, never released ones included.  A site is a
    postal code of a sector, and counts as released from the first Monday on or
    after its earliest release date.  Weeks without cases are included.
    """
    sites = groups.groupBy("sector_id", "postal").agg(
        F.sum("total_dwelling").alias("dwellings"), F.min("release_date").alias("release_date"))
    first, last = (week_monday(F.lit(day).cast("date")) for day in (first_day, last_day))
    begins = F.when(F.col("release_date").isNotNull(),
                    F.greatest(first, week_monday(F.date_add("release_date", 6))))
    begun = sites.groupBy("sector_id", begins.alias("monday")).agg(F.sum("dwellings").alias("begun"))
    weeks = (sites.groupBy("sector_id").agg(F.sum("dwellings").alias("dwellings"))
             .withColumn("monday", F.explode(F.sequence(first, last, F.expr("INTERVAL 7 DAYS")))))
    so_far = F.sum("begun").over(Window.partitionBy("sector_id").orderBy("monday"))
    exposed = (weeks.join(begun, ["sector_id", "monday"], "left")
               .withColumn("released", F.coalesce(so_far, F.lit(0))))
    per_postal = (cases.filter(F.col("date").isNotNull() & F.col("postal").isNotNull())
                  .groupBy("postal", week_monday("date").alias("monday")).agg(F.count(F.lit(1)).alias("n")))
    is_released = F.coalesce(F.col("release_date") <= F.col("monday"), F.lit(False))
    counts = per_postal.join(sites, "postal").groupBy("sector_id", "monday").agg(
        F.sum(F.when(is_released, F.col("n"))).alias("cases_released"),
        F.sum(F.when(~is_released, F.col("n"))).alias("cases_other"))
    return exposed.join(counts, ["sector_id", "monday"], "left").select(
        "sector_id", iso_year("monday").alias("year"), iso_week("monday").alias("eweek"),
        F.col("released").alias("dwellings_released"), (F.col("dwellings") - F.col("released")).alias("dwellings_other"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("cases_released", "cases_other")])

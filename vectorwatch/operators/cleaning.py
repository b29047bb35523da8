"""Parsing, deduplication and audits of landed weather rows.

Landed weekly files arrive as text rows ``(file_name, row_no, ...)``.  These
operators type them, repair ambiguous dates from the range in the file name,
pick one row per station-day by a fixed priority and report what a load would
drop or skip.  Every step is a projection or a hash aggregation, so they scale
with the number of rows and never gather a station or file in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorwatch.functions import parsing as P

RAIN_VALUES = {"rainfall_amt_total": "amount_text", "rainfall_duration_min": "duration_text"}
TEMP_VALUES = {"dbt_max": "max_text", "dbt_min": "min_text", "dbt_mean": "mean_text",
               "rh_mean": "rh_mean_text"}


def _with_range(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"range_start": P.file_range_start("file_name"),
                             "range_end": P.file_range_end("file_name")})


def parse_batch(rows: DataFrame, values: dict[str, str]) -> DataFrame:
    """Typed station-day readings, one per landed row (repeats kept)."""
    r = _with_range(rows)
    return r.select(
        "file_name", "row_no",
        P.station_id("station_code").alias("station_id"),
        P.repaired_date("date_text", "range_start", "range_end").alias("date"),
        *[P.decimal_text(src).alias(dst) for dst, src in values.items()],
    )


def parse_rain_batch(rows: DataFrame) -> DataFrame:
    return parse_batch(rows, RAIN_VALUES)


def parse_temp_batch(rows: DataFrame) -> DataFrame:
    return parse_batch(rows, TEMP_VALUES)


def date_repair(rows: DataFrame, source: str) -> DataFrame:
    """Each landed row with its file range, resolved date and the rule used."""
    r = _with_range(rows)
    return r.select(
        F.lit(source).alias("source"), "file_name", "row_no", "date_text",
        "range_start", "range_end",
        P.repaired_date("date_text", "range_start", "range_end").alias("date"),
        P.repair_rule("date_text", "range_start", "range_end").alias("rule"),
    )


def null_date_audit(repaired: DataFrame) -> DataFrame:
    """Per landed file: rows, unresolved dates, and why they are unresolved."""
    unresolved = F.col("date").isNull()
    readable = P.readable_slash_date("date_text")
    return repaired.groupBy("source", "file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(unresolved).alias("null_dates"),
        F.count_if(unresolved & readable).alias("out_of_range"),
        F.count_if(unresolved & ~readable).alias("unreadable"),
    )


def first_row_per_key(parsed: DataFrame, keys: Sequence[str] = ("station_id", "date"),
                      priority: Sequence[str] = ("file_name", "row_no")) -> DataFrame:
    """One row per key: the smallest ``priority`` tuple wins.

    A single hash aggregation of ``min(struct(priority..., values...))`` keeps
    the winning row; it combines map-side, so a key repeated on many rows is
    reduced before the shuffle.  Rows tied on the whole priority are identical
    landed rows, so any of them is the same row.
    """
    values = [c for c in parsed.columns if c not in keys and c not in priority]
    best = F.min(F.struct(*[F.col(c) for c in (*priority, *values)])).alias("best")
    return parsed.groupBy(*keys).agg(best).select(*keys, "best.*")


def dated_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("date").isNotNull())


def repeated_key_rows(parsed: DataFrame, value_cols: Sequence[str],
                      keys: Sequence[str] = ("station_id", "date")) -> DataFrame:
    """Every row whose key occurs on two or more rows, with the key's row count
    and its number of distinct value tuples (NULL equal to NULL)."""
    per_value = parsed.groupBy(*keys, *value_cols).agg(F.count(F.lit(1)).alias("n"))
    per_key = (per_value.groupBy(*keys)
               .agg(F.sum("n").alias("key_rows"), F.count(F.lit(1)).alias("distinct_values"))
               .filter(F.col("key_rows") > 1))
    # NULL keys count as equal, so repeated rows without a station are listed too.
    repeated = per_key.select(*[F.col(k).alias(f"_of_{k}") for k in keys], "key_rows", "distinct_values")
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])
    others = [c for c in parsed.columns if c not in keys]
    return parsed.join(repeated, same).select(*keys, *others, "key_rows", "distinct_values")


def identical_rows(rows: DataFrame) -> DataFrame:
    """One row per distinct row, all columns compared as written, with its copies."""
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))


def key_validation(table: DataFrame, table_name: str, keys: Sequence[str],
                   measures: Sequence[str], min_max: tuple[str, str] | None) -> DataFrame:
    """Violation counts of the key and value rules of a stored weather table.

    One aggregation grouped by key computes per-key counts of every row rule
    (combined map-side), and a second, global one sums them; a key's rows are
    repeated when the key (not NULL) has more than one row.
    """
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    nan_any = F.lit(False)
    all_null = F.lit(True)
    for m in measures:
        nan_any = nan_any | F.coalesce(F.isnan(m), F.lit(False))
        all_null = all_null & F.col(m).isNull()
    rules = {"null_key": null_key, "nan_value": nan_any, "null_value": all_null}
    if min_max is not None:
        lo, hi = min_max
        rules["min_above_max"] = P.valid_measure(lo) & P.valid_measure(hi) & (F.col(lo) > F.col(hi))
    per_key = table.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.max(null_key).alias("key_is_null"),
        *[F.count_if(c).alias(name) for name, c in rules.items()])
    repeated = F.when((F.col("n") > 1) & ~F.col("key_is_null"), F.col("n"))
    totals = per_key.agg(
        F.coalesce(F.sum("null_key"), F.lit(0)).alias("null_key"),
        F.coalesce(F.sum(repeated), F.lit(0)).alias("repeated_key"),
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in rules if name != "null_key"])
    names = totals.columns
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    long = totals.selectExpr(f"stack({len(names)}, {stack}) as (`check`, violations)")
    return long.select(F.lit(table_name).alias("table_name"), "check",
                       F.col("violations").cast("bigint"))


def drop_repeated_header(rows: DataFrame, columns: Sequence[str], row_col: str = "row_no") -> DataFrame:
    """Drop a file's first row (number 1) when it is a repeated header line.

    It is taken for a header when any of its text cells contains ``date`` in any
    case; later rows are always kept.
    """
    cells = F.array(*[F.lower(F.col(c).cast("string")) for c in columns])
    header = (F.col(row_col) == 1) & F.exists(cells, lambda x: x.contains("date"))
    return rows.filter(~F.coalesce(header, F.lit(False)))

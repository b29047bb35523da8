"""Daily and weekly aggregations over station readings.

Station-day rows are reduced to days or ISO weeks with hash aggregation, which
combines map-side before the shuffle, so a station or day holding a large share
of rows never reaches one task whole.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorwatch.functions.parsing import nan_to_null, valid_measure
from vectorwatch.functions.weeks import iso_week, iso_year

DateLike = str | _dt.date


def in_range(df: DataFrame, start: DateLike | None, end: DateLike | None,
             col: str = "date") -> DataFrame:
    """Half-open ``start <= col < end``; a ``None`` bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(str(start)).cast("date"))
    if end is not None:
        cond = cond & (F.col(col) < F.lit(str(end)).cast("date"))
    return df.filter(cond)


def weekly_mean(df: DataFrame, value: str, out: str, by: Sequence[str] = (),
                date_col: str = "date") -> DataFrame:
    """Mean of a reading over all station-days of each ISO week (NaN skipped)."""
    return (df.groupBy(*by, iso_year(date_col).alias("year"), iso_week(date_col).alias("eweek"))
            .agg(F.avg(nan_to_null(value)).alias(out)))


def weekly_mean_of_days(days: DataFrame, out: str) -> DataFrame:
    """:func:`weekly_mean` from each day's ``total`` and number of ``readable`` readings."""
    return (days.groupBy(iso_year("date").alias("year"), iso_week("date").alias("eweek"))
            .agg(F.try_divide(F.sum("total"), F.sum("readable")).alias(out)))


def daily_total(df: DataFrame, value: str = "rainfall_amt_total", by: Sequence[str] = (),
                date_col: str = "date") -> DataFrame:
    """Sum of readable values per day and the day's row count.

    ``rain_total`` is NULL when no row of the day is readable.
    """
    return (df.groupBy(*by, F.col(date_col).alias("date"))
            .agg(F.sum(nan_to_null(value)).alias("rain_total"),
                 F.count(F.lit(1)).alias("station_rows")))


def weekly_dry_days(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Days per ISO week whose total is 0 or NULL; days without rows are absent."""
    dry = F.col("rain_total").isNull() | (F.col("rain_total") == 0)
    return (daily.groupBy(*by, iso_year("date").alias("year"), iso_week("date").alias("eweek"))
            .agg(F.count_if(dry).cast("int").alias("dry_days")))


def daily_valid_mean(df: DataFrame, value: str, since: DateLike | None,
                     date_col: str = "date") -> DataFrame:
    """Mean of valid (neither NULL nor NaN) readings per day from ``since`` on."""
    rows = in_range(df, since, None, date_col).filter(valid_measure(value))
    return rows.groupBy(F.col(date_col).alias("date")).agg(F.avg(value).alias("avg"))

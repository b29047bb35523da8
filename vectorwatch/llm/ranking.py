"""Running totals that never put a whole group into one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[Column],
                  value: Column, name: str) -> DataFrame:
    """``rows`` with ``name``: the sum of ``value`` over the rows of the same keys that come before.

    Rows are ordered by ``bucket`` and then ``order``.  Only the rows of one
    bucket meet in a task; what lies before a bucket comes from a small table of
    sums.  Keys may be null.
    """
    parted = [*keys, "_bucket"]
    rows = rows.withColumn("_bucket", bucket)
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = (rows.groupBy(*parted).agg(F.sum(value).alias("_sum"))
            .select(*[F.col(k).alias(f"_of_{k}") for k in parted],
                    F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    inside = Window.partitionBy(*parted).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = rows.withColumn("_within", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in parted])
    placed = within.join(sums, same).withColumn(name, F.col("_before") + F.col("_within"))
    return placed.select(*rows.columns[:-1], name)

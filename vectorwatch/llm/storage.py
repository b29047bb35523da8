"""Intermediate results that survive the loss of executors, and joins that keep hot keys apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorwatch.session import store_root


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the session's shared checkpoint folder."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if configured:
            spark.sparkContext.setCheckpointDir(configured)
        else:
            store_root(spark)
    return df.checkpoint()


def dealt_anew(sums: DataFrame, *keys: str) -> DataFrame:
    """``sums`` (grouped by ``keys``) dealt out so that a join on the keys shuffles both its sides.

    Without this the join takes over the grouping's partitions, and adaptive
    execution could not split the rows that one hot key has on the other side.
    """
    return sums.repartition(F.xxhash64(*keys))

"""Token totals by source, language and tokenizer version, kept up to date by deltas.

A batch of changes is summed to signed differences: an insert adds its tokens, a
delete takes them away, and a revision adds the new count less the old one.  The
differences are stored once under the batch's name; a batch that is applied
again, after a failure or by mistake, changes nothing.  Totals are the sum over
all stored batches and never need the documents again.

Odd rows: a missing source or language is a group of its own, missing counts are
0, and an empty batch is stored as such.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorwatch.sources.store import current_version, list_folders, publish

GROUPS = ("source", "lang", "tokenizer")
SCHEMA = "source string, lang string, tokenizer string, documents bigint, tokens bigint"


def differences(changes: DataFrame) -> DataFrame:
    """Signed sums of ``changes``: the groups, ``action`` (insert, delete or revise), ``tokens``, ``old_tokens``.

    A delete states the document's count in ``old_tokens``, a revision both.
    """
    documents = F.when(F.col("action") == "insert", 1).when(F.col("action") == "delete", -1).otherwise(0)
    added = F.when(F.col("action") != "delete", F.coalesce("tokens", F.lit(0))).otherwise(0)
    removed = F.when(F.col("action") != "insert", F.coalesce("old_tokens", F.lit(0))).otherwise(0)
    return changes.groupBy(*GROUPS).agg(F.sum(documents).cast("long").alias("documents"),
                                        F.sum(added - removed).cast("long").alias("tokens"))


def apply_batch(changes: DataFrame, rollup_dir: str, batch: str) -> bool:
    """Store a batch's differences unless the batch is there already; says whether it was new."""
    folder = f"{rollup_dir.rstrip('/')}/{batch}"
    if current_version(changes.sparkSession, folder):
        return False
    publish(differences(changes), folder)
    return True


def totals(spark: SparkSession, rollup_dir: str) -> DataFrame:
    """``documents`` and ``tokens`` of every group that has any."""
    folders = [current_version(spark, f"{rollup_dir.rstrip('/')}/{name}") for name in list_folders(spark, rollup_dir)]
    stored = spark.read.schema(SCHEMA).parquet(*filter(None, folders))
    return (stored.groupBy(*GROUPS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .filter("documents != 0 OR tokens != 0"))

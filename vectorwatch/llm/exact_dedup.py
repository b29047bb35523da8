"""Exact deduplication of whole texts with DataFrame operations only.

Texts are grouped by a 128-bit content hash together with the text itself, so
hash aggregation compares the bytes of every group and two different texts with
one hash stay apart.  The aggregation combines copies before the shuffle, so a
text that a third of all rows repeat costs one row per task.

Odd rows: a null text counts as an empty one; a null id never stays while its
group has another id; rows that repeat both id and text share their mark in
``exact_duplicates`` and become one row in ``drop_exact_duplicates``.  An empty
table gives an empty result, and extra columns are ignored or carried along.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def content_hash(text: Column) -> Column:
    """The 128-bit key that texts are grouped by: the first half of their SHA-256."""
    return F.substring(_sha256(text), 1, 16)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest", hash_of=content_hash) -> DataFrame:
    """One row per input row: which row of its group of equal texts stays.

    ``keep`` is ``smallest`` or ``largest``: the id that stays in each group.
    Returns the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    """
    chosen = {"smallest": F.min, "largest": F.max}[keep]
    rows = docs.select(F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    groups = (rows.groupBy(hash_of(F.col("text")).alias("hash"), "text")
              .agg(chosen("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select(_sha256(F.col("text")).alias("sha"), "keep_id", "group_size"))
    # Both sides of this join are shuffled by the digest alone, which lets adaptive
    # execution split the rows of a text with very many copies over several tasks.
    marked = rows.select("id", _sha256(F.col("text")).alias("sha")).join(groups, "sha")
    return marked.select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          keep: str = "smallest", hash_of=content_hash) -> DataFrame:
    """The input with one row left of each group of equal texts, columns unchanged.

    The row with the smallest (or largest) id stays; rows equal in id too are
    ordered by their other columns.
    """
    chosen = {"smallest": F.min, "largest": F.max}[keep]
    others = [c for c in docs.columns if c not in (id_col, text_col)]
    has_id = F.col(id_col).isNull() if keep == "smallest" else F.col(id_col).isNotNull()
    row = F.struct(has_id.alias("order"), F.col(id_col).alias("id"),
                   F.col(text_col).isNotNull().alias("has_text"),
                   *[F.col(c).alias(f"c{i}") for i, c in enumerate(others)])
    text = F.coalesce(F.col(text_col), F.lit(""))
    kept = (docs.select(text.alias("text"), row.alias("row"))
            .groupBy(hash_of(F.col("text")).alias("hash"), "text").agg(chosen("row").alias("row")))
    values = {id_col: F.col("row.id"), text_col: F.when(F.col("row.has_text"), F.col("text"))}
    values |= {c: F.col(f"row.c{i}") for i, c in enumerate(others)}
    return kept.select(*[values[c].alias(c) for c in docs.columns])

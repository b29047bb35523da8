"""One runnable job per corpus operator, over the tables of a folder.

Every job takes ``(spark, tables_dir)`` and applies its operator to all rows of
its table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorwatch.llm import (byte_bpe, chat, decontamination, embedding_dedup, exact_dedup, mixing, quality, sharding,
                             simhash, token_rollup, toxicity)
from vectorwatch.llm.storage import cut_lineage
from vectorwatch.session import job_store
from vectorwatch.sources.tables import read_table


def fold(doc_id: Column, folds: int) -> Column:
    """A fixed fold number (0 to ``folds`` - 1) for each id."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % folds


def rank_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays: the one with the largest id."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"), keep="largest")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents")).drop("text_hash")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens, and digests of the ids and of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = byte_bpe.encode(docs, "text", "ids", rank_file()).drop("text")
    return byte_bpe.decode(encoded, "ids", "decoded", rank_file()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the training mix takes of every document."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def labelled_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels that toxicity may be learnt from: all folds but the first."""
    return read_table(spark, tables_dir, "labels").filter(fold(F.col("doc_id"), 5) != 0)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score, decision and evidence for every document."""
    docs = read_table(spark, tables_dir, "documents")
    scored = toxicity.score_documents(docs, labelled_examples(spark, tables_dir), ["doc_id"])
    return scored.select("row.doc_id", (fold(F.col("row.doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and decision for every document, learnt from all folds but one."""
    docs = read_table(spark, tables_dir, "documents")
    rows = cut_lineage(docs.select(F.col("doc_id").alias("id"),
                                   quality.statistics(spark, F.col("text")).alias("statistics")))
    labels = (read_table(spark, tables_dir, "labels").filter(fold(F.col("doc_id"), 4) != 2)
              .select(F.col("doc_id").alias("id"), F.col("quality").alias("label")))
    model = quality.fit_quality(rows.join(labels, "id"))
    scored = rows.select(F.col("id").alias("doc_id"), quality.quality(spark, model, F.col("statistics")).alias("score"))
    return scored.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer.

    The table's state is one batch of inserts, named by a digest of its rows: a
    rerun over the same rows finds the batch stored and counts nothing again.
    """
    docs = read_table(spark, tables_dir, "documents")
    # A sum, unlike an exclusive or, also tells apart tables that differ in repeated rows.
    row_hash = F.xxhash64("doc_id", "text", "source", "lang").cast("decimal(20,0)")
    state = docs.agg(F.count(F.lit(1)), F.sum(row_hash)).first()
    batch = f"rows-{state[0]}-{state[1] or 0}"
    encoded = byte_bpe.encode(docs.select("source", "lang", "text"), "text", "ids", rank_file())
    inserts = encoded.select("source", "lang", F.lit("byte_bpe_50k").alias("tokenizer"),
                             F.lit("insert").alias("action"), F.size("ids").alias("tokens"),
                             F.lit(None).cast("int").alias("old_tokens"))
    rollup = f"{job_store(spark, 'token_totals', tables_dir)}/{batch}"
    token_rollup.apply_batch(inserts, rollup, batch)
    return token_rollup.totals(spark, rollup)


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, equal texts together, with equal row counts."""
    placed = sharding.shard_documents(read_table(spark, tables_dir, "documents"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def chat_viewpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered from the viewpoint of each of its speakers."""
    return chat.every_viewpoint(read_table(spark, tables_dir, "conversations"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of near-duplicates and component of every vector."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in a passage of a benchmark item, and which items those are."""
    found = decontamination.benchmark_overlap(read_table(spark, tables_dir, "documents"),
                                              read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "items", "spans")

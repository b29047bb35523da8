"""Prepares the document table for training, in five stages.

Toxic documents go, exact copies and near-duplicates are reduced to one document
each, the sources are mixed to their target weights, and what is left is encoded
to token ids.  Every stage reads all that its predecessor kept, and every stage's
result is written as Parquet and read back, so a lost executor costs one stage's
tasks at most.

    run(spark, "/data/corpus")   # a folder with documents.parquet and labels.parquet

Odd rows: rows with a null id or text are kept like others (a null text counts as
empty); rows that share an id are told apart by their texts; extra columns are
carried along; an empty table gives an empty result.

The session keeps one setting of the stages: Python workers get at most
``ROWS_AT_ONCE`` rows in one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorwatch.llm import byte_bpe, exact_dedup, mixing, simhash, toxicity
from vectorwatch.llm.queries import labelled_examples, rank_file
from vectorwatch.session import job_store
from vectorwatch.sources.store import publish_and_read
from vectorwatch.sources.tables import read_table

ROWS_AT_ONCE = 1024
BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


def limit_batches(spark: SparkSession) -> None:
    """Batches of whole texts are large: executors hold each one several times, in the JVM and in Python."""
    rows = int(spark.conf.get(BATCH_CONF))
    if not 0 < rows <= ROWS_AT_ONCE:
        spark.conf.set(BATCH_CONF, str(ROWS_AT_ONCE))


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below one half."""
    limit_batches(spark)
    scored = toxicity.score_documents(docs, labelled_examples(spark, sf_dir), docs.columns)
    return scored.filter("score < 0.5").select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts: the one with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs, keep="largest")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate component: the one with the smallest id."""
    limit_batches(spark)
    dropped = (simhash.near_duplicates(docs).filter("doc_id != component_id")
               .select(F.col("doc_id").alias("dropped_id"), F.col("text_hash").alias("dropped_hash")))
    same = (docs["doc_id"] == F.col("dropped_id")) & (F.xxhash64(docs["text"]) == F.col("dropped_hash"))
    return docs.join(dropped, same, "left_anti")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as many times as the source mix takes it; equal rows count as one document."""
    rows = docs.select(F.struct("*").alias("doc"),
                       F.concat_ws(":", F.col("doc_id"), F.hex(F.xxhash64("text"))).alias("key"))
    copies = (mixing.mix_sources(rows.select("key", "doc.text", "doc.source"), "key")
              .groupBy("key").agg(F.max("copies").cast("int").alias("copies")).filter("copies > 0"))
    return (rows.join(copies, "key").select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
            .select("doc.*"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    limit_batches(spark)
    texts = docs.select("doc_id", "source", "lang", F.coalesce("text", F.lit("")).alias("text"))
    encoded = byte_bpe.encode(texts, "text", "ids", rank_file())
    # Only a digest of the text goes on, so that decoding does not carry it along.
    digests = encoded.withColumn("text", F.sha2("text", 256))
    return byte_bpe.decode(digests, "ids", "decoded", rank_file()).select(
        "doc_id", "source", "lang", F.size("ids").alias("n_tokens"), "ids",
        (F.sha2("decoded", 256) == F.col("text")).alias("decodes_to_text"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("source mix", mixed),
    ("token ids", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result over the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = publish_and_read(stage(spark, docs, sf_dir),
                                job_store(spark, f"corpus_pipeline/{name.replace(' ', '_')}", sf_dir))
    return docs

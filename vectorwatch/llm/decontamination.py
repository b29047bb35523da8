"""Benchmark passages in documents, found by winnowing with DataFrame operations only.

A benchmark item is cut into windows of ten consecutive words (an item of fewer
words is one window).  Of the five-word hashes in a window only the smallest is
kept: two texts that share the window keep the same one, so no shared span of ten
words is missed.  Every document window is looked up by that fingerprint, and what
is found is extended to the whole window and compared by its digest.

Documents never move.  Only fingerprints and digests of the benchmark's windows
are sent to them, ``block_windows`` at a time, so what is broadcast has a fixed
size and a larger benchmark takes more scans.  What the documents send back are
one row each and their hits.

Odd rows: null texts have no words.  Items without an id mark words but are not
listed; rows that share an item id are one item.  Rows that repeat both id and
text each get a result.  Without a benchmark all documents are clean, and an empty
document table gives an empty result.  Other columns are ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorwatch.llm.storage import cut_lineage

UPPER = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
# ASCII without letters and digits; all other characters belong to words.
SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())


def words(text: Column) -> Column:
    """Words of a text, with A to Z in lower case."""
    spaced = F.translate(F.coalesce(text, F.lit("")), UPPER + SEPARATORS, UPPER.lower() + " " * len(SEPARATORS))
    return F.array_remove(F.split(spaced, " "), "")


def fingerprint(hashes: Column, start: Column, length: int, gram: int) -> Column:
    """The smallest hash of ``gram`` consecutive words in a window of ``length`` words."""
    gram = min(gram, length)
    grams = [F.xxhash64(*[F.get(hashes, start + (first + k)) for k in range(gram)])
             for first in range(length - gram + 1)]
    return F.least(*grams) if len(grams) > 1 else grams[0]


def digest(of_words: Column, start: Column, length: Column | int) -> Column:
    """128-bit digest of a window's words."""
    return F.unhex(F.md5(F.array_join(F.slice(of_words, start + 1, length), " ")))


def with_hashes(rows: DataFrame) -> DataFrame:
    """``rows`` with the ``words`` of their ``text`` and the hash of each."""
    return (rows.withColumn("words", words(F.col("text"))).drop("text")
            .withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word))))


def benchmark_windows(items: DataFrame, window: int, gram: int) -> DataFrame:
    """Distinct windows of ``item`` and ``text``: ``length``, ``fingerprint``, ``digest`` and sorted ``items``."""
    length = F.least(F.size("words"), F.lit(window))
    starts = (with_hashes(items).filter(F.size("words") > 0).withColumn("length", length)
              .withColumn("start", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length")))))
    marks = F.coalesce(*[F.when(F.col("length") == n, fingerprint(F.col("hashes"), F.col("start"), n, gram))
                         for n in range(1, window + 1)])
    return (starts.select("item", "length", marks.alias("fingerprint"),
                          digest(F.col("words"), F.col("start"), F.col("length")).alias("digest"))
            .groupBy("length", "fingerprint", "digest")
            .agg(F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items")))


def _hits(docs: DataFrame, block: DataFrame, lengths: list[int], gram: int, first: bool) -> DataFrame:
    """Windows of the documents that a block of benchmark windows holds.

    In the first block every document also has a row without a window, which
    brings its number of words.
    """
    count, start = F.size("words"), F.col("start")
    # One number runs over all starts and, at each of them, over the windows' lengths.
    last = count * len(lengths) - 1
    numbers = F.when(last >= 0, F.sequence(F.lit(0), last))
    numbers = F.concat(F.array(F.lit(-1)), F.coalesce(numbers, F.array())) if first else numbers
    placed = (docs.withColumn("number", F.explode(numbers))
              .withColumn("start", F.floor(F.col("number") / len(lengths)).cast("int"))
              .withColumn("length", F.get(F.array(*map(F.lit, lengths)), F.pmod("number", F.lit(len(lengths))))))
    marks = F.coalesce(*[F.when((F.col("length") == n) & (start >= 0) & (start + n <= count),
                                fingerprint(F.col("hashes"), start, n, gram)) for n in lengths])
    known = block.select(F.col("fingerprint").alias("known")).distinct()
    whole = block.select(F.col("digest").alias("found"), F.xxhash64("items").alias("set"))
    looked_up = (placed.withColumn("fingerprint", marks)
                 .join(F.broadcast(known), F.col("fingerprint") == F.col("known"), "left")
                 .withColumn("digest", F.when(F.col("known").isNotNull(),
                                              digest(F.col("words"), start, F.col("length")))))
    return (looked_up.join(F.broadcast(whole), F.col("digest") == F.col("found"), "left")
            .filter("number < 0 OR found IS NOT NULL")
            .select("id", "text_hash", F.when(F.col("number") < 0, count).alias("n_words"), "set",
                    F.when(F.col("number") >= 0, F.struct("start", (start + F.col("length")).alias("end"))).alias("span")))


def covered(spans: Column) -> Column:
    """Number of words in sorted spans that may overlap."""
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("reach"))
    return F.aggregate(spans, start, lambda so_far, span: F.struct(
        (so_far["words"] + F.greatest(span["end"] - F.greatest(span["start"], so_far["reach"]), F.lit(0))).alias("words"),
        F.greatest(so_far["reach"], span["end"]).alias("reach")), lambda so_far: so_far["words"])


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", window: int = 10, gram: int = 5,
                      block_windows: int = 500_000) -> DataFrame:
    """One row per document: what it shares with the benchmark.

    Returns the id, ``n_words``, ``n_hit`` (words inside a shared window),
    ``spans`` (the shared windows' first words and ends, counted from 0) and
    ``items`` (ids of the items they come from, sorted as strings).
    """
    windows = cut_lineage(benchmark_windows(
        benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")), window, gram))
    counts = {row["length"]: row["count"] for row in windows.groupBy("length").count().collect()}
    blocks = max(1, math.ceil(sum(counts.values()) / block_windows))
    texts = with_hashes(docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                                    F.col(text_col).alias("text")))
    hits = None
    for number in range(blocks):
        block = windows.filter(F.pmod(F.xxhash64("digest"), F.lit(blocks)) == number)
        found = _hits(texts, block, sorted(counts) or [window], gram, first=number == 0)
        hits = found if hits is None else hits.union(found)
    per_document = cut_lineage(hits.groupBy("id", "text_hash").agg(
        F.max("n_words").cast("long").alias("n_words"), F.count("n_words").cast("int").alias("copies"),
        F.array_sort(F.collect_set("span")).alias("spans"), F.collect_set("set").alias("sets")))

    sets = windows.select(F.xxhash64("items").alias("set"), "items").distinct()
    items = (per_document.select("id", "text_hash", F.explode("sets").alias("set")).join(sets, "set")
             .select("id", "text_hash", F.explode("items").alias("item")).groupBy("id", "text_hash")
             .agg(F.array_sort(F.collect_set("item")).alias("items"))
             .withColumnsRenamed({"id": "of_id", "text_hash": "of_hash"}))
    same = F.col("id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_hash"))
    return (per_document.join(items, same, "left")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(F.col("id").alias(id_col), "n_words", covered(F.col("spans")).cast("long").alias("n_hit"), "spans",
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))

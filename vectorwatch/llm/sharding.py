"""Sharding by balanced label propagation over links between equal texts.

Documents start on random shards.  In every round each group of equal texts
prefers the shard that holds most of it, and its other documents ask to move
there.  Two shards exchange as many documents as ask both ways, and a shard takes
more only up to its quota, so sizes stay even while fewer links are cut.  The
state is the number of documents per group and shard, not the documents, and a
group larger than a shard is spread over several.  Documents without a copy fill
the shards up to the same number of rows.

Odd rows: a null text counts as empty and rows with one id are separate rows; an
empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vectorwatch.llm.exact_dedup import content_hash
from vectorwatch.llm.ranking import running_total
from vectorwatch.llm.storage import cut_lineage

BUCKET_BITS = 12


def _bucket(name: str):
    """The leading bits of a 64-bit hash: rows in order of the hash are in order of the bucket."""
    return F.shiftright(F.col(name), 64 - BUCKET_BITS)


def _propagate(state: DataFrame, quota: int, shards: int) -> tuple[DataFrame, int]:
    """One round: the new (group, shard, n) state and the number of documents that moved."""
    # Ties go to a shard by hash: if all went to the lowest number, no two shards could exchange documents.
    largest = state.groupBy("group").agg(F.max(F.struct("n", F.xxhash64("group", "shard"), "shard")).alias("top"))
    asks = (state.join(largest.select("group", F.col("top.shard").alias("to")), "group")
            .filter("shard != to").withColumnRenamed("shard", "from"))
    flow = asks.groupBy("from", "to").agg(F.sum("n").alias("asked"))
    back = flow.select(F.col("from").alias("to"), F.col("to").alias("from"), F.col("asked").alias("back"))
    room = (state.sparkSession.range(shards).select(F.col("id").cast("int").alias("to"))
            .join(state.groupBy(F.col("shard").alias("to")).agg(F.sum("n").alias("held")), "to", "left")
            .select("to", (quota - F.coalesce("held", F.lit(0))).alias("room")))
    paired = (flow.join(back, ["from", "to"], "left").join(room, "to")
              .withColumn("even", F.least("asked", F.coalesce("back", F.lit(0)))))
    rest = F.col("asked") - F.col("even")
    earlier = Window.partitionBy("to").orderBy("from").rowsBetween(Window.unboundedPreceding, -1)
    spare = F.greatest(F.col("room") - F.coalesce(F.sum(rest).over(earlier), F.lit(0)), F.lit(0))
    allowed = paired.select("from", "to", (F.col("even") + F.least(rest, spare)).alias("allowed"))
    ranked = running_total(asks, ["from", "to"], _bucket("group"), [F.col("group")], F.col("n"), "before")
    moved = F.greatest(F.least(F.col("n"), F.col("allowed") - F.col("before")), F.lit(0))
    moves = cut_lineage(ranked.join(allowed, ["from", "to"]).select("group", "from", "to", moved.alias("n")).filter("n > 0"))
    after = (state.union(moves.select("group", F.col("to").alias("shard"), "n"))
             .union(moves.select("group", F.col("from").alias("shard"), -F.col("n")))
             .groupBy("group", "shard").agg(F.sum("n").alias("n")).filter("n > 0"))
    return cut_lineage(after), moves.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                    max_rounds: int = 10) -> DataFrame:
    """One row per document: ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0, without gaps).

    Shards differ by one row at most.  Further columns: the id, ``size`` (UTF-8
    bytes of the text plus 16) and ``text_crc32``.  Rounds end when nothing moves
    any more or after ``max_rounds``; the law on sizes holds after each.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = content_hash(text)
    rows = cut_lineage(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("crc"), F.xxhash64(digest).alias("group"),
        F.xxhash64(F.col(id_col), digest).alias("order")))
    total = rows.count()
    quota, over = divmod(total, shards)
    groups = rows.groupBy("group").count().filter("count > 1").select("group")
    linked = rows.join(groups, "group", "left_semi")
    state = cut_lineage(linked.groupBy("group", F.pmod("order", F.lit(shards)).cast("int").alias("shard"))
                        .agg(F.count(F.lit(1)).alias("n")))
    # A small table may start with more on a shard than its quota allows.
    moved, rounds = 1, 0
    while moved and rounds < max_rounds:
        state, moved = _propagate(state, quota, shards)
        rounds += 1
    # Every shard offers its places in order: first those of its groups, then the free ones.
    held = running_total(state, ["shard"], _bucket("group"), [F.col("group")], F.col("n"), "first")
    size = F.lit(quota) + (F.col("shard") < over).cast("int")
    fits = F.greatest(F.least(F.col("n"), size - F.col("first")), F.lit(0))
    places = held.select("group", "shard", "first", fits.alias("n")).filter("n > 0")
    spans = (places.withColumn("start", F.coalesce(F.sum("n").over(
        Window.partitionBy("group").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .groupBy("group").agg(F.collect_list(F.struct("start", "n", "shard", "first")).alias("spans")))
    numbered = running_total(linked, ["group"], _bucket("order"), [F.col("order"), F.col("id")], F.lit(1), "number")
    inside = F.filter("spans", lambda s: (F.col("number") >= s["start"]) & (F.col("number") < s["start"] + s["n"]))
    placed = numbered.join(spans, "group", "left").withColumn("span", F.get(inside, F.lit(0)))
    grouped = cut_lineage(placed.select("id", "size", "crc", "order", F.col("span.shard").alias("shard"),
                                        (F.col("span.first") + F.col("number") - F.col("span.start")).alias("slot")))
    alone = rows.join(groups, "group", "left_anti").select("id", "size", "crc", "order")
    free = running_total(alone.union(grouped.filter("shard IS NULL").select("id", "size", "crc", "order"))
                         .withColumn("all", F.lit(0)), ["all"], _bucket("order"), [F.col("order"), F.col("id")],
                         F.lit(1), "number")
    used = grouped.groupBy("shard").agg(F.count(F.lit(1)).alias("used"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    gaps = (docs.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
            .join(used, "shard", "left").withColumn("used", F.coalesce("used", F.lit(0)))
            .withColumn("free", size - F.col("used"))
            .withColumn("start", F.coalesce(F.sum("free").over(before), F.lit(0))))
    # One gap per shard, so this list is as short as the shards are few.
    gaps = F.array(*[F.struct(*[F.lit(g[c]).alias(c) for c in ("start", "free", "shard", "used")])
                     for g in gaps.collect()])
    gap = F.filter(gaps, lambda g: (F.col("number") >= g["start"]) & (F.col("number") < g["start"] + g["free"]))
    filled = (free.withColumn("gap", F.get(gap, F.lit(0)))
              .select("id", "size", "crc", F.col("gap.shard").alias("shard"),
                      (F.col("gap.used") + F.col("number") - F.col("gap.start")).alias("slot")))
    return (grouped.filter("shard IS NOT NULL").select("id", "size", "crc", "shard", "slot").union(filled)
            .select(F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard",
                    F.col("slot").cast("long").alias("slot")))

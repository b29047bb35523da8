"""Source mixing and sharding.  All documents are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from vectorwatch.llm import mixing, sharding

DOCS = "doc_id long, text string, source string, size int, shard string"


def made_up(spark, rows=3000):
    rng = random.Random(6)
    docs = [(i, " ".join(["w"] * rng.randrange(1, 60) + [str(i)]), rng.choice(["a", "a", "a", "b", "c", None]), 0, "")
            for i in range(rows)]
    docs += [(rows + i, "the same text", "a", 0, "") for i in range(rows // 3)] + [(None, None, "a", 0, "")] * 2
    return spark.createDataFrame(docs, DOCS)


def test_mix_reaches_its_targets(spark):
    docs = made_up(spark)
    rows = mixing.mix_sources(docs, block_rows=200).collect()
    assert len(rows) == 4002 and all(r.taken in (0, r.size, 2 * r.size) for r in rows)
    taken, sizes = defaultdict(int), {}
    for r in rows:
        taken[r.source_size] += r.taken
        sizes[r.source_size] = r.target
    assert all(abs(taken[s] - target) <= 0.01 * target + 60 for s, target in sizes.items())
    assert abs(sum(sizes.values()) - 1.5 * sum(sizes)) < 1e-3
    again = mixing.mix_sources(docs.repartition(3), block_rows=200).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, rows))


def test_targets_share_out_what_full_sources_leave(spark):
    sizes = {"a": 10, "b": 1000, "c": 50, "d": 400, None: 5}
    found = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
    weights = dict(zip(sizes, (5, 2, 1, 5, 2)))
    targets, open_sources, left = {}, set(sizes), 1.5 * sum(sizes.values())
    while True:
        share = {s: left * weights[s] / sum(weights[o] for o in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] > 2 * sizes[s]}
        targets |= {s: 2 * sizes[s] for s in full} | ({} if full else share)
        if not full:
            break
        left, open_sources = left - sum(2 * sizes[s] for s in full), open_sources - full
    assert all(abs(r.target - targets[r.source]) < 1e-6 for r in found.collect())


def test_shards_are_even_and_keep_equal_texts_together(spark):
    docs = made_up(spark, 900)
    rows = sharding.shard_documents(docs, 7).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(rows) == 1202 and set(map(len, slots.values())) <= {171, 172}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    copies = Counter(r.shard for r in rows if r.doc_id is not None and r.doc_id >= 900)
    assert max(copies.values()) >= 150  # spread evenly, each shard would hold 43


def test_pairs_of_copies_meet_when_every_text_occurs_twice(spark):
    docs = spark.createDataFrame([(i, f"text {i // 2}", "a", 0, "") for i in range(8000)], DOCS)
    at = {r.doc_id: r.shard for r in sharding.shard_documents(docs, 8).collect()}
    assert set(Counter(at.values()).values()) == {1000}
    assert sum(at[i] != at[i + 1] for i in range(0, 8000, 2)) < 0.15 * 4000


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert mixing.mix_sources(docs).count() == sharding.shard_documents(docs, 5).count() == 0

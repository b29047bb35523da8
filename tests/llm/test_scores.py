"""Classifiers on held-out rows, and the pipeline.  Texts and insults are made up for the tests."""

from __future__ import annotations

import os
import pickle
import random
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from vectorwatch.llm import quality, toxicity

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
INSULTS = ["grobbel", "snarfitz", "wumpkin"]


def made_up(rows=600):
    """(id, text, toxic, quality): a third holds insults, a quarter repeats itself."""
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(3, 9))) for _ in range(3000)]
    out = []
    for i in range(rows):
        text = [rng.choice(words) for _ in range(rng.randrange(20, 200))]
        if i % 3 == 0:
            text[5] = rng.choice(INSULTS) + rng.choice(["", "ish", "s"])
        if i % 4 == 0:
            text = text[:4] * 30
            text += [INSULTS[0]] * (i % 3 == 0)
        out.append((i, " ".join(text), int(i % 3 == 0), int(i % 4 != 0)))
    return out


@pytest.mark.parametrize("frequent", [512, 6, 0])
def test_index_finds_the_exact_neighbours(monkeypatch, frequent):
    monkeypatch.setattr(toxicity, "FREQUENT_TERMS", frequent)
    rng = np.random.default_rng(9)
    weights, examples = rng.uniform(1, 5, 40), []
    for i in range(700):
        own = sorted(rng.choice(40, rng.integers(1, 9), replace=False).tolist())
        examples.append((i, int(rng.integers(2)), own, rng.integers(1, 4, len(own)).tolist(), b""))
    index = toxicity.ExampleIndex.build(weights, examples)
    dense = np.zeros((700, 40))
    for i, _, own, counts, _ in examples:
        dense[i, own] = toxicity.unit_vector(weights, own, counts)
    asked = [(np.array(e[2]), np.array(e[3])) for e in examples[::20]]
    for i, near in zip(range(0, 700, 20), index.nearest(asked, 10)):
        cosines = dense @ dense[i]
        assert np.allclose([s for s, _ in near], np.sort(cosines)[::-1][:10], atol=1e-5)
        assert np.allclose([cosines[index.ids[at]] for _, at in near], [s for s, _ in near], atol=1e-5)


def test_index_takes_memory_for_the_terms_that_examples_hold():
    # 2,000 made-up examples of 20 terms each.
    rng = np.random.default_rng(3)
    examples = [(n, n % 2, np.sort(rng.choice(3000, 20, replace=False)), np.ones(20, int), bytes([n % 256])) for n in range(2000)]
    index = toxicity.ExampleIndex.build(np.ones(3000), examples)
    assert len(pickle.dumps(index.frequent)) < 500_000


def test_terms_are_counted_by_number():
    terms = toxicity.Terms({"idio-": 0, "idiot": 1, "the": 2})
    own, counts = terms.count("Idiot! The idiots, the IDIOCY")
    assert {int(t): int(n) for t, n in zip(own, counts) if t >= 0} == {0: 3, 1: 1, 2: 2}
    assert counts[own < 0].tolist() == [1, 1]
    assert [len(part) for part in terms.count(None)] == [0, 0]


def test_toxicity_of_unseen_documents(spark):
    rows = made_up()
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None), (900, ""), (901, rows[0][1])],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 5] + [(7, None)], "doc_id long, toxic int")
    scores = {r.row.doc_id: r.score for r in toxicity.score_documents(docs, labels, ["doc_id"]).collect()}
    assert scores[0] == scores[901]
    assert all((scores[i] >= 0.5) == bool(toxic) for i, _, toxic, _ in rows if i % 5 == 0)
    assert scores[None] < 0.5 and scores[900] < 0.5
    unlabelled = toxicity.score_documents(docs, labels.limit(0), ["doc_id"]).select("score", "evidence").distinct()
    assert [tuple(r) for r in unlabelled.collect()] == [(0.5, [])]
    assert toxicity.score_documents(docs.limit(0), labels, ["doc_id"]).count() == 0


def test_rare_insults_count_and_one_word_does_not_outweigh_a_long_text(spark):
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(3, 9))) for _ in range(3000)]
    insults = [a + b + c for a in "xyz" for b in "ou" for c in "klmnprstvw"]  # 60 made-up words of three letters
    rows = []
    for i in range(3000):
        text = [rng.choice(words) for _ in range(rng.randrange(20, 200))]
        if i % 3 == 0:
            text[3:12:3] = [rng.choice(insults)] * 3
        rows.append((i, " ".join(text)))
    long_text = " ".join([*(rng.choice(words) for _ in range(20_000)), insults[0]])
    docs = spark.createDataFrame([*rows, (9000, long_text)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in rows if i % 5], "doc_id long, toxic int")
    scores = {r.row.doc_id: r.score for r in toxicity.score_documents(docs, labels, ["doc_id"]).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 3 == 0) for i, _ in rows if i % 5 == 0]) > 0.98
    assert scores[9000] < 0.5


def test_quality_of_unseen_documents(spark):
    rows = made_up(1200)
    docs = spark.createDataFrame([(r[0], r[1], r[3] if r[0] % 5 else None) for r in rows] + [(None, None, None)],
                                 "id long, text string, label int")
    table = docs.select("id", "label", quality.statistics(spark, F.col("text")).alias("statistics"))
    model = quality.fit_quality(table, features=64)
    scores = {r.id: r.s for r in table.select("id", quality.quality(spark, model, F.col("statistics")).alias("s")).collect()}
    assert np.mean([(scores[i] >= 0.7) == bool(good) for i, _, _, good in rows if i % 5 == 0]) > 0.95
    assert 0 <= scores[None] <= 1
    assert quality.fit_quality(table.filter("label > 1")).score(np.zeros((1, 19))).tolist() == [0.5]


def test_isotonic_pools_violators():
    assert quality.isotonic(np.array([1.0, 0, 3]), np.array([2.0, 2, 3])).tolist() == [0.25, 0.25, 1.0]


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    import corpus_pipeline

    rows = [r for r in made_up() if r[3]]
    docs = [(i, text, "en", "s", len(text), "x") for i, text, *_ in rows]
    docs += [(5000 + i, docs[1][1], None, "s", None, None) for i in range(5)] + [(6000, None, None, None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, key string"
    spark.createDataFrame(docs, schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    table = spark.read.parquet(str(tmp_path / "documents.parquet"))
    sizes = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        table = stage(spark, table, str(tmp_path))
        assert table.columns == [c.split()[0] for c in schema.split(", ")]
        sizes.append(table.count())
    clean = sum(not r[2] for r in rows)
    assert sizes == [clean + 6, clean + 1, clean + 1]
    done = corpus_pipeline.run(spark, str(tmp_path))
    assert done.filter("NOT decodes_to_text").count() == 0 and done.count() > clean


def test_pipeline_hands_few_rows_over_at_once(spark):
    import corpus_pipeline

    kept = spark.conf.get(corpus_pipeline.BATCH_CONF)
    spark.conf.set(corpus_pipeline.BATCH_CONF, "10000")
    try:
        docs = spark.range(0, 5000, 1, 1).selectExpr("id AS doc_id", "'s' AS source", "'en' AS lang", "'a b' AS text")
        assert corpus_pipeline.tokens(spark, docs, "").count() == 5000
        one_row_a_batch = docs.select("doc_id").mapInArrow(lambda found: (b.slice(0, 1) for b in found), "doc_id long")
        assert one_row_a_batch.count() >= 5
    finally:
        spark.conf.set(corpus_pipeline.BATCH_CONF, kept)

"""Duplicates against brute force.  All texts and vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from vectorwatch.llm import components, embedding_dedup, exact_dedup, simhash

DOCS = "doc_id long, text string, hash int, kept string"


def lowest_reachable(nodes, links):
    low = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_exact_duplicates_compare_texts_when_hashes_collide(spark):
    rows = [(1, "a", 0, "x"), (2, "a", 0, "x"), (3, "b", 0, None), (4, None, 0, "x"), (5, "", 0, "x"), (None, "b", 0, "x")]
    docs = spark.createDataFrame(rows, DOCS)
    found = exact_dedup.exact_duplicates(docs, keep="largest", hash_of=lambda text: F.lit(1)).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in found} == {
        (1, 2, 2, False), (2, 2, 2, True), (3, 3, 2, True), (None, 3, 2, False), (4, 5, 2, False), (5, 5, 2, True)}
    assert {r.text_sha256 for r in found if r.doc_id == 1} == {hashlib.sha256(b"a").hexdigest()}
    left = exact_dedup.drop_exact_duplicates(docs, hash_of=lambda text: F.lit(1)).collect()
    assert sorted(map(tuple, left)) == [(1, "a", 0, "x"), (3, "b", 0, None), (4, None, 0, "x")]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert exact_dedup.exact_duplicates(docs).count() == exact_dedup.drop_exact_duplicates(docs).count() == 0
    assert simhash.near_duplicates(docs).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embedding_dedup.near_duplicate_vectors(vectors).count() == 0


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)]
    links += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    low = lowest_reachable({n for link in links for n in link}, links)
    assert {r.node: r.root for r in found.collect()} == {n: r for n, r in low.items() if n != r}


def test_every_three_bits_are_ignored_by_some_table():
    masks = simhash.covering_masks(3)
    assert all(any(not mask >> a & 1 and not mask >> b & 1 and not mask >> c & 1 for mask in masks)
               for a, b, c in itertools.combinations(range(64), 3))


def test_links_within_three_bits_in_small_blocks(spark):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(30)}
    for _ in range(150):
        value = rng.choice(sorted(prints))
        prints.add(value ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(1, 6))))
    prints = [p - (1 << 64) if p >> 63 else p for p in sorted(prints)]
    near = [tuple(sorted(pair)) for pair in itertools.combinations(prints, 2)
            if ((pair[0] ^ pair[1]) & (1 << 64) - 1).bit_count() <= 3]
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "p long"), 3, block_rows=4)
    found = {tuple(sorted(link)) for link in links.collect()}
    assert found <= set(near)
    assert lowest_reachable(prints, found) == lowest_reachable(prints, near)


def test_near_duplicates_of_odd_texts(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(1, base, 0, ""), (2, base.upper() + " more", 0, ""), (3, "something else here", 0, ""),
            (4, None, 0, ""), (5, " \n", 0, ""), (None, "something else here", 0, "")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in found}
    assert (got[2][1], got[3][1], got[5]) == (1, 3, ("0" * 16, 4)) and got[None] == got[3]


def test_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    vectors = np.repeat(centres, 25, 0) + rng.normal(size=(300, 16)) * 0.12
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)] + [(900, vectors[0].tolist(), 0)]
    odd = [(901, None, 0), (902, [0.0] * 16, 0), (903, [float("nan")] * 16, 0), (904, [None] * 16, 0),
           (905, vectors[0].tolist(), None), (906, vectors[0].tolist()[:8], 0), (907, [], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(table, block_rows=7).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    label = {i: kind for i, _, kind in rows}
    links = [(a, b) for a, b in itertools.combinations(unit, 2) if label[a] == label[b] and unit[a] @ unit[b] >= 0.98]
    counted = sum(r.n_links for r in found.values())
    assert len(found) == 308 and 0.9 * 2 * len(links) <= counted <= 2 * len(links)
    low = lowest_reachable(unit, links)
    assert np.mean([found[i].component_id == low[i] for i in unit]) > 0.9
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(901, 908))

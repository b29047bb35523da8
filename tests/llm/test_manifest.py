"""Merkle manifests against a tree built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from vectorwatch.llm import manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def proofs(nodes):
    """Root of a list of digests, and every node's siblings by level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                step = ("".join(nodes[j] for j in run if j < i), "".join(nodes[j] for j in run if j > i))
                for leaf in members[i]:
                    paths[leaf].append(step)
        members = [sum((members[i] for i in run), []) for run in runs]
        nodes = [digest("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


def expected(rows):
    by_source = {}
    for doc_id, source, leaf in rows:
        by_source.setdefault(source, []).append((doc_id is not None, doc_id or 0, leaf))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: proofs([leaf for *_, leaf in sorted(by_source[s])]) for s in names}
    root, above = proofs([trees[s][0] for s in names])
    return sorted((leaf, trees[s][0], root, path + upper) for s, upper in zip(names, above)
                  for (*_, leaf), path in zip(sorted(by_source[s]), trees[s][1]))


@pytest.mark.parametrize("block_levels", [7, 2])
def test_matches_a_tree_in_plain_python(spark, block_levels):
    rows = [(i * i * 37 - 500, f"s{i % 3}", digest(f"t{i}")) for i in range(40)]
    rows += [(2 ** 62, "s0", digest("far")), (-2 ** 63, "s0", digest("first")), (5, "é", digest("alone")),
             (7, None, digest("no source")), (None, "s1", digest("no id")), (None, "s1", digest("no id either"))]
    rows += [rows[3], rows[3], (rows[3][0], rows[3][1], digest("same id")), (1, "", digest("empty name"))]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, leaf string, path string")
    found = manifest.merkle_manifest(table.withColumnRenamed("path", "slot"), block_levels=block_levels)
    got = sorted((r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in found.collect())
    assert got == expected(rows)
    folded = found.select(manifest.folded_root(F.col("leaf"), F.col("path")).alias("folded"), "root").distinct().collect()
    assert [r.folded for r in folded] == [folded[0].root]


def test_small_tables(spark):
    one = spark.createDataFrame([(1, "a", digest("x"))], "doc_id long, source string, leaf string")
    (row,) = manifest.merkle_manifest(one).collect()
    assert (row.subroot, row.root, row.path) == (digest("x"), digest("x"), [])
    assert manifest.merkle_manifest(one.limit(0)).count() == 0


def test_row_digest(spark):
    row = spark.sql("SELECT 12L AS a, CAST(NULL AS string) AS b, 'é' AS c, '' AS d")
    (got,) = row.select(manifest.row_digest("a", "b", "c", "d")).first()
    assert got == digest("2:12-2:é0:")

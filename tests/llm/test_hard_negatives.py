"""Hard negatives against a comparison of all rows in plain Python."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from vectorwatch.llm.hard_negatives import best_in_windows, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score int"


def brute_force(rows, is_anchor):
    rows = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, (anchor, vector, label) in enumerate(rows):
        if anchor is None or not is_anchor(anchor):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i is None, i or 0, i, other == label)
                        for b, (i, v, other) in enumerate(rows) if b != a and len(v) == len(vector))
        for positive, *_, positive_id, _ in [s for s in scored if s[4]][:5]:
            inside = [s for s in scored if not s[4] and -30 * positive <= -100 * s[0] <= -90 * positive][:10]
            out += [(anchor, positive_id, rank, s[3], -positive, -s[0]) for rank, s in enumerate(inside, 1)]
    return sorted(out, key=str)


def test_matches_a_comparison_of_all_rows(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 20))
    rows = []
    for i in range(400):
        # Coarse values make many ties.
        vector = np.round((centres[i % 6] + rng.normal(size=20)) / 8, 1)
        rows.append((i, vector.tolist(), int(rng.integers(4))))
    rows += [rows[20], rows[21], (None, rows[3][1], 1), (500, None, 1), (510, [None] * 20, 1), (520, rows[5][1], None),
             (530, [math.nan] + [0.0] * 19, 2), (540, [math.inf] + [0.0] * 19, 2), (550, [0.0] * 20, 3),
             (560, [0.5, 0.25], 1), (561, [0.5, 0.5], 1), (562, [0.25, 0.25], 2), (570, [1.0], 9)]
    table = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    expected = brute_force(rows, lambda i: i % 10 == 0)
    assert len(expected) > 500
    for block_rows in (4_000, 25):
        found = hard_negatives(table, F.col("vec_id") % 10 == 0, block_rows=block_rows)
        assert sorted(map(tuple, found.collect()), key=str) == expected
    assert hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_scan_drops_most_candidates_and_no_result():
    rng = np.random.default_rng(1)
    # Falling magnitudes, as after a rotation to principal components.
    columns = np.floor(rng.normal(size=(64, 3000)) * 200 / np.arange(1, 65)[:, None])
    anchor = columns[:, 0]
    candidates = np.arange(3000) % 2 == 0
    alive, scores = best_in_windows(anchor, columns, candidates, [(-math.inf, math.inf)], 5)
    exact = np.where(candidates, anchor @ columns, -math.inf)
    assert len(alive) < 300 and (exact[alive] == scores).all()
    assert set(np.argsort(-exact)[:5]) <= set(alive)

"""Benchmark passages in documents, against a search of all windows in plain Python."""

from __future__ import annotations

import random
import re

from vectorwatch.llm import decontamination


def brute_force(docs, items, window=10):
    def words(text):
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    windows = {}
    for item, text in items:
        found = words(text)
        for start in range(max(len(found) - window, 0) + 1 if found else 0):
            windows.setdefault(tuple(found[start:start + window]), set()).add(item)
    out = []
    for doc, text in docs:
        found = words(text)
        hit, of = set(), set()
        for length in {len(w) for w in windows}:
            for start in range(len(found) - length + 1):
                if names := windows.get(tuple(found[start:start + length])):
                    hit |= set(range(start, start + length))
                    of |= names
        out.append((doc, len(found), len(hit), sorted(str(i) for i in of if i is not None)))
    return sorted(out, key=str)


def results(overlap):
    return sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in overlap.collect()), key=str)


def test_matches_a_search_of_all_windows(spark):
    rng = random.Random(3)
    vocabulary = ["a", "b", "É", "été", "x1", "的", "Zed"]

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-", "\x00"]) for _ in range(n))

    items = [(i, text(rng.choice([10, 11, 25, 40]))) for i in range(12)]
    items += [(20, "a b x1"), (21, "Zed zed zed zed zed zed"), (22, "..."), (23, None), (None, text(14)), (1, text(12))]
    docs = [(i, text(rng.randrange(60))) for i in range(40)]
    docs += [(50 + i, text(8) + t.upper() + text(3)) for i, (_, t) in enumerate(items) if t]
    docs += [(70, None), (71, ""), (72, "!?"), (73, items[0][1] * 3), (None, items[1][1]), docs[-1], docs[-1]]
    # A column named like one that the operator makes itself.
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, words int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = brute_force(docs, items)
    assert any(n_hit for _, _, n_hit, _ in expected)
    assert results(decontamination.benchmark_overlap(table, benchmark)) == expected
    # A benchmark too large for one broadcast gives the same.
    assert results(decontamination.benchmark_overlap(table, benchmark, block_windows=40)) == expected


def test_spans_and_empty_tables(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"zero {item} twelve")], "doc_id long, text string")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    (row,) = decontamination.benchmark_overlap(docs, items).collect()
    assert [tuple(s) for s in row["spans"]] == [(1, 11), (2, 12)] and row["n_hit"] == 11
    assert decontamination.benchmark_overlap(docs.limit(0), items).count() == 0
    (clean,) = decontamination.benchmark_overlap(docs, items.limit(0)).collect()
    assert (clean["n_words"], clean["n_hit"], clean["items"]) == (13, 0, [])


def test_runs_without_python_workers(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = decontamination.benchmark_overlap(docs, docs.withColumnRenamed("doc_id", "item_id"))
    assert "Python" not in plan._jdf.queryExecution().toString()

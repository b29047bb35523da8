"""Toxicity scores from the nearest labelled examples.

A document is compared with labelled examples by the cosine of TF-IDF vectors
over all words and word beginnings, which inflected forms share.  No term is left
out: each counts the more, the further its share of toxic examples is from what
chance allows, so a rare insult finds its like and a long neutral text outweighs
a single word.

Examples lie in an inverted index in blocks of similar ones.  The rarer terms' lists
are read in full.  The most frequent terms also have their largest weight in each
block: only a block whose rare terms and largest weights together could reach the
nearest neighbours found so far has its frequent terms scored, so the neighbours are
exact.  Their votes, weighted by similarity, give the score, drawn towards the rate
among all examples; the neighbours are the evidence.  A document's own text is never
its neighbour, so equal texts have equal scores.

Labels are learnt from a bounded sample (``max_examples``); document frequencies
cover every document.  Odd rows: null and empty texts get the examples' rate of
toxic texts; examples without a label are ignored, and examples of one text are one
example with their mean label; with no labelled example at all every score is 0.5.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha1
from itertools import compress, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorwatch.llm.storage import cut_lineage
from vectorwatch.session import ship_package, stored

WORD = re.compile(r"[^\W\d_]+")
BEGINNING = 4
BATCH = 256
FREQUENT_TERMS = 1024
BLOCK = 32
FIRST_BLOCKS = 4
NEUTRAL = 0.5
PRIOR = 2  # weight of the examples' toxic rate, as so many equal neighbours


def all_terms(text: str | None) -> set[str]:
    """The words of a text, and the beginnings (``idio-``) that longer words share with their inflected forms."""
    found = set(WORD.findall((text or "").lower()))
    return found | {word[:BEGINNING] + "-" for word in found if len(word) > BEGINNING}


class Terms:
    """Numbered terms.  Where a word has a number, so does its beginning."""

    def __init__(self, numbers: dict[str, int]):
        self.numbers = numbers
        self.beginnings = np.full(len(numbers), -1, np.int32)  # per word: the number of its beginning, or -1
        for term, number in numbers.items():
            if len(term) > BEGINNING and term[-1] != "-":
                self.beginnings[number] = numbers[term[:BEGINNING] + "-"]

    def count(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and counts of a text's terms; a term that has no number gets -1."""
        found = Counter(WORD.findall((text or "").lower()))
        words = np.fromiter(map(self.numbers.get, found, repeat(-1)), np.int64, len(found))
        counts = np.fromiter(found.values(), np.int64, len(found))
        # Only words without a number have their beginnings looked up by text.
        unseen = Counter()
        for word in compress(found, words < 0):
            if len(word) > BEGINNING:
                unseen[word[:BEGINNING] + "-"] += found[word]
        others = np.fromiter(map(self.numbers.get, unseen, repeat(-1)), np.int64, len(unseen))
        other_counts = np.fromiter(unseen.values(), np.int64, len(unseen))
        starts = np.where(words < 0, -1, self.beginnings[words]) if len(self.beginnings) else words
        begun, at = np.unique(np.concatenate([starts[starts >= 0], others[others >= 0]]), return_inverse=True)
        sums = np.bincount(at, np.concatenate([counts[starts >= 0], other_counts[others >= 0]]), len(begun))
        return (np.concatenate([words, begun, others[others < 0]]),
                np.concatenate([counts, sums.astype(np.int64), other_counts[others < 0]]))

    def counted(self, text: str | None) -> tuple[np.ndarray, np.ndarray, bytes]:
        """Numbers and counts of a text's terms, and a digest that tells texts apart."""
        numbers, counts = self.count(text)
        digest = sha1((text or "").encode("utf-8", "surrogatepass")).digest()
        return numbers.astype(np.int32), counts.astype(np.int32), digest


def counted_texts(terms: Terms, texts: list[str | None]) -> pa.StructArray:
    """What :meth:`Terms.counted` gives for each text, as one array of structs."""
    numbers, counts, digests = zip(*map(terms.counted, texts)) if texts else ((), (), ())
    ends = pa.array(np.cumsum([0, *map(len, numbers)]), pa.int32())
    lists = [pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *values])) for values in (numbers, counts)]
    return pa.StructArray.from_arrays([*lists, pa.array(digests, pa.binary())], ["terms", "counts", "digest"])


@dataclass
class ExampleIndex:
    """Labelled example vectors by term, in blocks of similar examples."""

    weights: np.ndarray
    unseen: float  # weight of a term that no example holds
    ids: list
    digests: list[bytes]
    labels: np.ndarray
    starts: np.ndarray  # per term: its first posting; one more closes the last term
    examples: np.ndarray
    values: np.ndarray
    column: np.ndarray  # per term: its column of ``frequent``, or -1
    frequent: list[tuple[np.ndarray, np.ndarray]]  # per block: places and values of its weights of the most frequent terms
    largest: np.ndarray  # per block: their largest weights
    base_rate: float

    @classmethod
    def build(cls, weights: np.ndarray, examples: list[tuple], unseen: float = 0.0) -> ExampleIndex:
        """``examples`` are (id, label, term numbers, counts, digest of the text)."""
        def frequent_weights(examples: list[tuple]) -> np.ndarray:
            out = np.zeros((len(examples), len(most)), np.float32)
            for row, (_, _, own, counts, _) in zip(out, examples):
                own = np.asarray(own, int)
                held = column[own] >= 0
                row[column[own[held]]] = unit_vector(weights, own, counts)[held]
            return out

        held = np.bincount(np.concatenate([np.asarray(e[2], int) for e in examples] or [np.zeros(0, int)]),
                           minlength=len(weights))
        most = np.argsort(-held, kind="stable")[:FREQUENT_TERMS]
        column = np.full(len(weights), -1, np.int32)
        column[most] = np.arange(len(most))
        frequent = frequent_weights(examples)
        if len(examples) and len(most):
            # Examples led by the same terms are similar, which keeps a block's largest weights low.
            leading = np.argsort(-frequent, axis=1)[:, :3].T
            order = np.lexsort(leading[::-1])
            examples, frequent = [examples[i] for i in order], frequent[order]
        blocks = -(-len(examples) // BLOCK)
        padded = np.zeros((blocks * BLOCK, len(most)), np.float32)
        padded[:len(examples)] = frequent

        sizes = [len(e[2]) for e in examples]
        term = np.concatenate([np.asarray(e[2], np.int32) for e in examples] or [np.zeros(0, np.int32)])
        value = np.concatenate([unit_vector(weights, e[2], e[3]).astype(np.float32) for e in examples]
                               or [np.zeros(0, np.float32)])
        order = np.argsort(term, kind="stable")
        labels = np.array([e[1] for e in examples], float)
        return cls(weights, unseen, [e[0] for e in examples], [e[4] for e in examples], labels,
                   np.concatenate([[0], np.cumsum(held)]), np.repeat(np.arange(len(examples), dtype=np.int32), sizes)[order],
                   # Few of these weights differ from zero, and every worker holds the index.
                   value[order], column, [(at.astype(np.int32), block[at]) for block in padded.reshape(blocks, BLOCK * len(most))
                                          for at in [np.flatnonzero(block)]],
                   padded.reshape(blocks, BLOCK, len(most)).max(1),
                   float(labels.mean()) if examples else 0.5)

    def nearest(self, batch: list[tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[list[tuple[float, int]]]:
        """For each document, given as term numbers and counts: the ``k`` examples of highest cosine, best first."""
        queries = np.zeros((len(batch), self.largest.shape[1]), np.float32)
        rare = np.zeros((len(batch), len(self.largest) * BLOCK), np.float32)
        for query, found, (own, counts) in zip(queries, rare, batch):
            known = own >= 0
            others = self.unseen * (1 + np.log(counts[~known]))
            own, weights = own[known], unit_vector(self.weights, own[known], counts[known], others)
            column = self.column[own]
            query[column[column >= 0]] = weights[column >= 0]
            own, weights = own[column < 0], weights[column < 0]
            # All postings of these terms, read in one pass.
            sizes = self.starts[own + 1] - self.starts[own]
            ends = np.cumsum(sizes)
            at = np.arange(sizes.sum()) + np.repeat(self.starts[own] - ends + sizes, sizes)
            found[:] = np.bincount(self.examples[at], self.values[at] * np.repeat(weights, sizes), len(found))
        shape = (len(batch), len(self.largest), BLOCK)
        if not shape[1]:
            yield from [[]] * len(batch)
            return
        bounds = queries @ self.largest.T + rare.reshape(shape).max(2)
        cosines = np.full(shape, -np.inf, np.float32)
        # The most promising blocks set the limit that the others must be able to reach.
        first = min(max(FIRST_BLOCKS, -(-2 * k // BLOCK)), shape[1])
        top = np.argpartition(-bounds, first - 1, axis=1)[:, :first]
        open_blocks = np.zeros(shape[:2], bool)
        np.put_along_axis(open_blocks, top, True, 1)
        self._score(cosines, open_blocks, queries, rare)
        found = np.take_along_axis(cosines, top[:, :, None], 1).reshape(len(batch), -1)
        limits = (np.partition(found, -k, axis=1)[:, -k] if found.shape[1] >= k else np.zeros(len(batch))) - 1e-5
        self._score(cosines, (bounds >= limits[:, None]) & ~open_blocks, queries, rare)
        for found, limit in zip(cosines.reshape(len(batch), -1), limits):
            yield highest(found, max(limit, 0), k)

    def _score(self, cosines: np.ndarray, wanted: np.ndarray, queries: np.ndarray, rare: np.ndarray) -> None:
        """Fill in the cosines of the wanted blocks, a block at a time for all documents that want it."""
        for block in np.flatnonzero(wanted.any(0)):
            # Scoring a few documents too many costs less than picking out the others.
            rows = slice(None) if wanted[:, block].mean() > 0.5 else np.flatnonzero(wanted[:, block])
            own = slice(block * BLOCK, (block + 1) * BLOCK)
            frequent = np.zeros((BLOCK, queries.shape[1]), np.float32)
            at, values = self.frequent[block]
            frequent.reshape(-1)[at] = values
            cosines[rows, block] = rare[rows, own] + queries[rows] @ frequent.T

    def scores(self, texts: list[tuple], k: int) -> Iterator[tuple[float, list]]:
        """Per counted text, the weighted vote of the nearest examples of other texts, and their ids."""
        for start in range(0, len(texts), BATCH):
            batch = texts[start:start + BATCH]
            for (_, _, own), found in zip(batch, self.nearest([t[:2] for t in batch], k + 1)):
                near = [n for n in found if self.digests[n[1]] != own][:k]
                total = sum(s for s, _ in near)
                vote = sum(s * self.labels[at] for s, at in near)
                yield float((vote + PRIOR * self.base_rate) / (total + PRIOR)), [self.ids[at] for _, at in near]


def highest(cosines: np.ndarray, limit: float, k: int) -> list[tuple[float, int]]:
    """The ``k`` highest positive cosines, none below ``limit``, with their places; what differs by
    rounding only is in order of place."""
    found = np.flatnonzero((cosines >= limit) & (cosines > 0))
    best = found[np.lexsort((found, -cosines[found].round(6)))][:k]
    return list(zip(cosines[best].tolist(), best.tolist()))


def unit_vector(weights: np.ndarray, own, counts, others=()) -> np.ndarray:
    """Weighted terms of a text, scaled by the length of its whole vector; ``others`` are its further entries."""
    own_weights = (1 + np.log(np.asarray(counts, float))) * weights[np.asarray(own, int)]
    length = np.sqrt(np.sum(own_weights ** 2) + np.sum(np.square(others)))
    return own_weights / length if length else own_weights


def term_strengths(examples: DataFrame) -> tuple[list[str], np.ndarray]:
    """Every term of the examples, and how strongly it tells toxic from other texts.

    The strength is the distance, in standard deviations, of a term's toxic
    examples from the number that chance would give, plus a constant for all
    terms.  Equal examples count once.
    """
    @F.pandas_udf("array<string>")
    def distinct_terms(texts: pd.Series) -> pd.Series:
        return pd.Series([list(all_terms(t)) for t in texts], dtype=object)

    total, toxic = examples.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    # The examples are a bounded sample, and so are their terms.
    counted = (examples.select("label", F.explode(distinct_terms("text")).alias("term"))
               .groupBy("term").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("toxic")).toArrow())
    n, held = (counted[c].to_numpy().astype(float) for c in ("n", "toxic"))
    share = toxic / max(total, 1)
    spread = np.sqrt(n * share * (1 - share))
    return counted["term"].to_pylist(), NEUTRAL + np.abs(held - n * share) / np.where(spread > 0, spread, 1)


def score_documents(docs: DataFrame, labels: DataFrame, keep: Sequence[str], id_col: str = "doc_id",
                    text_col: str = "text", label_col: str = "toxic", max_examples: int = 10_000,
                    neighbours: int = 25) -> DataFrame:
    """Every document's ``row`` (a struct of its ``keep`` columns), ``score`` (0 to 1) and ``evidence``.

    The evidence is the ids of the nearest examples, nearest first.  ``labels`` has
    the id and a 0/1 label; at most ``max_examples`` labelled documents are used:
    those whose ids have the smallest hashes, which is a fixed random choice.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sample = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .dropna().orderBy(F.xxhash64("id"), "id", "label").limit(max_examples))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    # The sample's size is bounded above, so its ids can go to every task.
    examples = cut_lineage(texts.join(F.broadcast(sample), "id").groupBy("text")
                           .agg(F.min("id").alias("id"), F.avg("label").alias("label")))
    listed, strengths = term_strengths(examples)
    terms = Terms({term: number for number, term in enumerate(listed)})
    known = spark.sparkContext.broadcast(terms)

    @F.arrow_udf("terms array<int>, counts array<int>, digest binary")
    def count(texts: pa.Array) -> pa.Array:
        # A few texts at a time, so that a worker never holds a whole batch as Python objects.
        parts = [counted_texts(known.value, texts.slice(start, BATCH).to_pylist()) for start in range(0, len(texts), BATCH)]
        return pa.concat_arrays(parts or [counted_texts(known.value, [])])

    # Each text is split into terms once, for the document frequencies and for the scores.
    counted = stored(docs.select(F.struct(*keep).alias("row"), count(text_col).alias("found")))
    held = (counted.select(F.explode("found.terms").alias("term")).filter("term >= 0")
            .groupBy("term").agg(F.count(F.lit(1)).alias("n")).toArrow())
    frequency = np.zeros(len(listed))
    frequency[held["term"].to_numpy()] = held["n"].to_numpy()
    idf = np.log((1 + counted.count()) / (1 + frequency)) + 1

    rows = examples.select("id", "label", count("text").alias("found")).select("id", "label", "found.*").toArrow()
    columns = [rows["id"].to_pylist(), rows["label"].to_pylist(),
               *([v.values.to_numpy() for v in rows[c]] for c in ("terms", "counts")), rows["digest"].to_pylist()]
    unseen = NEUTRAL * (np.log(1 + rows.num_rows) + 1)
    index = ExampleIndex.build(idf * strengths, sorted(zip(*columns), key=lambda e: (e[0], e[4])), unseen)
    shared = spark.sparkContext.broadcast(index)

    @F.pandas_udf("score double, evidence array<long>")
    def score(terms: pd.Series, counts: pd.Series, digests: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(shared.value.scores(list(zip(terms, counts, digests)), neighbours),
                            columns=["score", "evidence"])

    return (counted.select("row", score("found.terms", "found.counts", "found.digest").alias("s"))
            .select("row", "s.score", "s.evidence"))

"""Byte-level BPE encoding and decoding of whole texts.

A text is split by the vocabulary's pattern, and each piece is merged on its
own: always the adjacent pair of the lowest rank, the leftmost first.  Short pieces
are merged one by one in a list of their pairs' ranks.  For longer ones a segment
tree over the piece's byte positions holds the lowest pair rank of every range,
so finding the next merge reads the root and making it updates three leaves and
their ancestors.  The trees of many distinct pieces are the rows of one array
and merge side by side; a piece found before is taken from memory.

Odd rows: a null text counts as empty and has no ids.  A single piece may be of
any length; its tree grows with it.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from vectorwatch.session import ship_package

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Unicode's White_Space characters.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The split pattern never joins what this one separates, so a part between white
# space is split further only once, however often it occurs.
PARTS = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")

NONE = np.iinfo(np.int64).max
KNOWN_PARTS = 500_000
BYTES_AT_ONCE = 2_000_000
ROWS_DECODED_AT_ONCE = 500
TREE_CELLS = 1 << 17
SHORT = 32  # bytes of a piece that is merged without a tree


def read_vocabulary(path: str) -> list[bytes]:
    """Token bytes by id, from a rank file of ``base64 rank`` lines."""
    with open(path, "rb") as file:
        pairs = [line.split() for line in file if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class Encoder:
    """Encodes texts by one vocabulary; lives in a Python worker."""

    def __init__(self, tokens: list[bytes]):
        import regex

        self.split = regex.compile(SPLIT_PATTERN).findall
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        merges = {self.ranks[t[:i]] * len(tokens) + self.ranks[t[i:]]: rank
                  for t, rank in self.ranks.items() for i in range(1, len(t))
                  if t[:i] in self.ranks and t[i:] in self.ranks}
        self.size = len(tokens)
        self.pairs = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[p] for p in self.pairs.tolist()], np.int64)
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in self.ranks.items()}
        self.known: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that two neighbours make, or NONE."""
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (right >= 0), self.merged[at], NONE)

    def _merge_short(self, piece: bytes) -> bytes:
        """Packed token ids of one short piece."""
        rank, none = self.ranks.get, self.size
        tokens = [piece[i:i + 1] for i in range(len(piece))]
        pairs = [rank(piece[i:i + 2], none) for i in range(len(piece) - 1)]
        while pairs and (lowest := min(pairs)) < none:
            at = pairs.index(lowest)
            tokens[at] += tokens.pop(at + 1)
            del pairs[at]
            if at:
                pairs[at - 1] = rank(tokens[at - 1] + tokens[at], none)
            if at < len(pairs):
                pairs[at] = rank(tokens[at] + tokens[at + 1], none)
        return b"".join([self.packed[token] for token in tokens])

    def _merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Packed token ids of pieces of at most ``width`` bytes (a power of two)."""
        n, rows = len(pieces), np.arange(len(pieces))
        lengths = np.fromiter(map(len, pieces), np.int64, n)
        inside = np.arange(width) < lengths[:, None]
        ids = np.full((n, width + 1), -1, np.int64)  # the last column stands for "no neighbour"
        ids[:, :width][inside] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, width + 2), (n, 1))
        before = np.tile(np.arange(-1, width), (n, 1))
        tree = np.full((n, 2 * width), NONE, np.int64)
        rank = self._rank(ids[:, :-1], ids[:, 1:])
        leaf = np.where(rank == NONE, NONE, rank * width + np.arange(width))
        tree[:, width:] = leaf
        level = width
        while level > 1:
            half = level // 2
            tree[:, half:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level = half
        while len(rows := rows[tree[rows, 1] != NONE]):
            rank, at = np.divmod(tree[rows, 1], width)
            gone = after[rows, at]
            then, last = after[rows, gone], before[rows, at]
            then = np.minimum(then, width)
            ids[rows, at], ids[rows, gone] = rank, -1
            after[rows, at], before[rows, then] = then, at
            right = self._rank(rank, ids[rows, then])
            left = np.where(last < 0, NONE, self._rank(ids[rows, last], rank))
            tree[rows, width + gone] = NONE
            tree[rows, width + at] = np.where(right == NONE, NONE, right * width + at)
            some = last >= 0
            tree[rows[some], width + last[some]] = np.where(
                left == NONE, NONE, left * width + last)[some]
            changed = np.concatenate([gone, at, np.maximum(last, 0)]) + width
            trees = np.tile(rows, 3)
            while changed[0] > 1:
                changed >>= 1
                tree[trees, changed] = np.minimum(tree[trees, 2 * changed], tree[trees, 2 * changed + 1])
        live = ids >= 0
        packed, ends = ids[live].astype("<i4").tobytes(), (4 * np.cumsum(live.sum(1))).tolist()
        return [packed[start:end] for start, end in zip([0, *ends], ends)]

    def encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        """Token ids, as packed 32-bit integers, of each piece."""
        found, groups = {}, {}
        for piece in pieces:
            raw = piece.encode()
            if raw in self.packed:
                found[piece] = self.packed[raw]
            elif len(raw) <= SHORT:
                found[piece] = self._merge_short(raw)
            else:
                groups.setdefault(1 << (len(raw) - 1).bit_length(), []).append((piece, raw))
        for width, group in groups.items():
            step = max(1, TREE_CELLS // width)
            for i in range(0, len(group), step):
                names, raws = zip(*group[i:i + step])
                found.update(zip(names, self._merge(list(raws), width)))
        return found

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text, packed as 32-bit integers."""
        parts = [PARTS.findall(text or "") for text in texts]
        if len(self.known) > KNOWN_PARTS:
            self.known = {}
        # Unlike "-" with the keys, difference() does not go through all that is known.
        new = set().union(*parts).difference(self.known)
        # A word of plain letters, with or without a space before it, is one piece.
        pieces = {part: [part] if part.isascii() and part.removeprefix(" ").isalpha() else self.split(part) for part in new}
        self.known |= self.encode_pieces(set(chain.from_iterable(pieces.values())).difference(self.known))
        known = self.known.__getitem__
        self.known |= {part: b"".join(map(known, own)) for part, own in pieces.items() if len(own) > 1}
        return [b"".join(map(known, own)) for own in parts]


def _portions(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold about as many bytes of text as are split at once."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(sizes):
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + BYTES_AT_ONCE)))
        yield batch.slice(start, stop - start)
        start = stop


class Vocabulary:
    """Token bytes by id, as sent to the workers.

    The encoder made from them belongs to them: Spark has a worker drop both once it
    runs a job that does without, so later jobs have the memory to themselves.
    """

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self.tokens)


def encode(texts: DataFrame, text_col: str, ids_col: str, vocabulary: str) -> DataFrame:
    """``texts`` with the token ids (array of int) of a text column, by the rank file ``vocabulary``.

    The file is read once, where the job is started, and sent to the workers:
    its size is that of a vocabulary.
    """
    ship_package(texts.sparkSession)
    shared = texts.sparkSession.sparkContext.broadcast(Vocabulary(read_vocabulary(vocabulary)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value.encoder
        for batch in batches:
            for part in _portions(batch, text_col):
                packed = encoder.encode(part[text_col].to_pylist())
                ends = np.cumsum([0, *map(len, packed)], dtype=np.int64) // 4
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                               pa.array(np.frombuffer(b"".join(packed), "<i4")))
                yield pa.RecordBatch.from_arrays([*part.columns, ids], names=[*part.schema.names, ids_col])

    return texts.mapInArrow(run, StructType([*texts.schema.fields, StructField(ids_col, ArrayType(IntegerType()))]))


def decode(rows: DataFrame, ids_col: str, bytes_col: str, vocabulary: str) -> DataFrame:
    """``rows`` with the bytes (binary) that a column of token ids stands for; null ids give null."""
    ship_package(rows.sparkSession)
    tokens = rows.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = tokens.value.__getitem__
        for batch in batches:
            for start in range(0, len(batch), ROWS_DECODED_AT_ONCE):
                part = batch.slice(start, ROWS_DECODED_AT_ONCE)
                ids, lengths = part[ids_col].flatten().to_numpy().tolist(), part[ids_col].value_lengths().to_pylist()
                ends = np.cumsum([0, *(n or 0 for n in lengths)]).tolist()
                found = [None if n is None else b"".join(map(token, ids[end - n:end]))
                         for n, end in zip(lengths, ends[1:])]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.binary())],
                                                 names=[*part.schema.names, bytes_col])

    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField(bytes_col, BinaryType())]))

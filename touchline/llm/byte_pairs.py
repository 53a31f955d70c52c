"""Byte-level BPE encoding and decoding with a public tokenizer's ranks.

A text is split by the tokenizer's pattern, and each match is merged on its own: the pair of
neighbouring tokens with the lowest rank first, the leftmost of equals. A segment tree over
the byte positions keeps, for every range, the lowest rank of a pair that starts in it, so a
merge finds its pair from the root and updates three leaves. A match of n bytes costs n log n
steps, however long it is; the trees of many matches are kept in one array and stepped together.

Matches never reach from a visible character over the white space behind it, so runs that start
with white space and end before the next are encoded independently, and each task remembers the
token ids of runs it has met.
"""

from __future__ import annotations

import base64
import sys
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm.frames import text_groups

#: The split pattern published with the vocabulary; white space is Unicode's White_Space.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
_MATCH = regex.compile(PATTERN)
_RUN = regex.compile(r"\p{White_Space}*\P{White_Space}+|\p{White_Space}+")
#: Runs a task remembers before it starts afresh, and the longest run worth remembering.
_REMEMBERED, _MEMORABLE = 500_000, 64
#: Above every rank.
_NO_PAIR = (1 << 31) - 1
#: Matches of more bytes than this are merged one by one.
_LONG = 128
#: Leaves of all trees that are merged side by side.
_TREE_CELLS = 1 << 19


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one long match."""
    n = len(piece)
    size = 1 << (n - 1).bit_length()
    rank = ranks.get
    tree = [_NO_PAIR] * (2 * size)
    tree[size:size + n - 1] = [rank(piece[i:i + 2], _NO_PAIR) for i in range(n - 1)]
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    end = list(range(1, n + 1))  # of the token that starts at a place
    before = list(range(-1, n))  # start of the token to the left

    def update(place: int, value: int) -> None:
        node = place + size
        tree[node] = value
        while node > 1:
            node >>= 1
            low = min(tree[2 * node], tree[2 * node + 1])
            if tree[node] == low:
                break
            tree[node] = low

    while (least := tree[1]) < _NO_PAIR:
        node = 1
        while node < size:
            node *= 2
            if tree[node] != least:
                node += 1
        start = node - size
        gone = end[start]
        stop = end[start] = end[gone]
        update(gone, _NO_PAIR)
        update(start, rank(piece[start:end[stop]], _NO_PAIR) if stop < n else _NO_PAIR)
        if stop < n:
            before[stop] = start
        if start:
            left = before[start]
            update(left, rank(piece[left:stop], _NO_PAIR))
    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start:end[start]]])
        start = end[start]
    return ids


class Merger:
    """Merges the bytes of many matches side by side, one segment tree each.

    Trees of one size lie in one array, so a step takes the next merge of every match at once.
    """

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {(ranks[t[:i]], ranks[t[i:]]): r for t, r in ranks.items() for i in range(1, len(t))
                 if t[:i] in ranks and t[i:] in ranks}
        self._of = ranks
        keys = np.array([a << 32 | b for a, b in pairs] + [_NO_PAIR << 30], dtype=np.int64)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._ranks = np.array([*pairs.values(), _NO_PAIR], dtype=np.int32)[order]
        self._bytes = np.array([ranks.get(bytes([b]), -1) for b in range(256)], dtype=np.int32)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that two neighbours form; -1 stands for no neighbour."""
        key = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self._keys, key)
        at[at == len(self._keys)] = 0
        return np.where((self._keys[at] == key) & (left >= 0) & (right >= 0), self._ranks[at], _NO_PAIR)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece as packed 32-bit integers."""
        found = [np.array(merge_long(p, self._of), np.int32).tobytes() if len(p) > _LONG else b"" for p in pieces]
        sizes = np.array([1 << max(1, (len(p) - 1).bit_length()) for p in pieces], dtype=np.int64)
        for size in np.unique(sizes[sizes <= _LONG]).tolist():
            rows = np.flatnonzero(sizes == size)
            step = max(1, _TREE_CELLS // size)
            for start in range(0, len(rows), step):
                part = rows[start:start + step]
                for row, ids in zip(part.tolist(), self._merge_alike([pieces[i] for i in part], size)):
                    found[row] = ids
        return found

    def _merge_alike(self, pieces: list[bytes], size: int) -> list[bytes]:
        """Pieces of at most ``size`` bytes, a power of two."""
        count, width = len(pieces), size + 2
        # Per piece: place 0 stands left of the first byte, places 1 to size hold the bytes.
        padded = np.frombuffer(b"".join(p.ljust(size, b"\0") for p in pieces), np.uint8).reshape(count, size)
        inside = np.arange(size) < np.array([len(p) for p in pieces])[:, None]
        token = np.full((count, width), -1, dtype=np.int32)
        token[:, 1:-1] = np.where(inside, self._bytes[padded], -1)
        right = np.tile(np.minimum(np.arange(1, width + 1), size + 1), (count, 1)).ravel()
        left = np.tile(np.maximum(np.arange(-1, width - 1), 0), (count, 1)).ravel()
        tree = np.full((count, 2 * size), _NO_PAIR, dtype=np.int32)
        tree[:, size:] = self._rank(token[:, 1:-1].ravel(), token[:, 2:].ravel()).reshape(count, size)
        for node in range(size - 1, 0, -1):
            np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1], out=tree[:, node])
        tokens, tree = token.ravel(), tree.ravel()
        levels = size.bit_length() - 1
        live = np.arange(count)
        while True:
            least = tree[live * (2 * size) + 1]
            live, least = live[least < _NO_PAIR], least[least < _NO_PAIR]
            if not len(live):
                break
            root, base = live * (2 * size), live * width
            node = np.ones(len(live), dtype=np.int64)
            for _ in range(levels):  # down to the leftmost leaf with the lowest rank
                node *= 2
                node += tree[root + node] != least
            place = node - size + 1
            gone = right[base + place]
            after = right[base + gone]
            before = left[base + place]
            tokens[base + place] = least
            tokens[base + gone] = -1
            right[base + place] = after
            left[base + after] = place
            tree[root + gone + size - 1] = _NO_PAIR
            tree[root + node] = self._rank(least, tokens[base + after])
            has = before > 0
            tree[(root + before + size - 1)[has]] = self._rank(tokens[base + before], least)[has]
            changed = np.concatenate((node, gone + size - 1, np.where(has, before + size - 1, node)))
            roots = np.concatenate((root, root, root))
            for _ in range(levels):
                changed >>= 1
                child = roots + 2 * changed
                tree[roots + changed] = np.minimum(tree[child], tree[child + 1])
        tokens = tokens.reshape(count, width)
        alive = tokens >= 0
        packed = tokens[alive].tobytes()
        ends = (alive.sum(axis=1).cumsum() * tokens.itemsize).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]


class Vocabulary:
    """Ranks of a tokenizer that splits texts by ``PATTERN``; a token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self._merger: Merger | None = None
        self._known: dict[str, bytes] = {}

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """From a .tiktoken file: a token in base64 and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)})

    def __reduce__(self) -> tuple:
        return Vocabulary, (self.ranks,)

    def _learn(self, runs: set[str]) -> dict[str, bytes]:
        """The ids of new runs as packed 32-bit integers."""
        self._merger = self._merger or Merger(self.ranks)
        # A run of letters, with or without a space before it, is one match.
        words = [run for run in runs if run.removeprefix(" ").isalpha()]
        others = {run: _MATCH.findall(run) for run in runs.difference(words)}
        matches = list(dict.fromkeys(chain(words, *others.values())))
        coded = [m.encode("utf-8", "surrogatepass") for m in matches]
        ranks = list(map(self.ranks.get, coded))
        merged = iter(self._merger.merge([c for c, rank in zip(coded, ranks) if rank is None]))
        packed = {m: next(merged) if rank is None else rank.to_bytes(4, sys.byteorder)
                  for m, rank in zip(matches, ranks)}
        for run, found in others.items():
            packed[run] = b"".join([packed[m] for m in found])
        return packed

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of whole texts, special tokens' names taken as ordinary text."""
        split = [_runs(text) for text in texts]
        learned = self._learn(set().union(*split).difference(self._known))
        known = self._known | learned
        if len(known) > _REMEMBERED:
            self._known = {}
        self._known.update((run, ids) for run, ids in learned.items() if len(run) <= _MEMORABLE)
        return [np.frombuffer(b"".join([known[r] for r in runs]), dtype=np.int32) for runs in split]

    def tokens(self) -> list[bytes]:
        """Bytes of every id; ids that no token has give no bytes."""
        found = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, number in self.ranks.items():
            found[number] = token
        return found


def _runs(text: str) -> list[str]:
    """A text cut wherever white space follows a visible character."""
    if "  " in text or text.endswith(" "):
        return _RUN.findall(text)
    first, *others = text.split(" ")  # other white space stays inside its run
    return [first, *[f" {run}" for run in others]] if first else [f" {run}" for run in others]


def encode(spark: SparkSession, docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """(doc_id, token_ids) of every row, in the order and number of the rows given.

    NULL and empty texts have no ids. The vocabulary goes to each executor once.
    """
    shared = spark.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for start, group in text_groups(batch, 1, chars=4_000_000):
                ids = own.encode([t or "" for t in group])
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(group)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))],
                    names=["doc_id", "token_ids"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string"))
    ids = T.StructField("token_ids", T.ArrayType(T.IntegerType()))
    return rows.mapInArrow(run, T.StructType([rows.schema["doc_id"], ids]))


def decode(spark: SparkSession, encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` (doc_id, token_ids) with a column ``decoded``, the bytes its ids stand for.

    NULL in place of the ids gives no bytes; an id outside the vocabulary raises an error.
    """
    shared = spark.sparkContext.broadcast(vocabulary.tokens())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            texts = [b"".join(map(token, ids.values.to_numpy().tolist())) if ids.is_valid else b""
                     for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.binary())], names=["doc_id", "token_ids", "decoded"])

    rows = encoded.select("doc_id", "token_ids")
    return rows.mapInArrow(run, T.StructType([*rows.schema, T.StructField("decoded", T.BinaryType())]))

"""Alignment of two tokenizers' tokens on the same texts, by diagonal run skipping.

Both tokenizers cut the same bytes, and wherever tokens of both end together the text falls into groups.
Most groups hold one token of each, so for long stretches the n-th token of one ends where token n + shift of the other
does. On such a diagonal the two arrays of ends are compared in slices that double in length, which jumps over the
stretch. The irregular group behind it is resolved by stepping on whichever token ends first, and leaves the next shift.

Neither tokenizer has tokens that reach from a visible character to the space behind it, so a group never reaches over
the end of a word. Each task aligns a word when it first meets it, many new words at a time, and remembers its groups.

``link_counts`` counts how often two token ids overlap in a corpus and ``score_links`` judges each text's
overlaps by these counts, for example to carry embeddings from one vocabulary to the other.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress, count, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm.frames import stored, text_groups
from touchline.llm.tokens import ByteTokens, PieceTokens

#: A pair of ids with this share of all links, or more, is frequent; there are at most 1 / share of those.
FREQUENT = 1 / (1 << 21)
#: Links a task holds before it sums them up.
_HELD = 1 << 20
#: In a pair's key the first id stands above this many bits of the second.
_SHIFT = 32
#: Rows of a partition that can be told apart.
_ROW_BITS = 40
#: Rows of token lists that a task takes at a time.
BATCH_ROWS = 500
_TOKENS = ("a_ids", "b_ids", "a_sizes", "b_sizes")
#: The space between a visible character and the next word, which may start with white space.
_BETWEEN = re.compile(r" (?<=\S )")
#: Characters of the words a task remembers, each word counted as so many more; then it starts afresh.
_REMEMBERED, _WORD_COST = 10_000_000, 8
#: Marks a remembered id that ends a group.
_LAST = 1 << 30


def irregular_groups(a: list[int], b: list[int]) -> list[tuple[int, int, int, int]]:
    """(from, to, from, to) in the ends ``a`` and ``b`` of every group that doesn't hold one token of each.

    Both arrays rise and have the same last value.
    """
    found: list[tuple[int, int, int, int]] = []
    size = len(a)
    i = j = 0
    while i < size:
        if a[i] == b[j]:
            i, j, step = i + 1, j + 1, 2
            while a[i:i + step] == b[j:j + step]:
                i, j, step = i + step, j + step, 2 * step
                if i >= size:
                    return found
            while step > 2:
                step //= 2
                if a[i:i + step] == b[j:j + step]:
                    i, j = i + step, j + step
            if a[i] == b[j]:
                i, j = i + 1, j + 1
        first_a, first_b = i, j
        while (left := a[i]) != (right := b[j]):
            if left < right:
                i += 1
            else:
                j += 1
        i, j = i + 1, j + 1
        found.append((first_a, i, first_b, j))
    return found


def _closing(tokens: int, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Places of the tokens that end a group; the groups from ``first`` to before ``last`` hold more than one."""
    change = np.zeros(tokens + 1, np.int8)
    change[first] += 1
    change[last - 1] -= 1
    return np.flatnonzero(change.cumsum(dtype=np.int8)[:-1] == 0)


def group_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every group, the places in ``a`` and ``b`` of the tokens that end it."""
    rows = np.array(irregular_groups(a.tolist(), b.tolist()), np.int64).reshape(-1, 4)
    return _closing(len(a), rows[:, 0], rows[:, 1]), _closing(len(b), rows[:, 2], rows[:, 3])


@lru_cache(maxsize=1)
def _numbers(size: int) -> list[str]:
    """Every number below ``size`` with a comma behind it, then with a bar, then with a semicolon."""
    return [f"{i}{mark}" for mark in ",|;" for i in range(size)]


def notation(a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray, ends: list[int]) -> list[str]:
    """The groups of each text, written as ``1,2|3;4|5,6``: the ids 1 and 2 against 3, then 4 against 5 and 6.

    ``a_last`` and ``b_last`` are the places of the ids that end a group, ``ends`` those of both sides up to each text.
    """
    size = 1 << max(int(x.max(initial=0)) for x in (a, b)).bit_length()
    codes = np.empty(len(a) + len(b), np.int32)
    before_a = np.repeat(np.concatenate(([0], b_last[:-1] + 1)), np.diff(a_last, prepend=-1)) if len(a) else a
    before_b = np.repeat(a_last + 1, np.diff(b_last, prepend=-1))
    for ids, last, before, mark in ((a, a_last, before_a, 1), (b, b_last, before_b, 2)):
        marked = ids.copy()
        marked[last] += mark * size
        codes[np.arange(len(ids)) + before] = marked
    pieces = list(map(_numbers(size).__getitem__, codes.tolist()))
    return ["".join(pieces[start:end])[:-1] for start, end in zip([0, *ends], ends)]


class WordAligner:
    """Aligns texts word by word and remembers the words."""

    def __init__(self, first: ByteTokens, second: PieceTokens):
        self._first, self._second = first, second
        self._start()

    def _start(self) -> None:
        """Forgets all words."""
        self._places: defaultdict[str, int] = defaultdict(count().__next__)  # of the known words in these lists:
        self._a_ids: list[bytes | None] = []
        self._b_ids: list[bytes | None] = []
        self._groups: list[str | None] = []
        self._size = 0

    def __reduce__(self) -> tuple:
        return WordAligner, (self._first, self._second)

    def _first_ids(self, words: list[str]) -> np.ndarray:
        """Ids of all words, each with a space before it."""
        # White space at the end of a word would be cut differently with the next word's space behind it.
        parts, start = [], 0
        for i, word in enumerate(words, 1):
            if not word or word[-1].isspace() or i == len(words):
                parts.append(self._first.encode(" " + " ".join(words[start:i])))
                start = i
        return np.concatenate(parts).astype(np.int32)

    def _learn(self, words: list[str]) -> None:
        """Adds the ids of each word, marked where groups end, and the groups as text."""
        lists = self._second.encode(words)
        same = [ids is not None for ids in lists]
        words, lists = list(compress(words, same)), list(compress(lists, same))
        rows: list[list] = [[], [], []]
        if words:
            b_ends = np.cumsum([*map(len, lists)])
            a, b = self._first_ids(words), np.fromiter(chain.from_iterable(lists), np.int32, b_ends[-1])
            a_bytes, b_bytes = self._first.lengths[a].cumsum(), self._second.lengths[b].cumsum()
            a_ends = np.searchsorted(a_bytes, b_bytes[b_ends - 1]) + 1
            a_last, b_last = group_ends(a_bytes, b_bytes)
            rows[2] = notation(a, b, a_last, b_last, (a_ends + b_ends).tolist())
            for side, (ids, last, ends) in enumerate(((a, a_last, a_ends), (b, b_last, b_ends))):
                ids[last] |= _LAST
                packed, stops = ids.tobytes(), (4 * ends).tolist()
                rows[side] = [packed[start:stop] for start, stop in zip([0, *stops], stops)]
        for known, new in zip((self._a_ids, self._b_ids, self._groups), rows):
            left = iter(new)
            known.extend(new if all(same) else [next(left) if found else None for found in same])

    def align(self, texts: list[str | None]) -> tuple[list[bytes], list[bytes], list[str]]:
        """Packed ids of each text by both tokenizers, marked where groups end, and its groups as text."""
        place = self._places.__getitem__  # gives new words the next places
        split = [[*map(place, _BETWEEN.split(t))] if t else [] for t in texts]
        new = [*islice(reversed(self._places), len(self._places) - len(self._groups))][::-1]
        if new:
            self._learn(new)
        a, b, groups = (known.__getitem__ for known in (self._a_ids, self._b_ids, self._groups))
        found: tuple[list, list, list] = ([], [], [])
        for words in split:
            try:
                row = b"".join(map(a, words)), b"".join(map(b, words)), ";".join(map(groups, words))
            except TypeError:  # a word that the second tokenizer doesn't give back
                row = b"", b"", ""
            for column, value in zip(found, row):
                column.append(value)
        self._size += sum(map(len, new)) + _WORD_COST * len(new)
        if self._size > _REMEMBERED:
            self._start()
        return found


def _id_type(lengths: np.ndarray) -> np.dtype:
    """The smallest type for the ids of a vocabulary, whose tokens have these lengths."""
    return np.min_scalar_type(len(lengths) - 1)


def align(spark: SparkSession, docs: DataFrame, first: ByteTokens, second: PieceTokens, id_col: str = "doc_id",
          text_col: str = "text", packed: bool = False) -> DataFrame:
    """Token ids of every row by both tokenizers, and the numbers of tokens in each group.

    Returns row (a number of its own for each row), doc_id, a_ids, b_ids, a_sizes, b_sizes and groups, which has
    the groups as text (see ``notation``). ``first`` encodes a
    space and the text, since ``second`` puts that space there itself. NULL and empty texts have no tokens,
    nor has a text whose bytes the tokens of ``second`` don't give back.

    With ``packed`` there are n_a, n_b and n_groups in place of the sizes, and a_ids and b_ids are binary: unsigned
    numbers of the smallest width that holds the vocabulary. Spark stores and reads these much faster than arrays.
    """
    shared = spark.sparkContext.broadcast(WordAligner(first, second))
    types = [_id_type(first.lengths), _id_type(second.lengths)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << _ROW_BITS
        for batch in batches:
            for start, group in text_groups(batch, 1, chars=200_000):
                *sides, notes = shared.value.align(group)
                ids, sizes, counts = [], [], []
                for side, kind in zip(sides, types):
                    marked = np.frombuffer(b"".join(side), np.int32)
                    ends = np.cumsum([0, *map(len, side)]) // 4
                    last = np.flatnonzero(marked & _LAST)
                    groups = np.searchsorted(last, ends)  # groups before each text
                    own = marked & (_LAST - 1)
                    counts.append(np.diff(ends))
                    if packed:
                        offsets = (ends * kind.itemsize).astype(np.int32)
                        ids.append(pa.Array.from_buffers(pa.binary(), len(group), [
                            None, pa.py_buffer(offsets), pa.py_buffer(own.astype(kind))]))
                    else:
                        ids.append(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(own)))
                        sizes.append(pa.ListArray.from_arrays(pa.array(groups.astype(np.int32)),
                                                              pa.array(np.diff(last, prepend=-1).astype(np.int32))))
                more = map(pa.array, (*counts, np.diff(groups))) if packed else sizes
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + len(group))), batch.column(0).slice(start, len(group)),
                     *ids, *more, pa.array(notes, pa.string())], names=names)
                row += len(group)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string"))
    lists = "a_ids binary, b_ids binary, n_a long, n_b long, n_groups long" if packed else ", ".join(
        f"{name} array<int>" for name in _TOKENS)
    schema = T.StructType([T.StructField("row", T.LongType()), rows.schema["doc_id"],
                           *T.StructType.fromDDL(lists), T.StructField("groups", T.StringType())])
    names = schema.names
    return rows.mapInArrow(run, schema)


def links(a_lengths: np.ndarray, b_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (in the first tokens, in the second) of all pairs of tokens whose bytes overlap, in the order of the bytes.

    Each stretch between two neighbouring ends, of whichever tokens, lies in one token of each side.
    """
    sides = np.zeros(int(a_lengths.sum()) + 1, np.int8)
    sides[a_lengths.cumsum()] = 1
    sides[b_lengths.cumsum()] += 2
    sides = sides[sides > 0]
    return tuple(ends.cumsum() - ends for ends in (sides & 1, sides >> 1))


def _ids(column: pa.Array, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the ids of each row start and end, and the ids of all rows."""
    if pa.types.is_list(column.type):
        return np.asarray(column.offsets), column.values.to_numpy()
    kind = _id_type(lengths)
    column = column.cast(pa.large_binary())
    _, offsets, values = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] // kind.itemsize
    return offsets, np.frombuffer(values or b"", kind, offsets[-1])


def _linked(batch: pa.RecordBatch, lengths: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows of a batch in parts, from and to, with the key of each link's ids and the row it is in."""
    if not len(batch):
        return
    (tokens, a_ids), (others, b_ids) = (_ids(batch.column(batch.schema.get_field_index(name)), own)
                                        for name, own in zip(("a_ids", "b_ids"), lengths))
    start = 0
    while start < len(batch):
        stop = max(start + 1, int(np.searchsorted(tokens, tokens[start] + 200_000)))
        stop = min(stop, len(batch))
        a, b = a_ids[tokens[start]:tokens[stop]], b_ids[others[start]:others[stop]]
        in_a, in_b = links(lengths[0][a], lengths[1][b])
        until = np.searchsorted(in_a, tokens[start + 1:stop + 1] - tokens[start])
        yield (start, stop, a.astype(np.int64)[in_a] << _SHIFT | b[in_b],
               np.repeat(np.arange(stop - start), np.diff(until, prepend=0)))
        start = stop


def link_counts(spark: SparkSession, aligned: DataFrame, first: ByteTokens, second: PieceTokens) -> DataFrame:
    """(pair, n, best) of every two linked ids: their links, and whether the second id has no more with any other.

    ``pair`` holds the first id above 32 bits of the second.
    """
    lengths = spark.sparkContext.broadcast((first.lengths, second.lengths))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def summed() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate([np.zeros(0, np.int64), *held]), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], names=["pair", "n"])

        for batch in batches:
            for _, _, keys, _ in _linked(batch, lengths.value):
                held.append(keys)
                if sum(map(len, held)) > _HELD:
                    yield summed()
        yield summed()

    found = aligned.select("a_ids", "b_ids").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    found = stored(found.withColumn("b_id", F.col("pair").bitwiseAND((1 << _SHIFT) - 1)), "link_counts", BATCH_ROWS)
    most = F.broadcast(found.groupBy("b_id").agg(F.max("n").alias("most")))  # one row per id of the vocabulary at most
    return found.join(most, "b_id").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def score_links(spark: SparkSession, aligned: DataFrame, counts: DataFrame, first: ByteTokens, second: PieceTokens) -> DataFrame:
    """``aligned`` with n_links, n_best and count_sum in place of its tokens.

    ``n_best`` links are of a pair that is ``best`` in ``counts``, ``count_sum`` sums up the pairs' counts. Frequent
    pairs, a bounded number, go to every executor; the links of rare ones are joined.
    """
    counts = stored(counts, "link_counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = counts.where(F.col("n") >= max(1.0, total * FREQUENT)).toPandas().sort_values("pair")
    shared = spark.sparkContext.broadcast(
        (first.lengths, second.lengths, *(frequent[c].to_numpy() for c in ("pair", "n", "best"))))
    kept = [f for f in aligned.schema if f.name not in _TOKENS]
    new = ["n_links", "n_best", "count_sum", "pair"]
    schema = T.StructType([*kept, *[T.StructField(name, T.LongType()) for name in new]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_lengths, b_lengths, pairs, times, best = shared.value
        for batch in batches:
            own = [batch.column(batch.schema.get_field_index(f.name)) for f in kept]
            for start, stop, keys, owner in _linked(batch, (a_lengths, b_lengths)):
                at = np.minimum(np.searchsorted(pairs, keys), max(0, len(pairs) - 1))
                known = pairs[at] == keys if len(pairs) else np.zeros(len(keys), bool)
                at = at[known]
                sums = [np.bincount(owner, minlength=stop - start), np.bincount(owner[known][best[at]], minlength=stop - start),
                        _exact_sums(owner[known], times[at], stop - start)]
                yield pa.RecordBatch.from_arrays([*[c.slice(start, stop - start) for c in own], *map(pa.array, sums),
                                                  pa.nulls(stop - start, pa.int64())], names=schema.names)
                rare = np.flatnonzero(~known)
                if len(rare):
                    rows = own[kept_names.index("row")].take(pa.array(owner[rare] + start))
                    yield pa.RecordBatch.from_arrays(
                        [*[rows if f.name == "row" else pa.nulls(len(rare), c.type) for f, c in zip(kept, own)],
                         *[pa.nulls(len(rare), pa.int64())] * 3, pa.array(keys[rare])], names=schema.names)

    kept_names = [f.name for f in kept]
    found = stored(aligned.mapInArrow(run, schema), "links", BATCH_ROWS)
    more = found.where("pair IS NOT NULL").join(counts, "pair").groupBy("row").agg(
        F.sum("n").alias("more"), F.sum(F.col("best").cast("long")).alias("more_best"))
    return found.where("pair IS NULL").drop("pair").join(more, "row", "left").withColumns({
        "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)),
        "count_sum": F.col("count_sum") + F.coalesce("more", F.lit(0))}).drop("more", "more_best")


def _exact_sums(owner: np.ndarray, values: np.ndarray, rows: int) -> np.ndarray:
    """Sums of 64-bit integers by owner, without rounding."""
    high, low = (np.bincount(owner, part, rows).astype(np.int64) for part in (values >> 24, values & ((1 << 24) - 1)))
    return (high << 24) + low

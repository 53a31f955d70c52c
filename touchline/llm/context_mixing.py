"""Language-model scoring by logistic mixing of hashed-context bit predictors.

The model reads a text byte by byte and each byte bit by bit. Several predictors, one for each
number of preceding bytes, know how often a bit was set after that context. Their
predictions, as log odds, are added up with weights; a gate picks the weights by the bits of the byte
seen so far and by how well the longest context is known. A last table refines the mixed prediction by what really followed predictions
like it. The total over all bits, and over an end sign behind each text, is the text's log probability.

How it is learned from a corpus of any size:

* every training text is counted, as runs of context and next byte, with sums per task before the
  shuffle. The counts are a table that grows with the corpus;
* the table is dealt to partitions by a hash of each run's nearest context bytes. All longer contexts of a
  run then lie in one partition, which sums them up exactly; sums for the shortest contexts, a bounded number,
  go to every executor;
* the weights are learned online, in small steps over the runs in random order, by many tasks at once, and
  averaged. The occurrence in question is taken out of the counts first, so that the predictors are
  weighed by what they tell about other places;
* the same pass over the runs, once more, fills the refinement.

A run's probability is the same in every text. Frequent runs, a bounded number, are scored once and go to every
executor; rare ones, and those that training texts never held, are joined with the counts and scored there.

``score_texts`` also returns a word-frequency score to compare with, whose words are looked up in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.frames import stored, text_groups

#: Numbers of preceding bytes that the predictors look at.
ORDERS = (1, 2, 3, 4, 5)
_LONGEST = max(ORDERS)
#: Contexts up to this length are summed up for all executors: 2^(8 * (_SHORT + 1)) sums at most.
_SHORT = 2
#: Runs that meet in a partition agree in this many nearest context bytes.
_NEAR = 3
#: Steps of the refinement between log odds of -8 and 8.
_STEPS = 32
#: Never part of UTF-8: stands before and behind each text.
END = 0xFF
#: How often the longest context was seen, where the gate turns.
_KNOWN = (1, 4, 32)
#: A word or run with this share of all, or more, is frequent; there are at most 1 / share of those.
FREQUENT_WORDS, FREQUENT_RUNS = 1 / (1 << 20), 1 / (1 << 22)
_END_WORD = b" "
_MEMORY = 1 << 21
#: Rows of a partition that can be told apart.
_ROW_BITS = 40
_MIX = np.uint64(0x9E3779B97F4A7C15)


def runs_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts (A to Z in lower case) with those before it, as one integer; run counts by text."""
    gap = bytes([END]) * _LONGEST
    coded = [t.encode().lower() for t in texts]
    data = np.frombuffer(gap + b"".join([c + gap for c in coded]), dtype=np.uint8)
    runs = np.zeros(len(data) - _LONGEST, dtype=np.int64)
    for back in range(_LONGEST + 1):
        runs |= data[_LONGEST - back:len(data) - back].astype(np.int64) << (8 * back)
    lengths = np.array([len(c) + 1 for c in coded], dtype=np.int64)  # with the end sign
    starts = np.cumsum(lengths + _LONGEST - 1) - (lengths + _LONGEST - 1)
    places = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
    return runs[places], lengths


def _slot(keys: np.ndarray, bits: int) -> np.ndarray:
    return ((keys.astype(np.uint64) * _MIX) >> np.uint64(64 - bits)).astype(np.int64)


class Tally:
    """Counts of 64-bit keys in a table of fixed size; keys that share a place take turns."""

    def __init__(self):
        self.keys, self.counts = np.zeros(_MEMORY, np.int64), np.zeros(_MEMORY, np.int64)

    def add(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts ``keys`` and returns those (with their counts) that had to make room."""
        at = _slot(keys, _MEMORY.bit_length() - 1)
        free = self.counts[at] == 0
        self.keys[at[free]] = keys[free]
        held = self.keys[at] == keys
        np.add.at(self.counts, at[held], 1)
        return np.unique(keys[~held], return_counts=True)

    def all(self) -> tuple[np.ndarray, np.ndarray]:
        used = np.flatnonzero(self.counts)
        return self.keys[used], self.counts[used]


def _word_keys(text: str) -> np.ndarray:
    digest = xxhash.xxh3_64_intdigest
    words = text.encode().lower().split()
    words.append(_END_WORD)
    return np.array([digest(w) for w in words], dtype=np.uint64).view(np.int64)


def count_corpus(docs: DataFrame, text_col: str) -> DataFrame:
    """(is_word, key, n): how often each run and each word (by its hash) is in the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, words = Tally(), Tally()

        def rows(is_word: bool, found: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(found[0]), is_word)), pa.array(found[0]),
                                               pa.array(found[1])], names=["is_word", "key", "n"])

        for batch in batches:
            for _, group in text_groups(batch, 0, chars=2_000_000):
                texts = [t or "" for t in group]
                yield rows(False, runs.add(runs_of(texts)[0]))
                yield rows(True, words.add(np.concatenate([_word_keys(t) for t in texts])))
        yield rows(False, runs.all())
        yield rows(True, words.all())

    found = docs.select(F.col(text_col).cast("string")).mapInArrow(run, "is_word boolean, key long, n long")
    return found.groupBy("is_word", "key").agg(F.sum("n").alias("n"))


class Sums:
    """Counts of contexts with their next byte, as sums over sorted keys."""

    def __init__(self, keys: np.ndarray, n: np.ndarray):
        order = np.argsort(keys)
        self.keys = keys[order]
        self.upto = np.concatenate(([0], n[order].cumsum(dtype=np.int64)))

    def of_bit(self, keys: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
        """How often ``bit`` of the next byte was clear and set, after the context and higher bits of each key."""
        start = keys >> (bit + 1) << (bit + 1)
        clear, done, end = (self.upto[np.searchsorted(self.keys, start + (i << bit))] for i in range(3))
        return done - clear, end - done


class Contexts:
    """Predictors for runs whose longer contexts are all among ``runs``; ``short`` has those up to ``_SHORT`` bytes."""

    def __init__(self, short: dict[int, Sums], runs: np.ndarray, n: np.ndarray):
        seen = n > 0
        self.sums = [short[order] if order <= _SHORT else Sums(runs[seen] & ((1 << 8 * (order + 1)) - 1), n[seen])
                     for order in ORDERS]

    def bits(self, runs: np.ndarray, left_out: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each bit of the runs' last byte: the gate, the bit, and each predictor's log odds.

        ``left_out`` occurrences of each run are taken out of the counts. The last of the odds is constant.
        """
        last = runs & 0xFF
        known = np.zeros(len(runs), dtype=np.int64)
        for bit in range(7, -1, -1):
            so_far, now = (1 << (7 - bit)) | (last >> (bit + 1)), (last >> bit) & 1
            odds = np.full((len(runs), len(ORDERS) + 1), 0.3)
            for i, (order, sums) in enumerate(zip(ORDERS, self.sums)):
                clear, done = sums.of_bit(runs & ((1 << 8 * (order + 1)) - 1), bit)
                clear, done = clear - left_out * (1 - now), done - left_out * now
                odds[:, i] = np.log((done + 0.02) / (clear + 0.02))
                if bit == 7 and order == _LONGEST:
                    known = np.searchsorted(_KNOWN, clear + done, side="right")
            yield known << 8 | so_far, now, odds


_GATES = 256 * (len(_KNOWN) + 1)


@dataclass
class Model:
    """Gated weights of the predictors, and the refinement."""

    weights: np.ndarray
    refined: np.ndarray

    @classmethod
    def start(cls) -> Model:
        steps = 1 / (1 + np.exp(-(np.arange(_STEPS + 1) * (16 / _STEPS) - 8)))
        return cls(np.full((_GATES, len(ORDERS) + 1), 0.3), np.tile(steps, (_GATES, 1)))

    def mixed(self, gate: np.ndarray, odds: np.ndarray) -> np.ndarray:
        return np.clip((odds * self.weights[gate]).sum(axis=1), -12, 12)

    def refine(self, gate: np.ndarray, mixed: np.ndarray) -> np.ndarray:
        """Probability of a set bit: the mixed one averaged with what followed such predictions."""
        place = (np.clip(mixed, -8, 8) + 8) * (_STEPS / 16)
        low = np.minimum(place.astype(np.int64), _STEPS - 1)
        part = place - low
        seen = self.refined[gate, low] * (1 - part) + self.refined[gate, low + 1] * part
        return np.clip((1 / (1 + np.exp(-mixed)) + seen) / 2, 1e-6, 1 - 1e-6)

    def log10(self, contexts: Contexts, runs: np.ndarray) -> np.ndarray:
        """Log probability of each run's last byte after those before it."""
        total = np.zeros(len(runs))
        for gate, bit, odds in contexts.bits(runs):
            p = self.refine(gate, self.mixed(gate, odds))
            total += np.log10(np.where(bit == 1, p, 1 - p))
        return total


def _dealt(runs: DataFrame) -> DataFrame:
    """``runs`` (key, n) with those that share their nearest context bytes together."""
    near = F.shiftright("key", 8).bitwiseAND((1 << 8 * _NEAR) - 1)
    return runs.select("key", "n", near.alias("near")).repartition("near").sortWithinPartitions("near")


def _whole_contexts(batches: Iterator[pa.RecordBatch], least: int = 100_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and counts of a partition of ``_dealt`` in parts that never split a context."""
    held: list[np.ndarray] = []
    for batch in batches:
        rows = np.stack([c.to_numpy() for c in batch.columns])
        if held and sum(h.shape[1] for h in held) >= least:
            whole = int(np.searchsorted(rows[2], held[-1][2, -1], side="right"))  # still of the last context
            held.append(rows[:, :whole])
            if whole < rows.shape[1]:
                keys, n, _ = np.concatenate(held, axis=1)
                yield keys, n
                held, rows = [], rows[:, whole:]
            else:
                continue
        held.append(rows)
    if held:
        keys, n, _ = np.concatenate(held, axis=1)
        yield keys, n


def _short_sums(runs: DataFrame) -> dict[int, Sums]:
    """Sums for the shortest contexts."""
    found = {}
    for order in range(1, _SHORT + 1):
        key = F.col("key").bitwiseAND((1 << 8 * (order + 1)) - 1)
        rows = runs.groupBy(key.alias("key")).agg(F.sum("n").alias("n")).toPandas()
        found[order] = Sums(rows["key"].to_numpy(np.int64), rows["n"].to_numpy(np.int64))
    return found


def learn(runs: DataFrame, short: Broadcast, step: float = 0.1, size: int = 128) -> Model:
    """Weights and refinement from all ``runs`` (key, n) of the training texts."""
    model = Model.start()
    weights, refined, shape = model.weights, model.refined, model.weights.shape

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = Model(weights.copy(), refined), np.zeros(_GATES)
        for keys, n in _whole_contexts(batches):
            order = np.argsort(_slot(keys ^ 0x5DEECE66D, 40))
            amounts = n[order].astype(float)
            for gates, bits, every in Contexts(short.value, keys, n).bits(keys[order], left_out=1):
                for start in range(0, len(order), size):
                    gate, bit, odds, amount = (x[start:start + size] for x in (gates, bits, every, amounts))
                    error = (bit - 1 / (1 + np.exp(-own.mixed(gate, odds)))) * amount
                    used, place = np.unique(gate, return_inverse=True)
                    change, weight = np.zeros((len(used), shape[1])), np.bincount(place, amount)
                    np.add.at(change, place, odds * error[:, None])
                    own.weights[used] += step * change / weight[:, None]
                    seen[used] += weight
        used = np.flatnonzero(np.repeat(seen, shape[1]))
        yield pa.RecordBatch.from_pydict({"place": used, "a": (own.weights * seen[:, None]).ravel()[used],
                                          "b": np.repeat(seen, shape[1])[used]})

    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = Model(weights, refined), np.zeros((2, _GATES, _STEPS + 1))
        for keys, n in _whole_contexts(batches):
            for gate, bit, odds in Contexts(short.value, keys, n).bits(keys, left_out=1):
                at = np.rint((np.clip(own.mixed(gate, odds), -8, 8) + 8) * (_STEPS / 16)).astype(int)
                np.add.at(seen, (bit, gate, at), n)
        clear, done = seen.reshape(2, -1)
        used = np.flatnonzero(clear + done)
        yield pa.RecordBatch.from_pydict({"place": used, "a": clear[used], "b": done[used]})

    def summed(step_of: Callable, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Sums of a and b at each place over all partitions."""
        found = _dealt(runs).mapInArrow(step_of, "place long, a double, b double").groupBy("place").agg(
            F.sum("a").alias("a"), F.sum("b").alias("b")).toPandas()
        return tuple(np.bincount(found["place"], found[c], size) for c in "ab")

    total, weight = summed(weigh, weights.size)
    known = weight > 0
    weights.ravel()[known] = total[known] / weight[known]
    clear, done = (x.reshape(refined.shape) for x in summed(observe, refined.size))
    model.refined = (done + 20 * refined) / (clear + done + 20)
    return model


def score_runs(runs: DataFrame, short: Broadcast, model: Model) -> DataFrame:
    """(key, n, log10) of all ``runs`` (key, n); those with ``n`` 0 are scored but count for nothing."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in _whole_contexts(batches):
            scores = model.log10(Contexts(short.value, keys, n), keys)
            yield pa.RecordBatch.from_pydict({"key": keys, "n": n, "log10": scores})

    return _dealt(runs).mapInArrow(run, "key long, n long, log10 double")


class Lookup:
    """Values of frequent keys, found by a hashed place first."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = (np.append(x[order], 0) for x in (keys, values))
        self._bits = max(8, 4 + len(keys).bit_length())
        self._places = np.zeros(1 << self._bits, np.int32)
        self._places[_slot(self.keys[:-1], self._bits)] = np.arange(len(keys))

    def __reduce__(self) -> tuple:
        return Lookup, (self.keys[:-1], self.values[:-1])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values, 0 where there is none, and which keys have one."""
        at = self._places[_slot(keys, self._bits)]
        other = np.flatnonzero(self.keys[at] != keys)
        at[other] = np.searchsorted(self.keys[:-1], keys[other])
        known = (self.keys[at] == keys) & (at < len(self.keys) - 1)
        return np.where(known, self.values[at], 0), known


def score_texts(spark: SparkSession, docs: DataFrame, training: DataFrame, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Scores of every row of ``docs`` by a model of the texts in ``training``.

    Returns doc_id, n_bytes, n_tokens (words and one end), n_known (those that occur in training),
    train_tokens, base_score (log10 probability by smoothed word frequency), score (the model's) and
    bits_per_byte. NULL is read as an empty text, of which only the end is scored. Rows are scored one by
    one, whatever their ids.
    """
    counted = stored(count_corpus(training, text_col), "scoring_counts")
    runs, words = (counted.where(F.col("is_word") == kind).select("key", "n") for kind in (False, True))
    short = spark.sparkContext.broadcast(_short_sums(runs))
    model = learn(runs, short)
    total, different = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    all_runs = runs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = words.where(F.col("n") >= max(2.0, total * FREQUENT_WORDS)).toPandas()
    scored = score_runs(runs, short, model).where(F.col("n") >= max(2.0, all_runs * FREQUENT_RUNS)).toPandas()
    shared = spark.sparkContext.broadcast((
        Lookup(common["key"].to_numpy(np.int64), np.log10(common["n"].to_numpy(float) + 0.5)),
        Lookup(scored["key"].to_numpy(np.int64), scored["log10"].to_numpy(float))))
    divisor = float(np.log10(total + 0.5 * (different + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = shared.value
        row = TaskContext.get().partitionId() << _ROW_BITS
        for batch in batches:
            for start, group in text_groups(batch, 1, chars=1_000_000):
                texts = [t or "" for t in group]
                found, lengths = runs_of(texts)
                hashed = [_word_keys(t) for t in texts]
                sizes = np.array([len(h) for h in hashed])
                sums, rare = [], []
                for is_word, keys, counts, lookup in ((True, np.concatenate(hashed), sizes, frequent[0]), (False, found, lengths, frequent[1])):
                    values, known = lookup.find(keys)
                    first = counts.cumsum() - counts
                    sums += [np.add.reduceat(known.astype(np.int64), first), np.add.reduceat(values, first)]
                    missing = np.flatnonzero(~known)
                    rare.append((is_word, np.repeat(np.arange(len(texts)), counts)[missing], keys[missing]))
                ids = batch.column(0).slice(start, len(group))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + len(group))), ids, pa.nulls(len(group), pa.bool_()), pa.nulls(len(group), pa.int64()),
                     *map(pa.array, (lengths - 1, sizes, sums[0], sums[1], sums[3]))], names=names)
                for is_word, owner, keys in rare:
                    none = [pa.nulls(len(keys), kind) for kind in (ids.type, *[pa.int64()] * 3, *[pa.float64()] * 2)]
                    yield pa.RecordBatch.from_arrays([pa.array(row + owner), none[0], pa.array(np.full(len(keys), is_word)), pa.array(keys), *none[1:]],
                                                     names=names)
                row += len(group)

    names = ["row", "doc_id", "is_word", "key", "n_bytes", "n_tokens", "n_known", "base", "score"]
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string"))
    found = stored(rows.mapInArrow(run, "row long, doc_id long, is_word boolean, key long, n_bytes long, n_tokens long, "
                                        "n_known long, base double, score double"), "scoring")
    asked = found.where("NOT is_word").select("key", F.lit(0).cast("long").alias("n")).distinct()
    # Rare runs are scored among all runs that share their contexts.
    together = runs.union(asked).groupBy("key").agg(F.sum("n").alias("n"))
    rare_runs = score_runs(together, short, model).select(F.lit(False).alias("is_word"), "key", F.lit(0).cast("long").alias("known"), "log10")
    values = words.select(F.lit(True).alias("is_word"), "key", F.lit(1).cast("long").alias("known"), F.log10(F.col("n") + 0.5).alias("log10")).union(rare_runs)
    looked_up = found.where("key IS NOT NULL").select("row", "is_word", "key").join(values, ["is_word", "key"], "left")
    value = F.coalesce("log10", F.lit(float(np.log10(0.5))))  # of a word that training texts don't hold
    more = looked_up.groupBy("row").agg(
        F.coalesce(F.sum("known"), F.lit(0)).alias("more_known"), F.sum(F.when(F.col("is_word"), value).otherwise(0.0)).alias("more_base"),
        F.sum(F.when(F.col("is_word"), 0.0).otherwise(value)).alias("more_score"))
    score = F.col("score") + F.coalesce("more_score", F.lit(0.0))
    return found.where("key IS NULL").join(more, "row", "left").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0)) - F.col("n_tokens") * divisor).alias("base_score"), score.alias("score"),
        (-score * float(np.log2(10)) / (F.col("n_bytes") + 1)).alias("bits_per_byte"))

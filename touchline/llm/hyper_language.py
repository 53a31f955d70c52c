"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A three-letter sequence is bound into
one vector by multiplying its letters' vectors, each shifted by its place in the
sequence; a text is the sum of its sequences' vectors, and a language's profile is the
sum over its labelled texts. A text gets the language whose profile has the largest cosine
with it. Letters of any script take part; everything between two words counts as
one boundary sign. Upper and lower case are the same letter.

Sums of vectors can be made in any order, so profiles are gathered as partial sums per
task and merged by Spark; they hold whole numbers, so results don't depend on the
partitioning.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm.frames import in_fold, text_groups

UNKNOWN = "und"
DIMENSIONS = 1024
_SEED = 20_240


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point: that of its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(sys.maxunicode + 1, dtype=np.int32)
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


@lru_cache(maxsize=65_536)
def _letter_vector(code: int, dimensions: int) -> np.ndarray:
    return np.random.default_rng((_SEED, code)).integers(0, 2, dimensions, dtype=np.int8) * 2 - 1


def _signs(text: str) -> np.ndarray:
    """Letters of a text with one 0 before, between and after its words; empty without letters."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    signs = np.concatenate(([0], _letters()[codes], [0]))
    keep = signs != 0
    keep[1:] |= keep[:-1].copy()
    keep[0] = True
    signs = signs[keep]
    return signs if len(signs) > 2 else signs[:0]


def _sequences(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of three-letter sequences (a row per text, a column per sequence) and their letters."""
    streams = [_signs(t or "") for t in texts]
    signs = np.concatenate(streams)
    if not len(signs):
        return np.zeros((len(texts), 0), np.float32), np.zeros((0, 3), np.int64)
    letters, place = np.unique(signs, return_inverse=True)
    owner = np.repeat(np.arange(len(texts)), [len(s) for s in streams])
    n = len(letters)
    code = (place[:-2] * n + place[1:-1]) * n + place[2:]
    inside = owner[:-2] == owner[2:]
    code, owner = code[inside], owner[:-2][inside]
    if n ** 3 <= 1 << 22:
        there = np.zeros(n ** 3, dtype=bool)
        there[code] = True
        found = np.flatnonzero(there)
        column = np.zeros(n ** 3, dtype=np.int64)
        column[found] = np.arange(len(found))
        column = column[code]
    else:
        found, column = np.unique(code, return_inverse=True)
    counts = np.bincount(owner * len(found) + column, minlength=len(texts) * len(found))
    spelled = np.stack([found // (n * n), found // n % n, found % n], axis=1)
    return counts.reshape(len(texts), len(found)).astype(np.float32), letters[spelled]


def _bound(spelled: np.ndarray, dimensions: int) -> np.ndarray:
    """The vector of each three-letter sequence."""
    letters, place = np.unique(spelled, return_inverse=True)
    vectors = np.stack([_letter_vector(int(c), dimensions) for c in letters])
    place = place.reshape(spelled.shape)
    first, second = np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1)
    return first[place[:, 0]] * second[place[:, 1]] * vectors[place[:, 2]]


def bundles(texts: list[str | None], dimensions: int = DIMENSIONS) -> tuple[np.ndarray, np.ndarray]:
    """One vector per text, the sum of its sequences' vectors (zeros without letters), and their number."""
    out = np.zeros((len(texts), dimensions), dtype=np.float64)
    counts, spelled = _sequences(texts)
    for start in range(0, len(spelled), 8192):
        part = slice(start, start + 8192)
        out += counts[:, part] @ _bound(spelled[part], dimensions).astype(np.float32)
    return out, counts.sum(axis=1, dtype=np.float64)


@dataclass(frozen=True)
class Profiles:
    """Languages in alphabetical order, the unit vector of each and how often its sequences repeat.

    ``repeats`` is the chance that two sequences drawn from a language's texts are the same.
    """

    languages: list[str]
    vectors: np.ndarray
    repeats: np.ndarray

    def closest(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """(language, cosine from 0 to 1) of each text; (``und``, 0) for one without letters.

        Equal cosines go to the first language in alphabetical order.
        """
        return [(name, score) for name, score, _ in self.compared(texts)]

    def compared(self, texts: list[str | None]) -> list[tuple[str, float, float]]:
        """``closest`` with the cosine to expect of a text of this length in that language.

        The longer a text, the more its own frequencies resemble the language's.
        """
        found, lengths = bundles(texts, self.vectors.shape[1])
        norms = np.linalg.norm(found, axis=1)
        if not self.languages:
            return [(UNKNOWN, 0.0, 0.0)] * len(texts)
        cosines = found @ self.vectors.T / np.maximum(norms, 1e-12)[:, None]
        best = cosines.argmax(axis=1)
        alike = lengths * self.repeats[best]
        expected = np.sqrt(alike / (alike + 1 - self.repeats[best]))
        return [(self.languages[b], float(min(1.0, max(0.0, row[b]))), float(e)) if norm else (UNKNOWN, 0.0, 0.0)
                for b, row, norm, e in zip(best, cosines, norms, expected)]


def learn_profiles(docs: DataFrame, text_col: str, lang_col: str, dimensions: int = DIMENSIONS) -> Profiles:
    """Profiles of all languages in ``lang_col``, from every row with a text and a language.

    The driver receives one vector per language, whatever the number of rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}  # each vector after the number of sequences in it
        for batch in batches:
            langs = batch.column(1).to_pylist()
            for start, group in text_groups(batch, 0):
                own = np.array(langs[start:start + len(group)])
                for lang in set(own.tolist()):
                    texts = [t for t, same in zip(group, own == lang) if same]
                    counts, spelled = _sequences(texts)
                    if len(spelled):
                        total = counts.sum(axis=0, dtype=np.float64)
                        vector = total @ _bound(spelled, dimensions).astype(np.float64)
                        sums[lang] = sums.get(lang, 0) + np.concatenate(([total.sum()], vector))
        for lang, vector in sums.items():
            yield pa.RecordBatch.from_pydict({
                "lang": [lang] * len(vector), "place": np.arange(len(vector), dtype=np.int32),
                "total": vector.astype(np.int64)})

    rows = docs.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    partial = rows.dropna().mapInArrow(run, "lang string, place int, total long")
    merged = (partial.groupBy("lang", "place").agg(F.sum("total").alias("total"))
              .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "total"))).alias("vector")))
    learned = sorted((r["lang"], [x["total"] for x in r["vector"]]) for r in merged.collect())
    sums = np.array([v for _, v in learned], dtype=np.float64).reshape(-1, dimensions + 1)
    lengths, vectors = sums[:, 0], sums[:, 1:]
    norms = np.linalg.norm(vectors, axis=1)
    repeats = np.minimum(norms ** 2 / dimensions / lengths ** 2, 1.0)
    return Profiles([lang for lang, _ in learned], vectors / np.maximum(norms, 1e-12)[:, None], repeats)


def predict_language(docs: DataFrame, profiles: Profiles, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) of every row, from its whole text alone.

    NULL, empty and letterless texts get ``und`` with score 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for _, group in text_groups(batch, 1) for x in profiles.closest(group)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], names=["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string"))
    schema = T.StructType([rows.schema["doc_id"], T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(run, schema)


def keep_known_languages(docs: DataFrame, profiles: Profiles, text_col: str = "text",
                         lang_col: str = "lang", min_share: float = 0.25) -> DataFrame:
    """The rows of ``docs`` whose text has a language, with that language in ``lang_col``.

    A text without letters goes, and so does one in no learned language: its best cosine is under
    ``min_share`` of what its length leads to expect, or within two standard deviations of that between
    unrelated vectors.
    """
    text, lang = docs.columns.index(text_col), docs.columns.index(lang_col)
    noise = 2 / profiles.vectors.shape[1] ** 0.5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for _, group in text_groups(batch, text) for x in profiles.compared(group)]
            mask = pa.array([name != UNKNOWN and score >= max(noise, min_share * expected)
                             for name, score, expected in found], pa.bool_())
            columns = list(batch.columns)
            columns[lang] = pa.array([name for name, *_ in found], batch.schema.field(lang).type)
            yield pa.RecordBatch.from_arrays([pc.filter(c, mask) for c in columns], schema=batch.schema)

    return docs.mapInArrow(run, docs.schema)


def training_rows(docs: DataFrame, id_col: str = "doc_id", folds: int = 4, held_out: int = 2) -> DataFrame:
    """The rows to learn from: all but one of ``folds`` parts, dealt by the CRC-32 of the id."""
    return docs.where(~in_fold(F.col(id_col), folds, held_out))

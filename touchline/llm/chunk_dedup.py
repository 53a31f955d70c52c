"""Removal of passages that repeat across documents, by content-defined chunks.

A gear hash rolls over the bytes of each text, and a chunk ends wherever the hash of the last 16
bytes falls below a threshold. Chunk ends therefore depend on the words around them and not on the
distance from the start of the text: text inserted before a passage leaves the passage's chunks as
they were. Chunks are compared by a 64-bit digest over the whole corpus.

A single repeated chunk is a few words and may be chance, and so may be several in a row that come
from different places. Runs of repeated chunks are therefore only candidates. They are covered with
passages, the shortest sequences of chunks of some length, and a passage is cut out only if one
earlier place has all of it. The first occurrence (smallest document id, then position) stays.
What is cut out is shortened to whole words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.frames import WHITE_SPACE, check_new, fresh_name, stored

#: Average length of a chunk in bytes, and the longest without a natural end.
AVERAGE, LONGEST = 20, 512
#: Shortest run of repeated chunks that is cut out, in bytes (about 15 words).
MIN_RUN = 96
_GEAR = np.random.default_rng(11).integers(0, 1 << 16, 256, dtype=np.uint16)
_SPACES = np.isin(np.arange(256), [ord(c) for c in WHITE_SPACE])


def chunk_ends(data: bytes) -> np.ndarray:
    """End positions of the chunks of ``data``; the last is its length."""
    rolled = _GEAR[np.frombuffer(data, dtype=np.uint8)]
    for width in (1, 2, 4, 8):  # sums over 2, 4, 8 and 16 bytes, older bytes shifted further
        older = rolled[:-width] << width
        rolled = rolled.copy()
        rolled[width:] += older
    ends = np.flatnonzero(rolled < (1 << 16) // AVERAGE) + 1
    ends = np.concatenate((ends[ends < len(data)], [len(data)])).astype(np.int64)
    gaps = np.diff(ends, prepend=0)
    if gaps.max(initial=0) > LONGEST:
        more = [np.arange(e - g + LONGEST, e, LONGEST) for e, g in zip(ends, gaps) if g > LONGEST]
        ends = np.sort(np.concatenate((ends, *more)))
    return ends


def chunks(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, start, end, digest) of every chunk of every text; NULL and empty texts have none."""
    digest = xxhash.xxh3_64_intdigest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.slice(first, 1000)
                ids, starts, ends, digests = [], [], [], []
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    data = (text or "").encode()
                    if data:
                        own = chunk_ends(data)
                        begun = np.concatenate(([0], own[:-1]))
                        ids.append(np.full(len(own), doc, dtype=np.int64))
                        starts.append(begun)
                        ends.append(own)
                        digests += [digest(data[a:b]) for a, b in zip(begun.tolist(), own.tolist())]
                if ids:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(ids)), pa.array(np.concatenate(starts).astype(np.int32)),
                         pa.array(np.concatenate(ends).astype(np.int32)),
                         pa.array(np.array(digests, dtype=np.uint64).view(np.int64))],
                        names=["doc_id", "start", "end", "digest"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string"))
    return rows.dropna().mapInArrow(run, "doc_id long, start int, end int, digest long")


def passages_of(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray, min_run: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last chunk of each passage: ``min_run`` bytes or more in a row, and less without its first or last chunk.

    Chunks are sorted by document and start. For every chunk there is the shortest passage that begins
    with it and the shortest that ends with it, so that passages cover a run up to both its ends.
    """
    number = np.arange(len(docs))
    new = np.ones(len(docs), dtype=bool)
    new[1:] = (docs[1:] != docs[:-1]) | (starts[1:] != ends[:-1])
    run = np.cumsum(new)
    after = np.cumsum(ends - starts, dtype=np.int64)
    before = after - (ends - starts)
    last = np.minimum(np.searchsorted(after, before + min_run), len(docs) - 1)
    first = np.maximum(np.searchsorted(before, after - min_run, side="right") - 1, 0)
    pairs = np.concatenate((np.stack((number, last), axis=1), np.stack((first, number), axis=1)))
    whole = (run[pairs[:, 0]] == run[pairs[:, 1]]) & (after[pairs[:, 1]] - before[pairs[:, 0]] >= min_run)
    found = np.unique(pairs[whole], axis=0)
    return found[:, 0], found[:, 1]


def passages(listed: DataFrame, min_run: int) -> DataFrame:
    """(doc_id, start, end, digest) of the passages in each document's sorted ``chunks``."""
    digest = xxhash.xxh3_64_intdigest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 1000):
                part = batch.slice(begin, 1000)
                chunk = part.column(1).flatten()
                starts, ends, digests = (c.to_numpy(zero_copy_only=False) for c in chunk.flatten())
                docs = np.repeat(part.column(0).to_numpy(), part.column(1).value_lengths().to_numpy())
                first, last = passages_of(docs, starts, ends, min_run)
                raw = memoryview(digests.tobytes())
                own = [digest(raw[8 * a:8 * b + 8]) for a, b in zip(first.tolist(), last.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs[first]), pa.array(starts[first]), pa.array(ends[last]),
                     pa.array(np.array(own, dtype=np.uint64).view(np.int64))],
                    names=["doc_id", "start", "end", "digest"])

    return listed.mapInArrow(run, "doc_id long, start int, end int, digest long")


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_run: int = MIN_RUN) -> DataFrame:
    """(doc_id, spans): byte ranges made up of passages of at least ``min_run`` bytes that an earlier place has too.

    Documents without any are absent.
    """
    found = chunks(docs, id_col, text_col)
    known = stored(found.groupBy("digest").agg(F.count("*").alias("times")).where("times > 1").select("digest"), "chunks")
    listed = found.join(known, "digest").groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct("start", "end", "digest"))).alias("chunks"))
    candidates = stored(passages(listed, min_run), "passages")
    place = F.struct("doc_id", "start")
    repeated = stored(candidates.groupBy("digest").agg(F.count("*").alias("times"), F.min(place).alias("first"))
                      .where("times > 1").select("digest", "first"), "passages")
    later = candidates.join(repeated, "digest").where(place != F.col("first"))
    spans = later.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = []
            for own in batch.column(1).to_pylist():
                runs: list[dict] = []
                for span in own:
                    if runs and span["start"] <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], span["end"])
                    else:
                        runs.append(span)
                merged.append(runs)
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(merged, kind)], names=["doc_id", "spans"])

    return spans.mapInArrow(run, "doc_id long, spans array<struct<start: int, end: int>>")


def cut(text: str, spans: list[dict]) -> str:
    """``text`` without the byte ranges, each shortened to whole words."""
    data = text.encode()
    space = _SPACES[np.frombuffer(data, dtype=np.uint8)]
    kept, done = [], 0
    for span in spans:
        start, end = span["start"], span["end"]
        if start and not space[start - 1]:
            inside = np.flatnonzero(space[start:end])
            start = start + int(inside[0]) if len(inside) else end
        if end < len(data) and not space[end]:
            inside = np.flatnonzero(space[start:end])
            end = start + int(inside[-1]) if len(inside) else start
        if start < end:
            kept.append(data[done:start])
            done = end
    return b"".join([*kept, data[done:]]).decode()


def _numbered(docs: DataFrame, id_col: str, text_col: str, name: str) -> DataFrame:
    """``docs`` with a number for each document: its id, or a hash below 0 of id and text where the id isn't its own."""
    number = F.col(id_col).cast("long")
    shared = fresh_name("shared_id", docs)
    repeated = stored(docs.groupBy(number.alias(shared)).count().where(f"`{shared}` IS NOT NULL AND count > 1").select(shared), "repeated_ids")
    hashed = -F.shiftrightunsigned(F.xxhash64(number, F.col(text_col).cast("string")), 1) - 1
    joined = docs.join(repeated, number == F.col(shared), "left")
    return joined.select(*docs.columns, F.when(F.col(shared).isNull() & number.isNotNull(), number).otherwise(hashed).alias(name))


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_run: int = MIN_RUN,
                 removed_col: str | None = None) -> DataFrame:
    """``docs`` with every passage kept only where it comes first.

    All rows stay, a text may end up empty, and texts without repeats are unchanged. Different texts are
    compared even if their ids are equal or missing; such rows come in no particular order. Rows equal in id
    and text count as one document. ``removed_col`` names a new column for the number of characters cut out;
    ``docs`` can't have it already.
    """
    check_new(removed_col, docs)
    columns = docs.columns
    document = fresh_name("document", docs)
    docs = _numbered(docs, id_col, text_col, document)
    spans = repeated_spans(docs, document, text_col, min_run)
    key, own = fresh_name("repeat_id", docs), fresh_name("repeat_spans", docs)
    spans = spans.select(F.col("doc_id").alias(key), F.col("spans").alias(own))
    joined = docs.join(spans, F.col(document) == F.col(key), "left").select(*columns, own)
    removed = removed_col or fresh_name("removed", docs)
    column = columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(column).to_pylist()
            lengths = np.zeros(len(texts), dtype=np.int64)
            for row, own_spans in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                if own_spans and texts[row] is not None:
                    short = cut(texts[row], own_spans)
                    lengths[row] = len(texts[row]) - len(short)
                    texts[row] = short
            columns = list(batch.columns[:-1])
            columns[column] = pa.array(texts, batch.schema.field(column).type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(lengths)],
                                             names=[*batch.schema.names[:-1], removed])

    schema = joined.drop(own).withColumn(removed, F.lit(0).cast("long")).schema
    result = joined.mapInArrow(run, schema)
    return result if removed_col else result.drop(removed)

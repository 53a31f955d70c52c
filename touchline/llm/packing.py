"""Packing documents into sequences of one length: concatenate all, then cut.

Every document's token ids and an end id follow each other in one long stream, which is cut into windows; only
the last window can stay short. No task ever sees the stream. Each partition first writes its documents' ids
with running sums of their lengths and so fixes its own total. Prefix sums over these totals, one number per
partition, then give every document its place in the stream. A document that reaches over the end of a window
becomes one piece per window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm.frames import stored, text_groups
from touchline.llm.tokens import ByteTokens

#: Bytes of a token id: ids are packed as unsigned little-endian integers of this width.
WIDTH = 4


def token_stream(spark: SparkSession, docs: DataFrame, tokens: ByteTokens, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(partition, before, doc_id, doc_tokens, ids): packed ids of every row, and the tokens before it in its partition."""
    shared = spark.sparkContext.broadcast(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, partition, before = shared.value.encode, TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for start, group in text_groups(batch, 1, chars=2_000_000):
                packed = [encode(t).astype("<u4", copy=False).tobytes() + end if t else end for t in group]
                lengths = np.array([len(p) // WIDTH for p in packed], np.int64)
                upto = before + lengths.cumsum()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(group), partition, np.int64)), pa.array(upto - lengths),
                     batch.column(0).slice(start, len(group)), pa.array(lengths), pa.array(packed, pa.binary())], names=names)
                before = int(upto[-1])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string"))
    schema = T.StructType([T.StructField("partition", T.LongType()), T.StructField("before", T.LongType()), rows.schema["doc_id"],
                           T.StructField("doc_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])
    names = schema.names
    return rows.mapInArrow(run, schema)


def pack(spark: SparkSession, docs: DataFrame, tokens: ByteTokens, end_id: int, length: int = 2048,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of all rows of ``docs`` in sequences of ``length`` tokens.

    Returns doc_id, start (the row's tokens before the piece), length, ids (packed), doc_tokens (with the end id),
    sequence_id and offset (the piece's place in its sequence). Each token lies in one piece, pieces lie in
    their sequence without gaps, and all sequences but the last are full. NULL and empty texts are one end id.
    Rows with equal or missing ids are packed one by one like any others; no rows give no pieces.
    """
    stream = stored(token_stream(spark, docs, tokens, end_id, id_col, text_col), "token_stream")
    totals = stream.groupBy("partition").agg(F.sum("doc_tokens").alias("tokens"))
    # One row per partition of the input: a single task adds them up, and every executor gets them.
    earlier = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("partition", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base"))
    placed = stream.join(F.broadcast(starts), "partition").select(
        "doc_id", (F.col("base") + F.col("before")).alias("first"), "doc_tokens", "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, tokens = (batch.column(i).to_numpy() for i in (1, 2))
            opened = first // length
            pieces = (first + tokens - 1) // length - opened + 1
            row = np.repeat(np.arange(len(batch)), pieces)
            window = opened[row] + np.arange(len(row)) - np.repeat(pieces.cumsum() - pieces, pieces)
            begin = np.maximum(first[row], window * length)
            end = np.minimum((first + tokens)[row], (window + 1) * length)
            # The pieces follow each other like the documents, so the packed ids stay where they are.
            packed = batch.column(3)
            places = packed.buffers()[1], packed.buffers()[2]
            at = np.frombuffer(places[0], np.int32)[packed.offset] + np.cumsum([0, *(end - begin) * WIDTH])
            cut = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(at.astype(np.int32)), places[1]])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(begin - first[row]), pa.array(end - begin), cut,
                 pa.array(tokens[row]), pa.array(window), pa.array(begin - window * length)], names=names)

    numbers = {name: T.StructField(name, T.LongType()) for name in ("start", "length", "doc_tokens", "sequence_id", "offset")}
    schema = T.StructType([placed.schema["doc_id"], numbers["start"], numbers["length"], T.StructField("ids", T.BinaryType()),
                           numbers["doc_tokens"], numbers["sequence_id"], numbers["offset"]])
    names = schema.names
    return placed.mapInArrow(run, schema)

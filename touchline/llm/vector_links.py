"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated by three rounds of random sign flips and a fast Hadamard transform; its hash is
the axis it then lies closest to, with the sign. Two such hashes name a bucket in each of several
tables; many vectors take more hashes, so that buckets don't fill up with unrelated ones. Every vector has one home bucket per table and also visits the buckets next in line (the
second closest axis of either hash), so a close pair meets in some table almost surely: at a cosine
of 0.95 in 64 dimensions a pair is missed in about 1 of 50,000 cases, and less often above.

Pairs that meet are checked by their cosine in double precision. They are compared in blocks of
matrix products and leave the task only as a count per vector and a tree of links, never as pairs,
so a group of near-copies costs rows in proportion to its members. A pair that meets in several
buckets counts in the first. A bucket with more vectors than fit one block is dealt to many tasks,
one for each pair of its blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm.components import components
from touchline.llm.frames import stored

#: Hashes that name a bucket, and tables that keep the share of missed pairs low with them.
TABLES = {2: 8, 3: 10, 4: 12}
#: Axes per hash that count as close: the home's and the next.
_NEAREST = 2
#: Vectors of a bucket that are compared in one task at a time.
BLOCK = 1024
#: Bits of a bucket's number that hold its axes; the rest holds the table and the length of the vectors.
_AXES_BITS = 39
_SEED = 7
_NEVER = np.iinfo(np.int64).max


def _hadamard(rows: np.ndarray) -> np.ndarray:
    count, width = rows.shape
    half = 1
    while half < width:
        pairs = rows.reshape(count, -1, 2, half)
        rows = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2)
        half *= 2
    return rows.reshape(count, width)


def hashes_for(count: int, size: int, block: int = BLOCK) -> int:
    """The fewest hashes with which ``count`` unrelated vectors of ``size`` fill four blocks a bucket at most.

    There are never more than four, or than fit a bucket's number; fuller buckets are compared in more blocks.
    """
    width = max(1, (size - 1).bit_length())
    most = min(max(TABLES), max(min(TABLES), _AXES_BITS // (width + 1)))
    return next((h for h in range(min(TABLES), most) if count <= 4 * block * (2 << width) ** h // _NEAREST ** h), most)


def buckets(vectors: np.ndarray, hashes: int = 2) -> np.ndarray:
    """For each vector and table, the buckets it is in; the first is its home."""
    tables = TABLES[hashes]
    count, size = vectors.shape
    width = 1 << max(1, (size - 1).bit_length())
    padded = np.zeros((count, width))
    padded[:, :size] = vectors
    found = np.zeros((count, tables, _NEAREST ** hashes), dtype=np.int64)
    for table in range(tables):
        close = []
        for part in range(hashes):
            signs = np.random.default_rng((_SEED, table, part)).choice([-1.0, 1.0], size=(3, width))
            turned = padded
            for flips in signs:
                turned = _hadamard(turned * flips)
            axes = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :_NEAREST]
            close.append(2 * axes + (np.take_along_axis(turned, axes, axis=1) < 0))
        for k, places in enumerate(product(range(_NEAREST), repeat=hashes)):
            code = np.zeros(count, dtype=np.int64)
            for part, place in enumerate(places):
                code = code * 2 * width + close[part][:, place]
            found[:, table, k] = code + (((table << 20) + size) << _AXES_BITS)  # lengths never mix
    return found


def _unit(values: np.ndarray) -> np.ndarray:
    wide = values.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def _placed(merged: DataFrame, hashes: int) -> DataFrame:
    """``merged`` (id, copies, embedding) with the buckets of each vector, table by table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(2).to_pylist()
            found: list = [None] * len(vectors)
            for size in {len(v) for v in vectors}:
                rows = [i for i, v in enumerate(vectors) if len(v) == size]
                codes = buckets(_unit(np.array([vectors[i] for i in rows], dtype=np.float64)), hashes)
                for i, own in zip(rows, codes.reshape(len(rows), -1)):
                    found[i] = own
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.list_(pa.int64()))],
                names=["id", "copies", "embedding", "buckets"])

    codes = T.StructField("buckets", T.ArrayType(T.LongType()))
    return merged.mapInArrow(run, T.StructType([*merged.schema, codes]))


def _first_meeting(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The lowest of the buckets that both vectors of each pair are in."""
    shared = (a[:, :, :, None] == b[:, :, None, :]).any(axis=3)
    return np.where(shared, a, _NEVER).min(axis=(1, 2))


def _roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that each of ``count`` positions is linked to, directly or not."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(bucket: int, ids: np.ndarray, copies: np.ndarray, units: np.ndarray, codes: np.ndarray,
             second: np.ndarray, same_block: bool, least: float) -> tuple[np.ndarray, ...]:
    """(id, links, root) of the linked vectors of one bucket, or of two of its blocks."""
    order = np.argsort(ids, kind="stable")
    ids, copies, units, codes, second = (x[order] for x in (ids, copies, units, codes, second))
    a, b = np.nonzero(np.triu(units @ units.T >= least, 1))
    if not same_block:
        apart = second[a] != second[b]
        a, b = a[apart], b[apart]
    step = (1 << 23) // (codes[0].size * codes.shape[2])  # pairs looked at together
    first = [_first_meeting(codes[a[i:i + step]], codes[b[i:i + step]]) == bucket for i in range(0, len(a), step)]
    counted = np.concatenate(first) if first else np.zeros(0, bool)
    a, b = a[counted], b[counted]
    links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    linked = np.flatnonzero(links)
    return ids[linked], links[linked].astype(np.int64), ids[_roots(len(ids), a, b)[linked]]


def _linked(placed: DataFrame, least: float, hashes: int, block: int) -> DataFrame:
    """(id, links, root) for every linked vector and bucket: links first met there, and one tree of them."""
    visits = placed.select("id", "copies", "embedding", "buckets", F.explode("buckets").alias("bucket"))
    large = stored(visits.groupBy("bucket").count().where(F.col("count") > block)
                   .select("bucket", F.ceil(F.col("count") / block).alias("blocks")), "vector_links")
    own = F.pmod(F.xxhash64("id"), F.coalesce("blocks", F.lit(1))).alias("own")
    dealt = visits.join(large, "bucket", "left").select("*", own)
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1)) - 1))
    dealt = dealt.select("bucket", "id", "copies", "embedding", "buckets", "own", other.alias("other"))
    dealt = dealt.select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                         "id", "copies", "embedding", "buckets", (F.col("own") > F.col("other")).alias("second"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            keys = np.stack([table[c].to_numpy() for c in ("bucket", "low", "high")])
            starts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist()]
            yield from whole(table, keys, starts)
            rest = table.slice(starts[-1])
        if rest is not None:
            keys = np.stack([rest[c].to_numpy() for c in ("bucket", "low", "high")])
            yield from whole(rest, keys, [0, len(rest)])

    def whole(table: pa.Table, keys: np.ndarray, starts: list[int]) -> Iterator[pa.RecordBatch]:
        """Compares the groups between ``starts``."""
        table = table.slice(0, starts[-1]).combine_chunks()
        if not len(table):
            return
        ids, copies, second = (table[c].to_numpy() for c in ("id", "copies", "second"))
        vectors, codes = (table[c].combine_chunks().flatten().to_numpy() for c in ("embedding", "buckets"))
        ends = np.concatenate(([0], np.cumsum(table["embedding"].combine_chunks().value_lengths().to_numpy())))
        codes = codes.reshape(len(ids), -1, _NEAREST ** hashes)
        found = []
        for start, end in zip(starts, starts[1:]):
            if end - start > 1:
                part = slice(start, end)
                units = _unit(vectors[ends[start]:ends[end]].reshape(end - start, -1))
                bucket, low, high = keys[:, start]
                found.append(_compare(bucket, ids[part], copies[part], units, codes[part], second[part],
                                      low == high, least))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)],
                                             names=["id", "links", "root"])

    return (dealt.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
            .mapInArrow(run, "id long, links long, root long"))


def near_duplicates(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    min_cosine: float = 0.95, hashes: int | None = None, block: int = BLOCK) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    n_links counts the other rows linked directly, copies included; component_id is the smallest
    vec_id that can be reached over links, and kept marks it. Vectors that are NULL, empty, zero or
    have a NULL or non-finite component link with nothing, nor do rows without an id. Vectors of
    different length aren't compared. Rows that repeat an id count as vectors of their own.
    ``hashes`` (2 to 4) name a bucket, by default as many as the number of vectors needs.
    """
    rows = rows.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("embedding"))
    infinite = float("inf")
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    usable = F.coalesce(F.col("vec_id").isNotNull() & fine & F.exists("embedding", lambda x: x != 0), F.lit(False))
    merged = rows.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    if hashes is None:
        hashes = hashes_for(*rows.agg(F.count("embedding"), F.coalesce(F.max(F.size("embedding")), F.lit(1))).first())
    placed = stored(_placed(merged.select("id", "copies", "embedding"), hashes), "vector_links")
    found = stored(_linked(placed, min_cosine, hashes, block), "vector_links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found, "id", "root").withColumnRenamed("node", "id")
    known = (placed.select("id", "copies", "embedding").join(links, "id", "left").join(groups, "id", "left")
             .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    linked = rows.where(usable).join(known, "embedding").select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                       F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))

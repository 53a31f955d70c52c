"""How a chain of document filters behaves in every order it could run in.

A document fails some of the filters, which makes it one row of a mask matrix: 0 where it fails, infinity
where it passes. An order of the filters makes a row of a position matrix, the inverse of its permutation.
The minimum, over the filters, of mask plus position is the step at which that order removes the document
(a min-plus product), infinite for a document that stays. With k filters there are only 2^k masks, so documents
are counted by mask first, and the removal steps of all masks and orders then scatter these counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.frames import stored

_SPLIT = r"[\x20\x09-\x0D]+"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
_SCHEMA = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)


def text_failures(text: Column, min_words: int = 100, min_distinct: int = 80, max_capitals: int = 10,
                  symbols: str = "#$%&*|") -> list[Column]:
    """Whether a text has too few words, too many repeats (in percent), too many capitals, or any of the symbols."""
    words = F.array_remove(F.split(text, _SPLIT), "")
    return [F.size(words) < min_words,
            100 * F.size(F.array_distinct(words)).cast("long") < min_distinct * F.size(words).cast("long"),
            100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > max_capitals * F.length(text).cast("long"),
            text.rlike("[" + "".join(f"\\{s}" for s in symbols) + "]")]


def mask_counts(docs: DataFrame, failures: Sequence[Column], labels: DataFrame, id_col: str = "doc_id",
                text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """(part, mask, documents, good, toxic): documents by the filters they fail, bit i for the i-th.

    One more filter follows ``failures``: a text that another row with a smaller id has too. NULL texts equal
    empty ones, and a NULL part is the empty part. Rows without an id are never copies; rows with equal ids are
    no copies of each other. ``labels`` (doc_id, quality, toxic) may label an id several times; it then
    counts as good, or toxic, if any of its labels says so.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    mask = sum((F.coalesce(f, F.lit(False)).cast("int") * (1 << i) for i, f in enumerate(failures)), F.lit(0))
    facts = stored(docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                               mask.alias("mask"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest")), "filter_facts")
    known = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("is_good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("is_toxic"))
    same = ["digest", "part", "mask", "is_good", "is_toxic"]
    # Copies with one id are summed up first, so that the count at the smallest id is that of one row.
    ids = facts.where("id IS NOT NULL").join(known, "id", "left").groupBy("id", *same).agg(F.count("*").alias("n"))
    texts = ids.groupBy(*same).agg(F.sum("n").alias("n"), F.min("id").alias("first"), F.min_by("n", "id").alias("at_first"))
    least = texts.groupBy("digest").agg(F.min("first").alias("least"))
    texts = texts.join(least, "digest").withColumn("own", F.when(F.col("first") == F.col("least"), F.col("at_first")).otherwise(0))
    copy = 1 << len(failures)
    outcomes = F.array(F.struct(F.col("mask").alias("mask"), F.col("own").alias("n")),
                       F.struct((F.col("mask") + copy).alias("mask"), (F.col("n") - F.col("own")).alias("n")))
    counted = texts.select("part", "is_good", "is_toxic", F.explode(outcomes).alias("x")).select("part", "x.mask", "x.n", "is_good", "is_toxic")
    nameless = facts.where("id IS NULL").select("part", "mask", F.lit(1).cast("long").alias("n"), F.lit(False), F.lit(False))
    return counted.union(nameless).groupBy("part", "mask").agg(
        F.sum("n").alias("documents"), F.coalesce(F.sum(F.when(F.col("is_good"), F.col("n"))), F.lit(0)).alias("good"),
        F.coalesce(F.sum(F.when(F.col("is_toxic"), F.col("n"))), F.lit(0)).alias("toxic"))


def removal_steps(failed: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """The step, from 0, at which each order (row) removes each mask (column); infinite if it never does."""
    masks = np.where(failed, 0.0, np.inf)
    positions = np.argsort(orders, axis=1)
    return (positions[:, None] + masks[None]).min(axis=2)


def order_report(masks: np.ndarray, weights: np.ndarray, filters: int) -> tuple[np.ndarray, np.ndarray]:
    """All orders, and their ``COUNTS`` at each step, from documents, good and toxic ones (``weights``) by mask."""
    orders = np.array(list(permutations(range(filters))))
    failed = (masks[:, None] >> np.arange(filters) & 1).astype(bool)
    steps = removal_steps(failed, orders)
    lost = np.zeros((len(orders), filters, 3), np.int64)
    order, mask = np.nonzero(np.isfinite(steps))
    np.add.at(lost, (order, steps[order, mask].astype(int)), weights[mask])
    removed = lost[:, :, 0]
    fails = weights[:, 0] @ failed
    alone = weights[:, 0] @ (failed & (failed.sum(axis=1) == 1)[:, None])
    shapley = np.zeros(filters, np.int64)
    np.add.at(shapley, orders, removed)
    kept = weights[:, 0].sum() - removed.cumsum(axis=1)
    return orders, np.stack((kept, removed, fails[orders] - removed, alone[orders], lost[:, :, 1], lost[:, :, 2],
                             shapley[orders]), axis=2)


def audit(counts: DataFrame, names: str) -> DataFrame:
    """One row per part, order of the filters and step, from ``mask_counts``; ``names`` has a letter for each filter.

    ``kept`` documents are left after the step, ``removed`` ones go there, ``redundant`` ones fail its filter but
    went before, ``unique_fails`` fail no other filter. ``good_lost`` and ``toxic_lost`` are those of the removed
    that are labelled so. ``shapley`` sums up what the step's filter removes over all orders. The rows of a part
    number k * k! for k filters, so k should stay below 8. No documents give no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = np.array(list(names))
        for batch in batches:
            for part, rows in zip(*(c.to_pylist() for c in batch.columns)):
                table = np.array([[r["mask"], r["documents"], r["good"], r["toxic"]] for r in rows], np.int64)
                orders, found = order_report(table[:, 0], table[:, 1:], len(names))
                every = np.repeat(["".join(letters[o]) for o in orders], len(names))
                steps = np.tile(np.arange(1, len(names) + 1, dtype=np.int32), len(orders))
                flat = found.reshape(-1, len(COUNTS))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(steps), pa.string()), pa.array(every.tolist(), pa.string()), pa.array(steps),
                     *[pa.array(flat[:, i]) for i in range(len(COUNTS))]], names=["part", "filter_order", "step", *COUNTS])

    by_part = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "documents", "good", "toxic")).alias("masks"))
    return by_part.mapInArrow(run, _SCHEMA)

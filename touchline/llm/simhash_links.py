"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

A fingerprint takes one vote per word shingle and bit. To find the close pairs
without comparing all of them, each fingerprint is embedded as the number of set
bits in each of its 32 two-bit segments. The Manhattan distance of two such
count vectors never exceeds the number of differing bits, so it is a lower bound
that can be searched first:

* the segments are dealt to ``radius + AGREEING`` groups. Vectors within ``radius``
  of each other agree completely in at least ``AGREEING`` groups, so the grid has one
  cell for every choice of that many groups and every value of their counts;
* fingerprints of one cell are joined when their count vectors are within the radius;
* the joined pairs are then checked on their bits.

Equal fingerprints are merged before the search. A cell that holds very many
different fingerprints isn't paired up: two fingerprints are within two bits of each
other exactly when flipping at most one bit in each can make them equal, so its
members are linked through the smallest fingerprint that shares such a middle value
(``radius`` flips are split between both sides). That finds the same groups with a
number of rows in proportion to the members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.components import components
from touchline.llm.frames import fresh_name, stored, text_groups

#: Groups of segments in which the vectors of a close pair agree at least.
AGREEING = 3
#: Cells with more different fingerprints than this are linked through middle values.
CROWDED = 256
_EVEN_BITS = 0x5555555555555555
_SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text, as a signed 64-bit integer.

    Words are split at ASCII white space after lower-casing A to Z. A text with
    fewer words than a shingle counts as one shingle; one without words (or NULL) gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(run), _SEED) for run in runs], dtype=np.uint64)
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start:start + 65536].astype(">u8").view(np.uint8)
        votes += np.unpackbits(part).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes)).view(">i8")[0])


def _text_key(docs: DataFrame, text_col: str) -> Column:
    return F.xxhash64(docs[text_col].cast("string"))


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3,
                 text_key: bool = False) -> DataFrame:
    """(doc_id, fingerprint long) of every row, and with ``text_key`` a hash of its text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t, shingle_words) for _, group in text_groups(batch, 1) for t in group]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints, pa.int64()), *batch.columns[2:]],
                names=["doc_id", "fingerprint", *batch.schema.names[2:]])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string"),
                       *([_text_key(docs, text_col).alias("text_key")] if text_key else []))
    return rows.mapInArrow(run, "doc_id long, fingerprint long" + (", text_key long" if text_key else ""))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >= 1 << 63 else bits


def _segment_counts(bits: Column) -> Column:
    """Set bits of each two-bit segment, written in unary (00, 01 or 11) in place of the segment."""
    either = (bits.bitwiseOR(F.shiftrightunsigned(bits, 1))).bitwiseAND(F.lit(_EVEN_BITS))
    both = (bits.bitwiseAND(F.shiftleft(bits, 1))).bitwiseAND(F.lit(_signed(_EVEN_BITS << 1)))
    return either.bitwiseOR(both)


def _cell_masks(radius: int) -> list[int]:
    """For every choice of AGREEING groups, the bits of their segments."""
    n = radius + AGREEING
    groups = [sum(0b11 << 2 * s for s in range(32) if s * n // 32 == g) for g in range(n)]
    return [_signed(sum(chosen)) for chosen in combinations(groups, AGREEING)]


def _differing(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _paired(cells: DataFrame, radius: int) -> DataFrame:
    """Range join within the cells, then the exact check."""
    left = cells.select("cell", "at", F.col("bits").alias("a"), F.col("counts").alias("a_counts"))
    right = cells.select("cell", "at", F.col("bits").alias("b"), F.col("counts").alias("b_counts"))
    return (left.join(right, ["cell", "at"])
            .where((F.col("a") < F.col("b"))
                   & (_differing("a_counts", "b_counts") <= radius) & (_differing("a", "b") <= radius))
            .select("a", "b").distinct())


def _through_middles(prints: DataFrame, radius: int) -> DataFrame:
    """Links that join the same groups as all pairs within ``radius`` bits, a few per fingerprint.

    With an odd radius the middle value is one flip nearer to one side; each value then
    links the fingerprints that are nearer to it with the smallest on the other side, both ways.
    """
    def around(flips: int, name: str) -> DataFrame:
        masks = [sum(1 << b for b in chosen) for k in range(flips + 1) for chosen in combinations(range(64), k)]
        flipped = F.explode(F.array(*[F.lit(_signed(m)) for m in masks]))
        return (prints.select("bits", flipped.alias("flip"))
                .select(F.col("bits").alias(name), F.col("flip").bitwiseXOR(F.col("bits")).alias("middle")))

    near, far = around(radius // 2, "a"), around(radius - radius // 2, "b")
    links = []
    for side, name, other, least in ((near, "a", far, "b"), (far, "b", near, "a")):
        first = other.groupBy("middle").agg(F.min(least).alias("first"))
        links.append(side.join(first, "middle").select(F.col(name).alias("a"), F.col("first").alias("b")))
    return links[0].union(links[1]).where("a <> b").distinct()


def close_links(prints: DataFrame, radius: int = 2, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``radius`` bits of each other into groups.

    ``prints`` has one column ``bits`` with different values.
    """
    if not 0 <= radius <= 4:
        raise ValueError("the radius must be from 0 to 4 bits")
    masks = _cell_masks(radius)
    embedded = prints.select("bits", _segment_counts(F.col("bits")).alias("counts"))
    cells = stored(embedded.select(
        "bits", "counts", F.posexplode(F.array(*[F.col("counts").bitwiseAND(F.lit(m)) for m in masks]))
        .alias("cell", "at")), "simhash_cells")
    full = stored(cells.groupBy("cell", "at").count().where(F.col("count") > crowded), "simhash_crowded")
    if full.isEmpty():
        return _paired(cells, radius)
    members = stored(cells.join(full, ["cell", "at"], "left_semi").select("bits").distinct(), "simhash_crowded")
    return (_paired(cells.join(full, ["cell", "at"], "left_anti"), radius)
            .union(_through_middles(members, radius)))


def _with_component(merged: DataFrame, radius: int, crowded: int) -> DataFrame:
    """``merged``, which has each fingerprint once as ``bits``, with the ``component`` it belongs to."""
    groups = components(close_links(merged.select("bits"), radius, crowded), "a", "b")
    return merged.join(groups, merged.bits == groups.node, "left").select(
        *merged.columns, F.coalesce("component", "bits").alias("component"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, radius: int = 2, crowded: int = CROWDED) -> DataFrame:
    """One row per document: doc_id, fingerprint (long), component_id.

    component_id is the smallest doc_id that can be reached over fingerprints within
    ``radius`` bits of each other. NULL and empty texts have fingerprint 0 and are linked
    like any other; a NULL doc_id belongs to its group but is never its smallest.
    Repeated rows are returned as often as they come. An empty table gives no rows.
    """
    rows = stored(fingerprints(docs, id_col, text_col, shingle_words), "simhash_prints")
    merged = stored(rows.groupBy(F.col("fingerprint").alias("bits")).agg(F.min("doc_id").alias("smallest")),
                    "simhash_prints")
    linked = _with_component(merged, radius, crowded)
    least = linked.groupBy("component").agg(F.min("smallest").alias("component_id"))
    found = linked.join(least, "component").select(F.col("bits").alias("fingerprint"), "component_id")
    return rows.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Among rows that share this id, or have none, a hash of the text decides; rows without an id are
    kept only in groups that have no other. Rows of different groups never stand for each other,
    whatever their ids.
    """
    rows = stored(fingerprints(docs, id_col, text_col, shingle_words, text_key=True), "simhash_prints")
    place = F.struct(F.col("doc_id").isNull().alias("unnumbered"), "doc_id", "text_key")
    merged = stored(rows.groupBy(F.col("fingerprint").alias("bits")).agg(F.min(place).alias("first")), "simhash_prints")
    kept = _with_component(merged, radius, CROWDED).groupBy("component").agg(F.min("first").alias("first")).select(
        "first.doc_id", "first.text_key")
    key = fresh_name("text_key", docs)
    keyed = docs.withColumn(key, _text_key(docs, text_col))
    match = keyed[id_col].cast("long").eqNullSafe(kept.doc_id) & (keyed[key] == kept.text_key)
    return keyed.join(kept, match, "left_semi").dropDuplicates([id_col, key]).drop(key)

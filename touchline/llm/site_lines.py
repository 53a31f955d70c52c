"""Line deduplication by how frequent a line is on its own site.

Menus, notices and footers repeat on the pages of one site but may be rare overall. For every
site, the number of pages that contain a line is divided by the site's pages; lines above a
boilerplate ratio are dropped from all of its pages.

Lines are counted as 64-bit hashes after trimming, with partial sums before each shuffle. A site
with p lines a page has at most p / ratio boilerplate lines, so they are gathered into one short
list per site and joined to its pages, which are then cleaned in place: the texts are neither
taken apart into rows nor put together again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.frames import WHITE_SPACE, check_new, fresh_name, stored

#: With no more boilerplate lines than this in all, the lists go to every executor (8 bytes a line).
_BROADCAST_LINES = 1_000_000


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line, F.lit(WHITE_SPACE)))


def _has_text(line: Column) -> Column:
    return F.trim(line, F.lit(WHITE_SPACE)) != ""


def boilerplate_lines(docs: DataFrame, site_col: str, text_col: str, max_ratio: float = 0.1,
                      min_pages: int = 2) -> DataFrame:
    """(site, line_hash, pages, ratio) of lines on more than ``max_ratio`` of a site's pages.

    A line must be on ``min_pages`` pages or more: by default any that repeats, so that a site with a single
    page keeps its text.
    Pages without a site form one site of their own; pages with NULL text count as pages.
    """
    lines = F.filter(F.split(F.col(text_col), "\n", -1), _has_text)
    pages = docs.select(F.col(site_col).alias("site"), F.array_distinct(F.transform(lines, _line_hash)).alias("lines"))
    total = pages.groupBy("site").agg(F.count(F.lit(1)).alias("site_pages"))
    counted = (pages.select("site", F.explode("lines").alias("line_hash"))
               .groupBy("site", "line_hash").agg(F.count(F.lit(1)).alias("pages"))
               .where(F.col("pages") >= min_pages))
    total = total.withColumnRenamed("site", "of_site")
    return (counted.join(total, F.col("site").eqNullSafe(F.col("of_site")))
            .withColumn("ratio", F.col("pages") / F.col("site_pages"))
            .where(F.col("ratio") > max_ratio).select("site", "line_hash", "pages", "ratio"))


def drop_boilerplate(docs: DataFrame, site_col: str, text_col: str, max_ratio: float = 0.1,
                     min_pages: int = 2, dropped_col: str | None = None) -> DataFrame:
    """``docs`` with the boilerplate lines of each site taken out of ``text_col``.

    Rows, other columns and the order of the remaining lines stay as they are. Each occurrence of
    a boilerplate line goes, also repeats within a page; a text may end up empty. NULL texts stay
    NULL. ``dropped_col`` names a new column for the number of lines dropped; ``docs`` can't have it already.
    """
    check_new(dropped_col, docs)
    found = stored(boilerplate_lines(docs, site_col, text_col, max_ratio, min_pages), "boilerplate")
    site, known = fresh_name("site", docs), fresh_name("boilerplate", docs)
    lists = found.groupBy(F.col("site").alias(site)).agg(F.collect_list("line_hash").alias(known))
    if found.count() <= _BROADCAST_LINES:
        lists = F.broadcast(lists)
    joined = docs.join(lists, docs[site_col].eqNullSafe(lists[site]), "left")
    lines = F.split(F.col(text_col), "\n", -1)
    kept = F.filter(lines, lambda line: ~F.array_contains(F.col(known), _line_hash(line)))
    text = F.when(F.col(known).isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    columns = {c: text.alias(c) if c == text_col else F.col(c) for c in docs.columns}
    if dropped_col:
        columns[dropped_col] = F.when(F.col(known).isNull() | F.col(text_col).isNull(), 0).otherwise(
            F.size(lines) - F.size(kept)).cast("long").alias(dropped_col)
    return joined.select(*columns.values())

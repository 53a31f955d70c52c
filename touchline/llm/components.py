"""Connected components of a graph held as a table of links.

The alternating star contraction (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014): a large-star step hangs every larger neighbour
of a node on the smallest node it sees, a small-star step does the same for
the smaller ones. The links of a component shrink to one star around its
smallest node in about log² rounds. Each round is grouped minima and joins, so
no neighbourhood is ever gathered in one task, and its links are written to the
shared checkpoint folder, so lost executors cost one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.frames import stored


_JOB = "components"


def _hang_on_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """One star step over ``links`` (a, b), where b is one of a's neighbours."""
    smallest = links.groupBy("a").agg(F.min(F.least("a", "b")).alias("m"))
    moved = links.join(smallest, "a")
    if larger:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = smallest.select("a", F.col("m").alias("b"))
    return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(own)


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _clean(links: DataFrame) -> DataFrame:
    """Each link once, the larger node first, without loops."""
    return (links.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _state(links: DataFrame) -> tuple:
    """Row count and an order-free sum over the links, to see whether a round changed any."""
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), digest).first())


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of ``links``: component is its smallest node.

    ``left`` and ``right`` name two columns of one orderable type. Links with a
    NULL end are ignored; nodes that occur in no link between two different
    nodes are absent from the result.
    """
    now = stored(_clean(links.select(F.col(left).alias("a"), F.col(right).alias("b")).dropna()), _JOB)
    state = _state(now)
    while state[0]:
        wide = _clean(_hang_on_smallest(_both_ways(now), larger=True))
        now = stored(_clean(_hang_on_smallest(wide, larger=False)), _JOB)
        before, state = state, _state(now)
        if before == state:
            break
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)

"""Hot-key splitting for joins of a many-rows-per-key table to a one-row-per-key table.

A key that holds a large share of the big side (a crawler visitor, a
catch-all campaign) would send all its rows to one join task. ``hot_keys``
finds the keys holding more than ``share`` of the rows with one map-side
pre-aggregated count; there are at most ``1 / share`` of them, so their rows
of the one-row-per-key side form a table whose size is bounded by a constant
and can be broadcast. Hot rows are then joined map-side, where they also get
partially aggregated before any shuffle, while all other keys take the
ordinary shuffle join. Where the one-row-per-key side is costly to compute twice, ``hot_shares``
gives the number of parts to spread a key's rows over instead.

All rows of a key meet in one shuffle partition, so whether a key is hot
depends on the partition count: ``session_hot_share`` calls a key hot once it
holds ``HOT_KEY_PARTITIONS`` partitions' worth of rows (never less than
``HOT_KEY_SHARE`` of all rows). With 20,000 shuffle partitions that is 0.02%
of the rows, and there are then at most 5,000 hot keys to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Keys holding more than this share of rows always take the broadcast path.
HOT_KEY_SHARE = 0.01
# Keys holding more rows than this many average shuffle partitions are hot too.
HOT_KEY_PARTITIONS = 4


def session_hot_share(spark: SparkSession) -> float:
    """The share of rows above which a key is hot under this session's shuffle width."""
    partitions = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return min(HOT_KEY_SHARE, HOT_KEY_PARTITIONS / partitions)


def hot_shares(df: DataFrame, key: str, share: float | None = None) -> dict:
    """Non-NULL values of ``key`` holding more than ``share`` of ``df``'s rows (at most 1/share).

    Each comes with the number of shares it holds, rounded up. ``share`` defaults to ``session_hot_share``.
    """
    share = share if share is not None else session_hot_share(df.sparkSession)
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    # The total is a one-row frame, so this cross join pairs each count with one row.
    total = counts.agg(F.sum("_rows").alias("_total"))
    hot = counts.crossJoin(total).where(F.col("_rows") > F.col("_total") * share)
    # Each hot key holds more than share of the rows, so fewer than 1/share keys
    # qualify: the limit never drops one, it only states the bound of the collect.
    shares = F.ceil(F.col("_rows") / (F.col("_total") * share)).cast("int")
    return {r[0]: r[1] for r in hot.select(key, shares).limit(int(1 / share) + 1).collect()}


def hot_keys(df: DataFrame, key: str, share: float | None = None) -> list:
    """The keys of ``hot_shares``."""
    return list(hot_shares(df, key, share))


def is_hot(key: Column, hot: list) -> Column:
    """True for hot keys, false for every other key including NULL."""
    return F.coalesce(key.isin(*hot), F.lit(False)) if hot else F.lit(False)

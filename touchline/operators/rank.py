"""Distributed positions of rows in one global order or in an order per group.

A window ``ORDER BY`` without ``PARTITION BY`` (``ntile``, ``row_number``)
moves every row into a single task, and ``PARTITION BY group`` moves a whole
group into one task, so a channel holding a third of all rows would hold up
the job. The ranks here need neither:

1. range-partition the rows on (group, order); Spark samples the keys to
   pick balanced boundaries, so a large group spans several partitions.
   Each partition is then sorted on the same keys;
2. number the rows of each partition in that order. The lower 33 bits of
   ``monotonically_increasing_id`` are the row's position inside its
   partition, so this is a narrow step with no further shuffle. The result is
   written as Parquet to the shared work folder, which cuts the lineage and
   lets every later use see the same partitions and positions;
3. aggregate one row per (partition, group) piece: its first position and
   its size. Each partition holds one contiguous key range, so there are at
   most partitions + groups - 1 pieces. A window over this small table gives
   each piece its offset within the group and the group's size;
4. join the pieces back on (partition, group): by broadcast when the counted
   number of pieces is at most ``BROADCAST_PIECE_LIMIT``, otherwise with an
   ordinary shuffle join.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.session import work_dir

# Row position bits of monotonically_increasing_id (the partition id sits above them).
POSITION_BITS = 33
# Piece tables up to this many rows are broadcast; larger ones are joined by shuffle.
BROADCAST_PIECE_LIMIT = 200_000


def _numbered(df: DataFrame, keys: list[str], partitions: int | None) -> DataFrame:
    """``df`` range-partitioned and sorted on ``keys`` with ``_part`` and 1-based ``_pos``.

    The numbered rows are written as Parquet to a fresh folder of the shared
    work folder and read back, so every later use sees the same positions.
    """
    spark = df.sparkSession
    width = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(c).asc_nulls_last() for c in keys]
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << POSITION_BITS) - 1))
    numbered = (df.repartitionByRange(width, *sort)
                .sortWithinPartitions(*sort)
                .select("*", F.spark_partition_id().alias("_part"), (position + 1).alias("_pos")))
    path = work_dir(spark, "ranked")
    numbered.write.mode("errorifexists").parquet(path)
    return spark.read.schema(numbered.schema).parquet(path)


def grouped_rank(df: DataFrame, group: list[str], order: list[str],
                 partitions: int | None = None) -> DataFrame:
    """``df`` with ``_rank`` (1-based position in ``order`` within its group) and ``_n`` (group size).

    Groups compare NULL equal to NULL; ``order`` is ascending with NULL last.
    Rows equal on every ``order`` column get distinct consecutive ranks. With
    no ``group`` columns the whole frame is one group.
    """
    numbered = _numbered(df, [*group, *order], partitions)
    pieces = numbered.groupBy("_part", *group).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_size"))
    in_group = Window.partitionBy(*group)
    earlier = in_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(
        F.col("_part").alias("_piece_part"),
        *[F.col(c).alias(f"_piece_{i}") for i, c in enumerate(group)],
        "_first",
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_size").over(in_group).alias("_n"),
    ).checkpoint(eager=True)
    small = offsets.count() <= BROADCAST_PIECE_LIMIT
    same_piece = reduce(operator.and_, [
        numbered["_part"] == offsets["_piece_part"],
        *[numbered[c].eqNullSafe(offsets[f"_piece_{i}"]) for i, c in enumerate(group)],
    ])
    joined = numbered.join(F.broadcast(offsets) if small else offsets, same_piece, "inner")
    rank = F.col("_pos") - F.col("_first") + F.col("_before") + 1
    return joined.select(*[numbered[c] for c in df.columns], rank.alias("_rank"), "_n")


def global_rank(df: DataFrame, order: list[str], partitions: int | None = None) -> DataFrame:
    """``df`` with ``_rank`` (1-based position in ``order``, ascending) and ``_n`` (row count)."""
    return grouped_rank(df, [], order, partitions)


def tile_of(rank: Column, n: Column, tiles: int) -> Column:
    """The ``ntile(tiles)`` bucket of 1-based ``rank`` among ``n`` rows.

    With q = n div tiles and r = n mod tiles, the first r tiles hold q+1
    rows and the rest q rows, so sizes differ by at most one, larger first.
    """
    q = F.floor(n / tiles).cast("bigint")
    r = (n % tiles).cast("bigint")
    big = r * (q + 1)
    return F.when(rank <= big, F.floor((rank - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((rank - 1 - big) / q) + 1).cast("bigint")

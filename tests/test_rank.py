"""Distributed ranks against a one-task window, on the tables and on a skewed frame."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from touchline.operators import lag, rank, touch
from touchline.sources.tables import load_tables


def _window_rank(df, group, order):
    by_group = Window.partitionBy(*group)
    return df.select(
        "*",
        F.row_number().over(by_group.orderBy(*[F.col(c).asc_nulls_last() for c in order])).alias("_rank"),
        F.count(F.lit(1)).over(by_group).alias("_n"),
    )


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("width", [1, 3, 50])
def test_grouped_rank_matches_one_task_window(spark, request, which, width):
    t = load_tables(spark, request.getfixturevalue(which))
    rows = lag.lag_rows(touch.last_paid_click(t.sessions, t.leads), by=lag.CHANNEL)
    got = rank.grouped_rank(rows, list(lag.CHANNEL), lag.LAG_ORDER, partitions=width)
    _same(got, _window_rank(rows, list(lag.CHANNEL), lag.LAG_ORDER))


@pytest.fixture(scope="module")
def skewed(spark):
    # Made up for the test: group "hot" holds 40% of the rows, a NULL group and
    # small groups hold the rest, and every tenth row is repeated exactly.
    base = spark.range(0, 5000).select(
        F.when(F.col("id") % 5 < 2, F.lit("hot"))
         .when(F.col("id") % 5 == 2, F.lit(None).cast("string"))
         .otherwise(F.concat(F.lit("g"), (F.col("id") % 37).cast("string"))).alias("g"),
        (F.col("id") % 101).alias("k"),
        F.when(F.col("id") % 13 == 0, F.lit(None)).otherwise(F.col("id") % 7).alias("m"),
    )
    return base.unionByName(base.where(F.col("k") % 10 == 0))


def test_hot_group_spans_partitions_and_ranks_match(spark, skewed):
    pieces = rank._numbered(skewed, ["g", "k", "m"], 8).where(F.col("g") == "hot")
    assert pieces.select("_part").distinct().count() > 1
    got = rank.grouped_rank(skewed, ["g"], ["k", "m"], partitions=8)
    _same(got, _window_rank(skewed, ["g"], ["k", "m"]))


def test_pieces_above_the_broadcast_limit_are_not_forced_into_a_broadcast(spark, skewed, monkeypatch):
    # With Spark's own size-based broadcast switched off, only a forced
    # broadcast could still appear in the plan.
    monkeypatch.setattr(rank, "BROADCAST_PIECE_LIMIT", 1)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = rank.grouped_rank(skewed, ["g"], ["k", "m"], partitions=8)
        assert "BroadcastHashJoin" not in got._jdf.queryExecution().executedPlan().toString()
        _same(got, _window_rank(skewed, ["g"], ["k", "m"]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_tiles_of_small_groups(spark, skewed):
    got = rank.grouped_rank(skewed, ["g"], ["k", "m"], partitions=4).select(
        "g", "k", "m", rank.tile_of(F.col("_rank"), F.col("_n"), 10).alias("t"))
    want = skewed.select("g", "k", "m", F.ntile(10).over(
        Window.partitionBy("g").orderBy(F.col("k").asc_nulls_last(), F.col("m").asc_nulls_last())).alias("t"))
    _same(got, want.withColumn("t", F.col("t").cast("bigint")))


def test_empty_input_gives_empty_ranks(spark, skewed):
    assert rank.grouped_rank(skewed.where(F.lit(False)), ["g"], ["k"]).count() == 0

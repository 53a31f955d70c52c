"""Properties that hold on every table set, whatever the values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from touchline.operators import lag, mart, rank, touch, traffic
from touchline.plans import jobs
from touchline.sources.tables import load_tables


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def test_one_row_per_paid_visitor_and_lead_never_precedes_click(spark, tables_dir):
    t = load_tables(spark, tables_dir)
    attributed = touch.last_paid_click(t.sessions, t.leads)
    paid = t.sessions.where(touch.is_paid(F.col("medium"))).select("visitor_id").distinct().count()
    assert attributed.count() == paid
    assert attributed.select("visitor_id").distinct().count() == paid
    assert attributed.where(F.col("created_at") < F.col("visit_date")).count() == 0


def test_mart_reconciles(spark, tables_dir):
    row = jobs.mart_reconciliation(spark, tables_dir).collect()[0]
    assert row.all_match is True


def test_traffic_sums_to_visits(spark, tables_dir):
    t = load_tables(spark, tables_dir)
    total = traffic.visit_total(t.sessions).collect()[0][0]
    assert traffic.channel_traffic(t.sessions).agg(F.sum("count_visitor")).collect()[0][0] == total
    assert traffic.channel_traffic_weekly(t.sessions).agg(F.sum("count_visitor")).collect()[0][0] == total


def test_attributed_visitors_agree(spark, tables_dir):
    t = load_tables(spark, tables_dir)
    touches = touch.last_paid_touch(t.sessions)
    daily = traffic.attributed_visitors(touches, "day").agg(F.sum("count_visitors")).collect()[0][0]
    daily_mart = mart.campaign_daily(touch.last_paid_click(t.sessions, t.leads), t.ads)
    assert daily_mart.agg(F.sum("visitors_count")).collect()[0][0] == daily


def test_tile_sizes_differ_by_at_most_one(spark, tables_dir):
    t = load_tables(spark, tables_dir)
    deciles = lag.lead_lag_deciles(touch.last_paid_click(t.sessions, t.leads))
    sizes = [r[1] for r in deciles.groupBy("group_ntile").count().orderBy("group_ntile").collect()]
    assert max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)


def test_repartitioning_input_changes_nothing(spark, tables_dir):
    t = load_tables(spark, tables_dir)
    a = touch.last_paid_click(t.sessions, t.leads)
    b = touch.last_paid_click(t.sessions.repartition(13), t.leads.repartition(5))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("width", [1, 3, 50])
def test_global_rank_matches_one_task_ranking(spark, tables_dir, width):
    t = load_tables(spark, tables_dir)
    rows = lag.lag_rows(touch.last_paid_click(t.sessions, t.leads))
    ranked = rank.global_rank(rows, lag.LAG_ORDER, partitions=width)
    got = [r.lead_id for r in ranked.orderBy("_rank").collect()]
    want = [r.lead_id for r in rows.orderBy(*lag.lag_order()).collect()]
    assert got == want


def test_approximations_within_bounds(spark, tables_dir):
    exact = jobs.visitor_distinct_total(spark, tables_dir).collect()[0][0]
    approx = jobs.visitor_distinct_total_approx(spark, tables_dir).collect()[0][0]
    assert abs(approx - exact) <= 0.05 * exact
    p90 = jobs.lead_lag_p90(spark, tables_dir).collect()[0]
    p90a = jobs.lead_lag_p90_approx(spark, tables_dir).collect()[0]
    assert p90a.n_leads == p90.n_leads
    days = sorted(r.d for r in jobs.lead_lag_deciles(spark, tables_dir)
                  .select((F.col("days_d").cast("string")).alias("s"),
                          lag._days(F.col("days_d")).alias("d")).collect())
    n = len(days)
    target = -(-9 * n // 10)
    ranks = [i + 1 for i, v in enumerate(days) if abs(v - p90a.p90_days) < 1e-9]
    assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("share", [0.0005, 0.003])
def test_hot_visitor_split_gives_the_same_rows(spark, tables_dir, share):
    from touchline.operators.coverage import unattributed_leads
    from touchline.operators.skew import hot_keys

    t = load_tables(spark, tables_dir)
    assert hot_keys(t.leads, "visitor_id", share)
    for build in (lambda s: touch.last_paid_click(t.sessions, t.leads, hot_share=s),
                  lambda s: unattributed_leads(t.sessions, t.leads, hot_share=s)):
        plain, split = build(0.5), build(share)
        assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0


def test_hot_share_follows_the_shuffle_width(spark, tables_dir):
    from touchline.operators.skew import HOT_KEY_SHARE, hot_keys, session_hot_share

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        assert session_hot_share(spark) == HOT_KEY_SHARE
        spark.conf.set("spark.sql.shuffle.partitions", "2000")
        assert session_hot_share(spark) == 4 / 2000
        t = load_tables(spark, tables_dir)
        assert hot_keys(t.leads, "visitor_id") == hot_keys(t.leads, "visitor_id", 4 / 2000)
        wide = touch.last_paid_click(t.sessions, t.leads)
        spark.conf.set("spark.sql.shuffle.partitions", before)
        plain = touch.last_paid_click(t.sessions, t.leads, hot_share=0.5)
        assert plain.exceptAll(wide).count() == 0 and wide.exceptAll(plain).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)

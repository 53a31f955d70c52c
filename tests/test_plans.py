"""Plan shape: pruning, pushdown, partial top-1, no Python in batch plans, no gathering windows."""

from __future__ import annotations

import re

import pytest

from touchline.operators import touch
from touchline.operators.skew import hot_keys
from touchline.plans import jobs
from touchline.sources.tables import load_tables

BATCH_JOBS = [
    "last_paid_touch", "campaign_period_mart", "channel_payback", "channel_payback_totals",
    "campaign_unit_costs", "spend_by_platform", "spend_daily", "visit_total", "visitor_distinct_total",
    "visitor_distinct_total_approx", "channel_traffic", "channel_traffic_weekly", "source_channel_map",
    "attributed_visitors_daily", "source_last_touch_daily", "paid_vs_organic_daily", "ads_organic_daily",
    "ads_organic_correlation", "lead_total", "funnel_conversion", "channel_funnel", "lead_lag_p90_approx",
    "attribution_coverage", "unattributed_leads", "purchase_reason_variants",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_paid_filter_and_pruning_reach_the_scan(spark, sf001):
    plan = plan_of(jobs.last_paid_touch(spark, sf001))
    assert "PushedFilters: [In(medium" in plan or "In(medium" in plan
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert scans and all("landing_page" not in s for s in scans)


def test_last_touch_is_reduced_before_the_shuffle(spark, sf001):
    plan = spark.sparkContext._jvm  # keep the session alive for the explain below
    df = jobs.last_paid_touch(spark, sf001)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text
    formatted = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    explained = df._jdf.queryExecution().explainString(formatted)
    assert "Partial" in explained and "Final" in explained
    del plan


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_plans_stay_in_the_jvm(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def _unpartitioned_windows(df) -> list[str]:
    """Argument lines of Window nodes whose partition spec is empty."""
    formatted = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    explained = df._jdf.queryExecution().explainString(formatted)
    found = []
    for block in re.split(r"\n\(\d+\) ", explained):
        if block.startswith("Window") and not block.startswith("WindowGroupLimit"):
            args = [line for line in block.splitlines() if line.startswith("Arguments:")]
            if args and re.search(r"\], \[\], \[", args[0]):
                found.append(args[0])
    return found


@pytest.mark.parametrize("name", BATCH_JOBS + ["lead_lag_deciles", "lead_lag_p90", "lead_lag_decile_bounds",
                                             "lead_lag_by_channel"])
def test_no_window_gathers_rows_into_one_task(spark, sf001, name):
    # The only unpartitioned windows allowed run over per-partition row counts.
    for args in _unpartitioned_windows(getattr(jobs, name)(spark, sf001)):
        assert "_size" in args, args


@pytest.mark.parametrize("name", ["lead_lag_deciles", "lead_lag_by_channel", "lead_lag_p90"])
def test_ranked_rows_are_not_shuffled_again_by_partition(spark, sf001, name):
    # The numbered rows are stored once; ranking them joins the small piece table
    # back instead of re-partitioning the rows on their partition id.
    formatted = spark.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    explained = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().explainString(formatted)
    assert "hashpartitioning(_part" not in explained
    assert "BroadcastHashJoin" in explained


_PASS_THROUGH = ("Project", "Filter", "BroadcastExchange", "Exchange", "InputAdapter", "WholeStageCodegen",
                 "ShuffleQueryStage", "BroadcastQueryStage", "AQEShuffleRead", "ColumnarToRow", "Sort")


def _children(node) -> list:
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _physical(df):
    plan = df._jdf.queryExecution().executedPlan()
    return plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan


def _yields_one_row(node) -> bool:
    """True when ``node`` is, below row-preserving steps, an aggregate without grouping keys."""
    name = node.nodeName()
    if name.endswith("Aggregate"):
        return node.groupingExpressions().isEmpty()
    if name.startswith(_PASS_THROUGH) or name.startswith("WholeStageCodegen"):
        kids = _children(node)
        return len(kids) == 1 and _yields_one_row(kids[0])
    return False


def _nested_loop_joins(node) -> list:
    found = [node] if node.nodeName() in ("BroadcastNestedLoopJoin", "CartesianProduct") else []
    for child in _children(node):
        found += _nested_loop_joins(child)
    return found


@pytest.mark.parametrize("name", sorted(set(BATCH_JOBS) | {
    "campaign_daily_mart", "mart_reconciliation", "lead_lag_deciles", "lead_lag_by_channel",
    "lead_lag_p90", "campaign_unit_costs", "unmatched_spend", "tag_variants"}))
def test_nested_loop_joins_pair_one_row_frames_only(spark, sf001, name):
    for join in _nested_loop_joins(_physical(getattr(jobs, name)(spark, sf001))):
        assert all(_yields_one_row(side) for side in _children(join)), join.toString()


def test_the_plan_walker_sees_cross_joins(spark, sf001):
    joins = _nested_loop_joins(_physical(jobs.funnel_conversion(spark, sf001)))
    assert joins and all(_yields_one_row(s) for j in joins for s in _children(j))
    visits = jobs.scan_sessions(spark, sf001).select("visitor_id")
    pairs = visits.crossJoin(jobs.scan_leads(spark, sf001).select("lead_id"))
    joins = _nested_loop_joins(_physical(pairs))
    assert joins and not all(_yields_one_row(s) for j in joins for s in _children(j))


def test_reason_audit_reads_only_the_columns_it_uses(spark, sf001):
    plan = plan_of(jobs.purchase_reason_variants(spark, sf001))
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert scans == ["amount:bigint,closing_reason:string,status_id:int"]
    assert "IsNotNull(closing_reason)" in plan


def test_visits_are_scanned_once_with_hot_visitors(spark, sf001):
    t = load_tables(spark, sf001)
    share = 0.0005
    assert hot_keys(t.leads, "visitor_id", share)
    plan = plan_of(touch.last_paid_click(t.sessions, t.leads, hot_share=share))
    assert plan.count("/sessions.parquet") == 1

"""Recompute every dashboard report in one run and write each as its own table.

The attribution table is computed once, written, and read back: every
attribution-based report then starts from the stored table instead of
recomputing the last-click window and the lead join, and a lost executor
only loses work since that write. The reports are independent Spark jobs,
most of them too small to occupy every executor, so they are submitted from
a few threads at once and share the cluster.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.config import DEFAULT_RULES, Rules
from touchline.operators import funnel, lag, mart, spend, touch, traffic
from touchline.session import work_dir
from touchline.sources import tables

SUMMARY_SCHEMA = T.StructType([
    T.StructField("report", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("rows", T.LongType()),
])


def dashboard_reports(spark: SparkSession, t: tables.Tables, attributed: DataFrame,
                      rules: Rules = DEFAULT_RULES) -> dict[str, DataFrame]:
    """All dashboard reports, built on an already materialised attribution table."""
    touches = attributed.select(*touch.TOUCH_COLUMNS)
    daily = mart.campaign_daily(attributed, t.ads, rules)
    return {
        "last_paid_click": attributed.orderBy(*touch.last_paid_click_order()),
        "campaign_daily_mart": mart.campaign_daily_mart(daily).orderBy(*mart.campaign_daily_mart_order()),
        "visit_total": traffic.visit_total(t.sessions),
        "channel_traffic": traffic.channel_traffic(t.sessions, rules),
        "attributed_visitors_daily": traffic.attributed_visitors_daily_report(touches),
        "lead_total": funnel.lead_total(t.leads),
        "funnel_conversion": funnel.funnel_conversion(t.sessions, t.leads, rules),
        "spend_by_platform": spend.spend_by_platform(t.ads),
        "spend_daily": spend.spend_daily(t.ads),
        "channel_payback": mart.channel_payback(daily, rules)
        .orderBy(*mart.channel_payback_order()).drop("day"),
        "lead_lag_deciles": lag.lead_lag_deciles(attributed, rules).orderBy(*lag.lag_order()),
        "source_last_touch_daily": traffic.source_touch_daily_report(
            traffic.source_touch(t.sessions, [rules.last_touch_source])),
        "paid_vs_organic_daily": traffic.source_touch_daily_report(
            traffic.source_touch(t.sessions, rules.paid_vs_organic_sources)),
    }


def _write_report(spark: SparkSession, report: DataFrame, path: str) -> int:
    report.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).count()


def dashboard_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      rules: Rules = DEFAULT_RULES, parallel_jobs: int = 4) -> DataFrame:
    """Write every dashboard report under ``out_dir`` (a new folder) and list them.

    Up to ``parallel_jobs`` reports are written at the same time. Returns one
    row per report: its name, the folder written and its row count.
    """
    out = (out_dir or work_dir(spark, "dashboard_refresh")).rstrip("/")
    t = tables.load_tables(spark, tables_dir)
    computed = touch.last_paid_click(t.sessions, t.leads, rules)
    stored_at = f"{out}/_attribution"
    computed.write.mode("errorifexists").parquet(stored_at)
    attributed = spark.read.schema(computed.schema).parquet(stored_at)
    reports = dashboard_reports(spark, t, attributed, rules)
    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        written = {name: pool.submit(_write_report, spark, report, f"{out}/{name}")
                   for name, report in reports.items()}
        summary = [(name, f"{out}/{name}", job.result()) for name, job in written.items()]
    return spark.createDataFrame(summary, SUMMARY_SCHEMA).orderBy(F.col("report"))

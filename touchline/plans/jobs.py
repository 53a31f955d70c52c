"""Report jobs over a folder of input tables.

Each function reads what it needs with declared schemas, composes the
operators and returns the report as a DataFrame. Jobs whose report is a
published table write it (Parquet, or CSV for exports) to a fresh run folder
in the shared checkpoint folder and return the rows read back from it, which
also cuts the lineage of the returned frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.config import DEFAULT_RULES, Rules
from touchline.operators import audit, coverage, credit, funnel, lag, mart, spend, touch, traffic
from touchline.session import work_dir
from touchline.sources import tables
from touchline.sources.export import read_csv, write_csv
from touchline.sources.versioned import VersionedTable

MART_KEY_COLUMNS = ["visit_date", "utm_source", "utm_medium", "utm_campaign"]


def publish_parquet(df: DataFrame, spark: SparkSession, job: str) -> DataFrame:
    """Write ``df`` to a new run folder of ``job`` and return the stored rows."""
    path = work_dir(spark, job)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# ----- scans ---------------------------------------------------------------

def scan_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_sessions(spark, tables_dir)


def scan_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_leads(spark, tables_dir)


def scan_vk_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_vk_ads(spark, tables_dir)


def scan_ya_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_ya_ads(spark, tables_dir)


# ----- attribution ---------------------------------------------------------

def last_paid_touch(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return touch.last_paid_touch(tables.read_sessions(spark, tables_dir), rules)


def last_paid_click(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Attribution table: written, then returned in report order."""
    t = tables.load_tables(spark, tables_dir)
    stored = publish_parquet(touch.last_paid_click(t.sessions, t.leads, rules), spark, "last_paid_click")
    return stored.orderBy(*touch.last_paid_click_order())


def last_paid_click_top10(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """First ten attribution rows, exported as one CSV file and returned in order."""
    t = tables.load_tables(spark, tables_dir)
    report = touch.last_paid_click(t.sessions, t.leads, rules)
    return _export_top(spark, report, touch.last_paid_click_order(), 10, "last_paid_click_top10")


def _export_top(spark: SparkSession, report: DataFrame, order, k: int, job: str) -> DataFrame:
    # A distributed top-k: each task keeps its k best rows, the k winners are
    # the only rows that reach the driver.
    rows = report.orderBy(*order).limit(k).collect()
    top = spark.createDataFrame(rows, report.schema)
    write_csv(top, work_dir(spark, job), single_file=True)
    return top


# ----- mart ----------------------------------------------------------------

def _daily(spark: SparkSession, tables_dir: str, rules: Rules) -> DataFrame:
    t = tables.load_tables(spark, tables_dir)
    attributed = touch.last_paid_click(t.sessions, t.leads, rules)
    return mart.campaign_daily(attributed, t.ads, rules)


def campaign_daily_mart(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Daily campaign mart: written, then returned in report order."""
    stored = publish_parquet(mart.campaign_daily_mart(_daily(spark, tables_dir, rules)),
                             spark, "campaign_daily_mart")
    return stored.orderBy(*mart.campaign_daily_mart_order())


def campaign_daily_mart_top15(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """First fifteen mart rows, exported as one CSV file and returned in order."""
    report = mart.campaign_daily_mart(_daily(spark, tables_dir, rules))
    return _export_top(spark, report, mart.campaign_daily_mart_order(), 15, "campaign_daily_mart_top15")


def csv_round_trip(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The whole mart written as a CSV folder and read back with the mart's schema."""
    report = mart.campaign_daily_mart(_daily(spark, tables_dir, rules))
    path = write_csv(report, work_dir(spark, "csv_round_trip"))
    return read_csv(spark, path, report.schema)


def campaign_period_mart(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    period = mart.campaign_period_mart(_daily(spark, tables_dir, rules))
    return period.orderBy(*mart.campaign_period_order())


def campaign_unit_costs(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cost per visitor, lead and purchase and return on spend per campaign, by spend."""
    period = mart.campaign_period_mart(_daily(spark, tables_dir, rules))
    return mart.campaign_unit_costs(period).orderBy(*mart.campaign_unit_costs_order())


def channel_payback(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    payback = mart.channel_payback(_daily(spark, tables_dir, rules), rules)
    return payback.orderBy(*mart.channel_payback_order()).drop("day")


def channel_payback_roi(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    payback = mart.with_roi(mart.channel_payback(_daily(spark, tables_dir, rules), rules))
    return payback.orderBy(*mart.channel_payback_order()).drop("day")


def channel_payback_totals(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return mart.channel_payback_totals(mart.channel_payback(_daily(spark, tables_dir, rules), rules))


def _publish_if_reconciled(spark: SparkSession, tables_dir: str, mart_root: str, rules: Rules) -> DataFrame:
    """The one-row reconciliation; the mart is published under ``mart_root`` only if all totals agree.

    Attribution and the mart are staged first, so the check reads exactly the
    rows that would be published.
    """
    t = tables.load_tables(spark, tables_dir)
    staging = work_dir(spark, "campaign_daily_mart_staging")
    computed = touch.last_paid_click(t.sessions, t.leads, rules)
    computed.write.mode("errorifexists").parquet(f"{staging}/attribution")
    attributed = spark.read.schema(computed.schema).parquet(f"{staging}/attribution")
    daily = mart.campaign_daily(attributed, t.ads, rules)
    daily.write.mode("errorifexists").parquet(f"{staging}/mart")
    staged = spark.read.schema(daily.schema).parquet(f"{staging}/mart")
    check = mart.mart_reconciliation(staged, attributed, t.ads)
    row = check.collect()[0]
    if row["all_match"]:
        published = VersionedTable(spark, mart_root, mart.campaign_daily_mart(staged).schema, MART_KEY_COLUMNS)
        latest = published.latest_version()
        published.write(0 if latest is None else latest + 1, mart.campaign_daily_mart(staged))
    return spark.createDataFrame([row], check.schema)


def publish_campaign_daily_mart(spark: SparkSession, tables_dir: str, mart_root: str,
                                rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the mart, reconcile it, and publish it only when every total agrees.

    On agreement the mart becomes the next committed version of the table under
    ``mart_root``; otherwise ``MartMismatchError`` is raised and nothing is
    published. Returns the one-row reconciliation.
    """
    check = _publish_if_reconciled(spark, tables_dir, mart_root, rules)
    row = check.collect()[0]
    if not row["all_match"]:
        raise mart.MartMismatchError(f"campaign mart does not reconcile: {row.asDict()}")
    return check


def mart_reconciliation(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The reconciliation row, also when totals differ; only a mart that agrees is published."""
    return _publish_if_reconciled(spark, tables_dir, work_dir(spark, "campaign_daily_mart"), rules)


def payback_curve(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How many weeks after the click each week's advertising has earned back its spend."""
    t = tables.load_tables(spark, tables_dir)
    return mart.payback_curve(touch.last_paid_click(t.sessions, t.leads, rules), t.ads, rules)


# ----- other attribution models ---------------------------------------------

def attribution_model_comparison(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    t = tables.load_tables(spark, tables_dir)
    return credit.attribution_model_comparison(t.sessions, t.leads, rules)


def markov_channel_credit(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    t = tables.load_tables(spark, tables_dir)
    return credit.markov_channel_credit(t.sessions, t.leads, rules)


def conversion_paths(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    t = tables.load_tables(spark, tables_dir)
    return credit.conversion_paths(t.sessions, t.leads, rules)


def app_attribution_shift(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    t = tables.load_tables(spark, tables_dir)
    return credit.app_attribution_shift(t.sessions, tables.read_table(spark, tables_dir, "app_visits"), t.leads, rules)


# ----- spend ---------------------------------------------------------------

def repeat_click_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables.load_tables(spark, tables_dir)
    return spend.repeat_click_cost(t.sessions, t.ads)


def _ads(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {platform: tables.read_table(spark, tables_dir, name)
            for platform, name in tables.AD_PLATFORMS.items()}


def spend_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.spend_by_platform(_ads(spark, tables_dir))


def spend_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.spend_daily(_ads(spark, tables_dir))


def spend_daily_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.spend_daily_by_platform(_ads(spark, tables_dir))


# ----- traffic -------------------------------------------------------------

def visit_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.visit_total(tables.read_sessions(spark, tables_dir))


def visitor_distinct_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.visitor_distinct_total(tables.read_sessions(spark, tables_dir))


def visitor_distinct_total_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.visitor_distinct_total_approx(tables.read_sessions(spark, tables_dir))


def channel_traffic(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return traffic.channel_traffic(tables.read_sessions(spark, tables_dir), rules)


def channel_traffic_weekly(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return traffic.channel_traffic_weekly(tables.read_sessions(spark, tables_dir), rules)


def channel_traffic_monthly(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return traffic.channel_traffic_monthly(tables.read_sessions(spark, tables_dir), rules)


def source_channel_map(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return traffic.source_channel_map(tables.read_sessions(spark, tables_dir), rules)


def attributed_visitors_daily(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return traffic.attributed_visitors_daily_report(last_paid_touch(spark, tables_dir, rules))


def attributed_visitors_weekly(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return traffic.attributed_visitors(last_paid_touch(spark, tables_dir, rules), "week")


def attributed_visitors_monthly(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return traffic.attributed_visitors(last_paid_touch(spark, tables_dir, rules), "month")


def source_last_touch_daily(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    touches = traffic.source_touch(tables.read_sessions(spark, tables_dir), [rules.last_touch_source])
    return traffic.source_touch_daily_report(touches)


def paid_vs_organic_daily(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    touches = traffic.source_touch(tables.read_sessions(spark, tables_dir), rules.paid_vs_organic_sources)
    return traffic.source_touch_daily_report(touches)


def ads_organic_daily(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    t = tables.load_tables(spark, tables_dir)
    touches = traffic.source_touch(t.sessions, rules.paid_vs_organic_sources)
    return traffic.ads_organic_daily(touches, t.ads)


def ads_organic_correlation(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return traffic.ads_organic_correlation(ads_organic_daily(spark, tables_dir, rules))


# ----- funnel --------------------------------------------------------------

def lead_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.lead_total(tables.read_leads(spark, tables_dir))


def channel_funnel(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Visit-to-lead and lead-to-client conversion per channel of the last paid click, by visitors."""
    return funnel.channel_funnel(_attributed(spark, tables_dir, rules), rules).orderBy(*funnel.channel_funnel_order())


def funnel_conversion(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    t = tables.load_tables(spark, tables_dir)
    return funnel.funnel_conversion(t.sessions, t.leads, rules)


# ----- lag -----------------------------------------------------------------

def _attributed(spark: SparkSession, tables_dir: str, rules: Rules) -> DataFrame:
    t = tables.load_tables(spark, tables_dir)
    return touch.last_paid_click(t.sessions, t.leads, rules)


def lead_lag_deciles(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    deciles = lag.lead_lag_deciles(_attributed(spark, tables_dir, rules), rules)
    return deciles.orderBy(*lag.lag_order())


def lead_lag_decile_bounds(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    deciles = lag.lead_lag_deciles(_attributed(spark, tables_dir, rules), rules)
    return lag.lead_lag_decile_bounds(deciles).orderBy("group_ntile")


def lead_lag_by_channel(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Lag tiles per source and medium of the last paid click, ordered by channel and tile."""
    tiles = lag.lead_lag_by_channel(_attributed(spark, tables_dir, rules), rules)
    return tiles.orderBy(*lag.lead_lag_by_channel_order())


def lead_lag_p90(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return lag.lead_lag_p90(_attributed(spark, tables_dir, rules), rules)


def lead_lag_p90_approx(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return lag.lead_lag_p90_approx(_attributed(spark, tables_dir, rules), rules)


def click_to_close_deciles(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Time from last paid click to the final closing of each won lead, in tiles and in order."""
    closings = tables.read_table(spark, tables_dir, "lead_closings")
    deciles = lag.click_to_close_deciles(_attributed(spark, tables_dir, rules), closings, rules)
    return deciles.orderBy(*lag.close_order())


# ----- coverage ------------------------------------------------------------

def attribution_coverage(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    t = tables.load_tables(spark, tables_dir)
    return coverage.attribution_coverage(t.sessions, t.leads, rules)


def unattributed_leads(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    t = tables.load_tables(spark, tables_dir)
    return coverage.unattributed_leads(t.sessions, t.leads, rules)


# ----- audits --------------------------------------------------------------

def unmatched_spend(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    t = tables.load_tables(spark, tables_dir)
    return audit.unmatched_spend(touch.last_paid_touch(t.sessions, rules), t.ads)


def tag_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.tag_variants(tables.read_sessions(spark, tables_dir))


def tag_variants_unicode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.tag_variants_unicode(tables.read_sessions(spark, tables_dir),
                                      tables.read_table(spark, tables_dir, "app_visits"))


def purchase_reason_variants(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return audit.purchase_reason_variants(tables.read_leads(spark, tables_dir), rules)

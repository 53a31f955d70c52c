"""Campaign mart: attributed traffic merged with ad spend per campaign key.

The campaign key is (click day, source, medium, campaign). Attributed
visitors and raw spend rows are stacked into one fact frame and aggregated
once, so the merge of traffic with spend (a NULL-safe full outer join on the
key) costs a single shuffle with map-side partial aggregation on both inputs.
Leads and revenue are dated by the click, not by the lead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.config import DEFAULT_RULES, Rules
from touchline.functions.labels import day_first_label, interval_micros, year_first_label
from touchline.functions.numbers import fraction, fraction_or_zero
from touchline.operators.spend import CAMPAIGN_KEY, stacked_spend
from touchline.operators.touch import ATTRIBUTED_SQL

MEASURES = ["visitors_count", "total_cost", "leads_count", "purchases_count", "revenue"]
MART_COLUMNS = ["visit_date", *CAMPAIGN_KEY, *MEASURES]


def is_purchase(rules: Rules = DEFAULT_RULES) -> Column:
    """A lead is a purchase by its closing reason or by the won status; unknown is no."""
    return ((F.col("closing_reason") == rules.purchase_reason)
            | (F.col("status_id") == rules.won_status))


def campaign_facts(attributed: DataFrame, ads: dict[str, DataFrame],
                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Attributed visitors and spend rows stacked on the campaign key (``day`` is a DATE)."""
    has_lead = F.col("lead_id").isNotNull()
    traffic = attributed.select(
        F.to_date("visit_date").alias("day"), *CAMPAIGN_KEY,
        F.lit(True).alias("_traffic"),
        "visitor_id",
        has_lead.alias("_has_lead"),
        (has_lead & is_purchase(rules)).alias("_purchase"),
        "amount",
        F.lit(None).cast("bigint").alias("daily_spent"),
    )
    spend = stacked_spend(ads).select(
        F.col("campaign_date").alias("day"), *CAMPAIGN_KEY,
        F.lit(False).alias("_traffic"),
        F.lit(None).cast("string").alias("visitor_id"),
        F.lit(None).cast("boolean").alias("_has_lead"),
        F.lit(None).cast("boolean").alias("_purchase"),
        F.lit(None).cast("bigint").alias("amount"),
        "daily_spent",
    )
    return traffic.unionByName(spend)


def campaign_daily(attributed: DataFrame, ads: dict[str, DataFrame],
                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per campaign key with traffic or spend; ``day`` is a DATE, unordered.

    Keys with spend and no traffic have NULL visitor, lead and purchase
    counts; keys with traffic and no spend have NULL ``total_cost``; revenue
    is NULL when no attributed amount exists. NULL key parts match NULL.
    """
    facts = campaign_facts(attributed, ads, rules)
    has_traffic = F.count_if(F.col("_traffic")) > 0
    return facts.groupBy("day", *CAMPAIGN_KEY).agg(
        F.when(has_traffic, F.count("visitor_id")).alias("visitors_count"),
        F.sum("daily_spent").alias("total_cost"),
        F.when(has_traffic, F.count_if(F.col("_has_lead"))).alias("leads_count"),
        F.when(has_traffic, F.count_if(F.col("_purchase"))).alias("purchases_count"),
        F.sum("amount").alias("revenue"),
    )


def campaign_daily_mart(daily: DataFrame) -> DataFrame:
    """The mart's published shape: the day as ``yyyy-MM-dd`` text first."""
    return daily.select(year_first_label(F.col("day")).alias("visit_date"), *CAMPAIGN_KEY, *MEASURES)


def campaign_daily_mart_order() -> list[Column]:
    return [
        F.col("revenue").desc_nulls_last(),
        F.col("visit_date").asc_nulls_last(),
        F.col("visitors_count").desc_nulls_first(),
        *[F.col(c).asc_nulls_last() for c in CAMPAIGN_KEY],
    ]


def channel_payback(daily: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The mart for the payback sources with zero-filled money and cost per visitor.

    The source filter applies after attribution: it selects mart keys, it
    never removes visits before a visitor's last paid click is chosen.
    """
    kept = daily.where(F.col("utm_source").isin(*rules.payback_sources))
    cost = F.coalesce(F.col("total_cost"), F.lit(0)).cast("bigint")
    return kept.select(
        "day",
        day_first_label(F.col("day")).alias("visit_date"), *CAMPAIGN_KEY,
        "visitors_count",
        cost.alias("total_cost"),
        "leads_count", "purchases_count",
        F.coalesce(F.col("revenue"), F.lit(0)).cast("bigint").alias("revenue"),
        fraction_or_zero(cost, F.col("visitors_count")).alias("cpu"),
    )


def with_roi(payback: DataFrame) -> DataFrame:
    """Adds ``roi`` = (revenue − total_cost) / total_cost, NULL when nothing was spent."""
    return payback.withColumn(
        "roi", fraction(F.col("revenue") - F.col("total_cost"), F.col("total_cost")))


def channel_payback_order() -> list[Column]:
    return [
        F.col("revenue").desc_nulls_last(),
        F.col("visitors_count").desc_nulls_first(),
        *[F.col(c).asc_nulls_last() for c in CAMPAIGN_KEY],
        F.col("day").asc_nulls_last(),
    ]


def channel_payback_totals(payback: DataFrame) -> DataFrame:
    """Whole-period payback per source, with cost per visitor and return on spend."""
    sums = payback.groupBy("utm_source").agg(
        *[F.sum(c).alias(c) for c in MEASURES])
    return sums.select(
        "utm_source", *MEASURES,
        fraction_or_zero(F.col("total_cost"), F.col("visitors_count")).alias("cpu"),
        fraction(F.col("revenue") - F.col("total_cost"), F.col("total_cost")).alias("roi"),
    )


def payback_curve(attributed: DataFrame, ads: dict[str, DataFrame], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Revenue of each week's paid clicks by the weeks that passed until the lead, next to their spend.

    A cohort is a payback source and a week of clicks (or of spend). It has a row for
    ``weeks_after`` 0 and for every later week that brought a lead; ``revenue`` adds up to that
    week and ``roi`` is NULL when nothing was spent. Clicks are summed up per cohort and week
    before anything else, so the running sums see a few rows per cohort. Unordered.
    """
    def monday(day: Column) -> Column:
        return F.date_sub(day, F.weekday(day))

    sources = F.col("utm_source").isin(*rules.payback_sources)
    age = F.floor(interval_micros(F.col("created_at") - F.col("visit_date")) / F.lit(7 * 86_400_000_000))
    clicks = attributed.where(sources).groupBy(
        "utm_source", monday(F.to_date("visit_date")).alias("week_start"), age.alias("age")).agg(
        F.count("visitor_id").alias("visitors"), F.coalesce(F.sum("amount"), F.lit(0)).alias("revenue"))
    spend = stacked_spend(ads).where(sources).groupBy(
        "utm_source", monday(F.col("campaign_date")).alias("week_start")).agg(F.sum("daily_spent").alias("cost"))
    none = F.lit(0).cast("bigint")
    both = clicks.select("utm_source", "week_start", "age", "visitors", none.alias("cost"), "revenue").union(
        spend.select("utm_source", "week_start", none, none, "cost", none))
    week = F.explode(F.array_distinct(F.array(none, F.coalesce("age", none)))).alias("weeks_after")
    at_start, at_age = F.col("weeks_after") == 0, F.col("weeks_after") == F.coalesce("age", none)
    weeks = both.select("*", week).groupBy("utm_source", "week_start", "weeks_after").agg(
        F.sum(F.when(at_start, F.col("visitors")).otherwise(0)).alias("visitors"),
        F.sum(F.when(at_start, F.col("cost")).otherwise(0)).alias("cost"),
        F.sum(F.when(at_age, F.col("revenue")).otherwise(0)).alias("revenue"))
    cohort = Window.partitionBy("utm_source", "week_start")
    so_far = cohort.orderBy("weeks_after").rowsBetween(Window.unboundedPreceding, 0)
    summed = weeks.select(
        "utm_source", "week_start", "weeks_after", F.sum("visitors").over(cohort).alias("visitors"),
        F.sum("cost").over(cohort).alias("total_cost"), F.sum("revenue").over(so_far).alias("revenue"))
    return with_roi(summed)


def campaign_period_mart(daily: DataFrame) -> DataFrame:
    """Whole-period measures per campaign (source, medium, campaign), unordered."""
    return daily.groupBy(*CAMPAIGN_KEY).agg(*[F.sum(c).alias(c) for c in MEASURES])


def campaign_period_order() -> list[Column]:
    return [F.col("revenue").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in CAMPAIGN_KEY]]


def campaign_unit_costs(period: DataFrame) -> DataFrame:
    """Whole-period unit costs per campaign, from ``campaign_period_mart`` rows.

    ``total_cost`` and ``revenue`` count a missing value as 0. ``cpu`` (cost
    per visitor), ``cpl`` (per lead), ``cppu`` (per purchase) and ``roi``
    ((revenue - cost) / cost) are NULL when their divisor is 0 or NULL: a
    campaign without leads has no cost per lead. Unordered.
    """
    cost = F.coalesce(F.col("total_cost"), F.lit(0)).cast("bigint")
    revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast("bigint")
    return period.select(
        *CAMPAIGN_KEY, "visitors_count", "leads_count", "purchases_count",
        cost.alias("total_cost"), revenue.alias("revenue"),
        fraction(cost, F.col("visitors_count")).alias("cpu"),
        fraction(cost, F.col("leads_count")).alias("cpl"),
        fraction(cost, F.col("purchases_count")).alias("cppu"),
        fraction(revenue - cost, cost).alias("roi"),
    )


def campaign_unit_costs_order() -> list[Column]:
    return [F.col("total_cost").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in CAMPAIGN_KEY]]


def mart_reconciliation(daily: DataFrame, attributed: DataFrame,
                        ads: dict[str, DataFrame]) -> DataFrame:
    """One row comparing the mart's totals with attribution and spend totals.

    ``all_match`` is true when visitors, spend and revenue agree, NULL equal
    to NULL. Visitor totals compare with NULL read as 0: the mart's sum is
    NULL when it has no traffic rows (empty input, or spend only), which is
    the same as no attributed visitors. Each side is a one-row aggregate, so
    the final cross join pairs single rows only.
    """
    mart = daily.agg(F.sum("visitors_count").alias("mart_visitors"),
                     F.sum("total_cost").alias("mart_cost"),
                     F.sum("revenue").alias("mart_revenue"))
    attr = attributed.agg(F.count("visitor_id").alias("attributed_visitors"),
                          F.sum("amount").alias("attributed_revenue"))
    spend = stacked_spend(ads).agg(F.sum("daily_spent").alias("spend_cost"))
    row = mart.crossJoin(attr).crossJoin(spend)

    def visitors(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0))

    match = ((visitors("mart_visitors") == visitors("attributed_visitors"))
             & F.col("mart_cost").eqNullSafe(F.col("spend_cost"))
             & F.col("mart_revenue").eqNullSafe(F.col("attributed_revenue")))
    return row.select("mart_visitors", "attributed_visitors", "mart_cost", "spend_cost",
                      "mart_revenue", "attributed_revenue", match.alias("all_match"))


class MartMismatchError(RuntimeError):
    """The mart disagrees with attribution or spend totals and must not be published."""


# Reference SQL: traffic and spend aggregated on their own and merged with a
# NULL-safe full outer join on the campaign key.
_MART_CORE_SQL = f"""
WITH attributed AS ({ATTRIBUTED_SQL}),
traffic AS (
  SELECT CAST(visit_date AS DATE) AS d, utm_source, utm_medium, utm_campaign,
         count(visitor_id) AS visitors_count,
         count(lead_id) AS leads_count,
         count(*) FILTER (WHERE lead_id IS NOT NULL AND
               (closing_reason = 'Успешно реализовано' OR status_id = 142)) AS purchases_count,
         sum(amount) AS revenue
  FROM attributed GROUP BY 1, 2, 3, 4
),
spend AS (
  SELECT campaign_date AS d, utm_source, utm_medium, utm_campaign, sum(daily_spent) AS total_cost
  FROM (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads) GROUP BY 1, 2, 3, 4
),
mart AS (
  SELECT coalesce(t.d, s.d) AS d,
         coalesce(t.utm_source, s.utm_source) AS utm_source,
         coalesce(t.utm_medium, s.utm_medium) AS utm_medium,
         CASE WHEN t.d IS NOT NULL THEN t.utm_campaign ELSE s.utm_campaign END AS utm_campaign,
         CAST(t.visitors_count AS BIGINT) AS visitors_count,
         CAST(s.total_cost AS BIGINT) AS total_cost,
         CAST(t.leads_count AS BIGINT) AS leads_count,
         CAST(t.purchases_count AS BIGINT) AS purchases_count,
         CAST(t.revenue AS BIGINT) AS revenue
  FROM traffic t FULL OUTER JOIN spend s
    ON t.d IS NOT DISTINCT FROM s.d AND t.utm_source IS NOT DISTINCT FROM s.utm_source
   AND t.utm_medium IS NOT DISTINCT FROM s.utm_medium
   AND t.utm_campaign IS NOT DISTINCT FROM s.utm_campaign
)"""

# Reference SQL: the daily campaign mart in report order.
CAMPAIGN_DAILY_MART_SQL = _MART_CORE_SQL + """
SELECT strftime(d, '%Y-%m-%d') AS visit_date, utm_source, utm_medium, utm_campaign,
       visitors_count, total_cost, leads_count, purchases_count, revenue
FROM mart
ORDER BY revenue DESC NULLS LAST, visit_date ASC NULLS LAST, visitors_count DESC NULLS FIRST,
         utm_source ASC NULLS LAST, utm_medium ASC NULLS LAST, utm_campaign ASC NULLS LAST
"""

_PAYBACK_SELECT = """
SELECT strftime(d, '%d-%m-%Y') AS visit_date, utm_source, utm_medium, utm_campaign,
       visitors_count, coalesce(total_cost, 0) AS total_cost, leads_count, purchases_count,
       coalesce(revenue, 0) AS revenue,
       CASE WHEN coalesce(visitors_count, 0) = 0 THEN 0.0
            ELSE coalesce(total_cost, 0) / visitors_count END AS cpu{roi}
FROM mart WHERE utm_source IN ('yandex', 'vk')
ORDER BY revenue DESC NULLS LAST, visitors_count DESC NULLS FIRST, utm_source ASC NULLS LAST,
         utm_medium ASC NULLS LAST, utm_campaign ASC NULLS LAST, d ASC
"""

# Reference SQL: payback report for the yandex and vk sources.
CHANNEL_PAYBACK_SQL = _MART_CORE_SQL + _PAYBACK_SELECT.format(roi="")

# Reference SQL: payback report with return on ad spend.
CHANNEL_PAYBACK_ROI_SQL = _MART_CORE_SQL + _PAYBACK_SELECT.format(roi=""",
       CASE WHEN coalesce(total_cost, 0) = 0 THEN NULL
            ELSE (coalesce(revenue, 0) - coalesce(total_cost, 0)) / coalesce(total_cost, 0) END AS roi""")

# Reference SQL: whole-period payback per source.
CHANNEL_PAYBACK_TOTALS_SQL = _MART_CORE_SQL + """
SELECT utm_source, CAST(sum(visitors_count) AS BIGINT) AS visitors_count,
       CAST(sum(coalesce(total_cost, 0)) AS BIGINT) AS total_cost,
       CAST(sum(leads_count) AS BIGINT) AS leads_count,
       CAST(sum(purchases_count) AS BIGINT) AS purchases_count,
       CAST(sum(coalesce(revenue, 0)) AS BIGINT) AS revenue,
       CASE WHEN coalesce(sum(visitors_count), 0) = 0 THEN 0.0
            ELSE sum(coalesce(total_cost, 0)) / sum(visitors_count) END AS cpu,
       CASE WHEN sum(coalesce(total_cost, 0)) = 0 THEN NULL
            ELSE (sum(coalesce(revenue, 0)) - sum(coalesce(total_cost, 0)))
                 / sum(coalesce(total_cost, 0)) END AS roi
FROM mart WHERE utm_source IN ('yandex', 'vk') GROUP BY utm_source
"""

# Reference SQL: whole-period measures per campaign.
CAMPAIGN_PERIOD_MART_SQL = _MART_CORE_SQL + """
SELECT utm_source, utm_medium, utm_campaign,
       CAST(sum(visitors_count) AS BIGINT) AS visitors_count,
       CAST(sum(total_cost) AS BIGINT) AS total_cost,
       CAST(sum(leads_count) AS BIGINT) AS leads_count,
       CAST(sum(purchases_count) AS BIGINT) AS purchases_count,
       CAST(sum(revenue) AS BIGINT) AS revenue
FROM mart GROUP BY utm_source, utm_medium, utm_campaign
ORDER BY revenue DESC NULLS LAST, utm_source ASC NULLS LAST, utm_medium ASC NULLS LAST,
         utm_campaign ASC NULLS LAST
"""

# Reference SQL: totals of the mart next to attribution and spend totals.
MART_RECONCILIATION_SQL = _MART_CORE_SQL + """,
m AS (SELECT CAST(sum(visitors_count) AS BIGINT) AS mart_visitors,
             CAST(sum(total_cost) AS BIGINT) AS mart_cost,
             CAST(sum(revenue) AS BIGINT) AS mart_revenue FROM mart),
a AS (SELECT CAST(count(visitor_id) AS BIGINT) AS attributed_visitors,
             CAST(sum(amount) AS BIGINT) AS attributed_revenue FROM attributed),
s AS (SELECT CAST(sum(daily_spent) AS BIGINT) AS spend_cost
      FROM (SELECT daily_spent FROM vk_ads UNION ALL SELECT daily_spent FROM ya_ads))
SELECT mart_visitors, attributed_visitors, mart_cost, spend_cost, mart_revenue, attributed_revenue,
       (coalesce(mart_visitors, 0) = coalesce(attributed_visitors, 0)
        AND mart_cost IS NOT DISTINCT FROM spend_cost
        AND mart_revenue IS NOT DISTINCT FROM attributed_revenue) AS all_match
FROM m, a, s
"""

# Reference SQL: whole-period unit costs per campaign, by spend.
CAMPAIGN_UNIT_COSTS_SQL = _MART_CORE_SQL + """,
period AS (
  SELECT utm_source, utm_medium, utm_campaign,
         CAST(sum(visitors_count) AS BIGINT) AS visitors_count,
         CAST(sum(leads_count) AS BIGINT) AS leads_count,
         CAST(sum(purchases_count) AS BIGINT) AS purchases_count,
         CAST(coalesce(sum(total_cost), 0) AS BIGINT) AS total_cost,
         CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue
  FROM mart GROUP BY utm_source, utm_medium, utm_campaign
)
SELECT *,
       CASE WHEN visitors_count <> 0 THEN total_cost / visitors_count END AS cpu,
       CASE WHEN leads_count <> 0 THEN total_cost / leads_count END AS cpl,
       CASE WHEN purchases_count <> 0 THEN total_cost / purchases_count END AS cppu,
       CASE WHEN total_cost <> 0 THEN (revenue - total_cost) / total_cost END AS roi
FROM period
ORDER BY total_cost DESC, utm_source ASC NULLS LAST, utm_medium ASC NULLS LAST,
         utm_campaign ASC NULLS LAST
"""

# Reference SQL: every cohort and lead age, with the revenue of all leads up to that age.
PAYBACK_CURVE_SQL = f"""
WITH clicks AS (
  SELECT utm_source, CAST(date_trunc('week', visit_date) AS DATE) AS week_start, visitor_id, lead_id,
         coalesce(amount, 0) AS amount, epoch_us(created_at - visit_date) // 604800000000 AS age
  FROM ({ATTRIBUTED_SQL}) WHERE utm_source IN ('yandex', 'vk')
),
spend AS (
  SELECT utm_source, CAST(date_trunc('week', campaign_date) AS DATE) AS week_start, daily_spent
  FROM (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads) WHERE utm_source IN ('yandex', 'vk')
),
points AS (
  SELECT utm_source, week_start, 0 AS weeks_after FROM clicks UNION SELECT utm_source, week_start, 0 FROM spend
  UNION SELECT utm_source, week_start, age FROM clicks WHERE lead_id IS NOT NULL
),
sums AS (
  SELECT p.*,
    (SELECT count(visitor_id) FROM clicks c WHERE c.utm_source = p.utm_source AND c.week_start = p.week_start) AS visitors,
    (SELECT CAST(coalesce(sum(daily_spent), 0) AS BIGINT) FROM spend s
     WHERE s.utm_source = p.utm_source AND s.week_start = p.week_start) AS total_cost,
    (SELECT CAST(coalesce(sum(amount), 0) AS BIGINT) FROM clicks c
     WHERE c.utm_source = p.utm_source AND c.week_start = p.week_start AND c.age <= p.weeks_after) AS revenue
  FROM points p
)
SELECT *, CASE WHEN total_cost <> 0 THEN (revenue - total_cost) / total_cost::DOUBLE END AS roi FROM sums
"""

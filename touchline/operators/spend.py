"""Ad-spend operators over the per-platform spend reports.

``ads`` maps a platform name to its spend table, so another platform needs no
new code. The platform of a row is the table it came from, never its
``utm_source``. All spend operators stack the platform tables first and
aggregate once, so each report costs one shuffle with map-side partial sums.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.labels import day_first_label

CAMPAIGN_KEY = ["utm_source", "utm_medium", "utm_campaign"]


def stacked_spend(ads: dict[str, DataFrame]) -> DataFrame:
    """All spend rows with a ``platform`` column: the table each row came from."""
    parts = [
        df.select(F.lit(platform).alias("platform"), "campaign_date", *CAMPAIGN_KEY, "daily_spent")
        for platform, df in ads.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def repeat_click_cost(sessions: DataFrame, ads: dict[str, DataFrame], medium: str = "cpc") -> DataFrame:
    """Clicks per day, source and campaign, and what repeated clicks of the same visitors cost, unordered.

    Clicks are visits of ``medium``, the one paid by click; visits equal in every column are one. Of a visitor's
    clicks all but the first are repeats; those without a visitor id never are. ``repeat_cost`` is the share of the
    day's spend that the repeats make up. Spend without clicks is left out.
    """
    key = [F.to_date("visit_date").alias("visit_date"), F.col("source").alias("utm_source"),
           F.col("campaign").alias("utm_campaign")]
    clicks = (sessions.where(F.col("medium") == medium).distinct().groupBy(*key, "visitor_id")
              .agg(F.count(F.lit(1)).alias("clicks")))
    repeats = F.when(F.col("visitor_id").isNull(), 0).otherwise(F.col("clicks") - 1)
    spend = stacked_spend(ads).where(F.col("utm_medium") == medium).select(
        F.col("campaign_date").alias("visit_date"), "utm_source", "utm_campaign", F.lit(0).alias("clicks"),
        F.lit(0).alias("repeat_clicks"), F.col("daily_spent").alias("cost"))
    facts = clicks.select("visit_date", "utm_source", "utm_campaign", "clicks", repeats.alias("repeat_clicks"),
                          F.lit(0).alias("cost")).unionByName(spend)
    return facts.groupBy("visit_date", "utm_source", "utm_campaign").agg(
        F.sum("clicks").alias("clicks"), F.sum("repeat_clicks").alias("repeat_clicks"),
        F.coalesce(F.sum("cost"), F.lit(0)).alias("total_cost"),
    ).where("clicks > 0").withColumn("repeat_cost", F.col("total_cost") * (F.col("repeat_clicks") / F.col("clicks")))


def spend_by_platform(ads: dict[str, DataFrame]) -> DataFrame:
    """One row: ``cost_vk``, ``cost_yandex`` and ``total_costs``.

    Each platform total is NULL when its table is empty; the overall total is
    NULL when either is.
    """
    stacked = stacked_spend(ads)
    vk = F.sum(F.when(F.col("platform") == "vk", F.col("daily_spent")))
    ya = F.sum(F.when(F.col("platform") == "yandex", F.col("daily_spent")))
    totals = stacked.agg(vk.alias("cost_vk"), ya.alias("cost_yandex"))
    return totals.select("cost_vk", "cost_yandex",
                         (F.col("cost_vk") + F.col("cost_yandex")).alias("total_costs"))


def spend_daily(ads: dict[str, DataFrame]) -> DataFrame:
    """Spend per day label and campaign key, per platform, stacked.

    Each platform's table is grouped on its own, so a key present in both
    tables gives two rows. NULL key parts group together.
    """
    grouped = stacked_spend(ads).groupBy("platform", "campaign_date", *CAMPAIGN_KEY).agg(
        F.sum("daily_spent").alias("total_cost"))
    return grouped.select(day_first_label(F.col("campaign_date")).alias("visit_date"),
                          *CAMPAIGN_KEY, "total_cost")


def spend_daily_by_platform(ads: dict[str, DataFrame]) -> DataFrame:
    """Spend per calendar day and platform: ``visit_date, platform, daily_spent``."""
    return (stacked_spend(ads).groupBy("campaign_date", "platform")
            .agg(F.sum("daily_spent").alias("daily_spent"))
            .select(F.col("campaign_date").alias("visit_date"), "platform", "daily_spent"))


# Reference SQL: platform totals from each table on its own.
SPEND_BY_PLATFORM_SQL = """
SELECT v.cost_vk, y.cost_yandex, CAST(v.cost_vk + y.cost_yandex AS BIGINT) AS total_costs
FROM (SELECT CAST(sum(daily_spent) AS BIGINT) AS cost_vk FROM vk_ads) v,
     (SELECT CAST(sum(daily_spent) AS BIGINT) AS cost_yandex FROM ya_ads) y
"""

# Reference SQL: spend per day and campaign key, each table grouped on its own.
SPEND_DAILY_SQL = """
SELECT strftime(campaign_date, '%d-%m-%Y') AS visit_date, utm_source, utm_medium, utm_campaign,
       CAST(sum(daily_spent) AS BIGINT) AS total_cost
FROM vk_ads GROUP BY ALL
UNION ALL
SELECT strftime(campaign_date, '%d-%m-%Y') AS visit_date, utm_source, utm_medium, utm_campaign,
       CAST(sum(daily_spent) AS BIGINT) AS total_cost
FROM ya_ads GROUP BY ALL
"""

# Reference SQL: spend per day and platform.
SPEND_DAILY_BY_PLATFORM_SQL = """
SELECT campaign_date AS visit_date, 'vk' AS platform, CAST(sum(daily_spent) AS BIGINT) AS daily_spent
FROM vk_ads GROUP BY campaign_date
UNION ALL
SELECT campaign_date AS visit_date, 'yandex' AS platform, CAST(sum(daily_spent) AS BIGINT) AS daily_spent
FROM ya_ads GROUP BY campaign_date
"""

# Reference SQL: distinct clicks beside the spend on them.
REPEAT_CLICK_COST_SQL = """
WITH clicks AS (
  SELECT CAST(visit_date AS DATE) AS visit_date, source AS utm_source, campaign AS utm_campaign,
         count(*) AS clicks, count(visitor_id) - count(DISTINCT visitor_id) AS repeat_clicks
  FROM (SELECT DISTINCT * FROM sessions WHERE medium = 'cpc') GROUP BY 1, 2, 3
),
spend AS (
  SELECT campaign_date, utm_source, utm_campaign, sum(daily_spent) AS cost
  FROM (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads) WHERE utm_medium = 'cpc' GROUP BY 1, 2, 3
)
SELECT clicks.*, CAST(coalesce(cost, 0) AS BIGINT) AS total_cost,
       coalesce(cost, 0)::DOUBLE * (repeat_clicks / clicks) AS repeat_cost
FROM clicks LEFT JOIN spend ON campaign_date = visit_date AND clicks.utm_source IS NOT DISTINCT FROM spend.utm_source
     AND clicks.utm_campaign IS NOT DISTINCT FROM spend.utm_campaign
"""

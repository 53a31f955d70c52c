"""Traffic reports: visit tiles, channel traffic and last-touch visitor series.

Channel traffic groups visits on the real ``DATE`` of the visit and formats
labels after aggregation, so the shuffle carries a 4-byte day instead of text
and each label is computed once per group rather than once per visit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.config import DEFAULT_RULES, Rules
from touchline.functions.labels import (
    campaign_label, channel, day_first_label, iso_week, iso_year,
)
from touchline.operators.touch import LAST_PAID_TOUCH_SQL, last_touch


def visit_total(sessions: DataFrame) -> DataFrame:
    """One row: ``distinct_visitor``, the number of visits that carry a visitor id.

    The name is kept from the dashboard tile; it counts visits (repeats
    included), not distinct visitors.
    """
    return sessions.agg(F.count("visitor_id").alias("distinct_visitor"))


def visitor_distinct_total(sessions: DataFrame) -> DataFrame:
    """One row: ``distinct_visitors``, the exact number of distinct visitor ids."""
    return sessions.agg(F.count_distinct("visitor_id").alias("distinct_visitors"))


def visitor_distinct_total_approx(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: ``approx_distinct_visitors`` from a HyperLogLog++ sketch.

    The sketch is merged map-side, so the shuffle carries one small register
    array per task whatever the number of visits; ``rsd`` is its relative
    standard deviation.
    """
    return sessions.agg(
        F.approx_count_distinct("visitor_id", rsd).cast("double").alias("approx_distinct_visitors"))


def _traffic_labels(sessions: DataFrame, rules: Rules) -> DataFrame:
    return sessions.select(
        channel(F.col("source"), rules).alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        campaign_label(F.col("campaign"), rules).alias("utm_campaign"),
        F.to_date("visit_date").alias("day"),
        "visitor_id",
    )


def channel_traffic(sessions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Visits per channel, medium, campaign label and day, with ISO week and month labels.

    Week and month label the daily rows; they are not subtotals.
    """
    daily = _traffic_labels(sessions, rules).groupBy(
        "utm_source", "utm_medium", "utm_campaign", "day").agg(
        F.count("visitor_id").alias("count_visitor"))
    return daily.select(
        "utm_source", "utm_medium", "utm_campaign",
        day_first_label(F.col("day")).alias("visit_date"),
        iso_week(F.col("day")).alias("visit_week"),
        F.month("day").cast("bigint").alias("visit_month"),
        "count_visitor",
    )


def channel_traffic_weekly(sessions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Visits per channel, medium and campaign label for each ISO week."""
    labelled = _traffic_labels(sessions, rules)
    return labelled.groupBy(
        "utm_source", "utm_medium", "utm_campaign",
        iso_year(F.col("day")).alias("iso_year"), iso_week(F.col("day")).alias("visit_week"),
    ).agg(F.count("visitor_id").alias("count_visitor"))


def channel_traffic_monthly(sessions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Visits per channel, medium and campaign label for each calendar month."""
    labelled = _traffic_labels(sessions, rules)
    return labelled.groupBy(
        "utm_source", "utm_medium", "utm_campaign",
        F.year("day").cast("bigint").alias("visit_year"),
        F.month("day").cast("bigint").alias("visit_month"),
    ).agg(F.count("visitor_id").alias("count_visitor"))


def source_channel_map(sessions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every raw source (NULL included) with its channel and its number of visits."""
    counts = sessions.groupBy("source").agg(F.count(F.lit(1)).alias("visits"))
    return counts.select("source", channel(F.col("source"), rules).alias("utm_source"), "visits")


def attributed_visitors(touch: DataFrame, period: str = "day") -> DataFrame:
    """Visitors per source, medium and period of their last paid click.

    ``period`` is ``day`` (a ``day`` DATE column), ``week`` (``iso_year``,
    ``visit_week``) or ``month`` (``visit_year``, ``visit_month``). The
    visitor without an id counts 0.
    """
    day = F.to_date("visit_date")
    if period == "day":
        keys = [day.alias("day")]
    elif period == "week":
        keys = [iso_year(day).alias("iso_year"), iso_week(day).alias("visit_week")]
    elif period == "month":
        keys = [F.year(day).cast("bigint").alias("visit_year"),
                F.month(day).cast("bigint").alias("visit_month")]
    else:
        raise ValueError(f"unknown period {period!r}")
    return touch.groupBy("utm_source", "utm_medium", *keys).agg(
        F.count("visitor_id").alias("count_visitors"))


def attributed_visitors_daily_report(touch: DataFrame) -> DataFrame:
    """Daily attributed visitors with a ``dd-MM-yyyy`` day, in report order."""
    daily = attributed_visitors(touch, "day")
    return daily.orderBy(
        F.col("count_visitors").desc_nulls_last(),
        F.col("utm_source").asc_nulls_last(),
        F.col("utm_medium").asc_nulls_last(),
        F.col("day").asc_nulls_last(),
    ).select("utm_source", "utm_medium", day_first_label(F.col("day")).alias("visit_date"),
             "count_visitors")


def source_touch(sessions: DataFrame, sources: tuple[str, ...] | list[str]) -> DataFrame:
    """Each visitor's latest visit among those from ``sources`` (exact text), any medium."""
    return last_touch(sessions, F.col("source").isin(*sources))


def source_touch_daily(touch: DataFrame) -> DataFrame:
    """Visitors per source and day of the last visit; ``day`` is a DATE, unordered."""
    return touch.groupBy("utm_source", F.to_date("visit_date").alias("day")).agg(
        F.count("visitor_id").alias("count"))


def source_touch_daily_report(touch: DataFrame) -> DataFrame:
    """Daily last-touch visitors with a ``dd-MM-yyyy`` day, ordered by that text.

    Ordering by the day-first text interleaves months; the report keeps that
    order on purpose, as its charts expect it.
    """
    daily = source_touch_daily(touch).select(
        "utm_source", day_first_label(F.col("day")).alias("visit_date"), "count")
    return daily.orderBy(F.col("visit_date").asc_nulls_last(), F.col("utm_source").asc_nulls_last())


def ads_organic_daily(touch: DataFrame, ads: dict[str, DataFrame]) -> DataFrame:
    """Per calendar day: last-touch organic, yandex and vk visitors next to spend per platform.

    Days come from the last-touch visits and from the spend tables; a missing
    count or spend is 0. Visits and spend rows are stacked and aggregated in
    one pass.
    """
    from touchline.operators.spend import stacked_spend

    visits = touch.select(
        F.to_date("visit_date").alias("day"), "utm_source", "visitor_id",
        F.lit(None).cast("string").alias("platform"), F.lit(None).cast("bigint").alias("daily_spent"))
    spend = stacked_spend(ads).select(
        F.col("campaign_date").alias("day"), F.lit(None).cast("string").alias("utm_source"),
        F.lit(None).cast("string").alias("visitor_id"), "platform", "daily_spent")
    stacked = visits.unionByName(spend)

    def visitors(source: str) -> Column:
        return F.count(F.when(F.col("utm_source") == source, F.col("visitor_id"))).alias(
            f"{source}_visitors")

    def spent(platform: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("platform") == platform, F.col("daily_spent"))),
                          F.lit(0)).cast("bigint").alias(f"spend_{platform}")

    return stacked.groupBy(F.col("day").alias("visit_date")).agg(
        visitors("organic"), visitors("yandex"), visitors("vk"), spent("vk"), spent("yandex"))


def ads_organic_correlation(daily: DataFrame) -> DataFrame:
    """One row: days, and Pearson correlations of spend and of paid visitors with organic visitors.

    A correlation is NULL for fewer than two days or a constant series.
    """
    spend = F.col("spend_vk") + F.col("spend_yandex")
    paid = F.col("yandex_visitors") + F.col("vk_visitors")
    organic = F.col("organic_visitors")
    with_series = daily.select(spend.cast("double").alias("s"), paid.cast("double").alias("p"),
                               organic.cast("double").alias("o"))

    def corr(x: str) -> Column:
        varies = ((F.min(x) < F.max(x)) & (F.min("o") < F.max("o")) & (F.count(F.lit(1)) >= 2))
        return F.when(varies, F.corr(x, "o"))

    return with_series.agg(F.count(F.lit(1)).alias("days"),
                           corr("s").alias("corr_spend_organic"),
                           corr("p").alias("corr_paid_organic"))


# Reference SQL: the channel of a visit.
CHANNEL_SQL = """CASE WHEN source LIKE '%andex%' THEN 'yandex'
            WHEN source LIKE '%telegram%' OR source LIKE '%tg%' THEN 'telegram'
            WHEN source LIKE '%vc%' OR source LIKE '%vk%' THEN 'vk'
            WHEN source LIKE '%facebook%' THEN 'facebook'
            WHEN source LIKE '%twitter%' THEN 'twitter'
            ELSE source END"""

# Reference SQL: number of visits with a visitor id.
VISIT_TOTAL_SQL = "SELECT count(visitor_id) AS distinct_visitor FROM sessions"

# Reference SQL: exact number of distinct visitor ids.
VISITOR_DISTINCT_TOTAL_SQL = "SELECT count(DISTINCT visitor_id) AS distinct_visitors FROM sessions"

# Reference SQL: visits per channel, medium, campaign label and day.
CHANNEL_TRAFFIC_SQL = f"""
SELECT {CHANNEL_SQL} AS utm_source, medium AS utm_medium,
       coalesce(campaign, 'organic') AS utm_campaign,
       strftime(CAST(visit_date AS DATE), '%d-%m-%Y') AS visit_date,
       CAST(week(CAST(visit_date AS DATE)) AS BIGINT) AS visit_week,
       CAST(month(CAST(visit_date AS DATE)) AS BIGINT) AS visit_month,
       count(visitor_id) AS count_visitor
FROM sessions GROUP BY 1, 2, 3, 4, 5, 6
"""

# Reference SQL: visits per channel, medium and campaign label for each ISO week.
CHANNEL_TRAFFIC_WEEKLY_SQL = f"""
SELECT {CHANNEL_SQL} AS utm_source, medium AS utm_medium,
       coalesce(campaign, 'organic') AS utm_campaign,
       CAST(isoyear(CAST(visit_date AS DATE)) AS BIGINT) AS iso_year,
       CAST(week(CAST(visit_date AS DATE)) AS BIGINT) AS visit_week,
       count(visitor_id) AS count_visitor
FROM sessions GROUP BY 1, 2, 3, 4, 5
"""

# Reference SQL: visits per channel, medium and campaign label for each month.
CHANNEL_TRAFFIC_MONTHLY_SQL = f"""
SELECT {CHANNEL_SQL} AS utm_source, medium AS utm_medium,
       coalesce(campaign, 'organic') AS utm_campaign,
       CAST(year(visit_date) AS BIGINT) AS visit_year,
       CAST(month(visit_date) AS BIGINT) AS visit_month,
       count(visitor_id) AS count_visitor
FROM sessions GROUP BY 1, 2, 3, 4, 5
"""

# Reference SQL: raw sources with their channel and visit count.
SOURCE_CHANNEL_MAP_SQL = f"""
SELECT source, {CHANNEL_SQL} AS utm_source, count(*) AS visits FROM sessions GROUP BY source
"""

# Reference SQL: attributed visitors per source, medium and day, in report order.
ATTRIBUTED_VISITORS_DAILY_SQL = f"""
SELECT utm_source, utm_medium, strftime(CAST(visit_date AS DATE), '%d-%m-%Y') AS visit_date,
       count(visitor_id) AS count_visitors
FROM ({LAST_PAID_TOUCH_SQL}) t
GROUP BY utm_source, utm_medium, CAST(visit_date AS DATE)
ORDER BY count_visitors DESC, utm_source ASC NULLS LAST, utm_medium ASC NULLS LAST,
         CAST(visit_date AS DATE) ASC
"""

# Reference SQL: attributed visitors per source, medium and ISO week.
ATTRIBUTED_VISITORS_WEEKLY_SQL = f"""
SELECT utm_source, utm_medium, CAST(isoyear(visit_date) AS BIGINT) AS iso_year,
       CAST(week(visit_date) AS BIGINT) AS visit_week, count(visitor_id) AS count_visitors
FROM ({LAST_PAID_TOUCH_SQL}) t GROUP BY 1, 2, 3, 4
"""

# Reference SQL: attributed visitors per source, medium and month.
ATTRIBUTED_VISITORS_MONTHLY_SQL = f"""
SELECT utm_source, utm_medium, CAST(year(visit_date) AS BIGINT) AS visit_year,
       CAST(month(visit_date) AS BIGINT) AS visit_month, count(visitor_id) AS count_visitors
FROM ({LAST_PAID_TOUCH_SQL}) t GROUP BY 1, 2, 3, 4
"""




def _source_touch_with_id_sql(sources: str) -> str:
    return f"""
SELECT visitor_id, source AS utm_source, visit_date FROM (
  SELECT *, row_number() OVER (
    PARTITION BY visitor_id
    ORDER BY visit_date DESC NULLS FIRST, source ASC NULLS LAST,
             medium ASC NULLS LAST, campaign ASC NULLS LAST) AS rn
  FROM sessions WHERE source IN {sources}
) WHERE rn = 1"""


def _source_daily_sql(sources: str) -> str:
    return f"""
SELECT utm_source, strftime(CAST(visit_date AS DATE), '%d-%m-%Y') AS visit_date,
       count(visitor_id) AS count
FROM ({_source_touch_with_id_sql(sources)}) t
GROUP BY 1, 2 ORDER BY visit_date ASC, utm_source ASC
"""


# Reference SQL: visitors per day by their last vk visit.
SOURCE_LAST_TOUCH_DAILY_SQL = _source_daily_sql("('vk')")

# Reference SQL: visitors per day by their last organic, yandex or vk visit.
PAID_VS_ORGANIC_DAILY_SQL = _source_daily_sql("('organic', 'yandex', 'vk')")

_ADS_ORGANIC_DAILY_CORE = f"""
WITH touch AS ({_source_touch_with_id_sql("('organic', 'yandex', 'vk')")}),
v AS (SELECT CAST(visit_date AS DATE) AS d,
             count(visitor_id) FILTER (WHERE utm_source = 'organic') AS organic_visitors,
             count(visitor_id) FILTER (WHERE utm_source = 'yandex') AS yandex_visitors,
             count(visitor_id) FILTER (WHERE utm_source = 'vk') AS vk_visitors
      FROM touch GROUP BY 1),
vk AS (SELECT campaign_date AS d, sum(daily_spent) AS spend_vk FROM vk_ads GROUP BY 1),
ya AS (SELECT campaign_date AS d, sum(daily_spent) AS spend_yandex FROM ya_ads GROUP BY 1),
days AS (SELECT d FROM v UNION SELECT d FROM vk UNION SELECT d FROM ya),
daily AS (
  SELECT days.d AS visit_date,
         CAST(coalesce(v.organic_visitors, 0) AS BIGINT) AS organic_visitors,
         CAST(coalesce(v.yandex_visitors, 0) AS BIGINT) AS yandex_visitors,
         CAST(coalesce(v.vk_visitors, 0) AS BIGINT) AS vk_visitors,
         CAST(coalesce(vk.spend_vk, 0) AS BIGINT) AS spend_vk,
         CAST(coalesce(ya.spend_yandex, 0) AS BIGINT) AS spend_yandex
  FROM days LEFT JOIN v ON days.d = v.d LEFT JOIN vk ON days.d = vk.d LEFT JOIN ya ON days.d = ya.d
)"""

# Reference SQL: daily last-touch visitors next to spend per platform.
ADS_ORGANIC_DAILY_SQL = _ADS_ORGANIC_DAILY_CORE + "\nSELECT * FROM daily"

# Reference SQL: correlations across days of spend and paid visitors with organic visitors.
ADS_ORGANIC_CORRELATION_SQL = _ADS_ORGANIC_DAILY_CORE + """
SELECT count(*) AS days,
       CASE WHEN count(*) >= 2 AND min(spend_vk + spend_yandex) < max(spend_vk + spend_yandex)
                 AND min(organic_visitors) < max(organic_visitors)
            THEN corr(spend_vk + spend_yandex, organic_visitors) END AS corr_spend_organic,
       CASE WHEN count(*) >= 2 AND min(yandex_visitors + vk_visitors) < max(yandex_visitors + vk_visitors)
                 AND min(organic_visitors) < max(organic_visitors)
            THEN corr(yandex_visitors + vk_visitors, organic_visitors) END AS corr_paid_organic
FROM daily
"""

"""Data-quality audits of the marketing inputs.

``unmatched_spend`` sizes the spend the mart cannot set against any visitor:
spend rows whose campaign key no attributed visitor carries usually mean a
campaign whose tags never reach the tracker (or are typed differently).
``tag_variants`` lists hand-typed source and medium values that collide once
case and surrounding spaces are ignored, the usual cause of one channel being
split into several. ``purchase_reason_variants`` sizes the leads whose
hand-typed closing reason means the purchase reason but is spelled otherwise,
which the exact-text purchase test never counts as a purchase by reason.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from touchline.config import DEFAULT_RULES, Rules
from touchline.operators.spend import CAMPAIGN_KEY, stacked_spend
from touchline.operators.touch import ATTRIBUTED_SQL


def unmatched_spend(attributed: DataFrame, ads: dict[str, DataFrame]) -> DataFrame:
    """Spend per platform, day and campaign key on keys without attributed visitors.

    Keys compare exactly, NULL matching NULL, as in the mart. Spend is
    aggregated map-side before the anti join, so the join sees one row per
    platform and key.
    """
    spend = stacked_spend(ads).groupBy("platform", "campaign_date", *CAMPAIGN_KEY).agg(
        F.sum("daily_spent").alias("total_cost"))
    traffic = attributed.select(F.to_date("visit_date").alias("_day"),
                                *[F.col(c).alias(f"_{c}") for c in CAMPAIGN_KEY]).distinct()
    match = spend["campaign_date"].eqNullSafe(traffic["_day"])
    for c in CAMPAIGN_KEY:
        match = match & spend[c].eqNullSafe(traffic[f"_{c}"])
    return spend.join(traffic, match, "left_anti").select(
        F.col("campaign_date").alias("visit_date"), "platform", *CAMPAIGN_KEY, "total_cost")


def tag_variants(sessions: DataFrame, columns: tuple[str, ...] = ("source", "medium")) -> DataFrame:
    """Raw values of each tag column that share a lower-cased, trimmed form with another value.

    One row per (field, raw value) in such a group: ``field``, ``tag`` (the
    folded form), ``value`` (the raw text) and ``visits``. Visits are counted
    per raw value first, so the grouping windows run over distinct values,
    not visits.
    """
    parts = []
    for name in columns:
        counts = sessions.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg(
            F.count(F.lit(1)).alias("visits"))
        parts.append(counts.select(F.lit(name).alias("field"),
                                   F.lower(F.trim(F.col("value"))).alias("tag"), "value", "visits"))
    values = reduce(lambda a, b: a.unionByName(b), parts)
    per_tag = Window.partitionBy("field", "tag")
    return (values.withColumn("_spellings", F.count(F.lit(1)).over(per_tag))
            .where(F.col("_spellings") >= 2).drop("_spellings"))


# White space of Unicode's White_Space property.
_WHITE_SPACE = ("\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
                "\u2028\u2029\u202f\u205f\u3000")


@F.pandas_udf(StringType())
def _composed(values: pd.Series) -> pd.Series:
    """Canonically composed text in lower case without white space at its ends."""
    return values.str.normalize("NFC").str.lower().str.strip(_WHITE_SPACE)


def tag_variants_unicode(*visits: DataFrame, columns: tuple[str, ...] = ("source", "medium")) -> DataFrame:
    """Tags that differ from another only in Unicode composition, case or outer spacing.

    ``visits`` are tables with the tag columns, taken together. One row per ``field`` and raw
    ``value`` whose ``folded`` form another value shares, with its ``visits``. Composing letters
    has no built-in function; it runs once per distinct value, after counting.
    """
    tags = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in columns]))
    stacked = reduce(lambda a, b: a.unionByName(b), [v.select(*columns) for v in visits])
    counts = (stacked.select(tags.alias("tag")).select("tag.*").where("value IS NOT NULL")
              .groupBy("field", "value").agg(F.count(F.lit(1)).alias("visits")))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("field", "folded"))
    return (counts.select("field", "value", _composed("value").alias("folded"), "visits")
            .withColumn("_spellings", spellings).where("_spellings > 1").drop("_spellings"))


# Case-insensitive comparison under the Unicode root collation: composed and
# decomposed letters compare equal.
REASON_COLLATION = "UNICODE_CI"


def folded_reason(reason: Column) -> Column:
    """``reason`` with runs of white space collapsed, trimmed, under ``REASON_COLLATION``."""
    return F.collate(F.trim(F.regexp_replace(reason, r"\s+", " ")), REASON_COLLATION)


def purchase_reason_variants(leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Lead rows per raw spelling and status of every closing reason that folds to the purchase reason.

    A reason folds to the purchase reason when, after white space is
    collapsed and trimmed, it equals it ignoring case and Unicode composition
    (``folded_reason``). One row per (``reason``, ``status_id``): ``leads``
    (rows, repeats included), ``amount`` (summed), ``exact_match`` (the raw
    text is the purchase reason) and ``counted_as_purchase`` (the mart's
    purchase test, exact reason or won status, counts these rows). Rows are
    counted per raw spelling and status first, so the collation only runs on
    distinct values.
    """
    counts = leads.where(F.col("closing_reason").isNotNull()).groupBy("closing_reason", "status_id").agg(
        F.count(F.lit(1)).alias("leads"), F.sum("amount").alias("amount"))
    means_purchase = folded_reason(F.col("closing_reason")) == folded_reason(F.lit(rules.purchase_reason))
    exact = F.col("closing_reason") == rules.purchase_reason
    won = F.coalesce(F.col("status_id") == rules.won_status, F.lit(False))
    return counts.where(means_purchase).select(
        F.col("closing_reason").alias("reason"), "status_id", "leads", "amount",
        exact.alias("exact_match"), (exact | won).alias("counted_as_purchase"))


# Reference SQL: spend on campaign keys that no attributed visitor carries.
UNMATCHED_SPEND_SQL = f"""
WITH attributed AS ({ATTRIBUTED_SQL}),
spend AS (
  SELECT campaign_date, 'vk' AS platform, utm_source, utm_medium, utm_campaign,
         CAST(sum(daily_spent) AS BIGINT) AS total_cost FROM vk_ads GROUP BY ALL
  UNION ALL
  SELECT campaign_date, 'yandex' AS platform, utm_source, utm_medium, utm_campaign,
         CAST(sum(daily_spent) AS BIGINT) AS total_cost FROM ya_ads GROUP BY ALL
)
SELECT s.campaign_date AS visit_date, s.platform, s.utm_source, s.utm_medium, s.utm_campaign, s.total_cost
FROM spend s
WHERE NOT EXISTS (
  SELECT 1 FROM attributed a
  WHERE CAST(a.visit_date AS DATE) IS NOT DISTINCT FROM s.campaign_date
    AND a.utm_source IS NOT DISTINCT FROM s.utm_source
    AND a.utm_medium IS NOT DISTINCT FROM s.utm_medium
    AND a.utm_campaign IS NOT DISTINCT FROM s.utm_campaign)
"""

# Reference SQL: tag spellings that collide after case and space folding.
TAG_VARIANTS_SQL = """
WITH v AS (
  SELECT 'source' AS field, lower(trim(source)) AS tag, source AS value, count(*) AS visits
  FROM sessions WHERE source IS NOT NULL GROUP BY source
  UNION ALL
  SELECT 'medium' AS field, lower(trim(medium)) AS tag, medium AS value, count(*) AS visits
  FROM sessions WHERE medium IS NOT NULL GROUP BY medium
)
SELECT field, tag, value, visits FROM v
WHERE (field, tag) IN (SELECT field, tag FROM v GROUP BY field, tag HAVING count(*) >= 2)
"""

# Reference SQL: tags of both visit tables that share a composed, lower-case, trimmed form.
TAG_VARIANTS_UNICODE_SQL = """
WITH both_tables AS (SELECT source, medium FROM sessions UNION ALL SELECT source, medium FROM app_visits),
v AS (
  SELECT 'source' AS field, source AS value, count(*) AS visits FROM both_tables WHERE source IS NOT NULL GROUP BY source
  UNION ALL
  SELECT 'medium' AS field, medium AS value, count(*) AS visits FROM both_tables WHERE medium IS NOT NULL GROUP BY medium
)
SELECT field, value, trim(lower(nfc_normalize(value))) AS folded, visits FROM v
QUALIFY count(*) OVER (PARTITION BY field, folded) > 1
"""

# Reference SQL: spellings and statuses of closing reasons that fold to the purchase reason
# (NFC composition and lower case stand in for the case-insensitive Unicode collation).
PURCHASE_REASON_VARIANTS_SQL = """
SELECT closing_reason AS reason, status_id, count(*) AS leads, CAST(sum(amount) AS BIGINT) AS amount,
       closing_reason = 'Успешно реализовано' AS exact_match,
       coalesce(closing_reason = 'Успешно реализовано' OR status_id = 142, false) AS counted_as_purchase
FROM leads
WHERE closing_reason IS NOT NULL
  AND lower(nfc_normalize(trim(regexp_replace(closing_reason, '\\s+', ' ', 'g'))))
      = lower(nfc_normalize('Успешно реализовано'))
GROUP BY closing_reason, status_id
"""

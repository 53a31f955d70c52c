"""Funnel tiles: lead totals and conversion percentages, overall and per channel of the last paid click."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.config import DEFAULT_RULES, Rules
from touchline.functions.numbers import rounded_percent
from touchline.operators.touch import ATTRIBUTED_SQL


def lead_total(leads: DataFrame) -> DataFrame:
    """One row: ``count_leads``, distinct non-NULL lead ids (repeat deliveries count once)."""
    return leads.agg(F.count_distinct("lead_id").alias("count_leads"))


def funnel_conversion(sessions: DataFrame, leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row: ``count_lead, count_clients, cr_cl, cr_l``.

    ``count_lead`` counts lead rows with a visitor id and ``count_clients``
    won lead rows, both in one scan of leads. ``cr_cl`` is visit-to-lead and
    ``cr_l`` lead-to-client, in percent rounded half away from zero to two
    places; NULL when the divisor is 0. Both sides are one-row aggregates.
    """
    lead_counts = leads.agg(
        F.count("visitor_id").alias("count_lead"),
        F.count_if(F.col("status_id") == rules.won_status).alias("count_clients"))
    visits = sessions.agg(F.count("visitor_id").alias("visits"))
    row = lead_counts.crossJoin(visits)
    return row.select(
        "count_lead", "count_clients",
        rounded_percent(F.col("count_lead"), F.col("visits")).alias("cr_cl"),
        rounded_percent(F.col("count_clients"), F.col("count_lead")).alias("cr_l"),
    )


def channel_funnel(attributed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The funnel per channel of the last paid click, from attribution rows.

    One row per raw source and medium of the last paid click: ``visitors``
    (attributed visitors with an id), ``leads`` (those with an attached
    lead), ``clients`` (whose attached lead is won), ``cr_lead`` = 100 x
    leads / visitors and ``cr_client`` = 100 x clients / leads, rounded half
    away from zero to two places and NULL when the divisor is 0. One
    aggregation with map-side partial counts; unordered.
    """
    counts = attributed.groupBy("utm_source", "utm_medium").agg(
        F.count("visitor_id").alias("visitors"),
        F.count("lead_id").alias("leads"),
        F.count_if(F.col("status_id") == rules.won_status).alias("clients"))
    return counts.select(
        "utm_source", "utm_medium", "visitors", "leads", "clients",
        rounded_percent(F.col("leads"), F.col("visitors")).alias("cr_lead"),
        rounded_percent(F.col("clients"), F.col("leads")).alias("cr_client"),
    )


def channel_funnel_order() -> list[Column]:
    return [F.col("visitors").desc_nulls_last(), F.col("utm_source").asc_nulls_last(),
            F.col("utm_medium").asc_nulls_last()]


# Reference SQL: number of distinct lead ids.
LEAD_TOTAL_SQL = "SELECT count(DISTINCT lead_id) AS count_leads FROM leads"

# Reference SQL: conversion tiles, rounded half up in integer arithmetic.
FUNNEL_CONVERSION_SQL = """
WITH l AS (SELECT count(visitor_id) AS count_lead,
                  count(*) FILTER (WHERE status_id = 142) AS count_clients FROM leads),
     s AS (SELECT count(visitor_id) AS visits FROM sessions)
SELECT count_lead, count_clients,
       CASE WHEN visits > 0
            THEN CAST((CAST(count_lead AS HUGEINT) * 20000 + visits) // (2 * visits) AS DOUBLE) / 100 END AS cr_cl,
       CASE WHEN count_lead > 0
            THEN CAST((CAST(count_clients AS HUGEINT) * 20000 + count_lead) // (2 * count_lead) AS DOUBLE) / 100 END AS cr_l
FROM l, s
"""

# Reference SQL: funnel per source and medium of the last paid click.
CHANNEL_FUNNEL_SQL = f"""
WITH attributed AS ({ATTRIBUTED_SQL}),
c AS (SELECT utm_source, utm_medium, count(visitor_id) AS visitors, count(lead_id) AS leads,
             count(*) FILTER (WHERE status_id = 142) AS clients
      FROM attributed GROUP BY utm_source, utm_medium)
SELECT utm_source, utm_medium, visitors, leads, clients,
       CASE WHEN visitors > 0
            THEN CAST((CAST(leads AS HUGEINT) * 20000 + visitors) // (2 * visitors) AS DOUBLE) / 100 END AS cr_lead,
       CASE WHEN leads > 0
            THEN CAST((CAST(clients AS HUGEINT) * 20000 + leads) // (2 * leads) AS DOUBLE) / 100 END AS cr_client
FROM c
ORDER BY visitors DESC, utm_source ASC NULLS LAST, utm_medium ASC NULLS LAST
"""

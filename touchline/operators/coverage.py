"""How much of the lead flow last-paid-click attribution explains.

``attribution_coverage`` profiles the attribution outcome of every visitor in
one aggregation over the per-visitor candidate counts. ``unattributed_leads``
lists the lead rows the model leaves out, each with the reason, so the
revenue outside the model can be sized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.config import DEFAULT_RULES, Rules
from touchline.operators.skew import hot_keys, is_hot
from touchline.operators.touch import (
    ATTRIBUTED_SQL, LAST_PAID_TOUCH_SQL, lead_candidates, lead_choice_key, last_paid_touch,
)

LEAD_ROW_COLUMNS = ["lead_id", "visitor_id", "created_at", "amount", "closing_reason", "status_id"]


def attribution_coverage(sessions: DataFrame, leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row of counts over visitors with an id and a paid visit.

    ``with_lead``: a lead was attached; ``several_candidates``: two or more
    lead rows at or after the click; ``only_earlier_leads``: lead rows exist
    but all precede the click; ``won``: the attached lead is won;
    ``purchase_by_reason_only``: a purchase by closing reason with a status
    other than won; ``paid_not_purchase``: a positive amount that passes
    neither purchase test.
    """
    touch = last_paid_touch(sessions, rules).where(F.col("visitor_id").isNotNull())
    cands = lead_candidates(touch, leads)
    lead = F.col("_lead")
    attached = lead.isNotNull()
    by_reason = lead["closing_reason"] == rules.purchase_reason
    won = lead["status_id"] == rules.won_status
    return cands.agg(
        F.count(F.lit(1)).alias("paid_visitors"),
        F.count_if(attached).alias("with_lead"),
        F.count_if(F.col("leads_after_click") >= 2).alias("several_candidates"),
        F.count_if((F.col("leads_before_click") > 0) & (F.col("leads_after_click") == 0))
        .alias("only_earlier_leads"),
        F.count_if(attached & won).alias("won"),
        F.count_if(attached & by_reason & ~F.coalesce(won, F.lit(False)))
        .alias("purchase_by_reason_only"),
        F.count_if(attached & (lead["amount"] > 0)
                   & ~F.coalesce(by_reason, F.lit(False)) & ~F.coalesce(won, F.lit(False)))
        .alias("paid_not_purchase"),
    )


def unattributed_leads(sessions: DataFrame, leads: DataFrame, rules: Rules = DEFAULT_RULES,
                       hot_share: float | None = None) -> DataFrame:
    """Distinct lead rows that are not the lead attached to their visitor, with ``reason``.

    Reasons: ``no_visitor`` (no visitor id), ``no_paid_visit`` (the visitor
    has no paid visit), ``click_after_lead`` (created before the visitor's
    last paid click) and ``not_first_after_click`` (another lead was attached).

    Leads with a visitor id are joined once to the visitors' last paid clicks;
    the attached lead of each visitor is a window minimum on the join's own
    partitioning, and duplicates (the reason follows from the row) are
    dropped on that partitioning too. Visitors holding more than
    ``hot_share`` of the leads are joined by broadcast instead and their
    attached lead is aggregated map-side first. Leads without a visitor id
    never meet a click: they skip the join and are deduplicated on all their
    columns, which spreads them over every task.
    """
    lead_rows = leads.select(*LEAD_ROW_COLUMNS)
    touches = last_paid_touch(sessions, rules).where(F.col("visitor_id").isNotNull()).select(
        F.col("visitor_id").alias("_t_visitor"), F.col("visit_date").alias("_click"))
    known = lead_rows.where(F.col("visitor_id").isNotNull())
    hot = hot_keys(known, "visitor_id", hot_share)

    cold_leads = known.where(~is_hot(F.col("visitor_id"), hot))
    cold_touch = touches.where(~is_hot(F.col("_t_visitor"), hot))
    cold = cold_leads.join(cold_touch, cold_leads["visitor_id"] == cold_touch["_t_visitor"], "left")
    cold = _classify(cold.withColumn(
        "_attached", F.min(F.when(_after(), lead_choice_key())).over(Window.partitionBy("visitor_id"))))

    orphans = (lead_rows.where(F.col("visitor_id").isNull()).dropDuplicates(LEAD_ROW_COLUMNS)
               .withColumn("reason", F.lit("no_visitor")))
    if not hot:
        return cold.unionByName(orphans)
    hot_leads = known.where(is_hot(F.col("visitor_id"), hot))
    hot_touch = F.broadcast(touches.where(is_hot(F.col("_t_visitor"), hot)))
    hot_joined = hot_leads.join(hot_touch, hot_leads["visitor_id"] == hot_touch["_t_visitor"], "left")
    attached = hot_joined.groupBy(F.col("visitor_id").alias("_a_visitor")).agg(
        F.min(F.when(_after(), lead_choice_key())).alias("_attached"))
    hot_part = _classify(hot_joined.join(
        F.broadcast(attached), hot_joined["visitor_id"] == attached["_a_visitor"], "left"))
    return cold.unionByName(hot_part).unionByName(orphans)


def _after():
    return F.col("created_at") >= F.col("_click")


def _classify(joined: DataFrame) -> DataFrame:
    """Lead rows (with ``_t_visitor``, ``_click`` and ``_attached``) that were not attached."""
    reason = (F.when(F.col("_t_visitor").isNull(), "no_paid_visit")
              .when(F.col("created_at") < F.col("_click"), "click_after_lead")
              .otherwise("not_first_after_click"))
    return (joined.where(F.col("_attached").isNull() | (F.col("_attached") != lead_choice_key()))
            .select(*LEAD_ROW_COLUMNS, reason.alias("reason"))
            .distinct())


# Reference SQL: one-row profile of attribution outcomes.
ATTRIBUTION_COVERAGE_SQL = f"""
WITH touch AS (SELECT * FROM ({LAST_PAID_TOUCH_SQL}) t WHERE visitor_id IS NOT NULL),
attributed AS (SELECT * FROM ({ATTRIBUTED_SQL}) a WHERE visitor_id IS NOT NULL),
counts AS (
  SELECT t.visitor_id,
         count(l.lead_id) FILTER (WHERE l.created_at >= t.visit_date) AS n_after,
         count(l.lead_id) FILTER (WHERE l.created_at < t.visit_date) AS n_before
  FROM touch t LEFT JOIN leads l ON l.visitor_id = t.visitor_id GROUP BY t.visitor_id
)
SELECT count(*) AS paid_visitors,
       count(*) FILTER (WHERE a.lead_id IS NOT NULL) AS with_lead,
       count(*) FILTER (WHERE c.n_after >= 2) AS several_candidates,
       count(*) FILTER (WHERE c.n_before > 0 AND c.n_after = 0) AS only_earlier_leads,
       count(*) FILTER (WHERE a.lead_id IS NOT NULL AND a.status_id = 142) AS won,
       count(*) FILTER (WHERE a.lead_id IS NOT NULL AND a.closing_reason = 'Успешно реализовано'
                        AND a.status_id IS DISTINCT FROM 142) AS purchase_by_reason_only,
       count(*) FILTER (WHERE a.lead_id IS NOT NULL AND a.amount > 0
                        AND a.closing_reason IS DISTINCT FROM 'Успешно реализовано'
                        AND a.status_id IS DISTINCT FROM 142) AS paid_not_purchase
FROM attributed a JOIN counts c ON a.visitor_id = c.visitor_id
"""

# Reference SQL: lead rows left out by attribution, with the reason.
UNATTRIBUTED_LEADS_SQL = f"""
WITH attributed AS (SELECT * FROM ({ATTRIBUTED_SQL}) a WHERE visitor_id IS NOT NULL),
l AS (SELECT DISTINCT lead_id, visitor_id, created_at, amount, closing_reason, status_id FROM leads)
SELECT l.lead_id, l.visitor_id, l.created_at, l.amount, l.closing_reason, l.status_id,
       CASE WHEN l.visitor_id IS NULL THEN 'no_visitor'
            WHEN a.visitor_id IS NULL THEN 'no_paid_visit'
            WHEN l.created_at < a.visit_date THEN 'click_after_lead'
            ELSE 'not_first_after_click' END AS reason
FROM l LEFT JOIN attributed a ON l.visitor_id = a.visitor_id
WHERE NOT (a.lead_id IS NOT NULL
           AND l.lead_id IS NOT DISTINCT FROM a.lead_id
           AND l.created_at IS NOT DISTINCT FROM a.created_at
           AND l.amount IS NOT DISTINCT FROM a.amount
           AND l.closing_reason IS NOT DISTINCT FROM a.closing_reason
           AND l.status_id IS NOT DISTINCT FROM a.status_id)
"""

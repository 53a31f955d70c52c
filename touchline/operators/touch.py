"""Last-touch attribution: each visitor's last (paid) visit and its lead.

``last_touch`` keeps one visit per visitor with a ``row_number`` window whose
``rank = 1`` filter Spark plans as a partial top-1 before the shuffle and a
final top-1 after it, so a visitor with millions of visits (a crawler) costs
one row per map task in the exchange, not millions.

``attach_lead`` picks, for every touch, the first lead created at or after
the click. The touch side has one row per visitor, so the left join of leads
on ``visitor_id`` never multiplies rows beyond the leads themselves; the top
lead is a grouped ``min`` on the join's own hash partitioning, with no further
shuffle. Ranking visits before joining leads gives the same winner as ranking
the joined rows (the rank reads only visit columns and a left join keeps every
visit) and avoids a visits-times-leads intermediate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.config import DEFAULT_RULES, Rules
from touchline.operators.skew import hot_shares

TOUCH_COLUMNS = ["visitor_id", "visit_date", "utm_source", "utm_medium", "utm_campaign"]
LEAD_COLUMNS = ["lead_id", "created_at", "amount", "closing_reason", "status_id"]
ATTRIBUTION_COLUMNS = TOUCH_COLUMNS + LEAD_COLUMNS


def is_paid(medium: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """A visit is a paid click when its medium is exactly one of the paid media."""
    return medium.isin(*rules.paid_media)


def last_touch(sessions: DataFrame, visit_filter: Column | None = None) -> DataFrame:
    """One row per visitor: the latest of their visits that pass ``visit_filter``.

    Ties at the same instant go to the smallest source, then medium, then
    campaign (binary order, NULL last); a NULL visit time ranks first. All
    visits without a visitor id form one visitor. The filter is applied before
    ranking, so filtered-out visits never displace a kept one.
    """
    visits = sessions if visit_filter is None else sessions.where(visit_filter)
    visits = visits.select("visitor_id", "visit_date", "source", "medium", "campaign")
    newest_first = Window.partitionBy("visitor_id").orderBy(
        F.col("visit_date").desc_nulls_first(),
        F.col("source").asc_nulls_last(),
        F.col("medium").asc_nulls_last(),
        F.col("campaign").asc_nulls_last(),
    )
    return (
        visits.withColumn("_touch_rank", F.row_number().over(newest_first))
        .where(F.col("_touch_rank") == 1)
        .select(
            "visitor_id",
            "visit_date",
            F.col("source").alias("utm_source"),
            F.col("medium").alias("utm_medium"),
            F.col("campaign").alias("utm_campaign"),
        )
    )


def last_paid_touch(sessions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each visitor's last paid click: ``visitor_id, visit_date, utm_*``."""
    return last_touch(sessions, is_paid(F.col("medium"), rules))


def _lead_order(col: str) -> list[Column]:
    """Sort key of a struct field that puts NULL after every value."""
    return [F.col(col).isNull(), F.col(col)]


def lead_choice_key() -> Column:
    """Struct whose minimum is the lead to attach; it also carries the lead's columns.

    Order: earliest ``created_at``, then smallest ``lead_id``, ``status_id``,
    ``amount``, ``closing_reason``, NULL after every value.
    """
    sort_key = [c for name in ["created_at", "lead_id", "status_id", "amount", "closing_reason"]
                for c in _lead_order(name)]
    return F.struct(*[c.alias(f"_k{i}") for i, c in enumerate(sort_key)],
                    *[F.col(name) for name in LEAD_COLUMNS])


def lead_candidates(touch: DataFrame, leads: DataFrame, hot_share: float | None = None) -> DataFrame:
    """Touch rows with their chosen lead and counts of leads around the click.

    Adds ``_lead`` (struct of the chosen lead: earliest ``created_at`` at or
    after the click, then smallest ``lead_id``, ``status_id``, ``amount``,
    ``closing_reason``, NULL last), ``leads_after_click`` and
    ``leads_before_click`` (lead rows, repeats included, of the same non-NULL
    visitor id at/after and before the click).

    Visitors holding more than ``hot_share`` of all leads (by default the session's share, see
    ``touchline.operators.skew``) are salted: their leads are dealt to several parts, each of which
    meets a copy of the touch row and gives one candidate, and the best of these is taken. There are
    at most 2/``hot_share`` such copies. Visits are read and ranked once either way.
    """
    lead_rows = leads.where(F.col("visitor_id").isNotNull()).select(
        F.col("visitor_id").alias("_lead_visitor"), *LEAD_COLUMNS
    )
    hot = hot_shares(lead_rows, "_lead_visitor", hot_share)
    if not hot:
        joined = touch.join(lead_rows, touch["visitor_id"] == lead_rows["_lead_visitor"], "left")
        return _candidates(joined, ["visitor_id"])
    parts = F.broadcast(touch.sparkSession.createDataFrame(list(hot.items()), "_hot_visitor string, _parts int"))
    parts_of = F.coalesce(F.col("_parts"), F.lit(1))
    spread = touch.join(parts, touch["visitor_id"] == parts["_hot_visitor"], "left").select(
        *touch.columns, F.explode(F.sequence(F.lit(0), parts_of - 1)).alias("_part"))
    dealt = lead_rows.join(parts, lead_rows["_lead_visitor"] == parts["_hot_visitor"], "left").select(
        *lead_rows.columns, F.pmod(F.xxhash64(*LEAD_COLUMNS), parts_of).cast("int").alias("_lead_part"))
    joined = spread.join(dealt, (spread["visitor_id"] == dealt["_lead_visitor"])
                         & (spread["_part"] == dealt["_lead_part"]), "left")
    by_part = _candidates(joined, ["visitor_id", "_part"])
    return by_part.groupBy("visitor_id").agg(
        *[F.first(c).alias(c) for c in TOUCH_COLUMNS[1:]], F.min("_lead").alias("_lead"),
        *[F.sum(c).alias(c) for c in ("leads_after_click", "leads_before_click")])


def _candidates(joined: DataFrame, by: list[str]) -> DataFrame:
    at_or_after = F.col("created_at") >= F.col("visit_date")
    # Grouping on the join's keys alone lets the aggregate reuse its sort
    # order; the touch columns are constant within a visitor.
    return joined.groupBy(*by).agg(
        *[F.first(c).alias(c) for c in TOUCH_COLUMNS[1:]],
        F.min(F.when(at_or_after, lead_choice_key())).alias("_lead"),
        F.count_if(at_or_after).alias("leads_after_click"),
        F.count_if(F.col("created_at") < F.col("visit_date")).alias("leads_before_click"),
    )


def attach_lead(touch: DataFrame, leads: DataFrame, hot_share: float | None = None) -> DataFrame:
    """Touch rows with the columns of their chosen lead (NULL when none qualifies)."""
    cands = lead_candidates(touch, leads, hot_share)
    return cands.select(*TOUCH_COLUMNS, *[F.col(f"_lead.{c}").alias(c) for c in LEAD_COLUMNS])


def last_paid_click(sessions: DataFrame, leads: DataFrame, rules: Rules = DEFAULT_RULES,
                    hot_share: float | None = None) -> DataFrame:
    """Visitor-level attribution: last paid click plus at most one lead, unordered.

    A paid click made after a lead discards that lead: only leads created at
    or after the visitor's last paid click can be attached.
    """
    return attach_lead(last_paid_touch(sessions, rules), leads, hot_share)


def last_paid_click_order() -> list[Column]:
    """Report order: amount descending, then click time, source, medium, campaign, visitor."""
    return [
        F.col("amount").desc_nulls_last(),
        F.col("visit_date").asc_nulls_last(),
        F.col("utm_source").asc_nulls_last(),
        F.col("utm_medium").asc_nulls_last(),
        F.col("utm_campaign").asc_nulls_last(),
        F.col("visitor_id").asc_nulls_last(),
    ]


def last_paid_click_report(sessions: DataFrame, leads: DataFrame,
                           rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``last_paid_click`` in report order."""
    return last_paid_click(sessions, leads, rules).orderBy(*last_paid_click_order())


_PAID_IN = "('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')"

# Reference SQL: each visitor's last paid click.
LAST_PAID_TOUCH_SQL = f"""
SELECT visitor_id, visit_date, source AS utm_source, medium AS utm_medium, campaign AS utm_campaign
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY visitor_id
    ORDER BY visit_date DESC NULLS FIRST, source ASC NULLS LAST,
             medium ASC NULLS LAST, campaign ASC NULLS LAST) AS rn
  FROM sessions WHERE medium IN {_PAID_IN}
) WHERE rn = 1
"""

# Reference SQL: the last paid click first, then the first lead from that moment on; unordered.
ATTRIBUTED_SQL = f"""
WITH click AS ({LAST_PAID_TOUCH_SQL}),
first_lead AS (
  SELECT click.visitor_id,
         arg_min(leads, (created_at, lead_id, coalesce(status_id, 2147483647),
                         coalesce(amount, 9223372036854775807), closing_reason IS NULL, closing_reason)) AS lead
  FROM leads JOIN click ON leads.visitor_id = click.visitor_id AND created_at >= visit_date
  GROUP BY click.visitor_id
)
SELECT click.*, lead.lead_id, lead.created_at, lead.amount, lead.closing_reason, lead.status_id
FROM click LEFT JOIN first_lead USING (visitor_id)
"""

# Reference SQL: the attribution report in report order.
LAST_PAID_CLICK_SQL = f"""
SELECT * FROM ({ATTRIBUTED_SQL}) attributed
ORDER BY amount DESC NULLS LAST, visit_date ASC NULLS LAST, utm_source ASC NULLS LAST,
         utm_medium ASC NULLS LAST, utm_campaign ASC NULLS LAST, visitor_id ASC NULLS LAST
"""

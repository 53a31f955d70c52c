"""Other ways to credit channels: first click, last click, linear, and a Markov chain of journeys.

They show what the last-paid-click model over- or underrates. Neither pairs up the visits of a
visitor, and no visitor's whole history is gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.config import DEFAULT_RULES, Rules
from touchline.functions.labels import channel
from touchline.operators import blocks
from touchline.operators.touch import ATTRIBUTED_SQL, is_paid, last_paid_click
from touchline.operators.traffic import CHANNEL_SQL
from touchline.session import checkpoint_dir


def won_leads(leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per won lead of a known visitor: ``lead_id, created_at, visitor_id, amount``.

    Of several deliveries the earliest ``created_at`` counts, then the smallest visitor and amount
    (NULL last).
    """
    first = F.min(F.struct("created_at", "visitor_id", F.col("amount").isNull().alias("open"), "amount"))
    return (leads.where((F.col("status_id") == rules.won_status) & F.col("visitor_id").isNotNull())
            .groupBy("lead_id").agg(first.alias("lead"))
            .select("lead_id", "lead.created_at", "lead.visitor_id", "lead.amount"))


#: How the values of two stretches of a timeline become those of both.
_TOGETHER = {
    "sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}


def _running(events: DataFrame, order: list[str], backwards: bool, **measures: tuple[str, Column]) -> DataFrame:
    """``events`` with each measure (its kind and column) over the visitor's events up to and with this one.

    Values run within each day first and the totals of the days before are added then, so a crawler's events are
    spread over as many tasks as it has days.
    """
    turned = [F.col(c).desc() if backwards else F.col(c).asc() for c in ["day", *order]]
    so_far = Window.partitionBy("visitor_id", "day").orderBy(*turned[1:]).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("visitor_id").orderBy(turned[0]).rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("visitor_id", "day").agg(
        *[_TOGETHER[kind][0](value).alias(name) for name, (kind, value) in measures.items()])
    days = days.select("visitor_id", "day", *[_TOGETHER[kind][0](name).over(earlier).alias(f"_{name}")
                                              for name, (kind, _) in measures.items()])
    within = events.select("*", *[_TOGETHER[kind][0](value).over(so_far).alias(name)
                                  for name, (kind, value) in measures.items()])
    return within.join(days, ["visitor_id", "day"]).select(*events.columns, *[
        _TOGETHER[kind][1](F.col(name), F.col(f"_{name}")).alias(name) for name, (kind, _) in measures.items()])


def attribution_model_comparison(sessions: DataFrame, leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Won leads and revenue per source and medium under three models, unordered.

    A lead's touches are its visitor's paid clicks up to its creation, repeated visits once. Clicks and leads lie on
    one timeline per visitor and are never paired: read forwards it tells each lead its first and last
    click and the number of its clicks, of which each gets an equal share of the lead. Read backwards it sums up
    for each click the shares of the leads behind it.
    """
    won = won_leads(leads, rules).where(F.col("created_at").isNotNull())
    clicks = (sessions.where(is_paid(F.col("medium"), rules) & F.col("visitor_id").isNotNull())
              .select("visitor_id", "visit_date", "source", "medium", "campaign").distinct()
              .join(won.select("visitor_id").distinct(), "visitor_id", "left_semi")
              .groupBy("visitor_id", F.col("visit_date").alias("at"), "source", "medium")
              .agg(F.count(F.lit(1)).alias("clicks")))
    channel_key = F.struct(F.col("source").isNull().alias("no_source"), "source",
                           F.col("medium").isNull().alias("no_medium"), "medium")
    clicks = clicks.where(F.col("at").isNotNull()).select(
        "visitor_id", "at", F.lit(False).alias("is_lead"), channel_key.alias("channel"), "clicks",
        F.lit(None).cast("bigint").alias("amount"))
    events = clicks.unionByName(won.select(
        "visitor_id", F.col("created_at").alias("at"), F.lit(True).alias("is_lead"),
        F.lit(0).cast("bigint").alias("clicks"), F.coalesce("amount", F.lit(0)).alias("amount")), allowMissingColumns=True)
    events = events.withColumn("day", F.to_date("at")).repartition("visitor_id", "day")
    # Of the clicks at one instant only the smallest channel can be a lead's first or last.
    instant = Window.partitionBy("visitor_id", "day", "at")
    events = events.withColumn("leading", F.col("channel") == F.min("channel").over(instant))
    click = F.when(F.col("leading"), F.struct("at", "channel"))
    found = _running(events, ["at", "is_lead"], False, touches=("sum", F.col("clicks")),
                     first=("min", click), last=("max", click))
    reached = F.col("is_lead") & (F.col("touches") > 0)
    share = F.when(reached, 1 / F.col("touches"))
    found = _running(found, ["at", "is_lead"], True, shares=("sum", share), worth=("sum", share * F.col("amount")))

    def credited(key: Column, first: Column, last: Column, linear: Column, worth: Column) -> Column:
        amount = F.coalesce("amount", F.lit(0))
        return F.struct(
            key["source"].alias("utm_source"), key["medium"].alias("utm_medium"), first.alias("first_click_leads"),
            last.alias("last_click_leads"), linear.alias("linear_leads"), (first * amount).alias("first_click_revenue"),
            (last * amount).alias("last_click_revenue"), worth.alias("linear_revenue"))

    none, one, nothing = F.lit(0).cast("bigint"), F.lit(1).cast("bigint"), F.lit(0.0)
    parts = F.when(reached, F.array(credited(F.col("first.channel"), one, none, nothing, nothing),
                                    credited(F.col("last.channel"), none, one, nothing, nothing)))
    parts = parts.when(~F.col("is_lead") & (F.col("shares") > 0), F.array(credited(
        F.col("channel"), none, none, F.col("clicks") * F.col("shares"), F.col("clicks") * F.col("worth"))))
    credits = found.select(F.inline(parts))
    return credits.groupBy("utm_source", "utm_medium").agg(*[F.sum(c).alias(c) for c in credits.columns[2:]])


#: What a visitor's day is grouped by. The day of the month comes along because visits are dealt out by it.
_VISITOR_DAY = ["visitor_id", "day_of_month", "day"]


def journeys(sessions: DataFrame, leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The visits that make up visitors' journeys: ``visitor_id, day_of_month, day, visit_date, channel, won``.

    ``won`` is the visitor's first won lead (earliest, then smallest id, then smallest amount, NULL last), a struct
    that is NULL if there is none. Later visits are left out. Each day of the month meets its own copy of the few
    won leads, so a crawler's visits never all lie in one task.
    """
    visits = sessions.where(F.col("visitor_id").isNotNull()).select(
        "visitor_id", F.coalesce(F.dayofmonth("visit_date"), F.lit(1)).alias("day_of_month"),
        F.to_date("visit_date").alias("day"), "visit_date", channel(F.col("source"), rules).alias("channel"))
    first = F.min(F.struct("created_at", "lead_id", F.col("amount").isNull().alias("open"), "amount"))
    won = (leads.where((F.col("status_id") == rules.won_status) & F.col("visitor_id").isNotNull())
           .groupBy("visitor_id").agg(first.alias("won"))
           .select("visitor_id", F.explode(F.sequence(F.lit(1), F.lit(31))).alias("day_of_month"), "won"))
    return (visits.join(won, ["visitor_id", "day_of_month"], "left")
            .where("won IS NULL OR visit_date <= won.created_at"))


def journey_steps(sessions: DataFrame, leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How often each step occurs in visitors' journeys: ``origin, target, end, steps``.

    ``origin`` and ``target`` are structs with a ``channel`` (itself NULL for visits without a
    source). A NULL origin is the start; a NULL target is the end, ``won`` or ``lost``. Repeated visits
    count once. A visitor with a won lead is followed up to the first of them. Steps are found within each
    day first and then between a visitor's days, so a crawler's visits are spread over many tasks.
    """
    here = F.struct("channel")
    in_day = Window.partitionBy(*_VISITOR_DAY).orderBy("visit_date", F.col("channel").asc_nulls_last())
    placed = journeys(sessions, leads, rules).distinct().select(
        *_VISITOR_DAY, here.alias("here"), F.col("won").isNotNull().alias("won"),
        F.lag(here).over(in_day).alias("before"), F.lead(here).over(in_day).alias("after"))
    nowhere = F.lit(None).cast("string")
    inside = placed.where("after IS NOT NULL").select(
        F.col("here").alias("origin"), F.col("after").alias("target"), nowhere.alias("end"))
    days = placed.where("before IS NULL OR after IS NULL").groupBy(*_VISITOR_DAY).agg(
        F.max(F.when(F.col("before").isNull(), F.col("here"))).alias("first"),
        F.max(F.when(F.col("after").isNull(), F.col("here"))).alias("last"), F.first("won").alias("won"))
    by_day = Window.partitionBy("visitor_id").orderBy("day")
    days = days.withColumn("earlier", F.lag("last").over(by_day)).withColumn("later", F.lead("day").over(by_day))
    arrival = F.struct(F.col("earlier").alias("origin"), F.col("first").alias("target"), nowhere.alias("end"))
    end = F.when(F.col("won"), F.lit("won")).otherwise(F.lit("lost"))
    leaving = F.when(F.col("later").isNull(), F.struct(
        F.col("last").alias("origin"), F.lit(None).cast("struct<channel: string>").alias("target"), end.alias("end")))
    between = (days.select(F.explode(F.array(arrival, leaving)).alias("step")).where("step IS NOT NULL")
               .select("step.origin", "step.target", "step.end"))
    return inside.union(between).groupBy("origin", "target", "end").agg(F.count(F.lit(1)).alias("steps"))


def app_attribution_shift(sessions: DataFrame, app_visits: DataFrame, leads: DataFrame,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How credit moves between channels once visits in the app count too, unordered.

    Visitors and their leads per channel of the last paid click on the site (``site_source``, ``site_medium``, NULL
    without one) and of the last one on site or app (``utm_source``, ``utm_medium``). The NULL visitor is left out.
    """
    visit = ["visitor_id", "visit_date", "source", "medium", "campaign"]
    site = sessions.where(F.col("visitor_id").isNotNull()).select(*visit)
    both = site.unionByName(app_visits.where(F.col("visitor_id").isNotNull()).select(*visit))
    alone = last_paid_click(site, leads, rules).select(
        "visitor_id", F.col("utm_source").alias("site_source"), F.col("utm_medium").alias("site_medium"),
        F.col("lead_id").alias("site_lead"), F.col("amount").alias("site_amount"))
    moved = last_paid_click(both, leads, rules).join(alone, "visitor_id", "left")
    return moved.groupBy("site_source", "site_medium", "utm_source", "utm_medium").agg(
        F.count(F.lit(1)).alias("visitors"), F.count("site_lead").alias("site_leads"),
        F.count("lead_id").alias("joint_leads"), F.coalesce(F.sum("site_amount"), F.lit(0)).alias("site_revenue"),
        F.coalesce(F.sum("amount"), F.lit(0)).alias("joint_revenue"))


def conversion_paths(sessions: DataFrame, leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Visitors, clients and revenue per sequence of channels that journeys follow, unordered.

    ``path`` joins a journey's channels by `` > ``, visits in a row of one channel once and a NULL channel as
    ``(none)``. Each day is turned into text by itself, so the one row that a crawler's path needs
    is put together from one text per day, not from its visits.
    """
    here = F.struct("channel")
    in_day = Window.partitionBy(*_VISITOR_DAY).orderBy("visit_date", F.col("channel").asc_nulls_last())
    steps = (journeys(sessions, leads, rules).withColumn("before", F.lag(here).over(in_day))
             .where(~F.col("before").eqNullSafe(here)))
    in_order = F.array_sort(F.collect_list(F.struct("visit_date", F.col("channel").isNull().alias("none"), "channel")))
    days = steps.groupBy(*_VISITOR_DAY).agg(in_order.alias("steps"), F.first("won").alias("won"))
    names = F.transform("steps", lambda s: F.coalesce(s.getField("channel"), F.lit("(none)")))
    # NULL if the day has one step only; texts that are NULL are left out when texts are joined.
    rest = F.when(F.size("steps") > 1, F.array_join(F.slice(names, 2, F.size("steps")), " > "))
    ends = [F.struct(F.element_at("steps", i).getField("channel").alias("channel")) for i in (1, -1)]
    days = days.select("visitor_id", "day", "won", ends[0].alias("first"), ends[1].alias("last"), rest.alias("rest"))
    again = F.lag("last").over(Window.partitionBy("visitor_id").orderBy("day")).eqNullSafe(F.col("first"))
    whole = F.concat_ws(" > ", F.coalesce("first.channel", F.lit("(none)")), "rest")
    days = days.withColumn("again", again).select(
        "visitor_id", "day", "won", F.when(F.col("again"), F.col("rest")).otherwise(whole).alias("text"))
    paths = days.groupBy("visitor_id").agg(
        F.array_sort(F.collect_list(F.struct("day", "text"))).alias("days"), F.first("won").alias("won"))
    return paths.groupBy(F.array_join("days.text", " > ").alias("path")).agg(
        F.count(F.lit(1)).alias("visitors"), F.count("won").alias("clients"),
        F.coalesce(F.sum("won.amount"), F.lit(0)).alias("revenue"))


def markov_channel_credit(sessions: DataFrame, leads: DataFrame, rules: Rules = DEFAULT_RULES,
                          side: int = 512) -> DataFrame:
    """Clients credited to each channel by the share of wins that would be lost without it.

    Journeys form a Markov chain over the channels. ``removal_effect`` is the share of the chance to
    win that passes through the channel; ``credited_clients`` divides the won journeys in proportion
    to it. Both are 0 if no journey is won. The chain is solved in blocks of about ``side`` channels,
    so hand-typed sources may add any number of channels.
    """
    checkpoint_dir(sessions.sparkSession)
    origin = F.struct(F.when(F.col("origin").isNull(), F.lit("start")).alias("end"), "origin.channel")
    steps = journey_steps(sessions, leads, rules).select(
        origin.alias("origin"), F.struct("end", "target.channel").alias("target"), "steps").checkpoint(eager=True)
    goal = F.when(F.col("origin.end") == "start", F.struct(F.lit("won").alias("end"), F.lit(None).cast("string").alias("channel")))
    states = (steps.select(F.explode(F.array("origin", "target", goal)).alias("state"))
              .where("state IS NOT NULL AND NOT state.end <=> 'lost'").distinct().checkpoint(eager=True))
    count = max(1, -(-states.count() // side))
    # The start and the goal are the first two states of the first block.
    block = F.when(F.col("state.end").isNotNull(), 0).otherwise(F.pmod(F.xxhash64("state.channel"), F.lit(count))).cast("int")
    in_block = Window.partitionBy("block")
    place = F.row_number().over(in_block.orderBy(F.col("state.end").asc_nulls_last(), F.col("state.channel").asc_nulls_last()))
    placed = states.withColumn("block", block).select(
        "state", "block", (place - 1).alias("place"), F.count(F.lit(1)).over(in_block).cast("int").alias("size"))

    left = steps.groupBy("origin").agg(F.sum("steps").alias("left"))
    rows = placed.select(F.col("state").alias("origin"), F.col("block").alias("i"), F.col("place").alias("row"), F.col("size").alias("height"))
    cols = placed.select(F.col("state").alias("target"), F.col("block").alias("j"), F.col("place").alias("col"), F.col("size").alias("width"))
    cell = ["i", "j", "height", "width", "row", "col"]
    moves = (steps.join(left, "origin").join(rows, "origin").join(cols, "target")
             .select(*cell, (-F.col("steps") / F.col("left")).alias("value")))
    stays = placed.select(F.col("block").alias("i"), F.col("block").alias("j"), F.col("size").alias("height"),
                          F.col("size").alias("width"), F.col("place").alias("row"), F.col("place").alias("col"), F.lit(1.0).alias("value"))
    visits = blocks.inverse(blocks.from_cells(moves.union(stays)), count)  # expected, from state to state

    def read_off(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each state's visits from the start, from itself, and its chance to win."""
        for part in parts:
            for p in part.itertuples():
                found = blocks.as_matrix(p.height, p.width, p.cells)
                if p.i == 0:
                    yield pd.DataFrame({"block": p.j, "place": range(p.width), "reached": found[0], "again": 0.0, "wins": 0.0})
                if p.j == 0:
                    yield pd.DataFrame({"block": p.i, "place": range(p.height), "reached": 0.0, "again": 0.0, "wins": found[:, 1]})
                if p.i == p.j:
                    yield pd.DataFrame({"block": p.i, "place": range(p.height), "reached": 0.0, "again": found.diagonal(), "wins": 0.0})

    chances = (visits.mapInPandas(read_off, "block int, place int, reached double, again double, wins double")
               .groupBy("block", "place").agg(*[F.sum(c).alias(c) for c in ("reached", "again", "wins")]))
    through = (placed.join(chances, ["block", "place"])
               .select("state", "reached", (F.col("reached") / F.col("again") * F.col("wins")).alias("through"))
               .checkpoint(eager=True))
    channels = through.where("state.end IS NULL")
    whole = channels.agg(F.sum("through").alias("all_through")).crossJoin(
        through.where("state.end = 'won'").agg(F.max("reached").alias("chance"))).crossJoin(
        steps.where("target.end = 'won'").agg(F.sum("steps").alias("won")))  # one row
    share = [F.col("through") / F.col("chance"), F.col("won") * F.col("through") / F.col("all_through")]
    effect, credit = (F.when(F.col("won") > 0, x).otherwise(0.0) for x in share)
    return channels.crossJoin(F.broadcast(whole)).select(
        F.col("state.channel").alias("utm_source"), effect.alias("removal_effect"), credit.alias("credited_clients"))


# Reference SQL: every touch of every won lead ranked and shared out.
ATTRIBUTION_MODEL_COMPARISON_SQL = """
WITH won AS (
  SELECT lead_id, created_at, visitor_id, coalesce(amount, 0) AS amount
  FROM leads WHERE status_id = 142 AND visitor_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY created_at, visitor_id, leads.amount NULLS LAST) = 1
),
clicks AS (
  SELECT DISTINCT visitor_id, visit_date, source, medium, campaign FROM sessions
  WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
),
touches AS (
  SELECT lead_id, source, medium, amount, 1.0::DOUBLE / count(*) OVER (PARTITION BY lead_id) AS share,
         row_number() OVER (PARTITION BY lead_id ORDER BY visit_date, source NULLS LAST, medium NULLS LAST,
                            campaign NULLS LAST) = 1 AS is_first,
         row_number() OVER (PARTITION BY lead_id ORDER BY visit_date DESC, source NULLS LAST, medium NULLS LAST,
                            campaign NULLS LAST) = 1 AS is_last
  FROM won JOIN clicks USING (visitor_id) WHERE visit_date <= created_at
)
SELECT source AS utm_source, medium AS utm_medium,
       count(*) FILTER (WHERE is_first) AS first_click_leads, count(*) FILTER (WHERE is_last) AS last_click_leads,
       sum(share) AS linear_leads,
       CAST(coalesce(sum(amount) FILTER (WHERE is_first), 0) AS BIGINT) AS first_click_revenue,
       CAST(coalesce(sum(amount) FILTER (WHERE is_last), 0) AS BIGINT) AS last_click_revenue,
       sum(share * amount) AS linear_revenue
FROM touches GROUP BY source, medium
"""

# Reference SQL: every journey as text, then counted.
CONVERSION_PATHS_SQL = f"""
WITH won AS (
  SELECT visitor_id, created_at AS won_at, coalesce(amount, 0) AS revenue
  FROM leads WHERE status_id = 142 AND visitor_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY visitor_id ORDER BY created_at, lead_id, leads.amount NULLS LAST) = 1
),
visits AS (
  SELECT DISTINCT visitor_id, visit_date, {CHANNEL_SQL} AS channel
  FROM sessions LEFT JOIN won USING (visitor_id)
  WHERE visitor_id IS NOT NULL AND (won_at IS NULL OR visit_date <= won_at)
),
steps AS (
  SELECT *, row_number() OVER visitor = 1 OR channel IS DISTINCT FROM lag(channel) OVER visitor AS is_step
  FROM visits WINDOW visitor AS (PARTITION BY visitor_id ORDER BY visit_date, channel NULLS LAST)
),
journeys AS (
  SELECT visitor_id, string_agg(coalesce(channel, '(none)'), ' > ' ORDER BY visit_date, channel NULLS LAST) AS path
  FROM steps WHERE is_step GROUP BY visitor_id
)
SELECT path, count(*) AS visitors, count(won_at) AS clients, CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue
FROM journeys LEFT JOIN won USING (visitor_id) GROUP BY path
"""

# Reference SQL: the attribution of site visits next to that of site and app visits.
APP_ATTRIBUTION_SHIFT_SQL = f"""
WITH site AS (SELECT * FROM ({ATTRIBUTED_SQL}) found),
joint AS (
  WITH sessions AS (
    SELECT visitor_id, visit_date, source, medium, campaign FROM main.sessions
    UNION ALL SELECT visitor_id, visit_date, source, medium, campaign FROM app_visits
  )
  SELECT * FROM ({ATTRIBUTED_SQL}) found
)
SELECT site.utm_source AS site_source, site.utm_medium AS site_medium, joint.utm_source, joint.utm_medium,
       count(*) AS visitors, count(site.lead_id) AS site_leads, count(joint.lead_id) AS joint_leads,
       CAST(coalesce(sum(site.amount), 0) AS BIGINT) AS site_revenue,
       CAST(coalesce(sum(joint.amount), 0) AS BIGINT) AS joint_revenue
FROM joint LEFT JOIN site USING (visitor_id) WHERE visitor_id IS NOT NULL GROUP BY 1, 2, 3, 4
"""

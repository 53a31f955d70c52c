"""Incremental attribution and campaign mart, refreshed from batches of new rows.

A full rebuild rereads every visit for every load. The incremental stores read and write what a
batch can change:

* ``attribution``: a row per visitor, as the attribution report, with the visitor's last paid click.
  A new batch can only replace that click with a later (or better-tied) one, so the new best click
  is the best of the stored one and the batch's; visits are never reread. A batch writes the rows of
  its own visitors only: those with new paid clicks or new leads.
* ``leads``: all leads so far, because the attached lead depends on the click time, which can
  still move. A batch reads those of its own visitors.
* ``affected``: the visitors of each batch with their last paid click in it, written once so that the
  batch's visits are ranked once and every step of the batch reads the outcome.
* ``replaced``: the attribution rows that each batch's visitors had before it, so that they are looked up once.
* ``mart``: what each batch adds to the running totals of its mart keys (``MartRefresh`` only).

Every step of batch ``n`` is a function of the batches before ``n`` and the batch's rows, and
replaces what an earlier, interrupted run of the batch wrote. A log of finished batches makes
applying one again a no-op.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.config import DEFAULT_RULES, Rules
from touchline.operators import mart
from touchline.operators.spend import CAMPAIGN_KEY, stacked_spend
from touchline.operators.touch import attach_lead, last_paid_touch, last_touch
from touchline.sources.batches import BATCH, BatchLog, BatchTable
from touchline.sources.tables import LEADS_SCHEMA, Tables

MART_KEY = ["day", *CAMPAIGN_KEY]

TOUCH_SCHEMA = T.StructType([
    T.StructField("visitor_id", T.StringType()),
    T.StructField("visit_date", T.TimestampNTZType()),
    T.StructField("utm_source", T.StringType()),
    T.StructField("utm_medium", T.StringType()),
    T.StructField("utm_campaign", T.StringType()),
])

ATTRIBUTION_SCHEMA = T.StructType(TOUCH_SCHEMA.fields + [
    T.StructField("lead_id", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("amount", T.LongType()),
    T.StructField("closing_reason", T.StringType()),
    T.StructField("status_id", T.IntegerType()),
])

# Running totals per mart key; the published measures follow from them.
TOTALS = ["traffic_rows", "visitors", "leads", "purchases", "revenue_sum", "revenue_rows",
          "spend_rows", "spend_sum", "spend_values"]

TOTALS_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("utm_source", T.StringType()),
    T.StructField("utm_medium", T.StringType()),
    T.StructField("utm_campaign", T.StringType()),
    *[T.StructField(c, T.LongType()) for c in TOTALS],
])


def _as_visits(clicks: DataFrame) -> DataFrame:
    """Click rows (``utm_*`` names) in the visit shape ``last_touch`` ranks."""
    return clicks.select("visitor_id", "visit_date", F.col("utm_source").alias("source"),
                         F.col("utm_medium").alias("medium"), F.col("utm_campaign").alias("campaign"))


def _newest_of(rows: DataFrame, visitors: DataFrame) -> DataFrame:
    """The given visitors' rows of their latest batch; a missing visitor id equals another.

    A struct equals another whose field is NULL too, so rows are joined and grouped by one key: they are
    shuffled and sorted once.
    """
    who = F.struct("visitor_id").alias("who")
    columns = ATTRIBUTION_SCHEMA.fieldNames()
    own = rows.select("*", who).join(visitors.select(who), "who", "left_semi")
    latest = own.groupBy("who").agg(F.max_by(F.struct(*columns), BATCH).alias("row"))
    return latest.select(*[F.col(f"row.{c}").alias(c) for c in columns])


class AttributionStore:
    """Stored leads, batch visitors and attribution rows (with each last paid click) under ``root``."""

    def __init__(self, spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES):
        root = root.rstrip("/")
        self.spark = spark
        self.rules = rules
        self.attribution = BatchTable(spark, f"{root}/attribution", ATTRIBUTION_SCHEMA, ["visitor_id"])
        self.leads = BatchTable(spark, f"{root}/leads", LEADS_SCHEMA, [])
        self.affected = BatchTable(spark, f"{root}/affected", TOUCH_SCHEMA, ["visitor_id"])
        self.replaced = BatchTable(spark, f"{root}/replaced", ATTRIBUTION_SCHEMA, ["visitor_id"])
        self.done = BatchLog(spark, f"{root}/done")

    def apply(self, batch: int, sessions: DataFrame, leads: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Merge one batch of visits and leads.

        Returns the attribution rows of the affected visitors before and after
        the batch, for callers that maintain aggregates of attribution.
        """
        if self.done.is_new(batch):
            self.leads.write(batch, leads)
            others = leads.where(F.col("visitor_id").isNotNull()).select("visitor_id").distinct()
            self.affected.write(batch, last_paid_touch(sessions, self.rules).unionByName(others, allowMissingColumns=True))
            affected = self.affected.batch(batch)
            self.replaced.write(batch, _newest_of(self.attribution.rows(batch), affected))
            # Only paid clicks have a medium; visitors who are here for a lead alone have none.
            new_clicks = affected.where(F.col("utm_medium").isNotNull())
            candidates = _as_visits(self.replaced.batch(batch)).unionByName(_as_visits(new_clicks))
            own_leads = self.leads.rows(batch + 1).join(affected.select("visitor_id"), "visitor_id", "left_semi")
            self.attribution.write(batch, attach_lead(last_touch(candidates), own_leads))
            self.attribution.compact(batch)
            self.done.add(batch)
        return self.replaced.batch(batch), self.attribution.batch(batch)

    def current(self) -> DataFrame:
        """The stored attribution table, unordered."""
        return self.attribution.read()


def _traffic_totals(rows: DataFrame, sign: int, rules: Rules) -> DataFrame:
    """Attribution rows as signed contributions to the running totals of their key."""
    has_lead = F.col("lead_id").isNotNull()
    purchase = has_lead & F.coalesce(mart.is_purchase(rules), F.lit(False))

    def signed_if(cond) -> Column:
        return F.when(cond, F.lit(sign)).otherwise(F.lit(0)).cast("bigint")

    return rows.select(
        F.to_date("visit_date").alias("day"), *CAMPAIGN_KEY,
        F.lit(sign).cast("bigint").alias("traffic_rows"),
        signed_if(F.col("visitor_id").isNotNull()).alias("visitors"),
        signed_if(has_lead).alias("leads"),
        signed_if(purchase).alias("purchases"),
        (F.coalesce(F.col("amount"), F.lit(0)) * sign).cast("bigint").alias("revenue_sum"),
        signed_if(F.col("amount").isNotNull()).alias("revenue_rows"),
        *[F.lit(0).cast("bigint").alias(c) for c in ("spend_rows", "spend_sum", "spend_values")],
    )


def _spend_totals(spend: DataFrame) -> DataFrame:
    """New spend rows as contributions to the running totals of their key."""
    return spend.select(
        F.col("campaign_date").alias("day"), *CAMPAIGN_KEY,
        *[F.lit(0).cast("bigint").alias(c) for c in TOTALS[:6]],
        F.lit(1).cast("bigint").alias("spend_rows"),
        F.coalesce(F.col("daily_spent"), F.lit(0)).cast("bigint").alias("spend_sum"),
        F.when(F.col("daily_spent").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint")
        .alias("spend_values"),
    )


def daily_from_totals(totals: DataFrame) -> DataFrame:
    """The mart's measures per key (``day`` a DATE), with the NULLs of ``mart.campaign_daily``.

    Counts are NULL on keys without traffic, revenue is NULL without any
    amount and spend is NULL without any spend value.
    """
    has_traffic = F.col("traffic_rows") > 0
    return totals.select(
        "day", *CAMPAIGN_KEY,
        F.when(has_traffic, F.col("visitors")).alias("visitors_count"),
        F.when(F.col("spend_values") > 0, F.col("spend_sum")).alias("total_cost"),
        F.when(has_traffic, F.col("leads")).alias("leads_count"),
        F.when(has_traffic, F.col("purchases")).alias("purchases_count"),
        F.when(F.col("revenue_rows") > 0, F.col("revenue_sum")).alias("revenue"),
    )


class MartRefresh:
    """The stored daily campaign mart, kept as running totals, and the attribution store under ``root``.

    Every mart measure is a count or a sum, so a batch changes a key's totals
    by what its affected visitors add (their attribution rows after the batch)
    and remove (their rows before it), plus its new spend rows. A batch stores just these changes,
    summed up by key; the mart is their sum over all batches. Keys left with neither
    traffic nor spend rows drop out.
    """

    def __init__(self, spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES):
        root = root.rstrip("/")
        self.spark = spark
        self.rules = rules
        self.attribution = AttributionStore(spark, f"{root}/attribution", rules)
        self.changes = BatchTable(spark, f"{root}/mart", TOTALS_SCHEMA, MART_KEY)
        self.done = BatchLog(spark, f"{root}/done")

    def apply(self, batch: int, rows: Tables) -> bool:
        """Merge one batch of new rows; returns False when the batch was already applied.

        Batches come in ascending order: one below the latest that was never applied raises
        ``ValueError``.
        """
        if not self.done.is_new(batch):
            return False
        moved_from, moved_to = self.attribution.apply(batch, rows.sessions, rows.leads)
        changes = (_traffic_totals(moved_from, -1, self.rules)
                   .unionByName(_traffic_totals(moved_to, 1, self.rules))
                   .unionByName(_spend_totals(stacked_spend(rows.ads))))
        self.changes.write(batch, _summed(changes))
        self.changes.compact(batch, _summed(self.changes.rows(batch + 1)))
        self.done.add(batch)
        return True

    def current(self) -> DataFrame:
        """The stored mart in its published shape, unordered."""
        totals = _summed(self.changes.rows()).where((F.col("traffic_rows") > 0) | (F.col("spend_rows") > 0))
        return mart.campaign_daily_mart(daily_from_totals(totals))


def _summed(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*MART_KEY).agg(*[F.sum(c).alias(c) for c in TOTALS])

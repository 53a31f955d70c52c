"""Time from last paid click to won lead: tiles, tile bounds and the 90th percentile.

Tiles need each row's position in one global order, or in one order per
channel; ``touchline.operators.rank`` computes those positions without
gathering all rows, or a whole channel, into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.config import DEFAULT_RULES, Rules
from touchline.functions.labels import interval_micros
from touchline.operators.rank import global_rank, grouped_rank, tile_of
from touchline.operators.touch import ATTRIBUTED_SQL

LAG_ORDER = ["days_d", "lead_id", "visit_date"]
CLOSE_ORDER = ["days_to_close", "lead_id", "visitor_id"]
_MICROS_PER_DAY = 86_400_000_000


def lag_rows(attributed: DataFrame, rules: Rules = DEFAULT_RULES,
             by: tuple[str, ...] = ()) -> DataFrame:
    """Won attributed leads with ``days_d`` = lead creation minus click, grouped.

    One row per distinct (``by``..., visit_date, created_at, lead_id,
    days_d); ``amount`` sums the amounts with NULL counted as 0. The won
    filter applies after the lead is chosen, so a visitor whose chosen lead
    is not won contributes none.
    """
    won = attributed.where(F.col("status_id") == rules.won_status)
    grouped = won.groupBy(*by, "visit_date", "created_at", "lead_id").agg(
        F.sum(F.coalesce(F.col("amount"), F.lit(0))).cast("bigint").alias("amount"))
    return grouped.select(
        *by, "visit_date", "created_at", "lead_id",
        (F.col("created_at") - F.col("visit_date")).alias("days_d"),
        "amount",
    )


def lead_lag_deciles(attributed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Lag rows with ``group_ntile`` (1..tiles), unordered; order by ``LAG_ORDER`` to report."""
    ranked = global_rank(lag_rows(attributed, rules), LAG_ORDER)
    return ranked.select(
        "visit_date", "created_at", "lead_id", "days_d", "amount",
        tile_of(F.col("_rank"), F.col("_n"), rules.lag_tiles).alias("group_ntile"),
    )


def lag_order() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in LAG_ORDER]


def lead_lag_decile_bounds(deciles: DataFrame) -> DataFrame:
    """Per tile: number of leads, shortest and longest lag and summed amount."""
    return deciles.groupBy("group_ntile").agg(
        F.count(F.lit(1)).alias("leads"),
        F.min("days_d").alias("min_days_d"),
        F.max("days_d").alias("max_days_d"),
        F.sum("amount").cast("bigint").alias("amount"),
    )


CHANNEL = ("utm_source", "utm_medium")


def lead_lag_by_channel(attributed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Lag tiles per channel: the lag rows of each source and medium split into tiles.

    A channel is the raw source and medium of the last paid click (NULL is a
    channel of its own). Within each channel the lag rows are ordered by
    ``LAG_ORDER`` and split into ``rules.lag_tiles`` near-equal tiles, larger
    first; a channel with fewer rows than tiles gets one tile per row. One
    row per channel and tile: ``leads``, ``min_days_d``, ``max_days_d`` and
    the summed ``amount``, unordered. The tiles of one channel are ranked
    across many tasks, so a channel holding most of the leads is not gathered
    into one.
    """
    ranked = grouped_rank(lag_rows(attributed, rules, CHANNEL), list(CHANNEL), LAG_ORDER)
    tiles = ranked.select(*CHANNEL, "days_d", "amount",
                          tile_of(F.col("_rank"), F.col("_n"), rules.lag_tiles).alias("group_ntile"))
    return tiles.groupBy(*CHANNEL, "group_ntile").agg(
        F.count(F.lit(1)).alias("leads"),
        F.min("days_d").alias("min_days_d"),
        F.max("days_d").alias("max_days_d"),
        F.sum("amount").cast("bigint").alias("amount"),
    )


def lead_lag_by_channel_order() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in (*CHANNEL, "group_ntile")]


def _days(interval: Column) -> Column:
    return interval_micros(interval).cast("double") / float(_MICROS_PER_DAY)


def lead_lag_p90(attributed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row: ``n_leads`` and the exact 90th-percentile lag (a value that occurs).

    ``p90_days_d`` is the smallest lag with at least 90% of lag rows at or
    below it, i.e. the lag at rank ceil(0.9·n); NULL when there are no rows.
    """
    ranked = global_rank(lag_rows(attributed, rules), LAG_ORDER)
    # One aggregate over the ranked rows gives the count and the picked lag;
    # with no rows it still returns one row (0, NULL).
    at_p90 = F.col("_rank") == F.ceil(F.col("_n") * F.lit(0.9))
    out = ranked.agg(F.count(F.lit(1)).alias("n_leads"),
                     F.max(F.when(at_p90, F.col("days_d"))).alias("p90_days_d"))
    return out.select("n_leads", "p90_days_d", _days(F.col("p90_days_d")).alias("p90_days"))


def lead_lag_p90_approx(attributed: DataFrame, rules: Rules = DEFAULT_RULES,
                        accuracy: int = 10_000) -> DataFrame:
    """One row: exact ``n_leads`` and an approximate 90th-percentile lag in days.

    ``percentile_approx`` keeps a mergeable quantile sketch per task, so no
    sort or single-task gather is needed; its rank error is at most
    n/``accuracy`` and the value returned occurs in the data.
    """
    rows = lag_rows(attributed, rules).select(
        interval_micros(F.col("days_d")).alias("lag_us"))
    return rows.agg(
        F.count(F.lit(1)).alias("n_leads"),
        (F.percentile_approx("lag_us", 0.9, accuracy).cast("double")
         / F.lit(float(_MICROS_PER_DAY))).alias("p90_days"),
    )


def click_to_close_deciles(attributed: DataFrame, closings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Won attributed leads with the time from click to final closing, split into tiles.

    ``closed_at`` is the lead's last closing, unless that was before the lead's creation. Rows
    without a closing have no ``days_to_close`` and belong to no tile. Unordered; see
    ``close_order``.
    """
    last = closings.groupBy(F.col("lead_id").alias("closed_lead")).agg(F.max("closed_at").alias("last_closed"))
    won = attributed.where(F.col("status_id") == rules.won_status)
    closed_at = F.when(F.col("last_closed") >= F.col("created_at"), F.col("last_closed"))
    rows = won.join(last, F.col("lead_id") == F.col("closed_lead"), "left").select(
        "visitor_id", "lead_id", "visit_date", closed_at.alias("closed_at"),
        (closed_at - F.col("visit_date")).alias("days_to_close"),
        F.coalesce("amount", F.lit(0)).cast("bigint").alias("amount"))
    ranked = global_rank(rows, CLOSE_ORDER)  # rows without a closing come last
    closed = ranked.agg(F.count("days_to_close")).first()[0]
    tile = F.when(F.col("days_to_close").isNotNull(), tile_of(F.col("_rank"), F.lit(closed), rules.lag_tiles))
    return ranked.select(*rows.columns, tile.alias("group_ntile"))


def close_order() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in CLOSE_ORDER]


_LAG_ROWS_SQL = f"""
WITH attributed AS ({ATTRIBUTED_SQL}),
lag AS (
  SELECT visit_date, created_at, lead_id, created_at - visit_date AS days_d,
         CAST(sum(coalesce(amount, 0)) AS BIGINT) AS amount
  FROM attributed WHERE status_id = 142 GROUP BY visit_date, created_at, lead_id
)"""

_DECILES_CORE_SQL = _LAG_ROWS_SQL + """,
tiles AS (
  SELECT visit_date, created_at, lead_id, days_d, amount,
         CAST(ntile(10) OVER (ORDER BY days_d, lead_id, visit_date) AS BIGINT) AS group_ntile
  FROM lag
)"""

# Reference SQL: lag rows split into ten tiles, in lag order.
LEAD_LAG_DECILES_SQL = _DECILES_CORE_SQL + """
SELECT * FROM tiles ORDER BY days_d, lead_id, visit_date
"""

# Reference SQL: size, lag range and amount of each tile.
LEAD_LAG_DECILE_BOUNDS_SQL = _DECILES_CORE_SQL + """
SELECT group_ntile, count(*) AS leads, min(days_d) AS min_days_d, max(days_d) AS max_days_d,
       CAST(sum(amount) AS BIGINT) AS amount
FROM tiles GROUP BY group_ntile ORDER BY group_ntile
"""

# Reference SQL: lag at rank ceil(0.9 n).
LEAD_LAG_P90_SQL = _LAG_ROWS_SQL + """,
ranked AS (SELECT days_d, row_number() OVER (ORDER BY days_d) AS rn, count(*) OVER () AS n FROM lag),
pick AS (SELECT days_d FROM ranked WHERE rn = CAST(ceil(0.9 * n) AS BIGINT))
SELECT (SELECT count(*) FROM lag) AS n_leads, p.days_d AS p90_days_d,
       epoch(p.days_d) / 86400.0 AS p90_days
FROM (SELECT 1) one LEFT JOIN pick p ON true
"""

# Reference SQL: won leads with their last closing, tiles over those that have one.
CLICK_TO_CLOSE_DECILES_SQL = f"""
WITH won AS (
  SELECT visitor_id, lead_id, visit_date, coalesce(amount, 0) AS amount,
         (SELECT max(c.closed_at) FROM lead_closings c
          WHERE c.lead_id = a.lead_id AND c.closed_at >= a.created_at) AS closed_at
  FROM ({ATTRIBUTED_SQL}) a WHERE status_id = 142
)
SELECT visitor_id, lead_id, visit_date, closed_at, closed_at - visit_date AS days_to_close, amount,
       CASE WHEN closed_at IS NOT NULL THEN
         ntile(10) OVER (PARTITION BY closed_at IS NULL ORDER BY closed_at - visit_date, lead_id, visitor_id)
       END AS group_ntile
FROM won ORDER BY closed_at - visit_date NULLS LAST, lead_id, visitor_id
"""

# Reference SQL: lag tiles per source and medium of the last paid click.
LEAD_LAG_BY_CHANNEL_SQL = f"""
WITH attributed AS ({ATTRIBUTED_SQL}),
lag AS (
  SELECT utm_source, utm_medium, visit_date, created_at, lead_id, created_at - visit_date AS days_d,
         CAST(sum(coalesce(amount, 0)) AS BIGINT) AS amount
  FROM attributed WHERE status_id = 142
  GROUP BY utm_source, utm_medium, visit_date, created_at, lead_id
),
tiles AS (
  SELECT utm_source, utm_medium, days_d, amount,
         CAST(ntile(10) OVER (PARTITION BY utm_source, utm_medium
                              ORDER BY days_d, lead_id, visit_date) AS BIGINT) AS group_ntile
  FROM lag
)
SELECT utm_source, utm_medium, group_ntile, count(*) AS leads, min(days_d) AS min_days_d,
       max(days_d) AS max_days_d, CAST(sum(amount) AS BIGINT) AS amount
FROM tiles GROUP BY utm_source, utm_medium, group_ntile
ORDER BY utm_source ASC NULLS LAST, utm_medium ASC NULLS LAST, group_ntile
"""

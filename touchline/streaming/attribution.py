"""Last-paid-click attribution maintained from streams of visits and leads.

Visits and leads arrive in any order and with any delay, so no watermark can
close a visitor: a click made weeks later still moves the visitor's last paid
click, and a late lead can still be the first one after it. Both streams are
read as one stream of events; each micro-batch is handed to the incremental
``AttributionStore`` (see ``touchline.plans.upsert``), which keeps every
visitor's best paid click and all leads, recomputes only the visitors that
received rows, and writes their rows under the micro-batch id. The stream's checkpoint
records which input files each batch read; a batch replayed after a crash finds itself
finished (or replaces its own rows), so nothing is lost or counted twice. The checkpoint
lies in the store, because the store's batch numbers are the checkpoint's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.config import DEFAULT_RULES, Rules
from touchline.operators.touch import is_paid
from touchline.plans.upsert import AttributionStore
from touchline.sources.tables import LEADS_SCHEMA, SESSIONS_SCHEMA

_VISIT_COLUMNS = ["visitor_id", "visit_date", "source", "medium", "campaign"]
_LEAD_COLUMNS = LEADS_SCHEMA.fieldNames()


def attribution_events(sessions: DataFrame, leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Paid clicks and leads with a visitor id as one frame, tagged by ``_is_click``."""
    clicks = (sessions.where(is_paid(F.col("medium"), rules)).select(*_VISIT_COLUMNS)
              .withColumn("_is_click", F.lit(True)))
    lead_rows = (leads.where(F.col("visitor_id").isNotNull()).select(*_LEAD_COLUMNS)
                 .withColumn("_is_click", F.lit(False)))
    return clicks.unionByName(lead_rows, allowMissingColumns=True)


def split_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The visits and the leads of an event frame, in their input shapes."""
    visits = events.where(F.col("_is_click")).select(
        *[F.col(f.name).cast(f.dataType) if f.name in _VISIT_COLUMNS else F.lit(None).cast(f.dataType).alias(f.name)
          for f in SESSIONS_SCHEMA.fields])
    lead_rows = events.where(~F.col("_is_click")).select(*_LEAD_COLUMNS)
    return visits, lead_rows


def attribution_store(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> AttributionStore:
    return AttributionStore(spark, root, rules)


def start_attribution_stream(spark: SparkSession, sessions_dir: str, leads_dir: str,
                             store_root: str, rules: Rules = DEFAULT_RULES,
                             max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Start the stream from Parquet folders of visits and leads.

    The attribution table is ``attribution_store(spark, store_root).current()``.
    With ``available_now`` the query processes what is present and stops; started again
    on the same store it goes on from there.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    sessions = reader.schema(SESSIONS_SCHEMA).parquet(sessions_dir)
    leads = reader.schema(LEADS_SCHEMA).parquet(leads_dir)
    store = attribution_store(spark, store_root, rules)

    def merge(events: DataFrame, batch_id: int) -> None:
        visits, lead_rows = split_events(events)
        store.apply(batch_id, visits, lead_rows)

    writer = (attribution_events(sessions, leads, rules).writeStream
              .option("checkpointLocation", f"{store_root.rstrip('/')}/checkpoint").foreachBatch(merge))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()

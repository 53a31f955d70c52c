"""Daily channel traffic maintained from the visit stream.

The counts are a streaming aggregation on (channel, medium, campaign label,
day) with no watermark, because a visit however late still counts; the state
holds one counter per group, so it grows with the number of channels, campaigns
and days, not with visits. Each micro-batch emits only the groups whose count
changed ("update" mode) and the sink stores those rows as the batch's own; the table's current
row of a group is its latest. Spark's state store and the checkpoint, which lies beside the
table, make restarts resume exactly where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from touchline.config import DEFAULT_RULES, Rules
from touchline.functions.labels import campaign_label, channel, day_first_label, iso_week
from touchline.sources.batches import BatchTable
from touchline.sources.tables import SESSIONS_SCHEMA

TRAFFIC_KEY = ["utm_source", "utm_medium", "utm_campaign", "visit_date"]

TRAFFIC_SCHEMA = T.StructType([
    T.StructField("utm_source", T.StringType()),
    T.StructField("utm_medium", T.StringType()),
    T.StructField("utm_campaign", T.StringType()),
    T.StructField("visit_date", T.StringType()),
    T.StructField("visit_week", T.LongType()),
    T.StructField("visit_month", T.LongType()),
    T.StructField("count_visitor", T.LongType()),
])


def traffic_counts(sessions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Running visit counts per channel, medium, campaign label and day (stream or batch)."""
    labelled = sessions.select(
        channel(F.col("source"), rules).alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        campaign_label(F.col("campaign"), rules).alias("utm_campaign"),
        F.to_date("visit_date").alias("day"),
        "visitor_id")
    counts = labelled.groupBy("utm_source", "utm_medium", "utm_campaign", "day").agg(
        F.count("visitor_id").alias("count_visitor"))
    return counts.select(
        "utm_source", "utm_medium", "utm_campaign",
        day_first_label(F.col("day")).alias("visit_date"),
        iso_week(F.col("day")).alias("visit_week"),
        F.month("day").cast("bigint").alias("visit_month"),
        "count_visitor")


def traffic_table(spark: SparkSession, root: str) -> BatchTable:
    """The table that a traffic stream keeps under ``root``."""
    return BatchTable(spark, f"{root.rstrip('/')}/table", TRAFFIC_SCHEMA, TRAFFIC_KEY)


def _store_batch(table: BatchTable):
    def store(updates: DataFrame, batch_id: int) -> None:
        table.write(batch_id, updates)
        table.compact(batch_id)
    return store


def start_traffic_stream(spark: SparkSession, sessions_dir: str, root: str,
                         rules: Rules = DEFAULT_RULES, max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start the traffic stream over a Parquet folder of visits; read it by ``traffic_table(spark, root).read()``."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    sessions = reader.schema(SESSIONS_SCHEMA).parquet(sessions_dir)
    writer = (traffic_counts(sessions, rules).writeStream.outputMode("update")
              .option("checkpointLocation", f"{root.rstrip('/')}/checkpoint")
              .foreachBatch(_store_batch(traffic_table(spark, root))))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()

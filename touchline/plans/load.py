"""Loading raw deliveries into clean attribution inputs.

Trackers fire twice and exports are delivered again, so each feed is stored with every row once.
Rows that attribution can't use are set aside in a quarantine table with their values unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.session import work_dir
from touchline.sources import tables
from touchline.sources.versioned import VersionedTable

QUARANTINE = "quarantine"


def _usable(feed: str) -> Column:
    if feed in tables.AD_PLATFORMS.values():
        return F.coalesce(F.col("daily_spent") >= 0, F.lit(True))
    return F.col("visitor_id").isNotNull()


def _write_next(spark: SparkSession, root: str, rows: DataFrame) -> None:
    table = VersionedTable(spark, root, rows.schema, [])
    latest = table.latest_version()
    table.write(0 if latest is None else latest + 1, rows)


def attribution_input_load(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Stores the four feeds under ``store`` and returns what became of their rows.

    Each feed has a table ``<store>/<feed>`` and one ``<store>/quarantine/<feed>``; a run writes a new
    version of both, so running it again changes nothing for readers of the latest version. Without
    ``store`` the tables go to a new folder of the shared working folder.

    Returns ``feed, rows_read, repeats, quarantined, loaded`` for every feed, also for an empty one.
    """
    store = (store or work_dir(spark, "attribution_inputs")).rstrip("/")
    counts = []
    for feed in ("sessions", "leads", *tables.AD_PLATFORMS.values()):
        rows = tables.read_table(spark, tables_dir, feed)
        once = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies")).withColumn("usable", _usable(feed))
        staged = work_dir(spark, "attribution_inputs_staging")
        once.write.parquet(staged)
        once = spark.read.schema(once.schema).parquet(staged)
        _write_next(spark, f"{store}/{feed}", once.where("usable").select(*rows.columns))
        _write_next(spark, f"{store}/{QUARANTINE}/{feed}", once.where("NOT usable").select(*rows.columns))
        found = once.agg(F.coalesce(F.sum("copies"), F.lit(0)), F.count(F.lit(1)), F.count_if("usable")).first()
        counts.append((feed, found[0], found[0] - found[1], found[1] - found[2], found[2]))
    return spark.createDataFrame(
        counts, "feed string, rows_read bigint, repeats bigint, quarantined bigint, loaded bigint")


# Reference SQL: row counts of each feed before and after removing repeats.
ATTRIBUTION_INPUT_LOAD_SQL = " UNION ALL ".join(f"""
SELECT '{feed}' AS feed, (SELECT count(*) FROM {feed}) AS rows_read,
       (SELECT count(*) FROM {feed}) - count(*) AS repeats,
       count(*) FILTER (WHERE {bad}) AS quarantined, count(*) - count(*) FILTER (WHERE {bad}) AS loaded
FROM (SELECT DISTINCT * FROM {feed})""" for feed, bad in {
    "sessions": "visitor_id IS NULL", "leads": "visitor_id IS NULL",
    "vk_ads": "daily_spent < 0", "ya_ads": "daily_spent < 0"}.items())

"""Declared schemas and typed readers of the input tables.

Tables are read with a declared, all-nullable schema (never inferred), so a
column that changes type upstream fails loudly instead of silently changing
results. Values are returned unchanged: no trimming, case folding or Unicode
normalisation, and timestamps stay zone-less with their microseconds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SESSIONS_SCHEMA = T.StructType([
    T.StructField("visitor_id", T.StringType()),
    T.StructField("visit_date", T.TimestampNTZType()),
    T.StructField("landing_page", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("medium", T.StringType()),
    T.StructField("campaign", T.StringType()),
])

LEADS_SCHEMA = T.StructType([
    T.StructField("lead_id", T.StringType()),
    T.StructField("visitor_id", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("amount", T.LongType()),
    T.StructField("closing_reason", T.StringType()),
    T.StructField("status_id", T.IntegerType()),
])

ADS_SCHEMA = T.StructType([
    T.StructField("campaign_date", T.DateType()),
    T.StructField("utm_source", T.StringType()),
    T.StructField("utm_medium", T.StringType()),
    T.StructField("utm_campaign", T.StringType()),
    T.StructField("daily_spent", T.LongType()),
    T.StructField("ad_id", T.LongType()),
])

APP_VISITS_SCHEMA = T.StructType([
    T.StructField("visitor_id", T.StringType()),
    T.StructField("visit_date", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("medium", T.StringType()),
    T.StructField("campaign", T.StringType()),
])

LEAD_CLOSINGS_SCHEMA = T.StructType([
    T.StructField("lead_id", T.StringType()),
    T.StructField("closed_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "sessions": SESSIONS_SCHEMA,
    "leads": LEADS_SCHEMA,
    "vk_ads": ADS_SCHEMA,
    "ya_ads": ADS_SCHEMA,
    "app_visits": APP_VISITS_SCHEMA,
    "lead_closings": LEAD_CLOSINGS_SCHEMA,
}

# Spend tables by the platform they report; the platform is the table a row
# comes from, not the row's utm_source.
AD_PLATFORMS = {"vk": "vk_ads", "yandex": "ya_ads"}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sessions")


def read_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "leads")


def read_vk_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vk_ads")


def read_ya_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ya_ads")


@dataclass(frozen=True)
class Tables:
    """The four inputs of the attribution model."""

    sessions: DataFrame
    leads: DataFrame
    ads: dict[str, DataFrame]

    @property
    def vk_ads(self) -> DataFrame:
        return self.ads["vk"]

    @property
    def ya_ads(self) -> DataFrame:
        return self.ads["yandex"]


def load_tables(spark: SparkSession, tables_dir: str) -> Tables:
    """Read all four inputs from ``tables_dir`` (one Parquet folder or file each)."""
    return Tables(
        sessions=read_sessions(spark, tables_dir),
        leads=read_leads(spark, tables_dir),
        ads={platform: read_table(spark, tables_dir, name)
             for platform, name in AD_PLATFORMS.items()},
    )

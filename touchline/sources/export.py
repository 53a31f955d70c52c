"""CSV reports: header line, UTF-8 text, empty fields for NULL, millisecond timestamps.

Spark's CSV writer trims leading and trailing spaces by default; reports keep
text exactly as computed, so trimming is switched off in both directions. An
empty string is written as an empty field, the same as NULL, so it reads back
as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": "",
    # Only this ends a row, so text keeps its own line breaks.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` as a CSV folder at ``path`` (a new path; existing data is never replaced).

    ``single_file`` gathers the rows into one file; use it only for bounded
    reports such as a top-k export.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**_CSV_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV report folder back with its declared schema (no inference)."""
    return spark.read.schema(schema).options(**_CSV_OPTIONS, multiLine="true").csv(path)

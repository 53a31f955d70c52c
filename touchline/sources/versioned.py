"""A published Parquet table kept as whole, numbered versions.

Readers of a report must never see it half written. The table is a folder of versions: version ``n`` is written into a fresh
attempt folder ``v=<n>.<attempt>``; Spark's job committer writes ``_SUCCESS``
only when every task has committed, so a version exists once that marker
does. Readers take the highest committed version. A retried version writes
a new attempt folder, never touching earlier files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class VersionedTable:
    """Numbered snapshots of one table under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = keys

    def _fs(self, path: str | None = None):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(path or self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def committed(self) -> dict[int, str]:
        """Committed versions and the folder holding each."""
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return {}
        found: dict[int, str] = {}
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if not name.startswith("v="):
                continue
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                number = int(name[2:].split(".")[0])
                found.setdefault(number, status.getPath().toString())
        return found

    def latest_version(self) -> int | None:
        versions = self.committed()
        return max(versions) if versions else None

    def read(self, version: int | None = None) -> DataFrame:
        """Rows of ``version`` (default: the latest); an empty frame before the first."""
        versions = self.committed()
        if version is None and versions:
            version = max(versions)
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(versions[version])

    def write(self, version: int, rows: DataFrame) -> str:
        """Commit ``rows`` as ``version`` in a fresh attempt folder."""
        path = f"{self.root}/v={version:012d}.{uuid.uuid4().hex[:12]}"
        rows.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(path)
        return path

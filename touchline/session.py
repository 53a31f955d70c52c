"""Session settings and the shared working folder of a job.

``recommended_conf`` lists the settings the jobs are tuned for: adaptive
execution (partition coalescing, skew splitting of joins), UTC session time
and a shuffle width. ``work_dir`` gives the shared folder where jobs write
their tables and checkpoints: the cluster's ``spark.checkpoint.dir`` when it
is set, otherwise a folder under the SQL warehouse, which is then also
registered as the checkpoint folder.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def recommended_conf(shuffle_partitions: int = 200) -> dict[str, str]:
    """Settings for the attribution jobs; size ``shuffle_partitions`` to the data."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.ui.enabled": "false",
        # Streaming state (one counter per traffic group) kept off-heap and spillable.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def build_session(master: str | None = None, shuffle_partitions: int = 200,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with ``recommended_conf`` applied."""
    builder = SparkSession.builder.appName("touchline")
    if master:
        builder = builder.master(master)
    conf = recommended_conf(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; one under the SQL warehouse is registered if none is set.

    Executors must all see the folder. On a cluster a warehouse on a local disk
    is not shared, so falling back to it there raises ``ValueError``.
    """
    context = spark.sparkContext
    folder = spark.conf.get(_CHECKPOINT_KEY, None) or context.getCheckpointDir()
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        scheme = warehouse.partition(":/")[0] if ":/" in warehouse else _default_scheme(spark)
        if scheme == "file" and not context.master.startswith("local["):
            raise ValueError(
                f"set {_CHECKPOINT_KEY} to a folder that all executors share: "
                f"the SQL warehouse {warehouse} is on a local disk")
        folder = f"{warehouse}/_touchline_checkpoints"
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def _default_scheme(spark: SparkSession) -> str:
    """Scheme of paths written without one (Hadoop's default file system)."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return conf.get("fs.defaultFS", "file:///").partition(":")[0]


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared checkpoint folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_dir(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:12]}"

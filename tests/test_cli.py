"""The command line runs a report job and writes its rows."""

from __future__ import annotations

import uuid

from touchline.__main__ import main, report_jobs
from touchline.session import checkpoint_dir


def test_every_job_is_listed():
    names = set(report_jobs())
    assert {"last_paid_click", "campaign_daily_mart", "channel_payback", "dashboard_refresh",
            "lead_lag_deciles", "spend_by_platform"} <= names


def test_report_writes_parquet(spark, sf0001):
    out = f"{checkpoint_dir(spark)}/cli-{uuid.uuid4().hex}"
    main(["--shuffle-partitions", "8", "report", "spend_by_platform", "--tables", sf0001, "--out", out])
    row = spark.read.parquet(out).collect()[0]
    assert row.total_costs == row.cost_vk + row.cost_yandex

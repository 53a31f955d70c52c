"""Typed inputs, CSV exports and stores on fixed rows made up for the test."""

from __future__ import annotations

import datetime as dt
import shutil
import subprocess
import sys
from pathlib import Path

import pytest

from touchline.plans import jobs
from touchline.plans.upsert import MartRefresh
from touchline.sources.export import read_csv, write_csv
from touchline.sources.tables import ADS_SCHEMA, LEADS_SCHEMA, SESSIONS_SCHEMA, load_tables
from touchline.streaming.traffic import start_traffic_stream, traffic_table

AT = dt.datetime(2024, 1, 2, 3, 4, 5, 678901)
VISITS = [("v1", AT, "/a?x=1", " VK ", "cpc", "весна "), (None, AT, None, None, None, None),
          ("v2", AT.replace(hour=9), "/", "vk", "cpc", "b")]
LEADS = [("10", "v1", AT.replace(hour=4), 500, "Успешно реализовано", 143), ("11", None, AT, None, None, 1)]
SPEND = [(AT.date(), "vk ", "cpc", None, 7, 1), (AT.date(), "vk", "cpc", "b", 0, 2)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("fixed")
    for name, rows, schema in (("sessions", VISITS, SESSIONS_SCHEMA), ("leads", LEADS, LEADS_SCHEMA),
                               ("vk_ads", SPEND, ADS_SCHEMA), ("ya_ads", SPEND[:1], ADS_SCHEMA)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_scans_return_values_unchanged(spark, folder):
    for job, rows in ((jobs.scan_sessions, VISITS), (jobs.scan_leads, LEADS), (jobs.scan_vk_ads, SPEND),
                      (jobs.scan_ya_ads, SPEND[:1])):
        assert sorted(map(tuple, job(spark, folder).collect()), key=repr) == sorted(rows, key=repr)


def exported(spark, job, folder, monkeypatch, tmp_path) -> tuple[list[tuple], list[str]]:
    monkeypatch.setattr(jobs, "work_dir", lambda _, name: str(tmp_path / name))
    rows = [tuple(r) for r in job(spark, folder).collect()]
    files = list(tmp_path.glob("*/part-*.csv"))
    assert len(files) == 1
    return rows, files[0].read_text(encoding="utf-8").splitlines()


def test_attribution_export(spark, folder, monkeypatch, tmp_path):
    rows, lines = exported(spark, jobs.last_paid_click_top10, folder, monkeypatch, tmp_path)
    assert [r[0] for r in rows] == ["v1", "v2"]
    assert lines == ["visitor_id,visit_date,utm_source,utm_medium,utm_campaign,lead_id,created_at,amount,closing_reason,status_id",
                     "v1,2024-01-02 03:04:05.678, VK ,cpc,весна ,10,2024-01-02 04:04:05.678,500,Успешно реализовано,143",
                     "v2,2024-01-02 09:04:05.678,vk,cpc,b,,,,,"]


def test_mart_export(spark, folder, monkeypatch, tmp_path):
    rows, lines = exported(spark, jobs.campaign_daily_mart_top15, folder, monkeypatch, tmp_path)
    expected = {("2024-01-02", " VK ", "cpc", "весна ", 1, None, 1, 1, 500), ("2024-01-02", "vk", "cpc", "b", 1, 0, 0, 0, None),
                ("2024-01-02", "vk ", "cpc", None, None, 14, None, None, None)}
    columns = lines[0].split(",")
    order = ["visit_date", "utm_source", "utm_medium", "utm_campaign", "visitors_count", "total_cost", "leads_count",
             "purchases_count", "revenue"]
    assert {tuple(r[columns.index(c)] for c in order) for r in rows} == expected and len(lines) == 4
    assert rows[0][columns.index("revenue")] == 500


def test_csv_keeps_line_breaks(spark, tmp_path):
    rows = [(i, text) for i, text in enumerate(["a\nb", "a\rb", "a\r\nb", "\n", ' "q", ', "plain"])]
    table = spark.createDataFrame(rows, "i int, text string")
    back = read_csv(spark, write_csv(table, str(tmp_path / "out")), table.schema)
    assert sorted(map(tuple, back.collect())) == rows


def test_a_late_batch_number_is_refused(spark, folder, tmp_path):
    refresh = MartRefresh(spark, str(tmp_path / "store"))
    tables = load_tables(spark, folder)
    assert refresh.apply(2, tables) and not refresh.apply(2, tables)
    with pytest.raises(ValueError, match="batch 1 comes after batch 2"):
        refresh.apply(1, tables)


def test_traffic_stream_restarts_after_a_crash(spark, folder, tmp_path):
    visits, store = str(tmp_path / "visits"), str(tmp_path / "store")

    def arrive_and_run(root: str) -> int:
        spark.createDataFrame(VISITS, SESSIONS_SCHEMA).coalesce(1).write.mode("append").parquet(visits)
        start_traffic_stream(spark, visits, root).awaitTermination()
        return sum(r.count_visitor for r in traffic_table(spark, root).read().collect())

    assert [arrive_and_run(store), arrive_and_run(store)] == [2, 4]
    # A crash after the table was written and before the stream noted the batch as done.
    crashed = str(tmp_path / "crashed")
    shutil.copytree(store, crashed, ignore=lambda at, names:
                    ["1", ".1.crc"] if Path(at).name == "commits" else [])
    assert arrive_and_run(crashed) == 6


def test_jobs_run_without_a_checkpoint_setting(folder, tmp_path):
    code = f"""
from touchline.plans import jobs
from touchline.session import build_session
spark = build_session("local[2]", 2, {{"spark.sql.warehouse.dir": {str(tmp_path / 'warehouse')!r}}})
print("rows", jobs.campaign_daily_mart(spark, {folder!r}).count())
"""
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=300,
                          cwd=Path(__file__).parent.parent)
    assert "rows 3" in done.stdout, done.stderr[-2000:]

"""The one-run dashboard refresh: every report written, the same with or without concurrent writes."""

from __future__ import annotations

from touchline.plans import refresh

from .conftest import assert_same, rows_of


def test_concurrent_and_sequential_refresh_write_the_same_reports(spark, sf001, tmp_path):
    together = refresh.dashboard_refresh(spark, sf001, str(tmp_path / "together"), parallel_jobs=4).collect()
    one_by_one = refresh.dashboard_refresh(spark, sf001, str(tmp_path / "one_by_one"), parallel_jobs=1).collect()
    assert [(r.report, r.rows) for r in together] == [(r.report, r.rows) for r in one_by_one]
    assert len(together) == 13 and all(r.rows > 0 for r in together)
    for a, b in zip(together, one_by_one):
        assert_same(rows_of(spark.read.parquet(a.path)), rows_of(spark.read.parquet(b.path)))

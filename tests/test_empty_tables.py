"""Every report job over input tables with no rows: no failure, and the mart still publishes."""

from __future__ import annotations

import pytest

from touchline.__main__ import report_jobs
from touchline.plans import jobs

from .conftest import TABLES


@pytest.fixture(scope="module")
def empty_dir(spark, sf0001, tmp_path_factory):
    root = tmp_path_factory.mktemp("empty_tables")
    for name in TABLES:
        spark.read.parquet(f"{sf0001}/{name}.parquet").where("false").write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.mark.parametrize("name", sorted(report_jobs()))
def test_every_report_runs_on_empty_tables(spark, empty_dir, name):
    report_jobs()[name](spark, empty_dir).collect()


def test_empty_mart_reconciles_and_publishes(spark, empty_dir):
    row = jobs.mart_reconciliation(spark, empty_dir).collect()[0]
    assert (row.mart_visitors, row.attributed_visitors, row.all_match) == (None, 0, True)

"""CSV reports round-trip exactly: Cyrillic, spacing, NULLs and milliseconds."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import types as T

from touchline.session import checkpoint_dir
from touchline.sources.export import read_csv, write_csv

SCHEMA = T.StructType([
    T.StructField("reason", T.StringType()),
    T.StructField("at", T.TimestampNTZType()),
    T.StructField("amount", T.LongType()),
])

# Made-up report rows.
ROWS = [
    ("Успешно реализовано", dt.datetime(2024, 1, 2, 3, 4, 5, 678000), 10),
    (" Успешная продажа ", dt.datetime(2024, 1, 2, 3, 4, 5), None),
    ("Не целевой, \"дорого\"", None, 0),
    (None, dt.datetime(2023, 12, 31, 23, 59, 59, 1000), -5),
]


def test_round_trip_keeps_values(spark):
    path = f"{checkpoint_dir(spark)}/csv-test-{uuid.uuid4().hex}"
    write_csv(spark.createDataFrame(ROWS, SCHEMA), path)
    back = [tuple(r) for r in read_csv(spark, path, SCHEMA).collect()]
    assert sorted(back, key=repr) == sorted(ROWS, key=repr)


def test_single_file_export_has_header_and_empty_nulls(spark):
    path = f"{checkpoint_dir(spark)}/csv-test-{uuid.uuid4().hex}"
    write_csv(spark.createDataFrame(ROWS, SCHEMA), path, single_file=True)
    files = [f for f in spark.sparkContext.wholeTextFiles(path).collect() if f[0].endswith(".csv")]
    assert len(files) == 1
    lines = files[0][1].splitlines()
    assert lines[0] == "reason,at,amount"
    assert lines[1] == "Успешно реализовано,2024-01-02 03:04:05.678,10"
    assert lines[2] == " Успешная продажа ,2024-01-02 03:04:05.000,"
    assert lines[4] == ",2023-12-31 23:59:59.001,-5"

"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.session import work_dir

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
_BATCH_ROWS = ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize")
#: The ASCII white space characters between words.
WHITE_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"


def stored(df: DataFrame, job: str, batch_rows: int | None = None) -> DataFrame:
    """``df`` computed once and written as Parquet to a new folder that all executors share.

    Later reads survive the loss of executors, start from the written rows and
    know their true size. While ``df`` is computed, Parquet readers and Python workers take ``batch_rows``
    rows at a time, by default as many as the session says; wide rows need less memory with few.
    """
    conf, path = df.sparkSession.conf, work_dir(df.sparkSession, job)
    usual = {key: conf.get(key) for key in _BATCH_ROWS}
    for key, rows in usual.items():
        conf.set(key, str(batch_rows or rows))
    try:
        df.write.parquet(path)
    finally:
        for key, rows in usual.items():
            conf.set(key, rows)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_name(name: str, *frames: DataFrame) -> str:
    """``name``, with underscores in front until no column of ``frames`` has it."""
    taken = {c.lower() for f in frames for c in f.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def check_new(name: str | None, docs: DataFrame) -> None:
    """Refuses a name for a new column that ``docs`` has already."""
    if name and fresh_name(name, docs) != name:
        raise ValueError(f"the rows already have a column {name}")


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether ``key``, written as text, falls into ``fold`` of ``folds`` by CRC-32 (NULL: false)."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))


def text_groups(batch: pa.RecordBatch, column: int, chars: int = 400_000) -> Iterator[tuple[int, list]]:
    """The texts of a batch in groups of about ``chars`` characters, each with its first row.

    A text longer than that forms a group with the texts before it; no text is cut.
    """
    start, group, size = 0, [], 0
    for row, text in enumerate(batch.column(column).to_pylist()):
        group.append(text)
        size += len(text or "")
        if size >= chars:
            yield start, group
            start, group, size = row + 1, [], 0
    if group:
        yield start, group

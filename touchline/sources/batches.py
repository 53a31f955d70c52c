"""Tables that grow by numbered batches and keep one current row per key.

Each batch is one Parquet partition, written with dynamic partition overwrite: a batch that is
run again after a failure replaces its own rows and nothing else. A batch holds only the rows
that it changes, so a small batch writes little however large the table is. The current row of
a key is the one of its latest batch.

Now and then the state so far is written as a partition of its own, from which later reads
start; batches before it then cost nothing any more.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Partition columns: the batch, and whether the partition holds the whole state after it.
BATCH, WHOLE = "_batch", "_whole"
#: A whole state follows every so many batches.
WHOLE_EVERY = 50


class BatchTable:
    """Rows of ``schema`` under ``root``, by batch."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = keys

    def _stored(self) -> DataFrame:
        parts = [T.StructField(WHOLE, T.IntegerType()), T.StructField(BATCH, T.LongType())]
        schema = T.StructType([*self.schema.fields, *parts])
        try:
            return self.spark.read.schema(schema).parquet(self.root)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def write(self, batch: int, rows: DataFrame, whole: bool = False) -> None:
        """Store ``rows`` as those of ``batch``, in place of any that it had."""
        (rows.select(*self.schema.fieldNames(), F.lit(int(whole)).alias(WHOLE), F.lit(batch).cast("long").alias(BATCH))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(WHOLE, BATCH).parquet(self.root))

    def batch(self, batch: int) -> DataFrame:
        """The rows that ``batch`` itself wrote."""
        return self._stored().where((F.col(WHOLE) == 0) & (F.col(BATCH) == batch)).select(*self.schema.fieldNames())

    def rows(self, before: int | None = None) -> DataFrame:
        """Rows of all batches (below ``before``) since the last whole state, with their batch number."""
        stored = self._stored()
        if before is not None:
            stored = stored.where(F.col(BATCH) < before)
        start = stored.where(F.col(WHOLE) == 1).agg(F.max(BATCH)).first()[0]
        if start is None:
            return stored.drop(WHOLE)
        return stored.where(((F.col(WHOLE) == 1) & (F.col(BATCH) == start))
                            | ((F.col(WHOLE) == 0) & (F.col(BATCH) > start))).drop(WHOLE)

    def newest(self, rows: DataFrame) -> DataFrame:
        """The row of each key's latest batch among ``rows``."""
        columns = self.schema.fieldNames()
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*columns), BATCH).alias("_row"))
        return latest.select(*[F.col(f"_row.{c}").alias(c) for c in columns])

    def read(self) -> DataFrame:
        """The current row of every key."""
        return self.newest(self.rows())

    def compact(self, batch: int, state: DataFrame | None = None) -> None:
        """After every ``WHOLE_EVERY``-th batch, store the whole state, by default the current rows."""
        if batch and batch % WHOLE_EVERY == 0:
            self.write(batch, state if state is not None else self.newest(self.rows(batch + 1)), whole=True)


class BatchLog:
    """Which batches a store has taken in completely."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = BatchTable(spark, root, T.StructType([T.StructField("done", T.LongType())]), ["done"])

    def is_new(self, batch: int) -> bool:
        """Whether ``batch`` is still to be applied; an older one that was left out can't be any more.

        Later batches were computed without its rows: that raises ``ValueError``.
        """
        known = F.max(F.col("done") == batch), F.max("done")
        found, latest = self.table.rows().agg(*known).first()
        if latest is not None and not found and batch < latest:
            raise ValueError(f"batch {batch} comes after batch {latest} of {self.table.root}; "
                             "give its rows the next free number")
        return not found

    def add(self, batch: int) -> None:
        self.table.write(batch, self.table.spark.range(1).select(F.lit(batch).cast("long").alias("done")))

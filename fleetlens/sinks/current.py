"""Tables that keep the newest row per key, as plain Parquet folders.

Every batch is appended, reduced to its newest row per key, and reading picks
the newest row per key of all batches.  So batches may come in any order, and a
batch that is written again after a stop, whole or in part, changes nothing:
there is no log to repair and no file to replace.  A merge writes no more rows
than its batch has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from fleetlens.functions.times import utc_month
from fleetlens.operators.state import latest_per_key


class CurrentTable:
    """``keys`` identify a row; among rows of one key, the greatest ``order``
    tuple wins.  With ``month_of``, a timestamp column that all copies of a key
    share, the folder is partitioned by its UTC month, and months can be read alone."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str],
                 order: Sequence[str], month_of: str | None = None):
        self.spark, self.path, self.schema = spark, path, schema
        self.keys, self.order, self.month_of = list(keys), list(order), month_of

    def merge(self, batch: DataFrame) -> None:
        rows = latest_per_key(batch.select(*self.schema.fieldNames()), self.keys, self.order)
        if self.month_of:
            # One file per month and batch; only a month with much data is split.
            rows.withColumn("month", utc_month(F.col(self.month_of))).hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(self.path)
        else:
            rows.write.mode("append").parquet(self.path)

    def merge_new(self, batch: DataFrame) -> None:
        """Merge only rows whose key is not stored yet, for rows that never change.  Of the stored ones only
        the keys are read, and with ``month_of`` only those of the batch's months."""
        months = [row[0] for row in batch.select(utc_month(F.col(self.month_of))).distinct().collect()] if self.month_of else None
        self.merge(batch.join(self.read(months).select(*self.keys), self.keys, "left_anti"))

    def read(self, months: Sequence | None = None) -> DataFrame:
        """The newest row per key; of these ``months`` only, if given."""
        try:
            rows = self.spark.read.schema(self.schema).parquet(self.path)
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.schema)
        if months is not None and "month" in rows.columns:
            rows = rows.filter(F.col("month").isin(list(months)))
        return latest_per_key(rows.select(*self.schema.fieldNames()), self.keys, self.order)

    def compact_to(self, path: str) -> CurrentTable:
        """Write only the newest rows to a new folder, and return the table
        there.  The old folder stays, for readers that still use it."""
        compact = CurrentTable(self.spark, path, self.schema, self.keys, self.order, self.month_of)
        compact.merge(self.read())
        return compact

"""Writing result tables and reading them back.

A written table cuts the plan's lineage: later steps read the stored rows
instead of recomputing them, and a lost executor only costs the tasks that
read from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the stored rows."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

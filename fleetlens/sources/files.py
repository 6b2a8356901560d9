"""Reading release files and digest files straight from folders.

``artifact_files`` and ``artifact_digests`` are file listings stored as
tables.  These readers build the same two tables from folders with Spark's
``binaryFile`` and whole-text readers, so the jobs can run on a mirror's
storage directly.

Spark's file readers skip names starting with ``.`` or ``_`` and files of
zero bytes, even when such paths are given explicitly.  These readers suit
folders known to hold neither; ``fleetlens.sources.folders`` lists every file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.digests import DIGEST_SUFFIX


def release_files(spark: SparkSession, folder: str, pattern: str = "*.zip") -> DataFrame:
    """(path, modification_time, length, content) for every matching file below ``folder``."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", pattern).load(folder)
            .select("path", "modificationTime", "length", "content")
            .withColumnRenamed("modificationTime", "modification_time"))


def digest_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, modification_time, body) for every ``.dgst`` file below ``folder``,
    each read whole."""
    return (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", f"*{DIGEST_SUFFIX}")
            .text(folder, wholetext=True)
            .select(F.col("_metadata.file_path").alias("path"),
                    F.col("_metadata.file_modification_time").alias("modification_time"),
                    F.col("value").alias("body")))

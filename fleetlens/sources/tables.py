"""Declared schemas and readers for the audit's input tables.

Every job reads its input through these readers, so the column types are
fixed up front instead of inferred, and Catalyst can prune columns and push
filters straight into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

API_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("product", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("raw", T.StringType()),
])

HOST_REPORTS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("host_id", T.LongType()),
    T.StructField("reported_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("hostname", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("machine", T.StringType()),
    T.StructField("cpu_features", T.StringType()),
    T.StructField("has_os_release", T.BooleanType()),
    T.StructField("in_container", T.BooleanType()),
    T.StructField("has_systemctl", T.BooleanType()),
    T.StructField("systemd_init", T.BooleanType()),
    T.StructField("package_managers", T.ArrayType(T.StringType())),
    T.StructField("tools", T.ArrayType(T.StringType())),
])

INSTALL_REPORTS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("host_id", T.LongType()),
    T.StructField("product", T.StringType()),
    T.StructField("reported_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("version_banner", T.StringType()),
    T.StructField("pinned_version", T.StringType()),
    T.StructField("force", T.BooleanType()),
    T.StructField("unit_installed", T.BooleanType()),
    T.StructField("service_running", T.BooleanType()),
    T.StructField("skip_geo_data", T.BooleanType()),
    T.StructField("config_dir", T.StringType()),
])

ARTIFACT_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

ARTIFACT_DIGESTS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# Whole mirror folders are listed like release archives.
MIRROR_FILES = ARTIFACT_FILES

SCHEMAS = {
    "api_responses": API_RESPONSES,
    "host_reports": HOST_REPORTS,
    "install_reports": INSTALL_REPORTS,
    "artifact_files": ARTIFACT_FILES,
    "artifact_digests": ARTIFACT_DIGESTS,
    "mirror_files": MIRROR_FILES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table stored as ``<folder>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a stream of newly arriving Parquet files.

    The table may be a folder of Parquet files that grows as data lands or
    a single file; files are picked up in modification-time order.
    """
    return stream_path(spark, f"{table_path(folder, name)}*", name, max_files_per_trigger)


def stream_path(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files of table ``name`` landing under ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def api_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_responses")


def host_reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "host_reports")


def install_reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "install_reports")


def artifact_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "artifact_files")


def artifact_digests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "artifact_digests")


def mirror_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "mirror_files")

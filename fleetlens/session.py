"""Session helpers: a tuned builder and the shared folder for lineage cuts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: UTC for day and hour buckets, adaptive
# execution for runtime join selection and skew splitting, Arrow batches
# bounded in bytes because a single release archive can be tens of megabytes,
# and RocksDB for streaming state (deduplication keys, open windows), which
# keeps large state off the JVM heap.
DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "fleetlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names for checkpoints.

    On a cluster ``spark.checkpoint.dir`` must point at shared storage. Only a
    local-mode session without the setting (tests, a laptop) gets a fresh
    private folder, which is then registered as the checkpoint directory.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stateful jobs")
    root = tempfile.mkdtemp(prefix="fleetlens-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"

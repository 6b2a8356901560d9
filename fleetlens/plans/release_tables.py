"""The releases table and the latest-release table, kept current by batches
of captures.  A batch that is merged again, after a stop between the two tables
or at any other point, changes neither."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import releases
from fleetlens.sinks.current import CurrentTable
from fleetlens.streaming.jobs import latest_table, releases_table


class ReleaseTables:
    def __init__(self, spark: SparkSession, root: str):
        self.releases: CurrentTable = releases_table(spark, f"{root.rstrip('/')}/releases")
        self.latest: CurrentTable = latest_table(spark, f"{root.rstrip('/')}/latest")

    def merge(self, captures: DataFrame) -> None:
        """Add a batch of raw captures (rows of api_responses).  Each capture is stored once."""
        parsed = releases.classify_captures(captures).select(*releases.RELEASE_COLUMNS).persist()
        self.releases.merge_new(parsed)
        self.latest.merge(releases.latest_releases(parsed))
        parsed.unpersist()

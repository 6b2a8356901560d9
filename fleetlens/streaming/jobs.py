"""Structured Streaming versions of the audit jobs.

Every job reads its input as a stream of Parquet files landing in a folder
and keeps a result table current.  Each micro-batch is merged into tables that
keep the newest row per key (``fleetlens.sinks.current``).  Spark's checkpoint
says which files were handled; a micro-batch that runs again after a stop merges
the same rows again, which changes nothing.  What has to be remembered lies in
these tables, not in streaming state, so a row counts however late it lands; only
``fetch_health`` keeps state, which is bounded.

Each job returns the started ``StreamingQuery``; the matching ``read_*`` or
``*_table`` function gives the result table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions import digests
from fleetlens.functions.times import utc_hour_start
from fleetlens.operators import artifacts, installs, platforms, releases
from fleetlens.sinks.current import CurrentTable
from fleetlens.sources import tables

# A capture is on time for its fetch hour when it lands within this long
# after the hour starts.
ON_TIME_WITHIN = "INTERVAL 2 HOURS"


@dataclass(frozen=True)
class Trigger:
    """How a job runs: ``available_now`` drains what has landed and stops;
    otherwise it polls every ``processing_time``."""
    available_now: bool = True
    processing_time: str = "1 minute"

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.processing_time)


def _start(rows: DataFrame, merge: Callable[[DataFrame, int], None], root: str, trigger: Trigger) -> StreamingQuery:
    """Run ``merge`` for every micro-batch, from the checkpoint of ``root`` on."""
    return trigger.apply(rows.writeStream.foreachBatch(merge).option("checkpointLocation", f"{_base(root)}/_checkpoint")).start()


def _base(root: str) -> str:
    return root.rstrip("/")


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields])


# Results that are decided anew replace older ones: those of a later
# micro-batch, or of a later run of the same one.
_DECIDED = [("epoch", T.LongType()), ("decided_at", T.TimestampType())]
_DECIDED_ORDER = [name for name, _ in _DECIDED]


def _decided(rows: DataFrame, epoch: int) -> DataFrame:
    return rows.withColumn("epoch", F.lit(epoch).cast("long")).withColumn("decided_at", F.current_timestamp())


# -- release extraction --------------------------------------------------------

RELEASES_SCHEMA = _schema(("response_id", T.LongType()), ("product", T.StringType()), ("fetched_at", T.TimestampType()),
                          ("http_status", T.IntegerType()), ("release_version", T.StringType()), ("outcome", T.StringType()))


def releases_table(spark: SparkSession, path: str) -> CurrentTable:
    """One row per capture.  Repeated deliveries are equal rows."""
    return CurrentTable(spark, path, RELEASES_SCHEMA, ["response_id"], ["fetched_at"], month_of="fetched_at")


def release_extract(captures: DataFrame, root: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Keep one release row per capture, however often and late it lands."""
    table = releases_table(captures.sparkSession, f"{_base(root)}/table")
    return _start(releases.classify_captures(captures), lambda batch, _: table.merge(batch), root, trigger)


# -- fetch health per hour -------------------------------------------------------

# A capture's deliveries land within this long of each other, and of newer captures.
DELIVERED_WITHIN = "8 days"

HEALTH_COLUMNS = ["product", "window_start", "ok", "http_error", "no_tag", "late"]
HEALTH_SCHEMA = _schema(("product", T.StringType()), ("window_start", T.TimestampType()),
                        *((name, T.LongType()) for name in HEALTH_COLUMNS[2:]), *_DECIDED)


def health_table(spark: SparkSession, root: str) -> CurrentTable:
    """What each micro-batch adds to the counts of each product and hour."""
    return CurrentTable(spark, f"{_base(root)}/table", HEALTH_SCHEMA, ["product", "window_start", "epoch"], ["decided_at"])


def hourly_health(arrivals: DataFrame) -> DataFrame:
    """Distinct captures per product and UTC fetch hour, split into on-time
    outcomes and late captures."""
    rows = arrivals.withColumn("window_start", utc_hour_start(F.col("fetched_at")))
    on_time = F.col("received_at") < F.col("window_start") + F.expr(ON_TIME_WITHIN)
    return (rows.groupBy("product", "window_start")
            .agg(*(F.count_if(on_time & (F.col("outcome") == o)).alias(o) for o in (releases.OK, releases.HTTP_ERROR, releases.NO_TAG)),
                 F.count_if(~on_time).alias("late")))


def fetch_health(captures: DataFrame, root: str, trigger: Trigger = Trigger(), delivered_within: str = DELIVERED_WITHIN) -> StreamingQuery:
    """Keep the counts per product and fetch hour current.

    The stream remembers the ids that arrived within ``delivered_within`` of the newest arrival, and
    drops what arrived earlier: by then it can only be a repeated delivery.  So old hours leave the state, and
    a capture that was fetched long ago still counts as late for its hour.  A micro-batch writes only what it
    adds, under its own number, so one that runs again after a stop replaces itself."""
    counts = health_table(captures.sparkSession, root)
    arrivals = (releases.classify_captures(captures).select("response_id", "product", "fetched_at", "received_at", "outcome")
                .withWatermark("received_at", delivered_within).dropDuplicates(["response_id", "received_at"]))
    return _start(arrivals, lambda batch, epoch: counts.merge(_decided(hourly_health(batch), epoch)), root, trigger)


def read_fetch_health(spark: SparkSession, root: str) -> DataFrame:
    return (health_table(spark, root).read().groupBy("product", "window_start")
            .agg(*(F.sum(c).alias(c) for c in HEALTH_COLUMNS[2:])))


# -- latest releases -------------------------------------------------------------

LATEST_SCHEMA = _schema(("product", T.StringType()), ("release_version", T.StringType()),
                        ("fetched_at", T.TimestampType()), ("response_id", T.LongType()))


def latest_table(spark: SparkSession, path: str) -> CurrentTable:
    return CurrentTable(spark, path, LATEST_SCHEMA, ["product"], ["fetched_at", "response_id"])


def latest_releases(captures: DataFrame, root: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Keep each product's latest release current: a micro-batch adds its own
    latest release per product."""
    table = latest_table(captures.sparkSession, f"{_base(root)}/table")
    return _start(releases.classify_captures(captures), lambda batch, _: table.merge(releases.latest_releases(batch)), root, trigger)


# -- platform classification -----------------------------------------------------

CLASSIFIED_SCHEMA = _schema(("host_id", T.LongType()), ("reported_at", T.TimestampType()), ("report_id", T.LongType()),
                            ("arch", T.StringType()), ("package_manager", T.StringType()), ("outcome", T.StringType()))


def platform_table(spark: SparkSession, root: str) -> CurrentTable:
    return CurrentTable(spark, f"{_base(root)}/table", CLASSIFIED_SCHEMA, ["host_id"], ["reported_at", "report_id"])


def platform_classify(reports: DataFrame, root: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Keep every host's classification current.  It depends on one report
    alone, and a late report never replaces a newer one."""
    table = platform_table(reports.sparkSession, root)
    return _start(platforms.classify(reports), lambda batch, _: table.merge(batch), root, trigger)


def read_platforms(spark: SparkSession, root: str) -> DataFrame:
    return platform_table(spark, root).read().select("host_id", "arch", "package_manager", "outcome")


# -- checksum verification -------------------------------------------------------

HASH_SCHEMA = _schema(("path", T.StringType()), ("modification_time", T.TimestampType()), ("actual_sha256", T.StringType()))
DIGEST_SCHEMA = _schema(("path", T.StringType()), ("modification_time", T.TimestampType()), ("body", T.StringType()))
VERIFICATION_COLUMNS = ["path", "expected_sha256", "actual_sha256", "outcome"]
VERIFICATION_SCHEMA = _schema(*((name, T.StringType()) for name in VERIFICATION_COLUMNS), *_DECIDED)


def verification_table(spark: SparkSession, root: str) -> CurrentTable:
    return CurrentTable(spark, f"{_base(root)}/verification", VERIFICATION_SCHEMA, ["path"], _DECIDED_ORDER)


def checksum_verify(files: DataFrame, digest_files: DataFrame, root: str,
                    trigger: Trigger = Trigger()) -> StreamingQuery:
    """Hash each release file once as it lands and record each digest as it
    lands, whichever comes first, and keep the verification table current.

    Both streams run as one query (a union tagged by kind), so one checkpoint
    covers both inputs.  A micro-batch verifies only what it touches: new files,
    and files whose digest just landed.  Of a file or digest that was published
    again, the one changed last counts.
    """
    spark, base = files.sparkSession, _base(root)
    hashes = CurrentTable(spark, f"{base}/hashes", HASH_SCHEMA, ["path"], ["modification_time", "actual_sha256"])
    published = CurrentTable(spark, f"{base}/digests", DIGEST_SCHEMA, ["path"], ["modification_time", "body"])
    verification = verification_table(spark, root)
    none = F.lit(None).cast("string")
    hashed = files.select(F.lit("file").alias("kind"), "path", "modification_time",
                          artifacts.sha256_hex(F.col("content")).alias("actual_sha256"), none.alias("body"))
    described = digest_files.select(F.lit("digest").alias("kind"), "path", "modification_time", none.alias("actual_sha256"), "body")

    def merge(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        new_files, new_digests = (batch.filter(F.col("kind") == kind) for kind in ("file", "digest"))
        hashes.merge(new_files)
        published.merge(new_digests)
        touched = new_files.select("path").union(new_digests.select(digests.archive_path(F.col("path")))).distinct()
        affected = hashes.read().join(touched, "path", "left_semi")
        verification.merge(_decided(artifacts.verify_hashed(affected, published.read()), epoch))
        batch.unpersist()

    return _start(hashed.unionByName(described), merge, root, trigger)


def read_verification(spark: SparkSession, root: str) -> DataFrame:
    """The verification table over every file landed so far."""
    return verification_table(spark, root).read().select(*VERIFICATION_COLUMNS)


# -- fleet audit -----------------------------------------------------------------

ACTION_SCHEMA = _schema(("host_id", T.LongType()), *((name, T.StringType()) for name in ("product", "current_version", "target_version", "action")), *_DECIDED)


# What a decision needs of an install report; other columns are neither kept nor shuffled.
STATE_COLUMNS = [*installs.STATE_KEYS, *installs.REPORT_ORDER, *installs.DECISION_INPUTS]
STATE_SCHEMA = T.StructType([tables.INSTALL_REPORTS[name] for name in STATE_COLUMNS])


def action_table(spark: SparkSession, root: str) -> CurrentTable:
    return CurrentTable(spark, f"{_base(root)}/actions", ACTION_SCHEMA, installs.STATE_KEYS, _DECIDED_ORDER)


def fleet_audit(install_reports: DataFrame, captures: DataFrame, root: str,
                trigger: Trigger = Trigger()) -> StreamingQuery:
    """Keep per-host update actions current as install reports and release
    captures land.

    One query over both inputs keeps the install state per host and product
    and the latest release per product.  A micro-batch then decides again only
    the states that it touches: those with a new report, and those of a product
    whose latest release is a capture of this micro-batch.
    """
    spark, base = install_reports.sparkSession, _base(root)
    states = CurrentTable(spark, f"{base}/install_state", STATE_SCHEMA, installs.STATE_KEYS, installs.REPORT_ORDER)
    latest = latest_table(spark, f"{base}/latest")
    actions = action_table(spark, root)
    fields = {f.name: f.dataType for f in [*STATE_SCHEMA.fields, *RELEASES_SCHEMA.fields]}

    def pad(df: DataFrame, kind: str) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), *((F.col(c) if c in df.columns else F.lit(None).cast(t)).alias(c) for c, t in fields.items()))

    def merge(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        reports = batch.filter(F.col("kind") == "install").select(*STATE_COLUMNS)
        newest = releases.latest_releases(batch.filter(F.col("kind") == "capture"))
        states.merge(reports)
        latest.merge(newest)
        current, released = states.read(), latest.read()
        moved = released.join(newest.select("product", "response_id"), ["product", "response_id"], "left_semi").select("product", F.lit(True).alias("moved"))
        touched = reports.select(*installs.STATE_KEYS).distinct().withColumn("reported", F.lit(True))
        affected = (current.join(touched, installs.STATE_KEYS, "left").join(moved, "product", "left")
                    .filter("reported or moved").select(*current.columns))
        actions.merge(_decided(installs.decide_actions(affected, released).select(*installs.AUDIT_COLUMNS), epoch))
        batch.unpersist()

    both = pad(install_reports, "install").unionByName(pad(releases.classify_captures(captures), "capture"))
    return _start(both, merge, root, trigger)


def read_actions(spark: SparkSession, root: str) -> DataFrame:
    return action_table(spark, root).read().select(*installs.AUDIT_COLUMNS)

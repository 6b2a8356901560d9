"""Expanding archives of any size where they are stored.

An archive's table of contents lies at its end and is read alone.  Its members are
then dealt to several tasks, which read only their own byte ranges.  The results are
put together per archive, by the rules of ``artifacts.expand_archives``.
"""

from __future__ import annotations

import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import archives
from fleetlens.sources.folders import TASK_BYTES, Folder, dealt_out

# One row per member: its place in the archive, its name and its packed size.  An unreadable or empty archive
# has one row without a place.
CONTENTS = pa.schema([("path", pa.string()), ("place", pa.int64()), ("member", pa.string()), ("packed", pa.int64())])
# One row per member that was read: bytes read, their hash, and whether reading failed.
READ = pa.schema([("path", pa.string()), ("place", pa.int64()), ("member", pa.string()), ("size", pa.int64()), ("member_sha256", pa.string()), ("failed", pa.bool_())])
_DDL = {pa.string(): "string", pa.int64(): "bigint", pa.bool_(): "boolean"}
#: Rows of one batch.
BATCH_ROWS = 4096


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {_DDL[f.type]}" for f in schema)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH_ROWS:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)
            held = []
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)


def read_contents(listing: DataFrame, folder: str) -> DataFrame:
    """The table of contents of each listed archive."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        store = Folder(folder)
        for batch in batches:
            for path in batch["path"].to_pylist():
                try:
                    with store.open(path) as file, zipfile.ZipFile(file) as archive:
                        found = [(path, i, m.orig_filename, m.compress_size) for i, m in enumerate(archive.infolist()) if not m.orig_filename.endswith("/")]
                except archives.READ_ERRORS:
                    found = []
                yield from found or [(path, None, None, 0)]

    return dealt_out(listing).select("path").mapInArrow(lambda batches: _batches(rows(batches), CONTENTS), _ddl(CONTENTS))


def read_members(contents: DataFrame, folder: str, limit: int, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Hash the listed members, each task those of about ``task_bytes`` packed bytes.  A member that goes
    beyond ``limit`` is not read on."""
    size = contents.agg(F.coalesce(F.sum("packed"), F.lit(0))).first()[0]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        store, path, archive = Folder(folder), None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["path"] != path:  # rows come sorted, so each archive is opened once
                    path, archive = row["path"], zipfile.ZipFile(store.open(row["path"]))
                yield (path, row["place"], row["member"], *archives.read_member(archive, archive.infolist()[row["place"]], limit))

    dealt = contents.filter("place is not null").repartition(1 + size // task_bytes, "path", "place").sortWithinPartitions("path", "place")
    return dealt.mapInArrow(lambda batches: _batches(rows(batches), READ), _ddl(READ))


def expand_large_archives(contents: DataFrame, members: DataFrame, limit: int = archives.DEFAULT_LIMIT) -> DataFrame:
    """The rows of ``artifacts.expand_archives``, from members that were read apart.

    Going through an archive in order, the first failure or the first byte beyond ``limit`` decides."""
    order = Window.partitionBy("path").orderBy("place")
    events = members.withColumn("total", F.sum("size").over(order))
    event = F.when(F.col("total") > limit, F.lit(archives.TOO_LARGE)).when(F.col("failed"), F.lit(archives.CORRUPT))
    first = (events.withColumn("event", event).groupBy("path").agg(F.min_by("event", F.when(F.col("event").isNotNull(), F.col("place"))).alias("event")))
    unreadable = contents.filter("place is null").select("path", F.lit(archives.CORRUPT).alias("event"))
    none = lambda kind: F.lit(None).cast(kind)
    failures = first.filter("event is not null").union(unreadable).select("path", none("string").alias("member"), none("bigint").alias("size"), none("string").alias("member_sha256"), F.col("event").alias("outcome"))
    whole = members.join(first.filter("event is null").select("path"), "path", "left_semi")
    return whole.select("path", "member", "size", "member_sha256", F.lit(archives.OK).alias("outcome")).union(failures)

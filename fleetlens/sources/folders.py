"""Complete listings of real folders, and reading their files in parts.

Spark's own file readers skip files of zero bytes and names that start with ``.`` or
``_``.  An audit must not.  The data source here lists a folder itself: the driver
only looks at the upper folders, and tasks list what lies below them.  Files are then
read in chunks, so memory does not depend on their size.

Folders are given as local paths or as URIs of any store that ``pyarrow.fs`` knows,
and executors must be able to reach them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from fleetlens.functions.digests import DIGEST_SUFFIX

LISTING = pa.schema([("path", pa.string()), ("modification_time", pa.timestamp("us", "UTC")), ("length", pa.int64())])
LISTING_DDL = "path string, modification_time timestamp, length bigint"
#: Bytes that are read at a time, and that one task reads in all, about.
CHUNK, TASK_BYTES = 4 << 20, 256 << 20
#: Files that one task reads at most, about, and rows of one batch.
TASK_FILES, BATCH_ROWS = 20_000, 4096
#: Digest files hold a few lines.  Of larger ones the text is not read, so they verify nothing.
DIGEST_BYTES = 16 << 20


class Folder:
    """A folder in any store.  Files are named by the folder as given, and what follows it, unchanged."""

    def __init__(self, name: str) -> None:
        self.name = name.rstrip("/")
        self.store, path = fs.FileSystem.from_uri(self.name)
        self.base = path.rstrip("/")

    def entries(self, below: str = "", recursive: bool = False) -> list[fs.FileInfo]:
        return self.store.get_file_info(fs.FileSelector(self.base + below, recursive=recursive))

    def below(self, info: fs.FileInfo) -> str:
        return info.path[len(self.base):]

    def open(self, path: str) -> pa.NativeFile:
        """A file, by its listed path, that can be read from any position."""
        return self.store.open_input_file(self.base + path[len(self.name):])


class _Part(InputPartition):
    def __init__(self, below: str, recursive: bool) -> None:
        self.below, self.recursive = below, recursive


class _Reader(DataSourceReader):
    def __init__(self, folder: str, tasks: int) -> None:
        self.folder, self.tasks = folder, tasks

    def partitions(self) -> list[_Part]:
        folder, open_, parts = Folder(self.folder), [""], []
        while open_ and len(open_) < self.tasks:
            parts += [_Part(below, False) for below in open_]
            open_ = [folder.below(i) for below in open_ for i in folder.entries(below) if i.type == fs.FileType.Directory]
        return parts + [_Part(below, True) for below in open_]

    def read(self, partition: _Part) -> Iterator[pa.RecordBatch]:
        folder = Folder(self.folder)
        files = [i for i in folder.entries(partition.below, partition.recursive) if i.type == fs.FileType.File]
        for begin in range(0, len(files), BATCH_ROWS):
            part = files[begin:begin + BATCH_ROWS]
            yield pa.record_batch([pa.array([folder.name + folder.below(i) for i in part]), pa.array([i.mtime_ns // 1000 for i in part]).cast(LISTING.field(1).type),
                                   pa.array([i.size for i in part], pa.int64())], LISTING)


class CompleteFolder(DataSource):
    """``spark.read.format("complete_folder").load(folder)``: every file below the folder.  Option
    ``tasks``: how many folders to look for before tasks take over."""

    @classmethod
    def name(cls) -> str:
        return "complete_folder"

    def schema(self) -> str:
        return LISTING_DDL

    def reader(self, schema) -> _Reader:
        return _Reader(self.options["path"], int(self.options.get("tasks", 256)))


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Path, modification time and length of every file below ``folder``."""
    spark.dataSource.register(CompleteFolder)
    return spark.read.format("complete_folder").load(folder)


def dealt_out(listing: DataFrame) -> DataFrame:
    """The same rows, dealt to as many tasks as reading their files needs.  A folder with very many
    files is so read by many tasks."""
    size, n = listing.agg(F.coalesce(F.sum("length"), F.lit(0)), F.count(F.lit(1))).first()
    return listing.repartition(1 + size // TASK_BYTES + n // TASK_FILES, "path")


def hash_files(listing: DataFrame, folder: str) -> DataFrame:
    """``path``, ``length`` and ``sha256`` of each listed file, and the text of digest files as ``body``.
    The length is that of the bytes read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = Folder(folder)
        for batch in batches:
            rows = []
            for path in batch["path"].to_pylist():
                digest, length, text = hashlib.sha256(), 0, [] if path.endswith(DIGEST_SUFFIX) else None
                with store.open(path) as file:
                    while chunk := file.read(CHUNK):
                        digest.update(chunk)
                        length += len(chunk)
                        text = text + [chunk] if text is not None and length <= DIGEST_BYTES else None
                rows.append((path, length, digest.hexdigest(), None if text is None else b"".join(text).decode(errors="replace")))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, (pa.string(), pa.int64(), pa.string(), pa.string()), strict=True)],
                                             ["path", "length", "sha256", "body"])

    return dealt_out(listing).select("path").mapInArrow(run, "path string, length bigint, sha256 string, body string")

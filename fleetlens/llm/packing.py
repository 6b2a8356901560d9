"""Pack documents into training sequences of a fixed length.

Best fit with conflicts: a sequence never holds two documents of one source or
of one cluster of copies, so a model does not see them side by side.  Open
sequences are ordered by the room left, and each has bitmaps of its sources
and clusters.  The search begins at the smallest room that is large enough and
goes on until it meets a compatible sequence, the tightest one there is.

Documents are dealt into shards by a hash of the id and each shard is packed
alone.  A source or cluster with a third of all documents is thereby spread
evenly, and memory does not grow with the table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.words import counts_of, gram_hashes, mix, pieces, split_words, window_starts

#: Bytes of text per sequence, for a model that reads bytes.
CAPACITY = 8192
#: Documents per shard.  Larger shards leave less room unused and take longer.
SHARD_ROWS = 10_000
#: Bytes of text per shard, where the text travels with the document.
SHARD_BYTES = 64 << 20

#: Near copies share one of so many marks, each made of so many min-hashes over five words.  At a
#: similarity of 80 % they do with a chance of 99.9 %, at 30 % with one of 24 %, at 10 % of 1 %.
MARKS, HASHES, WORDS = 10, 3, 5
_SALTS = mix(np.arange(1, MARKS * HASHES + 1, dtype=np.uint64)) | np.uint64(1)

_PLACED = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("sequence_id", pa.int64()), ("begin", pa.int32()), ("length", pa.int32())])


class OpenSequences:
    """Open sequences in the order of the room left in them."""

    def __init__(self, capacity: int, most: int, kinds: int) -> None:
        self.capacity, self.count, self.open = capacity, 0, 0
        self.room = np.zeros(most, np.int64)
        self.order = np.zeros(most, np.int64)
        self.marks = np.zeros((kinds // 64 + 1, most), np.uint64)

    def place(self, length: int, kinds: tuple[int, ...]) -> tuple[int, int]:
        """The tightest compatible sequence, or a new one, and where its free
        room begins."""
        room, order = self.room[:self.open], self.order[:self.open]
        at = int(np.searchsorted(room, length))
        taken = np.zeros(self.open - at, bool)
        for kind in kinds:
            taken |= (self.marks[kind // 64, order[at:]] >> np.uint64(kind % 64) & np.uint64(1)).astype(bool)
        free = int(np.argmin(taken)) if len(taken) else 0
        if len(taken) and not taken[free]:
            at += free
            sequence, left = int(order[at]), int(room[at])
            self.room[at:self.open - 1], self.order[at:self.open - 1] = room[at + 1:].copy(), order[at + 1:].copy()
            self.open -= 1
        else:
            sequence, left = self.count, self.capacity
            self.count += 1
        for kind in kinds:
            self.marks[kind // 64, sequence] |= np.uint64(1) << np.uint64(kind % 64)
        if left > length:
            at = int(np.searchsorted(self.room[:self.open], left - length))
            for column, value in ((self.room, left - length), (self.order, sequence)):
                column[at + 1:self.open + 1] = column[at:self.open].copy()
                column[at] = value
            self.open += 1
        return sequence, self.capacity - left


def pack_shard(ids: list, lengths: np.ndarray, sources: list, clusters: list, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Rows of id, part, sequence, begin and length.  Longest documents first;
    one longer than a sequence fills whole ones, and its rest is packed."""
    labels = [[(0, source)] * (source is not None) + [(1, c) for c in (cluster if isinstance(cluster, list) else [cluster]) if c is not None]
              for source, cluster in zip(sources, clusters, strict=True)]
    seen = Counter(label for own in labels for label in set(own))
    numbers: dict = {}  # what only one document has conflicts with nothing
    kinds = [tuple({numbers.setdefault(label, len(numbers)) for label in own if seen[label] > 1}) for own in labels]
    bins = OpenSequences(capacity, len(ids) + 1, len(numbers))
    rest = lengths % capacity
    rows = []
    for i in np.lexsort((lengths, -rest)).tolist():
        whole = int(lengths[i] // capacity)
        if rest[i] or not whole:
            sequence, begin = bins.place(int(rest[i]), kinds[i])
            rows.append((ids[i], whole, sequence, begin, int(rest[i])))
    following = bins.count
    for i in np.flatnonzero(lengths >= capacity).tolist():
        for part in range(int(lengths[i] // capacity)):
            rows.append((ids[i], part, following, 0, capacity))
            following += 1
    return rows


def pack_documents(docs: DataFrame, length, cluster, id_col: str = "doc_id", source_col: str = "source", capacity: int = CAPACITY,
                   rows: int | None = None) -> DataFrame:
    """Where each document stands in which sequence: ``doc_id``, ``part`` (from 0,
    for documents longer than a sequence), ``sequence_id``, ``begin`` and ``length``.

    ``length`` and ``cluster`` are column expressions; a null length counts as 0,
    and a null source or cluster conflicts with nothing.  An array as ``cluster`` names several clusters.  An empty document gets
    a place of length 0.  Rows are packed one by one, repeated ones too.  ``rows`` saves counting them."""
    items = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(length, F.lit(0)).cast("long").alias("length"),
                        F.col(source_col).cast("string").alias("source"), cluster.alias("cluster"))
    shards = max(1, -(-(rows or docs.count()) // SHARD_ROWS))

    def run(key: tuple, shard: pa.Table) -> pa.Table:
        ordered = shard.sort_by([(c, "ascending") for c in ("id", "length", "source")] + [("cluster", "ascending")] * (not pa.types.is_list(shard["cluster"].type)))
        rows = pack_shard(ordered["id"].to_pylist(), ordered["length"].to_numpy(), ordered["source"].to_pylist(), ordered["cluster"].to_pylist(), capacity)
        base = key[0].as_py() << 32
        columns = list(zip(*rows, strict=True))
        columns[2] = [base + s for s in columns[2]]
        return pa.table([pa.array(c, f.type) for c, f in zip(columns, _PLACED, strict=True)], schema=_PLACED)

    return (items.withColumn("shard", F.pmod(F.xxhash64("id", "length"), F.lit(shards)))
            .groupBy("shard").applyInArrow(run, "doc_id long, part int, sequence_id long, begin int, length int"))


def pack_texts(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack documents by the bytes of their ``text``; equal texts, apart from
    case, form a cluster of copies.

    ``content`` holds the UTF-8 bytes that stand at each place.  The contents of
    one ``sequence_id`` in the order of ``begin`` make up the sequence."""
    text = F.coalesce("text", F.lit(""))
    items = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("source").cast("string").alias("source"),
                        F.when(text != "", F.xxhash64(F.lower(text))).alias("cluster"), text.cast("binary").alias("content"))
    n, size = items.agg(F.count("*"), F.sum(F.octet_length("content"))).first()
    shards = max(1, -(-n // SHARD_ROWS), -(-(size or 0) // SHARD_BYTES))

    def run(shard: pa.Table) -> pa.Table:
        order = shard.select(["id", "cluster", "source"]).append_column("at", pa.array(np.arange(len(shard)))).sort_by([(c, "ascending") for c in ("id", "cluster", "source")])
        own, texts = order["at"].to_pylist(), shard["content"].to_pylist()
        lengths = np.array([len(texts[i]) for i in own], np.int64)
        rows = pack_shard(own, lengths, order["source"].to_pylist(), order["cluster"].to_pylist(), capacity)
        at, part, sequence, begin, length = zip(*rows, strict=True)
        base = shard["shard"][0].as_py() << 32
        content = [texts[i][p * capacity:p * capacity + n] for i, p, n in zip(at, part, length, strict=True)]
        return pa.table([shard["id"].take(pa.array(at)), pa.array(part, pa.int32()), pa.array([base + s for s in sequence], pa.int64()),
                         pa.array(begin, pa.int32()), pa.array(length, pa.int32()), pa.array(content, pa.binary())], names=[*_PLACED.names, "content"])

    return (items.withColumn("shard", F.pmod(F.xxhash64("id", "cluster"), F.lit(shards)))
            .groupBy("shard").applyInArrow(run, "doc_id long, part int, sequence_id long, begin int, length int, content binary"))


def copy_marks(texts: list[bytes]) -> np.ndarray:
    """``MARKS`` numbers per text, of which near copies share at least one almost always; zeros for
    texts without words.  A text of fewer than five words is compared as a whole."""
    words = split_words(texts, lower=True)
    grams, length = gram_hashes(words.hashes, WORDS)[window_starts(words.first, WORDS)], np.diff(words.first)
    first = np.cumsum(counts_of(words.first, WORDS)) - counts_of(words.first, WORDS)
    out = np.zeros((len(texts), MARKS), np.uint64)
    full, short = np.flatnonzero(length >= WORDS), np.flatnonzero((length > 0) & (length < WORDS))
    for i, salt in enumerate(_SALTS):
        least = np.zeros(len(texts), np.uint64)
        if len(full):
            least[full] = np.minimum.reduceat(grams * salt, first[full])
        for t in short.tolist():
            least[t] = (gram_hashes(words.hashes[words.first[t]:words.first[t + 1]], int(length[t])) * salt)[0]
        out[:, i // HASHES] = mix(out[:, i // HASHES] + least + np.uint64(i + 1))
    out[length == 0] = 0
    return out


def pack_near_copies_apart(docs: DataFrame) -> DataFrame:
    """Pack documents by the bytes of their ``text``, those apart that share 80 % of their five-word
    sequences.

    Each document gets marks that near copies share, and no two documents with a common mark meet in a
    sequence.  So no text is shuffled or compared with others.  A pair at 80 % goes unnoticed once in
    1,300 times.  Pairs that are less alike may be kept apart too, which only costs a little room."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in pieces(batches):
            marks = [m.tolist() if m.any() else None for m in copy_marks(texts).view(np.int64)]
            yield pa.record_batch({"doc_id": rows["doc_id"], "source": rows["source"], "bytes": pa.array([len(t) for t in texts], pa.int64()), "marks": pa.array(marks, pa.list_(pa.int64()))})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), "text")
    return pack_documents(texts.mapInArrow(run, "doc_id long, source string, bytes long, marks array<long>"), F.col("bytes"), F.col("marks"), rows=docs.count())


def pack_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents of a folder into sequences, near copies apart."""
    return pack_near_copies_apart(spark.read.parquet(f"{folder}/documents.parquet"))

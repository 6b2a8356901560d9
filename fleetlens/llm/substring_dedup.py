"""Remove word sequences that occur more than once in a corpus.

Every window of consecutive words is compared exactly with every other window
of the corpus, without shuffling windows one by one.  Each window is assigned
to the smallest of its short word n-grams (its minimiser).  Consecutive
windows with the same minimiser overlap almost fully, so they travel as one
packed string to the bucket of that minimiser, where equal windows must meet.
There the windows are sorted and counted.

Hot spots: n-grams that hold a noticeable share of the corpus are minimisers
only of windows made of nothing else, and equal packed strings of one piece
of a partition travel once.  A passage in a third of all documents therefore
sends its bucket one string per piece, not one per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.words import PIECE_BYTES, counts_of, gram_hashes, pieces, split_words, window_starts

WINDOW = 35
GRAM = 4
#: An n-gram is frequent if it makes up more than one in so many of all n-grams.
#: So there are at most as many, whatever the size of the corpus.
FREQUENT_SHARE = 8192
#: Words of input per bucket; a bucket receives about three times as many.
BUCKET_WORDS = 400_000

_LOW = np.uint64((1 << 28) - 1)
_TOP = np.uint64(1 << 63)
#: Where a packed string stands: words ``begin`` to ``stop`` of a text.
_PLACE = np.dtype([("id", np.int64), ("tag", np.int32), ("begin", np.int32), ("stop", np.int32)])
_PACKED = pa.schema([("bucket", pa.int64()), ("strings", pa.binary()), ("places", pa.binary()), ("decided", pa.binary())])
_SPANS = pa.schema([("id", pa.int64()), ("tag", pa.int32()), ("begin", pa.int32()), ("stop", pa.int32())])


def _frequent_grams(keyed: DataFrame) -> tuple[np.ndarray, int]:
    """Hashes of the frequent n-grams, sorted, and the number of words."""

    def heavy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in pieces(batches):
            words = split_words(texts)
            grams, n = np.unique(gram_hashes(words.hashes, GRAM), return_counts=True)
            keep = n * FREQUENT_SHARE > 2 * n.sum()
            yield pa.record_batch({"gram": np.append(grams[keep], np.uint64(0)).view(np.int64),
                                   "n": np.append(n[keep], 0), "words": np.append(np.zeros(keep.sum(), np.int64), len(words.hashes))})

    found = keyed.select("text").mapInArrow(heavy, "gram long, n long, words long").groupBy("gram").agg(F.sum("n").alias("n"), F.sum("words").alias("words"))
    total = found.agg(F.sum("words")).first()[0] or 0
    rows = found.filter(F.col("n") * FREQUENT_SHARE > total).select("gram").toArrow()
    return np.sort(rows["gram"].to_numpy().view(np.uint64)), total


def _minimisers(hashes: np.ndarray, at: np.ndarray, window: int, frequent: np.ndarray) -> np.ndarray:
    """For each window start in ``at``, the position of its smallest n-gram:
    the first one, where several are equal."""
    grams = gram_hashes(hashes, GRAM)
    key = (grams >> np.uint64(1)) & ~_LOW | np.arange(len(grams), dtype=np.uint64)
    if len(frequent):
        key[frequent[np.searchsorted(frequent, grams).clip(max=len(frequent) - 1)] == grams] |= _TOP
    span = window - GRAM + 1
    size = 1
    while size * 2 <= span:
        key = np.minimum(key[:-size], key[size:])
        size *= 2
    return (np.minimum(key[at], key[at + span - size]) & _LOW).astype(np.int64)


def _pack(window: int, buckets: int, frequent: np.ndarray):
    """Cut the texts into packed strings and sort these into buckets.

    A string that occurs several times in one piece is repeated for certain:
    its places are decided here, and only the string itself travels on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for rows, texts in pieces(batches):
            words = split_words([b" ".join(t.split()) for t in texts])
            at = window_starts(words.first, window)
            if not len(at):
                continue
            least = _minimisers(words.hashes, at, window, frequent)
            doc = np.repeat(np.arange(len(texts)), counts_of(words.first, window))
            cuts = np.flatnonzero((np.diff(least, prepend=-1) != 0) | (np.diff(doc, prepend=-1) != 0))
            last = at[np.append(cuts[1:], len(at)) - 1] + window
            places = np.zeros(len(cuts), _PLACE)
            places["id"] = rows.column("id").cast(pa.int64()).fill_null(-1).to_numpy()[doc[cuts]]
            places["tag"] = rows.column("tag").to_numpy()[doc[cuts]]
            places["begin"] = at[cuts] - words.first[doc[cuts]]
            places["stop"] = places["begin"] + (last - at[cuts])
            bucket = (gram_hashes(words.hashes, GRAM)[least[cuts]] % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            begin, stop = words.starts[at[cuts]].tolist(), words.ends[last - 1].tolist()
            sent: dict[str, list] = {f.name: [] for f in _PACKED}
            decided = []
            for group in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                met: dict[bytes, list[int]] = {}
                for i in group.tolist():
                    met.setdefault(words.data[begin[i]:stop[i]], []).append(i)
                single = [(t, i[0]) for t, i in met.items() if len(i) == 1]
                several = [t for t, i in met.items() if len(i) > 1]
                decided += [i for x in met.values() if len(x) > 1 for i in x]
                sent["bucket"].append(int(bucket[group[0]]))
                sent["strings"].append(squeeze(b"\n".join([*(t for t, _ in single), *several])))
                sent["places"].append(squeeze(places[[i for _, i in single]].tobytes()))
                sent["decided"].append(None)
            sent["decided"][-1] = squeeze(places[decided].tobytes())
            yield pa.record_batch(sent, schema=_PACKED)

    return run


def _count(window: int):
    """Find the repeated windows of one bucket, as spans of words."""

    def run(bucket: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        known = [np.frombuffer(unpack(x), _PLACE) for x in bucket["decided"].to_pylist() if x]
        strings, places, sure = [], [], []
        for packed, at in zip(bucket["strings"].to_pylist(), bucket["places"].to_pylist(), strict=True):
            own, where = unpack(packed).split(b"\n"), np.frombuffer(unpack(at), _PLACE)
            strings += own
            places.append(np.concatenate([where, np.zeros(len(own) - len(where), _PLACE)]))
            sure.append(np.arange(len(own)) >= len(where))
        found = _repeated(strings, np.concatenate(sure), window)
        where = np.concatenate(places)[found["string"]]
        where["stop"] = where["begin"] + found["stop"]
        where["begin"] += found["begin"]
        spans = np.concatenate([*known, where])
        return pa.table({f.name: np.ascontiguousarray(spans[f.name]) for f in _SPANS}, schema=_SPANS)

    return run


def _repeated(strings: list[bytes], sure: np.ndarray, window: int) -> np.ndarray:
    """Runs of repeated windows in ``strings``, as words counted from the start
    of the string.  Windows of a string marked ``sure`` occur twice anyway;
    nobody asks for their own places."""
    data, hashes, starts, ends, firsts, base, words = [], [], [], [], [0], 0, 0
    begin = 0
    sizes = np.cumsum([len(t) + 1 for t in strings])
    while begin < len(strings):
        stop = max(begin + 1, int(np.searchsorted(sizes, base + PIECE_BYTES)))
        part = split_words(strings[begin:stop])
        data.append(part.data)
        hashes.append(part.hashes)
        starts.append(part.starts + base)
        ends.append(part.ends + base)
        firsts += (part.first[1:] + words).tolist()
        base, words, begin = base + len(part.data), words + len(part.hashes), stop
    text, first = b"".join(data), np.array(firsts)
    at = window_starts(first, window)
    key = gram_hashes(np.concatenate(hashes), window)[at]
    begins, stops = np.concatenate(starts)[at], np.concatenate(ends)[at + window - 1]
    order = np.argsort(key, kind="stable")
    equal = np.flatnonzero(key[order[1:]] == key[order[:-1]])
    a, b = order[equal], order[equal + 1]
    if any(text[i:j] != text[k:m] for i, j, k, m in zip(begins[a].tolist(), stops[a].tolist(), begins[b].tolist(), stops[b].tolist(), strict=True)):
        whole: dict[bytes, int] = {}  # two texts with one hash: number the texts themselves
        key = np.array([whole.setdefault(text[i:j], len(whole)) for i, j in zip(begins.tolist(), stops.tolist(), strict=True)])
        order = np.argsort(key, kind="stable")
    string = np.repeat(np.arange(len(strings)), counts_of(first, window))
    groups = np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]))
    often = np.add.reduceat(1 + sure[string[order]], groups) > 1
    marked = np.zeros(len(at), bool)
    marked[order] = np.repeat(often, np.diff(groups, append=len(at)))
    marked &= ~sure[string]
    hit = np.flatnonzero(marked)
    fresh = np.flatnonzero((np.diff(hit, prepend=-2) != 1) | (np.diff(string[hit], prepend=-1) != 0))
    runs = np.zeros(len(fresh), [("string", np.int64), ("begin", np.int32), ("stop", np.int32)])
    if len(fresh):
        runs["string"] = string[hit[fresh]]
        runs["begin"] = at[hit[fresh]] - first[runs["string"]]
        runs["stop"] = at[hit[np.append(fresh[1:], len(hit)) - 1]] - first[runs["string"]] + window
    return runs


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """The spans of words covered by repeated windows: one row per document
    that has any, with ``id``, ``tag`` (a hash of the text, which tells rows of
    one id apart) and the arrays ``begins`` and ``stops`` (word numbers from 0,
    stop exclusive).  Spans may overlap."""
    if window < GRAM:
        raise ValueError(f"a window has at least {GRAM} words")
    keyed = docs.select(F.col(id_col).cast("long").alias("id"), F.hash(text_col).alias("tag"), F.col(text_col).alias("text"))
    frequent, words = _frequent_grams(keyed)
    buckets = max(16, words // BUCKET_WORDS)
    packed = keyed.mapInArrow(_pack(window, buckets, frequent), "bucket long, strings binary, places binary, decided binary")
    spans = packed.groupBy("bucket").applyInArrow(_count(window), "id long, tag int, begin int, stop int")
    return (spans.groupBy("id", "tag").agg(F.collect_list(F.struct("begin", "stop")).alias("s"))
            .select("id", "tag", F.col("s.begin").alias("begins"), F.col("s.stop").alias("stops")))


@F.pandas_udf(T.StructType().add("text", T.StringType()).add("n_words", T.LongType()).add("n_removed", T.LongType()))
def _without(text: pd.Series, begins: pd.Series, stops: pd.Series) -> pd.DataFrame:
    rows = []
    for t, b, s in zip(text, begins, stops, strict=True):
        words = (t or "").encode().split()
        if b is None:
            rows.append((t, len(words), 0))
            continue
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, b, 1)
        np.add.at(depth, s, -1)
        kept = np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()
        rows.append((b" ".join([words[i] for i in kept]).decode(), len(words), len(words) - len(kept)))
    return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])


def _cleaned(docs: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """``row`` (the whole input row) and ``clean`` (text, n_words, n_removed)."""
    spans = repeated_spans(docs, id_col, text_col, window)
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("id"), F.hash(text_col).alias("tag"))
    return rows.join(spans, ["id", "tag"], "left").select("row", _without(F.col("row")[text_col], "begins", "stops").alias("clean"))


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """The same rows and columns, without words covered by repeated windows.

    A window is ``window`` consecutive words of one text; it is repeated if its
    word sequence also starts anywhere else, in the same text or another one.
    All places are removed, the first one too.  What is left is joined by single
    spaces; texts without repeated windows stay as they are, null and empty ones
    too.  Rows that stand in the table twice repeat each other."""
    clean = _cleaned(docs, id_col, text_col, window)
    return clean.select(*(F.col("clean.text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))


def repeated_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated 35-word windows leaves of each document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    clean = _cleaned(docs, "doc_id", "text", WINDOW)
    kept = F.when(F.col("clean.n_removed") > 0, F.col("clean.text")).otherwise(_joined(F.col("row.text")))
    return clean.select("row.doc_id", "clean.n_words", "clean.n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def _joined(text: Column) -> Column:
    """The words of a text joined by single spaces."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "))

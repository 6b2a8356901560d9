"""Rank documents for queries by the words they share, exactly.

Documents are cut into blocks, and each block becomes an inverted index of the
terms that queries use.  A query takes its terms from the rarest on.  Each
document that holds a term gets an accumulator, until the terms left could not
lift another document to the k-th best score any more.  From then on only the
documents that have one are scored further, to their exact scores.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.words import pieces
from fleetlens.session import run_folder

BEST = 50
#: Queries that are searched together, by bytes of text.
QUERY_BYTES = 16 << 20
#: A block holds so many documents and bytes of text, or one longer document.
BLOCK_DOCUMENTS, BLOCK_BYTES = 16_384, 8 << 20

# Letters, digits and all characters beyond ASCII make terms; A-Z become a-z.
_TERMS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()

_INDEX = ("documents long, words long, terms array<int>, frequencies array<int>, ids binary, lengths binary, holders binary, times binary")


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order and with repeats."""
    return text.translate(_TERMS).split()


class _Block:
    """An inverted index under construction."""

    def __init__(self) -> None:
        self.ids, self.lengths, self.terms, self.times, self.held, self.size = [], [], [], [], [], 0

    def add(self, doc_id: int, text: bytes, numbers: dict[bytes, int]) -> None:
        words = terms_of(text)
        if words:
            known = [(numbers[w], n) for w, n in Counter(words).items() if w in numbers]
            self.ids.append(doc_id)
            self.lengths.append(len(words))
            self.held.append(len(known))
            self.terms += [t for t, _ in known]
            self.times += [n for _, n in known]
        self.size += len(text)

    def full(self) -> bool:
        return len(self.ids) >= BLOCK_DOCUMENTS or self.size >= BLOCK_BYTES

    def row(self) -> pa.RecordBatch:
        terms = np.array(self.terms, np.int32)
        order = np.argsort(terms, kind="stable")
        held, frequencies = np.unique(terms, return_counts=True)
        holders = np.repeat(np.arange(len(self.ids), dtype=np.int32), self.held)[order]
        return pa.record_batch({
            "documents": pa.array([len(self.ids)], pa.int64()), "words": pa.array([sum(self.lengths)], pa.int64()),
            "terms": pa.array([held], pa.list_(pa.int32())), "frequencies": pa.array([frequencies.astype(np.int32)], pa.list_(pa.int32())),
            "ids": pa.array([np.array(self.ids, np.int64).tobytes()], pa.binary()), "lengths": pa.array([np.array(self.lengths, np.int64).tobytes()], pa.binary()),
            "holders": pa.array([holders.tobytes()], pa.binary()), "times": pa.array([np.array(self.times, np.int32)[order].tobytes()], pa.binary())})


def build_index(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """One row per block: its documents with at least one term, their numbers of terms, and for
    each listed term which documents hold it, and how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _Block()
        for rows, texts in pieces(batches):
            for doc_id, text in zip(rows["doc_id"].to_pylist(), texts, strict=True):
                block.add(doc_id, text, numbers)
                if block.full():
                    yield block.row()
                    block = _Block()
        if block.ids:
            yield block.row()

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null").mapInArrow(run, _INDEX)


class _Best:
    """The best documents of one query so far: highest score, then smallest id."""

    def __init__(self, k: int) -> None:
        self.k, self.ids, self.scores = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """The score that a further document has to reach."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        order = np.lexsort((ids, -scores))[:self.k]
        self.ids, self.scores = ids[order], scores[order]


def search_block(queries: list[np.ndarray], best: list[_Best], first: np.ndarray, holders: np.ndarray, gains: np.ndarray, ids: np.ndarray) -> int:
    """Add a block's documents to the best ones of each query.  Term ``t`` is held by
    ``holders[first[t]:first[t + 1]]`` and adds ``gains`` there.  Terms of a query come rarest first.
    Returns how many accumulators were made."""
    most = np.zeros(len(first) - 1, np.int64)
    held = np.flatnonzero(np.diff(first))
    if len(held):
        most[held] = np.maximum.reduceat(gains, first[held])
    made = 0
    for terms, found in zip(queries, best, strict=True):
        terms = terms[most[terms] > 0]
        left = np.cumsum(most[terms][::-1])[::-1]  # bounds of what this term and the later ones can add
        if not len(terms) or left[0] < found.least():
            continue
        scores, has, growing, k = np.zeros(len(ids), np.int64), np.zeros(len(ids), bool), True, found.k
        for t, bound in zip(terms.tolist(), left.tolist(), strict=True):
            docs, gain = holders[first[t]:first[t + 1]], gains[first[t]:first[t + 1]]
            if growing and bound < left[0] - bound and len(ids) > k:  # else the k-th partial score cannot exceed the bound
                growing = bound >= np.partition(scores, len(ids) - k)[len(ids) - k]
            growing = growing and bound >= found.least()
            if growing:
                has[docs] = True
            else:
                kept = has[docs]
                docs, gain = docs[kept], gain[kept]
            scores[docs] += gain
        made += int(has.sum())
        good = np.flatnonzero(scores >= found.least())
        found.add(ids[good], scores[good])
    return made


def _search(index: DataFrame, queries: list[np.ndarray], weights: np.ndarray, documents: int, words: int, k: int) -> DataFrame:
    """The best documents of each task's blocks: ``query``, ``doc_id`` and ``score``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(k) for _ in queries]  # kept from block to block, so later blocks stop sooner
        for batch in batches:
            for row in batch.to_pylist():
                ids, lengths = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["lengths"], np.int64)
                holders, times = np.frombuffer(row["holders"], np.int32), np.frombuffer(row["times"], np.int32).astype(np.int64)
                counts = np.zeros(len(weights), np.int64)
                counts[row["terms"]] = row["frequencies"]
                damping = 20 * (100 - 50 + 50 * lengths * documents // words)
                gains = np.repeat(weights, counts) * (1_000_000_000 * times // (1000 * times + damping[holders]))
                search_block(queries, best, np.concatenate([[0], np.cumsum(counts)]), holders, gains, ids)
        for begin in range(0, len(best), 1000):
            part = best[begin:begin + 1000]
            yield pa.record_batch({"query": pa.array(np.repeat(np.arange(begin, begin + len(part)), [len(b.ids) for b in part]), pa.int64()),
                                   "doc_id": pa.array(np.concatenate([b.ids for b in part])), "score": pa.array(np.concatenate([b.scores for b in part]))})

    return index.select("ids", "lengths", "holders", "times", "terms", "frequencies").mapInArrow(run, "query long, doc_id long, score long")


def _query_groups(items: DataFrame) -> Iterator[list[tuple[int, bytes]]]:
    """Items with their texts, in groups of bounded size."""
    group, size = [], 0
    for item_id, text in items.select(F.col("item_id").cast("long"), "text").filter("text is not null").toLocalIterator():
        group.append((item_id, text.encode()))
        size += len(group[-1][1])
        if size >= QUERY_BYTES:
            yield group
            group, size = [], 0
    if group or not size:
        yield group


def rank_documents(documents: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` best documents of each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are runs of letters, digits and characters beyond ASCII; only A-Z are lower-cased.  A term
    counts more the fewer documents hold it, and a document's repeats count less and less, the longer
    it is the more so.  All but the term weights is whole-numbered.  Equal scores go to the smaller id;
    scores of 0 are left out.  Null and empty texts match nothing and don't count as documents.  Rows
    with equal ids are ranked one by one, items as well as documents; documents without an id take no part."""
    spark, found = documents.sparkSession, []
    for number, group in enumerate(_query_groups(items)):
        asked = [sorted(set(terms_of(text))) for _, text in group]
        numbers = {t: i for i, t in enumerate(sorted(set().union(*asked)))}
        path = run_folder(spark, "ranked_search")
        build_index(documents, numbers).write.parquet(path)
        index = spark.read.parquet(path)
        total, words = index.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
        held = np.zeros(len(numbers), np.int64)  # at most one entry per term of this group's items
        counts = index.select(F.explode(F.arrays_zip("terms", "frequencies")).alias("t")).groupBy("t.terms").agg(F.sum("t.frequencies")).toArrow()
        held[counts[0].to_numpy()] = counts[1].to_numpy()
        weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
        queries = []
        for terms in asked:
            own = np.array([numbers[t] for t in terms], np.int64)
            queries.append(own[np.argsort(held[own], kind="stable")])
        names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(group)], "query long, item_id long")
        found.append(_search(index, queries, weights, total, words, k).join(names, "query").withColumn("part", F.lit(number)))
    rows = found[0]
    for more in found[1:]:
        rows = rows.union(more)
    # Each task sends up to k rows per query.  They are thinned in groups first, so no task gets those of all tasks.
    rows = rows.withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(32)))
    best = lambda *keys: F.row_number().over(Window.partitionBy("part", "query", *keys).orderBy(F.desc("score"), "doc_id"))
    rows = rows.withColumn("rank", best("share")).filter(F.col("rank") <= k).withColumn("rank", best()).filter(F.col("rank") <= k)
    return rows.select("item_id", "rank", "doc_id", "score")


def rank_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return rank_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))

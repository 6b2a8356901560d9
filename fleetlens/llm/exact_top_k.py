"""Exact search for the vectors with the largest inner product.

Each dimension is a list of vectors sorted by its component.  For one query, a
vector's score is a sum over these lists, which are read in step from their
better ends and never looked up at random.  A vector that was met in some lists
has a lower bound (the rest is the worst of each list) and an upper bound (the
rest is what was read last).  Reading stops once no other vector's upper bound
reaches the k-th best lower bound; the scores of those left are then resolved.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.vectors import search_in_blocks, usable

LEVELS = 256
NEIGHBOURS = 5
#: Queries that read the lists together.
TOGETHER = 64
#: Shares of the lists after which the bounds are compared, before reading on to the end.
STOPS = (0.8, 0.9)


class SortedLists:
    """One list per dimension, sorted by component.

    A long run of entries is read at once: ``read(depth)`` stands for the first
    ``depth`` entries from either end of every list, as a matrix with what was met
    from the top, from the bottom, and marks for both."""

    def __init__(self, x: np.ndarray) -> None:
        self.x = x
        self.order = np.argsort(x, axis=0, kind="stable")
        self.place = np.empty(x.shape, np.int32)
        np.put_along_axis(self.place, self.order, np.arange(len(x), dtype=np.int32)[:, None], axis=0)
        self.least, self.most = x.min(axis=0), x.max(axis=0)

    def read(self, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        top, bottom = self.place >= len(self.x) - depth, self.place < depth
        columns = np.arange(self.x.shape[1])
        return np.hstack([self.x * top, self.x * bottom, top, bottom]), self.x[self.order[-depth], columns], self.x[self.order[depth - 1], columns]


def sorted_list_search(k: int):
    """No-random-access aggregation over whole-numbered vectors."""

    def search(ids: np.ndarray, x: np.ndarray, asking: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lists, open_, found = SortedLists(x), np.arange(len(queries)), []
        for share in STOPS:
            met, high, low = lists.read(max(1, int(len(x) * share)))
            going = []
            for part in np.array_split(open_, -(-len(open_) // TOGETHER) or 1):
                going.append(_compare_bounds(k, ids, lists, met, high, low, asking, queries, part, found))
            open_ = np.concatenate(going)
        for q in open_:  # every list is read to its end
            found.append(_resolved(k, ids, x, np.flatnonzero(ids != asking[q]), queries[q], q))
        return tuple(np.concatenate(part) for part in zip(*found, strict=True))

    return search


def _compare_bounds(k: int, ids: np.ndarray, lists: SortedLists, met: np.ndarray, high: np.ndarray, low: np.ndarray,
                    asking: np.ndarray, queries: np.ndarray, part: np.ndarray, found: list[tuple]) -> np.ndarray:
    """Settle the queries whose outsiders are few; return the others."""
    better, worse = np.maximum(queries[part], 0), np.minimum(queries[part], 0)

    def bound(top: np.ndarray, bottom: np.ndarray) -> np.ndarray:
        """Sums of what was met, and ``top`` or ``bottom`` of a list for the rest."""
        return met @ np.hstack([better, worse, -better * top, -worse * bottom]).T + (better @ top + worse @ bottom)

    upper, lower = bound(high, low), bound(lists.least, lists.most)
    going = []
    for j, q in enumerate(part):
        other = ids != asking[q]
        known = np.where(other, lower[:, j], -np.inf)
        least = np.partition(known, len(ids) - k)[len(ids) - k] if len(ids) > k else -np.inf
        left = np.flatnonzero((upper[:, j] >= least) & other)
        if len(left) > max(4 * k, len(ids) // 50):
            going.append(q)
        else:
            found.append(_resolved(k, ids, lists.x, left, queries[q], q))
    return np.array(going, np.int64)


def _resolved(k: int, ids: np.ndarray, x: np.ndarray, left: np.ndarray, query: np.ndarray, q: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    score = x[left] @ query if len(left) < len(x) // 2 else (x @ query)[left]
    if len(left) > k:
        near = score >= np.partition(score, len(left) - k)[len(left) - k]
        left, score = left[near], score[near]
    order = np.lexsort((ids[left], -score))[:k]
    return np.full(len(order), q), left[order], score[order]


def exact_neighbours(vectors: DataFrame, is_query, id_col: str = "vec_id", vector_col: str = "embedding", k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, after
    turning each component x into ``floor(256 * x)``: ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``.

    ``is_query`` is a condition on ``id``.  A query is not its own neighbour, ties go
    to the smaller id, and fewer vectors give fewer rows.  Vectors that are null or
    hold null or non-finite components take no part; shorter ones count as filled
    up with zeros.  Rows with equal ids are candidates one by one."""
    whole = usable(vectors, id_col, vector_col).withColumn("v", F.transform("v", lambda x: F.floor(x * LEVELS).cast("double")))
    return search_in_blocks(whole, is_query, sorted_list_search(k), k, "long")


def exact_embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five exact neighbours of every fiftieth embedding."""
    return exact_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("id") % 50 == 0)

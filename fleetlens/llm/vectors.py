"""Compare a set of query vectors with all vectors of a table, in blocks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries that one task holds at a time.
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 2_048

#: (ids, vectors, query ids, queries) to (query number, vector number, score)
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``v`` (array of doubles) of the vectors that take part: not
    null and without null or non-finite components."""
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.select(F.col(id_col).cast("long").alias("id"), v.alias("v")).filter(F.col("id").isNotNull() & F.col("v").isNotNull() & finite)


def matrices(*vectors: pa.ChunkedArray) -> list[np.ndarray]:
    """One matrix for each column of vectors, all filled up with zeros to the longest one."""
    columns = [v.combine_chunks() for v in vectors]
    lengths = [c.value_lengths().to_numpy() for c in columns]
    width = max(1, *(int(n.max()) for n in lengths))
    out = [np.zeros((len(c), width)) for c in columns]
    for x, column, n in zip(out, columns, lengths, strict=True):
        x[np.arange(width) < n[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def search_in_blocks(vectors: DataFrame, is_query: Column, search: Search, k: int, kind: str) -> DataFrame:
    """The ``k`` best vectors of each query: ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``; ties go to the smaller id.  Queries with equal ids are searched
    and ranked one by one, so each of them has its own ranks.

    Vectors and queries are dealt into blocks by a hash of the id.  Each pair of
    blocks is searched by one task, which returns at most ``k`` rows per query.
    So memory is bounded, equal vectors spread evenly, and no row is left out."""
    n, queries = vectors.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    blocks, packs = max(1, -(-n // BLOCK_ROWS)), max(1, -(-queries // BLOCK_QUERIES))
    numbers = lambda size: F.explode(F.sequence(F.lit(0), F.lit(size - 1)))
    dealt = lambda size: F.pmod(F.xxhash64("id"), F.lit(size)).cast("int")
    left = vectors.select(dealt(blocks).alias("block"), numbers(packs).alias("pack"), "id", "v")
    right = (vectors.filter(is_query).withColumn("query", F.monotonically_increasing_id())
             .select(numbers(blocks).alias("block"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(packs)).cast("int").alias("pack"), "query", F.col("id").alias("query_id"), F.col("v").alias("query_v")))

    def run(own: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(own) or not len(asked):
            row = query = vec = score = np.zeros(0)
        else:
            ids, asking = own["id"].to_numpy(), asked["query_id"].to_numpy()
            by_id = np.argsort(ids, kind="stable")
            x, queries = matrices(own["v"], asked["query_v"])
            query, vec, score = search(ids[by_id], x[by_id], asking, queries)
            row, query, vec = asked["query"].to_numpy()[query], asking[query], ids[by_id][vec]
        return pa.table({"query": pa.array(row, pa.int64()), "query_id": pa.array(query, pa.int64()), "vec_id": pa.array(vec, pa.int64()), "score": pa.array(score, pa.float64())})

    found = (left.groupBy("block", "pack").cogroup(right.groupBy("block", "pack"))
             .applyInArrow(run, "query long, query_id long, vec_id long, score double"))
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", F.col("score").cast(kind).alias("score"))

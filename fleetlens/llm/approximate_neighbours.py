"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation (three rounds of random signs and a fast Hadamard transform)
turns a unit vector; its cell is the signed axis nearest to it.  Each table has
a rotation of its own.  A query probes its nearest cells in every table, not
only the first, and all vectors found there are ranked by exact inner product.
If they are too few, it goes on to the next nearest cells.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.vectors import search_in_blocks, usable

NEIGHBOURS = 20
TABLES = 8
#: Share of a table's cells that a query probes.
PROBES = 0.14


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    width, half = x.shape[1], 1
    while half < width:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), width)
        half *= 2
    return x / np.sqrt(width)


def rotated(x: np.ndarray, table: int) -> np.ndarray:
    """Closeness of each vector to every signed axis: first all positive ones."""
    width = 1 << max(1, (x.shape[1] - 1).bit_length())
    turned = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    signs = np.random.Generator(np.random.PCG64(table)).integers(0, 2, (3, width)) * 2 - 1
    for flip in signs:
        turned = hadamard(turned * flip)
    return np.concatenate([turned, -turned], axis=1)


def nearest_cells(query: np.ndarray, cells: list[np.ndarray], least: int) -> np.ndarray:
    """Marks of the vectors in a query's nearest cells of all tables, read in step
    until they hold at least ``least`` vectors."""
    turn = np.full(len(cells[0]), np.iinfo(np.int64).max)
    for table, cell in enumerate(cells):
        near = rotated(query[None], table)[0]
        place = np.empty(len(near), np.int64)
        place[np.argsort(-near, kind="stable")] = np.arange(len(near))
        turn = np.minimum(turn, place[cell])
    return turn <= np.partition(turn, least - 1)[least - 1]


def cross_polytope_search(k: int, tables: int, probes: float):
    def search(ids: np.ndarray, x: np.ndarray, asking: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        unit = x / np.linalg.norm(x, axis=1, keepdims=True)
        cells, probed = [], []
        for table in range(tables):
            cells.append(np.argmax(rotated(unit, table), axis=1))
            near = rotated(queries, table)
            n = max(1, round(near.shape[1] * probes))
            hit = np.zeros(near.shape, bool)
            np.put_along_axis(hit, np.argpartition(-near, n - 1, axis=1)[:, :n], True, axis=1)
            probed.append(hit)
        found = []
        for q, query in enumerate(queries):
            candidate = np.zeros(len(x), bool)
            for cell, hit in zip(cells, probed, strict=True):
                candidate |= hit[q][cell]
            other = ids != asking[q]
            least = min(k, np.count_nonzero(other))
            if np.count_nonzero(candidate & other) < least:
                # The query's own rows may be among the nearest.
                candidate |= nearest_cells(query, cells, least + len(x) - np.count_nonzero(other))
            at = np.flatnonzero(candidate & other)
            rough = x[at] @ query
            if len(at) > k:
                near = rough >= np.partition(rough, len(at) - k)[len(at) - k] - 1e-9 * (1 + np.abs(rough).max())
                at = at[near]
            score = (x[at] * query).sum(axis=1)  # equal vectors get equal scores
            order = np.lexsort((ids[at], -score))[:k]
            found.append((np.full(len(order), q), at[order], score[order]))
        return tuple(np.concatenate(part) for part in zip(*found, strict=True))

    return search


def approximate_neighbours(vectors: DataFrame, is_query, id_col: str = "vec_id", vector_col: str = "embedding",
                           k: int = NEIGHBOURS, tables: int = TABLES, probes: float = PROBES) -> DataFrame:
    """About the ``k`` vectors with the largest inner product with each query:
    ``query_id``, ``rank`` (from 1), ``vec_id`` and the exact ``score``.

    ``is_query`` is a condition on ``id``.  More tables or probes find more of the
    true neighbours and compare more vectors; each query gets ``k`` rows, or all
    other vectors if they are fewer.  A query is not its own neighbour
    and ties go to the smaller id.  Vectors that are null or zero or
    hold null or non-finite components take no part; shorter ones count as filled
    up with zeros."""
    own = usable(vectors, id_col, vector_col).filter(F.exists("v", lambda x: x != 0))
    return search_in_blocks(own, is_query, cross_polytope_search(k, tables, probes), k, "double")


def approximate_embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty neighbours found of every twentieth embedding."""
    return approximate_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("id") % 20 == 0)

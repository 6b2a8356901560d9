"""Vector search against a full comparison."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import approximate_neighbours, exact_top_k, vectors


def table(spark, n=700, copies=150):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(n, 24))
    x[:copies] = x[0]  # a large group of equal vectors
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(x)]
    odd = [(n + 4, None, "a"), (n + 1, [float("nan")] * 24, "b"), (n + 2, [None] * 24, "c"), (n + 3, [float("inf")] * 24, "d"), (n, [1.0], "e"), (None, x[1].tolist(), "f")]
    x = np.vstack([x, np.eye(1, 24)])  # the short one, filled up
    return x, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")


def expected(x, k, every):
    out = {}
    for q in range(0, len(x), every):
        score = x @ x[q]
        order = [i for i in np.lexsort((np.arange(len(x)), -score.round(12))) if i != q][:k]
        out[q] = order
    return out


@pytest.mark.parametrize("block", [16_384, 90])
def test_exact_neighbours(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block)
    monkeypatch.setattr(vectors, "BLOCK_QUERIES", 5)
    x, rows = table(spark)
    got = exact_top_k.exact_neighbours(rows, F.col("id") % 50 == 0).orderBy("query_id", "rank").collect()
    whole = np.floor(x * 256)
    assert {q: [r.vec_id for r in got if r.query_id == q] for q in range(0, len(x), 50)} == expected(whole, 5, 50)
    assert all(r.score == int(whole[r.query_id] @ whole[r.vec_id]) for r in got)


def test_approximate_neighbours(spark):
    x, rows = table(spark)
    rows = rows.union(spark.createDataFrame([(9000, [0.0] * 24, "zero")], rows.schema))
    got = approximate_neighbours.approximate_neighbours(rows, F.col("id") % 20 == 0).collect()
    true = expected(x, 20, 20)
    found = {q: {r.vec_id for r in got if r.query_id == q} for q in true}
    assert sum(len(found[q] & set(true[q])) for q in true) >= 0.9 * sum(map(len, true.values()))
    assert all(abs(r.score - x[r.query_id] @ x[r.vec_id]) < 1e-12 and r.vec_id != r.query_id for r in got)
    equal = sorted((r.rank, r.vec_id) for r in got if r.query_id == 0)
    assert equal == [(i, i) for i in range(1, 21)]  # ties go to smaller ids


def test_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.1, 0.2])], "vec_id long, embedding array<float>")
    for search in (exact_top_k.exact_neighbours, approximate_neighbours.approximate_neighbours):
        got = search(rows, F.col("id") == 0)
        assert [(r.rank, r.vec_id) for r in got.orderBy("rank").collect()] == [(1, 1), (2, 2)]
        assert search(rows.limit(0), F.col("id") == 0).isEmpty()
        assert search(rows.limit(1), F.col("id") == 0).isEmpty()


def test_one_longer_vector_removes_no_other(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.5]), (1, [0.5, 0.5]), (2, [0.5, 0.25, 9.0]), (3, [0.25])], "vec_id long, embedding array<double>")
    for search, unit in ((exact_top_k.exact_neighbours, 256 * 256), (approximate_neighbours.approximate_neighbours, 1)):
        got = search(rows, F.col("id") == 0).orderBy("rank").collect()
        assert [(r.vec_id, r.score) for r in got] == [(1, 0.75 * unit), (2, 0.625 * unit), (3, 0.25 * unit)]


def test_queries_with_equal_ids_are_ranked_one_by_one(spark):
    x = np.random.default_rng(8).normal(size=(40, 8))
    rows = spark.createDataFrame([(max(i, 1), v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    for search, k in ((exact_top_k.exact_neighbours, 5), (approximate_neighbours.approximate_neighbours, 20)):
        got = search(rows, F.col("id") == 1).collect()
        assert sorted(r.rank for r in got) == sorted([*range(1, k + 1)] * 2)
    whole = np.floor(x * 256)
    best = [np.argsort(-(whole[2:] @ whole[i]))[:5] + 2 for i in (0, 1)]
    got = exact_top_k.exact_neighbours(rows, F.col("id") == 1).collect()
    assert sorted(r.vec_id for r in got) == sorted(np.concatenate(best).tolist())


def test_every_query_gets_all_its_rows(spark):
    rng = np.random.default_rng(6)
    few = rng.normal(size=(15, 64))
    many = np.vstack([np.tile(-few[0], (300, 1)), few])  # opposite to one query, far from the others
    for x in (few, many):
        rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
        got = approximate_neighbours.approximate_neighbours(rows, F.col("id") >= len(x) - 15).groupBy("query_id").agg(F.countDistinct("vec_id").alias("n")).collect()
        assert [r.n for r in got] == [min(20, len(x) - 1)] * 15


def test_hadamard_keeps_lengths():
    x = np.random.default_rng(1).normal(size=(5, 32))
    assert np.allclose(np.linalg.norm(approximate_neighbours.hadamard(x), axis=1), np.linalg.norm(x, axis=1))
    assert np.allclose(approximate_neighbours.hadamard(approximate_neighbours.hadamard(x)), x)

"""Whitening and search of embeddings against plain numpy, on small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.llm import jobs, ranking, vectors, whitening

SCHEMA = "vec_id long, embedding array<float>, n string"
ODD = [(900, None, "x"), (901, [1.0, None, 2.0, 0.5], "x"), (902, [float("nan")] * 4, "x"), (903, [float("inf"), 0.0, 0.0, 0.0], "x"),
       (904, [], "x"), (905, [1.0], "x")]


def made_up(rows, seed=3):
    rng = np.random.default_rng(seed)
    return [(i, [float(x) for x in v], "x") for i, v in enumerate((rng.normal(size=(rows, 4)) * [4, 2, 1, 0.5]).astype(np.float32))]


def scaled(rows):
    return np.array([np.floor(np.array(v, np.float64) * 1024) for _, v, _ in rows])


def test_whitening_equals_an_eigenvalue_solver(spark):
    rows = made_up(300)
    got = whitening.whiten(spark.createDataFrame(rows + ODD, SCHEMA), 3).orderBy("vec_id").collect()
    x = scaled(rows)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    values, directions = values[::-1][:3], directions[:, ::-1][:, :3]
    want = (x - x.mean(axis=0)) @ directions / np.sqrt(values)
    white = np.array([r.whitened for r in got])
    assert [r.vec_id for r in got] == list(range(300)) and {r.n for r in got} == {300}
    assert np.allclose(white * np.sign(white[0] * want[0]), want, atol=1e-10)
    assert np.allclose(got[0].explained, values / np.cov(x.T, bias=True).trace(), rtol=1e-12)
    assert [r.deviation for r in got] == [int(d) for d in ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1)]
    assert got[0].identity_error < 1e-12


def test_whitening_of_equal_eigenvalues_and_low_rank(spark):
    # the corners of a square and its centre: two equal eigenvalues, and two directions without variance
    corners = [(1.0, 0.0), (-1.0, 0.0), (0.0, 1.0), (0.0, -1.0), (0.0, 0.0)]
    rows = [(i, [a, b, 1.0, 0.0], "x") for i, (a, b) in enumerate(corners)]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got[0].whitened) == 2 and got[0].explained == [0.5, 0.5] and got[0].identity_error < 1e-12


@pytest.mark.parametrize("rows", [[], ODD[:4], [(1, [1.0, 2.0], "x")], [(1, [1.0, 2.0], "x"), (1, [1.0, 2.0], "x")]])
def test_nothing_to_whiten(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_characteristic_polynomial_and_roots():
    roots = [9, 5, 5, 5, 2, 0]
    polynomial = [1]
    for r in roots:
        polynomial = [a - r * b for a, b in zip([0, *polynomial], [*polynomial, 0])]
    assert whitening.largest_roots(polynomial, 4, 100) == [9, 5, 5, 5]
    assert whitening.largest_roots(polynomial, 9, 100) == [9, 5, 5, 5, 2]
    matrix = np.array([[2, 1, 0], [1, 2, 0], [0, 0, 7]], object)
    assert whitening.polynomial_modulo(matrix, 1009).tolist() == [-21 % 1009, 31, -11 % 1009, 1]


def test_large_and_whole_components():
    import pyarrow as pa

    rows, x = vectors.whole_numbers(pa.array([[3e38, -1.5], None, [0.0009, -0.0009]], pa.list_(pa.float32())), 2)
    assert rows.tolist() == [0, 2] and x.tolist() == [[2**53, -1536], [0, -1]]
    assert whitening.products(x)[0, 0] == 2**106


def best(rows, k):
    x = scaled(rows).astype(np.int64)
    found = []
    for i, (name, _, _) in enumerate(rows):
        if name is not None and name % 5 == 0:
            scores = x @ x[i]
            order = sorted((j for j in range(len(rows)) if j != i), key=lambda j: (-scores[j], rows[j][0] is None, rows[j][0] or 0))
            found += [(name, rank + 1, rows[j][0], int(scores[j])) for rank, j in enumerate(order[:k])]
    return sorted(found, key=str)


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK", 50)
    rows = made_up(700)
    # ties, a repeated row and a null id
    rows += [(1000 + i, rows[7][1], "x") for i in range(5)] + [rows[10], (None, rows[10][1], "x")]
    got = ranking.nearest(spark.createDataFrame(rows + ODD, SCHEMA).repartition(5), F.col("vec_id") % 5 == 0, 4)
    assert sorted(map(tuple, got.collect()), key=str) == best(rows, 4)


def test_search_with_few_rows(spark):
    rows = made_up(3)
    got = ranking.nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0)
    assert [(r.query_id, r.rank) for r in got.orderBy("rank").collect()] == [(0, 1), (0, 2)]
    assert ranking.nearest(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0


def test_reading_lists_stops_early_and_keeps_the_best():
    rng = np.random.default_rng(5)
    x = rng.integers(-1000, 1000, (4000, 6))
    x[:8] *= 5
    for query, kept in zip(x[:8], ranking.read_lists(x, x[:8], np.full(8, -np.inf), 3)):
        assert set(np.argsort(-(x @ query))[:3]) <= set(kept) and len(kept) <= ranking.FEW


def test_jobs_over_the_tables(spark, sf0001):
    white = jobs.whitened_embeddings(spark, sf0001)
    assert white.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert white.groupBy("vec_id").count().where("count <> 8").count() == 0
    assert jobs.nearest_embeddings(spark, sf0001).groupBy("query_id").count().where("count <> 10").count() == 0

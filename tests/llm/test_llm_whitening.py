"""Whitened embeddings against plain linear algebra, over stored vectors and odd rows made up for the test."""

import math

import numpy as np
import pytest

from carelake.llm import jobs, spectra, whitening
from carelake.sources.tables import read_table


def check(got, rows, components=32):
    """``got`` and ``rows`` map ids to results and to vectors without odd ones."""
    x = np.array([[math.floor(64 * c) for c in v] for _, v in rows], object)
    n = len(x)
    centred = (x - x.sum(axis=0) / n).astype(float)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    values = values[values > 1e-9 * max(values[0], 1e-300)]
    expected = centred @ vectors[:, :len(values)] / np.sqrt(values)
    assert [r.vec_id for r in got] == [i for i, _ in rows]
    w = np.array([r.whitened for r in got])
    assert w.shape == expected.shape
    signs = np.sign((w * expected).sum(axis=0))
    assert np.allclose(w * signs, expected, atol=1e-7)
    exact = ((n * x - x.sum(axis=0))**2).sum(axis=1)
    assert [(r.n, r.deviation) for r in got] == [(n, d if d < 2**63 else None) for d in exact]
    assert np.allclose(got[0].explained, values / np.trace(centred.T @ centred / n))
    assert all(r.identity_error < 1e-9 for r in got)


def test_stored_vectors(spark, smallest):
    stored = read_table(spark, smallest, "embeddings")
    rows = [(r.vec_id, r.embedding) for r in stored.orderBy("vec_id").collect()]
    check(whitening.whiten(stored).orderBy("vec_id").collect(), rows)
    long = jobs.whiten_embeddings(spark, smallest)
    assert long.count() == 32 * len(rows)
    assert long.agg({"component": "min"}).first()[0] == 1


def test_odd_rows(spark):
    good = [(1, [1.0, 2.0, 3.0]), (2, [4.0, -1.0, 0.5]), (2, [4.0, -1.0, 0.5]), (3, [0.0, 0.0, 99.0]), (4, [-7.5, 2.0, 0.015625])]
    odd = [(5, None), (6, [1.0, None, 2.0]), (7, [1.0, float("nan"), 2.0]), (8, [float("inf"), 0.0, 0.0]), (9, []), (10, [1.0, 2.0]), (None, None)]
    schema = "vec_id long, embedding array<double>, n string, label string"
    vectors = spark.createDataFrame([(i, v, "own", "a") for i, v in good + odd], schema).repartition(3)
    whitened = whitening.whiten(vectors)
    assert whitened.columns == ["vec_id", "embedding", "label", "n", "deviation", "whitened", "explained", "identity_error"]
    check(whitened.orderBy("vec_id").collect(), good)

    assert whitening.whiten(vectors.where("vec_id > 4")).count() in (0, 1)
    assert whitening.whiten(vectors.limit(0)).count() == 0
    far = whitening.whiten(spark.createDataFrame([(1, [3e9, 1.0]), (2, [0.0, 1e300]), (3, [2.0, 5.0])], "vec_id long, embedding array<double>"))
    assert [r.deviation for r in far.collect()] == [None] * 3 and far.first().identity_error < 1e-9
    same = whitening.whiten(vectors.where("vec_id = 2")).collect()
    assert [(r.deviation, r.whitened) for r in same] == [(0, []), (0, [])]


def test_equal_eigenvalues(spark):
    corners = [(i, [float(a), float(b), 0.0]) for i, (a, b) in enumerate([(1, 0), (-1, 0), (0, 1), (0, -1)])]
    rows = whitening.whiten(spark.createDataFrame(corners, "vec_id long, embedding array<float>")).collect()
    assert len(rows[0].whitened) == 2 and rows[0].identity_error < 1e-12 and rows[0].explained == [0.5, 0.5]


@pytest.mark.parametrize("size", [1, 2, 5, 9])
def test_characteristic_polynomial(spark, size):
    rng = np.random.default_rng(size)
    a = rng.integers(-9, 9, (size, size - size // 3)).astype(object)
    matrix = a @ a.T
    polynomial = spectra.characteristic_polynomial(spark, matrix)
    assert np.allclose(np.array(polynomial[::-1], float), np.poly(matrix.astype(float)), rtol=1e-6, atol=1e-3 * float(np.trace(matrix))**(size / 2))
    # Every matrix satisfies its own characteristic equation.
    power, total = np.eye(size, dtype=object).astype(int).astype(object), np.zeros((size, size), object)
    for c in polynomial:
        total, power = total + c * power, power @ matrix
    assert not total.any()

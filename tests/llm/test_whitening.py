"""Whitening against an exact rational polynomial and NumPy's eigenvectors, and on odd rows.  All vectors are made up."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from ordercast.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, id string, x int, n string"


def rows(vectors) -> list[tuple]:
    return [(i, v, "a", 1, "b") for i, v in enumerate(vectors)]


def exact_polynomial(matrix: np.ndarray) -> list[Fraction]:
    """Faddeev and LeVerrier's recurrence in fractions."""
    size = len(matrix)
    a, m, found = matrix.astype(object) + Fraction(0), np.zeros((size, size), object), [Fraction(1)]
    for k in range(1, size + 1):
        m = a @ m + found[-1] * np.eye(size, dtype=int)
        found.append(-sum(np.diag(a @ m)) / k)
    return found


def test_polynomial_is_exact(spark):
    random = np.random.default_rng(1)
    for size, rank in ((1, 1), (2, 1), (7, 7), (9, 4)):
        half = random.integers(-10 ** 6, 10 ** 6, (size, rank)).astype(object)
        matrix = half @ half.T
        assert whitening.characteristic_polynomial(spark, matrix) == exact_polynomial(matrix)


def test_roots_of_a_known_polynomial():
    polynomial = [1]
    for root in (0, 3, 5, 5, 10 ** 9, 10 ** 9 + 1):
        polynomial = [a - root * b for a, b in zip([*polynomial, 0], [0, *polynomial])]
    assert whitening.largest_roots(polynomial, 3 * 10 ** 9, 6) == [(10 ** 9 + 1, 1), (10 ** 9, 1), (5, 2), (3, 1)]


def test_equals_plain_eigenvectors(spark):
    random = np.random.default_rng(2)
    vectors = (random.normal(size=(80, 6)) * [5, 3, 2, 1, .5, .2]).astype(np.float32)
    vectors = np.concatenate([vectors, vectors[:30]])  # copies must not count in the fit
    got = whitening.whiten(spark.createDataFrame(rows(vectors.tolist()), SCHEMA), count=4).orderBy("vec_id").collect()
    x = np.floor(64 * vectors.astype(float))
    distinct = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (x - distinct.mean(0)) @ axes[:, :-5:-1] / np.sqrt(values[:-5:-1])
    assert np.allclose(np.abs([r.whitened for r in got]), np.abs(expected), atol=1e-9)
    assert np.allclose(got[0].explained, values[:-5:-1] / values.sum(), rtol=1e-9)
    assert got[0].n == len(distinct) and got[0].identity_error < 1e-12
    away = len(distinct) * x - distinct.sum(0)
    assert [int(r.deviation) for r in got] == [int(d) for d in (away ** 2).sum(1)]
    fitted = np.array([r.whitened for r in got])[np.unique(x, axis=0, return_index=True)[1]]
    assert np.allclose(np.cov(fitted.T, bias=True), np.eye(4), atol=1e-9)


def test_equal_variances_give_orthogonal_components(spark):
    cross = [[s if j == k else 0.0 for j in range(4)] for k in range(4) for s in (1.0, -1.0)]
    got = np.array([r.whitened for r in whitening.whiten(spark.createDataFrame(rows(cross), SCHEMA)).collect()])
    assert got.shape == (8, 4) and np.allclose(np.cov(got.T, bias=True), np.eye(4), atol=1e-12)


@pytest.mark.parametrize("vectors, kept, components", [
    ([], 0, 0),
    ([None, [], [float("nan"), 1.0], [float("inf"), 1.0], [None, 1.0]], 0, 0),
    ([[1.0, 2.0]], 1, 0),
    ([[1.0, 2.0]] * 3, 3, 0),
    ([[1.0, 2.0], [3.0, 6.0], None, [1.0], [2.0, 4.0]], 3, 1),
    ([[1e9, 0.0], [-1e9, 0.0], [1e30, 0.0]], 2, 1),
])
def test_odd_vectors(spark, vectors, kept, components):
    got = whitening.whiten(spark.createDataFrame(rows(vectors), SCHEMA)).collect()
    assert len(got) == kept and all(len(r.whitened) == components for r in got)

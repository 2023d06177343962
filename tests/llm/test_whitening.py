"""Whitening against numpy's eigenvectors and exact determinants."""

import math
from fractions import Fraction

import numpy as np
import pytest

from rentscope.llm import queries
from rentscope.llm.whitening import characteristic_polynomial, largest_roots, null_vectors, whiten

SCHEMA = "vec_id long, embedding array<float>, n long"


def _expected(vectors):
    x = np.floor(1024 * np.array(vectors, np.float64)) + 100_000
    apart = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(apart.T @ apart / len(x))
    order = np.argsort(-values)
    whole = x.astype(np.int64)
    deviation = ((len(x) * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    return deviation, apart @ axes[:, order] / np.sqrt(values[order]), values[order] / values.sum()


def test_equals_numpy(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 12)) * np.linspace(0.05, 1, 12)).astype(np.float32)
    rows = whiten(spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], SCHEMA)).collect()
    deviation, white, explained = _expected(vectors)
    assert len(rows) == 300 * 8 and {r.n for r in rows} == {300}
    signs = {}
    for r in rows:
        expected = white[r.vec_id, r.component - 1]
        sign = signs.setdefault(r.component, math.copysign(1, r.whitened * expected))
        assert r.whitened == pytest.approx(sign * expected, abs=1e-9)
        assert r.deviation == deviation[r.vec_id]
        assert r.explained == pytest.approx(explained[r.component - 1], rel=1e-9)
        assert r.identity_error < 1e-9


def test_polynomial_and_repeated_roots(spark):
    # Roots 9, 4, 4 and 0 along axes that are turned by a rational rotation.
    turn = [[Fraction(3, 5), Fraction(4, 5), 0, 0], [Fraction(-4, 5), Fraction(3, 5), 0, 0], [0, 0, 1, 0], [0, 0, 0, 1]]
    roots = [9, 4, 4, 0]
    matrix = [[int(25 * sum(turn[k][i] * roots[k] * turn[k][j] for k in range(4))) for j in range(4)] for i in range(4)]
    polynomial = characteristic_polynomial(spark, matrix)
    assert polynomial == [0, -225 * 100 * 100, 225 * 200 + 100 * 100, -425, 1]
    found = largest_roots(polynomial, 8)
    assert [float(x) for x in found] == pytest.approx([225, 100, 100])
    axes = null_vectors(matrix, found)
    assert np.allclose(axes.T @ axes, np.eye(3), atol=1e-15)
    assert np.allclose(np.array(matrix) @ axes, axes * [225, 100, 100], atol=1e-12)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    odd = [(1, None), (2, [nan, 1.0, 0.0]), (3, [inf, 0.0, 0.0]), (4, [None, 1.0, 0.0]), (5, []), (6, [1.0, 2.0])]
    good = [(7, [0.0, 0.0, 1.0]), (7, [0.0, 0.0, 1.0]), (8, [1.0, 0.0, 1.0]), (9, [1e30, -1e30, 1.0])]
    rows = whiten(spark.createDataFrame([(i, v, 0) for i, v in odd + good], SCHEMA)).collect()
    assert sorted(r.vec_id for r in rows) == [7, 7, 7, 7, 8, 8, 9, 9] and {r.n for r in rows} == {4}
    assert all(r.deviation is None for r in rows)
    for rows in ([], odd[:5], good[:2]):
        assert whiten(spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA)).count() == 0


def test_whole_table(spark, small):
    rows = queries.whitened_vectors(spark, small).collect()
    assert len(rows) == 500 * 8 and max(r.identity_error for r in rows) < 1e-9

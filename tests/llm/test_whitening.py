"""Whitened components against a dense eigenvalue decomposition of the same vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cairn.llm.whitening import orthogonal, pivoted_cholesky, principal, whitened

VECTORS = "vec_id long, embedding array<double>, n int"


def made_up(n, width, seed=1):
    random = np.random.default_rng(seed)
    return random.normal(size=(n, width)) @ random.normal(size=(width, width)) * 3 + random.normal(size=width) * 50


def expected(vectors, k):
    """(deviation, whitened up to sign, explained) from numpy's own decomposition."""
    x = np.floor(64 * np.asarray(vectors)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    centred = (n * fit - total) / n
    values, components = np.linalg.eigh(centred.T @ centred / n)
    values, components = values[::-1][:k], components[:, ::-1][:, :k]
    share = values / (centred**2).sum() * n
    return n, ((n * x - total) ** 2).sum(axis=1), (n * x - total) / n @ components / np.sqrt(values), share


def test_equals_a_dense_decomposition(spark):
    vectors = made_up(300, 20)
    rows = [(i, list(map(float, v)), 0) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [1.0, None] * 10, 0), (902, [math.nan] * 20, 0), (903, [math.inf] * 20, 0)]
    copies = [(1000 + i, rows[0][1], 0) for i in range(200)]  # a hot vector counts once
    got = whitened(spark.createDataFrame(rows + odd + copies, VECTORS), most=16).collect()
    assert len(got) == 500 * 16
    n, deviation, white, share = expected(vectors, 16)
    table = {(r["vec_id"], r["component"]): r for r in got}
    assert {r["n"] for r in got} == {n} and len({r["identity_error"] for r in got}) == 1
    assert got[0]["identity_error"] < 1e-9
    for c in range(16):
        own = np.array([table[i, c + 1]["whitened"] for i in range(300)])
        assert min(np.abs(own - white[:, c]).max(), np.abs(own + white[:, c]).max()) < 1e-8
        assert table[0, c + 1]["explained"] == pytest.approx(share[c], rel=1e-10)
    assert [table[i, 1]["deviation"] for i in range(300)] == deviation.tolist()
    assert table[1000, 5]["whitened"] == table[0, 5]["whitened"]


def test_fewer_directions_than_dimensions(spark):
    flat = [(i, [float(i), 2.0 * i, 5.0], 0) for i in range(30)] + [(None, [7.0], 0)]
    got = whitened(spark.createDataFrame(flat, VECTORS)).collect()
    assert {r["component"] for r in got} == {1, 2} and sum(r["vec_id"] is None for r in got) == 2
    line = whitened(spark.createDataFrame(flat[:30], VECTORS)).collect()
    assert {r["component"] for r in line} == {1} and line[0]["explained"] == pytest.approx(1)


def test_nothing_to_whiten(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)], VECTORS)
    assert whitened(one).count() == 0
    assert whitened(one.where("false")).count() == 0
    assert whitened(spark.createDataFrame([(1, [], 0), (2, None, 0)], VECTORS)).count() == 0


@pytest.mark.parametrize("rank", [1, 7, 12])
def test_factor_and_rotations(rank):
    part = np.random.default_rng(rank).normal(size=(12, rank))
    matrix = part @ part.T
    factor = pivoted_cholesky(matrix)
    assert factor.shape[1] == rank and np.allclose(factor @ factor.T, matrix)
    products = orthogonal(factor).T @ orthogonal(factor)
    assert np.allclose(products, np.diag(np.diag(products)))
    values, components = principal(matrix)
    assert np.allclose(components * values @ components.T, matrix) and (np.diff(values) <= 0).all()

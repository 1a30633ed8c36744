"""Whitening against numpy's own eigenvalues.  All vectors here are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from kilowave.llm import whitening


def spectra():
    draw = np.random.default_rng(5)
    turn, _ = np.linalg.qr(draw.normal(size=(12, 12)))
    for values in ([9, 8, 7, 6, 5, 4, 3, 2, 1, 1, 1, 1], [9, 9, 9, 5, 5, 1, 0, 0, 0, 0, 0, 0], [1] * 12, [1, 1 - 1e-11] + [1e-6] * 10, [0] * 12):
        yield (turn * values) @ turn.T, sorted(values, reverse=True)


@pytest.mark.parametrize("matrix, values", list(spectra()))
def test_leading_eigenpairs(matrix, values):
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.leading(matrix, 8)
    want = [v for v in values[:8] if v > 0]
    assert np.allclose(found, want, rtol=0, atol=1e-11) and len(vectors) == len(want)
    assert np.allclose(vectors @ vectors.T, np.eye(len(want)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-11)


def test_inertia_needs_pivots_of_two_rows():
    assert whitening.negatives(np.array([[0.0, 1, 0], [1, 0, 0], [0, 0, -2]])) == 2


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 7) for i, v in rows], "vec_id long, embedding array<double>, n int")


def test_whitened_vectors_equal_a_plain_version(spark):
    draw = np.random.default_rng(6)
    rows = [(i, (draw.normal(size=10) * np.arange(1, 11)).tolist()) for i in range(300)]
    odd = [(300, None), (301, [1.0, None]), (302, [float("nan")] * 10), (303, [float("inf")] * 10), (None, [0.5] * 10), (5, rows[5][1]), (304, [1.0, 2.0]), (305, [])]
    got = whitening.whiten(vectors(spark, rows + odd)).toPandas()
    kept = rows + odd[4:]
    x = np.array([np.floor(1024 * np.pad(v, (0, 10 - len(v)))) + 100_000 for _, v in kept]).astype("i8")
    n, total = len(x), x.sum(0)
    centred = x - total / n
    spread = centred.T @ centred / n
    values, axes = np.linalg.eigh(spread)
    white = np.abs(centred @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8]))
    assert len(got) == 8 * n and (got["n"] == n).all() and got["identity_error"].max() < 1e-9
    assert np.allclose(got.groupby("component")["explained"].first(), values[::-1][:8] / np.trace(spread))
    for i in (0, 5, 299, 304, 305):
        mine = got[got["vec_id"] == i].sort_values("component")
        at = [k for k, (j, _) in enumerate(kept) if j == i]
        assert np.allclose(np.abs(mine[mine["component"] == 3]["whitened"]), white[at, 2])
        assert set(mine["deviation"]) == {int(((n * x[k] - total) ** 2).sum()) for k in at}


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, []), (2, None)]], ids=["empty", "one", "equal", "without entries"])
def test_vectors_without_variance_give_no_rows(spark, rows):
    assert whitening.whiten(vectors(spark, rows)).count() == 0

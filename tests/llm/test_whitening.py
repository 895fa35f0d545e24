"""Whitening and spectrum slicing against dense linear algebra. All vectors are made up for the tests."""

import numpy as np
import pytest

from clickwise.llm.whitening import eigenvalues_above, fit_whitening, integer_vector, leading_eigenpairs, whiten


def _symmetric(values, seed=1):
    axes, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values),) * 2))
    return (axes * values) @ axes.T


def test_inertia_counts():
    rng = np.random.default_rng(2)
    for size in (1, 2, 3, 9, 30):
        for _ in range(20):
            matrix = rng.integers(-3, 4, (size, size)).astype(float)
            matrix = matrix + matrix.T
            for shift in (-2.5, 0.1, 1.7):
                assert eigenvalues_above(matrix, shift) == int((np.linalg.eigvalsh(matrix) > shift).sum())
    assert eigenvalues_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1
    assert eigenvalues_above(np.zeros((4, 4)), 0.0) == 0


@pytest.mark.parametrize(
    "values",
    [
        [9.0, 5.0, 4.0, 1.0, 0.5, 0.1],
        [5.0, 5.0 - 1e-7, 5.0 - 2e-7, 4.9, 4.8, 1.0],
        [7.0, 3.0, 3.0, 3.0, 1.0],
        [1.0] * 6,
        [4.0, 2.0, 0.0, 0.0, 0.0],
        [1e12, 1.0, 0.9, 0.8, 0.7],
        [2.0],
    ],
)
def test_leading_eigenpairs(values):
    matrix = _symmetric(values)
    found, axes = leading_eigenpairs(matrix, 4)
    want = [v for v in values if v > 1e-10 * max(values)][:4]
    assert found == pytest.approx(want, rel=1e-9, abs=1e-12 * max(values))
    assert axes.T @ axes == pytest.approx(np.eye(len(want)), abs=1e-9)
    assert np.abs(matrix @ axes - axes * found).max() < 1e-12 * max(values)


def test_whitening_of_odd_rows(spark):
    rng = np.random.default_rng(4)
    usable = [[float(x) for x in rng.normal(size=6) * [5, 3, 2, 1, 1, 1]] for _ in range(300)]
    rows = usable + [usable[0]] * 200 + [None, [1.0, None] + [0.0] * 4, [float("nan")] * 6, [float("inf")] * 6]
    frame = spark.createDataFrame([(i, v, 1) for i, v in enumerate(rows)], "vec_id long, v array<double>, n int")
    vectors = frame.withColumn("x", integer_vector("v", 256))
    fitted = fit_whitening(vectors, "x")

    x = np.floor(256 * np.array(usable))
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert fitted.n == 300 and list(fitted.sums) == list(x.sum(axis=0))
    assert fitted.eigenvalues == pytest.approx(values[::-1][:4], rel=1e-12)
    assert fitted.explained == pytest.approx(values[::-1][:4] / values.sum(), rel=1e-12)
    assert fitted.identity_error < 1e-10

    got = {r.vec_id: r.whitened for r in whiten(vectors, fitted, "x").collect()}
    assert [got[i] for i in range(500, 504)] == [None] * 4
    want = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.abs([got[i] for i in range(300)]) == pytest.approx(np.abs(want), abs=1e-9)
    assert got[300] == got[0]


@pytest.mark.parametrize("rows", [[], [[1, 2]], [[3, 3]] * 4, [None], [[]]])
def test_nothing_to_whiten(spark, rows):
    frame = spark.createDataFrame([(r,) for r in rows], "x array<long>")
    fitted = fit_whitening(frame, "x")
    assert len(fitted.eigenvalues) == 0
    assert [r.whitened for r in whiten(frame, fitted, "x").collect()] == [None if r is None else [] for r in rows]

"""Whitened components against a plain eigendecomposition, and vectors that cannot be whitened."""

import numpy as np
import pytest

from tictrail.llm.whitening import fit_whitening, identity_error, refined_eigenvectors, whitened


def symmetric(values, seed=1):
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return (q * values) @ q.T


@pytest.mark.parametrize(
    "values",
    [np.linspace(9, 1, 40), [5.0] * 6 + [1.0] * 6, [3 + 1e-9, 3, 3 - 1e-9, 1, 1e-12, 0], [1e6, 1e6 - 1e-4, 1, 1e-3], [2.0], [0.0, 0.0]],
)
def test_eigenvectors_are_right_to_double_precision(values):
    a = symmetric(np.array(values))
    found, x = refined_eigenvectors(a, np.linalg.eigh(a.astype(np.float32))[1])
    scale = max(np.abs(a).max(), 1e-300)
    assert np.abs(x.T @ x - np.eye(len(a))).max() < 1e-14 * max(8, len(a))
    assert np.abs(a @ x - x * found).max() < 1e-14 * scale * max(8, len(a))
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-14 * scale * max(8, len(a))


def test_whitened_vectors_are_uncorrelated(spark):
    r = np.random.default_rng(5)
    data = r.normal(size=(600, 6)) @ r.normal(size=(6, 6)) + 1e6
    odd = [None, [], [1.0] * 5, [float("nan")] * 6, [None] * 6, [float("inf")] + [0.0] * 5]
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate([*data.tolist(), *odd])], "vec_id long, e array<double>, v string")
    model = fit_whitening(rows, "e", 4)
    assert (model.n, model.axes.shape) == (600, (6, 4))
    cov = np.cov(data.T, bias=True)
    values, vectors = np.linalg.eigh(cov)
    assert np.allclose(model.eigenvalues, values[::-1][:4]) and np.isclose(model.trace, np.trace(cov))
    out = rows.withColumn("w", whitened("e", model))
    got = {x.vec_id: x.w for x in out.collect()}
    assert all(got[600 + i] is None for i in range(len(odd)))
    want = (data - data.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs([got[i] for i in range(600)]), np.abs(want), atol=1e-6)
    assert identity_error(out, "w") < 1e-8


def test_equal_and_missing_vectors_have_no_components(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0])] * 3, "vec_id long, e array<double>")
    same, none = fit_whitening(rows, "e"), fit_whitening(rows.limit(0), "e")
    assert (same.n, same.axes.shape[1], none.n, none.axes.shape[1]) == (3, 0, 0, 0)
    assert [x.w for x in rows.select(whitened("e", same).alias("w")).collect()] == [[]] * 3
    assert [x.w for x in rows.select(whitened("e", none).alias("w")).collect()] == [None] * 3

"""Eigenvectors and whitened vectors, against a dense solver on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import spectrum, whitening

RNG = np.random.default_rng(7)


def with_eigenvalues(values):
    q, _ = np.linalg.qr(RNG.normal(size=(len(values), len(values))))
    return (q * np.asarray(values, float)) @ q.T


@pytest.mark.parametrize(
    "values",
    [RNG.uniform(1, 1.2, 64), [2.0] * 40, [5.0] * 3 + [1.0] * 50, [0.0] * 30 + [1e-3, 4.0], 2.0 ** -np.arange(30), [3.0], [-2.0, -1.0, 1.0]],
)
def test_largest_eigenpairs_equal_a_dense_solver(values):
    matrix = with_eigenvalues(values)
    matrix = (matrix + matrix.T) / 2
    for k in (1, 8, 100):
        found, vectors = spectrum.largest_eigenpairs(matrix, k)
        want = [v for v in np.sort(values)[::-1] if v > 1e-11][:k]
        assert np.allclose(found, want, rtol=0, atol=1e-12)
        assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-11)
        assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)


def test_inertia_counts_eigenvalues():
    values = RNG.normal(size=30)
    matrix = with_eigenvalues(values)
    for cut in (-1.0, 0.0, 0.3, 2.5):
        assert spectrum.count_above(matrix, cut) == (values > cut).sum()
    assert spectrum.count_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1


def test_whitened_vectors_have_unit_covariance(spark):
    # large offsets and small spread would drown in products that are not centred first
    x = np.floor(RNG.normal(size=(500, 6)) @ RNG.normal(size=(6, 6)) * 50) + 1e6
    x[400:] = x[3]
    odd = [None, [], [1.0] * 5, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("-inf")] * 6]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist() + odd)], "id long, vector array<double>").repartition(7)
    model = whitening.fit_whitening(df.select("vector"), 4)
    assert model.n == 500 and model.sums.tolist() == x.sum(axis=0).tolist()
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert np.allclose(model.variances, values[::-1][:4], rtol=1e-11)
    assert np.allclose(model.explained, values[::-1][:4] / values.sum())
    assert model.identity_error(df.select("vector")) < 1e-9
    got = {r.id: r.w for r in df.select("id", model.transform(F.col("vector")).alias("w")).collect()}
    assert len(got) == 506 and all(got[500 + k] is None for k in range(len(odd)))
    want = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    y = np.array([got[i] for i in range(500)])
    assert np.allclose(np.abs(y), np.abs(want), atol=1e-8)


def test_vectors_without_variance_have_no_components(spark):
    df = spark.createDataFrame([([1.0, 2.0],), ([1.0, 2.0],), (None,)], "vector array<double>")
    for rows, n in ((df, 2), (df.limit(0), 0), (df.where("vector IS NULL"), 0)):
        model = whitening.fit_whitening(rows)
        assert model.n == n and len(model.variances) == 0
        assert rows.select(model.transform(F.col("vector")).alias("w")).where("size(w) > 0").count() == 0

"""Whitening against numpy's full eigendecomposition."""

import numpy as np
import pytest

from feedpulse.llm import whitening


def _covariance(rng, n, variances):
    q, _ = np.linalg.qr(rng.standard_normal((n, n)))
    return (q * variances) @ q.T


@pytest.mark.parametrize("spectrum", [
    [9.0, 4.0, 1.0, 0.5, 0.1],
    [3.0, 3.0, 3.0, 1.0, 1.0, 0.0],
    [1e6, 1.0 + 1e-9, 1.0, 1e-3, 0.0, 0.0],
    [2.0], [0.0, 0.0], list(np.linspace(1, 1.001, 40)),
])
def test_leading_eigenpairs(spectrum):
    v = _covariance(np.random.default_rng(5), len(spectrum), np.array(spectrum))
    v = (v + v.T) / 2
    values, vectors = whitening.leading_eigenpairs(v, 32)
    wanted = np.sort([x for x in spectrum if x > 0])[::-1][:32]
    assert np.allclose(values, wanted, rtol=1e-9, atol=1e-12 * max(spectrum))
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-9)
    assert np.allclose(v @ vectors.T, vectors.T * values, atol=1e-10 * max(spectrum))


def test_inertia_counts_match_eigenvalues():
    rng = np.random.default_rng(3)
    for size in (1, 2, 3, 8, 30):
        a = rng.standard_normal((size, size))
        a = a + a.T
        np.fill_diagonal(a, 0)  # forces pivots of two
        for shift in rng.standard_normal(5):
            assert whitening.count_above(a, shift) == (np.linalg.eigvalsh(a) > shift).sum()
    assert whitening.count_above(np.zeros((3, 3)), 0.0) == 0


def test_components_against_numpy(spark):
    rng = np.random.default_rng(11)
    x = np.floor(rng.standard_normal((400, 6)) * [40, 30, 20, 10, 5, 2]).astype(int) + 1_000_000
    odd = [(900, None), (901, [1, 2, None, 4, 5, 6]), (902, [1, 2]), (903, [])]
    rows = [(i, r) for i, r in enumerate(x.tolist())] + [(0, x[0].tolist())] + odd
    got = whitening.whitened_components(spark.createDataFrame(rows, "id long, v array<long>").repartition(5), "id", "v", 4).toPandas()
    fitted = np.vstack([x, x[:1]])
    values, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(got) == 401 * 4 and set(got.n) == {401} and set(got.id) == set(range(400))
    assert got.identity_error.max() < 1e-9
    deviation = ((401 * x.astype(object) - fitted.astype(object).sum(axis=0)) ** 2).sum(axis=1)
    assert all(d == deviation[i] for i, d in zip(got.id, got.deviation))
    white = (x - fitted.mean(axis=0)) @ vectors / np.sqrt(values)
    for c in range(4):
        part = got[got.component == c + 1].drop_duplicates("id").sort_values("id")
        sign = np.sign(part.whitened.iloc[0] * white[0, c])
        assert np.allclose(part.whitened * sign, white[:, c], atol=1e-8)
        assert np.allclose(part.explained, values[c] / values.sum())


def test_floats_extra_columns_and_nothing_to_fit(spark):
    schema = "id long, v array<float>, whitened string"
    rows = [(i, [float(i), float(i % 3), float("nan") if i == 9 else 1.0], "old") for i in range(10)]
    vectors = spark.createDataFrame(rows, schema)
    fitted = whitening.fit(vectors, "v", 3)
    out = whitening.whiten(vectors, "v", fitted)
    assert fitted.n == 9 and len(fitted.variances) == 2 and out.columns == ["id", "v", "whitened"]
    white = np.array([r.whitened for r in out.collect()])
    assert np.allclose(np.cov(white.T, bias=True), np.eye(2))
    for few in (rows[:0], rows[:1], [rows[9]], [rows[0], rows[0]]):
        assert whitening.whitened_components(spark.createDataFrame(few, schema), "id", "v", 3).count() == 0

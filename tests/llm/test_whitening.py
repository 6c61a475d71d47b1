"""Whitening against a full eigendecomposition and exact sums."""

from __future__ import annotations

import numpy as np
import pytest

from partcatalog.llm import whitening


@pytest.mark.parametrize(
    "values",
    [np.arange(1.0, 31.0), 2.0 ** -np.arange(30.0), np.repeat([5.0, 1.0], 15), np.ones(4), np.array([3.0]), np.array([3.0, 2, 1, 0, 0])],
)
def test_components_of_known_spectra(values):
    rng = np.random.default_rng(2)
    basis, _ = np.linalg.qr(rng.normal(size=(len(values), len(values))))
    matrix = basis * values @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.components(matrix)
    scale = values.max()
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-13 * scale * len(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13 * scale * len(values)


def test_polar_factor_of_a_nearly_singular_matrix():
    basis, _ = np.linalg.qr(np.random.default_rng(3).normal(size=(12, 12)))
    values = np.array([1, 0.5, 1e-3, 1e-8, -1e-8, -1e-3, -0.5, -1, 0.1, -0.1, 0.9, -0.9])
    factor = whitening.polar_factor(basis * values @ basis.T, 1e-9)
    assert np.abs(factor - basis * np.sign(values) @ basis.T).max() < 1e-6


def test_whitened_rows(spark):
    rng = np.random.default_rng(4)
    data = np.floor(rng.normal(size=(700, 12)) @ rng.normal(size=(12, 12)) * 300).astype(np.int64) + 100_000
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)] + [(None, data[0].tolist(), "x"), (5, data[1].tolist(), "x"), (9, None, "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>, whitened string").repartition(3)
    all_rows = np.concatenate((data, data[:2]))
    fitted = whitening.fit_whitening(vectors, k=5)
    values, basis = np.linalg.eigh(np.cov(all_rows.T, bias=True))
    assert fitted.n == 702
    assert fitted.sums.tolist() == all_rows.sum(axis=0).tolist()
    assert np.allclose(fitted.explained, values[::-1][:5] / values.sum(), rtol=1e-9)
    assert fitted.identity_error < 1e-9
    found = {r.vec_id: r for r in whitening.whiten(vectors, fitted).where("vec_id > 9").collect()}
    for i in range(10, 700, 97):
        plain = (data[i] - all_rows.mean(axis=0)) @ basis[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
        assert np.allclose(np.abs(found[i].whitened), np.abs(plain), atol=1e-8)
        assert found[i].deviation == sum((702 * int(x) - int(s)) ** 2 for x, s in zip(data[i], fitted.sums, strict=True))
    assert whitening.whiten(vectors, fitted).count() == 702


def test_deviations_beyond_64_bits_are_null():
    fitted = whitening.Whitening(10**9, np.zeros(2, np.int64), np.zeros((2, 0)), np.zeros(0))
    assert fitted.deviations(np.array([[1, 1], [10, 0]])) == [2 * 10**18, None]


def test_without_variance(spark):
    columns = "vec_id long, vector array<long>"
    same = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], columns)
    fitted = whitening.fit_whitening(same, k=2)
    assert [(r.deviation, r.whitened) for r in whitening.whiten(same, fitted).collect()] == [(0, []), (0, [])]
    ragged = spark.createDataFrame([(1, [3, 4]), (2, [3]), (3, [])], columns)
    assert whitening.whiten(ragged, whitening.fit_whitening(ragged, k=9)).count() == 3
    empty = same.limit(0)
    assert whitening.whiten(empty, whitening.fit_whitening(empty, k=2)).count() == 0

"""Whitening against plain numpy, and its eigenvector solver on matrices held here."""

from __future__ import annotations

import numpy as np
import pytest

from fieldline.llm.whitening import leading_eigenvectors, minres, whiten

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, component STRING, ids BIGINT"


@pytest.mark.parametrize("width,k", [(40, 8), (3, 3), (150, 8), (1, 1)])
def test_leading_eigenvectors_of_a_close_spectrum(width, k):
    sample = np.random.default_rng(width).standard_normal((900, width))
    matrix = sample.T @ sample / 900
    values, vectors = leading_eigenvectors(lambda columns: matrix @ columns, width, k)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:k], rtol=1e-13)
    assert np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max() < 1e-12
    assert np.allclose(vectors.T @ vectors, np.eye(k), atol=1e-14)


def test_leading_eigenvectors_of_equal_eigenvalues():
    spectrum = np.array([5.0, 5.0, 5.0, 2.0, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0])
    values, vectors = leading_eigenvectors(lambda columns: spectrum[:, None] * columns, 10, 4)
    assert np.allclose(values, [5, 5, 5, 2]) and np.allclose(np.abs(vectors[3]), [0, 0, 0, 1], atol=1e-12)


def test_minres_solves_every_column():
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((12, 12))
    matrix += matrix.T
    right = np.column_stack([rng.standard_normal((12, 2)), np.zeros(12)])
    found = minres(lambda columns: matrix @ columns, right, steps=14, goal=1e-12)
    assert np.allclose(matrix @ found, right, atol=1e-8)


def plain(rows, k=8):
    x = np.array([np.floor(1024 * np.array(v, np.float32).astype(float)) for v in rows]).astype(int)
    n, total = len(x), x.sum(0)
    z = (n * x - total) / n
    values, vectors = np.linalg.eigh(z.T @ z / n)
    values, vectors = values[::-1][:k], vectors[:, ::-1][:, :k]
    return ((n * x - total) ** 2).sum(1), np.abs(z @ vectors / np.sqrt(values)), values / (z**2).sum() * n


def test_whitened_vectors_match_numpy_and_odd_rows_are_left_out(spark):
    rng = np.random.default_rng(4)
    good = [(rng.standard_normal(10) * np.arange(1, 11)).astype(np.float32).tolist() for _ in range(120)]
    good[7] = good[3]
    odd = [None, [], [None] * 10, [float("nan")] + [0.0] * 9, [float("inf")] * 10, [3e38] * 10, [1.0, 2.0]]
    rows = [(i if i else None, v, "x", i) for i, v in enumerate(good)] + [(500 + i, v, "y", 0) for i, v in enumerate(odd)]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    deviations, whitened, explained = plain(good)
    assert len(found) == 8 * len(good) and {r.n for r in found} == {len(good)}
    for r in found:
        i = r.vec_id or 0
        assert r.deviation == deviations[i]
        assert abs(abs(r.whitened) - whitened[i, r.component - 1]) < 1e-11
        assert abs(r.explained - explained[r.component - 1]) < 1e-13 and r.identity_error < 1e-12


def test_vectors_without_variance_have_no_components(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    same = spark.createDataFrame([(1, [1.0, 2.0], "", 0), (2, [1.0, 2.0], "", 0)], SCHEMA)
    assert whiten(same).collect() == []
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 7.0], "", 0) for i in range(5)], SCHEMA)
    assert {r.component for r in whiten(line).collect()} == {1}


def test_large_entries_stay_exact(spark):
    rows = [(i, [1e12 * i, 1.0], "", 0) for i in range(3)]
    found = {r.vec_id: r.deviation for r in whiten(spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>, a STRING, b INT")).collect()}
    assert found == {0: None, 1: 0, 2: None}

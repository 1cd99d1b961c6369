"""Whitened embeddings against a direct solution in double precision."""

import math

import numpy as np
import pytest

from ledgerline.llm import whitening


@pytest.mark.parametrize("values", [
    np.linspace(1, 9, 20), np.r_[np.ones(8), np.full(5, 3.0), np.linspace(4, 5, 7)],
    np.r_[1 + 1e-9 * np.arange(8), 3 + 1e-5 * np.arange(6), np.logspace(-8, 2, 6)],
    np.r_[np.zeros(12), np.arange(8)], np.zeros(3), [4.0]])
def test_refinement_reaches_double_precision(values):
    size = len(values)
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(size, size)))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.refined_eigenvectors(matrix)
    scale = max(1.0, np.abs(values).max())
    assert np.allclose(found, np.sort(values)[::-1], rtol=0, atol=1e-13 * scale)
    assert np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13 * scale


def embeddings(spark, vectors):
    return spark.createDataFrame([(i, v, 0.5) for i, v in enumerate(vectors)],
                                 "vec_id long, embedding array<float>, n double")


def test_whitened_rows_match_a_direct_solution(spark):
    chosen = np.random.default_rng(2)
    vectors = (chosen.normal(size=(60, 6)) * [1, 2, 3, 4, 5, 6]).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 5, [1.0] * 5 + [None], [math.nan] * 6, [math.inf] + [0.0] * 5,
           [1e30] * 6]
    rows = whitening.whiten(embeddings(spark, vectors + vectors[:2] + odd), components=4).collect()

    steps = np.floor(1024 * np.array(vectors + vectors[:2], np.float64)).astype(int) + 100_000
    n, total = len(steps), steps.sum(axis=0)
    centred = steps - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert len(rows) == 4 * n and {row.n for row in rows} == {n}
    got = np.zeros((n, 4))
    for row in rows:
        got[row.vec_id, row.component - 1] = row.whitened
        assert row.deviation == sum((n * int(x) - int(s)) ** 2
                                    for x, s in zip(steps[row.vec_id], total, strict=True))
        assert row.explained == pytest.approx(values[::-1][row.component - 1] / values.sum())
        assert row.identity_error < 1e-12
    assert np.minimum(np.abs(got - want).max(axis=0), np.abs(got + want).max(axis=0)).max() < 1e-10


def test_components_without_variance_are_left_out(spark):
    for vectors in ([], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3):
        assert whitening.whiten(embeddings(spark, vectors)).collect() == []
    line = whitening.whiten(embeddings(spark, [[1.0, 2.0], [2.0, 4.0], [3.0, 6.0]])).collect()
    assert {row.component for row in line} == {1}


def test_exact_squares_beyond_64_bits():
    differences = np.array([[-(1 << 45) + 3, 7], [1 << 44, -(1 << 44) - 1]])
    assert whitening._squares(differences) == [
        sum(int(x) ** 2 for x in row) for row in differences]

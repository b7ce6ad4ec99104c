"""Whitened embeddings against a full eigendecomposition by numpy."""

import math

import numpy as np
import pytest

from kestrel.llm.whitening import GRID, OFFSET, largest_eigenpairs, whitened_vectors


def plain(vectors, components):
    grid = {k: [math.floor(c * GRID) + OFFSET for c in v] for k, v in vectors.items()}
    fit = np.array(sorted(set(map(tuple, grid.values()))), float)
    centred = fit - fit.mean(0)
    values, turn = np.linalg.eigh(centred.T @ centred / len(fit))
    values, turn = values[::-1][:components], turn[:, ::-1][:, :components]
    white = {k: (np.array(v) - fit.mean(0)) @ turn / np.sqrt(values) for k, v in grid.items()}
    sums = [sum(int(x) for x in column) for column in fit.T]
    deviation = {k: sum((len(fit) * x - s) ** 2 for x, s in zip(v, sums, strict=True)) for k, v in grid.items()}
    return len(fit), white, deviation, values / (centred**2).sum(1).mean()


def frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string")


@pytest.mark.parametrize("dims", [5, 40])
def test_whitened_vectors_equal_those_of_the_full_decomposition(spark, dims):
    rng = np.random.default_rng(1)
    points = (rng.normal(size=(300, dims)) * np.linspace(5, 1, dims) + 3).astype(np.float32)
    vectors = {i: v.tolist() for i, v in enumerate(np.concatenate([points, points[:50]]))}
    odd = [(900, None, "x"), (901, [1.0, None] * (dims // 2), "x"), (902, [float("nan")] * dims, "x"), (903, [float("inf")] * dims, "x"),
           (904, [1.0], "x"), (905, [], "x")]
    rows = whitened_vectors(frame(spark, [(k, v, "x") for k, v in vectors.items()] + odd)).collect()
    k = min(16, dims)
    n, white, deviation, explained = plain(vectors, k)
    assert len(rows) == k * len(vectors) and {r.vec_id for r in rows} == set(vectors) and {r.n for r in rows} == {n}
    found = np.zeros((len(vectors), k))
    for r in rows:
        found[r.vec_id, r.component - 1] = r.whitened
        assert r.deviation == deviation[r.vec_id]
        assert r.explained == pytest.approx(explained[r.component - 1], rel=1e-9) and r.identity_error < 1e-9
    expected = np.array([white[i] for i in range(len(vectors))])
    signs = np.sign((found * expected).sum(0))
    assert np.abs(found * signs - expected).max() < 1e-6


def test_vectors_that_vary_in_few_directions_have_few_components(spark):
    line = [(i, [float(i), 2.0 * i, 1.0], "x") for i in range(9)]
    rows = whitened_vectors(frame(spark, line)).collect()
    assert {r.component for r in rows} == {1} and rows[0].explained == pytest.approx(1)
    assert whitened_vectors(frame(spark, [(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x")])).count() == 0
    assert whitened_vectors(frame(spark, [])).count() == 0


def test_eigenpairs_from_a_small_subspace_reach_double_precision():
    rng = np.random.default_rng(2)
    turn, _ = np.linalg.qr(rng.normal(size=(400, 400)))
    values = np.sort(rng.uniform(0, 1, 400) ** 4 * 10)[::-1]
    matrix, products = (turn * values) @ turn.T, []

    def times(u):
        products.append(u.shape[1])
        return matrix @ u

    found, vectors = largest_eigenpairs(times, 400, 6)
    assert np.abs(found - values[:6]).max() < 1e-11
    assert np.linalg.norm(matrix @ vectors - vectors * found, axis=0).max() < 1e-11
    assert len(products) < 120

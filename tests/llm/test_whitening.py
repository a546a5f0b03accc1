"""Whitening against a direct eigendecomposition."""

import numpy as np
import pytest

from chainlake.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "own") for i, v in enumerate(vectors)], SCHEMA)


def whole(vectors):
    return np.floor(np.float32(vectors).astype(float) * 1024).astype(int) + 100_000


def test_equals_a_direct_decomposition(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(200, 12)) @ random.normal(size=(12, 12)) / 10
    odd = [None, [], [1.0, None] + [0.0] * 10, [float("nan")] * 12, [float("inf")] + [0.0] * 11]
    rows = frame(spark, [*vectors.tolist(), *odd[:1], *odd[2:]])
    found = whitening.whiten_embeddings(rows, n_components=5).toPandas()
    x = whole(vectors)
    centred = x - x.mean(axis=0)
    variances, components = np.linalg.eigh(centred.T @ centred / len(x))
    variances, components = variances[::-1][:5], components[:, ::-1][:, :5]
    expected = centred @ components / np.sqrt(variances)
    got = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert got.shape == (200, 5)
    signs = np.sign((got * expected).sum(axis=0))
    assert np.abs(got * signs - expected).max() < 1e-9
    share = found[found.vec_id == 0].sort_values("component").explained.to_numpy()
    assert np.allclose(share, variances / np.trace(centred.T @ centred / len(x)), rtol=1e-9)
    assert found.identity_error.max() < 1e-9 and set(found.n) == {200}
    exact = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert found[found.component == 1].sort_values("vec_id").deviation.astype(int).tolist() == exact.tolist()


def test_components_of_equal_variance_are_all_found(spark):
    corners = [[s if i == j else 0.0 for i in range(6)] for j in range(6) for s in (-1.0, 1.0)]
    found = whitening.whiten_embeddings(frame(spark, corners), n_components=6).toPandas()
    assert set(found.component) == set(range(1, 7))
    assert np.allclose(found.explained, 1 / 6) and found.identity_error.max() < 1e-9


def test_flat_directions_are_no_components(spark):
    line = [[float(i), 2.0 * i, 0.5] for i in range(10)]
    found = whitening.whiten_embeddings(frame(spark, line)).toPandas()
    assert set(found.component) == {1} and found.explained.iloc[0] == pytest.approx(1)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 4, [[]]])
def test_tables_without_variance_give_no_rows(spark, vectors):
    assert whitening.whiten_embeddings(frame(spark, vectors)).count() == 0


def test_short_and_huge_vectors_have_a_defined_place(spark):
    found = whitening.whiten_embeddings(frame(spark, [[1.0, 2.0], [3.0], [], [3e38, -3e38]])).toPandas()
    assert set(found.vec_id) == {0, 1, 2, 3} and np.isfinite(found.whitened).all()

"""Whitening against a full eigendecomposition of the covariance."""

import numpy as np
import pytest

from eventlens.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<double>, x string, id int"


def table(spark, vectors):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], "x", 1) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_components_equal_a_full_decomposition(spark):
    random = np.random.default_rng(1)
    vectors = random.standard_normal((300, 12)) * np.linspace(3, 0.5, 12) @ np.linalg.qr(random.standard_normal((12, 12)))[0]
    odd = [None, [], [1.0] * 11 + [None], [float("nan")] * 12, [float("inf")] * 12, [1.0, 2.0]]
    got = whiten(table(spark, [*vectors, *vectors[:50], *odd]), "vec_id", "embedding", k=4).toPandas()
    got = got.sort_values(["vec_id", "component"])
    assert got.vec_id.tolist() == [i for i in range(350) for _ in range(4)]

    x = np.floor(64 * np.concatenate([vectors, vectors[:50]])).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = (distinct * n - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = (x * n - sums) / n @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    whitened = got.whitened.to_numpy().reshape(-1, 4)
    assert np.allclose(whitened * np.sign((whitened * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose(got.explained[:4], values[::-1][:4] / values.sum(), rtol=1e-9)
    assert got.deviation.tolist()[::4] == ((x * n - sums) ** 2).sum(axis=1).tolist()
    assert (got.n == n).all() and got.identity_error.max() < 1e-9


@pytest.mark.parametrize(
    "vectors,components",
    [([], 0), ([None], 0), ([[1, 2, 3]] * 5, 0), ([[1, 2, 3], [2, 4, 6]], 1), ([[0, 0, 1], [0, 2, 0], [3, 0, 0]], 2)],
)
def test_only_directions_with_variance_count(spark, vectors, components):
    got = whiten(table(spark, vectors), "vec_id", "embedding", k=3).toPandas()
    assert len(got) == components * len(vectors)
    if components:
        assert got.explained.groupby(got.component).first().sum() == pytest.approx(1) and got.identity_error.max() < 1e-9

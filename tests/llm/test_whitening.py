"""Whitened vectors against numpy's covariance and eigenvectors."""

from __future__ import annotations

import numpy as np
import pytest

from vaultflow.llm import whitening
from vaultflow.llm.vectors import grid_vectors
from vaultflow.llm.whitening import whiten, whitened_embeddings


def check(rows, ids, x, components):
    """rows: the result; x: the whole-number vector of each of the distinct ids."""
    distinct = np.unique(x, axis=0).astype(float)
    n, total = len(distinct), distinct.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    got = {r.vec_id: r for r in rows}
    assert sorted(r.vec_id for r in rows) == sorted(ids)
    projected = np.array([got[i].whitened for i in ids])
    for c in range(components):
        expected = (x - total / n) @ directions[:, -1 - c] / np.sqrt(variances[-1 - c])
        sign = np.sign(expected @ projected[:, c])
        assert np.allclose(sign * projected[:, c], expected, atol=1e-9)
    for i, vector in zip(ids, x):
        assert got[i].deviation == sum((n * int(v) - int(t)) ** 2 for v, t in zip(vector, total))
        assert got[i].n == n and got[i].identity_error < 1e-9
        assert np.allclose(got[i].explained, variances[::-1][:components] / variances.sum())


def test_rows_with_copies_and_clashing_names(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_NUMBERS", 100)
    rng = np.random.default_rng(3)
    x = rng.integers(-90, 90, (150, 6)) * np.array([1, 2, 3, 5, 8, 13])
    x[60:] = x[7]  # most rows are copies of one vector
    rows = spark.createDataFrame([(i, v, "name") for i, v in enumerate(x.tolist())], "vec_id long, vector array<long>, number string")
    out = whiten(rows.repartition(5), 3)
    assert out.columns == ["vec_id", "vector", "number", "n", "deviation", "whitened", "explained", "identity_error"]
    check(out.collect(), list(range(150)), x, 3)


@pytest.mark.parametrize("vectors", [[], [[5, 6]], [[5, 6], [5, 6], [5, 6]]])
def test_equal_vectors_have_no_components(spark, vectors):
    out = whiten(spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, vector array<long>"), 4).collect()
    assert [(r.whitened, r.deviation) for r in out] == [([], 0)] * len(vectors)


def test_fewer_components_than_asked_for(spark):
    out = whiten(spark.createDataFrame([(0, [1, 1]), (1, [3, 3])], "vec_id long, vector array<long>"), 4).collect()
    assert sorted(r.whitened[0] for r in out) == pytest.approx([-1, 1]) and {len(r.whitened) for r in out} == {1}


def test_unusable_vectors_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[0.5, -0.001], None, [], [1.0, None], [nan, 1.0], [1.0, inf], [1.0], [-0.0, 1.0]]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    assert {r.vec_id: r.vector for r in grid_vectors(rows, "embedding", "vec_id").collect()} == {0: [128, -1], 7: [0, 256]}


def test_embeddings_table(spark, sf_small):
    rows = whitened_embeddings(spark, sf_small).toPandas()
    assert (rows.groupby("vec_id").component.apply(list).map(tuple) == (1, 2, 3, 4)).all()
    values = rows.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.cov(values.T, bias=True), np.eye(4), atol=1e-9)

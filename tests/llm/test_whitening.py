"""Whitening against numpy's own eigenvectors; vectors are made up for these tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftwood.llm.feast import Inertia, leading
from driftwood.llm.whitening import Whitening, finite


@pytest.mark.parametrize("rows, size, spread", [(5, 1, 0), (3, 5, 1), (400, 40, 0), (400, 40, 3), (12, 40, 2)])
def test_leading_eigenvectors(rows, size, spread):
    draw = np.random.default_rng(rows + size)
    x = draw.normal(size=(rows, size)) * np.exp(spread * draw.normal(size=size))
    matrix = np.cov(x.T, bias=True).reshape(size, size)
    expected = np.sort(np.linalg.eigvalsh(matrix))[::-1]
    expected = expected[expected > 1e-10 * expected[0]][:16]
    values, vectors = leading(matrix, 16)
    assert np.allclose(values, expected, rtol=1e-9)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values))) and np.allclose(matrix @ vectors, vectors * values, atol=1e-9 * values[0])


def test_equal_eigenvalues_and_none():
    assert np.allclose(leading(3 * np.eye(20), 16)[0], [3.0] * 16)
    assert leading(np.zeros((4, 4)), 2)[1].shape == (4, 0)
    matrix = np.diag([1.0, 2.0, 2.0, 5.0])
    assert [Inertia(matrix).above(x) for x in (0.5, 1.5, 3.0, 6.0)] == [4, 3, 1, 0]


def test_whitened_vectors_are_uncorrelated(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6)) + 1_000_000
    odd = [None, [None] * 6, [float("nan")] * 6, [float("inf")] + [1.0] * 5]
    table = spark.createDataFrame([(v,) for v in [*x.tolist(), *odd]], "v array<double>")
    rows = table.where(finite(F.col("v")))
    assert rows.count() == 300
    model = Whitening.fit(rows, "v", 4)
    out = np.array([r[0] for r in rows.select(model.whitened(F.col("v"))).collect()])
    assert np.allclose(np.cov(out.T, bias=True), np.eye(4), atol=1e-6) and model.identity_error(rows, "v") < 1e-6
    assert (np.diff(model.explained) < 0).all() and 0 < model.explained.sum() <= 1


def test_too_few_vectors(spark):
    same = spark.createDataFrame([([1.0, 2.0],)] * 3, "v array<double>")
    model = Whitening.fit(same, "v")
    assert len(model.eigenvalues) == 0 and [r[0] for r in same.select(model.whitened(F.col("v"))).collect()] == [[]] * 3
    assert Whitening.fit(same.limit(0), "v").rows == 0

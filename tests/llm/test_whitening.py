"""Whitening against numpy's eigenvectors, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from wayline.llm import whitening


def table(spark, rows):
    """Vectors dealt over several tasks, beside a column with a clashing name."""
    return spark.createDataFrame([(i, [float(x) for x in row], b"x") for i, row in enumerate(rows)], "vec_id long, vector array<double>, block binary").repartition(5)


def check(spark, rows, components, model=None):
    vectors = table(spark, rows)
    model = whitening.fit(vectors, "vector", components)
    x = np.array(rows, float)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1][: len(model.variances)], axes[:, ::-1][:, : len(model.variances)]
    assert np.allclose(model.variances, values, rtol=1e-10)
    assert np.isclose(model.total, x.var(0).sum(), rtol=1e-12)
    assert model.identity_error < 1e-6
    got = {r.vec_id: r.white for r in vectors.select("vec_id", whitening.whiten(F.col("vector"), model).alias("white")).collect()}
    got = np.array([got[i] for i in range(len(rows))])
    assert np.allclose(np.cov(got.T, bias=True), np.eye(len(values)), atol=1e-6)
    want = (x - x.mean(0)) @ axes / np.sqrt(values)
    return got * np.sign((got * want).sum(0)), want


@pytest.mark.parametrize("offset, spread", [(0, 1.0), (1e6, 1.02), (5, 1.5)])
def test_equals_numpy(spark, offset, spread):
    """Nearly equal variances, vectors far from zero, and variances that differ by far."""
    rng = np.random.default_rng(7)
    rows = rng.standard_normal((400, 30)) * spread ** np.arange(30) + offset
    got, want = check(spark, rows, 8)
    assert np.allclose(got, want, atol=1e-6)


def test_all_components_and_directions_without_variance(spark):
    rng = np.random.default_rng(8)
    flat = rng.standard_normal((60, 3)) @ rng.standard_normal((3, 10))
    got, _ = check(spark, flat, 32)
    assert got.shape == (60, 3)
    _, _ = check(spark, np.tile(np.eye(12), (3, 1)), 4)


def test_odd_tables(spark):
    assert whitening.fit(table(spark, []), "vector") is None
    assert whitening.fit(table(spark, [[]]), "vector") is None
    alike = whitening.fit(table(spark, [[1.0, 2.0]] * 4), "vector")
    assert len(alike.variances) == 0 and alike.total == 0
    mixed = table(spark, [[0.0, 1.0], [2.0, 1.0], [5.0], [1.0, 4.0]])
    model = whitening.fit(mixed, "vector")
    white = {r.vec_id: r.white for r in mixed.select("vec_id", whitening.whiten(F.col("vector"), model).alias("white")).collect()}
    assert white[2] is None and len(white[0]) == 2

"""Whitening against a dense eigendecomposition of the same rows."""

import numpy as np
import pytest

from paysift.llm.whitening import divide_triangular, whiten

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(vectors, scale, offset):
    """Fixed-point rows, their distinct set, and its eigenvalues and vectors by falling eigenvalue."""
    x = np.floor(np.float32(vectors).astype(float) * scale).astype(np.int64) + offset
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    return x, fit, values[::-1], axes[:, ::-1]


def test_equals_dense_decomposition(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 7)) @ np.diag([3, 2, 1.5, 1, 0.5, 0.2, 0.1])
    vectors[200:] = vectors[7]  # a third of all rows are one vector
    odd = [(900, None, 0), (901, [float("nan")] * 7, 0), (902, [None] + [0.0] * 6, 0), (903, [float("inf")] + [0.0] * 6, 0), (904, [1.0], 0), (905, [], 0), (906, [3e38] * 7, 0)]
    rows = [(i, [float(c) for c in v], 1) for i, v in enumerate(vectors)]
    found = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), components=4, scale=64, offset=1000).collect()
    x, fit, values, axes = expected(vectors, 64, 1000)
    n, sums = len(fit), fit.sum(axis=0)
    assert len(found) == 300 * 4
    white = (x - sums / n) @ axes / np.sqrt(values)
    got = np.zeros((300, 4))
    for r in found:
        k = r.component - 1
        got[r.vec_id, k] = r.whitened
        assert (r.n, int(r.deviation)) == (n, int(((n * x[r.vec_id] - sums) ** 2).sum()))
        assert r.explained == pytest.approx(values[k] / values.sum(), rel=1e-9)
        assert 0 <= r.identity_error < 1e-9
    signs = np.sign((got * white[:, :4]).sum(axis=0))
    assert np.allclose(got * signs, white[:, :4], atol=1e-8)


def test_dependent_columns_give_as_many_components_as_the_rank(spark):
    rng = np.random.default_rng(6)
    base = rng.integers(-50, 50, size=(80, 2))
    rows = [(i, [float(a), float(b), float(a + b), 5.0], 0) for i, (a, b) in enumerate(base)]
    found = whiten(spark.createDataFrame(rows, SCHEMA), components=4, scale=1).collect()
    assert {r.component for r in found} == {1, 2}
    assert max(r.identity_error for r in found) < 1e-8
    assert sum({r.component: r.explained for r in found}.values()) == pytest.approx(1)


def test_nothing_to_whiten(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    same = [(1, [1.0, 2.0], 0), (1, [1.0, 2.0], 0)]
    assert whiten(spark.createDataFrame(same, SCHEMA)).count() == 0


def test_number_of_jobs_does_not_grow_with_the_partitions(spark):
    settings = {"spark.sql.shuffle.partitions": "60", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    rng = np.random.default_rng(8)
    vectors = spark.createDataFrame([(i, [float(c) for c in v], 0) for i, v in enumerate(rng.normal(size=(40, 3)))], SCHEMA)
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        spark.sparkContext.setJobGroup("whitening-jobs", "whitening over many partitions")
        assert whiten(vectors, components=2).count() == 80
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("whitening-jobs")) < 60
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for name, value in before.items():
            spark.conf.set(name, value)


def test_large_numbers_stay_exact(spark):
    rows = [(0, [1e17, 0.0], 0), (1, [0.0, 1.0], 0), (2, [0.0, 0.0], 0)]
    found = {r.vec_id: int(r.deviation) for r in whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), scale=1).collect()}
    assert found[0] == (2 * 10**17) ** 2 + 1


def test_triangular_division():
    upper = np.triu(np.arange(1.0, 17).reshape(4, 4))
    x = np.arange(12.0).reshape(3, 4)
    assert np.allclose(divide_triangular(x, upper) @ upper, x)

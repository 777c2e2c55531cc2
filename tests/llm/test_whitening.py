import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm.whitening import deviation, fit_whitening, identity_error, orthogonal_columns, pivoted_cholesky, whiten, whole_vectors


@pytest.mark.parametrize("shape", [(40, 12), (5, 9), (200, 1), (30, 7)])
def test_factor_and_rotations_give_the_eigenvectors(shape):
    rng = np.random.default_rng(3)
    rows = rng.normal(size=shape) * rng.uniform(0.01, 50, shape[1])
    rows[:, -1] = rows[:, 0]  # two entries alike: one direction less
    matrix = np.cov(rows.T, bias=True).reshape(shape[1], shape[1])
    factor = pivoted_cholesky(matrix)
    assert np.allclose(factor @ factor.T, matrix, rtol=1e-12, atol=1e-12 * matrix.max())
    columns = orthogonal_columns(factor)
    found = np.sort((columns**2).sum(0))[::-1]
    expected = np.linalg.eigvalsh(matrix)[::-1]
    assert np.allclose(found, expected[: len(found)], rtol=1e-10, atol=1e-12 * matrix.max())
    assert np.allclose(matrix @ columns, columns * (columns**2).sum(0), atol=1e-10 * matrix.max() ** 1.5)


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 100).round().astype(int) + 100_000
    rows = [(i, v.tolist(), 5) for i, v in enumerate(vectors)] + [(0, vectors[0].tolist(), 5)]  # one row twice
    table = spark.createDataFrame(rows, "vec_id long, vector array<bigint>, whitened int").drop("whitened").repartition(5)
    model = fit_whitening(table, "vector", 4)
    used = np.array([r[1] for r in rows])
    values, axes = np.linalg.eigh(np.cov(used.T, bias=True))
    assert model.count == 301 and model.sums == used.sum(0).tolist()
    assert np.allclose(model.variances, values[::-1][:4], rtol=1e-12)
    assert np.allclose(np.abs(np.sum(model.components * axes.T[::-1][:4], axis=1)), 1, atol=1e-12)
    assert math.isclose(model.total_variance, values.sum(), rel_tol=1e-12)

    found = whiten(table, "vector", model).withColumn("deviation", deviation(F.col("vector"), model))
    assert identity_error(found, "whitened", 4) < 1e-12
    for row in found.collect():
        assert row["deviation"] == sum((301 * x - s) ** 2 for x, s in zip(row["vector"], model.sums))
        assert np.allclose(row["whitened"], model.components @ (np.array(row["vector"]) - used.mean(0)) / np.sqrt(model.variances), atol=1e-9)


def test_broken_vectors_are_left_out(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 0.0]), (5, [1.0, float("-inf")]), (6, [1.0]), (7, []), (8, [1e300, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    assert [r["vec_id"] for r in whole_vectors(table, "vector").collect()] == [1]


@pytest.mark.parametrize("rows", [[], [(1, [3, 4])], [(1, [3, 4]), (2, [3, 4])]])
def test_vectors_without_spread_give_no_components(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, vector array<bigint>")
    model = fit_whitening(table, "vector")
    assert len(model.variances) == 0
    found = whiten(table, "vector", model)
    assert [r["whitened"] for r in found.collect()] == [[]] * len(rows)
    assert identity_error(found, "whitened", 0) == 0

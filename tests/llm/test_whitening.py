"""Whitening against numpy's own covariance, and exact sums against Python's integers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwatch.llm.whitening import fixed_point, whiten


def whitened(spark, vectors, most=32):
    table = spark.createDataFrame(list(enumerate(vectors)), "id int, vector array<bigint>")
    return {r["row"]["id"]: r for r in whiten(table, "vector", most).collect()}


@pytest.mark.parametrize("offset", [0, 1_000_000, 10**15])
def test_matches_numpy(spark, offset):
    rng = np.random.default_rng(5)
    x = np.floor(rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 50).astype(int)
    found = whitened(spark, (x + offset).tolist(), most=4)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(axis=0)) @ directions[:, ::-1] / np.sqrt(values[::-1])
    got = np.array([found[k]["whitened"] for k in range(300)])
    signs = np.sign((got * expected[:, :4]).sum(axis=0))
    assert np.allclose(got * signs, expected[:, :4], atol=1e-8)
    assert np.allclose(found[0]["explained"], values[::-1][:4] / values.sum(), rtol=1e-9)
    sums = [sum(column) for column in x.T.tolist()]
    for k in (0, 17, 299):
        assert found[k]["deviation"] == sum((300 * c - s) ** 2 for c, s in zip(x[k].tolist(), sums))
    assert found[0]["n"] == 300 and found[0]["identity_error"] < 1e-9


def test_values_near_the_limits_of_64_bits(spark):
    found = whitened(spark, [[2**62, -(2**62)], [-(2**62), 2**62], [2**62, 2**62], [-(2**62), -(2**62)]])
    assert np.allclose((np.array([r["whitened"] for r in found.values()]) ** 2).sum(axis=1), 2)
    assert found[0]["deviation"] is None and found[0]["identity_error"] < 1e-9


def test_odd_vectors(spark):
    found = whitened(spark, [[1, 2], None, [1, None], [3], [], [5, 2], [5, 2]])
    assert sorted(found) == [0, 5, 6]  # the second dimension does not vary
    assert [len(r["whitened"]) for r in found.values()] == [1, 1, 1] and found[5]["whitened"] == found[6]["whitened"]
    assert [r["whitened"] for r in whitened(spark, [[4, 4]]).values()] == [[]]
    assert whitened(spark, []) == {}
    clashing = spark.createDataFrame([([1, 0], 1, 2), ([0, 3], 3, 4)], "whitened array<bigint>, row int, n int")
    assert sorted(r["row"]["n"] for r in whiten(clashing, "whitened").collect()) == [2, 4]


def test_fixed_point(spark):
    rows = [([0.5, -0.01],), (None,), ([1.0, None],), ([math.nan],), ([-math.inf],), ([],)]
    table = spark.createDataFrame(rows, "v array<float>").select(fixed_point(F.col("v"), 64, 100).alias("x"))
    assert [r["x"] for r in table.collect()] == [[132, 99], None, None, None, None, []]

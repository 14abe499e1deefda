"""Whitening against NumPy on the same whole numbers. All vectors are drawn for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from phenoscope.llm import whitening


@pytest.mark.parametrize("low, high", [(-160, 160), (0, 1), (-(2**40), 2**40), (5, 6), (-(2**63), 2**63 - 1)])
def test_bit_counts_give_exact_products(low, high):
    x = np.random.default_rng(1).integers(low, high, (1000, 5), endpoint=True)
    x[0, 0], x[1, 1] = low, high
    got = whitening.product_sums(iter([x[:300], x[300:]]), 5, low, max(1, (high - low).bit_length()))
    shifted = np.hstack([x.astype(object) - low, np.ones((1000, 1), object)])
    assert (got == shifted.T @ shifted).all()


def expected(vectors: list, components: int = 4):
    x = np.array([[int(np.floor(256 * c)) for c in v] for v in vectors])
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    order = np.argsort(-values)[:components]
    white = (x - fit.mean(axis=0)) @ axes[:, order] / np.sqrt(values[order])
    return len(fit), ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1), white, values[order] / values.sum()


def test_components_equal_those_of_numpy(spark):
    rng = np.random.default_rng(2)
    good = [v.tolist() for v in (rng.normal(size=(200, 6)) * [3, 2, 1, 0.5, 0.2, 0.1] + 1000).astype(np.float32)]
    good += [good[0]] * 100  # a third of all rows is one vector
    bad = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = list(enumerate(good + bad)) + [(None, good[1])]
    df = spark.createDataFrame([(i, v, "kept out") for i, v in rows], "id long, v array<float>, whitened string")
    got = whitening.whiten(df, "id", "v").toPandas()
    n, deviation, white, explained = expected(good)
    assert len(got) == 4 * (len(good) + 1) and got.id.isna().sum() == 4
    got = got[got.id.notna()].sort_values(["component", "id"])
    assert (got.n == n).all() and got.identity_error.max() < 1e-9
    for k in range(4):
        part = got[got.component == k + 1]
        assert (part.deviation.to_numpy() == deviation).all()
        sign = np.sign((part.whitened.to_numpy() * white[:, k]).sum())
        assert np.allclose(part.whitened * sign, white[:, k], atol=1e-8)
        assert np.allclose(part.explained, explained[k])


def test_vectors_without_variance(spark):
    schema = "id long, v array<double>"
    assert whitening.whiten(spark.createDataFrame([], schema), "id", "v").count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema), "id", "v").count() == 0
    two = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], schema), "id", "v").collect()
    assert sorted((r.id, r.component, r.deviation, abs(r.whitened)) for r in two) == [(1, 1, 512**2, 1.0), (2, 1, 512**2, 1.0)]


def test_a_deviation_beyond_a_long_is_null():
    x = np.array([[2**40], [0]])
    assert whitening.deviations(x, 2**20, [0]) == [None, 0]
    assert whitening.deviations(np.array([[3], [0]]), 2, [2]) == [16, 4]


def test_huge_entries(spark):
    rows = [(1, [1e30, 0.0]), (2, [-1e30, 0.0]), (3, [1e30, 1.0])]
    got = whitening.whiten(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v").collect()
    assert len(got) == 3 and {r.deviation for r in got} == {None}

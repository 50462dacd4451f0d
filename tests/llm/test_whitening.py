"""Whitened embeddings against numpy.  All vectors are made up for the tests."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from pricestar.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x int, component string, n int"


def frame(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], 1, "c", 2)
                                  for i, v in enumerate(vectors)], SCHEMA)


def test_cross_products_are_exact():
    rng = np.random.default_rng(1)
    for high in (2, 900, 2**40):
        x = rng.integers(-high, high, (130, 5))
        exact = x.astype(object)
        assert (whitening.cross_products(x) == exact.T @ exact).all()


def test_components_equal_those_of_numpy(spark):
    rng = np.random.default_rng(2)
    good = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) + 3).astype(np.float32)
    good[7] = good[8]
    odd = [None, [None] * 6, [*good[0][:5], None], [float("nan"), *good[0][1:]], [float("inf"), *good[0][1:]], [], [1.0, 2.0]]
    rows = whitening.whiten(frame(spark, [*good.tolist(), *odd]).repartition(3), components=4).collect()
    assert len(rows) == 400 * 4 and {r["n"] for r in rows} == {400}

    x = np.floor(good.astype(float) * 64).astype(np.int64) + 1_000_000
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    sums, got, signs = x.sum(axis=0), np.zeros((400, 4)), defaultdict(set)
    for r in rows:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["deviation"] == sum(int(d) ** 2 for d in 400 * x[r["vec_id"]] - sums)
        assert r["explained"] == pytest.approx(values[-r["component"]] / values.sum(), rel=1e-9)
        assert r["identity_error"] < 1e-9
    expected = (x - x.mean(axis=0)) @ vectors[:, :-5:-1] / np.sqrt(values[:-5:-1])
    signs = np.sign((got * expected).sum(axis=0))
    np.testing.assert_allclose(got * signs, expected, atol=1e-8)
    assert np.abs(np.cov(got.T, bias=True) - np.eye(4)).max() < 1e-9


@pytest.mark.parametrize("vectors", [[], [None, []], [[1, 2]], [[1, 2]] * 5])
def test_vectors_that_do_not_vary_give_no_rows(spark, vectors):
    assert whitening.whiten(frame(spark, vectors)).count() == 0


def test_flat_directions_give_no_component(spark):
    rows = whitening.whiten(frame(spark, [[i, 2 * i, 5] for i in range(20)])).collect()
    assert {r["component"] for r in rows} == {1} and len(rows) == 20

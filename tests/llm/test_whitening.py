"""Whitening against NumPy on small odd rows, and exact sums against plain matrix products."""

from __future__ import annotations

import numpy as np
import pytest

from eventcast.llm.whitening import bit_sliced_products, whiten


@pytest.mark.parametrize("low,high", [(-5, 6), (10**6, 10**6 + 3), (-(2**39), 2**39), (7, 8)])
def test_bit_sliced_products_are_exact(low, high):
    steps = np.random.default_rng(4).integers(low, high, (131, 7))
    z = np.column_stack([np.ones(131, np.int64), steps]).astype(object)
    assert (bit_sliced_products(steps) == z.T @ z).all()


def test_whitened_rows_match_numpy(spark):
    rng = np.random.default_rng(8)
    good = rng.normal(size=(300, 20)) @ np.diag(np.linspace(0.2, 2, 20)) + 30
    vectors = [*good.tolist(), *good[:40].tolist(), None, [], [1.0, None] * 10, [float("nan")] * 20, [float("-inf")] * 20]
    rows = [(None if i == 5 else i // 2, v, i) for i, v in enumerate(vectors)]
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n long"), most=6).collect()
    steps = np.floor(np.concatenate([good, good[:40]]) * 64).astype(np.int64)
    fit = np.unique(steps, axis=0)
    n, mean = len(fit), fit.mean(0)
    variance, axes = np.linalg.eigh((fit - mean).T @ (fit - mean) / n)
    want = np.abs((steps - mean) @ axes[:, :-7:-1] / np.sqrt(variance[:-7:-1]))
    deviation = ((n * steps - fit.sum(0)) ** 2).sum(1)
    key = lambda r: (-1 if r[0] is None else r[0], r[1], r[2], r[3])
    found = sorted(((r["vec_id"], r["component"], int(r["deviation"]), round(abs(r["whitened"]), 6)) for r in got), key=key)
    ids = [None if i == 5 else i // 2 for i in range(340)]
    assert found == sorted(((ids[i], k + 1, int(deviation[i]), round(want[i, k], 6)) for i in range(340) for k in range(6)), key=key)
    assert {r["n"] for r in got} == {300} and max(r["identity_error"] for r in got) < 1e-9
    assert got[0]["explained"] == pytest.approx(variance[-got[0]["component"]] / variance.sum())


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    one = whiten(spark.createDataFrame([(1, [1.0, 2.0])] * 3, schema)).collect()
    assert [(r["n"], int(r["deviation"]), r["whitened"], r["explained"]) for r in one] == [(1, 0, None, 0.0)] * 6
    apart = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 1.0]), (3, [4.0])], schema)).collect()
    assert sorted((r["vec_id"], r["n"]) for r in apart) == [(1, 2), (1, 2), (2, 2), (2, 2), (3, 1)]

"""Grouped least squares and ridge against direct NumPy fits on the same rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from eventcast import config
from eventcast.operators import linear
from eventcast.plans import flow, modelling, search


def _numpy_ols(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    a = np.column_stack([np.ones(len(x)), x])
    return np.linalg.lstsq(a, y, rcond=None)[0]


def _numpy_ridge(x: np.ndarray, y: np.ndarray, alpha: float) -> np.ndarray:
    xm, ym = x.mean(axis=0), y.mean()
    xc = x - xm
    length = np.sqrt((xc**2).sum(axis=0))
    live = length > 0
    xn = xc[:, live] / length[live]
    beta = np.linalg.solve(xn.T @ xn + alpha * np.eye(live.sum()), xn.T @ (y - ym))
    b = np.zeros(x.shape[1])
    b[live] = beta / length[live]
    return np.concatenate([[ym - xm @ b], b])


def _r2(y, p):
    sst = ((y - y.mean()) ** 2).sum()
    return None if sst == 0 else 1 - ((y - p) ** 2).sum() / sst


@pytest.fixture(scope="module")
def folds(spark, sf001) -> pd.DataFrame:
    rows = flow.training_folds(spark, sf001).select(config.UNIT, config.DAY, "features", "label", "fold")
    return rows.toPandas()


def _coef_table(df) -> dict:
    out = {}
    for r in df.collect():
        out.setdefault(r[config.UNIT], {})[r["term"]] = r["coefficient"]
    return out


@pytest.mark.parametrize("alpha", [None, 0.5])
def test_unit_fit_matches_numpy(spark, sf001, folds, alpha):
    job = modelling.linear_fit if alpha is None else modelling.ridge_fit
    got = _coef_table(job(spark, sf001))
    assert set(got) == set(folds[config.UNIT].unique())
    for unit, g in folds.groupby(config.UNIT):
        x, y = np.stack(g["features"].to_numpy()), g["label"].to_numpy()
        want = _numpy_ols(x, y) if alpha is None else _numpy_ridge(x, y, alpha)
        names = ["intercept", *config.PREDICTORS]
        np.testing.assert_allclose([got[unit][n] for n in names], want, rtol=1e-6, atol=1e-8)


def test_cross_val_r2_and_predict_match_numpy(spark, sf001, folds):
    r2 = {r[config.UNIT]: r for r in modelling.cross_val_r2_linear(spark, sf001).collect()}
    oof = modelling.cross_val_predict(spark, sf001).toPandas().set_index([config.UNIT, config.DAY])
    assert len(oof) == len(folds)
    for unit, g in folds.groupby(config.UNIT):
        scores = []
        for k in (1, 2, 3):
            tr, te = g[g["fold"] != k], g[g["fold"] == k]
            coef = _numpy_ols(np.stack(tr["features"].to_numpy()), tr["label"].to_numpy())
            pred = coef[0] + np.stack(te["features"].to_numpy()) @ coef[1:]
            scores.append(_r2(te["label"].to_numpy(), pred))
            got = oof.loc[[(unit, d) for d in te[config.DAY]], "oof_prediction"].to_numpy()
            np.testing.assert_allclose(got, pred, rtol=1e-6, atol=1e-6)
            assert r2[unit][f"r2_fold{k}"] == pytest.approx(scores[-1], rel=1e-6, abs=1e-9)
        assert r2[unit]["r2_mean"] == pytest.approx(np.mean(scores), rel=1e-6, abs=1e-9)


def test_cross_val_rmse_matches_numpy(spark, sf001):
    rows = flow.design(spark, sf001).toPandas().sort_values([config.UNIT, config.DAY])
    got = {r[config.UNIT]: r for r in modelling.cross_val_rmse(spark, sf001).collect()}
    for unit, g in rows.groupby(config.UNIT):
        n = len(g)
        sizes = [n // 10 + (1 if i < n % 10 else 0) for i in range(10)]
        fold = np.repeat(np.arange(1, 11), sizes)
        x, y = np.stack(g["features"].to_numpy()), g["label"].to_numpy()
        tr_r, te_r = [], []
        for k in range(1, 11):
            tr, te = fold != k, fold == k
            coef = _numpy_ols(x[tr], y[tr])
            tr_r.append(np.sqrt(np.mean((y[tr] - coef[0] - x[tr] @ coef[1:]) ** 2)))
            te_r.append(np.sqrt(np.mean((y[te] - coef[0] - x[te] @ coef[1:]) ** 2)))
        assert got[unit]["folds"] == 10
        assert got[unit]["train_rmse"] == pytest.approx(np.mean(tr_r), rel=1e-6)
        assert got[unit]["test_rmse"] == pytest.approx(np.mean(te_r), rel=1e-6)


def test_rank_deficient_and_small_fits_do_not_exist():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(30, 3))
    x[:, 2] = 2 * x[:, 0] - x[:, 1]
    y = x[:, 0] + rng.normal(size=30)
    z = np.column_stack([np.ones(30), x, y])
    s = z.T @ z
    assert linear.solve_ols(s, 3, 0b111) is None
    assert linear.solve_ols(s, 3, 0b011) is not None
    z4 = z[:3]
    assert linear.solve_ols(z4.T @ z4, 3, 0b011) is not None
    assert linear.solve_ols(z[:2].T @ z[:2], 3, 0b011) is None
    const = np.column_stack([np.ones(10), np.full(10, 4.0), np.arange(10.0)])
    r = linear.solve_ridge(const.T @ const, 1, 0b1, 0.5)
    assert r[1] == 0.0 and r[0] == pytest.approx(4.5)


def test_subset_sweep_matches_numpy_for_sampled_subsets(spark, sf001):
    rows = search.sweep_rows(spark, sf001).toPandas()
    got = search.linear_subset_sweep(spark, sf001).toPandas()
    assert len(got) == rows.groupby([config.UNIT, "PredictionBucket"]).ngroups * 511
    names = config.SWEEP_PREDICTORS
    for mask in (1, 37, 511):
        cols = [i for i in range(len(names)) if (mask >> i) & 1]
        for (unit, h), g in list(rows.groupby([config.UNIT, "PredictionBucket"]))[:6]:
            x = np.stack(g["features"].to_numpy())[:, cols]
            y = g["label"].to_numpy()
            scores = []
            for k in (1, 2, 3):
                tr, te = g["fold"].to_numpy() != k, g["fold"].to_numpy() == k
                coef = _numpy_ols(x[tr], y[tr])
                scores.append(_r2(y[te], coef[0] + x[te] @ coef[1:]))
            sel = got[(got[config.UNIT] == unit) & (got["PredictionBucket"] == h)]
            target = [names[i] for i in cols]
            row = sel[sel["Predictors"].map(lambda v: list(v) == target)]
            assert len(row) == 1
            assert row["r2"].iloc[0] == pytest.approx(np.mean(scores), rel=1e-6, abs=1e-9)

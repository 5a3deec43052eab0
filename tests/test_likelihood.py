"""Poisson and logistic fits against Newton's method in NumPy, and groups without a finite maximum."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventcast import config
from eventcast.operators import likelihood
from eventcast.plans import flow, modelling, severity


def newton(x, y, family, trials=None):
    z, n = np.column_stack([np.ones(len(x)), x]), np.ones(len(x)) if trials is None else trials
    scale = np.abs(z).max(0)
    z, b = z / scale, np.zeros(z.shape[1])
    b[0] = np.log(y.mean()) if family == "poisson" else 0
    for _ in range(200):
        mean = np.exp(z @ b) if family == "poisson" else n / (1 + np.exp(-z @ b))
        weight = mean if family == "poisson" else mean * (1 - mean / n)
        step = np.linalg.solve(z.T @ (weight[:, None] * z), z.T @ (y - mean))
        b += step * min(1, 1 / np.abs(z @ step).max())
    return b / scale


def test_fits_match_newton_and_separable_groups_have_none(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(80, 2))
    counts, tries = rng.poisson(np.exp(0.3 + x @ [0.5, -0.2])), rng.integers(0, 5, 80)
    wins = rng.binomial(tries, 1 / (1 + np.exp(-x @ [1.0, 0.4])))
    rows = [("good", a.tolist(), int(c), int(t), int(w)) for a, c, t, w in zip(x, counts, tries, wins)]
    rows += [("separable", a.tolist(), int(a[0] > 0) * 2, 1, int(a[0] > 0)) for a in x]
    rows += [("never", a.tolist(), 0, 1, 0) for a in x] + [("dependent", [float(a[0]), 2 * float(a[0])], int(c), 1, i % 2) for i, (a, c) in enumerate(zip(x, counts))]
    # the count is nought wherever the second predictor is set, so its coefficient has no limit
    rows += [("unbounded", [float(a[0]), float(i % 4 == 0)], 0 if i % 4 == 0 else int(c), 1, i % 2) for i, (a, c) in enumerate(zip(x, counts))]
    rows += [("short", [1.0, 2.0], 1, 1, 1)] * 2
    data = spark.createDataFrame(rows, "g string, features array<double>, label long, tries long, wins long")
    got = {r["g"]: r["coef"] for r in likelihood.fit(data, ["g"], 2, "poisson").collect()}
    assert sorted(got) == ["good", "separable"]
    np.testing.assert_allclose(got["good"], newton(x, counts, "poisson"), rtol=1e-7)
    got = {r["g"]: r["coef"] for r in likelihood.fit(data, ["g"], 2, "logistic", label="wins", trials="tries").collect()}
    assert list(got) == ["good"]
    some = tries > 0
    np.testing.assert_allclose(got["good"], newton(x[some], wins[some], "logistic", tries[some]), rtol=1e-7)


def test_poisson_forecast_matches_newton(spark, sf001):
    train = flow.split_design(spark, sf001).where("side = 'train'").toPandas()
    got = modelling.poisson_forecast(spark, sf001).toPandas().set_index([config.UNIT, config.DAY])["Prediction"]
    assert (got >= 0).all()
    for unit, rows in train.groupby(config.UNIT):
        x, y = np.stack(rows["features"].to_numpy()), rows["label"].to_numpy()
        found = got.loc[[(unit, d) for d in rows[config.DAY]]].to_numpy()
        assert found.sum() == pytest.approx(y.sum(), rel=1e-8)
        b = newton(x, y, "poisson")
        np.testing.assert_allclose(found, np.exp(b[0] + x @ b[1:]), rtol=1e-6)


def test_chances_of_known_incidents_add_up(spark, sf001):
    panel = severity.severity_panel(flow.kept(spark, sf001, extra_columns=[config.CLASSIFICATION]))
    cutoff = config.BACKTEST_CUTOFF
    later = severity.recordable_chances(panel, cutoff).toPandas()
    assert len(later) and later["Probability"].between(0, 1).all() and (later[config.DAY] > cutoff).all()
    known = severity.recordable_chances(panel.where(f"DateKey <= date'{cutoff}'"), cutoff)
    assert known.count() == 0
    changed = panel.withColumn("Recordable", F.when(F.col(config.DAY) > F.lit(cutoff), F.col(config.INCIDENT)).otherwise(F.col("Recordable")))
    again = severity.recordable_chances(changed, cutoff).toPandas()
    merged = later.merge(again, on=[config.UNIT, config.DAY])
    np.testing.assert_allclose(merged["Probability_x"], merged["Probability_y"])


def test_selected_regressor_has_the_best_score(spark, sf001):
    from pyspark.ml.regression import GeneralizedLinearRegression

    from eventcast.operators.regressors import SparkRegressor

    rows = modelling.checkpointed(flow.training_folds(spark, sf001))
    linear = {r[config.UNIT]: r["r2_mean"] for r in modelling.cross_val_r2_linear(spark, sf001).collect()}
    other = SparkRegressor(estimator=GeneralizedLinearRegression(family="gaussian", featuresCol="fv", labelCol="label"))
    chosen = {"r2_linear": modelling.REGRESSORS["r2_linear"], "r2_ridge": modelling.REGRESSORS["r2_ridge"], "r2_other": ("Other", other)}
    for r in modelling.select_regressor(rows, chosen).collect():
        assert r["r2_linear"] == pytest.approx(linear[r[config.UNIT]], rel=1e-9) and r["r2_other"] == pytest.approx(r["r2_linear"], rel=1e-5)
        assert r["best_model"] == ("Ridge" if r["r2_ridge"] > max(r["r2_linear"], r["r2_other"]) else "LinearRegression" if r["r2_linear"] >= r["r2_other"] else "Other")


def test_units_without_a_fit_keep_their_row(spark):
    from datetime import date

    rows = spark.createDataFrame([("A", date(2018, 1, 1), [1.0] * 11, 2.0, 1)], "BusinessUnit string, DateKey date, features array<double>, label double, fold int")
    got = modelling.select_regressor(rows, modelling.REGRESSORS).collect()
    assert [tuple(r) for r in got] == [("A", None, None, None, None)]

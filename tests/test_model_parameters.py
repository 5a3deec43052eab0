"""Scores, backtests and the main forecast under other than default parameters."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from eventcast import config
from eventcast.config import ForecastConfig, ForestParams
from eventcast.operators import forest
from eventcast.operators.metrics import r2
from eventcast.operators.stats import pairwise_correlation
from eventcast.plans import backtest, flow, forecast, modelling

SMALL = ForestParams(num_trees=2, max_depth=2)


def test_constant_columns_have_no_score(spark):
    rows = spark.range(196).select(F.lit("a").alias("g"), F.lit(0.1).alias("x"), F.rand(1).alias("y")).repartition(4)
    assert rows.groupBy("g").agg(r2("x", "y").alias("r")).first()["r"] is None
    assert pairwise_correlation(rows, ["g"], ["x", "y"]).first()["corr"] is None


@pytest.mark.parametrize("k", [2, 5])
def test_all_folds_enter_the_mean(spark, k):
    rows = spark.createDataFrame([("West", "train"), ("East", "train")], "BusinessUnit string, side string")
    scored = spark.range(10 * k).select(
        F.lit("West").alias("BusinessUnit"), (F.col("id") % k + 1).cast("int").alias("fold"),
        F.col("id").cast("double").alias("label"), (F.col("id") + F.col("id") % k).cast("double").alias("prediction"),
    )
    got = {r["BusinessUnit"]: r for r in modelling.forest_cv_scores(rows, scored, k).collect()}
    folds = [got["West"][f"r2_fold{i}"] for i in range(1, k + 1)]
    assert len(set(folds)) == k
    assert got["West"]["r2_mean"] == pytest.approx(sum(folds) / k)
    assert got["East"]["r2_mean"] is None


def test_forecast_follows_its_windows(spark, sf0001, scratch):
    cfg = ForecastConfig(windows=[3, 7], folds=2, forest=SMALL)
    result = forecast.run_forecast(flow.events(spark, sf0001), scratch, cfg)
    assert {r["feature"] for r in result.importances.collect()} == set(config.predictor_names([3, 7]))
    rows = result.predictions.collect()
    assert rows and len({(r["BusinessUnit"], r["DateKey"]) for r in rows}) == len(rows)
    assert all(r["model_mae"] >= 0 for r in result.scorecard.collect())


def test_any_regressor_fits_per_group(spark):
    rows = spark.range(40).select(
        F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("g"), F.array(F.col("id").cast("double")).alias("features"),
        (F.col("id") * 2.0).alias("label"), F.col("id").alias("DateKey"),
    )
    for estimator in (None, LinearRegression(featuresCol="fv", labelCol="label")):
        models = forest.fit_per_group(rows, ["g"], SMALL, estimator=estimator)
        scored = forest.predict_per_group(models, rows, ["g"])
        assert scored.count() == 40
    assert scored.select(F.max(F.abs(F.col("label") - F.col("prediction")))).first()[0] < 1e-3


def test_backtest_resumes_after_a_stop(spark, sf0001, scratch, monkeypatch):
    rows = backtest.backtest_rows(spark, sf0001)
    cutoffs = [dt.date(2018, 6, 10), dt.date(2018, 7, 8), dt.date(2030, 1, 1)]
    whole = backtest.forest_backtest(rows, cutoffs, os.path.join(scratch, "whole"), SMALL)
    fits, fit = [], forest.fit_per_group

    def counted(df, *args, **kwargs):
        fits.append(1)
        if len(fits) == 2:
            raise OSError("stopped")
        return fit(df, *args, **kwargs)

    monkeypatch.setattr(forest, "fit_per_group", counted)
    out = os.path.join(scratch, "resumed")
    with pytest.raises(OSError, match="stopped"):
        backtest.forest_backtest(rows, cutoffs, out, SMALL)
    resumed = backtest.forest_backtest(rows, cutoffs, out, SMALL)
    assert len(fits) == 4
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, whole.collect()))
    assert resumed.where("cutoff = date'2030-01-01'").count() == 0

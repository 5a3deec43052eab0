"""Forest and backtest properties: no SQL oracle exists, so laws are checked."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventcast import config
from eventcast.config import ForestParams
from eventcast.functions.dates import parse_day
from eventcast.operators import forest
from eventcast.plans import backtest, flow, modelling, search


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return modelling.model_rows(spark, sf001)


def test_predictions_lie_in_training_label_range_and_repeat(spark, rows):
    train = rows.where("side = 'train'")
    models = forest.fit_per_group(train, [config.UNIT], ForestParams(num_trees=10))
    scored = forest.predict_per_group(models, rows.where("side = 'test'"), [config.UNIT])
    bounds = {r[0]: (r[1], r[2]) for r in train.groupBy(config.UNIT).agg(F.min("label"), F.max("label")).collect()}
    first = {(r[config.UNIT], r[config.DAY]): r["prediction"] for r in scored.collect()}
    for (unit, _), p in first.items():
        lo, hi = bounds[unit]
        assert lo - 1e-9 <= p <= hi + 1e-9
    again = forest.fit_per_group(train, [config.UNIT], ForestParams(num_trees=10))
    second = {(r[config.UNIT], r[config.DAY]): r["prediction"] for r in forest.predict_per_group(again, rows.where("side = 'test'"), [config.UNIT]).collect()}
    assert first == second


def test_constant_labels_predict_the_constant(spark):
    data = [("u", dt.date(2018, 1, 1) + dt.timedelta(days=i), [float(i % 7), float(i)], 5.0) for i in range(30)]
    df = spark.createDataFrame(data, "BusinessUnit string, DateKey date, features array<double>, label double")
    models = forest.fit_per_group(df, [config.UNIT], ForestParams(num_trees=5))
    preds = [r["prediction"] for r in forest.predict_per_group(models, df, [config.UNIT]).collect()]
    assert preds == [5.0] * 30
    imp = forest.forest_of(models[("u",)]).featureImportances.toArray()
    assert np.allclose(imp, 0.0) or np.isclose(imp.sum(), 1.0)


def test_planted_signal_ranks_first(spark):
    rng = np.random.default_rng(3)
    data = []
    for unit, coef in (("a", 3.0), ("b", -2.0)):
        for i in range(200):
            x = rng.normal(size=3)
            data.append((unit, dt.date(2018, 1, 1) + dt.timedelta(days=i), [float(v) for v in x], float(coef * x[1] + 0.01 * rng.normal())))
    df = spark.createDataFrame(data, "BusinessUnit string, DateKey date, features array<double>, label double")
    models = forest.fit_per_group(df, [config.UNIT], ForestParams(num_trees=10, max_depth=5))
    imp = spark.createDataFrame(forest.importance_rows(models, [config.UNIT], ["x0", "x1", "x2"]), "BusinessUnit string, feature string, importance double")
    ranked = modelling.rank_importances_of(imp).where("rank = 1").collect()
    assert {r["feature"] for r in ranked} == {"x1"}
    sums = imp.groupBy(config.UNIT).agg(F.sum("importance").alias("s")).collect()
    assert all(r["s"] == pytest.approx(1.0) for r in sums)


def test_out_of_fold_predicts_each_training_row_once(spark, rows):
    oof = modelling.out_of_fold(rows, ForestParams(num_trees=5))
    n_train = rows.where("side = 'train'").count()
    assert oof.count() == n_train
    assert oof.select(config.UNIT, config.DAY).distinct().count() == n_train


def test_backtest_never_trains_on_labels_past_the_cutoff(spark, sf001):
    rows = backtest.backtest_rows(spark, sf001)
    cutoffs = backtest.cutoff_grid()
    pairs = backtest.training_pairs(rows, cutoffs)
    assert pairs.where(F.col(backtest.LABEL_END) > F.col("cutoff")).count() == 0
    assert pairs.where(F.col(config.DAY) > F.col("cutoff")).count() == 0
    scored = backtest.rolling_origin_backtest(spark, sf001)
    assert scored.where(F.col(config.DAY) <= F.col("cutoff")).count() == 0


def test_reports_after_a_cutoff_leave_its_linear_model_unchanged(spark, sf001):
    cutoff = dt.date(2018, 6, 10)
    events = flow.events(spark, sf001)
    # Made-up change for the test: every report dated after the cutoff becomes an incident.
    changed = events.withColumn(
        config.EVENT,
        F.when(parse_day(config.EVENT_DAY_TEXT) > F.lit(cutoff), F.lit("Incident")).otherwise(F.col(config.EVENT)),
    )
    from eventcast.operators.features import design_matrix, rolling_features, LABEL_END
    from eventcast.operators.panel import daily_counts, kept_reports
    from eventcast.operators.revisions import current_reports
    from eventcast.operators import linear

    def coefs(ev):
        feats = rolling_features(daily_counts(kept_reports(current_reports(ev))), label_end=True)
        rows = design_matrix(feats, extra=[LABEL_END])
        pairs = backtest.training_pairs(rows, [cutoff])
        m = linear.grouped_moments(pairs, [config.UNIT], len(config.PREDICTORS))
        return {r[0]: r[1] for r in m.select(config.UNIT, linear.solve(F.col("moments"), len(config.PREDICTORS)).alias("c")).collect()}

    before, after = coefs(events), coefs(changed)
    assert before.keys() == after.keys()
    for unit in before:
        assert before[unit] == after[unit] or np.allclose(before[unit], after[unit], rtol=1e-12)


def test_forest_shortlist_sweep_logs_and_resumes(spark, sf0001, scratch):
    rows = search.sweep_rows(spark, sf0001).where("PredictionBucket = 1")
    subset = [["WeekDay", "event_Incident_Rolling7"]]
    log = f"{scratch}/sweep_log"
    first = search.forest_subset_sweep(rows, subset, log, ForestParams(num_trees=3)).collect()
    assert first and all(r["ModelType"] == "RandomForestRegressor" for r in first)
    logged, rejected = search.read_trial_log(spark, log)
    assert logged.count() == len(first) and rejected.count() == 0
    second = search.forest_subset_sweep(rows, subset, log, ForestParams(num_trees=3)).collect()
    assert second == []


def test_backtest_error_summary_matches_its_rows(spark, sf001):
    summary = {(r[config.UNIT], r["cutoff"], r["model"]): r for r in backtest.backtest_error_summary(spark, sf001).collect()}
    lin = backtest.rolling_origin_backtest(spark, sf001).toPandas()
    assert len(lin) > 0
    assert {k[2] for k in summary} == {"LinearRegression", "RandomForestRegressor"}
    for (unit, cutoff), g in lin.groupby([config.UNIT, "cutoff"]):
        r = summary[(unit, cutoff, "LinearRegression")]
        err = g["Rolling14Forward"].to_numpy(float) - g["Prediction"].to_numpy(float)
        assert r["n"] == len(g)
        assert r["mae"] == pytest.approx(np.abs(err).mean())
        assert r["rmse"] == pytest.approx(np.sqrt((err**2).mean()))


def test_forest_does_not_depend_on_input_partitioning(spark, rows):
    train = rows.where("side = 'train'")
    test = rows.where("side = 'test'")
    params = ForestParams(num_trees=8)
    a = forest.predict_per_group(forest.fit_per_group(train, [config.UNIT], params), test, [config.UNIT])
    shuffled = train.repartition(5).orderBy(F.rand(11))
    b = forest.predict_per_group(forest.fit_per_group(shuffled, [config.UNIT], params), test, [config.UNIT])
    key = lambda df: sorted((r[config.UNIT], r[config.DAY], r["prediction"]) for r in df.collect())
    assert key(a) == key(b)

"""The main forecasting flow and its per-area least-squares variant.

``run_forecast`` is the one entry point: it takes the report revisions and
the parameters, builds the features once for all units, fits one forest
per unit on its training split, scores every row from the start day
(including each unit's unlabelled tail, the actual forecast), and writes
the predictions as headerless CSV plus the scorecard and importances.
Predictions are appended, each row led by its run's id; each run's scorecard and importances go to a
new ``run=<id>`` folder, so nothing already written is replaced.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventcast import config
from eventcast.config import ForecastConfig
from eventcast.operators import forest, linear
from eventcast.operators.features import design_rows, rolling_features, with_feature_array
from eventcast.operators.panel import daily_counts, kept_reports
from eventcast.operators.revisions import current_reports
from eventcast.operators.splits import kfold_shuffled, train_test_split
from eventcast.plans import flow
from eventcast.plans.modelling import (
    checkpointed,
    fit_with_folds,
    full_models,
    importances_frame,
    predict_out_of_fold,
    scorecard_of,
)
from eventcast.plans.panels import area_panel
from eventcast.sources.csv import csv_writer
from eventcast.sources.storage import work_dir

REPORT_WINDOW = 45
OBS45 = config.rolling_name(config.OBSERVATION, REPORT_WINDOW)
PREDICTION_COLUMNS = [config.UNIT, config.DAY, "Rolling14Forward", "Prediction", OBS45]


@dataclass
class ForecastResult:
    predictions: DataFrame
    scorecard: DataFrame
    importances: DataFrame
    output_dir: str


def forecast_rows(events: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Rows from the start day with every predictor, labelled or not, with side and fold."""
    # the persistence forecast and the report need these sums whatever windows the model uses
    windows = sorted({*cfg.windows, cfg.horizon, REPORT_WINDOW})
    feats = rolling_features(daily_counts(kept_reports(current_reports(events))), windows=windows, horizon=cfg.horizon)
    rows = design_rows(feats, cfg.predictors, start_day=cfg.start_day, require_label=False)
    rows = with_feature_array(rows, cfg.predictors).select(
        config.UNIT, config.DAY, "features", F.col(config.LABEL).cast("double").alias("label"),
        F.col(config.LABEL).alias("Rolling14Forward"), F.col(config.rolling_name(config.INCIDENT, cfg.horizon)).alias("baseline"), OBS45,
    )
    labelled = train_test_split(rows.where(F.col("label").isNotNull()), cfg.test_fraction, cfg.seed)
    train = kfold_shuffled(labelled.where("side = 'train'"), cfg.folds, cfg.seed)
    others = labelled.where("side = 'test'").unionByName(
        rows.where(F.col("label").isNull()).withColumn("side", F.lit("forecast"))
    ).withColumn("fold", F.lit(None).cast("int"))
    return train.unionByName(others)


def run_forecast(events: DataFrame, output_dir: str, cfg: ForecastConfig = ForecastConfig()) -> ForecastResult:
    """Fit per-unit forests, forecast every row from the start day, write the results."""
    spark = events.sparkSession
    rows = checkpointed(forecast_rows(events, cfg))
    all_models = fit_with_folds(rows, cfg.forest, cfg.folds)
    models = full_models(all_models)
    scored = forest.predict_per_group(models, rows, [config.UNIT])
    if scored is None:
        empty = spark.createDataFrame(
            [], "BusinessUnit string, DateKey date, Rolling14Forward bigint, Prediction double, event_Observation_Rolling45 bigint"
        )
        return ForecastResult(empty, spark.createDataFrame([], "BusinessUnit string"), spark.createDataFrame([], "BusinessUnit string"), output_dir)
    scored = checkpointed(scored)
    predictions = scored.select(
        config.UNIT, config.DAY, "Rolling14Forward", F.col("prediction").alias("Prediction"), OBS45
    )
    run = uuid.uuid4().hex[:12]
    csv_writer(predictions.select(F.lit(run).alias("run"), *predictions.columns), header=False).mode("append").csv(f"{output_dir}/predictions")
    oof = predict_out_of_fold(all_models, rows)
    scorecard = scorecard_of(rows, scored.where("side = 'test'"), oof, cfg.folds, "baseline")
    scorecard_path, importances_path = f"{output_dir}/scorecard/run={run}", f"{output_dir}/importances/run={run}"
    scorecard.write.parquet(scorecard_path)
    importances_frame(spark, models, cfg.predictors).write.parquet(importances_path)
    return ForecastResult(predictions, spark.read.parquet(scorecard_path), spark.read.parquet(importances_path), output_dir)


def incident_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main flow: 14-row incident forecast per unit from the start day."""
    result = run_forecast(flow.events(spark, base_dir), work_dir(spark, "incident_forecast"))
    return result.predictions


AREA_MIN_ROWS = 24


def area_linear_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per operating area, an OLS forecast of the next 14 rows for the unlabelled tail.

    One grouped moment aggregate over all areas; each area's system is
    solved on executors, and the coefficients join back to the forecast
    rows by area (a small table, broadcast by AQE when it fits).
    """
    feats = rolling_features(area_panel(spark, base_dir), unit="area")
    rows = design_rows(feats, config.PREDICTORS, require_label=False)
    rows = checkpointed(
        with_feature_array(rows, config.PREDICTORS).select(
            "area", config.DAY, "features", F.col(config.LABEL).cast("double").alias("label")
        )
    )
    p = len(config.PREDICTORS)
    moments = linear.grouped_moments(rows.where(F.col("label").isNotNull()), ["area"], p)
    coefs = moments.where(F.col("moments")[0] >= AREA_MIN_ROWS).select(
        "area", linear.solve(F.col("moments"), p).alias("coef")
    ).where(F.col("coef").isNotNull())
    tail = rows.where(F.col("label").isNull())
    return tail.join(coefs, "area").select("area", config.DAY, linear.predict("features", "coef").alias("Prediction"))

"""Cutoff backtests: refit on what was known at each cutoff, score what followed.

A design row may train the model of cutoff C only if the last panel row its
label covers is on or before C, so no model sees a label past its cutoff.
Rows are paired with cutoffs by exploding the (parameter-sized) cutoff list
per row, not by a join. Forest runs are appended to the output folder one
cutoff at a time, tagged with the cutoff, and a restarted run skips the
cutoffs already written.
"""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventcast import config
from eventcast.config import ForestParams
from eventcast.operators import forest, linear
from eventcast.operators.features import LABEL_END, rolling_features
from eventcast.operators.metrics import error_summary
from eventcast.plans import flow
from eventcast.plans.modelling import checkpointed
from eventcast.sources.storage import list_dirs, path_exists, work_dir

P = len(config.PREDICTORS)
BASELINE = config.rolling_name(config.INCIDENT, config.HORIZON)
REPORT_SCHEMA = "BusinessUnit string, cutoff date, DateKey date, Rolling14Forward bigint, Prediction double, AbsoluteError double"


def cutoff_grid(anchor: date = config.BACKTEST_CUTOFF, step_days: int = 28, first: date = date(2018, 2, 18), last: date = date(2018, 11, 25)) -> list[date]:
    """The anchor plus and minus multiples of ``step_days`` within [first, last]."""
    out = []
    d = anchor
    while d >= first:
        out.append(d)
        d -= timedelta(days=step_days)
    d = anchor + timedelta(days=step_days)
    while d <= last:
        out.append(d)
        d += timedelta(days=step_days)
    return sorted(out)


def _cutoff_array(cutoffs: list[date]) -> Column:
    return F.array(*[F.lit(c) for c in cutoffs])


def training_pairs(rows: DataFrame, cutoffs: list[date]) -> DataFrame:
    """Each design row once per cutoff it may train: label end on or before the cutoff."""
    allowed = F.filter(_cutoff_array(cutoffs), lambda c: F.col(LABEL_END) <= c)
    return rows.withColumn("cutoff", F.explode(allowed))


def scoring_pairs(rows: DataFrame, cutoffs: list[date]) -> DataFrame:
    """Each design row once per cutoff it lies after."""
    after = F.filter(_cutoff_array(cutoffs), lambda c: F.col(config.DAY) > c)
    return rows.withColumn("cutoff", F.explode(after))


def backtest_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Design rows with the day of the last label row."""
    return flow.design(spark, base_dir, extra=[LABEL_END], label_end=True)


def report(scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Actual, predicted and absolute error per unit, cutoff and day."""
    return scored.select(
        config.UNIT, "cutoff", config.DAY,
        F.col("label").cast("bigint").alias("Rolling14Forward"),
        F.col(prediction).alias("Prediction"),
        F.abs(F.col("label") - F.col(prediction)).alias("AbsoluteError"),
    )


def written_cutoffs(spark: SparkSession, out: str) -> dict[str, str]:
    """Cutoff -> folder of a finished attempt, for the cutoffs that are done.

    Spark marks a folder when all of its files are in place, so an attempt
    that stopped half way does not count.
    """
    done = {}
    for name in list_dirs(spark, out):
        for attempt in list_dirs(spark, f"{out}/{name}"):
            if path_exists(spark, f"{out}/{name}/{attempt}/_SUCCESS"):
                done[name.removeprefix("cutoff=")] = f"{out}/{name}/{attempt}"
    return done


def forest_backtest(rows: DataFrame, cutoffs: list[date], out: str, params: ForestParams = ForestParams()) -> DataFrame:
    """One forest per (unit, cutoff), fitted, scored and written one cutoff at a time.

    A run on an ``out`` that holds finished cutoffs fits the others only.
    """
    spark = rows.sparkSession
    done = written_cutoffs(spark, out)
    pending = [c for c in cutoffs if str(c) not in done]
    if pending:
        rows = checkpointed(rows)
    for c in pending:
        models = forest.fit_per_group(training_pairs(rows, [c]), [config.UNIT, "cutoff"], params)
        scored = forest.predict_per_group(models, scoring_pairs(rows, [c]), [config.UNIT, "cutoff"])
        result = spark.createDataFrame([], REPORT_SCHEMA) if scored is None else report(scored)
        done[str(c)] = f"{out}/cutoff={c}/attempt={uuid.uuid4().hex[:12]}"
        result.write.parquet(done[str(c)])
    wanted = [done[str(c)] for c in cutoffs]
    return spark.read.schema(REPORT_SCHEMA).parquet(*wanted) if wanted else spark.createDataFrame([], REPORT_SCHEMA)


def cutoff_backtest_report(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Forest refit at each cutoff, scored on the following days.

    Give ``out``, a folder kept between runs, to resume a stopped run.
    """
    return forest_backtest(backtest_rows(spark, base_dir), cutoff_grid(), out or work_dir(spark, "cutoff_backtest"))


def forecast_horizon_profile(spark: SparkSession, base_dir: str, longest: int = 14) -> DataFrame:
    """Error of the cutoff forecasts by lead time: the panel rows since the cutoff, 1 to ``longest``."""
    panel = checkpointed(rolling_features(flow.panel(spark, base_dir)).select(config.UNIT, config.DAY, BASELINE))
    scored = cutoff_backtest_report(spark, base_dir)
    after = scoring_pairs(panel, cutoff_grid())
    place = F.row_number().over(Window.partitionBy(config.UNIT, "cutoff").orderBy(config.DAY))
    near = after.withColumn("horizon", place).where(F.col("horizon") <= longest)
    naive = F.abs(F.col("Rolling14Forward") - F.col(BASELINE))
    return scored.join(near, [config.UNIT, "cutoff", config.DAY]).groupBy(config.UNIT, "horizon").agg(
        F.count("*").alias("n"), F.avg("AbsoluteError").alias("mae"), F.sqrt(F.avg(F.col("AbsoluteError") ** 2)).alias("rmse"), F.avg(naive).alias("baseline_mae")
    )


def linear_backtest(rows: DataFrame, cutoffs: list[date]) -> DataFrame:
    """OLS refit per (unit, cutoff) from grouped moments, scored after the cutoff."""
    moments = linear.grouped_moments(training_pairs(rows, cutoffs), [config.UNIT, "cutoff"], P)
    coefs = moments.select(config.UNIT, "cutoff", linear.solve(F.col("moments"), P).alias("coef")).where(
        F.col("coef").isNotNull()
    )
    scored = scoring_pairs(rows, cutoffs).join(coefs, [config.UNIT, "cutoff"])
    return report(scored.withColumn("prediction", linear.predict("features", "coef")))


def rolling_origin_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares refit at each cutoff, scored on the following days."""
    return linear_backtest(checkpointed(backtest_rows(spark, base_dir)), cutoff_grid())


def backtest_error_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Honest error of both refits side by side: per unit, cutoff and model, n, MAE, RMSE and R².

    The forest and least-squares backtests score the same rows after each
    cutoff, so their errors compare like for like.
    """
    rows = checkpointed(backtest_rows(spark, base_dir))
    cutoffs = cutoff_grid()
    trees = forest_backtest(rows, cutoffs, work_dir(spark, "cutoff_backtest")).withColumn("model", F.lit("RandomForestRegressor"))
    lines = linear_backtest(rows, cutoffs).withColumn("model", F.lit("LinearRegression"))
    both = trees.unionByName(lines).withColumn("actual", F.col("Rolling14Forward").cast("double"))
    return error_summary(both, [config.UNIT, "cutoff", "model"], "actual", "Prediction")

"""Regressors with one interface, so that the same routine scores any of them.

A regressor fits one model for each group of ``rows`` and predicts rows of the same groups. Rows
whose group has no model get a null prediction, so none is lost.
"""

from __future__ import annotations

from typing import Any, Protocol

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventcast import config
from eventcast.config import ForestParams
from eventcast.operators import forest, linear
from eventcast.operators.metrics import r2


class Regressor(Protocol):
    """Fits models per group and predicts with them."""

    def fit(self, rows: DataFrame, group_cols: list[str]) -> Any: ...

    def predict(self, models: Any, rows: DataFrame, group_cols: list[str]) -> DataFrame: ...


class SparkRegressor:
    """Any Spark ML regressor that reads ``fv`` and ``label``; a forest by default."""

    def __init__(self, params: ForestParams = ForestParams(), estimator: Estimator | None = None):
        self.params, self.estimator = params, estimator

    def fit(self, rows: DataFrame, group_cols: list[str]) -> dict:
        return forest.fit_per_group(rows, group_cols, self.params, estimator=self.estimator)

    def predict(self, models: dict, rows: DataFrame, group_cols: list[str]) -> DataFrame:
        scored = forest.predict_per_group(models, rows, group_cols)
        missing = rows.where(~forest.in_groups(group_cols, list(models))).withColumn("prediction", F.lit(None).cast("double"))
        return missing if scored is None else scored.unionByName(missing)


class MomentRegressor:
    """Least squares, or ridge with ``alpha``, from grouped sums of the rows."""

    def __init__(self, p: int, alpha: float | None = None):
        self.p, self.alpha = p, alpha

    def fit(self, rows: DataFrame, group_cols: list[str]) -> DataFrame:
        moments = linear.grouped_moments(rows, group_cols, self.p)
        return moments.select(*group_cols, linear.solve(F.col("moments"), self.p, alpha=self.alpha).alias("coef"))

    def predict(self, models: DataFrame, rows: DataFrame, group_cols: list[str]) -> DataFrame:
        return rows.join(models, group_cols, "left").withColumn("prediction", linear.predict("features", "coef")).drop("coef")


def out_of_fold(rows: DataFrame, regressor: Regressor, k: int, unit: str = config.UNIT) -> DataFrame:
    """Every row of folds 1..``k`` with the ``prediction`` of the model fitted without its fold."""
    others = F.filter(F.sequence(F.lit(1), F.lit(k)), lambda f: f != F.col("fold"))
    models = regressor.fit(rows.withColumn("cv_fold", F.explode(others)), [unit, "cv_fold"])
    return regressor.predict(models, rows.withColumn("cv_fold", F.col("fold")), [unit, "cv_fold"]).drop("cv_fold")


def cross_val_score(rows: DataFrame, regressor: Regressor, k: int = 3, unit: str = config.UNIT) -> DataFrame:
    """(unit, ``score``): mean R² over ``k`` folds, null if a fold is empty, constant or without a fit."""
    folds = out_of_fold(rows, regressor, k, unit).groupBy(unit, "fold").agg(r2("label", "prediction").alias("r2"))
    return folds.groupBy(unit).agg(F.when(F.count("r2") == k, F.avg("r2")).alias("score"))

"""Jobs that split, score and fit the per-unit forecasting models.

The model rows (one per unit and panel day) are computed once per job and
checkpointed to the shared checkpoint folder, which cuts the lineage back to
the raw extract before the many small fits read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventcast import config
from eventcast.config import ForestParams
from eventcast.operators import forest, likelihood, linear, ordering, regressors
from eventcast.operators.features import design_rows, with_feature_array
from eventcast.operators.metrics import error_summary, mae, r2
from eventcast.operators.regressors import MomentRegressor, Regressor, SparkRegressor, cross_val_score
from eventcast.operators.splits import kfold_contiguous as contiguous_folds
from eventcast.operators.splits import kfold_shuffled as shuffled_folds
from eventcast.plans import flow
from eventcast.plans.panels import DESIGN_ROWS_SQL
from eventcast.sources.storage import materialize

ROLLING14 = config.rolling_name(config.INCIDENT, 14)
P = len(config.PREDICTORS)
RIDGE_ALPHA = 0.5
OOF_FOREST = ForestParams(num_trees=50)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    return materialize(df)


def model_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Design rows with side and, for training rows, fold; checkpointed."""
    split = flow.split_design(spark, base_dir, extra=[ROLLING14])
    train = shuffled_folds(split.where("side = 'train'"))
    test = split.where("side = 'test'").withColumn("fold", F.lit(None).cast("int"))
    return checkpointed(train.unionByName(test))


# Splits and folds -----------------------------------------------------------


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Side of every model row: seeded shuffled 80/20 with exact sizes."""
    return flow.split_design(spark, base_dir).select(config.UNIT, config.DAY, "side")


def kfold_shuffled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold 1..3 of every training row."""
    return flow.training_folds(spark, base_dir).select(config.UNIT, config.DAY, "fold")


def kfold_contiguous(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold 1..10 of every model row, in date order."""
    return contiguous_folds(flow.design(spark, base_dir)).select(config.UNIT, config.DAY, "fold")


# Naive baseline -------------------------------------------------------------


def persistence_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error of 'the next 14 rows repeat the last 14' on all model rows."""
    rows = flow.design(spark, base_dir, extra=[ROLLING14])
    return error_summary(rows, [config.UNIT], "label", F.col(ROLLING14).cast("double"))


def persistence_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Baseline MAE on each unit's test split."""
    rows = flow.split_design(spark, base_dir, extra=[ROLLING14]).where("side = 'test'")
    return rows.groupBy(config.UNIT).agg(
        F.count(F.lit(1)).alias("n_test"), mae("label", F.col(ROLLING14).cast("double")).alias("baseline_mae")
    )


# Least squares and ridge ----------------------------------------------------


def _unit_fit(spark: SparkSession, base_dir: str, alpha: float | None) -> DataFrame:
    train = flow.split_design(spark, base_dir).where("side = 'train'")
    moments = linear.grouped_moments(train, [config.UNIT], P)
    coefs = moments.select(config.UNIT, linear.solve(F.col("moments"), P, alpha=alpha).alias("coef"))
    return linear.coefficient_rows(coefs, [config.UNIT], config.PREDICTORS)


def linear_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """OLS coefficients per unit on its training split."""
    return _unit_fit(spark, base_dir, None)


def ridge_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ridge coefficients (alpha 0.5, normalised predictors) per unit."""
    return _unit_fit(spark, base_dir, RIDGE_ALPHA)


def fold_moments(rows: DataFrame, group_cols: list[str], p: int, fold: str = "fold") -> DataFrame:
    """Per group and fold: the fold's moments and the training moments without it.

    One aggregate over the rows; the group totals are summed from the fold
    rows with a window over that small result, so the rows are read once.
    """
    per_fold = linear.grouped_moments(rows, [*group_cols, fold], p).withColumnRenamed("moments", "test_m")
    total = linear.sum_moments(F.collect_list("test_m").over(Window.partitionBy(*group_cols)))
    return per_fold.withColumn("total_m", total).withColumn(
        "train_m", linear.add_moments(F.col("total_m"), F.col("test_m"), -1.0)
    )


def _cv_r2(folds: DataFrame, alpha: float | None, k: int = 3) -> DataFrame:
    fm = fold_moments(folds, [config.UNIT], P)
    alpha_col = F.lit(alpha).cast("double") if alpha is not None else F.lit(None).cast("double")
    scores = fm.select(
        config.UNIT, "fold",
        linear.fold_r2_udf("train_m", "test_m", F.lit(P), F.lit(linear.all_predictors_mask(P)).cast("long"), alpha_col).alias("r2"),
    )
    return pivot_folds(scores, k)


def pivot_folds(scores: DataFrame, k: int = 3) -> DataFrame:
    """``r2_fold1..k`` and their unweighted mean (null if any fold is null)."""
    wide = scores.groupBy(config.UNIT).agg(
        *[F.max(F.when(F.col("fold") == i, F.col("r2"))).alias(f"r2_fold{i}") for i in range(1, k + 1)]
    )
    mean = sum((F.col(f"r2_fold{i}") for i in range(1, k + 1)), F.lit(0.0)) / F.lit(float(k))
    return wide.withColumn("r2_mean", mean)


def cross_val_r2_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-fold cross-validated R² of OLS per unit, per fold and averaged."""
    return _cv_r2(flow.training_folds(spark, base_dir), None)


def cross_val_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Out-of-fold OLS prediction for every training row."""
    folds = checkpointed(flow.training_folds(spark, base_dir))
    fm = fold_moments(folds, [config.UNIT], P)
    coefs = fm.select(config.UNIT, "fold", linear.solve(F.col("train_m"), P).alias("coef"))
    return folds.join(coefs, [config.UNIT, "fold"], "left").select(
        config.UNIT, config.DAY, "fold", "label", linear.predict("features", "coef").alias("oof_prediction")
    )


def cross_val_rmse(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Mean train and held-out RMSE over ten contiguous folds per unit (OLS)."""
    rows = contiguous_folds(flow.design(spark, base_dir), k)
    fm = fold_moments(rows, [config.UNIT], P)
    sse = fm.select(
        config.UNIT, "fold", F.col("test_m")[0].alias("n_test"),
        linear.fold_sse_udf("train_m", "test_m", F.lit(P), F.lit(linear.all_predictors_mask(P)).cast("long"), F.lit(None).cast("double")).alias("s"),
    ).where(F.col("s").isNotNull())
    per_fold = sse.select(
        config.UNIT,
        F.sqrt(F.col("s")[0] / F.col("s")[1]).alias("train_rmse"),
        F.sqrt(F.col("s")[2] / F.col("n_test")).alias("test_rmse"),
    )
    return per_fold.groupBy(config.UNIT).agg(
        F.count(F.lit(1)).cast("int").alias("folds"), F.avg("train_rmse").alias("train_rmse"), F.avg("test_rmse").alias("test_rmse")
    )


# Counts ---------------------------------------------------------------------


def poisson_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected incidents over the next 14 panel rows, by a Poisson regression per unit.

    Fitted on the training split; predicts every row with all predictors, labelled or not.
    """
    features = checkpointed(flow.features(spark, base_dir))
    train = flow.split(features).where("side = 'train'")
    coefs = likelihood.fit(train, [config.UNIT], P, "poisson")
    rows = with_feature_array(design_rows(features, config.PREDICTORS, require_label=False), config.PREDICTORS)
    return rows.join(coefs, config.UNIT).select(
        config.UNIT, config.DAY, F.col(config.LABEL).alias("Rolling14Forward"), F.exp(linear.predict("features", "coef")).alias("Prediction")
    )


# Any regressor --------------------------------------------------------------

REGRESSORS: dict[str, tuple[str, Regressor]] = {
    "r2_forest": ("RandomForestRegressor", SparkRegressor()),
    "r2_linear": ("LinearRegression", MomentRegressor(P)),
    "r2_ridge": ("Ridge", MomentRegressor(P, RIDGE_ALPHA)),
}


def select_regressor(rows: DataFrame, choices: dict[str, tuple[str, Regressor]], k: int = 3) -> DataFrame:
    """Cross-validated R² of each regressor per unit, and the name of the best.

    Of equal scores the first regressor's wins; ``best_model`` is null where no score exists.
    """
    scores = rows.select(config.UNIT).distinct()
    for column, (_, regressor) in choices.items():
        scores = scores.join(cross_val_score(rows, regressor, k).withColumnRenamed("score", column), config.UNIT, "left")
    best, top = F.lit(None).cast("string"), F.greatest(*choices)
    for column, (name, _) in reversed(choices.items()):
        best = F.when(F.col(column) == top, F.lit(name)).otherwise(best)
    return scores.withColumn("best_model", best)


def regressor_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forest, least squares and ridge compared per unit on the folds of its training rows."""
    return select_regressor(checkpointed(flow.training_folds(spark, base_dir)), REGRESSORS)


# Forests --------------------------------------------------------------------


def _fit_test(rows: DataFrame, params: ForestParams = ForestParams()):
    models = forest.fit_per_group(rows.where("side = 'train'"), [config.UNIT], params)
    scored = forest.predict_per_group(models, rows.where("side = 'test'"), [config.UNIT])
    return models, scored


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def forest_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forest per unit on its training split, scored on its test rows."""
    _, scored = _fit_test(model_rows(spark, base_dir))
    if scored is None:
        return _empty(spark, "BusinessUnit string, DateKey date, label double, prediction double")
    return scored.select(config.UNIT, config.DAY, "label", "prediction")


def importances_frame(spark: SparkSession, models, names: list[str] = config.PREDICTORS) -> DataFrame:
    """(BusinessUnit, feature, importance) rows of fitted per-unit forests."""
    rows = forest.importance_rows(models, [config.UNIT], names)
    return spark.createDataFrame(rows, "BusinessUnit string, feature string, importance double")


def feature_importances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impurity importance of each predictor in each unit's forest."""
    models, _ = _fit_test(model_rows(spark, base_dir))
    return importances_frame(spark, models)


def rank_importances_of(importances: DataFrame) -> DataFrame:
    """Rank 1 = largest importance; ties by feature name."""
    ranked = ordering.rank_within(importances, [config.UNIT], [F.col("importance").desc(), F.col("feature").asc()])
    return ranked.select(config.UNIT, "rank", "feature", "importance")


def rank_importances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each unit's predictors in importance order, name and value together."""
    return rank_importances_of(feature_importances(spark, base_dir))


FULL_FIT = 0


def fit_with_folds(rows: DataFrame, params: ForestParams, k: int = 3, full: bool = True) -> dict:
    """Forests per (unit, cv_fold) in one batch of fits.

    Model (unit, f) for f in 1..k is trained without fold f; with ``full``,
    model (unit, 0) is trained on all training rows. Each training row is
    copied once per model it trains (k - 1 times, plus once for the full
    fit), never paired with other rows, and all fits share one thread pool.
    """
    train = rows.where("side = 'train'")
    targets = F.filter(F.sequence(F.lit(0 if full else 1), F.lit(k)), lambda f: f != F.col("fold"))
    copies = train.withColumn("cv_fold", F.explode(targets))
    return forest.fit_per_group(copies, [config.UNIT, "cv_fold"], params)


def full_models(models: dict) -> dict:
    """The models trained on all training rows, keyed by unit."""
    return {(k[0],): m for k, m in models.items() if k[1] == FULL_FIT}


def predict_out_of_fold(models: dict, rows: DataFrame) -> DataFrame | None:
    """Each training row scored by the model that did not see its fold."""
    held = rows.where("side = 'train'").withColumn("cv_fold", F.col("fold"))
    fold_models = {k: m for k, m in models.items() if k[1] != FULL_FIT}
    return forest.predict_per_group(fold_models, held, [config.UNIT, "cv_fold"])


def out_of_fold(rows: DataFrame, params: ForestParams, k: int = 3) -> DataFrame | None:
    """Out-of-fold forest predictions for training rows with folds 1..k."""
    return predict_out_of_fold(fit_with_folds(rows, params, k, full=False), rows)


def cross_val_r2_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-fold cross-validated forest R² per unit on its training split."""
    rows = model_rows(spark, base_dir)
    return forest_cv_scores(rows, out_of_fold(rows, ForestParams()), 3)


def forest_cv_scores(rows: DataFrame, oof: DataFrame | None, k: int) -> DataFrame:
    """Every unit with training rows, its R² in each of ``k`` folds, and their mean.

    A fold whose rows no model could score (a unit with a single training row) has a null R².
    """
    units = rows.where("side = 'train'").select(config.UNIT).distinct()
    scores = units.select(config.UNIT, F.lit(None).cast("int").alias("fold"), F.lit(None).cast("double").alias("r2"))
    if oof is not None:
        scores = scores.unionByName(oof.groupBy(config.UNIT, "fold").agg(r2("label", "prediction").alias("r2")))
    return pivot_folds(scores, k)


def oof_forest_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Out-of-fold 50-tree forest prediction for every training row; null where no other fold has rows."""
    train = model_rows(spark, base_dir).where("side = 'train'")
    return regressors.out_of_fold(train, SparkRegressor(OOF_FOREST), 3).select(config.UNIT, config.DAY, "fold", F.col("label").alias("measured"), F.col("prediction").alias("predicted"))


def measured_vs_predicted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measured against predicted on test rows, with the unit's label range."""
    rows = model_rows(spark, base_dir)
    _, scored = _fit_test(rows)
    if scored is None:
        return _empty(spark, "BusinessUnit string, DateKey date, measured double, predicted double, label_min double, label_max double")
    bounds = rows.groupBy(config.UNIT).agg(F.min("label").alias("label_min"), F.max("label").alias("label_max"))
    return scored.join(bounds, config.UNIT).select(
        config.UNIT, config.DAY, F.col("label").alias("measured"), F.col("prediction").alias("predicted"), "label_min", "label_max"
    )


def scorecard_of(rows: DataFrame, test_scored: DataFrame, oof: DataFrame | None, k: int = 3, baseline: str = ROLLING14) -> DataFrame:
    """Per unit: forest R² over ``k`` folds, test size, MAE of the ``baseline`` column and of the forest."""
    cv = forest_cv_scores(rows, oof, k)
    base = rows.where("side = 'test'").groupBy(config.UNIT).agg(
        F.count(F.lit(1)).alias("n_test"), mae("label", F.col(baseline).cast("double")).alias("baseline_mae")
    )
    model = test_scored.groupBy(config.UNIT).agg(mae("label", "prediction").alias("model_mae"))
    return cv.select(config.UNIT, F.col("r2_mean").alias("cv_r2")).join(base, config.UNIT).join(model, config.UNIT).select(
        config.UNIT, "cv_r2", "n_test", "baseline_mae", "model_mae"
    )


def model_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validated forest R², baseline MAE and forest MAE per unit."""
    rows = model_rows(spark, base_dir)
    models = fit_with_folds(rows, ForestParams())
    scored = forest.predict_per_group(full_models(models), rows.where("side = 'test'"), [config.UNIT])
    oof = predict_out_of_fold(models, rows)
    if scored is None:
        return _empty(spark, "BusinessUnit string, cv_r2 double, n_test bigint, baseline_mae double, model_mae double")
    return scorecard_of(rows, scored, oof)


def compare_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forest and persistence forecasts side by side on the test rows."""
    rows = model_rows(spark, base_dir)
    _, scored = _fit_test(rows)
    if scored is None:
        return _empty(
            spark,
            "BusinessUnit string, DateKey date, label double, model double, persistence double, "
            "model_error double, persistence_error double, gap double",
        )
    s = scored.select(config.UNIT, config.DAY, "label", F.col("prediction").alias("model"), F.col(ROLLING14).cast("double").alias("persistence"))
    return s.select(
        config.UNIT, config.DAY, "label", "model", "persistence",
        F.abs(F.col("label") - F.col("model")).alias("model_error"),
        F.abs(F.col("label") - F.col("persistence")).alias("persistence_error"),
        F.abs(F.col("model") - F.col("persistence")).alias("gap"),
    )


# Reference SQL (DuckDB dialect over the table views) for the deterministic jobs.
SPLIT_SQL = DESIGN_ROWS_SQL + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY BusinessUnit
              ORDER BY md5('9|split|' || BusinessUnit || '|' || strftime(DateKey, '%Y-%m-%d'))) AS rk,
            count(*) OVER (PARTITION BY BusinessUnit) AS n
  FROM design),
split AS (SELECT *, CASE WHEN rk <= ceil(0.2 * n) THEN 'test' ELSE 'train' END AS side FROM ranked)
"""

TRAIN_TEST_SPLIT_SQL = "WITH " + SPLIT_SQL + " SELECT BusinessUnit, DateKey, side FROM split"

KFOLD_SHUFFLED_SQL = "WITH " + SPLIT_SQL + """
SELECT BusinessUnit, DateKey, CAST(ntile(3) OVER (PARTITION BY BusinessUnit
  ORDER BY md5('9|fold|' || BusinessUnit || '|' || strftime(DateKey, '%Y-%m-%d'))) AS INTEGER) AS fold
FROM split WHERE side = 'train'"""

KFOLD_CONTIGUOUS_SQL = "WITH " + DESIGN_ROWS_SQL + """
SELECT BusinessUnit, DateKey, CAST(ntile(10) OVER (PARTITION BY BusinessUnit ORDER BY DateKey) AS INTEGER) AS fold
FROM design"""

PERSISTENCE_METRICS_SQL = "WITH " + DESIGN_ROWS_SQL + """
SELECT BusinessUnit, count(*) AS n, avg(abs(label - event_Incident_Rolling14)) AS mae,
  sqrt(avg(pow(label - event_Incident_Rolling14, 2))) AS rmse,
  1 - sum(pow(label - event_Incident_Rolling14, 2)) / nullif(count(*) * var_pop(label), 0) AS r2
FROM design GROUP BY BusinessUnit"""

PERSISTENCE_BASELINE_SQL = "WITH " + SPLIT_SQL + """
SELECT BusinessUnit, count(*) AS n_test, avg(abs(label - event_Incident_Rolling14)) AS baseline_mae
FROM split WHERE side = 'test' GROUP BY BusinessUnit"""

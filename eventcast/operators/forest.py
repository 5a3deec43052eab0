"""Random forests per group with Spark ML.

Spark ML fits one model per DataFrame, so a model per unit (or per unit and
fold, or per unit and cutoff) is one distributed fit per group, submitted
from a small thread pool so that the fits of different groups overlap. The
group keys are the only values collected; they number as many as the units
times folds or cutoffs, never as many as the rows.

Each group's rows are put in a fixed order in one partition before fitting:
bootstrap samples depend on partitioning and row order, and a group's rows
are panel rows (at most one per calendar day), so this is small and makes a
refit with the same seed give the same model.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventcast import config
from eventcast.config import ForestParams

FIT_THREADS = 8


def _key_filter(group_cols: Sequence[str], key: tuple):
    cond = F.lit(True)
    for c, v in zip(group_cols, key):
        cond = cond & (F.col(c).isNull() if v is None else (F.col(c) == F.lit(v)))
    return cond


def in_groups(group_cols: Sequence[str], keys: Sequence[tuple]) -> Column:
    """Whether a row belongs to one of the groups ``keys``; never null."""
    found = F.lit(False)
    for key in keys:
        found = found | F.coalesce(_key_filter(group_cols, key), F.lit(False))
    return found


def group_keys(df: DataFrame, group_cols: Sequence[str]) -> list[tuple]:
    """Distinct group keys, sorted (a list as long as the number of groups)."""
    rows = df.select(*group_cols).distinct().collect()
    return sorted((tuple(r) for r in rows), key=lambda k: tuple("" if v is None else str(v) for v in k))


def regressor(params: ForestParams, features: str = "fv", label: str = "label") -> RandomForestRegressor:
    """A forest that considers every predictor at each split."""
    return RandomForestRegressor(
        featuresCol=features,
        labelCol=label,
        numTrees=params.num_trees,
        maxDepth=params.max_depth,
        maxBins=params.max_bins,
        minInstancesPerNode=params.min_instances_per_node,
        featureSubsetStrategy="all",
        seed=params.seed,
    )


def pipeline(params: ForestParams, features: str = "fv", label: str = "label") -> Pipeline:
    """The forest as a one-stage Spark ML pipeline, so callers can prepend stages."""
    return Pipeline(stages=[regressor(params, features, label)])


def forest_of(model) -> RandomForestRegressionModel:
    """The fitted forest inside a pipeline model (or the forest itself)."""
    return model.stages[-1] if isinstance(model, PipelineModel) else model


def fit_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    params: ForestParams = ForestParams(),
    features: str = "features",
    label: str = "label",
    order_col: str = config.DAY,
    threads: int | None = None,
    estimator: Estimator | None = None,
) -> dict[tuple, PipelineModel]:
    """One fitted model per group key of ``df`` (features as ``array<double>``).

    ``estimator`` is any Spark ML regressor that reads the vector column ``fv``
    and the column ``label``; the default is the forest of ``params``.
    """
    group_cols = list(group_cols)
    keys = group_keys(df, group_cols)
    est = Pipeline(stages=[estimator]) if estimator else pipeline(params)

    def fit(key: tuple) -> PipelineModel:
        rows = (
            df.where(_key_filter(group_cols, key))
            .select(array_to_vector(F.col(features)).alias("fv"), F.col(label).alias("label"), order_col)
            .repartition(1)
            .sortWithinPartitions(order_col)
        )
        return est.fit(rows)

    if not keys:
        return {}
    threads = threads or params.fit_threads or FIT_THREADS
    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(keys)))) as pool:
        models = list(pool.map(fit, keys))
    return dict(zip(keys, models))


def predict_per_group(
    models: dict[tuple, PipelineModel],
    df: DataFrame,
    group_cols: Sequence[str],
    features: str = "features",
    out: str = "prediction",
) -> DataFrame | None:
    """Rows of ``df`` scored by their group's model (groups without one are dropped)."""
    group_cols = list(group_cols)
    parts = []
    for key, model in models.items():
        rows = df.where(_key_filter(group_cols, key)).withColumn("fv", array_to_vector(F.col(features)))
        scored = model.transform(rows).drop("fv")
        if out != "prediction":
            scored = scored.withColumnRenamed("prediction", out)
        parts.append(scored)
    if not parts:
        return None
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def importance_rows(models: dict[tuple, PipelineModel], group_cols: Sequence[str], names: list[str]) -> list[tuple]:
    """(group..., feature, importance) tuples from the fitted models' metadata."""
    rows = []
    for key, model in models.items():
        imp = forest_of(model).featureImportances.toArray()
        for name, value in zip(names, imp):
            rows.append((*key, name, float(value)))
    return rows

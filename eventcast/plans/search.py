"""Predictor sweeps and the trial log: score every subset and horizon per unit.

The sweep panel keeps material releases and drops days without observations
before the windows. One feature table carries a label per horizon; exploding
the horizons gives design rows per (unit, horizon), split and folded per
(unit, horizon). Linear and ridge sweeps aggregate moments once per (unit,
horizon, fold); every subset is then a small solve on executors, so the
rows are read once for all 511 subsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventcast import config
from eventcast.config import ForestParams
from eventcast.operators import forest, linear
from eventcast.operators.features import rolling_features, with_feature_array
from eventcast.operators.metrics import r2, round_score
from eventcast.operators.ordering import rank_within
from eventcast.operators.panel import active_days, daily_counts
from eventcast.operators.splits import kfold_shuffled, train_test_split
from eventcast.plans import flow
from eventcast.operators.ordering import in_order
from eventcast.plans.modelling import checkpointed, fold_moments
from eventcast.sources.storage import path_exists, work_dir
from eventcast.sources.trial_log import append_trials, parse_trial_lines, read_trial_log

P = len(config.SWEEP_PREDICTORS)
SWEEP_SCHEMA = "BusinessUnit string, ModelType string, PredictionBucket int, Predictors array<string>, r2 double"


def subset_names(mask: str = "mask", names: list[str] = config.SWEEP_PREDICTORS) -> F.Column:
    """Predictor names whose bit is set in ``mask``, in predictor order."""
    arr = ", ".join(f"'{n}'" for n in names)
    return F.expr(f"filter(array({arr}), (x, i) -> bit_get({mask}, i) = 1)")


def sweep_rows(spark: SparkSession, base_dir: str, horizons: list[int] = config.SWEEP_HORIZONS) -> DataFrame:
    """Design rows per (unit, horizon) with side and, for training rows, fold."""
    panel = active_days(daily_counts(flow.kept(spark, base_dir, exclude_event_type=None)))
    feats = rolling_features(panel, windows=config.SWEEP_WINDOWS, horizon=horizons)
    per_h = feats.withColumn(
        "hl", F.explode(F.array(*[F.struct(F.lit(h).alias("h"), F.col(f"label_h{h}").alias("y")) for h in horizons]))
    )
    cond = (F.col(config.DAY) >= F.lit(config.START_DAY)) & F.col("hl.y").isNotNull()
    for p in config.SWEEP_PREDICTORS:
        cond = cond & F.col(p).isNotNull()
    rows = with_feature_array(per_h.where(cond), config.SWEEP_PREDICTORS).select(
        config.UNIT, config.DAY, F.col("hl.h").alias("PredictionBucket"), "features", F.col("hl.y").cast("double").alias("label")
    )
    split = train_test_split(rows, by=["PredictionBucket"])
    return kfold_shuffled(split.where("side = 'train'"), by=["PredictionBucket"])


def _subset_sweep(spark: SparkSession, base_dir: str, model: str, alpha: float | None) -> DataFrame:
    train = sweep_rows(spark, base_dir)
    keys = [config.UNIT, "PredictionBucket"]
    fm = fold_moments(train, keys, P)
    folds = F.array_sort(F.collect_list(F.struct("fold", "train_m", "test_m")))
    packed = fm.groupBy(*keys).agg(folds.alias("folds")).select(*keys, F.col("folds.train_m").alias("trains"), F.col("folds.test_m").alias("tests"))
    scored = linear.subset_scores(packed, keys, P, alpha, k=3)
    return scored.select(
        config.UNIT, F.lit(model).alias("ModelType"), F.col("PredictionBucket").cast("int"), subset_names().alias("Predictors"), "r2"
    )


def linear_subset_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean 3-fold CV R² of OLS for every unit, horizon and predictor subset."""
    return _subset_sweep(spark, base_dir, "LinearRegression", None)


def ridge_subset_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean 3-fold CV R² of ridge (alpha 0.5) for every unit, horizon and subset."""
    return _subset_sweep(spark, base_dir, "Ridge", 0.5)


# Trial log ------------------------------------------------------------------


def logged_trials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed trial rows of the sweep log; lines that hold no trial are left out."""
    trials, _ = parse_trial_lines(flow.tune_log(spark, base_dir))
    return trials


def trial_log_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed trial rows of the sweep log; rejected lines are written aside with their reason."""
    trials, rejected = parse_trial_lines(flow.tune_log(spark, base_dir))
    rejected.write.parquet(work_dir(spark, "rejected_log_lines"))
    return trials


def predictor_subsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every predictor set that a sweep has to try, largest first, and its trials in the sweep log.

    Of equally large sets, the one whose first differing predictor stands earlier comes first.
    """
    places = F.filter(F.sequence(F.lit(0), F.lit(P - 1)), lambda i: F.col("mask").bitwiseAND(F.expr("1L") * F.pow(F.lit(2), i).cast("long")) != 0)
    sets = spark.range(1, 1 << P).withColumnRenamed("id", "mask").withColumns({"Predictors": subset_names(), "places": places})
    ranked = in_order(sets.withColumn("left_out", P - F.size("places")), ["left_out", "places"])
    logged = trial_log_scan(spark, base_dir).groupBy(F.array_sort(F.array_distinct("Predictors")).alias("set")).agg(F.count("*").alias("trials"))
    found = ranked.join(logged, F.array_sort("Predictors") == F.col("set"), "left")
    return found.select(F.col("position").cast("int").alias("position"), "Predictors", F.coalesce("trials", F.lit(0)).alias("trials"))


def sweep_score_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lowest and highest logged R² per unit, model and horizon."""
    trials = logged_trials(spark, base_dir).where(F.col("r2").isNotNull())
    return trials.groupBy("BusinessUnit", "ModelType", "PredictionBucket").agg(
        F.min("r2").alias("r2Min"), F.max("r2").alias("r2Max")
    )


def trials_with_score(trials: DataFrame, score: float, unit: str | None = None) -> DataFrame:
    """Trials whose rounded score is ``score``, of one unit or of all."""
    hit = trials.where(round_score("r2") == F.lit(score))
    return hit if unit is None else hit.where(F.col("BusinessUnit") == F.lit(unit))


def select_trials(spark: SparkSession, base_dir: str, unit: str = "West", score: float = 0.42) -> DataFrame:
    """Logged trials of one unit with a given score, with their predictors."""
    return trials_with_score(logged_trials(spark, base_dir), score, unit).select("logged_at", "ModelType", "PredictionBucket", "Predictors")


def best_sweep_trials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictor sets with the highest logged R² per unit, model and horizon; ties are all kept.

    A set is its distinct names in code point order; trials counts its log lines with that score.
    """
    keys = ["BusinessUnit", "ModelType", "PredictionBucket"]
    sets = logged_trials(spark, base_dir).where("r2 is not null").withColumn("Predictors", F.array_sort(F.array_distinct("Predictors")))
    counted = sets.groupBy(*keys, "r2", "Predictors").agg(F.count("*").alias("trials"))
    best = counted.groupBy(*keys).agg(F.max("r2").alias("r2"))
    return counted.join(best, [*keys, "r2"]).select(*keys, "r2", "Predictors", "trials")


def trial_log_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append trials as log lines, then read the written log back."""
    trials = logged_trials(spark, base_dir).where(F.col("r2").isNotNull())
    path = work_dir(spark, "trial_log")
    append_trials(trials, path)
    written, _ = read_trial_log(spark, path)
    return written.drop("logged_at")


# Reference SQL (DuckDB dialect over the table views) for the log jobs.
_SWEEP_NAMES_SQL = ", ".join(f"'{n}'" for n in config.SWEEP_PREDICTORS)
TRIALS_SQL = r"""
lines AS (SELECT line, string_split(regexp_replace(line, '\r\z', ''), ',') AS f FROM tune_log),
typed AS (
  SELECT f, try_strptime(f[1] || '.' || regexp_extract(f[2], '^([0-9]{3}) INFO $', 1), '%Y-%m-%d %H:%M:%S.%g') AS logged_at
  FROM lines
  WHERE len(f) >= 7 AND regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND regexp_full_match(f[2], '[0-9]{3} INFO ')),
trials AS (
  SELECT logged_at, f[3] AS BusinessUnit, f[4] AS ModelType,
    CASE WHEN f[5] = 'nan' THEN NULL ELSE CAST(f[5] AS DOUBLE) END AS r2,
    CAST(f[6] AS INTEGER) AS PredictionBucket, f[7:] AS Predictors
  FROM typed
  WHERE logged_at IS NOT NULL AND (regexp_full_match(f[5], '-?[0-9]+(\.[0-9]+)?') OR f[5] = 'nan')
    AND regexp_full_match(f[6], '-?[0-9]+')
    AND list_has_all([NAMES], f[7:]))
""".replace("NAMES", _SWEEP_NAMES_SQL)

TRIAL_LOG_SCAN_SQL = "WITH " + TRIALS_SQL + " SELECT * FROM trials"

PREDICTOR_SUBSETS_SQL = "WITH " + TRIALS_SQL + f""",
names AS (SELECT {config.SWEEP_PREDICTORS} AS all_names),
sets AS (SELECT list_filter(range(0, {P}), lambda i: (mask >> i) & 1 = 1) AS places FROM range(1, {1 << P}) t(mask)),
named AS (SELECT places, list_transform(places, lambda i: all_names[i + 1]) AS Predictors FROM sets, names)
SELECT CAST(row_number() OVER (ORDER BY len(places) DESC, places) AS INTEGER) AS position, Predictors,
  (SELECT count(*) FROM trials t WHERE list_sort(list_distinct(t.Predictors)) = list_sort(named.Predictors)) AS trials
FROM named"""

SWEEP_SCORE_RANGES_SQL = "WITH " + TRIALS_SQL + """
SELECT BusinessUnit, ModelType, PredictionBucket, min(r2) AS r2Min, max(r2) AS r2Max
FROM trials WHERE r2 IS NOT NULL GROUP BY BusinessUnit, ModelType, PredictionBucket"""

SELECT_TRIALS_SQL = "WITH " + TRIALS_SQL + """
SELECT logged_at, ModelType, PredictionBucket, Predictors FROM trials
WHERE BusinessUnit = 'West' AND round_even(r2, 2) = 0.42"""

BEST_SWEEP_TRIALS_SQL = "WITH " + TRIALS_SQL + """
, sets AS (SELECT BusinessUnit, ModelType, PredictionBucket, r2, list_sort(list_distinct(Predictors)) AS Predictors, count(*) AS trials
  FROM trials WHERE r2 IS NOT NULL GROUP BY ALL)
SELECT * FROM sets QUALIFY r2 = max(r2) OVER (PARTITION BY BusinessUnit, ModelType, PredictionBucket)"""

TRIAL_LOG_SINK_SQL = "WITH " + TRIALS_SQL + """
SELECT BusinessUnit, ModelType, round_even(r2, 2) AS r2, PredictionBucket, Predictors FROM trials WHERE r2 IS NOT NULL"""


# Forest sweeps on a shortlist -------------------------------------------------


def forest_subset_sweep(
    rows: DataFrame,
    subsets: list[list[str]],
    log_path: str,
    params=None,
    names: list[str] = config.SWEEP_PREDICTORS,
) -> DataFrame:
    """Mean 3-fold CV R² of a seeded forest for each listed subset, logged per trial.

    ``rows`` are ``sweep_rows`` (training rows with folds). Every subset costs
    one forest per (unit, horizon, held-out fold), so this runs on a
    shortlist (for example the best least-squares subsets), not on all 511.
    Trials already in the log at ``log_path`` are skipped, so a stopped sweep
    resumes where it left off. Returns the scored trials of this call.
    """
    spark = rows.sparkSession
    params = params or ForestParams(num_trees=50)
    logged = read_trial_log(spark, log_path)[0].where(F.col("ModelType") == "RandomForestRegressor") if path_exists(spark, log_path) else None
    keys = [config.UNIT, "PredictionBucket"]
    results = []
    for subset in subsets:
        idx = [names.index(n) for n in subset]
        sub = rows.withColumn("features", F.array(*[F.col("features")[i] for i in idx]))
        if logged is not None:
            sub = sub.join(logged.where(F.col("Predictors") == F.array(*map(F.lit, subset))).select(*keys), keys, "left_anti")
        copies = sub.withColumn("cv_fold", F.explode(F.filter(F.sequence(F.lit(1), F.lit(3)), lambda f: f != F.col("fold"))))
        models = forest.fit_per_group(copies, [*keys, "cv_fold"], params)
        scored = forest.predict_per_group(models, sub.withColumn("cv_fold", F.col("fold")), [*keys, "cv_fold"])
        if scored is None:
            continue
        per_fold = scored.groupBy(*keys, "fold").agg(r2("label", "prediction").alias("r2"))
        trials = per_fold.groupBy(*keys).agg(
            F.when(F.count("r2") == 3, round_score(F.avg("r2"))).alias("r2")
        ).select(
            config.UNIT, F.lit("RandomForestRegressor").alias("ModelType"), F.col("PredictionBucket").cast("int"),
            F.array(*[F.lit(n) for n in subset]).alias("Predictors"), "r2",
        )
        trials = checkpointed(trials)
        append_trials(trials, log_path)
        results.append(trials)
    if not results:
        return spark.createDataFrame([], SWEEP_SCHEMA)
    out = results[0]
    for t in results[1:]:
        out = out.unionByName(t)
    return out


def shortlist(sweep: DataFrame, top: int) -> DataFrame:
    """The ``top`` subsets per (unit, horizon) by score; ties by predictor text."""

    ranked = rank_within(
        sweep.where(F.col("r2").isNotNull()),
        [config.UNIT, "PredictionBucket"],
        [F.col("r2").desc(), F.array_join("Predictors", ",").asc()],
    )
    return ranked.where(F.col("rank") <= top).drop("rank")


def forest_shortlist_sweep(spark: SparkSession, base_dir: str, top: int = 2) -> DataFrame:
    """Forest CV R² for each unit and horizon's best least-squares subsets, logged per trial.

    The least-squares sweep scores all 511 subsets from moments; its ``top``
    subsets per (unit, horizon) are then scored with 50-tree forests, one
    fit per (unit, horizon, subset, held-out fold). Each training row is
    copied once per shortlisted subset and per model it trains, a bounded
    number. The trials are appended to a sweep log in the log format.
    """

    names = config.SWEEP_PREDICTORS
    rows = checkpointed(sweep_rows(spark, base_dir))
    arr = ", ".join(f"'{n}'" for n in names)
    mask = F.expr(f"aggregate(transform(Predictors, n -> shiftleft(1L, array_position(array({arr}), n) - 1)), 0L, (acc, b) -> acc + b)")
    picks = checkpointed(
        shortlist(linear_subset_sweep(spark, base_dir), top).select(config.UNIT, "PredictionBucket", mask.alias("mask"))
    )
    keys = [config.UNIT, "PredictionBucket", "mask"]
    picked = checkpointed(
        rows.join(picks, [config.UNIT, "PredictionBucket"]).withColumn(
            "features", F.expr("filter(features, (x, i) -> bit_get(mask, i) = 1)")
        )
    )
    copies = picked.withColumn("cv_fold", F.explode(F.filter(F.sequence(F.lit(1), F.lit(3)), lambda f: f != F.col("fold"))))
    models = forest.fit_per_group(copies, [*keys, "cv_fold"], ForestParams(num_trees=50))
    scored = forest.predict_per_group(models, picked.withColumn("cv_fold", F.col("fold")), [*keys, "cv_fold"])
    if scored is None:
        return spark.createDataFrame([], SWEEP_SCHEMA)
    per_fold = scored.groupBy(*keys, "fold").agg(r2("label", "prediction").alias("r2"))
    trials = per_fold.groupBy(*keys).agg(F.when(F.count("r2") == 3, F.avg("r2")).alias("r2")).select(
        config.UNIT,
        F.lit("RandomForestRegressor").alias("ModelType"),
        F.col("PredictionBucket").cast("int"),
        F.expr(f"filter(array({arr}), (x, i) -> bit_get(mask, i) = 1)").alias("Predictors"),
        "r2",
    )
    trials = checkpointed(trials)
    append_trials(trials, work_dir(spark, "forest_sweep_log"))
    return trials

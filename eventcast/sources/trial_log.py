"""The sweep's text log: one line per scored trial.

Line format::

    YYYY-MM-DD HH:MM:SS,mmm INFO ,unit,model,r2,horizon,pred1,...,predK

The timestamp carries a comma, so splitting on ',' gives the time in fields
0 and 1. Parsing is all Column expressions over ``split``; lines that do not
hold a trial are kept aside with their text and the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventcast import config

TRIAL_COLUMNS = ["logged_at", "BusinessUnit", "ModelType", "r2", "PredictionBucket", "Predictors"]

TIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
LEVEL_PATTERN = r"^([0-9]{3}) INFO $"
SCORE_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
INTEGER_PATTERN = r"^-?[0-9]+$"


def _logged_at(date_part: Column, millis_part: Column) -> Column:
    parts = [F.regexp_extract(date_part, TIME_PATTERN, i).cast("int") for i in range(1, 7)]
    ms = F.regexp_extract(millis_part, LEVEL_PATTERN, 1).cast("int")
    seconds = (parts[5] + ms / F.lit(1000)).cast("decimal(8,3)")
    return F.try_make_timestamp_ntz(parts[0], parts[1], parts[2], parts[3], parts[4], seconds)


def parse_trial_lines(
    lines: DataFrame, line_col: str = "line", predictor_names: list[str] = config.SWEEP_PREDICTORS
) -> tuple[DataFrame, DataFrame]:
    """Split log lines into (trials, rejected lines with a reason)."""
    text = F.regexp_replace(F.col(line_col), r"\r\z", "")
    df = lines.select(F.col(line_col).alias("raw"), text.alias("text")).withColumn("f", F.split("text", ","))
    f = F.col("f")
    names = F.array(*[F.lit(n) for n in predictor_names])
    preds = F.slice(f, 7, F.greatest(F.size(f) - 6, F.lit(1)))
    score = f[4]
    logged = _logged_at(f[0], f[1])
    reason = (
        F.when(F.size(f) < 7, F.lit("fewer than 7 fields"))
        .when(~f[0].rlike(TIME_PATTERN) | ~f[1].rlike(LEVEL_PATTERN), F.lit("no INFO time prefix"))
        .when(logged.isNull(), F.lit("invalid time"))
        .when(~(score.rlike(SCORE_PATTERN) | (score == F.lit("nan"))), F.lit("score is not a number"))
        .when(~f[5].rlike(INTEGER_PATTERN) | f[5].try_cast("int").isNull(), F.lit("horizon is not an integer"))
        .when(F.size(F.array_except(preds, names)) > 0, F.lit("unknown predictor"))
    )
    parsed = df.withColumn("reason", reason)
    trials = parsed.where(F.col("reason").isNull()).select(
        logged.alias("logged_at"),
        f[2].alias("BusinessUnit"),
        f[3].alias("ModelType"),
        F.when(score == F.lit("nan"), F.lit(None).cast("double")).otherwise(score.try_cast("double")).alias("r2"),
        f[5].cast("int").alias("PredictionBucket"),
        preds.alias("Predictors"),
    )
    rejected = parsed.where(F.col("reason").isNotNull()).select(F.col("raw").alias("line"), "reason")
    return trials, rejected


def read_trial_log(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse a text log folder or file into (trials, rejected)."""
    return parse_trial_lines(spark.read.text(path).withColumnRenamed("value", "line"))


def format_trial(
    r2: str = "r2", unit: str = "BusinessUnit", model: str = "ModelType", horizon: str = "PredictionBucket",
    predictors: str = "Predictors", at: Column | None = None,
) -> Column:
    """One log line per trial: write time, level, then the comma-joined fields.

    The score is rounded half-even to two decimals and printed with two.
    """
    at = F.current_timestamp() if at is None else at
    score = F.when(F.col(r2).isNull(), F.lit("nan")).otherwise(F.format_string("%.2f", F.bround(F.col(r2), 2)))
    return F.concat_ws(
        ",",
        F.date_format(at, "yyyy-MM-dd HH:mm:ss"),
        F.concat(F.date_format(at, "SSS"), F.lit(" INFO ")),
        F.col(unit),
        F.col(model),
        score,
        F.col(horizon).cast("string"),
        F.array_join(F.col(predictors), ","),
    )


def append_trials(trials: DataFrame, path: str) -> None:
    """Append one text line per trial to the log folder at ``path``."""
    trials.select(format_trial().alias("value")).write.mode("append").text(path)

"""Jobs that look at reports as they stood at an earlier moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventcast import config
from eventcast.config import ForestParams
from eventcast.functions.dates import weekday
from eventcast.operators import forest
from eventcast.operators.features import design_matrix, rolling_features, with_feature_array
from eventcast.operators.history import known_counts, live_periods
from eventcast.operators.panel import count_values, kept_reports
from eventcast.plans import flow
from eventcast.plans.backtest import BASELINE, cutoff_grid
from eventcast.sources.storage import materialize, work_dir

ARRIVAL = "serverModifiedDate"
KEYS = [config.UNIT, "cutoff"]


def report_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every revision that was a report's valid state, with the period in which it was."""
    return live_periods(flow.events(spark, base_dir))


def known_panel(reports: DataFrame, cutoffs: list) -> DataFrame:
    """The daily panel as it stood at the end of each cutoff day, up to that day."""
    periods = kept_reports(live_periods(reports))
    counts = known_counts(periods, [config.UNIT, config.DAY], count_values(config.EVENT, ["Incident", "Observation"]), cutoffs)
    named = counts.withColumnsRenamed({"_0": config.INCIDENT, "_1": config.OBSERVATION})
    return named.where(F.col(config.DAY) <= F.col("cutoff")).withColumn(config.WEEKDAY, weekday(config.DAY))


def following_incidents(rows: DataFrame, panel: DataFrame, horizon: int = config.HORIZON) -> DataFrame:
    """Adds ``Rolling14Forward``: incidents on the unit's next ``horizon`` panel rows after the row's day.

    Null unless they all exist. The row's own day need not be in ``panel``.
    """
    later = panel.select(config.UNIT, F.col(config.DAY).alias("_later"), F.col(config.INCIDENT).alias("_incidents"))
    place = F.row_number().over(Window.partitionBy(*KEYS).orderBy("_later"))
    near = rows.select(*KEYS, config.DAY).join(later, config.UNIT).where(F.col("_later") > F.col(config.DAY)).withColumn("_place", place)
    sums = near.where(F.col("_place") <= horizon).groupBy(*KEYS).agg(F.when(F.count("*") == horizon, F.sum("_incidents")).alias("Rolling14Forward"))
    return rows.join(sums, KEYS, "left")


def point_in_time_backtest(spark: SparkSession, base_dir: str, params: ForestParams = ForestParams()) -> DataFrame:
    """One forecast per unit and cutoff from the reports known then, beside what happened.

    Revisions and reports that arrived after a cutoff change only the actual value and its error.
    The panel known at each cutoff is written, tagged with the cutoff.
    """
    columns = [*flow.REVISION_COLUMNS, ARRIVAL, *flow.PANEL_COLUMNS]
    reports, path = flow.events(spark, base_dir).select(*columns), work_dir(spark, "known_panels")
    known_panel(reports, cutoff_grid()).write.partitionBy("cutoff").parquet(path)
    features = materialize(rolling_features(spark.read.parquet(path), unit=KEYS))

    train = materialize(design_matrix(features, extra=["cutoff"]))
    models = forest.fit_per_group(train, KEYS, params)
    last = F.row_number().over(Window.partitionBy(*KEYS).orderBy(F.col(config.DAY).desc()))
    latest = with_feature_array(features.withColumn("_last", last).where("_last = 1"), config.PREDICTORS)
    latest = materialize(following_incidents(latest.select(*KEYS, config.DAY, BASELINE, "features"), flow.panel(spark, base_dir)))
    scored = forest.predict_per_group(models, latest, KEYS)
    if scored is None:
        scored = latest.limit(0).withColumn("prediction", F.lit(None).cast("double"))
    return scored.select(
        *KEYS, config.DAY, F.col(BASELINE).alias("Baseline"), F.col("prediction").alias("Prediction"), "Rolling14Forward",
        F.abs(F.col("Rolling14Forward") - F.col("prediction")).alias("AbsoluteError"),
    )


# Reference SQL (DuckDB dialect over the table views): a revision is a state unless a higher one had
# arrived by then, and ends when the next higher one arrives.
REPORT_HISTORY_SQL = """WITH revisions AS (
  SELECT *, ROW(coalesce(try_cast(CASE WHEN contains(_rev, '-') THEN split_part(_rev, '-', 1) END AS BIGINT),
                         -9223372036854775808), seq, _rev) AS rank
  FROM (SELECT DISTINCT * FROM safety_events))
SELECT r.* EXCLUDE (rank), r.serverModifiedDate AS valid_from,
  (SELECT min(h.serverModifiedDate) FROM revisions h WHERE h._id = r._id AND h.rank > r.rank) AS valid_to
FROM revisions r
WHERE deletedDate IS NULL AND NOT EXISTS (
  SELECT 1 FROM revisions h WHERE h._id = r._id AND h.rank > r.rank AND h.serverModifiedDate <= r.serverModifiedDate)"""

"""The shared front of every flow: reports → current state → panel → features.

Each function takes a SparkSession and the folder holding the tables and
returns a lazy DataFrame, so a job that needs only the panel never computes
features, and Catalyst prunes the 35-column scan to the columns used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventcast import config
from eventcast.operators.features import design_matrix, rolling_features
from eventcast.operators.panel import daily_counts, kept_reports
from eventcast.operators.revisions import current_reports
from eventcast.operators.splits import kfold_shuffled, train_test_split
from eventcast.sources.tables import ASSETS, SAFETY_EVENTS, TUNE_LOG, read_table


def events(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stored report revisions."""
    return read_table(spark, base_dir, SAFETY_EVENTS)


def assets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The asset dimension."""
    return read_table(spark, base_dir, ASSETS)


def tune_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of the sweep log."""
    return read_table(spark, base_dir, TUNE_LOG)


# Columns that decide which revision of a report is current.
REVISION_COLUMNS = ["_id", "_rev", "seq", "deletedDate"]
# Columns the main panel reads from a report.
PANEL_COLUMNS = [config.UNIT, config.EVENT_DAY_TEXT, config.EVENT_TYPE, config.EVENT]


def current(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """One row per live report: its latest revision.

    With ``columns``, only those (plus the revision columns) are read and
    carried through the winner aggregate: the pick of the latest revision
    builds a struct of the carried columns, which Catalyst cannot prune
    afterwards, so the projection must come first.
    """
    df = events(spark, base_dir)
    if columns is not None:
        keep = list(dict.fromkeys([*REVISION_COLUMNS, *columns]))
        df = df.select(*keep)
    return current_reports(df)


def kept(
    spark: SparkSession,
    base_dir: str,
    exclude_event_type: str | None = config.EXCLUDED_EVENT_TYPE,
    extra_columns: list[str] | None = None,
) -> DataFrame:
    """Current reports that feed the main panel."""
    reports = current(spark, base_dir, [*PANEL_COLUMNS, *(extra_columns or [])])
    return kept_reports(reports, exclude_event_type=exclude_event_type)


def panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily incident and observation counts per unit."""
    return daily_counts(kept(spark, base_dir))


def features(spark: SparkSession, base_dir: str, label_end: bool = False) -> DataFrame:
    """The main feature table."""
    return rolling_features(panel(spark, base_dir), label_end=label_end)


def design(spark: SparkSession, base_dir: str, extra: list[str] | None = None, label_end: bool = False) -> DataFrame:
    """Model rows of the main flow."""
    return design_matrix(features(spark, base_dir, label_end=label_end), extra=extra)


def split(features: DataFrame) -> DataFrame:
    """Model rows of a feature table with their 'train' or 'test' side."""
    return train_test_split(design_matrix(features))


def split_design(spark: SparkSession, base_dir: str, extra: list[str] | None = None) -> DataFrame:
    """Model rows with their 'train' or 'test' side."""
    return train_test_split(design(spark, base_dir, extra=extra))


def training_folds(spark: SparkSession, base_dir: str, extra: list[str] | None = None) -> DataFrame:
    """Training rows with their shuffled fold 1..3."""
    train = split_design(spark, base_dir, extra=extra).where("side = 'train'").drop("side")
    return kfold_shuffled(train)


# Reference SQL (DuckDB dialect) for the shared front of the flow, used by the
# tests to check the Spark plans. Each fragment is a list of CTEs over the
# views safety_events and assets.
CURRENT_REPORTS_SQL = """
current_reports AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY _id
      ORDER BY coalesce(try_cast(CASE WHEN contains(_rev, '-') THEN split_part(_rev, '-', 1) END AS BIGINT),
                        -9223372036854775808) DESC, seq DESC, _rev DESC) AS rn
    FROM safety_events)
  WHERE rn = 1 AND deletedDate IS NULL)
"""

PARSE_DAY_SQL = """CASE
  WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d')::DATE
  WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({c}, '%m/%d/%Y')::DATE
END"""

KEPT_REPORTS_SQL = CURRENT_REPORTS_SQL + """,
kept AS (
  SELECT *, """ + PARSE_DAY_SQL.format(c="eventOccurredDatelday") + """ AS DateKey FROM current_reports),
kept_reports AS (
  SELECT * FROM kept
  WHERE BusinessUnit IS NOT NULL AND DateKey IS NOT NULL AND BusinessUnit <> 'Central Support'
    AND NOT coalesce(contains(eventType, 'Material Release'), false))
"""

DAILY_COUNTS_SQL = KEPT_REPORTS_SQL + """,
panel AS (
  SELECT DateKey, BusinessUnit,
         CAST(count(*) FILTER (WHERE event = 'Incident') AS BIGINT) AS event_Incident,
         CAST(count(*) FILTER (WHERE event = 'Observation') AS BIGINT) AS event_Observation,
         CAST(isodow(DateKey) - 1 AS INTEGER) AS WeekDay
  FROM kept_reports GROUP BY DateKey, BusinessUnit)
"""


def full_sum_sql(measure: str, start: int, end: int, part: str = "BusinessUnit") -> str:
    """Reference SQL for a row-frame sum that is null unless the frame is full."""
    frame = f"PARTITION BY {part} ORDER BY DateKey ROWS BETWEEN {abs(start)} {'PRECEDING' if start < 0 else 'FOLLOWING'} AND {abs(end)} {'PRECEDING' if end < 0 else 'FOLLOWING'}"
    return (
        f"CASE WHEN count(*) OVER ({frame}) = {end - start + 1} "
        f"THEN CAST(sum({measure}) OVER ({frame}) AS BIGINT) END"
    )


def rolling_features_sql(panel: str = "panel", part: str = "BusinessUnit") -> str:
    """SELECT of the feature table over a panel CTE, as reference SQL."""
    cols = []
    for m in (config.INCIDENT, config.OBSERVATION):
        for n in config.WINDOWS:
            cols.append(f"{full_sum_sql(m, -n, -1, part)} AS {config.rolling_name(m, n)}")
    cols.append(f"{full_sum_sql(config.INCIDENT, 1, config.HORIZON, part)} AS {config.LABEL}")
    return f"SELECT *, {', '.join(cols)} FROM {panel}"


FEATURES_SQL = DAILY_COUNTS_SQL + f""",
features AS ({rolling_features_sql()})
"""

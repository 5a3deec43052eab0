"""Jobs that clean and filter the raw report extract.

Each job reads the extract from ``base_dir`` and returns one row per kept
stored row (duplicates and revisions included), with the identifying
columns and the fields the rule touches. All are narrow: scan, filter,
project, with the predicates pushed into the Parquet reader where Spark can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventcast import config
from eventcast.functions.dates import parse_day
from eventcast.operators import cleaning
from eventcast.operators.revisions import latest_revisions
from eventcast.plans.flow import CURRENT_REPORTS_SQL, PARSE_DAY_SQL, events
from eventcast.sources.storage import work_dir

ROW_ID = ["_id", "_rev", "seq"]


def require_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports with unit, company, job type and immediate action all present."""
    req = [config.UNIT, "companyInvolved", "jobTypeObserved", "immediateActionsTaken"]
    return cleaning.require(events(spark, base_dir), req).select(*ROW_ID, *req)


def exclude_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports outside the low-volume Central Support unit."""
    df = cleaning.exclude_values(events(spark, base_dir), config.UNIT, config.EXCLUDED_UNITS)
    return df.select(*ROW_ID, config.UNIT)


def exclude_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports whose event type does not contain 'Material Release'."""
    df = cleaning.exclude_substring(events(spark, base_dir), config.EVENT_TYPE, config.EXCLUDED_EVENT_TYPE)
    return df.select(*ROW_ID, config.EVENT_TYPE)


def select_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports of the four modelled units, matched exactly."""
    df = cleaning.for_units(events(spark, base_dir), config.UNIT, config.MODELLED_UNITS)
    return df.select(*ROW_ID, config.UNIT)


def exclude_soft_deleted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows that are not soft-delete revisions."""
    return cleaning.drop_deleted_rows(events(spark, base_dir)).select(*ROW_ID)


def fill_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yes/no flags with missing values filled as 'No'."""
    df = cleaning.fill_defaults(events(spark, base_dir), {"stopJob": "No", "rigInvolved": "No"})
    return df.select(*ROW_ID, "stopJob", "rigInvolved")


def null_when(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comment fields with the one contradicting the action blanked."""
    df = cleaning.blank_contradicting_comments(events(spark, base_dir))
    return df.select(*ROW_ID, cleaning.ACTION, cleaning.COMPLETED_DETAIL, cleaning.FURTHER_COMMENTS)


def merge_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first present of the two comment fields."""
    df = cleaning.merge_columns(
        events(spark, base_dir), "comments", [cleaning.COMPLETED_DETAIL, cleaning.FURTHER_COMMENTS]
    )
    return df.select(*ROW_ID, "comments")


def collapse_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Company as the operator itself or 'Other'."""
    df = cleaning.collapse(events(spark, base_dir), "companyInvolved", [config.OWN_COMPANY])
    return df.select(*ROW_ID, "companyInvolved")


def one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """One 0/1 column per known event value."""
    df = cleaning.one_hot(events(spark, base_dir), config.EVENT, config.EVENT_VALUES)
    return df.select(*ROW_ID, *[cleaning.one_hot_name(config.EVENT, v) for v in config.EVENT_VALUES])


def clean_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full cleaning recipe over every stored row."""
    return cleaning.clean_events(events(spark, base_dir))


def parse_day_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct event-day text, the date it parses to, and its row count."""
    df = events(spark, base_dir)
    counts = df.groupBy(F.col(config.EVENT_DAY_TEXT).alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("raw", parse_day("raw").alias("day"), "rows")


def current_event_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current state of every report, written as a table and read back.

    The written table is the merge state (deletion winners included), so a
    later batch of revisions merges into it with ``merge_revisions``; the
    returned view drops the deleted reports.
    """
    state_path = work_dir(spark, "current_reports")
    latest_revisions(events(spark, base_dir)).write.parquet(state_path)
    return spark.read.parquet(state_path).where(F.col("deletedDate").isNull())


# Reference SQL (DuckDB dialect over the table views) for the jobs above.
REQUIRE_NOT_NULL_SQL = """SELECT _id, _rev, seq, BusinessUnit, companyInvolved, jobTypeObserved, immediateActionsTaken
FROM safety_events WHERE BusinessUnit IS NOT NULL AND companyInvolved IS NOT NULL
  AND jobTypeObserved IS NOT NULL AND immediateActionsTaken IS NOT NULL"""

EXCLUDE_VALUES_SQL = """SELECT _id, _rev, seq, BusinessUnit FROM safety_events
WHERE BusinessUnit IS NULL OR BusinessUnit <> 'Central Support'"""

EXCLUDE_PATTERN_SQL = """SELECT _id, _rev, seq, eventType FROM safety_events
WHERE NOT coalesce(contains(eventType, 'Material Release'), false)"""

SELECT_UNITS_SQL = """SELECT _id, _rev, seq, BusinessUnit FROM safety_events
WHERE BusinessUnit IN ('West', 'East', 'Midcon', 'North')"""

EXCLUDE_SOFT_DELETED_SQL = "SELECT _id, _rev, seq FROM safety_events WHERE deletedDate IS NULL"

FILL_DEFAULTS_SQL = """SELECT _id, _rev, seq, coalesce(stopJob, 'No') AS stopJob, coalesce(rigInvolved, 'No') AS rigInvolved
FROM safety_events"""

NULL_WHEN_SQL = """SELECT _id, _rev, seq, immediateActionsTaken,
  CASE WHEN immediateActionsTaken = 'Further Action Necessary' THEN NULL ELSE actionCompletedOnsiteDetail END
    AS actionCompletedOnsiteDetail,
  CASE WHEN immediateActionsTaken = 'Action Completed Onsite' THEN NULL ELSE furtherActionNecessaryComments END
    AS furtherActionNecessaryComments
FROM safety_events"""

MERGE_COLUMNS_SQL = """SELECT _id, _rev, seq, coalesce(actionCompletedOnsiteDetail, furtherActionNecessaryComments) AS comments
FROM safety_events"""

COLLAPSE_CATEGORY_SQL = """SELECT _id, _rev, seq,
  CASE WHEN companyInvolved = 'HomeCo' THEN 'HomeCo' ELSE 'Other' END AS companyInvolved
FROM safety_events"""

ONE_HOT_SQL = """SELECT _id, _rev, seq,
  CAST(coalesce(event = 'Incident', false) AS INTEGER) AS event_Incident,
  CAST(coalesce(event = 'Observation', false) AS INTEGER) AS event_Observation,
  CAST(coalesce(event = 'Near Miss', false) AS INTEGER) AS event_Near_Miss,
  CAST(coalesce(event = 'Hazard ID', false) AS INTEGER) AS event_Hazard_ID
FROM safety_events"""

CLEAN_EVENTS_SQL = """WITH filled AS (
  SELECT *, coalesce(rigInvolved, 'No') AS rig, coalesce(stopJob, 'No') AS stop,
    CASE WHEN immediateActionsTaken = 'Further Action Necessary' THEN NULL ELSE actionCompletedOnsiteDetail END AS done_c,
    CASE WHEN immediateActionsTaken = 'Action Completed Onsite' THEN NULL ELSE furtherActionNecessaryComments END AS open_c
  FROM safety_events)
SELECT _id, _rev, BusinessUnit, eventOccurredDate,
  CASE WHEN companyInvolved = 'HomeCo' THEN 'HomeCo' ELSE 'Other' END AS companyInvolved,
  operationOrDevelopment, jobTypeObserved, event, eventClassification, eventType, stop AS stopJob,
  immediateActionsTaken, rig AS rigInvolved, coalesce(done_c, open_c, 'None') AS comments
FROM filled
WHERE companyInvolved IS NOT NULL AND jobTypeObserved IS NOT NULL AND immediateActionsTaken IS NOT NULL
  AND BusinessUnit IS NOT NULL"""

PARSE_DAY_REPORT_SQL = (
    "SELECT eventOccurredDatelday AS raw, "
    + PARSE_DAY_SQL.format(c="eventOccurredDatelday")
    + " AS day, count(*) AS rows FROM safety_events GROUP BY eventOccurredDatelday"
)

CURRENT_EVENT_REPORTS_SQL = "WITH " + CURRENT_REPORTS_SQL + " SELECT * FROM current_reports"

"""Row-level projections, filters and cleaning rules for event reports.

Each rule is a narrow transformation (no shuffle); Catalyst fuses a chain of
them into the scan's whole-stage codegen and pushes simple predicates into
the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventcast import config
from eventcast.functions.dates import day_literal


def require(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is null; empty text counts as present."""
    return df.dropna(subset=cols)


def exclude_values(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Drop rows whose ``col`` equals one of ``values`` exactly; nulls are kept."""
    return df.where(~F.coalesce(F.col(col).isin(list(values)), F.lit(False)))


def exclude_substring(df: DataFrame, col: str, text: str) -> DataFrame:
    """Drop rows whose ``col`` contains ``text`` (case-sensitive); nulls are kept."""
    return df.where(~F.coalesce(F.col(col).contains(text), F.lit(False)))


def for_units(df: DataFrame, col: str, units: Iterable[str]) -> DataFrame:
    """Keep rows whose ``col`` is exactly one of ``units``."""
    return df.where(F.col(col).isin(list(units)))


def fill_defaults(df: DataFrame, mapping: Mapping[str, object]) -> DataFrame:
    """Replace nulls column by column; other values are kept as they are."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in mapping.items()})


def null_when(df: DataFrame, col: str, cond: Column) -> DataFrame:
    """Set ``col`` to null where ``cond`` holds."""
    return df.withColumn(col, F.when(F.coalesce(cond, F.lit(False)), F.lit(None)).otherwise(F.col(col)))


def merge_columns(df: DataFrame, out: str, cols: list[str], default: object | None = None) -> DataFrame:
    """``out`` = the first non-null of ``cols``, else ``default``."""
    parts = [F.col(c) for c in cols] + ([F.lit(default)] if default is not None else [])
    return df.withColumn(out, F.coalesce(*parts))


def collapse(df: DataFrame, col: str, keep: Iterable[str], other: str = "Other") -> DataFrame:
    """Keep the listed values exactly; every other value, null included, becomes ``other``."""
    c = F.col(col)
    return df.withColumn(col, F.when(c.isin(list(keep)), c).otherwise(F.lit(other)))


def one_hot_name(col: str, value: str) -> str:
    """Indicator column name: the field, '_', the value with spaces as '_'."""
    return f"{col}_{value.replace(' ', '_')}"


def one_hot(df: DataFrame, col: str, values: Iterable[str], drop: bool = True) -> DataFrame:
    """0/1 indicator per listed value; null and unlisted values give all zeros."""
    out = df.withColumns(
        {one_hot_name(col, v): F.coalesce((F.col(col) == F.lit(v)).cast("int"), F.lit(0)) for v in values}
    )
    return out.drop(col) if drop else out


def drop_deleted_rows(df: DataFrame, col: str = "deletedDate") -> DataFrame:
    """Keep rows whose deletion marker is not set."""
    return df.where(F.col(col).isNull())


ACTION_COMPLETED = "Action Completed Onsite"
FURTHER_ACTION = "Further Action Necessary"
COMPLETED_DETAIL = "actionCompletedOnsiteDetail"
FURTHER_COMMENTS = "furtherActionNecessaryComments"
ACTION = "immediateActionsTaken"

CLEAN_COLUMNS = [
    "_id",
    "_rev",
    "BusinessUnit",
    "eventOccurredDate",
    "companyInvolved",
    "operationOrDevelopment",
    "jobTypeObserved",
    "event",
    "eventClassification",
    "eventType",
    "stopJob",
    "immediateActionsTaken",
    "rigInvolved",
    "comments",
]


# Fields the cleaning recipe reads.
CLEAN_INPUT_COLUMNS = [c for c in CLEAN_COLUMNS if c != "comments"] + [COMPLETED_DETAIL, FURTHER_COMMENTS]


def blank_contradicting_comments(df: DataFrame) -> DataFrame:
    """Null the comment field that contradicts the recorded immediate action."""
    df = null_when(df, FURTHER_COMMENTS, F.col(ACTION) == F.lit(ACTION_COMPLETED))
    return null_when(df, COMPLETED_DETAIL, F.col(ACTION) == F.lit(FURTHER_ACTION))


def clean_events(df: DataFrame, keep_columns: list[str] | None = None) -> DataFrame:
    """The cleaning recipe, in order.

    Flags default to 'No'; the comment that contradicts the action is
    blanked; the two comments merge into ``comments`` (text 'None' when both
    are missing); rows lacking a required field are dropped; the company is
    collapsed to the operator itself versus 'Other'.
    """
    df = fill_defaults(df, {"rigInvolved": "No", "stopJob": "No"})
    df = blank_contradicting_comments(df)
    df = merge_columns(df, "comments", [COMPLETED_DETAIL, FURTHER_COMMENTS], default="None")
    df = require(df, ["companyInvolved", "jobTypeObserved", ACTION, config.UNIT])
    df = collapse(df, "companyInvolved", [config.OWN_COMPANY])
    return df.select(*(keep_columns or CLEAN_COLUMNS))

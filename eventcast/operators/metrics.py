"""Error metrics as grouped aggregates (no rows reach the driver)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def absolute_error(actual: str | Column, predicted: str | Column) -> Column:
    """|actual - predicted| per row."""
    return F.abs(_c(actual) - _c(predicted))


def mae(actual: str | Column, predicted: str | Column) -> Column:
    """Mean absolute error aggregate."""
    return F.avg(absolute_error(actual, predicted))


def rmse(actual: str | Column, predicted: str | Column) -> Column:
    """Root mean squared error aggregate."""
    return F.sqrt(F.avg(F.pow(_c(actual) - _c(predicted), 2)))


def r2(actual: str | Column, predicted: str | Column) -> Column:
    """1 - SSE/SST aggregate, SST around the group's own mean; null if SST = 0.

    A constant label is told by its bounds: merged partial variances of equal
    values can differ from zero by rounding.
    """
    a = _c(actual).cast("double")
    sse = F.sum(F.pow(a - _c(predicted), 2))
    sst = F.count(a) * F.var_pop(a)
    return F.lit(1.0) - F.try_divide(sse, F.when(F.min(a) < F.max(a), sst))


def error_summary(df: DataFrame, group_cols: list[str], actual: str, predicted: str) -> DataFrame:
    """Per group: n, MAE, RMSE and R²."""
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        mae(actual, predicted).alias("mae"),
        rmse(actual, predicted).alias("rmse"),
        r2(actual, predicted).alias("r2"),
    )


def round_score(c: str | Column, digits: int = 2) -> Column:
    """Round half to even, as Python's ``round`` does for printed scores."""
    return F.bround(_c(c), digits)

"""Row-frame window sums that are null unless the frame is full.

Spark sums partial frames at the edges of a partition; the forecasting
features must be null there instead, so each sum is guarded by a row count
over the same frame. Both run in the same Window operator.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def by_unit(unit: str | list[str], order: str) -> WindowSpec:
    """Window partitioned by the unit column(s) and ordered by ``order``."""
    units = [unit] if isinstance(unit, str) else list(unit)
    return Window.partitionBy(*units).orderBy(order)


def full_sum(c: str, w: WindowSpec, start: int, end: int) -> Column:
    """Sum of ``c`` over rows ``start``..``end`` relative to the current row.

    Null unless all ``end - start + 1`` rows exist. Counts are non-null, so
    ``count(lit(1))`` over the frame is its size.
    """
    frame = w.rowsBetween(start, end)
    size = end - start + 1
    return F.when(F.count(F.lit(1)).over(frame) == size, F.sum(c).over(frame))


def trailing_sum(c: str, w: WindowSpec, n: int) -> Column:
    """Sum of the ``n`` rows before the current one."""
    return full_sum(c, w, -n, -1)


def lagged_trailing_sum(c: str, w: WindowSpec, n: int, lag: int) -> Column:
    """Sum of the ``n`` rows ending ``lag`` rows before the current one."""
    return full_sum(c, w, -(n + lag - 1), -lag)


def forward_sum(c: str, w: WindowSpec, h: int) -> Column:
    """Sum of the ``h`` rows after the current one."""
    return full_sum(c, w, 1, h)

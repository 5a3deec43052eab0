"""Daily panels: counts per unit and day, date spines, dense grids.

The panel is the pivot of the whole flow. It is one partial + final hash
aggregate over the reports, so however large the event log grows the panel
holds at most one row per unit and calendar day. Every later window, split
and model runs on this small table.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventcast import config
from eventcast.functions.dates import date_spine, parse_day, weekday
from eventcast.operators.cleaning import exclude_substring, exclude_values, one_hot_name
from eventcast.sources.storage import materialize


def kept_reports(
    reports: DataFrame,
    unit: str = config.UNIT,
    day: Column | None = None,
    exclude_units: Iterable[str] = config.EXCLUDED_UNITS,
    exclude_event_type: str | None = config.EXCLUDED_EVENT_TYPE,
    unit_filter_col: str = config.UNIT,
) -> DataFrame:
    """Reports that feed the panel, with a parsed ``DateKey``.

    Drops reports without a unit or a valid day, the excluded units (checked
    on ``unit_filter_col``) and, when given, event types containing the
    excluded text (case-sensitive; a null type is kept).
    """
    day = parse_day(config.EVENT_DAY_TEXT) if day is None else day
    df = reports.withColumn(config.DAY, day).where(F.col(unit).isNotNull() & F.col(config.DAY).isNotNull())
    df = exclude_values(df, unit_filter_col, exclude_units)
    if exclude_event_type is not None:
        df = exclude_substring(df, config.EVENT_TYPE, exclude_event_type)
    return df


def count_values(category: str, values: Iterable[str]) -> list[Column]:
    """One ``count_if`` per value; absent pairs count 0, never null."""
    return [F.count_if(F.col(category) == F.lit(v)).alias(one_hot_name(category, v)) for v in values]


def daily_counts(
    kept: DataFrame,
    unit: str = config.UNIT,
    categories: Mapping[str, Iterable[str]] | None = None,
    with_weekday: bool = True,
) -> DataFrame:
    """Per unit and day with a kept report: report counts per category value.

    Counts are marginal per category, not per combination. Other and null
    values count nowhere but still create the row.
    """
    categories = categories or {config.EVENT: ["Incident", "Observation"]}
    aggs = [a for cat, vals in categories.items() for a in count_values(cat, vals)]
    panel = kept.groupBy(unit, config.DAY).agg(*aggs)
    cols = [config.DAY, unit] + [c for c in panel.columns if c not in (config.DAY, unit)]
    panel = panel.select(*cols)
    if with_weekday:
        panel = panel.withColumn(config.WEEKDAY, weekday(config.DAY))
    return panel


def active_days(panel: DataFrame, col: str = config.OBSERVATION) -> DataFrame:
    """Keep panel days where ``col`` is non-zero (before any window)."""
    return panel.where(F.col(col) != 0)


def distinct_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct values per column, exactly as stored, with row counts.

    One scan: each row yields one (column, value) pair per listed column, and
    a single aggregate counts them, partially aggregated before its shuffle,
    so a hot value costs nothing extra.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols]))
    return df.select(pairs.alias("p")).groupBy("p.column", "p.value").agg(F.count(F.lit(1)).alias("rows"))


def date_bounds(panel: DataFrame, day: str = config.DAY) -> DataFrame:
    """One row: earliest and latest day."""
    return panel.agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"))


def date_spine_frame(panel: DataFrame, day: str = config.DAY) -> DataFrame:
    """Every calendar day from the earliest to the latest ``day`` of ``panel``.

    The panel is materialised once and the bounds are scalar subqueries
    over it, so no row reaches the driver and the events are not rescanned;
    the spine grows with the calendar, not with the data.
    """
    panel = materialize(panel.select(day))
    lo = panel.select(F.min(day)).scalar()
    hi = panel.select(F.max(day)).scalar()
    spark = panel.sparkSession
    return (
        spark.range(1)
        .select(F.explode(date_spine(lo, hi)).alias(day))
        .where(F.col(day).isNotNull())
    )


def unit_day_grid(panel: DataFrame, unit: str = config.UNIT, day: str = config.DAY) -> DataFrame:
    """Every distinct unit on every day of the global date range.

    Each unit row generates its own days with ``explode(sequence(...))``,
    so the grid needs no join; the bounds are scalar subqueries over the
    materialised panel.
    """
    return _grid(materialize(panel), unit, day)


def _grid(panel: DataFrame, unit: str, day: str) -> DataFrame:
    lo = panel.select(F.min(day)).scalar()
    hi = panel.select(F.max(day)).scalar()
    units = panel.select(unit).distinct()
    return units.select(F.explode(date_spine(lo, hi)).alias(day), unit).where(F.col(day).isNotNull())


def densify(
    panel: DataFrame,
    measures: list[str],
    unit: str = config.UNIT,
    day: str = config.DAY,
    with_weekday: bool = True,
) -> DataFrame:
    """Dense panel: the unit-day grid left-joined to the counts, zero-filled."""
    panel = materialize(panel)
    grid = _grid(panel, unit, day)
    dense = grid.join(panel.select(day, unit, *measures), [unit, day], "left")
    dense = dense.select(day, unit, *[F.coalesce(F.col(m), F.lit(0).cast("bigint")).alias(m) for m in measures])
    if with_weekday:
        dense = dense.withColumn(config.WEEKDAY, weekday(day))
    return dense


def trim_warmup(panel: DataFrame, days: int, day: str = config.DAY) -> DataFrame:
    """Drop rows before the global first day plus ``days``."""
    panel = materialize(panel)
    first = panel.select(F.min(day)).scalar()
    return panel.where(F.col(day) >= F.date_add(first, days))

"""Past states of revised reports: the period in which each revision was the valid one.

A revision becomes a report's state when it arrives, unless a higher one is there already, and stays
so until a higher one arrives. All past states thus come from one pass over the revisions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventcast.operators.revisions import drop_deleted_reports, revision_rank


def utc_day(moment: str | Column) -> Column:
    """Calendar day of a moment in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))


def revision_periods(revisions: DataFrame, id_col: str = "_id", arrival: str = "serverModifiedDate") -> DataFrame:
    """The revisions that were a report's state at some moment, with ``valid_from`` and ``valid_to``.

    ``valid_to`` is null while no other revision has taken over. Deleting revisions are included: they
    end the period before them. Copies are dropped before the shuffle on the id, so a report stored
    very often costs no more than its distinct revisions.
    """
    once = revisions.dropDuplicates([id_col, "_rev", "seq", arrival]).withColumn("_rank", revision_rank(id_col))
    by_arrival = Window.partitionBy(id_col).orderBy(F.col(arrival), F.col("_rank").desc())
    earlier = F.max("_rank").over(by_arrival.rowsBetween(Window.unboundedPreceding, -1))
    states = once.withColumn("_before", earlier).where(F.col("_before").isNull() | (F.col("_rank") > F.col("_before")))
    following = F.lead(arrival).over(Window.partitionBy(id_col).orderBy(arrival))
    return states.withColumns({"valid_from": F.col(arrival), "valid_to": following}).drop("_rank", "_before")


def live_periods(revisions: DataFrame) -> DataFrame:
    """Periods in which a report stood with some revision and was not deleted."""
    return drop_deleted_reports(revision_periods(revisions))


def cutoffs_between(first: Column, end: Column, cutoffs: list[date]) -> Column:
    """The cutoffs from day ``first`` on and before day ``end`` (null: no end)."""
    return F.filter(F.array(*map(F.lit, cutoffs)), lambda c: (c >= first) & (end.isNull() | (c < end)))


def known_counts(periods: DataFrame, keys: list[str], counts: list[Column], cutoffs: list[date]) -> DataFrame:
    """``counts`` by ``cutoff`` and ``keys`` over the reports as they stood at the end of each cutoff day.

    Reports are counted by the cutoffs that they cover first, and only these few counts are copied
    to each cutoff, so the reports pass through once however many cutoffs there are.
    """
    covered = cutoffs_between(utc_day("valid_from"), utc_day("valid_to"), cutoffs)
    names = [f"_{i}" for i in range(len(counts))]
    spans = periods.withColumn("_cutoffs", covered).where(F.size("_cutoffs") > 0).groupBy(*keys, "_cutoffs").agg(
        *[c.alias(n) for c, n in zip(counts, names, strict=True)]
    )
    return spans.withColumn("cutoff", F.explode("_cutoffs")).groupBy(*keys, "cutoff").agg(*[F.sum(n).alias(n) for n in names])

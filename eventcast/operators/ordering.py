"""Orderings, per-group heads and tails, and rankings with a total order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def head_tail(df: DataFrame, by: list[str], order: str, n: int, tag: str = "end") -> DataFrame:
    """The first and last ``n`` rows of each group in ``order``, tagged 'head' or 'tail'.

    A row among both the first and last ``n`` appears once per tag. One
    window pass per direction; rows outside both ends are dropped before the
    tags are exploded.
    """
    first = F.row_number().over(Window.partitionBy(*by).orderBy(F.col(order).asc()))
    last = F.row_number().over(Window.partitionBy(*by).orderBy(F.col(order).desc()))
    ranked = df.withColumn("_rf", first).withColumn("_rl", last).where((F.col("_rf") <= n) | (F.col("_rl") <= n))
    tags = F.filter(
        F.array(F.when(F.col("_rf") <= n, F.lit("head")), F.when(F.col("_rl") <= n, F.lit("tail"))),
        lambda x: x.isNotNull(),
    )
    return ranked.withColumn(tag, F.explode(tags)).drop("_rf", "_rl")


def in_order(df: DataFrame, order: list[str], out: str = "position") -> DataFrame:
    """The rows sorted by ``order``, a total order, with their place from 1.

    Meant for panels and other small results: one task numbers all rows.
    """
    return df.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("long")).orderBy(out)


def rank_within(df: DataFrame, by: list[str], order: list[Column], out: str = "rank") -> DataFrame:
    """``row_number`` per group under ``order``, which must be a total order."""
    return df.withColumn(out, F.row_number().over(Window.partitionBy(*by).orderBy(*order)))

"""Seeded, partitioning-independent splits and folds.

Rows are ordered inside each unit by the md5 of seed, purpose, unit and day,
so membership depends only on the data, never on row order, partitioning or
a random generator. Sizes are exact: ``ceil(f * n)`` test rows, and folds
that differ by at most one row with the earlier folds larger.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventcast import config


def hash_key(seed: int, purpose: str, unit: str = config.UNIT, day: str = config.DAY) -> Column:
    """Lower-case hex md5 of ``'<seed>|<purpose>|<unit>|<yyyy-MM-dd>'``."""
    text = F.concat(
        F.lit(f"{seed}|{purpose}|"), F.col(unit), F.lit("|"), F.date_format(F.col(day), "yyyy-MM-dd")
    )
    return F.md5(text)


def train_test_split(
    df: DataFrame,
    test_fraction: float = 0.2,
    seed: int = config.SEED,
    unit: str = config.UNIT,
    day: str = config.DAY,
    side: str = "side",
    by: list[str] | None = None,
) -> DataFrame:
    """Adds ``side``: the first ``ceil(test_fraction * n)`` rows in hash order are 'test'.

    The fraction is a decimal literal, so ``0.2 * 15`` is exactly 3 rather
    than the binary 3.0000000000000004 that would round up to 4.

    ``by`` adds partition columns (such as a horizon) that split separately.
    """
    part = [unit, *(by or [])]
    w = Window.partitionBy(*part).orderBy(hash_key(seed, "split", unit, day))
    n = F.count(F.lit(1)).over(Window.partitionBy(*part))
    rank = F.row_number().over(w)
    return df.withColumn(
        side, F.when(rank <= F.ceil(F.lit(Decimal(str(test_fraction))) * n), F.lit("test")).otherwise(F.lit("train"))
    )


def kfold_shuffled(
    df: DataFrame,
    k: int = 3,
    seed: int = config.SEED,
    unit: str = config.UNIT,
    day: str = config.DAY,
    fold: str = "fold",
    by: list[str] | None = None,
) -> DataFrame:
    """Adds ``fold`` 1..k: consecutive blocks of the hash order per unit."""
    w = Window.partitionBy(unit, *(by or [])).orderBy(hash_key(seed, "fold", unit, day))
    return df.withColumn(fold, F.ntile(k).over(w))


def kfold_contiguous(
    df: DataFrame, k: int = 10, unit: str = config.UNIT, day: str = config.DAY, fold: str = "fold"
) -> DataFrame:
    """Adds ``fold`` 1..k: consecutive blocks in date order per unit."""
    return df.withColumn(fold, F.ntile(k).over(Window.partitionBy(unit).orderBy(day)))

"""Table profiles, summary statistics, correlations and kernel densities.

All are grouped aggregates computed by Spark. Wide inputs are unpivoted to
(group, column, value) so that one aggregate serves every column. Exact
quartiles come from counts: a sketch cuts each column into a few ranges, and
only the values of the ranges that hold a quartile are put in order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventcast.sources.storage import materialize

QUARTILES = (0.25, 0.5, 0.75)


def profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, simple type, non-null rows, all rows."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{f.name}`")).alias(f"_n{i}") for i, f in enumerate(fields)])
    entries = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(f.name).alias("column"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_n{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.explode(entries).alias("e"), "_rows").select("e.*", F.col("_rows").alias("rows"))


def long_values(df: DataFrame, group_cols: list[str], cols: list[str]) -> DataFrame:
    """(group..., column, value double) rows, one per input row and column."""
    return df.unpivot(group_cols, [F.col(c).cast("double").alias(c) for c in cols], "column", "value")


def _ranked_values(values: DataFrame, ranges: DataFrame) -> DataFrame:
    """(of, rank, value): the values at the ranks, from 0, next to each quartile's position.

    `values` holds (of, value); `ranges` holds each group's `count` and `cuts`, which part its values
    into ranges. Any cuts give the right values; with good ones, few values remain to be ordered.
    """
    place = sum((F.col("value") > F.col("cuts")[i]).cast("int") for i in range(2 * len(QUARTILES)))
    placed = values.where("value is not null").join(ranges.select("of", "cuts"), "of").select("of", place.alias("range"), "value")
    before = Window.partitionBy("of").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("of", "range").agg(F.count("*").alias("n"))
    sizes = sizes.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).join(ranges.select("of", "count"), "of")
    positions = [F.lit(p) * (F.col("count") - 1) for p in QUARTILES]
    ranks = F.array_distinct(F.array(*(f(x) for x in positions for f in (F.floor, F.ceil))))
    wanted = sizes.withColumn("ranks", F.filter(ranks, lambda r: (r >= F.col("before")) & (r < F.col("before") + F.col("n")))).where("size(ranks) > 0")

    counted = placed.join(wanted.select("of", "range"), ["of", "range"], "left_semi").groupBy("of", "range", "value").agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("of", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    ordered = counted.withColumn("upto", upto).join(wanted.select("of", "range", "before", "ranks"), ["of", "range"])
    end = F.col("before") + F.col("upto")
    return ordered.select("of", "value", F.explode(F.filter("ranks", lambda r: (r < end) & (r >= end - F.col("n")))).alias("rank"))


def describe(df: DataFrame, group_cols: list[str], cols: list[str], accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per group and column.

    Quartiles interpolate linearly between order statistics at position
    ``p * (count - 1)``; the deviation is null below two values. About
    ``1 / accuracy`` of a column's values are put in order, whatever their number.
    """
    long = materialize(long_values(df, group_cols, cols).select(F.struct(*group_cols, "column").alias("of"), "value"))
    cuts = [min(1.0, max(0.0, p + side * 2 / accuracy)) for p in QUARTILES for side in (-1, 1)]
    out = materialize(
        long.groupBy("of").agg(
            F.count("value").alias("count"),
            F.avg("value").alias("mean"),
            F.when(F.count("value") >= 2, F.stddev_samp("value")).alias("std"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
            F.percentile_approx("value", cuts, accuracy).alias("cuts"),
        )
    )
    ranked = _ranked_values(long, out).groupBy("of").agg(F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("at"))

    def quartile(p: float):
        position = F.lit(p) * (F.col("count") - 1)
        low, high = F.col("at")[F.floor(position)], F.col("at")[F.ceil(position)]
        return F.when(low == high, low).otherwise((F.ceil(position) - position) * low + (position - F.floor(position)) * high)

    quartiles = [quartile(p).alias(name) for p, name in zip(QUARTILES, ("q25", "q50", "q75"), strict=True)]
    return out.join(ranked, "of", "left").select("of.*", "count", "mean", "std", "min", *quartiles, "max")


def approx_quartiles(df: DataFrame, group_cols: list[str], cols: list[str], accuracy: int = 10000) -> DataFrame:
    """Quartiles from a mergeable sketch; rank error at most ``1 / accuracy`` of n."""
    long = long_values(df, group_cols, cols)
    q = F.percentile_approx(F.col("value"), [0.25, 0.5, 0.75], accuracy)
    out = long.groupBy(*group_cols, "column").agg(q.alias("q"))
    return out.select(*group_cols, "column", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def approx_distinct(df: DataFrame, group_cols: list[str], cols: dict[str, str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts per group; ``cols`` maps output name to column."""
    return df.groupBy(*group_cols).agg(*[F.approx_count_distinct(c, rsd).alias(name) for name, c in cols.items()])


def pairwise_correlation(df: DataFrame, group_cols: list[str], cols: list[str]) -> DataFrame:
    """Pearson correlation of every column pair (a before b) per group.

    Each pair uses the rows where both are present; null with fewer than two
    such rows or a constant column. Rows are unpivoted to one (pair, a, b)
    row per pair, so one small aggregate per (group, pair) serves every pair.
    """
    pairs = [
        F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.col(a).cast("double").alias("a"), F.col(b).cast("double").alias("b"))
        for i, a in enumerate(cols)
        for b in cols[i + 1 :]
    ]
    long = df.select(*group_cols, F.explode(F.array(*pairs)).alias("p")).select(*group_cols, "p.*")
    both = F.col("a").isNotNull() & F.col("b").isNotNull()
    xa, xb = F.when(both, F.col("a")), F.when(both, F.col("b"))
    stats = long.groupBy(*group_cols, "column_a", "column_b").agg(
        F.count(xa).alias("n"), F.covar_pop(xa, xb).alias("c"), F.stddev_pop(xa).alias("sa"), F.stddev_pop(xb).alias("sb"),
        ((F.min(xa) < F.max(xa)) & (F.min(xb) < F.max(xb))).alias("varies"),
    )
    corr = F.when(
        F.col("varies"), F.try_divide(F.col("c"), F.col("sa") * F.col("sb"))
    )
    return stats.select(*group_cols, "column_a", "column_b", "n", corr.alias("corr"))


def kernel_density(df: DataFrame, group_cols: list[str], col: str, points: int = 50) -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid from min to max per group.

    Bandwidth ``s * n^(-1/5)`` (s the sample deviation). Values are first
    reduced to (value, multiplicity), so the grid is evaluated against the
    distinct values only. Groups with fewer than two values, or equal ones only, give no rows.
    """
    vals = df.where(F.col(col).isNotNull()).select(*group_cols, F.col(col).cast("double").alias("v"))
    distinct = vals.groupBy(*group_cols, "v").agg(F.count(F.lit(1)).alias("m"))
    stats = vals.groupBy(*group_cols).agg(
        F.count("v").alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("lo"), F.max("v").alias("hi")
    ).where((F.col("n") >= 2) & (F.col("lo") < F.col("hi")))
    grid = stats.select(
        *group_cols, "n", "lo", "hi",
        (F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h"),
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point_index"),
    ).withColumn("x", F.col("lo") + F.col("point_index") * (F.col("hi") - F.col("lo")) / F.lit(float(points - 1)))
    u = (F.col("x") - F.col("v")) / F.col("h")
    kern = F.col("m") * F.exp(-0.5 * u * u) / F.lit(math.sqrt(2 * math.pi))
    joined = grid.join(distinct, group_cols)
    sums = joined.groupBy(*group_cols, "point_index", "x", "n", "h").agg(F.sum(kern).alias("k"))
    return sums.select(
        *group_cols, F.col("point_index").cast("int"), "x", (F.col("k") / (F.col("n") * F.col("h"))).alias("density")
    )

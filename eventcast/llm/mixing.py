"""Mixing of sources to target weights by entropy balancing.

Each source gets a target of words. Among all document rates between 0 and the allowed number of
copies, the ones closest in entropy to taking every document once while meeting the targets are
the logistic form of an exponential tilt by document size, with one multiplier for each source.
Newton iterations find the multipliers on the convex dual, from counts of documents by source and
size. Rates are then rounded to whole copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventcast.sources.storage import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_COPIES = 2
TOLERANCE = 1e-6
ITERATIONS = 64
LARGE = 400
SPREAD = 400
SLICE = 1 << 16


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add `target` to (key, source_size): weights in key order, repeating; none above most * source_size.

    Filled in the order in which sources reach their limit, the common level is the highest that
    any number of full sources leaves to the rest.
    """
    place = (F.row_number().over(Window.orderBy("key")) - 1) % len(weights) + 1
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place.cast("int")))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("source_size") / F.col("weight"), "key").rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = weighed.withColumn("level", left / open_weight)
    target = F.least(F.max("level").over(everything) * F.col("weight"), most * F.col("source_size"))
    return levels.withColumn("target", F.greatest(target, F.lit(0.0)).cast("double")).drop("level", "weight")


def _logistic(x: Column) -> Column:
    return 1 / (1 + F.exp(-x))


def _multipliers(counts: DataFrame, sources: DataFrame, most: float) -> DataFrame:
    """Add `tilt` to the sources: the multiplier at which the expected words meet the target.

    A Newton step that leaves the interval known to hold the solution is replaced by its middle.
    """
    state = materialize(sources.withColumns({"tilt": F.lit(0.0), "low": F.lit(-1e4), "high": F.lit(1e4), "error": F.lit(1.0)}))
    scaled = F.col("size") / F.col("mean_size")
    rate = _logistic(F.col("tilt") * scaled)
    for _ in range(ITERATIONS):
        sums = counts.join(state.select("key", "tilt", "mean_size"), "key").groupBy("key").agg(
            F.sum(most * F.col("n") * F.col("size") * rate).alias("words"),
            F.sum(most * F.col("n") * F.col("size") * scaled * rate * (1 - rate)).alias("slope"),
        )
        gap = F.col("target") - F.col("words")
        low, high = F.when(gap > 0, F.col("tilt")).otherwise(F.col("low")), F.when(gap > 0, F.col("high")).otherwise(F.col("tilt"))
        step = F.col("tilt") + gap / F.greatest("slope", F.lit(1e-9))
        inside = F.when((step > low) & (step < high), step).otherwise((low + high) / 2)
        full = F.col("target") >= most * F.col("source_size")
        error = F.when(full, 0.0).otherwise(F.abs(gap) / F.greatest("target", F.lit(1.0)))
        tilt = F.when(error > TOLERANCE, inside).otherwise(F.col("tilt"))
        state = materialize(state.join(sums, "key").withColumns({"tilt": tilt, "low": low, "high": high, "error": error}).drop("words", "slope"))
        error = state.agg(F.max("error")).first()[0] or 0.0
        if error <= TOLERANCE:
            return state.drop("low", "high", "error")
    raise RuntimeError(f"a source is still {error:.2g} of its target away from it after {ITERATIONS} iterations")


def _settled(groups: DataFrame) -> DataFrame:
    """(id, key, size, n, copies) of a few hundred groups of each source that take up what rounding missed.

    Those are the ones whose documents hold over 1 / LARGE of the source, fewer than LARGE, and about
    SPREAD more that a hash picks. From the largest to the smallest, each passes on what it missed.
    """
    wished = F.col("rate") * F.col("n") * F.col("size")
    missed = groups.groupBy("key").agg(
        F.round(F.sum(F.when(~F.col("settles"), wished - F.col("copies") * F.col("size")).otherwise(0.0)), 3).alias("missed"),
        F.sort_array(F.collect_list(F.when(F.col("settles"), F.struct("size", "id", "n", "rate", "most"))), asc=False).alias("settlers"),
    )

    def next_copies(state: Column, group: Column) -> Column:
        wanted = group["rate"] * group["n"] * group["size"] + state["missed"]
        copies = F.greatest(F.lit(0.0), F.least(group["most"] * group["n"], F.round(wanted / group["size"])))
        done = F.struct(group["id"].alias("id"), group["size"].alias("size"), group["n"].alias("n"), copies.cast("long").alias("copies"))
        return F.struct((wanted - copies * group["size"]).alias("missed"), F.concat(state["done"], F.array(done)).alias("done"))

    id_type = groups.schema["id"].dataType.simpleString()
    nothing = F.expr(f"cast(array() as array<struct<id: {id_type}, size: bigint, n: bigint, copies: bigint>>)")
    start = F.struct(F.col("missed").cast("double").alias("missed"), nothing.alias("done"))
    return missed.select("key", F.inline(F.aggregate("settlers", start, next_copies)["done"])).select("id", "key", "size", "n", "copies")


def _one_row_each(groups: DataFrame) -> DataFrame:
    """A row for each of a group's n documents; the group's copies are shared out evenly.

    Groups are cut in slices that are spread first, so that no task writes a whole large group.
    """
    slices = groups.withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(SLICE).cast("long"))))
    spread = slices.repartition("id", "size", "first")
    place = F.explode(F.sequence("first", F.least(F.col("first") + SLICE, "n") - 1)).alias("place")
    more = (F.col("place") < F.col("copies") % F.col("n")).cast("long")
    return spread.select("*", place).withColumn("copies", F.floor(F.col("copies") / F.col("n")) + more)


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most: int = MOST_COPIES,
) -> DataFrame:
    """For every row: id_column, size (words), source_size, target, taken (words, copies counted), copies.

    Sources in code point order, null last, have the repeating `weights` and share `share` times
    all words; none gets over `most` times its own, and the rest is shared out again. Documents
    without words have no copies to give and take none. Rows with the same id, source and size,
    those without an id included, are rounded together and differ by one copy at most; a run with
    the same rows gives the same copies. Other columns are ignored.
    """
    sized = docs.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.concat(F.lit("s"), source_column), F.lit("z")).alias("key"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    groups = materialize(sized.groupBy("id", "key", "size").agg(F.count("*").alias("n")))
    counts = materialize(groups.groupBy("key", "size").agg(F.sum("n").alias("n"), F.count("*").alias("groups")))
    worded = F.col("size") > 0
    totals = counts.groupBy("key").agg(
        F.sum(F.col("size") * F.col("n")).alias("source_size"),
        F.sum(F.when(worded, F.col("n")).otherwise(0)).alias("source_docs"),
        F.sum(F.when(worded, F.col("groups")).otherwise(0)).alias("source_groups"),
    )
    sources = source_targets(totals, weights, share, most).withColumn("mean_size", F.greatest("source_size", F.lit(1)) / F.greatest("source_docs", F.lit(1)))
    tilted = _multipliers(counts.where(worded), sources.where("source_size > 0"), most)

    chance = F.pmod(F.xxhash64("id", "size"), F.lit(1 << 40)) / float(1 << 40)
    rate = F.when(F.col("target") >= most * F.col("source_size"), float(most)).otherwise(most * _logistic(F.col("tilt") * F.col("size") / F.col("mean_size")))
    rate = F.round(rate, 9)  # sums in another order must not tip a copy
    large = F.col("size") * LARGE > F.col("source_size")
    picked = F.pmod(F.xxhash64("size", "id"), F.lit(1 << 40)) / float(1 << 40) < SPREAD / F.col("source_groups")
    rated = groups.where(worded).join(tilted, "key").withColumns({"rate": rate, "most": F.lit(float(most)), "settles": large | picked})
    copies = F.floor(F.col("rate") * F.col("n") + F.col("chance"))
    rated = materialize(rated.withColumn("chance", chance).withColumn("copies", copies).select("id", "key", "size", "n", "rate", "most", "settles", "copies"))
    columns = ["id", "key", "size", "n", "copies"]
    wordless = groups.where(~worded).withColumn("copies", F.lit(0).cast("long"))
    shared = rated.where("not settles").select(columns).union(_settled(rated)).union(wordless.select(columns))
    return _one_row_each(shared).join(sources.select("key", "source_size", "target"), "key").select(
        F.col("id").alias(id_column), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )

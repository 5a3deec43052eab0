"""Corpus preparation in four stages: quality filter, near copies, source mix, packing.

Each stage takes (spark, docs, data_dir) and works on all documents that the one before kept. run()
writes each stage's result as Parquet and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventcast.llm import mixing, ngram_join, packing, quality
from eventcast.sources.storage import materialize, work_dir
from eventcast.sources.tables import read_table

COPIES_A_TASK = 1000


def row_key() -> Column:
    """The same for rows with the same id and text only, and never null."""
    return F.xxhash64("doc_id", F.col("doc_id").isNull(), "text", F.col("text").isNull())


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the classifier, learned from the labelled ones, finds poor.

    Each row is judged by its own text, also where rows repeat an id or have none.
    """
    keyed = docs.withColumn("row_key", row_key())
    described = materialize(quality.describe(keyed, "row_key"))
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    labels = keyed.select("doc_id", F.col("row_key").alias("id")).distinct().join(labels, "doc_id").select("id", "label")
    poor = quality.score(described, quality.fit(described, labels)).where("score < 0.5").select(F.col("id").alias("row_key"))
    return keyed.join(poor, "row_key", "left_anti").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Of rows with the same id and text one is kept; rows without an id come last in their group.
    """
    keyed = docs.withColumn("row_key", row_key())
    rows = materialize(keyed.groupBy("row_key").agg(F.first("doc_id").alias("doc_id"), F.count("*").alias("rows")))
    groups = ngram_join.near_copies(keyed, "row_key").where("row_key <> component_id").select("row_key", "component_id").distinct()
    member = materialize(rows.join(groups, "row_key", "left").withColumn("component_id", F.coalesce("component_id", "row_key")))
    best = member.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("best"))
    kept = best.select("best.row_key")
    dropped = member.join(kept, "row_key", "left_anti").select("row_key")
    repeated = member.where("rows > 1").select("row_key")
    single = keyed.join(dropped.union(repeated), "row_key", "left_anti")
    one = keyed.join(repeated.join(kept, "row_key"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return single.select(docs.columns).union(one.select(docs.columns))


def repeat_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources meet their target weights.

    Every row counts by itself, also where rows repeat an id or have none. Rows that are equal in
    all columns are replaced by one of them, repeated as often as they are taken together.
    """
    keyed = docs.withColumn("row_key", F.xxhash64(*(x for c in docs.columns for x in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull()))))
    mixed = mixing.mix_sources(keyed, "row_key").groupBy("row_key").agg(F.sum("copies").alias("row_copies"), F.count("*").alias("rows_alike"))
    taken = materialize(mixed.where("row_copies > 0"))
    columns = [*keyed.columns, "row_copies"]
    once = keyed.join(taken.where("rows_alike = 1"), "row_key").select(columns)
    alike = taken.where("rows_alike > 1")
    step = F.lit(COPIES_A_TASK).cast("long")
    parts = alike.withColumn("copies_before", F.explode(F.sequence(F.lit(0).cast("long"), F.col("row_copies") - 1, step)))
    parts = parts.withColumn("row_copies", F.least(F.col("row_copies") - F.col("copies_before"), step))
    one = keyed.join(alike.select("row_key"), "row_key", "left_semi").dropDuplicates(["row_key"])
    spread = one.join(parts, "row_key").repartition("row_key", "copies_before").select(columns)
    return once.union(spread).select(*docs.columns, F.explode(F.sequence(F.lit(1).cast("long"), "row_copies"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_of_each_group),
    ("source mix", repeat_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; returns the last one's result."""
    docs, path = read_table(spark, data_dir, "documents"), work_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{place}")
        docs = spark.read.parquet(f"{path}/{place}")
    return docs

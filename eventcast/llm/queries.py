"""Jobs over a data folder: each reads its whole table and applies one operator to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventcast.llm import (
    embedding_dedup,
    license_scan,
    lm_score,
    mixing,
    ngram_join,
    packing,
    quality,
    token_archive,
    token_counts,
    top_inner,
    url_filter,
    whitening,
)
from eventcast.sources.storage import materialize, work_dir
from eventcast.sources.tables import read_table


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by a Jaccard similarity of at least 0.75 on 5-word shingles."""
    return ngram_join.near_copies(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's ids stand in training sequences of at most 2048 ids."""
    return packing.pack(read_table(spark, data_dir, "documents"))


def archived_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's ids to an archive, read them back, and give a digest of each."""
    path = work_dir(spark, "token_archive")
    token_archive.write_archive(read_table(spark, data_dir, "documents"), path)
    return token_archive.read_digests(spark, path)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is taken so that the sources meet their target weights."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones.

    Documents whose id has a CRC-32 of 1 modulo 3 are held out to measure accuracy on.
    """
    held_out = F.crc32(F.col("id").cast("string").cast("binary")) % 3 == 1
    described = materialize(quality.describe(read_table(spark, data_dir, "documents")))
    labels = read_table(spark, data_dir, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    scored = quality.score(described, quality.fit(described, labels.where(~held_out)))
    return scored.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of one label grouped by a cosine of at least 0.93."""
    return embedding_dedup.near_duplicates(read_table(spark, data_dir, "embeddings"))


def largest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest rows, by exact inner product, of every fiftieth embedding."""
    return top_inner.top_products(read_table(spark, data_dir, "embeddings"), "vec_id % 50 = 0")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"))


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and tokens of every document under a unigram vocabulary of 32,000 pieces."""
    return token_counts.token_counts(read_table(spark, data_dir, "documents"), token_counts.ranked_pieces())


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices found in every document."""
    return license_scan.find_licenses(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model learned from four fifths of them.

    Documents whose id has a CRC-32 of 1 modulo 5 are held out to measure the model on.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scored = lm_score.score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 leading whitened components of every embedding."""
    white = whitening.whiten(read_table(spark, data_dir, "embeddings"))
    return white.withColumns({"deviation": F.col("deviation").cast("long"), "n": F.col("n").cast("long"), "component": F.col("component").cast("int")})

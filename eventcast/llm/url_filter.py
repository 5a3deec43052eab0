"""URL filter: rules for hosts and paths, and boosted trees for the URLs that no rule covers.

The URLs that a rule covers are labelled by it. Gradient-boosted trees learn from them how allowed
and blocked URLs look - length, depth, shares of digits and signs, entropy, parameters, and how
often hosts of the same suffix were allowed - and judge the rest.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventcast.sources.storage import materialize

#: host and path prefix -> verdict
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
SAMPLE_ROWS = 20_000
TREES = 10
DEPTH = 4
FEATURES = ("url_length", "host_length", "host_parts", "depth", "digits", "signs", "parameters", "entropy", "suffix_allowed", "suffix_labelled")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host after the first "://" in lower case, and path up to the query or fragment; empty without "://"."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits the host or a domain above it and begins the path; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        found = F.when(fits, rule).otherwise(found)
    return found


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Statistics of a URL's text; all zero for null or empty ones."""
    text = F.coalesce(url, F.lit(""))
    length = F.length(text)
    counts = F.transform(F.array_distinct(F.split(text, "")), lambda c: (length - F.length(F.replace(text, c, F.lit("")))) / length)
    entropy = F.aggregate(counts, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    return {
        "url_length": length.cast("double"),
        "host_length": F.length(host).cast("double"),
        "host_parts": F.regexp_count(host, F.lit(r"\.")).cast("double"),
        "depth": F.regexp_count(path, F.lit("/[^/]")).cast("double"),
        "digits": F.when(length > 0, F.regexp_count(text, F.lit("[0-9]")) / length).otherwise(0.0),
        "signs": F.when(length > 0, F.regexp_count(text, F.lit("[-_.%~]")) / length).otherwise(0.0),
        "parameters": F.regexp_count(text, F.lit("[?&][^&#]")).cast("double"),
        "entropy": F.when(length > 0, entropy).otherwise(0.0),
    }


def judge_urls(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", rules: Mapping[str, str] = RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """id_column, host, path, rule (null if none fits) and verdict ("allow" or "block") for every row.

    A rule's verdict stands; the trees judge the other URLs, null and empty ones included. They
    are trained on about `sample_rows` of the rows that a rule covers, chosen by a hash of the URL.
    Where the covered rows hold one verdict only it goes to all, and "allow" if there are none.
    Other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("url")).withColumns({"host": host, "path": path})
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    allowed = F.coalesce(*(F.when(F.col("rule") == r, float(v == "allow")) for r, v in rules.items()), F.lit(None).cast("double"))
    rows = rows.withColumns({"allowed": allowed, "suffix": F.substring_index("host", ".", -1)})
    suffixes = rows.groupBy("suffix").agg(F.count("allowed").alias("labelled"), F.sum("allowed").alias("allowed"))
    suffixes = suffixes.select(
        "suffix", ((F.coalesce("allowed", F.lit(0.0)) + 1) / (F.col("labelled") + 2)).alias("suffix_allowed"), F.log1p("labelled").alias("suffix_labelled")
    )
    rows = rows.withColumns(lexical_features(F.col("url"), F.col("host"), F.col("path"))).join(suffixes, "suffix")
    rows = materialize(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows).select("id", "url", "host", "path", "rule", "allowed", "features"))

    seen = {r["allowed"]: r["count"] for r in rows.where("allowed is not null").groupBy("allowed").count().collect()}
    if len(seen) == 2:
        share = min(1.0, sample_rows / sum(seen.values()))
        sample = rows.where(F.col("allowed").isNotNull() & (F.pmod(F.xxhash64("url"), F.lit(1 << 20)) < share * (1 << 20)))
        trees = GBTClassifier(labelCol="allowed", maxIter=TREES, maxDepth=DEPTH, seed=1)
        rows = trees.fit(materialize(sample.select("allowed", "features").coalesce(4))).transform(rows)
    else:
        rows = rows.withColumn("prediction", F.lit(next(iter(seen), 1.0)))
    verdict = F.when(F.coalesce("allowed", "prediction") == 1, "allow").otherwise("block")
    return rows.select(F.col("id").alias(id_column), "host", "path", "rule", verdict.alias("verdict"))

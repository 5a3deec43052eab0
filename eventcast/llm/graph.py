"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventcast.sources.storage import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): for each linked node, the smallest node it can reach, itself included.

    Alternates two steps until nothing changes: each node's larger neighbours are hung under the
    smallest node of its neighbourhood, then its smaller ones. Links never outnumber the input,
    and the rounds grow with the logarithm of the longest chain. Nodes without links, or linked
    with themselves only, are absent.
    """
    tree = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where("hi > lo").distinct()
    tree, before = materialize(tree), None
    while True:
        state = tree.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo")), F.sum(F.xxhash64("hi", "lo") % 1000003)).first()
        if state == before:
            break
        before = state
        sides = tree.select(F.col("hi").alias("node"), F.col("lo").alias("other")).union(tree.select("lo", "hi"))
        least = sides.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        hung = sides.join(least, "node").where("other > node").select(F.col("other").alias("hi"), F.col("least").alias("lo")).distinct()
        root = hung.groupBy("hi").agg(F.min("lo").alias("root"))
        moved = hung.join(root, "hi").where("lo > root").select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
        tree = materialize(moved.union(root.select("hi", "root")).distinct())
    leaves = tree.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return leaves.union(tree.select("lo", "lo").distinct())

"""Near-duplicate embeddings by cross-polytope hashing.

Vectors that are equal are folded into one. Each of the rest is rotated several times by random
signs and fast Hadamard transforms; its bucket in a table is the axis nearest to it in two such
rotations, and it also enters the buckets of the next nearest axes. Vectors that share a bucket
and a label are compared by their cosine. Recall follows from TABLES and PROBES.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventcast.llm.blocks import pair_blocks
from eventcast.llm.graph import connected_components
from eventcast.sources.storage import materialize

COSINE = 0.93
TABLES = 10
PROBES = 3
CALL_ROWS = 20_000


def rotate(rows: np.ndarray, seed: int) -> np.ndarray:
    """Three rounds of random signs and a Hadamard transform; the width must be a power of two."""
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, rows.shape[1]))
    for sign in signs:
        rows = rows * sign
        half = 1
        while half < rows.shape[1]:
            pairs = rows.reshape(len(rows), -1, 2, half)
            rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(rows), -1)
            half *= 2
    return rows / rows.shape[1] ** 1.5


def bucket_keys(rows: np.ndarray, tables: int = TABLES, probes: int = PROBES) -> np.ndarray:
    """For each unit vector, its best `probes` buckets in every table.

    A bucket is a signed axis in each of two rotations. The next best buckets move to the second
    nearest axis in the rotation where that costs least.
    """
    width = max(2, 1 << (rows.shape[1] - 1).bit_length())
    padded, keys = np.pad(rows, ((0, 0), (0, width - rows.shape[1]))), []
    for table in range(tables):
        axes, heights = [], []
        for part in range(2):
            turned = rotate(padded, 2 * table + part)
            top = np.argsort(-np.abs(turned), axis=1)[:, :2]
            value = np.take_along_axis(turned, top, 1)
            axes.append(2 * top + (value > 0))
            heights.append(np.abs(value))
        choices = np.stack([axes[0][:, i] * 2 * width + axes[1][:, j] for i in (0, 1) for j in (0, 1)], 1)
        height = np.stack([heights[0][:, i] + heights[1][:, j] for i in (0, 1) for j in (0, 1)], 1)
        best = np.argsort(-height, axis=1, kind="stable")[:, :probes]
        keys.append(np.take_along_axis(choices, best, 1) * tables + table)
    return np.concatenate(keys, 1)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.array(values.flatten(), np.float64).reshape(len(values), -1)


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        width = np.array(batch.column("width"))
        for w in np.unique(width):
            part = batch.filter(pa.array(width == w))
            rows = _matrix(part.column("vector"))
            keys = bucket_keys(rows / np.linalg.norm(rows, axis=1, keepdims=True))
            taken = part.select(["id", "label", "width"]).take(pa.array(np.repeat(np.arange(len(rows)), keys.shape[1])))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(keys.ravel().astype(np.int64))], ["id", "label", "width", "bucket"])


def _compare(cosine: float):
    """Linked pairs within each of the cells that a task holds."""

    def run(table: pa.Table) -> pa.Table:
        vectors = table.column("vector").combine_chunks()
        values, starts = np.array(vectors.flatten(), np.float64), np.array(vectors.offsets, np.int64)
        starts = starts - starts[0]
        ids, side, cell = (table.column(c).to_numpy() for c in ("id", "side", "cell"))
        order = np.argsort(cell, kind="stable")
        edges = np.flatnonzero(np.diff(cell[order], prepend=cell[order[0]] - 1, append=cell[order[-1]] + 1))
        found = [np.zeros((2, 0), np.int64)]
        for first, last in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            own = order[first:last]
            rows = values[starts[own][:, None] + np.arange(starts[own[0] + 1] - starts[own[0]])]
            rows /= np.linalg.norm(rows, axis=1, keepdims=True)
            i, j = np.nonzero(rows @ rows.T >= cosine)
            i, j = own[i], own[j]
            kept = (ids[i] < ids[j]) & ((side[i] != side[j]) | (side[i] < 0))
            found.append(np.stack([ids[i[kept]], ids[j[kept]]]))
        a, b = np.unique(np.concatenate(found, 1), axis=1)
        return pa.table([pa.array(a), pa.array(b)], ["a", "b"])

    return run


def near_duplicates(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label", cosine: float = COSINE
) -> DataFrame:
    """For every row: id_column, n_links (other rows linked directly), component_id (smallest id
    reachable over links, itself included) and kept (whether the row is its component's smallest).

    Rows are linked when their labels are equal and not null, their vectors equally long, and the
    cosine reaches `cosine`. Vectors that are null, empty or zero, or hold null or non-finite
    components, have no links. Ids must be unique and not null. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("label").isNotNull() & (F.size("vector") > 0) & finite & F.exists("vector", lambda x: x != 0))
    digest = F.sha2(F.array_join("vector", ",").cast("binary"), 256)
    digests = materialize(usable.select("id", "label", digest.alias("digest")))
    firsts = digests.groupBy("label", "digest").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    copies = materialize(digests.join(firsts, ["label", "digest"]).select("id", "first", "copies"))
    kept = materialize(usable.join(copies.where("id = first").select("id", "copies"), "id").withColumn("width", F.size("vector")))

    keys = ["label", "width", "bucket"]
    buckets = materialize(kept.select("id", "label", "width", "vector").mapInArrow(_hash, f"id long, label {dict(rows.dtypes)['label']}, width int, bucket long"))
    sizes = buckets.groupBy(*keys).agg(F.count("*").alias("members")).where("members > 1")
    # many small buckets share a task's call
    calls = 1 + (sizes.agg(F.sum("members")).first()[0] or 0) // CALL_ROWS
    cells = pair_blocks(buckets, sizes, keys).select("id", "side", F.xxhash64(*keys, "x", "y").alias("cell"))
    cells = cells.withColumn("call", F.pmod("cell", F.lit(calls))).join(kept.select("id", "vector"), "id")
    pairs = materialize(cells.groupBy("call").applyInArrow(_compare(cosine), "a long, b long").distinct())

    groups = connected_components(pairs)
    weights = kept.select("id", "copies")
    sides = pairs.select(F.col("a").alias("first"), F.col("b").alias("id")).union(pairs.select("b", "a"))
    direct = sides.join(weights, "id").groupBy("first").agg(F.sum("copies").alias("others"))
    linked = copies.join(direct, "first", "left").join(groups.withColumnRenamed("node", "first"), "first", "left").select(
        "id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component")
    )
    component = F.coalesce("component", "id")
    return rows.select("id").join(linked, "id", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept")
    )

"""Exact search for the largest integer inner products.

Candidates are sorted by length, longest first, and packed into blocks; queries are packed too. A
first pass over the longest block gives each query a score that its results must reach. Blocks of
candidates too short for that never meet the query block. In the others, vectors are rotated to
their principal axes: the product over the first axes plus the Cauchy-Schwarz bound on the rest
rules out most candidates, and what remains is multiplied out in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventcast.sources.storage import materialize

SCALE = 256
BEST = 5
QUERY_ROWS = 1024
CANDIDATE_ROWS = 4096
STEP_ROWS = 512
HEAD = 16
PACKED = "width int, rows int, longest double, ids binary, vectors binary"


def _pack(rows: int):
    """Blocks of up to `rows` vectors of one width, in the order in which they come."""

    def block(width: int, ids: list[np.ndarray], vectors: list[np.ndarray]) -> pa.RecordBatch:
        found = np.concatenate(vectors)
        longest = float(np.sqrt((found.astype(np.float64) ** 2).sum(1)).max())
        values = (width, len(found), longest, np.concatenate(ids).tobytes(), found.tobytes())
        types = (pa.int32(), pa.int32(), pa.float64(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], [c.split()[0] for c in PACKED.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, tuple[list, list]] = {}
        for batch in batches:
            width = np.array(batch.column("width"))
            for w in np.unique(width).tolist():
                part = batch.filter(pa.array(width == w))
                ids, vectors = np.array(part.column("id")), np.array(part.column("vector").flatten()).reshape(-1, w)
                for at in range(0, len(ids), rows):
                    held = waiting.setdefault(w, ([], []))
                    held[0].append(ids[at : at + rows])
                    held[1].append(vectors[at : at + rows])
                    if sum(map(len, held[0])) >= rows:
                        yield block(w, *waiting.pop(w))
        for w, held in waiting.items():
            yield block(w, *held)

    return run


def _axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each vector width, the principal axes, from sums of products made in the tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w, data in zip(batch.column("width").to_pylist(), batch.column("vectors").to_pylist(), strict=True):
                rows = np.frombuffer(data, np.int64).reshape(-1, w).astype(np.float64)
                total = rows.T @ rows
                yield pa.RecordBatch.from_arrays([pa.array(np.full(w * w, w, np.int32)), pa.array(np.arange(w * w)), pa.array(total.ravel())], ["width", "place", "total"])

    sums: dict[int, np.ndarray] = {}
    for r in vectors.select("width", "vectors").mapInArrow(run, "width int, place long, total double").groupBy("width", "place").agg(F.sum("total").alias("total")).collect():
        sums.setdefault(r["width"], np.zeros(r["width"] ** 2))[r["place"]] = r["total"]
    return {w: np.linalg.eigh(s.reshape(w, w))[1][:, ::-1] for w, s in sums.items()}


def _products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products; in floating point where all sums stay below 2 ** 53."""
    if float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * queries.shape[1] < 2**53:
        return (queries.astype(np.float64) @ rows.astype(np.float64).T).astype(np.int64)
    return queries @ rows.T


def best_in_block(query_ids, queries, floor, ids, rows, axes, best: int):
    """(query id, id, score) of each query's best rows of a block that reach its floor."""
    order = np.argsort(-np.linalg.norm(rows.astype(np.float64), axis=1), kind="stable")
    ids, rows = ids[order], rows[order]
    turned_q, turned = queries @ axes, rows @ axes
    head_q, head = turned_q[:, :HEAD], turned[:, :HEAD]
    rest_q, rest = np.linalg.norm(turned_q[:, HEAD:], axis=1), np.linalg.norm(turned[:, HEAD:], axis=1)
    norm_q, norm = np.linalg.norm(turned_q, axis=1), np.linalg.norm(turned, axis=1)
    slack = 1e-9 * norm_q.max(initial=0) * norm.max(initial=0) + 1e-6
    floor = floor.astype(np.float64).copy()
    found = [np.zeros((3, 0), np.int64)]
    for at in range(0, len(ids), STEP_ROWS):
        live = np.flatnonzero(norm_q * norm[at] + slack >= floor)
        if not len(live):
            break
        part = slice(at, at + STEP_ROWS)
        bound = head_q[live] @ head[part].T + np.outer(rest_q[live], rest[part]) + slack
        hit = (bound >= floor[live, None]) & (query_ids[live, None] != ids[part])
        some, columns = np.flatnonzero(hit.any(1)), np.flatnonzero(hit.any(0))
        if not len(some):
            continue
        scores = _products(queries[live[some]], rows[part][columns])
        hit = hit[np.ix_(some, columns)] & (scores >= floor[live[some], None])
        q, c = np.nonzero(hit)
        found.append(np.stack([live[some[q]], ids[part][columns[c]], scores[q, c]]))
        every = np.concatenate(found, 1)
        every = every[:, np.lexsort((every[1], -every[2], every[0]))]
        first = np.searchsorted(every[0], every[0])
        found = [every[:, np.arange(len(first)) - first < best]]
        last = np.flatnonzero(np.arange(len(first)) - first == best - 1)
        floor[every[0, last]] = np.maximum(floor[every[0, last]], every[2, last])
    query, row, score = found[0] if len(found) == 1 else np.concatenate(found, 1)
    return query_ids[query], row, score


def _search(axes: dict[int, np.ndarray], best: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                w = r["width"]
                query_ids, ids = np.frombuffer(r["query_ids"], np.int64), np.frombuffer(r["ids"], np.int64)
                queries, rows = np.frombuffer(r["queries"], np.int64).reshape(-1, w), np.frombuffer(r["vectors"], np.int64).reshape(-1, w)
                floor = np.frombuffer(r["floors"], np.int64) if r["floors"] else np.full(len(queries), np.iinfo(np.int64).min)
                found = best_in_block(query_ids, queries, floor, ids, rows, axes[w], best)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "id", "score"])

    return run


def _with_floors(best: int):
    """Add each query's lowest useful score, and the block's lowest ratio of it to the query's length."""

    def run(batches: Iterator[pa.RecordBatch], axes: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                w = r["width"]
                query_ids, queries = np.frombuffer(r["query_ids"], np.int64), np.frombuffer(r["queries"], np.int64).reshape(-1, w)
                floors = np.full(len(queries), np.iinfo(np.int64).min)
                rows = np.frombuffer(r["vectors"], np.int64).reshape(-1, w)
                query, _, score = best_in_block(query_ids, queries, floors, np.frombuffer(r["ids"], np.int64), rows, axes[w], best)
                at = {q: i for i, q in enumerate(query_ids.tolist())}
                kept: dict[int, list[int]] = {}
                for q, s in zip(query.tolist(), score.tolist(), strict=True):
                    kept.setdefault(at[q], []).append(s)
                for i, scores in kept.items():
                    if len(scores) == best:
                        floors[i] = min(scores)
                norms = np.sqrt((queries.astype(np.float64) ** 2).sum(1))
                reach = float(np.min(floors / np.maximum(norms, 1e-12)))
                out.append({"width": w, "query_ids": r["query_ids"], "queries": r["queries"], "floors": floors.tobytes(), "reach": reach})
            yield pa.RecordBatch.from_pylist(out, pa.schema([("width", pa.int32()), ("query_ids", pa.binary()), ("queries", pa.binary()), ("floors", pa.binary()), ("reach", pa.float64())]))

    return run


def top_products(
    vectors: DataFrame, is_query: str, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = SCALE, best: int = BEST
) -> DataFrame:
    """query_id, rank (from 1), id_column and score: for each row where the SQL condition `is_query`
    holds, the `best` other rows by inner product of floor(scale * component), ties to smaller ids.

    Vectors that are null or empty, or hold null or non-finite components, take no part, and only
    vectors of the same length are compared. Rows without an id take no part either; ids must be
    unique. Other columns are ignored.
    """
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(id_column).isNotNull() & (F.size(vector_column) > 0) & finite).select(
        F.col(id_column).cast("long").alias("id"), F.expr(is_query).alias("asks"), F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector")
    )
    usable = usable.withColumns({"width": F.size("vector"), "length": F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)})
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = usable.repartitionByRange(parts, F.desc("length")).sortWithinPartitions(F.desc("length"))
    candidates = materialize(ordered.select("id", "width", "vector").mapInArrow(_pack(CANDIDATE_ROWS), PACKED))
    asking = usable.where("asks").select("id", "width", "vector").mapInArrow(_pack(QUERY_ROWS), PACKED)
    queries = materialize(asking.select("width", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")))
    axes = _axes(candidates)
    longest = candidates.groupBy("width").agg(F.max_by(F.struct("ids", "vectors"), "longest").alias("head")).select("width", "head.*")
    add_floors = _with_floors(best)
    floored = materialize(
        queries.join(longest, "width").mapInArrow(lambda batches: add_floors(batches, axes), "width int, query_ids binary, queries binary, floors binary, reach double")
    )
    # a block takes part if its longest vector can reach the lowest floor of the query block
    met = floored.join(candidates, "width").where(F.col("longest") * (1 + 1e-9) + 1e-6 >= F.col("reach"))
    found = met.repartition(parts, F.xxhash64("query_ids", "ids")).mapInArrow(_search(axes, best), "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= best).select("query_id", "rank", F.col("id").alias(id_column), "score")

"""Exact Jaccard self-join of documents on word shingles, as connected groups of near copies.

1. Most texts share little with any other. Shingle hashes are dealt to buckets, and a text goes
   on only if at least the threshold's share of its shingles occurs in another text too.
2. Equal sets are folded into the one with the smallest id.
3. A set meets possible partners through keys. Light (small) sets list every subset of the size
   that a partner must share; heavy ones enter the inverted lists of their first shingles in hash
   order. The boundary is the largest size at which listing subsets costs no more than scanning.
4. Each key's members are checked against one of them. Where a key still joins several groups,
   its full sets are compared across groups until they are joined; only joining links leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventcast.llm.blocks import pair_blocks
from eventcast.llm.graph import connected_components
from eventcast.llm.shingles import WIDTH, mix, shingle_sets
from eventcast.llm.token_ids import text_batches
from eventcast.sources.storage import materialize

PERCENT = 75
BUCKET_BYTES = 8 << 20
CHUNK_BYTES = 32 << 20
PREFIX = 24
LARGEST_LIGHT = 12
BLOCK_SHINGLES = 256


def _planes(values: np.ndarray) -> bytes:
    """16-bit values with all low bytes first, which compresses well where the high ones are zero."""
    return values.astype("<u2").view(np.uint8).reshape(-1, 2).T.tobytes()


def _unplaned(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(2, -1).T.copy().view("<u2").ravel()


def _repeats(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each code occurs more than once, and the place of one occurrence of each that does."""
    order = np.argsort(codes)
    first, last, twice = np.ones((3, len(codes)), bool)
    first[1:] = codes[order[1:]] != codes[order[:-1]]
    last[:-1] = first[1:]
    twice[order] = ~(first & last)
    return twice, order[first & ~last]


def _deal(buckets: int, width: int):
    """Send each text's shingle codes to their buckets; ids and set sizes travel as one row a chunk.

    Codes that several texts of a chunk hold are counted here and sent once for all of them, owned
    by the place after the last text, so that a passage found everywhere doesn't fill its bucket.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for at, part in enumerate(text_batches(batches, size=CHUNK_BYTES)):
            chunk = TaskContext.get().partitionId() << 32 | at
            sets = list(shingle_sets(part.column(1), width))
            sizes = np.array([len(s) for s in sets], np.int32)
            codes = np.concatenate(sets)
            owner = np.repeat(np.arange(len(sets)), sizes)
            twice, ones = _repeats(codes)
            shared = np.bincount(owner[twice], minlength=len(sets))
            codes = np.concatenate([codes[~twice], codes[ones]])
            owner = np.concatenate([owner[~twice], np.full(len(ones), len(sets))])
            bucket = ((codes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
            low = codes.astype(np.uint32)[order]
            owner = owner[order]
            rows = [b for b in range(buckets) if ends[b + 1] > ends[b]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([-1 - chunk, *rows], pa.int64()),
                    pa.array([chunk] * (len(rows) + 1), pa.int64()),
                    pa.array([None, *(low[ends[b] : ends[b + 1]].tobytes() for b in rows)], pa.binary()),
                    pa.array([None, *(_planes(np.diff(owner[ends[b] : ends[b + 1]], prepend=0)) for b in rows)], pa.binary()),
                    pa.array([part.column(0).to_pylist(), *[None] * len(rows)], pa.list_(pa.int64())),
                    pa.array([sizes.tolist(), *[None] * len(rows)], pa.list_(pa.int32())),
                    pa.array([shared.tolist(), *[None] * len(rows)], pa.list_(pa.int32())),
                ],
                ["bucket", "chunk", "codes", "owners", "ids", "sizes", "shared"],
            )

    return run


def _shared(table: pa.Table) -> pa.Table:
    """For one bucket: per chunk, the owners of codes that occur more than once."""
    if table.column("codes").null_count:
        return table.select(["chunk", "owners", "ids", "sizes", "shared"])
    parts = [np.frombuffer(x.as_py(), np.uint32) for x in table.column("codes")]
    twice, _ = _repeats(np.concatenate(parts))
    out, at = [], 0
    for gaps, part in zip(table.column("owners"), parts, strict=True):
        owner = np.cumsum(_unplaned(gaps.as_py()), dtype=np.int64)[twice[at : at + len(part)]]
        out.append(_planes(np.diff(owner, prepend=0)))
        at += len(part)
    nothing = [pa.nulls(len(out), pa.list_(t)) for t in (pa.int64(), pa.int32(), pa.int32())]
    return pa.table([table.column("chunk"), pa.array(out, pa.binary()), *nothing], ["chunk", "owners", "ids", "sizes", "shared"])


def _count_shared(table: pa.Table) -> pa.Table:
    """For one chunk: every text's id, set size and number of shingles that others have too."""
    head = next(i for i, x in enumerate(table.column("ids").is_valid()) if x.as_py())
    ids, sizes, shared = (table.column(c)[head].values for c in ("ids", "sizes", "shared"))
    shared = shared.to_numpy().astype(np.int64)
    for owners in table.column("owners").drop_null():
        shared += np.bincount(np.cumsum(_unplaned(owners.as_py()), dtype=np.int64), minlength=len(ids) + 1)[:-1]
    return pa.table([ids, sizes.cast(pa.int64()), pa.array(shared)], ["id", "n_shingles", "shared"])


def _profile(docs: DataFrame, width: int) -> DataFrame:
    """(id, n_shingles, shared) for every row; shared may be a little high, never too low."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    dealt = docs.mapInArrow(
        _deal(1 + size // BUCKET_BYTES, width),
        "bucket long, chunk long, codes binary, owners binary, ids array<long>, sizes array<int>, shared array<int>",
    )
    shared = dealt.groupBy("bucket").applyInArrow(_shared, "chunk long, owners binary, ids array<long>, sizes array<int>, shared array<int>")
    return shared.groupBy("chunk").applyInArrow(_count_shared, "id long, n_shingles long, shared long")


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            sets = list(shingle_sets(batch.column(1), width))
            totals = [(int(s.sum()), int(mix(s).sum())) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int32()),
                    pa.array([x.to_bytes(8) + y.to_bytes(8) for x, y in totals], pa.binary()),
                    pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                ],
                ["id", "n", "digest", "codes"],
            )

    return run


def _partner_sizes(n: int, percent: int) -> range:
    """Sizes up to n of sets that can reach the threshold with a set of n."""
    return range(-(-percent * n // 100), n + 1)


def _common(n: int, percent: int) -> int:
    """Shingles that a set of n shares at least with any partner of its size or larger."""
    return -(-2 * percent * n // (100 + percent))


def subset_count(n: int, percent: int) -> int:
    """Number of subsets that a light set of n shingles lists."""
    return sum(comb(n, _common(m, percent)) for m in _partner_sizes(n, percent))


def _subset_keys(percent: int):
    """Keys of a light set: for each size of the smaller partner, all subsets that both would hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (int(mix(np.sum(mix(np.array(part, np.uint64)), keepdims=True) + np.uint64(m)).view(np.int64)[0]), i, n)
                for i, n, codes in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True)
                for m in _partner_sizes(n, percent)
                for part in combinations(np.array(codes, np.int64).view(np.uint64), _common(m, percent))
            ]
            yield pa.RecordBatch.from_pylist(
                [{"key": k, "id": i, "n": n} for k, i, n in rows],
                pa.schema([("key", pa.int64()), ("id", pa.int64()), ("n", pa.int32())]),
            )

    return run


def _keys(sets: DataFrame, percent: int) -> DataFrame:
    """(key, id, n): sets that reach the threshold share a key.

    In hash order, partners share one of their first shingles. For a set longer than PREFIX * 4,
    all of PREFIX smallest hashes differ with a chance below (1 - threshold) ** PREFIX only.
    """
    first = F.least(F.col("n") - F.ceil(F.col("n") * percent / 100) + 1, F.lit(PREFIX)).cast("int")
    # codes are sorted as unsigned numbers
    scanned = materialize(sets.select(F.explode(F.slice("codes", 1, first)).alias("key"), "id", "n"))
    small = scanned.where(F.col("n") <= LARGEST_LIGHT)
    length = scanned.join(small.select("key").distinct(), "key", "left_semi").groupBy("key").count()
    cost = {r["n"]: (r["sets"], r["entries"]) for r in small.join(length, "key").groupBy("n").agg(F.countDistinct("id").alias("sets"), F.sum("count").alias("entries")).collect()}
    light = max((n for n, (count, entries) in cost.items() if count * subset_count(n, percent) <= entries), default=0)
    listed = sets.where(F.col("n") <= light).select("id", "n", "codes").mapInArrow(_subset_keys(percent), "key long, id long, n int")
    heavy = scanned.where(F.col("n") >= F.ceil(F.lit((light + 1) * percent / 100)))
    return materialize(heavy.union(listed))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach the threshold."""
    one = sets.select(F.col("id").alias("a"), F.col("codes").alias("codes_a"))
    two = sets.select(F.col("id").alias("b"), F.col("codes").alias("codes_b"))
    common = F.size(F.array_intersect("codes_a", "codes_b"))
    union = F.size("codes_a") + F.size("codes_b") - common
    return pairs.join(one, "a").join(two, "b").where(100 * common >= percent * union).select("a", "b")


def _shared_bits(codes: list[np.ndarray]) -> np.ndarray:
    """For each set, one bit for every code that several of the sets hold."""
    _, place, count = np.unique(np.concatenate(codes), return_inverse=True, return_counts=True)
    column = np.cumsum(count > 1) - 1
    owner = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
    several = count[place] > 1
    bits = np.zeros((len(codes), max(1, -(-int((count > 1).sum()) // 64)) * 8), np.uint8)
    at = column[place[several]]
    np.bitwise_or.at(bits, (owner[several], at >> 3), (1 << (at & 7)).astype(np.uint8))
    return bits.view(np.uint64)


def _joining(percent: int):
    """Links of one cell that join two groups: fewer than it has members, however many pairs reach the threshold.

    Sets are compared in full, but only with sets of groups that no earlier link has joined to theirs.
    """

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("n")
        ids, n, group, side = (table.column(c).to_numpy().copy() for c in ("id", "n", "component", "side"))
        n = n.astype(np.int64)
        bits = _shared_bits([c.values.to_numpy() for c in table.column("codes")])
        found = []
        for i in range(len(ids)):
            ok = (group[i + 1 :] != group[i]) & (100 * n[i] >= percent * n[i + 1 :]) & ((side[i + 1 :] != side[i]) | (side[i] < 0))
            other = i + 1 + np.flatnonzero(ok)
            if not len(other):
                continue
            common = np.bitwise_count(bits[other] & bits[i]).sum(1, dtype=np.int64)
            hit = other[(100 + percent) * common >= percent * (n[i] + n[other])]
            for joined, first in zip(*np.unique(group[hit], return_index=True), strict=True):
                found.append((int(ids[i]), int(ids[hit[first]])))
                group[group == joined] = group[i]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return run


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """(id_column, n_shingles, component_id) for every row of `docs`.

    Two texts are linked when their sets of `width`-word shingles have a Jaccard similarity of
    `percent` / 100 or more; component_id is the smallest id reachable over links. Null and empty
    texts have no shingles and no links. Rows that repeat an id count as one document with
    several texts; rows without an id get a null component. Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    profile = materialize(_profile(docs, width))
    likely = profile.where(f"n_shingles > 0 and 100 * shared >= {percent} * n_shingles and id is not null").select("id").distinct()
    sets = materialize(docs.join(likely, "id", "left_semi").mapInArrow(_sets(width), "id long, n int, digest binary, codes array<long>").where("n > 0"))
    equal = sets.select("id", "n", "digest")
    first = equal.groupBy("n", "digest").agg(F.min("id").alias("first"))
    copies = materialize(equal.join(first, ["n", "digest"]).select(F.col("id").alias("a"), F.col("first").alias("b")))
    kept = materialize(sets.join(copies.where("a = b").select(F.col("a").alias("id")).distinct(), "id", "left_semi").drop("digest"))

    keys = _keys(kept, percent)
    length = keys.groupBy("key").agg(F.count("*").alias("members"), F.min(F.struct("id", "n")).alias("head")).where("members > 1")
    stars = keys.join(length, "key").where(f"id > head.id and 100 * least(n, head.n) >= {percent} * greatest(n, head.n)")
    links = materialize(_verified(stars.select(F.col("head.id").alias("a"), F.col("id").alias("b")).distinct(), kept, percent))
    groups = connected_components(links.union(copies))

    member = keys.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    size = F.greatest(F.count("*"), F.ceil(F.sum("n") / BLOCK_SHINGLES))
    listed = member.groupBy("key").agg(size.alias("members"), F.min("component").alias("x"), F.max("component").alias("y"), F.sum(F.xxhash64("id") % (1 << 40)).alias("same"), F.bit_xor(F.xxhash64("id")).alias("list"))
    # keys with the same members would all find the same links
    mixed = listed.where("x < y").groupBy("same", "list", "members").agg(F.min("key").alias("key")).select("key", "members")
    cells = pair_blocks(member.drop("n"), mixed, ["key"]).join(kept.select("id", "n", "codes"), "id")
    late = materialize(cells.groupBy("key", "x", "y").applyInArrow(_joining(percent), "a long, b long").distinct())
    final = connected_components(links.union(copies).union(late))
    return profile.join(final, profile["id"] == final["node"], "left").select(
        profile["id"].alias(id_column), "n_shingles", F.coalesce("component", "id").alias("component_id")
    )

"""Trie of shared conversation beginnings, and what storing or encoding each of them once saves.

Conversations are sorted by their turns, so that those with a common beginning stand together, and
cut into shards. A shard's trie is a string of balanced parentheses in depth-first order, without
pointers. The excess of open parentheses, with minima over blocks of doubling size, finds the one
that closes a node and so its subtree; the subtree's leaves are the pairs "()" in it, and all other
totals are differences of cumulative arrays. Nodes that go on in a neighbouring shard, the spines,
are counted so that their parts in all shards add up, and are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventcast.sources.storage import materialize

DIGEST = 16
NO_IDS = hashlib.sha256().hexdigest()
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = (
    "shard long, depth long, spine binary, above binary, conv_id long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string, ends string"
)


def close_positions(opens: np.ndarray, excess: np.ndarray) -> np.ndarray:
    """For each open parenthesis, the place of the one that closes it.

    `excess` counts open parentheses up to each place. The wanted place is the next one whose
    excess is one lower: blocks that stay above are skipped, ever larger ones, and the first that
    does not is searched by halves.
    """
    minima = [excess]
    while len(minima[-1]) > 1:
        padded = np.append(minima[-1], np.iinfo(excess.dtype).max) if len(minima[-1]) % 2 else minima[-1]
        minima.append(padded.reshape(-1, 2).min(1))
    wanted, at = excess[opens] - 1, opens + 1
    level, searching = np.zeros(len(opens), np.int64), np.arange(len(opens))
    for height, least in enumerate(minima):
        level[searching] = height
        searching = searching[least[at[searching]] > wanted[searching]]
        # an even block has a sibling to look at before its parent's next block
        even = searching[at[searching] % 2 == 0]
        at[even] += 1
        found = np.zeros(len(at), bool)
        found[even] = least[np.minimum(at[even], len(least) - 1)] <= wanted[even]
        searching = searching[~found[searching]]
        at[searching] = (at[searching] + 1) // 2
        if not len(searching):
            break
    for height in range(len(minima) - 1, 0, -1):
        down = np.flatnonzero(level == height)
        at[down] *= 2
        at[down] += minima[height - 1][at[down]] > wanted[down]
        level[down] -= 1
    return at


def _common(path: bytes, other: bytes) -> int:
    """Number of turns that two conversations share from their start."""
    most = min(len(path), len(other)) // DIGEST
    a, b = (np.frombuffer(x, np.uint8, most * DIGEST).reshape(most, DIGEST) for x in (path, other))
    differs = np.flatnonzero((a != b).any(1))
    return int(differs[0]) if len(differs) else most


def _spine_keys(path: bytes, depth: int) -> list[bytes]:
    """Keys of the nodes from the root down to `depth` on a conversation's path."""
    state, keys = hashlib.blake2b(digest_size=DIGEST), []
    for d in range(depth + 1):
        keys.append(state.digest())
        state.update(path[d * DIGEST : (d + 1) * DIGEST])
    return keys


def _shard_nodes(shard: int, ids: np.ndarray, paths: list[bytes], sizes: np.ndarray, before: int, after: int) -> pa.RecordBatch:
    """All trie nodes of one shard of sorted conversations.

    `before` and `after` are the depths down to which the first path goes on in the shard before and
    the last one in the shard after; -1 where there is none.
    """
    length = np.array([len(p) // DIGEST for p in paths])
    shared = np.array([-1, *(_common(a, b) for a, b in zip(paths[:-1], paths[1:], strict=True))])
    new = length - shared
    closed = np.append(np.where(np.arange(len(ids)) > 0, np.concatenate([[0], length[:-1]]) - shared, 0), length[-1] + 1)
    runs = np.stack([closed, np.append(new, 0)], 1).ravel()
    bits = np.repeat(np.tile([False, True], len(ids) + 1), runs)
    excess = np.cumsum(np.where(bits, 1, -1))
    opens = np.flatnonzero(bits)
    closes = close_positions(opens, excess)

    rank = np.cumsum(bits)
    last = rank[closes]  # nodes up to the end of each one's subtree
    own = np.arange(len(opens))
    row = np.repeat(np.arange(len(ids)), new)
    depth = excess[opens] - 1
    begin = np.concatenate([[0], np.cumsum(length)])
    size = np.where(depth > 0, np.append(sizes, 0)[np.minimum(begin[row] + depth - 1, len(sizes))], 0)

    # the conversations of a subtree stand together; a duplicate adds no node
    first_node = np.concatenate([np.cumsum(new) - new, [len(opens)]])
    rows_before = np.searchsorted(first_node[:-1] + np.where(new > 0, 0, -0.5), np.arange(len(opens) + 1), "left")
    end_row = rows_before[last]
    members = end_row - row
    smallest = np.minimum.reduceat(np.append(ids, np.iinfo(np.int64).max), np.stack([row, end_row], 1).ravel())[::2]

    went_on = (row == 0) & (depth <= before)  # counted as a node by the shard before
    goes_on = (end_row == len(ids)) & (depth <= after)
    leaf = bits[opens] & ~bits[opens + 1]
    leaves = np.concatenate([[0], np.cumsum(leaf & ~goes_on)])
    saved = np.concatenate([[0], np.cumsum((members - ~went_on) * size)])
    stack, parent = [], np.full(len(opens), -1)
    for start, count, kept in zip(first_node[:-1].tolist(), new.tolist(), (shared + 1).tolist(), strict=True):
        del stack[kept:]
        if count:
            parent[start] = stack[-1] if stack else -1
            parent[start + 1 : start + count] = np.arange(start, start + count - 1)
            stack.extend(range(start, start + count))
    children = np.bincount(parent[(parent >= 0) & ~went_on], minlength=len(opens))

    spine = went_on | goes_on
    keys: dict[int, bytes] = {}
    for path, limit, side in ((paths[0], before, went_on), (paths[-1], after, goes_on)):
        found = _spine_keys(path, limit)
        keys |= {int(i): found[depth[i]] for i in np.flatnonzero(side)}
    ends: dict[int, list[str]] = {}
    tops = np.maximum.accumulate(np.where(new > 0, first_node[1:] - 1, 0))
    for node, conv in zip(tops.tolist(), ids.tolist(), strict=True):
        ends.setdefault(node, []).append(str(conv))
    joined = {node: ",".join(convs) for node, convs in ends.items()}
    digests = [None if s else hashlib.sha256(joined[i].encode()).hexdigest() if i in joined else NO_IDS for i, s in enumerate(spine.tolist())]
    inner = (parent >= 0) & ~spine[parent]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(len(opens), shard)),
            pa.array(depth),
            pa.array([keys.get(i) for i in own.tolist()], pa.binary()),
            pa.array([keys.get(i) for i in parent.tolist()], pa.binary()),
            pa.array(smallest),
            pa.array(smallest[parent], mask=~inner),
            pa.array(members),
            pa.array(children),
            pa.array(leaves[last] - leaves[own]),
            pa.array(saved[last] - saved[own]),
            pa.array(digests, pa.string()),
            pa.array([joined.get(i) if s else None for i, s in enumerate(spine.tolist())], pa.string()),
        ],
        ["shard", "depth", "spine", "above", "conv_id", "parent_conv_id", *SUMS, "ends_sha256", "ends"],
    )


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First and last path of a part."""
    first = last = None
    for batch in batches:
        if len(batch):
            last = batch.column("path")[len(batch) - 1].as_py()
            first = batch.column("path")[0].as_py() if first is None else first
    if first is not None:
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "first": [first], "last": [last]})


def _neighbours(edges: DataFrame) -> dict[int, tuple[int, int]]:
    """For each part, the depths that it shares with the parts before and after it.

    Holds two paths and then two numbers for a part, however many conversations there are.
    """
    order = Window.orderBy("part")

    def common(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in rows:
            found = [-1 if other is None else _common(other, first) for other, first in zip(b.column("before").to_pylist(), b.column("first").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([b.column("part"), pa.array(found, pa.int64())], ["part", "shared"])

    shared = sorted(map(tuple, edges.withColumn("before", F.lag("last").over(order)).mapInArrow(common, "part long, shared long").collect()))
    after = [*(s for _, s in shared), -1][1:]
    return {part: (s, a) for (part, s), a in zip(shared, after, strict=True)}


def _nodes(neighbours: dict[int, tuple[int, int]]):
    """One shard for each batch of a part; the next batch tells how far the last path goes on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        before, end = neighbours.get(part, (-1, -1))
        held, at = None, 0
        for batch in (b for b in batches if len(b)):
            ids, paths = batch.column("id").to_numpy(), batch.column("path").to_pylist()
            sizes = np.array(batch.column("sizes").flatten(), np.int64)
            if held:
                after = _common(held[1][-1], paths[0])
                yield _shard_nodes(part << 32 | at, *held, before, after)
                before, at = after, at + 1
            held = ids, paths, sizes
        if held:
            yield _shard_nodes(part << 32 | at, *held, before, end)

    return run


def _joined_digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each spine's ids, whose lists follow each other in order."""
    spine, state, done = None, None, []
    for batch in batches:
        for key, ends in zip(batch.column("spine").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            if key == spine:
                state.update(b",")
            else:
                done += [(spine, state.hexdigest())] if state else []
                spine, state = key, hashlib.sha256()
            state.update(ends.encode())
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], ["spine", "digest"])
        done = []
    if state:
        yield pa.RecordBatch.from_pydict({"spine": [spine], "digest": [state.hexdigest()]}, pa.schema([("spine", pa.binary()), ("digest", pa.string())]))


def _text(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def prefix_nodes(
    turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text"
) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    conv_id is the smallest id of the conversations that begin so, parent_conv_id that of the
    beginning one turn shorter (null for the empty one), n_convs their number, n_children the
    number of beginnings one turn longer, n_leaves that of longest ones among its continuations and
    itself. saved_tokens is what storing each beginning once saves in and below it, in bytes of
    text. ends_sha256 is the SHA-256 of the ids of the conversations that end here, in rising order.

    Turns follow `turn_column`, null first, then role and text where it repeats; a repeated row is
    a turn of its own. A null role or text counts as empty. `conversations` may name conversations
    without turns; they end at the empty beginning. Rows without an id are left out. No
    conversations give no rows. Other columns are ignored. Ids are whole numbers.
    """
    role, text = _text(role_column), _text(text_column)
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct(F.col(turn_column), F.sha1(role), F.sha1(text), digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.select(F.col(id_column).cast("long").alias("id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col(id_column).cast("long"), F.lit(None).cast(rows.schema["turn"].dataType)))
    told = rows.where("id is not null").groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    path = F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["digest"])), ""))
    told = materialize(told.select("id", path.alias("path"), F.transform("turns", lambda t: t["size"]).alias("sizes")))

    placed = materialize(told.repartitionByRange("path", "id").sortWithinPartitions("path", "id"))
    neighbours = _neighbours(placed.mapInArrow(_edges, "part long, first binary, last binary"))
    nodes = materialize(placed.mapInArrow(_nodes(neighbours), NODE))

    spines = nodes.where("spine is not null")
    ends = spines.where("ends is not null").select("spine", "shard", "ends").repartition("spine").sortWithinPartitions("spine", "shard")
    digests = ends.mapInArrow(_joined_digest, "spine binary, digest string")
    merged = spines.groupBy("spine").agg(F.min("depth").alias("depth"), F.min("above").alias("above"), F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in SUMS))
    merged = materialize(merged.join(digests, "spine", "left").withColumn("ends_sha256", F.coalesce("digest", F.lit(NO_IDS))))

    # a spine's id goes to each of its shards first, so that no key holds more rows than a shard
    names = merged.select(F.col("spine").alias("above"), F.col("conv_id").alias("above_id"))
    by_shard = spines.select("shard", F.col("spine").alias("above")).join(names, "above")
    parent = F.coalesce("parent_conv_id", "above_id").alias("parent_conv_id")
    columns = [F.col("conv_id"), F.col("depth"), parent, *map(F.col, SUMS), F.col("ends_sha256")]
    within = nodes.where("spine is null").join(by_shard, ["shard", "above"], "left").select(*columns)
    across = merged.withColumn("parent_conv_id", F.lit(None).cast("long")).join(names, "above", "left").select(*columns)
    return within.union(across).withColumnRenamed("conv_id", id_column)

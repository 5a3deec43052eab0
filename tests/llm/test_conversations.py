"""The trie of conversation beginnings against a plain dictionary of all beginnings."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from eventcast.llm import conversation_trie
from eventcast.llm.conversation_trie import close_positions, prefix_nodes

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def expected_nodes(told: dict[int, list[tuple[str, str]]]):
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(told):
        path = tuple(told[conv])
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
        ends[path].append(conv)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for path, convs in members.items():
        own = (len(convs) - 1) * len(path[-1][1].encode()) if path else 0
        for d in range(len(path) + 1):
            saved[path[:d]] += own
            leaves[path[:d]] += path not in children
    return sorted(
        (c[0], len(p), members[p[:-1]][0] if p else -1, len(c), children[p], leaves[p], saved[p], hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest())
        for p, c in members.items()
    )


def made_up_turns():
    """Conversations made up for the test: many copies, one long one, null fields, repeated turns."""
    rng = np.random.default_rng(2)
    told = {i: [("user", f"hello {rng.integers(3)}")] + [("bot", "é" * int(n)) for n in rng.integers(0, 3, rng.integers(0, 6))] for i in range(60)}
    told |= {i: [("user", "same"), ("bot", "again")] for i in range(100, 160)}
    told[200] = [("user", str(i)) for i in range(300)]
    told[201] = told[200][:150]
    told[202] = [("", ""), ("a", "b"), ("a", "b"), ("ab", "")]
    rows = [(c, i, role, text, 0) for c, turns in told.items() for i, (role, text) in enumerate(turns)]
    rows = [(c, None if i == 0 else i, role or None, text or None, d) for c, i, role, text, d in rows]
    rng.shuffle(rows)
    return told, [(int(c), i if i is None else int(i), r, t, int(d)) for c, i, r, t, d in rows]


@pytest.mark.parametrize("shard", [5, 10_000])
def test_nodes_match_a_dictionary_of_beginnings(spark, shard):
    told, rows = made_up_turns()
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", shard)
    try:
        found = prefix_nodes(spark.createDataFrame([*rows, (None, 1, "user", "no id", 0)], SCHEMA), spark.createDataFrame([(300,), (0,)], "conv_id long")).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found) == expected_nodes(told | {300: []})


def test_no_conversations(spark):
    assert prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_closing_parentheses():
    rng = np.random.default_rng(1)
    for size in (1, 2, 3, 40, 700):
        bits, depth = [], 0
        while len(bits) < 2 * size:
            opens = depth == 0 or (bits.count(True) < size and rng.random() < 0.5)
            bits.append(bool(opens and bits.count(True) < size))
            depth += 1 if bits[-1] else -1
        excess = np.cumsum(np.where(bits, 1, -1))
        stack, want = [], {}
        for at, bit in enumerate(bits):
            if bit:
                stack.append(at)
            else:
                want[stack.pop()] = at
        opens = np.flatnonzero(bits)
        assert close_positions(opens, excess).tolist() == [want[i] for i in opens]


def test_shared_turns_of_two_paths():
    one = bytes(range(48))
    assert conversation_trie._common(one, one[:32]) == 2
    assert conversation_trie._common(one, b"") == 0
    assert conversation_trie._common(one, one[:16] + bytes(16)) == 1

"""Near copies, near-duplicate vectors and exact search against brute force on small odd rows."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest

from eventcast.llm import embedding_dedup, ngram_join, top_inner
from eventcast.llm.graph import connected_components


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def made_up_texts():
    """Texts made up for the test: random words, edited copies, short and odd ones, a shared passage."""
    rng = np.random.default_rng(3)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = [None, "", " \t\n", "one", "One", "one two", "a b c d e", "A b c d E f", "a b c d e f g", "été Été", "x" * 5000, "\x00 \x1f \x85"]
    passage = list(rng.choice(vocabulary, 30))
    for size in (7, 8, 9, 10, 12, 16, 40, 200, 3000):
        base = list(rng.choice(vocabulary, size))
        for edits in (0, 0, 1, 2, 4):
            copy = base.copy()
            for at in rng.integers(0, size, edits * max(1, size // 60)):
                copy[at] = str(rng.choice(vocabulary))
            texts.append(" ".join(copy))
            texts.append(" ".join(copy[: size - edits]))
    texts += [" ".join([*rng.choice(vocabulary, 12), *passage]) for _ in range(12)]
    return texts


def test_near_copies_match_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, i, "x", i) for i, t in enumerate(texts)], "text string, doc_id long, shared string, n_shingles long")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.near_copies(docs).collect()}
    sets = [shingles(t) for t in texts]
    links = [(a, b) for a, b in combinations(range(len(sets)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    groups = smallest_reachable(range(len(sets)), links)
    assert got == {i: (len(s), groups[i]) for i, s in enumerate(sets)}


def test_light_sets_share_a_listed_subset():
    for n, m in combinations(range(1, 13), 2):
        if 100 * n >= 75 * m:
            assert n in ngram_join._partner_sizes(m, 75)
            assert ngram_join._common(n, 75) <= -(-75 * (n + m) // 175)


def test_near_copies_of_nothing(spark):
    assert ngram_join.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert ngram_join.near_copies(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")).count() == 2
    rows = ngram_join.near_copies(spark.createDataFrame([(1, "a b c d e f")] * 3 + [(None, "a b c d e f")], "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), str(r["component_id"])) for r in rows) == [("1", "1")] * 3 + [("None", "None")]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 201), (300, 300)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(101)} | {200: 200, 201: 200}


def made_up_vectors():
    rng = np.random.default_rng(5)
    rows = [(None, 1), ([], 1), ([0.0] * 20, 1), ([1.0, None] * 10, 1), ([float("nan")] * 20, 1), ([float("inf")] * 20, 2), ([1.0] * 5, 1)]
    for label in (1, 2, None):
        for _ in range(12):
            base = rng.normal(size=20)
            rows += [((base + rng.normal(size=20) * noise).tolist(), label) for noise in (0, 0, 0.1, 0.3, 0.4)]
    return [(i, v, label) for i, (v, label) in enumerate(rows)]


def test_near_duplicate_vectors_match_brute_force(spark):
    rows = made_up_vectors()
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    usable = {i: np.array(v) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and np.any(v)}
    labels = {i: label for i, _, label in rows}
    links = [
        (a, b) for a, b in combinations(usable, 2)
        if labels[a] == labels[b] and len(usable[a]) == len(usable[b]) and usable[a] @ usable[b] / np.linalg.norm(usable[a]) / np.linalg.norm(usable[b]) >= 0.93
    ]
    groups = smallest_reachable([r[0] for r in rows], links)
    assert got == {i: (sum(i in pair for pair in links), groups[i], groups[i] == i) for i in groups}


@pytest.mark.parametrize("scale", [256, 1])
def test_top_products_match_brute_force(spark, scale):
    rows = made_up_vectors()
    nameless = [(None, v, label) for _, v, label in rows[:5]]
    found = top_inner.top_products(spark.createDataFrame(rows + nameless, "vec_id long, embedding array<double>, label int"), "vec_id % 3 = 0", scale=scale)
    ints = {i: np.floor(np.array(v) * scale).astype(np.int64) for i, v, _ in rows if v and None not in v and np.isfinite(v).all()}
    want = []
    for q in (i for i in ints if i % 3 == 0):
        scores = sorted((-int(ints[q] @ ints[i]), i) for i in ints if i != q and len(ints[i]) == len(ints[q]))
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert top_inner.top_products(spark.createDataFrame([], "vec_id long, embedding array<double>"), "true").count() == 0


def test_empty_vectors_table(spark):
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0

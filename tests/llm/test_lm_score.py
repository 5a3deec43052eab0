"""Language-model scores: counts against brute force, mixing against a bit-by-bit loop, and sense."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from eventcast.llm import bit_mixing
from eventcast.llm.lm_score import score_texts


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_mixing_matches_a_loop_over_bits():
    rng = np.random.default_rng(6)
    symbols = rng.integers(0, 8, 700).astype(np.uint8)
    contexts = np.stack([bit_mixing.hashed(1, np.roll(symbols, 1)), bit_mixing.hashed(2, symbols * 0)])
    counts = bit_mixing.count_bits(contexts, symbols, 3, 64)
    assert counts.sum() == 700 * 3 * 2
    odds, starts, want = bit_mixing.log_odds(counts), np.array([0, 1, 1, 300, 700]), []
    slots = list(bit_mixing._slots(contexts, symbols, 3, 64))
    for first, last in zip(starts[:-1], starts[1:], strict=True):
        cost = 0.0
        for at in range(first, last):
            if (at - first) % bit_mixing.RUN == 0:
                weights = np.full((3, 2), bit_mixing.START_WEIGHT)
            for b, (slot, bit) in enumerate(slots):
                given = odds[slot[:, at]]
                chance = 1 / (1 + math.exp(-weights[b] @ given))
                cost -= math.log2(chance if bit[at] else 1 - chance)
                weights[b] += bit_mixing.RATE * (float(bit[at]) - chance) * given
        want.append(cost)
    assert bit_mixing.mixed_cost(contexts, symbols, 3, starts, odds) == pytest.approx(want, rel=1e-4)


def made_up_texts():
    """Texts made up for the test from two vocabularies, with odd ones between them."""
    rng = np.random.default_rng(9)
    one, two = ([f"{a}{x}{y}" for x in "aeiou" for y in "bcdfglmnprst"] for a in ("th", "qu"))
    texts = [" ".join(rng.choice(v, int(n))) for v in (one, two) for n in rng.integers(1, 300, 60)]
    return [*texts, None, "", " \t\n", "The the THE", "new-word " * 30, "x" * 300_000, "é\x00 ß", texts[0], texts[0]]


def test_counts_match_brute_force(spark):
    texts = made_up_texts()
    rows = [(i if i < 120 else None if i == 121 else 200, t, i % 5 != 1, i) for i, t in enumerate(texts)]
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean, word long"), "learn").collect()
    tokens = [[*words(t), None] for t in texts]
    count = Counter(w for (_, _, learn, _), own in zip(rows, tokens, strict=True) if learn for w in own)
    total = sum(count.values())
    base = [sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in own) for own in tokens]
    want = [(r[0], len(own), sum(count[w] > 0 for w in own), total, round(b, 6)) for r, own, b in zip(rows, tokens, base, strict=True)]
    found = [(r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)) for r in got]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert all(r["score"] < 0 and r["bits"] == pytest.approx(-r["score"] / math.log10(2)) for r in got)


def test_familiar_texts_are_likelier(spark):
    rng = np.random.default_rng(1)
    vocabulary = [f"{a}{b}ing" for a in "bcdfgh" for b in "aeiou"]
    rows = [(i, " ".join(rng.choice(vocabulary, 60)), True) for i in range(80)]
    odd = " ".join("".join(rng.choice(list("jkqvwxyz"), 5)) for _ in range(60))
    rows += [(100, " ".join(rng.choice(vocabulary, 60)), False), (101, odd, None), (102, odd[:5] + " " + " ".join([odd[:5]] * 59), False)]
    score = {r["doc_id"]: r["score"] for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), "learn").collect()}
    assert score[100] > 0.7 * score[101] and score[102] > 0.3 * score[101]


def test_words_are_predicted_from_the_words_before(spark):
    """Texts made up for the test: every word has one follower, and all words are equally frequent."""
    rng = np.random.default_rng(4)
    pairs = [(f"{a}{b}er", f"{b}{a}on") for a in "bcdfgh" for b in "aeiou"]
    pick = [rng.permutation(len(pairs)) for _ in range(302)]
    rows = [(i, " ".join(w for p in own for w in pairs[p]), i < 300) for i, own in enumerate(pick)]
    rows += [(400 + i, " ".join(rng.permutation(rows[300 + i][1].split())), False) for i in range(2)]
    vocabulary = [w for pair in pairs for w in pair]
    rows += [(500 + i, w, False) for i, w in enumerate(vocabulary)]
    score = {r["doc_id"]: r["score"] for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), "learn").collect()}
    assert all(score[300 + i] > 0.85 * score[400 + i] for i in range(2))
    # texts of one word are different outcomes, so their probabilities add up to less than one
    assert sum(10 ** score[500 + i] for i in range(len(vocabulary))) < 1


def test_nothing_to_learn_from(spark):
    schema = "doc_id long, text string"
    assert score_texts(spark.createDataFrame([], schema), "true").count() == 0
    row = score_texts(spark.createDataFrame([(1, "a b")], schema), "false").first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (3, 0, 0) and row["score"] < 0

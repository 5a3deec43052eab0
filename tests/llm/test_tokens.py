"""Token ids, packing, the archive and token counts on small odd texts."""

from __future__ import annotations

import os
import re
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from eventcast.llm import packing, token_archive, token_counts
from eventcast.llm.token_ids import WORD_FILE, Encoder, tokenizer_json

# Made up for the test.
TEXTS = [
    None, "", " \n", "It's a TEST, we'll see 12½ x² don't", "Ünïcödé ÉCOLE straße İstanbul", "école", "<|endoftext|> a<|startoftext|>b",
    "日本語 テキスト 😀😀!!", "a b\x85c\x1cd", "'s 'S I'M", "ΣΑΣ", "x" * 3000, "ªº µm ×÷ £5 ¡hola!", "same text", "same text", "word " * 5000,
]


def crc(ids):
    return crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def whole():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(t, i, i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "text string, doc_id long, start long").repartition(3)


def test_parts_give_the_ids_of_whole_texts(whole):
    ids, at = Encoder(tokenizer_json()).encode(pa.array(TEXTS, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:], strict=True)] == whole


def test_every_id_lies_in_one_piece(docs, whole):
    rows = packing.pack(docs).collect()
    assert {r["doc_id"] for r in rows} == set(range(len(TEXTS)))
    for key, place, size in (("doc_id", "start", None), ("sequence_id", "offset", 2048)):
        ends: dict[int, int] = {}
        for r in sorted(rows, key=lambda r: (r[key], r[place])):
            assert r[place] == ends.get(r[key], 0)
            ends[r[key]] = r[place] + r["length"]
        assert all(end == len(whole[k]) + 1 if size is None else end <= size for k, end in ends.items())
    for r in rows:
        ids = [*whole[r["doc_id"]], 1]
        assert (r["doc_tokens"], r["ids_crc32"]) == (len(ids), crc(ids[r["start"] : r["start"] + r["length"]]))


def test_archive_round_trip(spark, docs, whole, scratch):
    token_archive.write_archive(docs, f"{scratch}/archive")
    start, want = 0, []
    for i, ids in enumerate(whole):
        want.append((i, start, len(ids) + 1, crc([*ids, 2])))
        start += len(ids) + 1
    assert sorted(map(tuple, token_archive.read_digests(spark, f"{scratch}/archive").collect())) == want
    some = token_archive.read_documents(spark, f"{scratch}/archive", [3, 7, 99]).collect()
    assert {r["doc_id"]: r["token_ids"] for r in some} == {i: [*whole[i], 2] for i in (3, 7)}


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], "doc_id long, text string")
    token_archive.write_archive(none, f"{scratch}/none")
    assert token_archive.read_digests(spark, f"{scratch}/none").count() == 0
    assert packing.pack(none).count() == 0
    assert token_counts.token_counts(none, {"a": -1.0}).count() == 0


def test_trie_counts_match_a_search_over_all_segmentations(spark, docs):
    pieces = {"▁": -3.0, "▁a": -2.0, "a": -4.0, "b": -4.0, "ab": -5.0, "bab": -6.0, "w": -3.0, "word": -7.0, "▁wo": -4.0, "rd": -3.0}
    unknown = min(pieces.values()) - 10

    def best(word):
        scores = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            options = [(scores[end - 1][0] + size * unknown, scores[end - 1][1] - size)]
            options += [(scores[s][0] + pieces[word[s:end]], scores[s][1] - 1) for s in range(end) if word[s:end] in pieces]
            scores.append(max(options))
        return -scores[-1][1]

    words = [[w for w in re.split(r"[\x20\x09-\x0D]+", t or "") if w] for t in TEXTS]
    got = {r["doc_id"]: (r["n_words"], r["n_tokens"]) for r in token_counts.token_counts(docs, pieces).collect()}
    assert got == {i: (len(w), sum(best("▁" + x) for x in w)) for i, w in enumerate(words)}

"""Quality, source mix, URL rules, license notices and the pipeline."""

from __future__ import annotations

import pytest

import corpus_pipeline
from eventcast.llm import license_scan, mixing, quality, queries, url_filter


def test_quality_on_held_out_documents(spark, sf001):
    scores = queries.quality_scores(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = scores.join(labels, "doc_id").where("held_out").collect()
    assert sum(r["predicted"] == r["quality"] for r in rows) / len(rows) > 0.95
    assert all(0 <= r["score"] <= 1 for r in scores.collect())


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (9, 0), (2, None)], 2 / 3)])
def test_quality_without_labels_of_both_classes(spark, labels, score):
    described = quality.describe(spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "word " * 20000, "x")], "doc_id long, text string, label string"))
    model = quality.fit(described, spark.createDataFrame(labels, "id long, label int"))
    assert {r["score"] for r in quality.score(described, model).collect()} == {score}


def filled(sizes, weights, share, most):
    """Targets by sharing out again and again what lies above the limits."""
    targets, free = {}, set(range(len(sizes)))
    while free:
        level = (share * sum(sizes) - sum(targets.values())) / sum(weights[i % 3] for i in free)
        over = [i for i in free if weights[i % 3] * level > most * sizes[i]]
        if not over:
            return targets | {i: weights[i % 3] * level for i in free}
        targets |= {i: most * sizes[i] for i in over}
        free -= set(over)
    return targets


def test_sources_meet_their_targets(spark):
    rows = [(i, "w " * (i % 97 + 1), ["b", "B", "é", None, ""][i % 5] if i % 3 else "hot") for i in range(3000)]
    rows += [(9000, None, "b"), (9001, "", "only empty"), (9002, "w " * 20000, "é")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first = {r["doc_id"]: r for r in mixing.mix_sources(docs).collect()}
    assert len(first) == len(rows)
    names = sorted({r[2] for r in rows if r[2] is not None}) + [None]
    sizes = [sum(len((t or "").split()) for _, t, s in rows if s == name) for name in names]
    targets = filled(sizes, mixing.WEIGHTS, mixing.SHARE, mixing.MOST_COPIES)
    for i, name in enumerate(names):
        own = [first[d] for d, _, s in rows if s == name]
        assert own[0]["target"] == pytest.approx(targets[i])
        assert sum(r["taken"] for r in own) == pytest.approx(targets[i], rel=0.01)
    assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in first.values())
    again = {r["doc_id"]: r["taken"] for r in mixing.mix_sources(docs.repartition(5)).collect()}
    assert again == {d: r["taken"] for d, r in first.items()}
    assert mixing.mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("doc_id", ["7", "cast(null as long)", "id"])
def test_targets_are_met_with_equal_rows(spark, sf0001, doc_id):
    """8,000 equal rows of one source and 2,000 others, as rows of one id, without ids and with own ids."""
    text = "case when id < 8000 then 'a b c d e f g h i j' else repeat('w ', cast(id % 13 + 1 as int)) end"
    docs = spark.range(10000).selectExpr(f"{doc_id} as doc_id", f"{text} as text", "if(id < 8000, 'a', 'b') as source")
    mixed = mixing.mix_sources(docs)
    assert mixed.count() == 10000
    assert mixed.where("copies > 2").count() == 0
    for row in mixed.groupBy("source_size", "target").agg({"taken": "sum"}).collect():
        assert row["sum(taken)"] == pytest.approx(row["target"], rel=0.01)
    targets = {r["source_size"]: r["target"] for r in mixed.select("source_size", "target").distinct().collect()}
    kept = corpus_pipeline.repeat_by_source(spark, docs, sf0001).selectExpr("source", "size(split(trim(text), ' ')) as words")
    words = {r["source"]: r["sum(words)"] for r in kept.groupBy("source").agg({"words": "sum"}).collect()}
    assert [words["a"], words["b"]] == pytest.approx([targets[80000], targets[min(targets)]], rel=0.01)


def test_url_parts_and_rules(spark):
    urls = {
        "http://A.Example.ORG/es/x?y#z": ("a.example.org", "/es/x", "example.org/es/"),
        "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1"),
        "https://badexample.org/en/12": ("badexample.org", "/en/12", "org/"),
        "http://x.com/fr/?q=/de/": ("x.com", "/fr/", "com/fr/"),
        "http://x.com?u=http://y.org/": ("x.com", "", None),
        "x.org/": ("", "", None), "": ("", "", None), "://": ("", "", None), None: ("", "", None),
    }
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages).collect()}
    for i, want in enumerate(urls.values()):
        assert tuple(got[i][c] for c in ("host", "path", "rule")) == want
        assert got[i]["verdict"] == url_filter.RULES.get(want[2], got[i]["verdict"])
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_trees_learn_from_labelled_urls(spark):
    # made up for the test: blocked URLs are long and full of digits
    allowed = [f"http://a{i % 7}.org/page" for i in range(200)]
    blocked = [f"http://b{i % 7}.net/{i * 7919 % 10**6:06}{i * 104729 % 10**6:06}" for i in range(200)]
    fresh = ["http://c.info/about", "http://c.info/918273645546"]
    pages = spark.createDataFrame(list(enumerate(allowed + blocked + fresh)), "page_id long, url string")
    got = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(pages, rules={"org/": "allow", "net/": "block"}).collect()}
    assert (got[400], got[401]) == ("allow", "block")


# made up for the test, as authors put them at the end of a text
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
}


def licenses(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, parts string")
    got = {r["doc_id"]: r["licenses"] for r in license_scan.find_licenses(docs).collect()}
    return [got[i] for i in range(len(texts))]


def test_license_notices(spark):
    texts = [f"Some words here.\n{n}\nAnd more of them." for n in NOTICES.values()]
    texts += ["Released under the\nMIT License.", "A license is needed to drive. It was released under pressure.", None, "", "word " * 20000]
    assert licenses(spark, texts) == [[name] for name in NOTICES] + [["MIT"], [], [], [], []]


def test_license_notices_in_long_sentences_and_over_lines(spark):
    texts = {
        "This project and its documentation are released under the MIT License.": ["MIT"],
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.': ["Apache-2.0"],
        "# This work is\n# licensed under the GNU General\n# Public License, version 3.": ["GPL-3.0"],
        "Licensed under the Apache License, Version 2.0 or (at your option) the MIT License.": ["Apache-2.0", "MIT"],
        "## License\n\nMIT\n": ["MIT"],
        "Some words.\nThe MIT License (MIT)\n\nAnd more.": ["MIT"],
        "This package is MIT-licensed.": ["MIT"],
        "It is released under the zlib license.": ["Zlib"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "This work is not licensed under the MIT License.": [],
        "Licensed" + " " * 100000 + "under" + "." * 100000 + "the MIT License": [],
    }
    assert licenses(spark, texts) == list(texts.values())


def test_related_licenses_are_told_apart(spark):
    header = "under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    texts = {
        "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"],
        "Licensed under CC BY-ND 3.0.": ["CC-BY-ND-3.0"],
        "under a Creative Commons Attribution-ShareAlike 2.5 Generic License": ["CC-BY-SA-2.5"],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This work is licensed under the GNU Lesser General Public License, version 3.": ["LGPL-3.0"],
        "This work is licensed under the GNU Affero General Public License, version 3.": ["AGPL-3.0"],
        "This work is licensed under the GNU General Public License.": ["GPL"],
        "Released under version 2 of the GNU General Public License.": ["GPL-2.0"],
        "SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1"],
        "Distributed under GPLv3.": ["GPL-3.0"],
        header.format("General Public License", 2): ["GPL-2.0"],
        header.format("Lesser General Public License", 2.1): ["LGPL-2.1"],
    }
    assert licenses(spark, texts) == list(texts.values())


def test_license_texts_and_reserved_rights(spark):
    texts = license_scan.license_texts()
    assert licenses(spark, [t.replace("All rights reserved.", "") for t in texts.values()]) == [[name] for name in texts]
    middle = " ".join(texts["GPL-3.0"].split()[2000:2100])
    commented = "\n".join(f" * {line}" for line in texts["MIT"].splitlines())
    assert licenses(spark, [middle, commented, "© A. Writer. All rights\nreserved."]) == [["GPL-3.0"], ["MIT"], ["All-Rights-Reserved"]]


def test_changed_license_texts(spark):
    """Every tenth word of the texts is replaced, and other words stand around them."""
    names = ["MIT", "ISC", "BSD-3-Clause", "GPL-2.0", "LGPL-2.1", "Apache-2.0"]
    texts = license_scan.license_texts()
    changed = [" ".join(w if i % 10 else f"changed{i}" for i, w in enumerate(f"Read this first. {texts[n]} The end.".split())) for n in names]
    for name, found in zip(names, licenses(spark, changed), strict=True):
        assert set(found) - {license_scan.RESERVED} == {name}


def test_retrieved_windows_match_brute_force(spark):
    """Bands retrieve each window that a license holds whole, and few that share no shingle with one."""
    own = {n: t for n, t in license_scan.license_texts().items() if n in ("MIT", "Artistic-1.0")}
    made_up = " ".join(f"w{i * i % 701}" for i in range(900))
    text = f"{made_up} {own['Artistic-1.0']} {made_up} {own['MIT']}"
    hashed = license_scan._hashed(spark, own | {"text": text})
    codes = hashed.pop("text").tolist()
    known = {c for part in hashed.values() for c in part.tolist()}
    windows = [codes[i : i + license_scan.WINDOW] for i in range(0, len(codes), license_scan.WINDOW // 2)]
    docs = spark.createDataFrame([(text,)], "text string")
    got = {tuple(w) for w in docs.selectExpr(license_scan._retrieved("text", hashed) + " as w").first()["w"]}
    assert {tuple(sorted(w)) for w in windows if len(w) == license_scan.WINDOW and known.issuperset(w)} <= got
    assert got <= {tuple(sorted(w)) for w in windows if known.intersection(w)}


def test_licenses_of_rows_without_an_id(spark):
    docs = spark.createDataFrame([(None, "Released under the MIT License."), (None, "x"), (1, "x")], "doc_id long, text string")
    got = [(r["doc_id"], r["licenses"]) for r in license_scan.find_licenses(docs).collect()]
    assert sorted(got, key=str) == [(1, []), (None, ["MIT"]), (None, [])]


def test_pipeline_stages(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert corpus_pipeline.run(spark, sf0001).count() > 0
    odd = docs.selectExpr("doc_id", "cast(null as string) text", "lang", "cast(null as string) source", "n_chars").limit(5)
    for rows in (odd, docs.limit(3).union(docs.limit(3)), docs.limit(0)):
        kept = rows
        for name, stage in corpus_pipeline.STAGES:
            kept = stage(spark, kept, sf0001)
            assert name == "packing" or kept.columns == docs.columns
        kept.collect()


def test_mix_keeps_documents_without_an_id(spark, sf0001):
    docs = spark.createDataFrame([(None, "a b c", None), (1, "d e f", None)], "doc_id long, text string, source string")
    kept = corpus_pipeline.repeat_by_source(spark, docs, sf0001)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {None, 1}
    assert kept.count() == 3


def test_near_copies_of_rows_that_repeat_or_lack_an_id(spark, sf0001):
    text, other = " ".join(f"a{i}" for i in range(40)), " ".join(f"b{i}" for i in range(40))
    docs = spark.createDataFrame([(7, text), (7, text), (3, text), (None, text), (None, other), (None, other), (3, "c d e f g h")], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, sf0001)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(3, text), (None, other), (3, "c d e f g h")], key=str)


def test_quality_judges_each_row_by_its_own_text(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/documents.parquet")
    labels = spark.read.parquet(f"{sf0001}/labels.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.keep_good(spark, table, sf0001).collect()}
    rows = table.join(labels, "doc_id").orderBy("doc_id").select("doc_id", "text", "quality").collect()
    good = next(r["text"] for r in rows if r["quality"] == 1 and r["doc_id"] in kept)
    poor = next(r["text"] for r in rows if r["quality"] == 0 and r["doc_id"] not in kept)
    added = spark.createDataFrame([(None, good), (None, poor), (-1, good), (-1, poor)], "doc_id long, text string")
    got = corpus_pipeline.keep_good(spark, table.select("doc_id", "text").union(added), sf0001).where("doc_id is null or doc_id = -1")
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(None, good), (-1, good)], key=str)

"""Each operator on small rows that the tests make up: nulls, empty texts, ties, repeats and extra columns."""

import collections
import hashlib
import os
import re
import textwrap
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from barrelhouse.llm import (
    chat_format,
    license_scan,
    minhash_dedup,
    packing,
    perplexity_rules,
    quality_classifier,
    toxicity,
)

DOCS = "doc_id long, text string, lang string, n int, positions int, key string"


def words(seed: int, n: int) -> str:
    """Made-up prose of the test."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghij"), 5)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = words(1, 200)
    near = base.split()
    near[50] = "changed"
    texts = [base, " ".join(near), base, words(2, 200), None, "", "one", "one", words(3, 40) + "\n\n  \n" + words(4, 8000), None]
    return spark.createDataFrame([(k, t, "en", 1, 2, "x") for k, t in enumerate(texts)] + [(None, "no id", None, 1, 2, "x")], DOCS).cache()


def test_near_duplicates(docs):
    found = {r.doc_id: (r.component_id, r.kept) for r in minhash_dedup.near_duplicates(docs).collect()}
    assert found == {0: (0, True), 1: (0, False), 2: (0, False), 3: (3, True), 4: (4, True), 5: (4, False), 6: (6, True), 7: (6, False), 8: (8, True), 9: (4, False)}
    kept = minhash_dedup.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == ["0", "3", "4", "6", "8", "None"]


def test_a_text_and_the_same_text_repeated_are_near_duplicates(spark):
    texts = [" ".join([words(100 + k // 2, 150)] * (100 if k % 2 else 1)) for k in range(40)]
    found = minhash_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {k: k - k % 2 for k in range(40)}


def test_pairs_in_a_crowd_with_a_shared_passage_are_found(spark):
    passage, texts = words(200, 200), []
    for k in range(150):
        own = words(300 + k, 6)
        texts += [f"{passage} {own} {words(600 + k, 22)}", f"{passage} {own} {words(900 + k, 22)}"]
    found = minhash_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {k: k - k % 2 for k in range(300)}


def test_dart_signatures_estimate_weighted_jaccard():
    a, b = np.arange(1, 301, dtype=np.uint64), np.arange(61, 361, dtype=np.uint64)
    weight = lambda x: 1 + (x % 3).astype(float) / 2
    owners = np.repeat([0, 1], [len(a), len(b)])
    both = minhash_dedup.dart_signatures(owners, np.concatenate([a, b]), np.concatenate([weight(a), weight(b)]), 2, 4096)
    common, either = weight(np.intersect1d(a, b)).sum(), weight(np.union1d(a, b)).sum()
    assert abs((both[0] == both[1]).mean() - common / either) < 0.04


def test_packing_fills_sequences_with_the_right_ids(docs):
    tokenizer = packing.default_tokenizer()
    rows = packing.pack_documents(docs, tokenizer, length=512).toPandas()
    assert rows.groupby("sequence_id").length.sum().max() <= 512
    own = packing.Tokenizer.from_file(tokenizer)
    for r in docs.where("doc_id is not null").collect():
        ids = np.array(own.encode(r.text or "", add_special_tokens=False).ids + [0], "<u4")
        pieces = rows[rows.doc_id == r.doc_id].sort_values("piece")
        assert pieces.length.sum() == len(ids) and (pieces.length[1:] == 512).all()
        assert [zlib.crc32(ids[a : a + n]) for a, n in zip(pieces.start, pieces.length)] == list(pieces.ids_crc32)


def test_white_space_is_encoded_as_in_the_whole_text():
    path = packing.default_tokenizer()
    with open(path, encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    plain = packing.Tokenizer.from_file(path)
    texts = ["one\n\ntwo", "one\n\n\n\ntwo", "one \n\t\n(two)  three\n\n", "four  ", "five\r\n\r\nsix \n", "\n\nseven\n\n 8", "", "é\n\né"]
    raw = [t.encode() for t in texts]
    ids, at = encoder.encode(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_best_fit_keeps_every_capacity():
    sizes = np.column_stack([np.random.default_rng(3).integers(1, 100, 500), np.ones(500), np.random.default_rng(4).integers(1, 50, 500)]).astype(float)
    capacity = np.array([100.0, 3, 80])
    bins = packing.best_fit(sizes, capacity)
    used = np.stack([np.bincount(bins, sizes[:, k]) for k in range(3)], axis=1)
    assert (used <= capacity + 1e-9).all() and (used[:, 0] > 0).all()


def test_chat_windows_round_trip(spark):
    # Made-up turns, some of which imitate control strings.
    rows = [(1, 0, "system", "be kind"), *((1, k, ("user", "assistant")[k % 2], f"<|end|> <\\s> </s> {words(k, 150)}") for k in range(1, 40))]
    rows += [(2, 0, "assistant", None), (2, 0, None, "[INST]"), (2, None, "user", "<|body|>"), (2, None, "user", "<|body|>")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat_format.format_windows(turns, budget=1024, history=256)
    assert windows.where("conv_id = 1").count() > 5
    assert windows.where("conv_id = 1 and window > 0").where(~F.col("formatted").startswith("<|start|>system<|body|>be kind")).count() == 0
    back = {r.conv_id: r for r in chat_format.read_back(windows).collect()}
    assert [tuple(t) for t in back[1].turns] == [r[2:] for r in rows[:40]]
    assert back[1].targets == [r[3] for r in rows[:40] if r[2] == "assistant"]
    assert sorted(map(tuple, back[2].turns)) == [("", "[INST]"), ("assistant", ""), ("user", "<|body|>"), ("user", "<|body|>")]


def test_licences_need_the_exact_version(spark):
    texts = ["intro\nReleased under the MIT License.\nmore", "Licensed under the Apache License, Version 3.0.", None, "", "the licence of a driver",
             "Licensed under CC BY 4.0. All rights reserved."]
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license, r.line) for r in found) == [(0, "MIT", 1), (5, "CC-BY-4.0", 0), (5, "all-rights-reserved", 0)]


def test_licences_are_found_however_they_are_wrapped():
    matcher = license_scan.LicenseMatcher()
    for name, wording in license_scan.TEMPLATES:
        for width in (20, 30, 50, 200):
            text = f"{words(7, 90)}\n\n# " + "\n# ".join(textwrap.wrap(wording, width, break_on_hyphens=False, break_long_words=False)) + f"\n\n{words(8, 90)}"
            assert [(f[0], f[1], f[3]) for f in matcher.find(text)] == [(name, 2, [])], (name, width)
    every = "\n".join(wording for _, wording in license_scan.TEMPLATES)
    assert [(f[0], f[1]) for f in matcher.find(every)] == [(name, k) for k, (name, _) in enumerate(license_scan.TEMPLATES)]


@pytest.mark.parametrize("text, name", [
    ("Licensed under the MIT License.", "MIT"), ("// SPDX-License-Identifier: MIT", "MIT"), ("SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "CC-BY-4.0"),
    ("This file is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
     "the Free Software Foundation; either version 3 of the License, or (at your option) any later version.", "LGPL-3.0"),
    ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU Affero Lesser General Public License as "
     "published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.", None),
    ("We compared it with the MIT License of others.", None),
])
def test_usual_notices_bear_the_right_name(text, name):
    # The sixth names a licence that does not exist.
    assert [f[0] for f in license_scan.LicenseMatcher().find(text)] == ([name] if name else [])


def test_rule_counts_match_brute_force(docs):
    found = {r.doc_id: r for r in perplexity_rules.perplexity_rules(docs).collect()}
    word = re.compile(r"[^\x20\x09-\x0D]+")
    for r in docs.collect():
        own = word.findall(r.text or "")
        runs = collections.Counter(tuple(own[k : k + 8]) for k in range(len(own) - 7))
        again = {j for k in range(len(own) - 7) if runs[tuple(own[k : k + 8])] > 1 for j in range(k, k + 8)}
        row = found[r.doc_id]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(own), sum(map(len, own)), len(again))
        assert row.base_failed == (len(own) < 20)


def test_classifiers_learn_what_the_labels_mark(spark):
    # Made-up classes: shouted text is poor, one word marks toxic text.
    texts = [words(k, 60).upper() if k % 3 == 0 else words(k, 60) + (" vile" if k % 2 else "") for k in range(300)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0), int(k % 3 > 0 and k % 2)) for k in range(300)], "doc_id long, quality int, toxic int")
    for scored, label in ((quality_classifier.score_quality(docs, labels), "quality"), (toxicity.score_toxicity(docs, labels), "toxic")):
        rows = scored.join(labels, "doc_id").where("held_out").select("predicted", label).collect()
        assert len(rows) > 20 and np.mean([r[0] == r[1] for r in rows]) > 0.9
        assert scored.count() == len(texts) and scored.where("score is null or score < 0 or score > 1").count() == 0
    none = labels.limit(0)
    assert quality_classifier.keep_good(docs, none).count() == toxicity.drop_toxic(docs, none).count() == len(texts)

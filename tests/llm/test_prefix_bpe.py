"""Prefix-wise byte-pair encoding against the tokenizer library and against plain merging."""

import hashlib
import json
import os
import random

import pytest
from tokenizers import Tokenizer

from barrelhouse.llm import prefix_bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

#: Made up for the test: nulls, control strings, long words, rare characters, and runs of white space.
TEXTS = [None, "", " ", "It's 25 o'clock.\n\n\n  Next  line\t\n", "a<|endoftext|>b <|endoftext|><|endoftext|>\n", "<|endoftext", "é中文😀 　 ｘ�",
         "a" * 3000, "ab" * 1000, "=-" * 400, " " * 300 + "x", "The same text.", "The same text."]


@pytest.fixture(scope="module")
def encoder():
    with open(PATH, encoding="utf-8") as file:
        return prefix_bpe.PrefixEncoder(file.read())


def test_every_token_is_its_own_encoding(encoder):
    assert list(encoder.encode_words(encoder.pieces[:50256])) == [(k,) for k in range(50256)]


def test_random_text_matches_the_library(encoder):
    library = Tokenizer.from_file(PATH)
    chance = random.Random(3)
    texts = [t or "" for t in TEXTS] + ["".join(chance.choice("ab the\n'é中<|>endoftx0") for _ in range(150)) for _ in range(400)]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert encoder.decode(ids) == text == library.decode(ids, skip_special_tokens=False)


def test_tiny_vocabulary_matches_plain_merging():
    merges = [("a", "b"), ("b", "a"), ("ab", "a"), ("a", "a"), ("b", "b"), ("aa", "ba"), ("ab", "ab")]
    letters = sorted(prefix_bpe.byte_names())
    vocab = {c: k for k, c in enumerate(letters)} | {"".join(m): 256 + k for k, m in enumerate(merges)}
    spec = {"normalizer": None, "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}, "added_tokens": [],
            "model": {"vocab": vocab, "merges": [" ".join(m) for m in merges]}}
    encoder = prefix_bpe.PrefixEncoder(json.dumps(spec), most=5)
    for number in range(2, 1 << 11):
        word = f"{number:b}"[1:].translate({48: "a", 49: "b"})
        plain = list(word)
        while ranked := [(merges.index(p), k) for k, p in enumerate(zip(plain, plain[1:], strict=False)) if p in merges]:
            _, k = min(ranked)
            plain[k : k + 2] = ["".join(plain[k : k + 2])]
        assert encoder.encode([word]) == [[vocab[p] for p in plain]]


def test_documents(spark):
    docs = spark.createDataFrame([(k if k else None, t, "x", 5) for k, t in enumerate(TEXTS)], "doc_id long, text string, ids string, n_tokens int")
    library = Tokenizer.from_file(PATH)
    ids = {k or None: library.encode(t or "", add_special_tokens=False).ids for k, t in enumerate(TEXTS)}
    encoded = prefix_bpe.encode_documents(docs, PATH)
    assert {r.doc_id: r.ids for r in encoded.collect()} == ids
    assert {r.doc_id: r.text for r in prefix_bpe.decode_documents(encoded, PATH).collect()} == {k or None: t or "" for k, t in enumerate(TEXTS)}
    found = {r.doc_id: tuple(r)[1:] for r in prefix_bpe.round_trip_digests(docs, PATH).collect()}
    assert found == {k or None: (len(ids[k or None]), hashlib.sha256(",".join(map(str, ids[k or None])).encode()).hexdigest(),
                                 hashlib.sha256((t or "").encode()).hexdigest()) for k, t in enumerate(TEXTS)}
    assert prefix_bpe.round_trip_digests(docs.limit(0), PATH).count() == 0

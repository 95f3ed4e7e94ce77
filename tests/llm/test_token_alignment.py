"""Token alignment against a plain merge of both encodings and counts made with dictionaries."""

import collections
import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from barrelhouse.llm import token_alignment
from barrelhouse.llm.prefix_bpe import byte_names

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))

#: Made up for the test: nulls, control strings, rare characters, runs that the tokenizers cut differently, and repeats.
CHANCE = random.Random(4)
TEXTS = [None, "", " ", "x", "a</s><|endoftext|> <s>b", "中文é😀 the  end\n\n", "has ▁ inside", "-" * 901, " " + "=" * 5001 + "x", "\n" * 77,
         *("".join(CHANCE.choice(["the ", "ing", "é", "中", "  ", "\n", "0", "x.", "😀"]) for _ in range(n)) for n in (5, 50, 50, 3000)), "same", "same",
         "ends in a space ", "中 "]


def plain_groups(text, a, b, names):
    """Groups as lists of ids, one byte position after another."""
    if not text:
        return []
    ids_a, ids_b = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)
    bytes_a = [bytes(names[c] for c in a.id_to_token(k)) for k in ids_a]
    bytes_b = [bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode() for k in ids_b]
    if not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
        return []
    ends_a, ends_b = np.cumsum([*map(len, bytes_a)]), np.cumsum([*map(len, bytes_b)])
    shared = sorted({*ends_a.tolist()} & {*ends_b.tolist()})
    return [([k for k, e in zip(ids_a, ends_a) if low < e <= high], [k for k, e in zip(ids_b, ends_b) if low < e <= high])
            for low, high in zip([0, *shared], shared)]


@pytest.fixture(scope="module")
def expected():
    a, b, names = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B), byte_names()
    a.encode_special_tokens = True
    return [plain_groups(t, a, b, names) for t in TEXTS]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, 1, "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, count int, pairs string").repartition(3)


def test_groups(docs, expected):
    for r in token_alignment.token_groups(docs, A, B).collect():
        groups = [(r.a_ids[i:j], r.b_ids[k:m]) for i, j, k, m in zip([0, *r.a_ends], r.a_ends, [0, *r.b_ends], r.b_ends)]
        assert groups == expected[r.doc_id]


@pytest.mark.parametrize("block_bytes", [1, 1 << 23])
def test_report(docs, expected, block_bytes):
    links = [collections.Counter((i, j) for a, b in own for i in a for j in b) for own in expected]
    count = collections.Counter(pair for own in links for pair in own)
    best = collections.defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    found = {r.doc_id: tuple(r)[1:] for r in token_alignment.alignment_report(docs, A, B, block_bytes).collect()}
    assert len(found) == len(TEXTS)
    for k, own in enumerate(expected):
        told = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own)
        assert found[k] == (
            sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), links[k].total(),
            sum(n for p, n in links[k].items() if count[p] == best[p[0]]), sum(n * count[p] for p, n in links[k].items()),
            hashlib.sha256(told.encode()).hexdigest() if own else "",
        )


def test_no_documents(docs):
    assert token_alignment.alignment_report(docs.limit(0), A, B).count() == 0
    assert token_alignment.token_groups(docs.limit(0), A, B).count() == 0

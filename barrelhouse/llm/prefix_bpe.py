"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Exactly one vocabulary token can end the encoding of each prefix of a word. A suffix automaton of the vocabulary reads
the word byte by byte and names the tokens that end at each place, longest first. The right one is the first that may
follow the last token of the prefix before it. Following these last tokens back from the end of the word gives its ids.
The time grows with the length of a word, not with its square, so a long unbroken blob is no trouble.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from barrelhouse.llm.batches import bound_text_batches, text_runs

#: How a byte-level tokenizer splits text before it merges anything.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_names() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary file.

    Visible Latin-1 characters stand for themselves, and the other bytes for the characters from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class SuffixAutomaton:
    """All substrings of some words; reading a text, it knows the longest one that ends at each place.

    ``step`` maps a state and a byte (``state << 8 | byte``) to the next state, ``link`` a state to that of its longest
    suffix in another state, and ``length`` holds the length of each state's longest substring.
    """

    def __init__(self, words: list[bytes]):
        self.step: dict[int, int] = {}
        self.link, self.length = [-1], [0]
        self._after: list[bytearray] = [bytearray()]  # bytes that each state has a step for
        for word in words:
            state = 0
            for byte in word:
                state = self._extend(state, byte)

    def _add(self, length: int, link: int) -> int:
        self.link.append(link), self.length.append(length), self._after.append(bytearray())
        return len(self.link) - 1

    def _connect(self, state: int, byte: int, target: int) -> None:
        if state << 8 | byte not in self.step:
            self._after[state].append(byte)
        self.step[state << 8 | byte] = target

    def _extend(self, last: int, byte: int) -> int:
        """The state of a substring of state ``last`` with one byte more, made if it is new."""
        known = self.step.get(last << 8 | byte)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, byte, known)
        new, state = self._add(self.length[last] + 1, 0), last
        while state >= 0 and state << 8 | byte not in self.step:
            self._connect(state, byte, new)
            state = self.link[state]
        if state >= 0:
            known = self.step[state << 8 | byte]
            self.link[new] = known if self.length[known] == self.length[state] + 1 else self._split(state, byte, known)
        return new

    def _split(self, state: int, byte: int, known: int) -> int:
        """Give the substrings of ``known`` that come by way of ``state`` a state of their own."""
        part = self._add(self.length[state] + 1, self.link[known])
        for own in self._after[known]:
            self._connect(part, own, self.step[known << 8 | own])
        self.link[known] = part
        while state >= 0 and self.step.get(state << 8 | byte) == known:
            self.step[state << 8 | byte] = part
            state = self.link[state]
        return part

    def find(self, word: bytes) -> int:
        """The state of a word that the automaton was made from."""
        state = 0
        for byte in word:
            state = self.step[state << 8 | byte]
        return state


class PrefixEncoder:
    """Encodes and decodes text with the vocabulary of a byte-level tokenizer file, given as its text.

    As with the file's own library, the strings of added tokens inside a text become those tokens. Ids of up to
    ``most`` words, and as many tested pairs of tokens, are remembered.
    """

    def __init__(self, tokenizer: str, most: int = 1_000_000):
        spec = json.loads(tokenizer)
        model, names = spec["model"], byte_names()
        if spec["normalizer"] or spec["pre_tokenizer"] != {**spec["pre_tokenizer"], "type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            raise ValueError("only byte-level tokenizers that leave the text as it is are supported")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that take up white space or need word borders are not supported")
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids = {name: number for name, number in model["vocab"].items() if name not in added}
        self.pieces = [b""] * (max(*ids.values(), *added.values()) + 1)
        for name, number in ids.items():
            self.pieces[number] = bytes(names[c] for c in name)
        self.merged: dict[tuple[int, int], int] = {}
        self.halves = [(k, k) for k in range(len(self.pieces))]  # a single byte has no halves
        for pair in model["merges"]:
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            whole = ids[left + right]
            self.merged[ids[left], ids[right]] = whole
            self.halves[whole] = ids[left], ids[right]
        if list(self.merged.values()) != sorted(set(self.merged.values())):
            raise ValueError("token ids must follow the order of the merges")
        self.most = most
        self.pairs: dict[int, bool] = {}
        self.splitter = regex.compile(SPLIT)
        self.added = regex.compile("|".join(regex.escape(t) for t in sorted(added, key=len, reverse=True))) if added else None
        self.added_ids = {text: (number,) for text, number in added.items()}
        self.words: dict[str, tuple[int, ...]] = dict(self.added_ids)
        formed = {k for k in ids.values() if self.halves[k] == (k, k)}  # a token that merging never leaves is of no use
        for (left, right), whole in self.merged.items():
            if left in formed and right in formed and self.may_follow(left, right, whole):
                formed.add(whole)
        self._index(list(formed))
        for text, number in added.items():
            self.pieces[number] = text.encode()
        self.sizes = [len(piece) for piece in self.pieces]
        self.decimals = [str(k) for k in range(len(self.pieces))]

    def _index(self, tokens: list[int]) -> None:
        """Note the longest token that ends at each state, and the next shorter one that ends where a token does."""
        auto = SuffixAutomaton([self.pieces[t] for t in tokens])
        self.step, self.link, self.length = auto.step, auto.link, auto.length
        own = {auto.find(self.pieces[t]): t for t in tokens}
        self.longest = [-1] * len(auto.link)
        self.shorter = [-1] * len(self.pieces)
        for state in sorted(range(1, len(auto.link)), key=auto.length.__getitem__):
            inherited = self.longest[auto.link[state]]
            self.longest[state] = own.get(state, inherited)
            if state in own:
                self.shorter[own[state]] = inherited

    def may_follow(self, left: int, right: int, limit: int = 1 << 62) -> bool:
        """Whether merging the bytes of both tokens leaves just these two, by merges into tokens below ``limit``.

        Takes the tokens apart again, latest merge first. They fail if at some time a pair across their border would have
        merged before what was then still to be merged inside them.
        """
        merged, halves = self.merged, self.halves
        while True:
            if merged.get((left, right), limit) < limit:
                return False
            if left > right:
                limit, left = left, halves[left][1]
                if left == limit:
                    limit, right = right + 1, halves[right][0]
                    if right + 1 == limit:
                        return True
            else:
                limit, right = right + 1, halves[right][0]
                if right + 1 == limit:
                    limit, left = left, halves[left][1]
                    if left == limit:
                        return True

    def encode_words(self, words: Iterable[bytes]) -> Iterator[tuple[int, ...]]:
        """Ids of each word; the tokenizer must not split it before merging.

        What is known of a prefix serves the next word as far as it begins alike, so sorted words are fastest.
        """
        step, link, length, longest, shorter, sizes, pairs = self.step, self.link, self.length, self.longest, self.shorter, self.sizes, self.pairs
        last, states, matched, before = [0], [0], [0], b""  # for each prefix: the token that ends it, automaton state, match length
        for word in words:
            end = 0
            for a, b in zip(before, word, strict=False):
                if a != b:
                    break
                end += 1
            del last[end + 1 :], states[end + 1 :], matched[end + 1 :]
            state, size = states[end], matched[end]
            for byte in word[end:]:
                end += 1
                while (following := step.get(state << 8 | byte)) is None:
                    state = link[state]
                    size = length[state]
                state, size = following, size + 1
                token = longest[state if size == length[state] else link[state]]
                while (begin := end - sizes[token]) > 0:
                    pair = last[begin] << 24 | token
                    fits = pairs.get(pair)
                    if fits is None:
                        if len(pairs) >= self.most:
                            pairs.clear()
                        fits = pairs[pair] = self.may_follow(last[begin], token)
                    if fits:
                        break
                    token = shorter[token]
                last.append(token)
                states.append(state)
                matched.append(size)
            ids = []
            while end > 0:
                token = last[end]
                ids.append(token)
                end -= sizes[token]
            yield tuple(ids[::-1])
            before = word

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of whole texts."""
        if len(self.words) > self.most:
            self.words = dict(self.added_ids)
        known, split = self.words, [self._split(text) for text in texts]
        new = sorted(word.encode() for word in set(chain.from_iterable(split)) if word not in known)
        known.update(zip((word.decode() for word in new), self.encode_words(new), strict=True))
        return [list(chain.from_iterable(map(known.__getitem__, words))) for words in split]

    def _split(self, text: str) -> list[str]:
        """The words of a text and the added tokens in it, which no word can equal."""
        if not self.added:
            return self.splitter.findall(text)
        words, begin = [], 0
        for found in self.added.finditer(text):
            words += self.splitter.findall(text[begin : found.start()])
            words.append(found.group())
            begin = found.end()
        return words + self.splitter.findall(text[begin:])

    def decode(self, ids: list[int]) -> str:
        """The text that ids stand for; bytes that are no text become U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, ids)).decode(errors="replace")


@lru_cache(maxsize=1)
def encoder_of(tokenizer: str) -> PrefixEncoder:
    """The encoder of a tokenizer file's text; a Python worker keeps it from task to task."""
    return PrefixEncoder(tokenizer)


def _map_texts(docs: DataFrame, tokenizer_path: str, columns: str, describe: Callable[[PrefixEncoder, list[int]], tuple]) -> DataFrame:
    """``doc_id`` and what ``describe`` makes of each text's ids."""
    bound_text_batches(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    schema = f"doc_id long, {columns}"
    names = [c.split()[0] for c in columns.split(", ")]
    types = {"long": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}
    kinds = [types[c.split()[1]] for c in columns.split(", ")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer)
        for batch in text_runs(batches, 1 << 22):
            rows = [describe(encoder, ids) for ids in encoder.encode([t or "" for t in batch["text"].to_pylist()])]
            values = [pa.array(own, kind) for own, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.record_batch([batch["doc_id"], *values], names=["doc_id", *names])

    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, ids``: the token ids of each document's whole text, a row for each row.

    A null text is empty and has no ids. Other columns are ignored.
    """
    return _map_texts(docs, tokenizer_path, "ids array<int>", lambda encoder, ids: (ids,))


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, text`` from ``doc_id, ids``. Null ids give an empty text."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer)
        for batch in batches:
            texts = [encoder.decode(ids.as_py() or []) for ids in batch["ids"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode every text: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    The first hash covers the decimal ids with commas between them, the second the decoded text in UTF-8.
    """

    def digest(encoder: PrefixEncoder, ids: list[int]) -> tuple[int, str, str]:
        told = ",".join(map(encoder.decimals.__getitem__, ids)).encode()
        return len(ids), hashlib.sha256(told).hexdigest(), hashlib.sha256(encoder.decode(ids).encode()).hexdigest()

    return _map_texts(docs, tokenizer_path, "n_tokens long, ids_sha256 string, decoded_sha256 string", digest)


def run_prefix_bpe(spark, raw_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Round trip of every text of ``documents``; the tokenizer defaults to the byte-level one in TOKENIZER_DIR."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return round_trip_digests(spark.read.parquet(f"{raw_dir}/documents.parquet"), path)

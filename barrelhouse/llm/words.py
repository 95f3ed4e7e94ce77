"""Words, hashes and shingles of whole columns of text, computed on the bytes with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barrelhouse.llm.batches import release_memory

#: ASCII white space; words are what lies between.
SPACES = b" \t\n\v\f\r"
#: Every ASCII byte that is neither a letter nor a digit.
MARKS = bytes(b for b in range(128) if not chr(b).isalnum())

_BASE = 0x9E3779B97F4A7C15 | 1
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly; equal values stay equal."""
    x = x.astype(np.uint64, copy=True)
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        x ^= x >> np.uint64(33)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(33))


def text_blocks(texts: pa.Array, lower: bool = True, block_bytes: int = 1 << 18) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of whole texts of about ``block_bytes``.

    Yields the row number of the first text, all bytes of the run, and the offsets of its texts in
    them (one more than texts). Null texts are empty. A longer text is a run of its own.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if lower:
        texts = pc.utf8_lower(texts)
    if len(texts) == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        end = min(end, len(texts))
        own = offsets[row : end + 1]
        yield row, data[own[0] : own[-1]], own - own[0]
        row = end
    release_memory()


def find_words(data: np.ndarray, offsets: np.ndarray, separators: bytes = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word; a word never runs on into the next text."""
    inside = np.ones(256, bool)
    inside[np.frombuffer(separators, np.uint8)] = False
    inside = inside[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, the same wherever the span stands."""
    global _powers
    if len(_powers[0]) < len(data) + 1:
        n = len(data) + (1 << 16)
        factors = [np.full(n, base, np.uint64) for base in (_BASE, pow(_BASE, -1, 1 << 64))]
        for own in factors:
            own[0] = 1
        _powers = tuple(np.cumprod(own, dtype=np.uint64) for own in factors)
    up, down = _powers
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingles(hashes: np.ndarray, docs: np.ndarray, n_docs: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every run of ``size`` words; a shorter text is one run, if it has a word."""
    n = len(hashes)
    if n == 0:
        return hashes, docs
    out = hashes.copy()
    whole = np.ones(n, bool)
    for k in range(1, size):
        follows, step = np.zeros(n, bool), np.zeros(n, np.uint64)
        if k < n:
            follows[:-k] = docs[k:] == docs[:-k]
            step[:-k] = hashes[k:]
        out = np.where(follows, mix(out * np.uint64(0x100000001B3) + step), out)
        whole &= follows
    counts = np.bincount(docs, minlength=n_docs)
    begins = np.concatenate([[True], docs[1:] != docs[:-1]])
    whole |= begins & (counts[docs] < size)
    return out[whole], docs[whole]


def word_shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct word shingles of each text with their counts, in blocks.

    Yields first row, number of rows, and for each distinct shingle its text number in the block,
    its hash and how often it occurs; sorted by text, then hash.
    """
    for row, data, offsets in text_blocks(texts):
        starts, ends, docs = find_words(data, offsets)
        found, docs = shingles(hash_spans(data, starts, ends), docs, len(offsets) - 1, size)
        order = np.lexsort((found, docs))
        found, docs = found[order], docs[order]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1]) | (docs[1:] != docs[:-1])
        at = np.flatnonzero(new)
        yield row, len(offsets) - 1, docs[at], found[at], np.diff(np.append(at, len(found)))

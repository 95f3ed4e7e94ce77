"""Which tokens of two tokenizers cover the same text, and how often token pairs meet in the corpus.

Both tokenizers encode a space and the text. Places where a token of each ends cut the text into groups, and the tokens of
a group are linked with each other. One NumPy state vector walks through all texts of a batch in lockstep: every step
moves each text's pointer that lags behind, notes the groups that close, and drops the texts that are done.

Corpus-wide counts never pass through one task: documents are stored in blocks with a numbered list of the pairs in them.
Only these lists are counted and joined, and each block gets the counts of its own pairs back.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from barrelhouse.llm.batches import bound_text_batches, text_runs
from barrelhouse.llm.prefix_bpe import byte_names
from barrelhouse.session import new_work_dir

#: Tokens of a text that one place in the state vector walks through, about; longer texts take several places.
STRETCH = 256
#: Groups with more links than this count equal ones together before they are written out.
WIDE = 4096
#: Both tokenizers begin a token at a space after a visible character, whatever stands around it.
UNIT_BORDER = re.compile(r"(?<=\S)(?= )")


def split_places(ends_a: np.ndarray, ends_b: np.ndarray, first: np.ndarray) -> np.ndarray:
    """``first`` (each text's first token of A) and more A tokens, about ``STRETCH`` apart, where a token of B begins too."""
    near = np.arange(STRETCH, len(ends_a), STRETCH)[:, None] + np.arange(16)
    ends = ends_a[np.minimum(near, len(ends_a) - 1) - 1]
    shared = ends_b[np.searchsorted(ends_b, ends)] == ends
    more = near[np.arange(len(near)), shared.argmax(axis=1)][shared.any(axis=1)]
    return np.union1d(first, more[more < len(ends_a)])


def lockstep(ends_a: np.ndarray, ends_b: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The groups of many texts: for each, the numbers just after its last A token and its last B token, in order.

    ``ends_a`` and ``ends_b`` hold where each token ends in the joined bytes of all texts, and ``first`` the number of each
    text's first A token. No text is without tokens, and each ends with both.
    """
    if not len(ends_a):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    a = split_places(ends_a, ends_b, first)
    b = np.searchsorted(ends_b, np.append(0, ends_a)[a], "right")
    stop = np.append(a[1:], len(ends_a))
    cuts = []
    while len(a):
        at_a, at_b = ends_a[a], ends_b[b]
        a, b = a + (at_a <= at_b), b + (at_b <= at_a)
        both = at_a == at_b
        cuts.append((a[both], b[both]))
        live = a < stop
        if not live.all():
            a, b, stop = a[live], b[live], stop[live]
    after_a, after_b = (np.sort(np.concatenate(c)) for c in zip(*cuts, strict=True))
    return after_a, after_b


def group_links(ids_a: np.ndarray, ids_b: np.ndarray, after_a: np.ndarray, after_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group number, A id, B id and number of the links within groups.

    A link stands for one pair of tokens, or, in very wide groups, for all pairs with the same ids.
    """
    from_a, from_b = np.append(0, after_a[:-1]), np.append(0, after_b[:-1])
    wide_b = after_b - from_b
    many = (after_a - from_a) * wide_b
    group = np.flatnonzero(many <= WIDE)
    size = many[group]
    owner = np.repeat(group, size)
    turn = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    parts = [(owner, ids_a[from_a[owner] + turn // wide_b[owner]], ids_b[from_b[owner] + turn % wide_b[owner]], np.ones(len(owner), np.int64))]
    for k in np.flatnonzero(many > WIDE):
        own_a, times_a = np.unique(ids_a[from_a[k] : after_a[k]], return_counts=True)
        own_b, times_b = np.unique(ids_b[from_b[k] : after_b[k]], return_counts=True)
        parts.append((np.full(len(own_a) * len(own_b), k), np.repeat(own_a, len(own_b)), np.tile(own_b, len(own_a)), np.outer(times_a, times_b).ravel()))
    return tuple(np.concatenate(column) for column in zip(*parts, strict=True))


@dataclass
class Aligned:
    """Texts of a batch with their tokens and groups. ``texts`` are the rows that have tokens, in order."""

    texts: np.ndarray
    ids_a: np.ndarray
    ids_b: np.ndarray
    first_a: np.ndarray  #: each text's first token, and the number of all tokens
    first_b: np.ndarray
    after_a: np.ndarray  #: just after each group's last token
    after_b: np.ndarray

    @property
    def first_group(self) -> np.ndarray:
        return np.searchsorted(self.after_a, self.first_a, "right")


class Aligner:
    """Encodes with both tokenizers: A is the text of a byte-level tokenizer file, B a sentencepiece model.

    Texts are encoded in units that begin with a space. The ids of about ``most`` units are remembered.
    """

    def __init__(self, a: str, b: bytes, most: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core already
        self.a = Tokenizer.from_str(a)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=b)
        names = byte_names()
        vocab = {number: name for name, number in self.a.get_vocab(with_added_tokens=True).items()}
        self.bytes_a = [bytes(names[c] for c in vocab.get(k, "")) for k in range(max(vocab) + 1)]
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError("pieces of the sentencepiece model must not run on over a space")
        self.most = most
        self._forget()
        self.size_a, self.size_b = (np.array([len(p) for p in own]) for own in (self.bytes_a, self.bytes_b))
        # How an id is written inside a group and at the end of its side: A inside, A last, B inside, B last.
        self.told = np.array([b"%d%b" % (k, mark) for own, marks in ((self.bytes_a, b",|"), (self.bytes_b, b",;"))
                              for mark in (marks[:1], marks[1:]) for k in range(len(own))], object)

    def align(self, texts: list[str | None]) -> Aligned:
        """A text without tokens is null, empty, or one that a tokenizer does not give back byte by byte."""
        units = [UNIT_BORDER.split(f" {t}") if t else [] for t in texts]
        if len(self.known) > self.most:
            self._forget()
        self._learn([u for u in set(chain.from_iterable(units)) if u not in self.known])
        ends = np.cumsum([0, *map(len, units)])
        places = np.fromiter(map(self.known.__getitem__, chain.from_iterable(units)), np.int64, ends[-1])
        wrong = np.append(0, np.cumsum(~self.same[places]))[ends]
        good = np.flatnonzero((np.diff(ends) > 0) & (np.diff(wrong) == 0))
        text = np.repeat(np.arange(len(units)), np.diff(ends))
        kept = np.isin(text, good)
        text, places = text[kept], places[kept]
        flat, first = [], []
        for pool, begin in zip(self.pools, self.begins, strict=True):
            size = begin[places + 1] - begin[places]
            stop = np.cumsum(size)
            flat.append(pool[np.arange(size.sum()) + np.repeat(begin[places] - (stop - size), size)])
            first.append(np.append(0, stop)[np.searchsorted(text, np.append(good, len(units)))])
        after = lockstep(np.cumsum(self.size_a[flat[0]]), np.cumsum(self.size_b[flat[1]]), first[0][:-1])
        return Aligned(good, *flat, *first, *after)

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.same = np.empty(0, bool)  # whether both tokenizers give a unit back byte by byte
        self.pools = [np.empty(0, np.int64)] * 2  # ids of all units, by A and by B, and where each unit begins in them
        self.begins = [np.zeros(1, np.int64)] * 2

    def _learn(self, units: list[str]) -> None:
        """Encode units that are not known yet."""
        if not units:
            return
        ids_a = [e.ids for e in self.a.encode_batch_fast(units, add_special_tokens=False)]
        ids_b = self.b.encode([u[1:] for u in units], num_threads=1)  # it puts a space in front itself, except to no text
        if " " in units:  # the space that ends a text
            ids_b[units.index(" ")] = self.b.encode("a ")[len(self.b.encode("a")) :]
        self.known.update(zip(units, range(len(self.known), len(self.known) + len(units)), strict=True))
        told = [u.encode() for u in units]
        same = np.ones(len(units), bool)
        for side, (ids, names) in enumerate(((ids_a, self.bytes_a), (ids_b, self.bytes_b))):
            same &= [b"".join(map(names.__getitem__, own)) == whole for own, whole in zip(ids, told, strict=True)]
            size = np.fromiter(map(len, ids), np.int64, len(ids))
            self.pools[side] = np.append(self.pools[side], np.fromiter(chain.from_iterable(ids), np.int64, size.sum()))
            self.begins[side] = np.append(self.begins[side], self.begins[side][-1] + np.cumsum(size))
        self.same = np.append(self.same, same)

    def digests(self, x: Aligned) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        n_a, n_b = len(self.bytes_a), len(self.bytes_b)
        last_a, last_b = np.zeros(len(x.ids_a), np.int64), np.zeros(len(x.ids_b), np.int64)
        last_a[x.after_a - 1] = last_b[x.after_b - 1] = 1
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        told = np.empty(len(x.ids_a) + len(x.ids_b), np.int64)
        told[np.arange(len(x.ids_a)) + np.append(0, x.after_b)[group_a]] = x.ids_a + n_a * last_a
        told[np.arange(len(x.ids_b)) + x.after_a[group_b]] = x.ids_b + 2 * n_a + n_b * last_b
        told, ends = self.told[told].tolist(), (x.first_a + x.first_b).tolist()
        return [hashlib.sha256(b"".join(told[i:j])[:-1]).hexdigest() for i, j in zip(ends, ends[1:], strict=False)]


@lru_cache(maxsize=1)
def aligner_of(a: str, b: bytes) -> Aligner:
    """A Python worker keeps its tokenizers from task to task."""
    return Aligner(a, b)


def _read(a_path: str, b_path: str) -> tuple[str, bytes]:
    with open(a_path, encoding="utf-8") as a, open(b_path, "rb") as b:
        return a.read(), b.read()


def token_groups(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """``doc_id, a_ids, b_ids, a_ends, b_ends``: both encodings, and where each group ends in either.

    Texts that are null, empty, or not given back byte by byte by both tokenizers have empty lists.
    """
    bound_text_batches(docs.sparkSession)
    files = _read(a_path, b_path)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_of(*files)
        for batch in text_runs(batches, 1 << 20):
            x = aligner.align(batch["text"].to_pylist())
            at = np.searchsorted(x.texts, np.arange(len(batch) + 1))
            lists = {}
            for side, ids, first, after in (("a", x.ids_a, x.first_a, x.after_a), ("b", x.ids_b, x.first_b, x.after_b)):
                own = np.repeat(first[:-1], np.diff(x.first_group))
                lists[f"{side}_ids"] = pa.ListArray.from_arrays(pa.array(first[at], pa.int32()), pa.array(ids, pa.int32()))
                lists[f"{side}_ends"] = pa.ListArray.from_arrays(pa.array(x.first_group[at], pa.int32()), pa.array(after - own, pa.int32()))
            yield pa.record_batch({"doc_id": batch["doc_id"], **{n: lists[n] for n in ("a_ids", "b_ids", "a_ends", "b_ends")}})

    return docs.select("doc_id", "text").mapInArrow(align, "doc_id long, a_ids array<int>, b_ids array<int>, a_ends array<int>, b_ends array<int>")


class _Block:
    """Documents with their links, as numbers of the different pairs that occur in the block."""

    def __init__(self, aligner: Aligner):
        self.aligner, self.bytes = aligner, 0
        self.rows: list[pa.RecordBatch] = []
        self.pairs: list[np.ndarray] = []
        self.times: list[np.ndarray] = []

    def add(self, batch: pa.RecordBatch) -> None:
        x = self.aligner.align(batch["text"].to_pylist())
        n_b = len(self.aligner.bytes_b)
        group, a, b, times = group_links(x.ids_a, x.ids_b, x.after_a, x.after_b)
        text = np.searchsorted(x.first_group, group, "right") - 1
        every = len(self.aligner.bytes_a) * n_b
        key = text * every + a * n_b + b
        order = np.argsort(key)
        key, times = key[order], np.cumsum(times[order])
        last = np.append(key[1:] != key[:-1], True)[: len(key)]
        key, times = key[last], np.diff(times[last], prepend=0)
        begin = np.searchsorted(key, np.arange(len(x.texts) + 1) * every)
        numbers = {"n_a": np.diff(x.first_a), "n_b": np.diff(x.first_b), "n_groups": np.diff(x.first_group),
                   "n_links": np.diff(np.append(0, np.cumsum(times))[begin]), "n_pairs": np.diff(begin)}
        whole = {name: np.zeros(len(batch), np.int64) for name in numbers}
        for name, own in numbers.items():
            whole[name][x.texts] = own
        told = np.full(len(batch), "", object)
        told[x.texts] = self.aligner.digests(x)
        self.rows.append(pa.record_batch({"doc_id": batch["doc_id"], **{n: pa.array(v) for n, v in whole.items()}, "groups_sha256": pa.array(told, pa.string())}))
        self.pairs.append(key % every)
        self.times.append(times.astype(np.int32))
        self.bytes += batch["text"].nbytes

    def row(self) -> pa.RecordBatch:
        pairs, place, docs = np.unique(np.concatenate(self.pairs), return_inverse=True, return_counts=True)
        rows = pa.Table.from_batches(self.rows).combine_chunks().to_struct_array().combine_chunks()
        return pa.record_batch({
            "docs": pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
            "places": pa.array([place.astype(np.int32).tobytes()]), "times": pa.array([np.concatenate(self.times).tobytes()]),
            "pairs": pa.array([pairs]), "pair_docs": pa.array([docs]),
        })


_DOC = "doc_id: bigint, n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, n_pairs: bigint, groups_sha256: string"


def alignment_report(docs: DataFrame, a_path: str, b_path: str, block_bytes: int = 1 << 23) -> DataFrame:
    """A row for each document: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` groups and ``n_links`` pairs of tokens in the same group. The count of two ids is
    how many documents of ``docs`` link them: ``count_sum`` adds it up over a document's links, and ``n_best`` counts the links
    whose count is the highest that their A id has, ties included. ``groups_sha256`` covers the groups written as
    ``a1,a2|b1;a3|b2,b3``. Texts without tokens (see :func:`token_groups`) have zeros and an empty text there. Repeated
    rows count as documents of their own.
    """
    spark = docs.sparkSession
    bound_text_batches(spark)
    files = _read(a_path, b_path)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _Block(aligner_of(*files))
        for batch in text_runs(batches, 1 << 20):
            block.add(batch)
            if block.bytes >= block_bytes:
                yield block.row()
                block = _Block(block.aligner)
        if block.rows:
            yield block.row()

    folder = new_work_dir(spark, "alignment")
    docs.select("doc_id", "text").mapInArrow(
        align, f"docs array<struct<{_DOC}>>, places binary, times binary, pairs array<long>, pair_docs array<long>"
    ).withColumn("block", F.monotonically_increasing_id()).write.parquet(folder)
    blocks = spark.read.parquet(folder)

    n_b = SentencePieceProcessor(model_proto=files[1]).get_piece_size()
    met = blocks.select(F.col("block").alias("at_block"), F.posexplode(F.arrays_zip("pairs", "pair_docs")).alias("place", "own"))
    counts = met.groupBy(F.col("own.pairs").alias("pair")).agg(F.sum("own.pair_docs").alias("count"))
    # An A id has at most as many pairs as B has ids.
    highest = F.max("count").over(Window.partitionBy(F.expr(f"pair div {n_b}")))
    counts = counts.withColumn("best", F.col("count") == highest)
    asked = met.select("at_block", "place", F.col("own.pairs").alias("pair")).join(counts, "pair").select("at_block", "place", "count", "best")

    def total(block: pa.Table, counted: pa.Table) -> pa.Table:
        rows = pa.table(pa.RecordBatch.from_struct_array(block["docs"].combine_chunks().values))
        place, times = (np.frombuffer(block[c][0].as_py(), np.int32) for c in ("places", "times"))
        ends = np.append(0, np.cumsum(rows["n_pairs"].to_numpy()))
        sums = {}
        for name, column in (("n_best", "best"), ("count_sum", "count")):
            value = np.zeros(len(counted), np.int64)
            value[counted["place"].to_numpy()] = counted[column].to_numpy()
            sums[name] = pa.array(np.diff(np.append(0, np.cumsum(value[place] * times))[ends]))
        out = {**{n: rows[n] for n in rows.column_names}, **sums}
        return pa.table({n: out[n] for n in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")})

    return blocks.select("block", "docs", "places", "times").groupBy("block").cogroup(asked.groupBy("at_block")).applyInArrow(
        total, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    )


def run_token_alignment(spark, raw_dir: str, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """Align both encodings of every text of ``documents``; the tokenizers default to those in TOKENIZER_DIR."""
    a_path = a_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    b_path = b_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return alignment_report(spark.read.parquet(f"{raw_dir}/documents.parquet"), a_path, b_path)

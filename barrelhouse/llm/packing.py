"""Best-fit packing of tokenized documents into training sequences under several capacities.

Documents become token ids where they are stored, and only the sizes of their pieces travel. Groups
of pieces are then packed side by side: the longest piece goes first, each into the open sequence that
it leaves with the smallest weighted remainder of tokens, documents and attention cost.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barrelhouse.llm.batches import bound_text_batches, release_memory
from barrelhouse.llm.words import hash_spans, text_blocks
from barrelhouse.session import shared_dir

#: Pieces that are packed together; each group leaves about one sequence half full.
GROUP = 16_384


def independent_parts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Offsets that cut the bytes into parts which a byte-level tokenizer encodes independently.

    Such a tokenizer splits text before it merges anything, always before the last white space in front of
    a visible character, between visible characters and the white space after them, between a line break
    and the visible character after it, and between a letter and a mark other than an apostrophe.
    Only splits that the bytes at hand prove are used, so no part is ever cut too finely. White space at
    the end of a text stays whole, whatever the next text starts with.
    """
    kind = np.zeros(256, np.uint8)  # bits: 1 space, 2 other ASCII white space, 4 ASCII letter, 8 ASCII mark, 16 begins a visible character
    kind[[32]] = 1
    kind[[9, 10, 11, 12, 13]] = 2
    for b in range(33, 127):
        kind[b] = 16 | (4 if chr(b).isalpha() else 0 if chr(b).isdigit() or b == 39 else 8)
    kind[0xC3:0xF5] = 16
    kind[[0xE1, 0xE2, 0xE3]] = 0  # these may begin white space
    seen = kind[data]
    left, right = seen[:-1], seen[1:]
    cut = ((left & 2) > 0) & ((right & 16) > 0) | ((left & 4) > 0) & ((right & 10) > 0) | ((left & 12) > 0) & ((right & 2) > 0)
    last = ((left & 3) > 0) & ((right & 16) > 0)
    last[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = cut
    begins[: len(last)] |= last
    begins[offsets] = True
    return np.flatnonzero(begins)


class WordEncoder:
    """Token ids of whole blocks of text; each different part is given to the tokenizer once.

    Keeps the ids of up to ``most`` parts under a 64-bit hash of their bytes and starts afresh beyond that.
    """

    def __init__(self, tokenizer: str, most: int = 300_000):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.most = most
        self._forget()

    def _forget(self) -> None:
        self.keys, self.first, self.size, self.ids = (np.empty(0, t) for t in (np.uint64, np.int32, np.int32, np.uint32))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block, and the offsets of its texts in them."""
        cuts = independent_parts(data, offsets)
        starts, ends = cuts[:-1], cuts[1:]
        keys = hash_spans(data, starts, ends)
        at = np.searchsorted(self.keys, keys)
        missing = np.ones(len(keys), bool) if not len(self.keys) else self.keys[np.minimum(at, len(self.keys) - 1)] != keys
        if missing.any():
            if len(self.keys) > self.most:
                self._forget()
                missing[:] = True
            new, where, which = np.unique(keys[missing], return_index=True, return_inverse=True)
            own = np.flatnonzero(missing)[where]
            raw = data.tobytes()
            parts = [raw[a:b].decode() for a, b in zip(starts[own].tolist(), ends[own].tolist(), strict=True)]
            found = [
                x.ids for k in range(0, len(parts), 5000)
                for x in self.tokenizer.encode_batch_fast(parts[k : k + 5000], add_special_tokens=False)
            ]
            size = np.fromiter(map(len, found), np.int32, len(found))
            spot = np.searchsorted(self.keys, new)
            moved = np.cumsum(np.bincount(spot, minlength=len(self.keys) + 1))  # how far the known keys move up
            at = np.where(missing, 0, at + moved[np.minimum(at, len(self.keys))])
            at[missing] = (spot + np.arange(len(new)))[which]
            self.first = np.insert(self.first, spot, len(self.ids) + np.cumsum(size) - size)
            self.size = np.insert(self.size, spot, size)
            self.keys = np.insert(self.keys, spot, new)
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, size.sum())])
        size = self.size[at]
        ends = np.cumsum(size)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.arange(total, dtype=np.int32) + np.repeat(self.first[at] - (ends - size).astype(np.int32), size)]
        return ids, np.append(0, ends)[np.searchsorted(cuts, offsets)]


#: A Python worker keeps its encoder from task to task.
_encoders: dict[int, WordEncoder] = {}


def token_pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each document's ids and ``end_id``, cut if over ``length``.

    The first piece of a long document takes what the full ones leave. ``tokenizer`` is the text of a
    tokenizer file, which goes to the tasks with the code.
    """
    bound_text_batches(docs.sparkSession)
    key = zlib.crc32(tokenizer.encode())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _encoders:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core already
            _encoders[key] = WordEncoder(tokenizer)
        encoder = _encoders[key]
        for batch in batches:
            for row, data, offsets in text_blocks(batch["text"], lower=False, block_bytes=1 << 19):
                ids, at = encoder.encode(data, offsets)
                doc, piece, start, size, crc = [], [], [], [], []
                for k in range(len(at) - 1):
                    own = np.append(ids[at[k] : at[k + 1]], np.uint32(end_id)).astype("<u4")
                    head = (len(own) - 1) % length + 1
                    cuts = [0, *range(head, len(own) + 1, length)]
                    for n, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        doc.append(row + k), piece.append(n), start.append(a), size.append(b - a)
                        crc.append(zlib.crc32(own[a:b]))
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].take(pa.array(doc, pa.int64())), "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(start, pa.int64()), "length": pa.array(size, pa.int64()), "ids_crc32": pa.array(crc, pa.int64()),
                })
        release_memory()

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(sizes: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """The bin of each item. ``sizes`` has a row for each item and a column for each capacity.

    Items go in descending order of the first column. Each takes the open bin where the remainder,
    as a share of each capacity, has the smallest norm; if it fits in none it opens a bin.
    """
    bins, rest, names = np.empty(len(sizes), np.int64), np.empty((len(capacity), 1024)), np.empty(1024, np.int64)
    sizes = sizes / capacity
    order = np.argsort(-sizes[:, 0], kind="stable")
    smallest = np.minimum.accumulate(sizes[order][::-1], axis=0)[::-1]
    used = opened = 0
    for turn, item in enumerate(order):
        if turn % 256 == 0:  # bins that no later item fits in are closed
            alive = (rest[:, :used] >= smallest[turn][:, None] - 1e-12).all(axis=0)
            used, rest[:, : alive.sum()], names[: alive.sum()] = alive.sum(), rest[:, :used][:, alive], names[:used][alive]
        after = rest[:, :used] - sizes[item][:, None]
        norm = np.where(after.min(axis=0) >= -1e-12, np.einsum("ij,ij->j", after, after), np.inf) if used else np.empty(0)
        pick = int(norm.argmin()) if used else -1
        if pick < 0 or norm[pick] == np.inf:
            if used == rest.shape[1]:
                rest, names = np.concatenate([rest, np.empty_like(rest)], axis=1), np.concatenate([names, np.empty_like(names)])
            pick, used = used, used + 1
            rest[:, pick], names[pick] = 1, opened
            opened += 1
        rest[:, pick] -= sizes[item]
        bins[item] = names[pick]
    return bins


def pack_documents(
    docs: DataFrame, tokenizer_path: str, length: int = 2048, documents: int | None = None, attention: int | None = None
) -> DataFrame:
    """Pack every document into sequences of at most ``length`` tokens.

    Returns a row for each piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    ``documents`` bounds the pieces in a sequence and ``attention`` the sum of their squared lengths; by
    default neither can stop a sequence from filling up. A null text is empty and takes one token.
    Repeated rows and null ids are packed like any other.
    """
    shared_dir(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        pieces = token_pieces(docs, file.read(), length).checkpoint()
    capacity = np.array([length, documents or length, attention or length**2], float)
    if capacity[2] < length**2:
        raise ValueError("a full piece must fit within the attention cost")
    groups = max(1, round(pieces.count() / GROUP))

    def pack(table: pa.Table) -> pa.Table:
        size = table["length"].to_numpy()
        bins = best_fit(np.column_stack([size, np.ones(len(size)), size.astype(float) ** 2]), capacity)
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(size[order])
        first = np.append(True, np.diff(bins[order]) > 0)
        begin = (ends - size[order])[first][np.cumsum(first) - 1]
        out = table.take(pa.array(order))
        sequence = out["group"].to_numpy().astype(np.int64) * (1 << 20) + bins[order]
        return out.drop_columns(["group"]).append_column("sequence_id", pa.array(sequence)).append_column(
            "offset", pa.array(ends - size[order] - begin)
        )

    return (
        pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.monotonically_increasing_id()), F.lit(groups)))
        .groupBy("group").applyInArrow(pack, f"{', '.join(f'{n} {t}' for n, t in pieces.dtypes)}, sequence_id long, offset long")
    )


def run_packing(spark, raw_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack all ``documents`` into sequences of 2048 tokens; the tokenizer defaults to the one in TOKENIZER_DIR."""
    return pack_documents(spark.read.parquet(f"{raw_dir}/documents.parquet"), tokenizer_path or default_tokenizer())


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

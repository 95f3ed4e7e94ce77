"""Find what is wrong in the structure of conversations and repair it with the cheapest edits.

A sound conversation has an optional system turn and then user and assistant turns in alternation, ending with the assistant.
Every turn is kept, given another role, or deleted, and empty turns may be inserted. The cheapest way comes from a
shortest-path search over turns and grammar states in which each way is one big integer: its high digits hold the cost and
its low digits, of fixed width, the letters of the edits from the first on, with zeros after the last. The smallest integer is
then the cheapest way, and among equals the one whose letters come first in the alphabet.

Each row is shuffled in two parts: its marks, a few bytes, and its text. All marks of a conversation come first, so that the
texts can then stream past the finished decisions however long the conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelhouse.llm.batches import bound_text_batches
from barrelhouse.llm.words import SPACES

#: Edits in the order of their letters; their octal digits are 1 to 4.
DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
_DIGIT = {letter: k for k, letter in enumerate("DIKR", 1)}
_LETTERS = str.maketrans("1234", "DIKR")

#: Grammar states: nothing yet, after the system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a turn whose role begins with s, u, a or another letter leads from each state; -1: nowhere.
_KEPT = ((SYSTEM, USER, -1, -1), (-1, USER, -1, -1), (-1, -1, ASSISTANT, -1), (-1, USER, -1, -1))
#: Where the turn that the grammar wants next leads.
_WANTED = (USER, USER, ASSISTANT, USER)
_ROLE = {USER: "user", ASSISTANT: "assistant"}

#: A turn's kind is the place of its role's first letter in "sua" (3: another) plus four times its fault.
FINE, TRUNCATED, BLANK, DUPLICATE = range(4)
#: Turns that one integer covers; longer conversations are solved in blocks from the last to the first.
BLOCK = 64


@lru_cache(maxsize=1 << 16)
def _solve(kinds: bytes, after: tuple[int, ...] | None) -> tuple[tuple[int, ...], tuple[str, ...]]:
    """Cost and letters of the best way through a block of turns from each state.

    ``after`` holds the cost of all later turns from each state; None: the conversation ends here. Different ways from a state
    differ in a letter before the block ends, since each letter leads to one state only, so later letters decide nothing.
    """
    digits = 2 * len(kinds) + 2  # an inserted turn before each, and two at the end
    width = 3 * digits
    low = (1 << width) - 1

    def then(letter: str, extra: int, way: int) -> int:
        """``way`` with one more edit in front: its letters move one place on."""
        return (COST[letter] + extra + (way >> width) << width) + (_DIGIT[letter] << width - 3) + ((way & low) >> 3)

    if after is None:
        half = then(INSERT, 0, 0)
        ways = [0, then(INSERT, 0, half), half, 0]
    else:
        ways = [cost << width for cost in after]
    for kind in reversed(kinds):
        fault, role = divmod(kind, 4)
        on = []
        for state in range(4):
            found = then(DELETE, 0, ways[state])
            if fault < BLANK:
                found = min(found, then(REROLE, fault, ways[_WANTED[state]]))
                if _KEPT[state][role] >= 0:
                    found = min(found, then(KEEP, fault, ways[_KEPT[state][role]]))
            on.append(found)
        # Two insertions in a row never pay before a turn: they lead back to where they began, or on from a system turn.
        ways = [min(on[state], then(INSERT, 0, on[_WANTED[state]])) for state in range(4)]
    return tuple(w >> width for w in ways), tuple(f"{w & low:0{digits}o}".rstrip("0").translate(_LETTERS) for w in ways)


def follow(letters: str, kinds: bytes, state: int = START) -> Iterator[tuple[str, int]]:
    """Each edit with the state it leads to."""
    turn = iter(kinds)
    for letter in letters:
        if letter == INSERT:
            state = _WANTED[state]
        else:
            kind = next(turn)
            state = {DELETE: state, REROLE: _WANTED[state], KEEP: _KEPT[state][kind % 4]}[letter]
        yield letter, state


def cheapest_edits(kinds: bytes) -> tuple[int, str]:
    """The least cost of repairing turns of these kinds, and the letters of the edits, alphabetically first among equals."""
    blocks = [kinds[k : k + BLOCK] for k in range(0, len(kinds), BLOCK)]
    costs, found = None, []
    for block in reversed(blocks):
        costs, letters = _solve(block, costs)
        found.append(letters)
    state, audit = START, []
    for block, letters in zip(blocks, reversed(found), strict=True):
        audit.append(letters[state])
        for _, state in follow(letters[state], block, state):
            pass
    return (costs[START] if costs else 0), "".join(audit)


class Repair:
    """The faults of one conversation and the edits that mend it, from the marks of its turns in order."""

    def __init__(self, conv_id: int | None, turns: list[int | None], keys: list[int], kinds: bytearray):
        self.conv_id = conv_id
        known = np.array([t for t in turns if t is not None], np.int64)
        self.gaps = int(known.max() - known.min()) + 1 - len(np.unique(known)) if len(known) else 0
        repeated = np.ones(len(keys), bool)
        repeated[np.unique(np.array(keys, np.int64), return_index=True)[1]] = False
        kind = np.frombuffer(kinds, np.uint8)
        self.kinds = np.where(repeated & (kind < 4 * BLANK), kind % 4 + 4 * DUPLICATE, kind).astype(np.uint8).tobytes()
        fault = np.bincount(np.frombuffer(self.kinds, np.uint8) // 4, minlength=4)
        self.truncated, self.blank, self.duplicate = int(fault[TRUNCATED]), int(fault[BLANK]), int(fault[DUPLICATE])
        self.illegal = sum((a % 4, b % 4) not in {(0, 1), (1, 2), (2, 1)} for a, b in pairwise(self.kinds))
        self.cost, self.audit = cheapest_edits(self.kinds)

    def apply(self, rows: Iterator[tuple[int | None, str, str]]) -> Iterator[tuple[int | None, str, str, str]]:
        """Turn number, role, text and edit of each turn of the repaired conversation. ``rows`` are its turns in order."""
        for letter, state in follow(self.audit, self.kinds):
            turn, role, text = (None, "", "") if letter == INSERT else next(rows)
            if letter != DELETE:
                yield turn, role if letter == KEEP else _ROLE[state], text, letter


def _marked(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Two rows for each turn, marks (``part`` 0) and text (``part`` 1), with those of a conversation together and in order."""
    visible = F.rtrim("text", F.lit(SPACES.decode()))
    fault = F.when(visible == "", BLANK).when(F.right(visible, F.lit(1)).isin(".", "!", "?"), FINE).otherwise(TRUNCATED)
    first = F.substring("role", 1, 1)
    role = F.when(first == "s", 0).when(first == "u", 1).when(first == "a", 2).otherwise(3)
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    parts = F.array(F.struct(F.lit(0).alias("part"), (role + 4 * fault).alias("kind"), F.lit(None).cast("string").alias("text")),
                    F.struct(F.lit(1).alias("part"), F.lit(None).cast("int").alias("kind"), F.col("text")))
    rows = rows.select("conv_id", "turn", "role", F.xxhash64("role", "text").alias("key"), F.inline(parts))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct().withColumn("part", F.lit(0)), allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "role", "key")


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Repair, Iterator[tuple[int | None, str, str, str]]]]:
    """Each conversation with its repaired turns, which must be read before the next one."""
    columns = ("conv_id", "part", "turn", "role", "key", "kind", "text")
    rows = chain.from_iterable(zip(*(batch[c].to_pylist() for c in columns), strict=True) for batch in batches)
    for conv_id, own in groupby(rows, itemgetter(0)):
        turns, keys, kinds, texts = [], [], bytearray(), iter(())
        for row in own:
            if row[1]:
                texts = chain([row], own)
                break
            if row[5] is not None:
                turns.append(row[2]), keys.append(row[4]), kinds.append(row[5])
        repair = Repair(conv_id, turns, keys, kinds)
        yield repair, repair.apply((row[2], row[3], row[6]) for row in texts)


def _batched(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    while held := list(islice(rows, size)):
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id, position, turn, role, text, edit``.

    ``position`` counts from 0, ``turn`` is the number the turn came with (null if inserted), and ``edit`` is K (kept), R (given
    another role) or I (inserted, without text).

    ``turns`` has ``conv_id, turn, role, text``, in order of ``turn``, nulls first; turns with the same number are ordered by role, then by
    a hash. Null roles and texts are empty, other columns are ignored, and turns without a ``conv_id`` are one conversation.
    """
    bound_text_batches(turns.sparkSession)
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batched(((r.conv_id, k, *row) for r, rows in _repairs(batches) for k, row in enumerate(rows)), schema)

    return _marked(turns, None).mapInArrow(repair, "conv_id long, position long, turn long, role string, text string, edit string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each conversation: what was wrong, the edits, and a hash of the result.

    ``gaps`` counts the missing turn numbers; ``blank``, ``duplicate`` (role and text seen earlier) and ``truncated`` (no closing mark at the
    end) the turns by their first fault; ``illegal`` the neighbours whose roles do not follow each other. Blank and duplicate
    turns are deleted, and a truncated turn that stays adds 1 to ``cost``. ``audit`` holds the letters of the edits and
    ``repaired_sha256`` covers the repaired turns as ``role:text``, joined by line breaks.

    ``turns`` is as in :func:`repaired_turns`. ``conversations`` may name more conversations by ``conv_id``, which are reported as empty
    if they have no turns. A hash covers all texts of a conversation in order, so one task reads them, as a stream.
    """
    bound_text_batches(turns.sparkSession)
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema([*((c, pa.int64()) for c in ("conv_id", *counts)), ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def told(repair: Repair, rows: Iterator[tuple[int | None, str, str, str]]) -> tuple:
        digest, between = hashlib.sha256(), ""
        for _, role, text, _ in rows:
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
        return (repair.conv_id, *(getattr(repair, c) for c in counts), repair.audit, digest.hexdigest())

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batched((told(*own) for own in _repairs(batches)), schema)

    return _marked(turns, conversations).mapInArrow(
        report, f"conv_id long, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string"
    )

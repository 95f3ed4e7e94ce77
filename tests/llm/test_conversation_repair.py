"""Conversation repair against an exhaustive search and on odd rows."""

import hashlib
import itertools
import random
import re

import pytest

from barrelhouse.llm import conversation_repair as cr

GRAMMAR = re.compile("(s?(ua)+)?")


def all_ways(kinds: bytes):
    """Cost, letters and roles of every way to edit the turns, with up to two insertions in each place."""
    choices = []
    for kind in kinds:
        fault, role = divmod(kind, 4)
        own = [(3, "D", "")]
        if fault < cr.BLANK:
            own += [(fault, "K", "suax"[role]), (2 + fault, "R", "u"), (2 + fault, "R", "a")]
        choices += [INSERTS, own]
    for way in itertools.product(*choices, INSERTS):
        yield sum(w[0] for w in way), "".join(w[1] for w in way), "".join(w[2] for w in way)


INSERTS = [(2 * n, "I" * n, "".join(r)) for n in range(3) for r in itertools.product("ua", repeat=n)]


@pytest.mark.parametrize("seed", range(60))
def test_edits_match_an_exhaustive_search(seed):
    chance = random.Random(seed)
    kinds = bytes(chance.choice([0, 1, 2, 3, 1, 2, 5, 6, 9, 14]) for _ in range(seed % 4))
    cost, letters, roles = min(way for way in all_ways(kinds) if GRAMMAR.fullmatch(way[2]))
    assert cr.cheapest_edits(kinds) == (cost, letters)
    told = {cr.SYSTEM: "s", cr.USER: "u", cr.ASSISTANT: "a"}
    assert "".join(told[state] for letter, state in cr.follow(letters, kinds) if letter != "D") == roles


def test_blocks_change_nothing(monkeypatch):
    chance = random.Random(9)
    cases = [bytes(chance.choice([0, 1, 2, 3, 1, 2, 5, 6, 9, 14]) for _ in range(n)) for n in range(60)] + [b"\1" * 50, b"\2" * 51]
    whole = [cr.cheapest_edits(kinds) for kinds in cases]
    for size in (1, 2, 7):
        monkeypatch.setattr(cr, "BLOCK", size)
        assert [cr.cheapest_edits(kinds) for kinds in cases] == whole


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


#: Made-up chat turns for the test.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi! \n"), (1, 2, "assistant", "Hi! \n"),
    (2, None, "user", "No number."), (2, 5, "user", "Then this"), (2, 9, "tool", " \t"),
    (3, 1, None, None), (None, 1, "assistant", "No id."), (None, 0, "user", "Same task."),
]


def test_report_and_turns(spark):
    turns = spark.createDataFrame([(*t, 7, "x") for t in TURNS], "conv_id long, turn int, role string, text string, cost int, key string")
    more = spark.createDataFrame([(1,), (4,), (4,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in cr.repair_report(turns, more).collect()}
    assert found == {
        1: (0, 0, 1, 0, 1, 3, "KKKD", _sha("system:Be kind.\nuser:Hello?\nassistant:Hi! \n")),
        2: (3, 1, 0, 1, 2, 6, "KRD", _sha("user:No number.\nassistant:Then this")),
        3: (0, 1, 0, 0, 0, 3, "D", _sha("")),
        None: (0, 0, 0, 0, 0, 0, "KK", _sha("user:Same task.\nassistant:No id.")),
        4: (0, 0, 0, 0, 0, 0, "", _sha("")),
    }
    rows = sorted((tuple(r) for r in cr.repaired_turns(turns).where("conv_id = 2").collect()), key=lambda r: r[1])
    assert rows == [(2, 0, None, "user", "No number.", "K"), (2, 1, 5, "assistant", "Then this", "R")]


def test_a_long_conversation_and_none(spark):
    n = 20_000
    rows = spark.range(n).selectExpr("1L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Turn ', id, '.') as text")
    (found,) = cr.repair_report(rows.where("id <> 4000")).collect()
    assert (found.gaps, found.illegal, found.cost, len(found.audit)) == (1, 1, 2, n)
    assert cr.repair_report(rows.limit(0)).count() == cr.repaired_turns(rows.limit(0)).count() == 0

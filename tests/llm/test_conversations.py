"""Conversation repair against a brute-force search, on made-up turns."""

import hashlib
import random
import re
from functools import cache

import pytest

from mizan.llm import conversations
from mizan.llm.conversations import repair_conversations, repaired_turns

SCHEMA = "conv_id bigint, turn int, role string, text string"
SPACE = " \t\n\v\f\r"


def brute_force(turns):
    """Every edit of every turn, for short conversations."""
    faults, seen = [], set()
    for role, text in turns:
        bare = text.rstrip(SPACE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(i, roles):
        """Cheapest way on from turn i after the given last roles: cost, audit letters, lines."""
        options = []
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            options.append((0, "", ()))
        moves = []
        if i < len(turns):
            (role, text), late = turns[i], 5 if faults[i] == "truncated" else 0
            moves.append((2, "D", roles, (), i + 1))
            if faults[i] not in ("blank", "duplicate"):
                moves.append((late, "K", roles + (role[:1] or "-"), (f"{role}:{text}",), i + 1))
                moves += [(1 + late, "R", roles + new[0], (f"{new}:{text}",), i + 1) for new in ("user", "assistant")]
        if len(roles) < len(turns) + 3:
            moves += [(5, "I", roles + new[0], (f"{new}:",), i) for new in ("user", "assistant")]
        for cost, letter, new, lines, then in moves:
            if re.fullmatch("s?(ua)*u?", new):
                rest = best(then, new)
                if rest:
                    options.append((cost + rest[0], letter + rest[1], lines + rest[2]))
        return min(options, default=None)

    cost, audit, lines = best(0, "")
    illegal = sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    counts = [faults.count(x) for x in ("blank", "duplicate", "truncated")]
    return (*counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up_conversations():
    """Short random conversations with all kinds of faults."""
    chance = random.Random(5)
    return {n: [(chance.choice(["system", "user", "assistant", "user", "assistant", "tool", "User"]),
                 chance.choice(["Yes.", "No!\n", "so", "", " \v", "Why?", "Ok. and", "é."])) for _ in range(chance.randrange(1, 7))]
            for n in range(300)}


def test_repairs_match_brute_force(spark):
    talks = made_up_conversations()
    rows = [(n, i, role, text) for n, turns in talks.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, SCHEMA)
    found = repair_conversations(turns.repartition(5)).cache()
    got = {r.conv_id: (r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, r.repaired_sha256) for r in found.collect()}
    assert got == {n: brute_force(turns) for n, turns in talks.items()}

    lines = {}
    for row in repaired_turns(turns, found).orderBy("conv_id", "place").collect():
        lines.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    assert {n: hashlib.sha256("\n".join(lines.get(n, [])).encode()).hexdigest() for n in talks} == {n: v[-1] for n, v in got.items()}


def test_odd_rows(spark):
    rows = [(1, None, "user", "Hi."), (1, 3, "assistant", "Hello."), (1, 7, None, None), (1, 7, "user", "Bye."),
            (2, None, "user", "Hi.")]
    ids = spark.createDataFrame([(1,), (2,), (3,), (3,), (None,)], "conv_id bigint")
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA), ids).collect()}
    assert len(found) == 4
    # Turns 3 and 7: three numbers are missing; the turn of nulls is blank and goes first among equal numbers.
    assert (found[1].gaps, found[1].blank, found[1].audit, found[1].cost) == (3, 1, "KKDD", 4)
    assert (found[2].gaps, found[2].audit) == (0, "D")
    for absent in (3, None):
        assert (found[absent].cost, found[absent].audit, found[absent].repaired_sha256) == (0, "", hashlib.sha256(b"").hexdigest())
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("held", [1 << 20, 7])
def test_long_conversation(held, monkeypatch):
    """Turns beyond the held ones come back from the temporary file in order."""
    monkeypatch.setattr(conversations, "HELD_TURNS", held)
    repair = conversations._Repair(1, conversations._Steps())
    for i in range(1000):
        repair.add(i, "user" if i % 2 == 0 else "assistant", f"{i}.", conversations.BLANK if i % 100 == 50 else conversations.SOUND)
    result = repair.result()
    assert len(result[7]) == 1000 and result[7].count("D") == 20 and result[6] == 40

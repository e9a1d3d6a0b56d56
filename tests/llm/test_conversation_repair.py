"""Repairs compared with a search over all edits.  All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from wardline.llm import conversation_repair as repair

TURNS = "conv_id long, turn long, role string, text string"
# User and assistant may begin and the assistant may repeat, so one letter can lead to two states.
LOOSE = repair.RoleGrammar(((1, 2, 3), (-1, 2, -1), (-1, -1, 3), (-1, 2, 2)), (0, 3))


def all_repairs(turns, grammar, limit):
    """(cost, audit) of every valid repair up to a cost; turns are (role, must go, unfinished)."""

    def go(at, state, cost, audit):
        if cost > limit:
            return
        if at == len(turns) and state in grammar.final:
            yield cost, audit
        for letter, role in repair.EDITS:
            if letter == "I":
                following = grammar.follow[state][role]
                if following >= 0:
                    yield from go(at, following, cost + 2, audit + letter)
            elif at < len(turns) and letter == "D":
                yield from go(at + 1, state, cost + 3, audit + letter)
            elif at < len(turns) and not turns[at][1]:
                role = turns[at][0] if letter == "K" else role
                following = grammar.follow[state][role] if role < 3 else -1
                if following >= 0:
                    yield from go(at + 1, following, cost + turns[at][2] + 2 * (letter == "R"), audit + letter)

    return go(0, 0, 0, "")


@pytest.mark.parametrize("grammar", [repair.CHAT, LOOSE])
def test_least_audit_of_the_cheapest_repairs(grammar):
    rnd = random.Random(7)
    talks = [
        [(rnd.randrange(4), rnd.random() < 0.2, rnd.random() < 0.3) for _ in range(rnd.randrange(1, 6))] for _ in range(120)
    ]
    columns = [np.array([turn[i] for talk in talks for turn in talk]) for i in range(3)]
    costs, edits = repair.cheapest_edits(np.array([len(t) for t in talks]), *columns, grammar)
    for talk, cost, own in zip(talks, costs, edits):
        found = int(cost), "".join(repair.EDITS[e][0] for e in own)
        assert found == min(all_repairs(talk, grammar, int(cost)))


def sha(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_faults_costs_and_digests(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 1, "assistant", "Hello."),
        (2, 4, "assistant", "Yes."), (2, None, "system", "Be kind."), (2, 7, "user", " \t"),
        (3, 0, "user", "Well"), (3, 1, "assistant", None),
        (4, 0, None, ""), (None, 0, "user", "Lost."),
    ]
    extra = spark.createDataFrame([(*r, "x") for r in rows], TURNS + ", cost string")
    found = {r.conv_id: tuple(r)[1:] for r in repair.repair_conversations(extra).collect()}
    assert found == {
        1: (0, 0, 1, 0, 1, 3, "KKD", sha("user:Hi.", "assistant:Hello.")),
        2: (2, 1, 0, 0, 1, 5, "KIKD", sha("system:Be kind.", "user:", "assistant:Yes.")),
        3: (0, 1, 0, 1, 0, 6, "DD", sha()),
        4: (0, 1, 0, 0, 0, 3, "D", sha()),
    }
    assert repair.repair_conversations(extra.where("false")).collect() == []


def test_a_long_conversation_spans_batches(spark):
    size = 30_000
    talk = spark.range(size).selectExpr(
        "7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Turn ', id, '.') text"
    )
    own = talk.union(spark.createDataFrame([(8, 0, "user", "Hi."), (8, 1, "user", "You?")], TURNS))
    found = {r.conv_id: r for r in repair.repair_conversations(own).collect()}
    assert (found[7].cost, found[7].audit) == (0, "K" * size)
    lines = [f"{'assistant' if i % 2 else 'user'}:Turn {i}." for i in range(size)]
    assert found[7].repaired_sha256 == sha(*lines)
    turns = repair.repaired_turns(own).where("conv_id = 8").orderBy("turn").collect()
    assert [(t.turn, t.edit, t.role, t.text) for t in turns] == [(0, "K", "user", "Hi."), (1, "R", "assistant", "You?")]

"""Conversation repair, against trying all edits."""

import hashlib
import itertools
import random
import re

import pytest

from mentionscope.llm import conversation_repair
from mentionscope.llm.conversation_repair import judge_conversations, repair_conversations, repaired_digests

SOUND = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, audit string, same string"


def faults(rows):
    seen = set()
    for role, text in rows:
        text = text.strip(" \t\n\v\f\r")
        yield "blank" if not text else "duplicate" if (role, text) in seen else "truncated" if text[-1] not in ".!?" else ""
        seen.add((role, text))


def plain_repair(rows):
    """The cheapest sequence of edits, by trying all with up to three insertions."""
    kinds, best = list(faults(rows)), None
    slots = range(len(rows) + 1)
    for places in itertools.chain.from_iterable(itertools.combinations_with_replacement(slots, n) for n in range(4)):
        for edits in itertools.product("KRD", repeat=len(rows)):
            audit, out, cost = "", [], 2 * len(places)
            for i in slots:
                for _ in range(places.count(i)):
                    audit, out = audit + "I", [*out, (None, "")]
                if i == len(rows):
                    break
                (role, text), edit = rows[i], edits[i]
                audit += edit
                if edit == "D":
                    cost += 3
                elif kinds[i] in ("blank", "duplicate"):
                    cost += 10**6
                else:
                    cost += (edit == "R") * 2 + (kinds[i] == "truncated")
                    out.append((role if edit == "K" else None, text))
            for roles in itertools.product("ua", repeat=sum(r is None for r, _ in out)):
                free = iter(roles)
                named = [({"u": "user", "a": "assistant"}[next(free)] if r is None else r, t) for r, t in out]
                if SOUND.fullmatch("".join(r[:1] or "-" for r, _ in named)) and (best is None or (cost, audit) < best[:2]):
                    best = (cost, audit, named)
    return best


@pytest.fixture()
def conversations():
    """Made-up turns with all faults, unknown roles, missing numbers, gaps and repeated conversations."""
    rng = random.Random(8)
    found = {}
    for conv in range(60):
        rows = [(rng.choice(["system", "user", "assistant", "assistant", "user", "tool", ""]), rng.choice(["Yes.", "No!", "cut", " ", "Why?\n", "So."]))
                for _ in range(rng.randrange(1, 5))]
        found[conv] = found[conv + 100] = rows
    return found


@pytest.mark.parametrize("rounds", [12, 0])
def test_repairs_equal_trying_all_edits(spark, monkeypatch, conversations, rounds):
    monkeypatch.setattr(conversation_repair, "ROUNDS", rounds)
    rows = [(conv, 2 * i, role, text, "x", "x") for conv, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, SCHEMA)
    judged = judge_conversations(turns)
    found = {r.conv_id: r for r in judged.collect()}
    repaired = {}
    for r in sorted(repair_conversations(turns, judged).collect(), key=lambda r: (r.conv_id, r.place)):
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    digests = {r.conv_id: r.repaired_sha256 for r in repaired_digests(turns, judged).collect()}
    assert found.keys() == conversations.keys()
    for conv in range(60):
        given = conversations[conv]
        cost, audit, wanted = plain_repair(given)
        kinds = list(faults(given))
        initials = [r[:1] for r, _ in given]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
        for same in (conv, conv + 100):
            r = found[same]
            assert (r.gaps, r.blank, r.duplicate, r.truncated) == (len(given) - 1, *map(kinds.count, ("blank", "duplicate", "truncated")))
            assert (r.illegal, r.cost, r.audit, repaired.get(same, [])) == (illegal, cost, audit, wanted)
            text = "\n".join(f"{role}:{text}" for role, text in wanted)
            assert digests.get(same) == (hashlib.sha256(text.encode()).hexdigest() if wanted else None)


def test_order_nulls_and_repeated_turns(spark):
    """Made-up turns: numbers out of order, missing values and rows that stand twice."""
    rows = [(1, 2, "assistant", "B."), (1, 1, "user", "A."), (1, 1, "user", "A."), (None, None, None, None), (2, None, "assistant", "D."), (2, None, "user", "C")]
    turns = spark.createDataFrame([(*r, "x", "x") for r in rows], SCHEMA)
    judged = judge_conversations(turns)
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.cost, r.audit) for r in judged.collect()}
    assert found[1] == (0, 0, 1, 0, 3, "KDK")
    assert found[None] == (0, 1, 0, 0, 3, "D")
    assert found[2][:4] == (0, 0, 0, 1)
    kept = [(r.place, r.turn, r.role, r.text) for r in repair_conversations(turns, judged).where("conv_id = 1").collect()]
    assert sorted(kept) == [(1, 1, "user", "A."), (2, 2, "assistant", "B.")]


def test_long_conversation_and_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert judge_conversations(empty).count() == 0 == repair_conversations(empty, judge_conversations(empty)).count()
    turns = spark.range(100_001).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, '.') text")
    row = judge_conversations(turns).first()
    assert (row.gaps, row.cost, len(row.audit), row.audit[-2:]) == (0, 2, 100_002, "KI")

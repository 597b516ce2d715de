"""Conversation repair against a search over all edits; the conversations are made up for the tests."""

import hashlib
import math
import random
from functools import cache

import pytest

from shelfwatch.llm.conversation_repair import repair_conversations, repair_report

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}
TURNS = "conv_id int, turn int, role string, text string"


def cheapest(turns):
    """Least (cost, letters) and the repaired turns, for ``(role, text, fault)`` in order."""
    @cache
    def rest(k, last, added):
        ways = [(0, "", ())] if k == len(turns) and last in ("", "a") else []
        new = [role for role in FOLLOWS[last] if role != "s"]
        if added < 3:
            ways += [(c + 3, "I" + e, (NAMES[r] + ":", *t)) for r in new for c, e, t in [rest(k, r, added + 1)]]
        if k < len(turns):
            role, text, fault = turns[k]
            cost, edits, then = rest(k + 1, last, 0)
            ways.append((cost + 4, "D" + edits, then))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                if role and role[0] in FOLLOWS[last]:
                    ways += [(c + more, "K" + e, (f"{role}:{text}", *t)) for c, e, t in [rest(k + 1, role[0], 0)]]
                ways += [(c + 3 + more, "R" + e, (f"{NAMES[r]}:{text}", *t)) for r in new for c, e, t in [rest(k + 1, r, 0)]]
        return min(ways, default=(math.inf, "", ()))

    return rest(0, "", 0)


def expected(rows):
    rows = sorted(rows, key=lambda r: tuple((x is not None, x) if x is not None else (False,) for x in r[1:]))
    seen, turns = set(), []
    for _, _, role, text in rows:
        shown = (text or "").strip(" \t\n\v\f\r")
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None
        seen.add((role, text))
        turns.append((role, text, fault))
    cost, audit, repaired = cheapest(tuple(turns))
    numbers = [r[1] for r in rows if r[1] is not None]
    roles = [(role or "")[:1] for role, _, _ in turns]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *(sum(t[2] == fault for t in turns) for fault in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
            cost, audit, hashlib.sha256("\n".join(repaired).encode()).hexdigest())


@pytest.mark.parametrize("interval", [1, 3, None])
def test_least_edits(spark, interval):
    rng = random.Random(interval)
    rows = []
    for conv in range(80):
        for turn in range(rng.randrange(1, 12 if conv else 90)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            rows.append((conv, rng.choice([turn, turn, turn, None]), role, rng.choice(["Yes.", f"No {turn}!", f"So {turn}?", "cut", " ", None, "Oui. \n"])))
    rng.shuffle(rows)
    report = repair_report(repair_conversations(spark.createDataFrame(rows, TURNS), interval))
    found = {r["conv_id"]: tuple(r)[1:] for r in report.collect()}
    assert found == {conv: expected([r for r in rows if r[0] == conv]) for conv in {r[0] for r in rows}}


def test_repaired_turns(spark):
    rows = [(1, 0, "assistant", "Hello."), (1, 1, "user", "Well?"), (1, 2, "user", "Well?")]
    table = spark.createDataFrame([(*r, 7, 8) for r in rows], TURNS + ", place int, fault int")
    edits = repair_conversations(table).orderBy("place", "step").collect()
    assert [(r["edit"], r["new_role"], r["new_text"]) for r in edits] == [
        ("I", "user", ""), ("K", "assistant", "Hello."), ("K", "user", "Well?"), ("D", None, None), ("I", "assistant", "")]


def test_one_turn_repeated_very_often(spark):
    rows = [(None, 1, "user", "Again.")] * 3000
    report = repair_report(repair_conversations(spark.createDataFrame(rows, TURNS))).first()
    assert (report["duplicate"], report["cost"], report["audit"]) == (2999, 4 * 2999 + 3, "K" + "D" * 2999 + "I")


def test_no_turns(spark):
    assert repair_report(repair_conversations(spark.createDataFrame([], TURNS))).collect() == []

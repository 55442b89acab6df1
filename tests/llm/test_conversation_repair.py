"""Conversation repair against a plain search over whole strings of edits.

All chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

from adlens.llm.conversation_repair import Repair, Turn, fault_of, repair_audit, repaired_turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string, present string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns: list[Turn]) -> tuple[int, str]:
    """Least (cost, edits), from the last turn back."""
    @lru_cache(maxsize=None)
    def best(at: int, last: str, inserts: int) -> tuple[int, str]:
        ways = []
        if at == len(turns) and last in ("", "a"):
            ways.append((0, ""))
        moves = [(2, "I", role, 0) for role in "ua"] if inserts < 3 else []
        if at < len(turns):
            turn = turns[at]
            moves.append((3, "D", last, 1))
            if turn.fault not in ("blank", "duplicate"):
                stays = int(turn.fault == "truncated")
                moves += [(stays, "K", turn.role[:1], 1), *((2 + stays, "R", role, 1) for role in "ua")]
        for cost, edit, role, used in moves:
            if edit == "D" or role and role in FOLLOWS[last]:
                rest = best(at + used, role, 0 if used else inserts + 1)
                ways.append((cost + rest[0], edit + rest[1]))
        return min(ways) if ways else (1 << 30, "")
    return best(0, "", 0)


def as_turns(rows) -> list[Turn]:
    seen, out = set(), []
    for turn, role, text in rows:
        out.append(Turn(turn, role, text, fault_of(text, (role, text) in seen)))
        seen.add((role, text))
    return out


def random_rows(rng: random.Random, n: int):
    roles = rng.choice([["user", "assistant"], ["user"], ["system", "user", "assistant", "tool", ""], ["assistant", "system"]])
    texts = ["Yes.", "No!", "why", " \t", "", "Maybe?\n", "cut off,"] + [f"Point {i}." for i in range(6)]
    return [(i, rng.choice(roles), rng.choice(texts)) for i in range(n)]


def test_equals_plain_search():
    rng = random.Random(5)
    for trial in range(3000):
        turns, edits = as_turns(random_rows(rng, rng.randrange(12))), []
        repair = Repair(edits.append)
        for turn in turns:
            repair.add(turn)
        cost = repair.finish()
        assert (cost, "".join(e.edit for e in edits)) == cheapest(turns), turns
        initials = "".join(e.role[0] for e in edits if e.role)
        assert initials.removeprefix("s") == "ua" * (len(initials) // 2) and initials != "s"


def test_settled_edits_leave_memory():
    settled = []
    repair = Repair(settled.append)
    for i in range(20_000):
        repair.add(Turn(i, ("user", "assistant")[i % 2], "Yes.", "truncated" if i % 50 == 0 else None))
        assert i + 1 - len(settled) < 10


def test_faults():
    assert [fault_of(t, False) for t in ("", " \t\r\n", "a.", "a. \n", "a", "é", "...", "a ")] == \
        ["blank", "blank", None, None, "truncated", "truncated", None, "truncated"]
    assert fault_of("a.", True) == "duplicate" and fault_of(" ", True) == "blank"


def test_audit_of_odd_conversations(spark):
    rng = random.Random(9)
    rows = [(c, *row, "x") for c in range(60) for row in random_rows(rng, 1 + rng.randrange(9))]
    rows += [(100, None, "user", "Null turn?", "x"), (100, 4, "assistant", None, "x"), (100, 9, None, "Who?", "x")]
    rows += [(101, 0, "user", "word " * 300_000 + ".", "x"), (101, 1, "assistant", "Long.", "x"), (102, None, None, None, "x")]
    conversations = spark.createDataFrame(rows, SCHEMA).drop("present").repartition(3)
    got = {r.conv_id: r for r in repair_audit(conversations).collect()}
    assert set(got) == {r[0] for r in rows}
    kept: dict = {}
    for r in sorted(repaired_turns(conversations).collect(), key=lambda r: (r.conv_id, r.place)):
        kept.setdefault(r.conv_id, []).append(r)
    for conv_id, report in got.items():
        own = sorted((r[1:4] for r in rows if r[0] == conv_id), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or " ", r[2] or " "))
        turns = as_turns([(t, " " if role is None else role, " " if text is None else text) for t, role, text in own])
        assert (report.cost, report.audit) == cheapest(turns)
        assert [report[f] for f in ("blank", "duplicate", "truncated")] == [
            sum(t.fault == f for t in turns) for f in ("blank", "duplicate", "truncated")]
        lines = "\n".join(f"{r.role}:{r.text}" for r in kept[conv_id] if r.role)
        assert report.repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert report.audit == "".join(r.edit for r in kept[conv_id])
    assert (got[100].gaps, got[102].gaps, got[102].audit, got[101].audit) == (4, 0, "D", "KK")


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA).drop("present")
    assert repair_audit(empty).count() == 0 and repaired_turns(empty).count() == 0

"""Conversation repair, against a search through all edits."""

from __future__ import annotations

import random
from functools import lru_cache
from hashlib import sha256

import pytest

from payhist.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def made_up_turns() -> list[tuple]:
    """Short conversations of random turns, many of them faulty, and some odd rows."""
    rng = random.Random(5)
    texts = ["Yes.", "No!", "Why", "", " \n", "Yes.", "So?  ", "é", None]
    roles = ["system", "user", "assistant", "user", "assistant", "User", "", None, "u"]
    rows = [(conv, rng.choice([None, *range(8)]), rng.choice(roles), rng.choice(texts), "clash")
            for conv in range(150) for _ in range(rng.randint(1, 7))]
    good = [(1000, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", None) for i in range(3000)]
    return rows + good + [(1001, 0, "user", "x" * 300_000 + ".", None), (1001, 7, "assistant", "Done.", None)]


def brute_force(turns: list[tuple]) -> dict:
    rows = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for _, t, r, x, _ in turns))
    faults, seen = [], set()
    for _, _, role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))

    @lru_cache(None)
    def best(i: int, last: str, inserts: int) -> tuple:
        """Cost, letters and roles from turn ``i`` on."""
        found = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        steps = []
        if inserts < 3:
            steps += [(5, "I", r, i, (name, "")) for r, name in (("u", "user"), ("a", "assistant"))]
        if i < len(rows):
            _, _, role, text = rows[i]
            cut = 5 if faults[i] == "truncated" else 0
            if faults[i] not in ("blank", "duplicate"):
                steps.append((cut, "K", role[:1], i + 1, (role, text)))
                steps += [(1 + cut, "R", r, i + 1, (name, text)) for r, name in (("u", "user"), ("a", "assistant"))]
            steps.append((2, "D", None, i + 1, None))
        for cost, letter, role, j, turn in steps:
            if role is None or role and role in NEXT[last]:
                rest = best(j, last if role is None else role, inserts + 1 if letter == "I" else 0)
                found.append((cost + rest[0], letter + rest[1], ((turn,) if turn else ()) + rest[2]))
        return min(found, key=lambda f: f[:2]) if found else (10**9, "", ())

    cost, audit, left = best(0, "", 0)
    numbers = {t for known, t, _, _ in rows if known}
    initials = [role[:1] for _, _, role, _ in rows]
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, "cost": cost, "audit": audit,
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
            "repaired_sha256": sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest(), "left": left}


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame(made_up_turns(), SCHEMA).repartition(5)


def test_reports_equal_a_search_through_all_edits(turns):
    found = {r["conv_id"]: r for r in conversation_repair.repair_reports(turns).collect()}
    assert set(found) == {t[0] for t in made_up_turns()}
    for conv, row in found.items():
        if conv != 1000:
            want = brute_force([t for t in made_up_turns() if t[0] == conv])
            assert {k: row[k] for k in want if k != "left"} == {k: v for k, v in want.items() if k != "left"}
    assert (found[1000]["cost"], found[1000]["audit"]) == (0, "K" * 3000)


def test_repaired_turns(turns):
    found = conversation_repair.repaired_turns(turns).orderBy("conv_id", "place").collect()
    for conv in range(150):
        rows = [r for r in found if r["conv_id"] == conv]
        assert [r["place"] for r in rows] == list(range(len(rows)))
        assert tuple((r["role"], r["text"]) for r in rows) == brute_force([t for t in made_up_turns() if t[0] == conv])["left"]


def test_large_conversations_go_to_disk(turns, monkeypatch):
    def repair():
        state = conversation_repair.Conversation(1)
        for i in range(200_000):
            state.add(i, "user" if i % 3 else "assistant", "No.", False)
        state.finish()
        return state.cost, state.audit, sum(1 for _ in state.repaired())

    in_memory = repair()
    monkeypatch.setattr(conversation_repair, "IN_MEMORY", 1000)
    assert repair() == in_memory


def test_conversations_without_turns(spark, turns):
    assert conversation_repair.repair_reports(turns.limit(0)).count() == 0
    ids = spark.createDataFrame([(1,), (5000,), (5000,)], "conv_id long")
    found = {r["conv_id"]: r for r in conversation_repair.with_all_conversations(
        conversation_repair.repair_reports(turns), ids).collect()}
    assert set(found) == {1, 5000}
    assert found[5000][1:] == (0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())

"""Conversation repair against a search of all edits, on small made-up conversations."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from loglift.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, place int, part string"


def expected(rows) -> tuple:
    """What one conversation's report must hold; ``rows`` are (turn, role, text) in order."""
    faults, seen, roles = [], set(), [(role or "")[:1] for _, role, _ in rows]
    for _, role, text in rows:
        last = re.sub(r"[\x20\x09-\x0D]+$", "", text or "")[-1:]
        content = (role or "", text or "")
        faults.append("blank" if not last else "duplicate" if content in seen else "truncated" if last not in ".!?" else "")
        seen.add(content)
    best = {"": (0, "", ())}  # by the roles so far: none, s, u or a
    follows = {"": "u", "s": "u", "u": "a", "a": "u"}

    def offer(states, state, way):
        if state not in states or way[:2] < states[state][:2]:
            states[state] = way

    def inserted(states):
        for _ in range(2):
            for state, (cost, audit, kept) in list(states.items()):
                role = follows[state]
                offer(states, role, (cost + 3, audit + "I", (*kept, ({"u": "user", "a": "assistant"}[role], ""))))
        return states

    for (_, role, text), fault, initial in zip(rows, faults, roles):
        after = {}
        for state, (cost, audit, kept) in inserted(best).items():
            offer(after, state, (cost + 4, audit + "D", kept))
            if fault in ("blank", "duplicate"):
                continue
            cost += 3 * (fault == "truncated")
            if initial == follows[state] or (initial == "s" and not state):
                offer(after, initial, (cost, audit + "K", (*kept, (role, text))))
            new = follows[state]
            offer(after, new, (cost + 3, audit + "R", (*kept, ({"u": "user", "a": "assistant"}[new], text))))
        best = after
    cost, audit, kept = min(way for state, way in inserted(best).items() if state in ("", "a"))
    turns = [turn for turn, _, _ in rows if turn is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    text = "\n".join(f"{role}:{text}" for role, text in kept)
    return (gaps, *[faults.count(f) for f in repair.FAULTS], illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("block", [512, 3])
def test_report_matches_search_of_all_edits(spark, monkeypatch, block):
    monkeypatch.setattr(repair, "BLOCK", block)
    pick, rows = random.Random(block), []
    for conv_id in [None, *range(60)]:
        turn = 0
        for _ in range(pick.randint(1, 40) if conv_id else 8):
            turn += pick.choice([0, 1, 1, 1, 2])
            rows.append((conv_id, pick.choice([turn, turn, turn, None]) if conv_id == 3 else turn,
                         pick.choice(["system", "user", "user", "assistant", "assistant", "tool", None]),
                         pick.choice(["Yes.", "No!", "Why?", "so", "", None, " \n", f"Word {pick.random()}. ", "é" * 300 + "."]), 7, "x"))
    turns = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    found = {row[0]: tuple(row[1:]) for row in repair.repair_report(turns).collect()}
    groups = {}
    for conv_id, turn, role, text, *_ in rows:
        groups.setdefault(conv_id, []).append((turn, role, text))
    order = lambda row: (row[0] is not None, row[0] or 0)
    assert found == {conv_id: expected(sorted(group, key=order)) for conv_id, group in groups.items()}


def test_no_rows_and_sound_conversations_stay(spark):
    assert repair.repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
    sound = [(1, i, role, text, 0, "") for i, (role, text) in enumerate([("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello.")])]
    edits = repair.repair_conversations(spark.createDataFrame(sound, SCHEMA)).orderBy("place").collect()
    assert [(row.edit, row.new_role, row.new_text) for row in edits] == [("K", row[2], row[3]) for row in sound]

"""Conversation repair against trying every edit, on chat turns that the test makes up."""

from __future__ import annotations

import random
import re
from functools import lru_cache

import pytest

from touchcredit.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string, spot long"  # two names clash with results


def _cheapest(turns):
    """Cost, audit and result by trying every edit; turns are (role, text, fault)."""
    fits = {0: "su", 1: "u", 2: "a", 3: "u"}

    @lru_cache(maxsize=None)
    def best(at, place, inserted):
        options = []
        if at == len(turns) and place in (0, 3):
            options.append((0, "", ()))
        step = lambda role: {"s": 1, "u": 2, "a": 3}[role]
        role = "assistant" if place == 2 else "user"

        def go(cost, letter, turn, rest):
            options.append((cost + rest[0], letter + rest[1], turn + rest[2]))

        if inserted < 3:
            go(5, "I", ((role, ""),), best(at, step(role[0]), inserted + 1))
        if at < len(turns):
            own, text, fault = turns[at]
            go(2, "D", (), best(at + 1, place, 0))
            if fault not in ("blank", "duplicate"):
                cut = 5 * (fault == "truncated")
                if own[:1] in fits[place]:
                    go(cut, "K", ((own, text),), best(at + 1, step(own[:1]), 0))
                go(cut + 1, "R", ((role, text),), best(at + 1, step(role[0]), 0))
        return min(options, default=(10**6, "", ()), key=lambda o: o[:2])

    return best(0, 0, 0)


def _expected(rows):
    seen, judged = set(), []
    key = lambda r: (r[1] is not None, r[1] or 0, r[2], r[3])
    for _, turn, role, text, *_ in sorted(rows, key=key):
        last = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last[-1] not in ".!?" else None
        seen.add((role, text))
        judged.append((role, text, fault))
    numbers = [r[1] for r in rows if r[1] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
    cost, audit, result = _cheapest(tuple(judged))
    return (gaps, *[sum(f == k for *_, f in judged) for k in conversation_repair.FAULTS], illegal, cost, audit), list(result)


@pytest.mark.parametrize("chunk", [3, 10_000])
def test_repairs_are_the_cheapest_with_the_least_audit(spark, monkeypatch, chunk):
    monkeypatch.setattr(conversation_repair, "CHUNK_TURNS", chunk)
    draw = random.Random(chunk)
    roles, texts = ["system", "user", "assistant", "user", "assistant", " ", "tool"], ["Hi.", "So?", "Ok", "no! ", " \t", "", "é.", "日本", "x.\n", "a.b"]
    conversations = {}
    for conv in range(120):
        size = draw.choice([1, 2, 3, 5, 8, 20])
        kinds = "user assistant".split() if conv % 3 else roles
        conversations[conv] = [(conv, draw.choice([i, i, i + 1, None]), kinds[i % 2] if conv % 3 and draw.random() < 0.9 else draw.choice(roles),
                                f"{i}." if conv % 2 and draw.random() < 0.8 else draw.choice(texts), "x", 1) for i in range(size)]
    rows = [r for c in conversations.values() for r in c]
    draw.shuffle(rows)
    repaired, report = conversation_repair.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3))
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    turns = {}
    for r in repaired.orderBy("conv_id", "spot", "part").collect():
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    for conv, given in conversations.items():
        expected, result = _expected(given)
        assert (conv, found[conv]) == (conv, expected)
        assert turns.get(conv, []) == result


def test_one_conversation_may_hold_most_turns(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "CHUNK_TURNS", 500)
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"{i}.", None, None) for i in range(4001)] + [(2, 0, "user", "a.", None, None)]
    _, report = conversation_repair.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(8))
    found = {r.conv_id: (r.cost, r.audit) for r in report.collect()}
    assert found == {1: (2, "K" * 4000 + "D"), 2: (2, "D")}


def test_nulls_and_empty_tables(spark):
    rows = [(None, None, None, None, None, None), (None, 1, "user", "a.", None, None), (None, 2, None, "b.", None, None)]
    repaired, report = conversation_repair.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    assert [tuple(r) for r in report.collect()] == [(None, 0, 1, 0, 0, 2, 3, "DKR")]
    assert [(r.role, r.text) for r in repaired.orderBy("spot", "part").collect()] == [("user", "a."), ("assistant", "b.")]
    repaired, report = conversation_repair.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert repaired.count() == report.count() == 0

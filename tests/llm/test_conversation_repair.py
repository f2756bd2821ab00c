"""Conversation repair against a search over all edits.  All turns here are made up for the test."""

import hashlib
import heapq
import itertools
import os
import random

from reelhouse.llm.conversation_repair import repair_conversations, repair_report

GRAMMAR = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """Cost, edits and repaired lines of (role, text, fault) turns, by uniform-cost search."""
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, i, state, lines = heapq.heappop(heap)
        if i == len(turns) and state in ("", "a"):
            return cost, edits, "\n".join(lines)
        if (i, state) in seen:
            continue
        seen.add((i, state))
        for role in ("user", "assistant"):
            if role[0] in GRAMMAR[state]:
                heapq.heappush(heap, (cost + 2, edits + "I", i, role[0], (*lines, f"{role}:")))
        if i < len(turns):
            role, text, fault = turns[i]
            heapq.heappush(heap, (cost + 3, edits + "D", i + 1, state, lines))
            if fault in ("blank", "duplicate"):
                continue
            late = fault == "truncated"
            if role[:1] and role[:1] in GRAMMAR[state]:
                heapq.heappush(heap, (cost + late, edits + "K", i + 1, role[0], (*lines, f"{role}:{text}")))
            for new in ("user", "assistant"):
                if new[0] in GRAMMAR[state]:
                    heapq.heappush(heap, (cost + 2 + late, edits + "R", i + 1, new[0], (*lines, f"{new}:{text}")))
    raise AssertionError


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "", r[2] is not None, r[2] or ""))
    seen, turns = set(), []
    for _, role, text in rows:
        bare = (text or "").strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        turns.append((role or "", text, fault))
    cost, audit, lines = cheapest(turns)
    numbers = sorted({t for t, _, _ in rows if t is not None})
    faults = [f for _, _, f in turns]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
    return (
        numbers[-1] - numbers[0] + 1 - len(numbers) if numbers else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        illegal,
        cost,
        audit,
        hashlib.sha256(lines.encode()).hexdigest(),
    )


def test_repairs_are_cheapest_and_least(spark):
    spark.sparkContext.environment.setdefault("PYTHONPATH", os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
    draw = random.Random(3)
    conversations = {}
    for conv in range(400):
        rows = []
        for turn in range(draw.randint(1, 9)):
            role = draw.choice(["system", "user", "assistant", "user", "assistant", "tool", None, ""])
            text = draw.choice(["Yes.", "No!", "and then", "", " \n", None, f"Fine {turn}?", "x" * 5000 + "."])
            rows.append((draw.choice([turn, turn * 2, None]), role, text))
        conversations[conv] = rows
    conversations[None] = [(0, "user", "Hello."), (1, "user", "Hello."), (5, "assistant", "Good\xa0")]
    conversations[9999] = [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(3001)]
    flat = [(c, t, r, x, "extra") for c, rows in conversations.items() for t, r, x in rows]
    table = spark.createDataFrame(flat, "conv_id long, turn long, role string, text string, place string").repartition(5)
    absent = spark.createDataFrame([(7777,)], "conv_id long")
    report = repair_report(repair_conversations(table), table.select("conv_id").unionByName(absent)).collect()
    got = {r["conv_id"]: tuple(r)[1:] for r in report}
    assert len(report) == len(conversations) + 1
    assert got.pop(7777) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got.pop(9999)[-3:-1] == (2, "K" * 3001 + "I")
    for conv, found in got.items():
        assert found == expected(conversations[conv]), conversations[conv]


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_report(repair_conversations(empty), empty).count() == 0

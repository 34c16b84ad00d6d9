"""Conversation repair against a search through all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from tradeflow.llm.conversations import repair_conversations

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def plain_repair(turns):
    """Cheapest edits by Dijkstra's algorithm; of equally cheap ones those least in ASCII come first."""
    seen, faults = set(), []
    for _, role, text in turns:
        said = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not said else "duplicate" if (role, text) in seen
                      else "" if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, end, lines = heapq.heappop(heap)
        if (at, end) in done:
            continue
        done.add((at, end))
        if at == len(turns) and end in ("", "a"):
            break
        for kind, name in NAMES.items():
            if kind in FOLLOWS[end]:
                heapq.heappush(heap, (cost + 3, audit + "I", at, kind, (*lines, f"{name}:")))
        if at == len(turns):
            continue
        _, role, text = turns[at]
        heapq.heappush(heap, (cost + 4, audit + "D", at + 1, end, lines))
        if faults[at] in ("", "truncated"):
            more = 3 if faults[at] else 0
            if role[:1] and role[0] in FOLLOWS[end]:
                heapq.heappush(heap, (cost + more, audit + "K", at + 1, role[0], (*lines, f"{role}:{text}")))
            for kind, name in NAMES.items():
                if kind in FOLLOWS[end]:
                    heapq.heappush(heap, (cost + 3 + more, audit + "R", at + 1, kind, (*lines, f"{name}:{text}")))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(seed, conversations, most):
    """Made-up conversations with every fault, nulls and numbers that repeat or are missing."""
    draw = random.Random(seed)
    texts = ["Hello.", "Hm?", "no end", "", " \n", "Yes!", "é", None]
    rows = []
    for conv in range(conversations):
        for turn in range(draw.randint(1, most)):
            role = draw.choice(["user", "assistant"] * 5 + ["system", "tool", "", "User", None])
            text = f"{draw.random()}{draw.choice('.. x')}" if draw.random() < 0.8 else draw.choice(texts)
            rows.append((conv or None, draw.choice([turn] * 9 + [turn + 1, None]), role, text, "x"))
    return rows


def in_order(rows):
    by_conv = {}
    for conv, turn, role, text, _ in rows:
        by_conv.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))
    for turns in by_conv.values():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], hashlib.md5(t[2].encode()).hexdigest()))
    return by_conv


SCHEMA = "conv_id long, turn int, role string, text string, cost string"


@pytest.mark.parametrize("batch", [10000, 6])
def test_repairs_are_cheapest(spark, batch):
    """With six turns in a batch, most conversations are split over many chunks."""
    rows = made_up(batch, 60, 30) + [(77, i, "user" if i % 2 else "assistant", f"{i}{'.' if i % 5 else ''}", "")
                                     for i in range(400)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert {r.conv_id: tuple(r)[1:] for r in found} == {c: plain_repair(t) for c, t in in_order(rows).items()}


def test_costs_that_never_settle(spark):
    """Turns best deleted tell nothing about what follows, so costs pass through one chunk after another."""
    rows = [(1, i, "system", f"{i} unfinished", "") for i in range(60)] + [(1, 60, "assistant", "Done.", "")]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    try:
        found = repair_conversations(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert [tuple(r)[1:] for r in found] == [plain_repair(in_order(rows)[1])]


def test_no_rows(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0

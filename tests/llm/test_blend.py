"""Mixing sources: targets, whole copies, and words near the targets."""

from __future__ import annotations

import re
from collections import defaultdict

from tradeflow.llm.blend import mix_sources

from .conftest import ODD_TEXTS


def plain_targets(sizes, weights, share, most):
    """Share by weight, cap, and share the excess again until nothing lies above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target = dict.fromkeys(order, 0.0)
    left, open_ = share * sum(sizes.values()), set(order)
    while left > 1e-6 and open_:
        whole = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / whole
        left = 0.0
        for s in list(open_):
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                open_.discard(s)
    return target


def test_words_of_each_source_come_near_its_target(spark):
    # Made-up documents: four sources of very different size, one of them without a name.
    rows = [(i, "w " * (1 + i * i % 97) if i % 50 else "long " * 1500, ["a", "b", None, "é"][min(i % 7, 3)])
            for i in range(1, 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    source = {i: s for i, _, s in rows}
    sizes, taken, longest = defaultdict(int), defaultdict(int), {i: len(t.split()) for i, t, _ in rows}
    for i, _, s in rows:
        sizes[s] += longest[i]
    found = mix_sources(docs, (5, 2, 1), 1.5, 2).collect()
    targets = plain_targets(sizes, (5, 2, 1), 1.5, 2)
    assert sorted(r.doc_id for r in found) == sorted(source)
    for r in found:
        s = source[r.doc_id]
        assert (r.size, r.source_size) == (longest[r.doc_id], sizes[s])
        assert abs(r.target - targets[s]) < 1e-3
        due = targets[s] / sizes[s]
        assert r.taken % r.size == 0 and (abs(r.taken / r.size - due) < 1 or r.taken == due * r.size)
        taken[s] += r.taken
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= 2 * sizes[s] / sum(v == s for v in source.values())
    again = mix_sources(docs.repartition(3, "text"), (5, 2, 1), 1.5, 2).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, found))


def test_every_document_has_the_same_chance(spark):
    """Over many sources with the same target share, long and short documents are taken equally often."""
    rows = [(100 * s + i, "w " * (200 if i < 5 else 20), f"s{s}") for s in range(300) for i in range(25)]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), share=0.3).collect()
    for size in (20, 200):
        share = [r.taken / r.size for r in found if r.size == size]
        assert abs(sum(share) / len(share) - 0.3) < 0.04


def test_odd_rows(odd_docs, spark):
    found = mix_sources(odd_docs.withColumnRenamed("start", "source").withColumnRenamed("score", "size"), share=0.5).collect()
    words = [(i, len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))) for i, t in ODD_TEXTS]
    assert sorted((r.doc_id or 0, r.size) for r in found) == sorted((i or 0, n) for i, n in words)
    assert all(r.taken in (0, r.size) for r in found)
    empty = odd_docs.withColumnRenamed("start", "source").limit(0)
    assert mix_sources(empty).count() == 0
    blank = spark.createDataFrame([(1, None, None), (2, "", "a")], "doc_id long, text string, source string")
    assert [r.taken for r in mix_sources(blank).collect()] == [0, 0]
    # A thousand rows that are all equal are rounded one by one.
    same = spark.createDataFrame([(1, "one two", "a")] * 1000, "doc_id long, text string, source string")
    assert sum(r.taken for r in mix_sources(same, share=0.25).collect()) == 500

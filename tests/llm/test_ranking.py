"""Ranked search against scores computed one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from tradeflow.llm import ranking

from .conftest import ODD_TEXTS

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def plain_search(docs, items, top=10):
    counted = [(i, terms(t)) for i, t in docs]
    known = sum(1 for _, c in counted if c)
    length = sum(c.total() for _, c in counted)
    holders = Counter(w for _, c in counted for w in c)
    found = []
    for item, text in items:
        scores = []
        for i, c in counted:
            score = 0
            for w in terms(text):
                if c[w]:
                    weight = math.floor(1000 * math.log((2 * known + 2) / (2 * holders[w] + 1)))
                    score += weight * (10**9 * c[w] // (1000 * c[w] + 8 * (10 + 90 * c.total() * known // length)))
            if score > 0:
                scores.append((-score, i is None, i or 0))
        found += [(item, place + 1, None if unknown else i, -s)
                  for place, (s, unknown, i) in enumerate(sorted(scores)[:top])]
    return found


def as_rows(found):
    return sorted(map(tuple, found.collect()), key=repr)


def test_scores_ranks_and_ties(spark, monkeypatch):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["Straße", "É", "x-y"]
    docs = [(i, " ".join(draw.choices(words, k=draw.randint(0, 60)))) for i in range(300)]
    docs += [(1000 + i, docs[7][1]) for i in range(40)]
    items = [(i, " ".join(draw.sample(words, 12))) for i in range(30)] + [(98, docs[7][1]), (99, "nowhere to be found")]
    tables = (spark.createDataFrame(docs, "doc_id long, text string").repartition(4),
              spark.createDataFrame(items, "item_id long, text string"))
    expected = sorted(plain_search(docs, items), key=repr)
    assert as_rows(ranking.search(*tables)) == expected
    # Smaller blocks and tiles of either side change nothing.
    monkeypatch.setattr(ranking, "BLOCK_ITEMS", 11)
    assert as_rows(ranking.search(*tables)) == expected


def test_tiles_of_terms_add_up(monkeypatch):
    import numpy as np
    import pyarrow as pa
    draw = np.random.default_rng(2)
    held = [np.sort(draw.choice(50, 20, replace=False)).astype(np.int32) for _ in range(9)]
    tile = pa.RecordBatch.from_pydict({
        "doc_id": list(range(9)), "size": [20] * 9, "terms": [h.tobytes() for h in held],
        "times": [np.ones(20, np.int32).tobytes()] * 9})
    weights = draw.integers(0, 9000, (50, 4)).astype(float)
    whole = ranking.tile_scores(tile, weights, 4096, 9, 180)
    assert (whole == ranking.tile_scores(tile, weights, 7, 9, 180)).all()


def test_long_texts_are_counted_in_slices(monkeypatch):
    text = ("Ab c1 " * 50 + "x" * 90 + " é,").encode()
    whole = ranking.count_terms(text)
    monkeypatch.setattr(ranking, "SLICE", 16)
    assert ranking.count_terms(text) == whole == {b"ab": 50, b"c1": 50, b"x" * 90: 1, "é".encode(): 1}


def test_odd_rows(odd_docs, spark):
    items = [(1, "the cat"), (2, None), (3, "WORD one"), (3, "WORD one"), (None, "id here")]
    table = spark.createDataFrame([(i, t, 5) for i, t in items], "item_id long, text string, doc_id int")
    found = as_rows(ranking.search(odd_docs, table))
    assert found == sorted(plain_search(ODD_TEXTS, [items[0], *items[2:3], items[4]]), key=repr)
    assert ranking.search(odd_docs.limit(0), table).count() == 0
    assert ranking.search(odd_docs, table.limit(0)).count() == 0

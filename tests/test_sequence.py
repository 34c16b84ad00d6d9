"""The per-key "latest earlier value" against a brute-force scan, with one hot key."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tradeflow.functions.ids import assign_ids
from tradeflow.functions.sequence import last_earlier, running_extremes


def brute_force(rows):
    out = {}
    for key, order, a, b in rows:
        earlier = sorted((o, x, y) for k, o, x, y in rows if k == key and o < order)
        last_a = next((x for o, x, y in reversed(earlier) if x is not None), None)
        last_b = next((y for o, x, y in reversed(earlier) if y is not None), None)
        out[order] = (last_a, last_b)
    return out


@pytest.mark.parametrize("range_rows", [50, 1 << 20])
def test_last_earlier_equals_a_scan_per_key(spark, range_rows):
    # Made-up feed: key "hot" holds most rows, so with small ranges it spans many of them.
    rng = random.Random(7)
    rows = []
    for order in rng.sample(range(1, 5000), 600):
        key = "hot" if rng.random() < 0.7 else rng.choice(["a", "b", "c"])
        a = rng.choice([None, None, "add", "delete"])
        b = rng.choice([None, None, None, order * 10])
        rows.append((key, order, a, b))
    df = spark.createDataFrame(rows, "k string, o bigint, a string, b bigint").repartition(3)
    got = {r.o: (r.last_a, r.last_b)
           for r in last_earlier(df, "k", "o", {"last_a": "a", "last_b": "b"}, range_rows=range_rows).collect()}
    assert got == brute_force(rows)


@pytest.mark.parametrize("range_rows", [50, 1 << 20])
def test_running_extremes_equal_a_scan_per_key(spark, range_rows):
    # Made-up changes, most of them to one key.
    rng = random.Random(8)
    rows = [("hot" if rng.random() < 0.7 else rng.choice("abc"), o, rng.randint(-9, 9)) for o in rng.sample(range(5000), 600)]
    sums = {}
    for key, _, value in sorted(rows, key=lambda r: r[1]):
        sums.setdefault(key, [0]).append(sums[key][-1] + value if key in sums else value)
    found = running_extremes(spark.createDataFrame(rows, "k string, o long, v long").repartition(3), "k", "o", "v", range_rows)
    assert {r.k: (r.highest, r.lowest) for r in found.collect()} == {k: (max(s[1:]), min(s[1:])) for k, s in sums.items()}


def test_no_rows_get_no_ids(spark):
    none = spark.range(0).withColumnRenamed("id", "request_id")
    found = assign_ids(none, F.lit(7), "new_id")
    assert found.columns == ["request_id", "new_id"] and found.count() == 0

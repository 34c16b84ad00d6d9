"""All feeds on one timeline against a replay of one request at a time in plain Python."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal

import pytest

from tradeflow.functions.ids import number_in_order
from tradeflow.functions.sequence import sum_earlier
from tradeflow.plans.timeline import FEED_ORDER, replay_all_requests
from tradeflow.sources.tables import load_shop

NOW = datetime(2025, 2, 1)
STATUSES = {s.lower(): s for s in ("Pending", "Paid", "Cancelled", "Shipped", "Completed")}
MOST = Decimal("99999999.99")


def test_numbers_and_sums_in_order(spark):
    rows = [(i % 3, (i * 7919) % 500 // 2, i % 11 or None) for i in range(2000)]
    df = spark.createDataFrame(rows, "k int, o int, v int").repartition(7)
    for r in sum_earlier(df, "k", "o", "v", "before", range_rows=90).distinct().collect():
        assert r.before == sum(v or 0 for k, o, v in rows if k == r.k and o < r.o)
    placed = sorted(map(tuple, number_in_order(df, ["o", "v", "k"], "place").collect()), key=lambda r: r[3])
    assert [r[3] for r in placed] == list(range(1, 2001))
    assert [r[:3] for r in placed] == sorted(rows, key=lambda r: (r[1], r[2] or 0, r[0]))

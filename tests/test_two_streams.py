"""Jobs over orders and payments that stream in side by side."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta
from decimal import Decimal

from tradeflow.model import SHOP_SCHEMAS
from tradeflow.streaming import alerts, matching

from conftest import rows_of, same_rows, sql_rows

NOW = datetime(2025, 2, 1)


class Feeds:
    """Both tables cut into files, which are delivered bit by bit."""

    def __init__(self, spark, folder, parts):
        self.dirs = {name: tempfile.mkdtemp(prefix=f"{name}-") for name in ("shop_orders", "payments")}
        self.files = {}
        for name in self.dirs:
            out = os.path.join(tempfile.mkdtemp(prefix="cut-"), name)
            spark.read.parquet(os.path.join(folder, f"{name}.parquet")).repartition(parts).write.parquet(out)
            self.files[name] = sorted(os.path.join(out, f) for f in os.listdir(out) if f.endswith(".parquet"))

    def deliver(self, name, count):
        for _ in range(count):
            path = self.files[name].pop()
            os.link(path, os.path.join(self.dirs[name], os.path.basename(path)))


# Payments first, then orders first, so that both have to wait for the other.
DELIVERIES = [("payments", 1), ("shop_orders", 2), ("payments", 1)]


def test_matches_equal_sql_in_any_order(spark, odd_dir):
    feeds, root = Feeds(spark, odd_dir, 2), tempfile.mkdtemp(prefix="matching-")
    sizes = []
    for delivery in DELIVERIES:
        feeds.deliver(*delivery)
        found = matching.streaming_payment_matching(spark, feeds.dirs["shop_orders"], feeds.dirs["payments"], root, 1)
        sizes.append({r[0]: r[1] for r in found.groupBy("match_state").count().collect()})
    assert set(sizes[0]) == {"no_order"} and sizes[1]["no_payment"] > sizes[2]["no_payment"]
    assert same_rows(rows_of(found), sql_rows(odd_dir, matching.PAYMENT_MATCHING_SQL))


def test_alerts_equal_sql_in_any_order(spark, odd_dir):
    feeds, root = Feeds(spark, odd_dir, 2), tempfile.mkdtemp(prefix="alerts-")
    for delivery in DELIVERIES:
        feeds.deliver(*delivery)
        found = alerts.unpaid_order_alerts(spark, feeds.dirs["shop_orders"], feeds.dirs["payments"], root, NOW, 1)
    assert same_rows(rows_of(found), sql_rows(odd_dir, alerts.UNPAID_ORDER_ALERTS_SQL))


def test_alerts_are_raised_by_time_and_withdrawn_by_late_news(spark):
    """Made-up orders: 1 unpaid, 2 paid late, 3 paid in time but heard of late."""
    placed, root = datetime(2025, 1, 1), tempfile.mkdtemp(prefix="alerts-")
    dirs = {name: tempfile.mkdtemp(prefix=f"{name}-") for name in ("shop_orders", "payments")}

    def deliver(name, rows):
        spark.createDataFrame(rows, SHOP_SCHEMAS[name]).coalesce(1).write.mode("append").parquet(dirs[name])

    def standing(hours):
        now = placed + timedelta(hours=hours)
        found = alerts.unpaid_order_alerts(spark, dirs["shop_orders"], dirs["payments"], root, now)
        return sorted(r.order_id for r in found.collect())

    deliver("shop_orders", [(n, 1, "Pending", placed, Decimal(n)) for n in (1, 2, 3)])
    deliver("payments", [(2, "Card", Decimal(2), "Paid", placed + timedelta(hours=30))])
    assert standing(23) == []
    assert standing(24) == [1, 2, 3]
    assert standing(24) == [1, 2, 3]
    deliver("payments", [(3, "Card", Decimal(3), "Paid", placed + timedelta(hours=24))])
    assert standing(48) == [1, 2]
    job = alerts.UnpaidOrderAlerts(spark, root)
    log = job.log.read("log", alerts.LOG).select("order_id", "change")
    assert sorted(tuple(r) for r in log.collect()) == [(1, 1), (2, 1), (3, -1), (3, 1)]

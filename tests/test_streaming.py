"""Streaming jobs: several micro-batches and a restart give the batch jobs' results."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tradeflow.operators import orders
from tradeflow.sources.tables import load_feed, load_shop
from tradeflow.streaming import checkout, payments, status

from conftest import duck, normalise, same_rows

NOW = datetime(2025, 2, 1)


def split_table(folder: str, name: str, parts: int) -> tuple[str, list[str]]:
    """Copy a table into ``parts`` files (rows in stored order) under a new folder; returns (dir, files)."""
    table = pq.read_table(os.path.join(folder, f"{name}.parquet"))
    out = tempfile.mkdtemp(prefix=f"stream-{name}-")
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return out, files


@pytest.fixture()
def small(small_dir):
    return small_dir


def outcome(row):
    return row["request_id"], row["total_amount"], row["error_number"], row["reason"]


def run_in_two_phases(files, run):
    """Feed the first half of the files, stop, then feed the rest to the same stream state."""
    src = tempfile.mkdtemp(prefix="stream-src-")
    half = len(files) // 2
    for path in files[:half]:
        os.link(path, os.path.join(src, os.path.basename(path)))
    run(src, False)
    for path in files[half:]:
        os.link(path, os.path.join(src, os.path.basename(path)))
    return run(src, True)


def test_split_baskets_match_the_batch_checkout_and_keep_their_order_ids(spark, odd_dir):
    """Lines dealt over three files at random, so that most baskets are decided more than once."""
    shop = load_shop(spark, odd_dir)
    table = pq.read_table(os.path.join(odd_dir, "checkout_lines.parquet"))
    files, out = [], tempfile.mkdtemp(prefix="stream-lines-")
    for i in range(3):
        files.append(os.path.join(out, f"part-{i}.parquet"))
        pq.write_table(table.take([r for r in range(table.num_rows) if r * 7919 % 3 == i]), files[-1])
    root, runs = tempfile.mkdtemp(prefix="stream-root-"), []

    def run(src, _final):
        runs.append({r["request_id"]: r for r in checkout.streaming_checkout(
            spark, shop, src, root, NOW, max_files_per_trigger=1).collect()})

    run_in_two_phases(files, run)
    first, last = runs
    lines = load_feed(spark, odd_dir, "checkout_lines")
    want = orders.place_orders(shop, lines, NOW)
    assert sorted(map(outcome, last.values()), key=str) == sorted(map(outcome, want.applied.collect()), key=str)
    ids = [r["new_order_id"] for r in last.values() if r["new_order_id"] is not None]
    assert len(ids) == len(set(ids)) and min(ids) > shop.shop_orders.agg(F.max("order_id")).first()[0]
    both = [i for i in first if first[i]["new_order_id"] and last[i]["new_order_id"]]
    assert both and all(first[i]["new_order_id"] == last[i]["new_order_id"] for i in both)

    job = checkout.CheckoutStream(spark, shop, root, NOW)
    for name in ("shop_orders", "order_items", "payments"):
        added = want.shop.table(name).count() - shop.table(name).count()
        assert job.new_rows(name).count() == added > 0
    headers = {r["order_id"]: r["total_amount"] for r in job.new_rows("shop_orders").collect()}
    assert headers == {r["new_order_id"]: r["total_amount"] for r in last.values() if r["new_order_id"]}


def test_streaming_status_updates_match_batch(spark, small):
    shop = load_shop(spark, small)
    _, files = split_table(small, "status_requests", 5)
    root = tempfile.mkdtemp(prefix="stream-root-")

    def run(src, _final):
        return status.streaming_status_updates(spark, shop.shop_orders, src, root, max_files_per_trigger=1)

    job = run_in_two_phases(files, run)
    change = orders.update_order_statuses(shop, load_feed(spark, small, "status_requests"))
    want = (change.applied.where(F.col("error_number").isNull())
            .groupBy("order_id").agg(F.max_by("status", "request_id").alias("status")))
    assert same_rows([tuple(r) for r in job.statuses().collect()], [tuple(r) for r in want.collect()])
    assert job.refused().count() == change.rejected.count()


HOURLY_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, paid_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, paid_at) + INTERVAL 1 HOUR AS window_end,
       CAST(sum(amount) AS DECIMAL(20,2)), CAST(count(*) AS BIGINT)
FROM payments WHERE payment_status = 'Paid' AND paid_at IS NOT NULL GROUP BY 1, 2
"""


def test_hourly_stream_covers_every_paid_row(spark, small):
    _, files = split_table(small, "payments", 4)
    root = tempfile.mkdtemp(prefix="stream-root-")

    def run(src, drain):
        return payments.hourly_paid_amount_stream(spark, src, root, max_files_per_trigger=1, drain=drain)

    got = run_in_two_phases(files, run)
    want = [tuple(map(normalise, r)) for r in duck(small).execute(HOURLY_SQL).fetchall()]
    assert same_rows([tuple(map(normalise, r)) for r in got.collect()], want)


def test_hourly_stream_counts_rows_that_arrive_after_their_window_closed(spark, small):
    # The payments are fed newest first, so every later file is far behind the watermark.
    table = pq.read_table(os.path.join(small, "payments.parquet"))
    table = table.take(pc.sort_indices(table, sort_keys=[("paid_at", "descending")]))
    out = tempfile.mkdtemp(prefix="stream-late-")
    step = -(-table.num_rows // 4)
    files = []
    for i in range(4):
        path = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    root = tempfile.mkdtemp(prefix="stream-root-")
    stream = payments.HourlyStream(spark, root, "6 hours")

    def run(src, drain):
        return payments.hourly_paid_amount_stream(spark, src, root, max_files_per_trigger=1, drain=drain)

    got = run_in_two_phases(files, run)
    want = [tuple(map(normalise, r)) for r in duck(small).execute(HOURLY_SQL).fetchall()]
    assert same_rows([tuple(map(normalise, r)) for r in got.collect()], want)
    declared = stream.declared()
    assert declared.count() == declared.select("window_start").distinct().count() == len(want)

"""The status stream as a job: what it writes, and that it resumes."""

from __future__ import annotations

from tradeflow.plans import jobs

from conftest import rows_of, same_rows


def test_writes_orders_and_resumes(spark, small_dir, tmp_path):
    root = str(tmp_path / "stream")
    first = rows_of(jobs.streaming_status_updates(spark, small_dir, root))
    assert first and same_rows(first, rows_of(jobs.streaming_status_updates(spark, small_dir, root)))
    written = max(d.name for d in spark.catalog.listDatabases() if d.name.startswith("tf_streamed_statuses"))
    orders = dict(rows_of(spark.table(f"{written}.shop_orders").select("order_id", "status")))
    assert all(orders[order] == status for order, status in first)
    assert len(orders) == jobs.load_shop(spark, small_dir).shop_orders.count()

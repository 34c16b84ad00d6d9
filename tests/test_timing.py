"""Price periods, time to payment and active buyers; and changes that write new rows only."""

from __future__ import annotations

import os
from datetime import date, timedelta

import pytest

from tradeflow.operators import timing
from tradeflow.plans import jobs, output
from tradeflow.sources.tables import load_shop

from conftest import rows_of, same_rows, sql_rows


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [(jobs.price_periods, timing.PRICE_PERIODS_SQL),
                                      (jobs.time_to_payment, timing.TIME_TO_PAYMENT_SQL)])
def test_equals_sql(spark, which, job, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert same_rows(rows_of(job(spark, folder)), sql_rows(folder, sql))


def test_buyers_of_any_period(spark, small_dir):
    orders = load_shop(spark, small_dir).shop_orders
    bought = [(r.order_date.date(), r.customer_id) for r in orders.collect()]
    first, last = min(bought)[0], max(bought)[0]

    def exact(start, end):
        return len({c for d, c in bought if start <= d <= end})

    def near(found, wanted):
        return abs(found - wanted) <= max(1, 0.05 * wanted)

    rows = jobs.active_buyers(spark, small_dir).collect()
    assert sorted(r.day for r in rows) == [first + timedelta(days=n) for n in range((last - first).days + 1)]
    checks = [near(r[i], exact(r.day - timedelta(days=n - 1), r.day)) for r in rows for i, n in ((1, 1), (2, 7), (3, 30))]
    assert sum(checks) >= 0.99 * len(checks)
    summaries = timing.daily_buyers(orders)
    for start, end in ((date(2023, 3, 5), date(2023, 8, 1)), (first, last)):
        assert near(timing.buyers_between(summaries, start, end), exact(start, end))
    assert timing.buyers_between(summaries, date(1999, 1, 1), date(1999, 2, 1)) == 0
    assert timing.active_buyers(summaries.limit(0)).count() == 0


def test_inserts_write_new_rows_only(spark, small_dir):
    before = {d.name for d in spark.catalog.listDatabases()}
    jobs.seed_orders(spark, small_dir)
    database, = {d.name for d in spark.catalog.listDatabases()} - before
    shop = load_shop(spark, small_dir)
    for name in ("shop_orders", "order_items", "payments"):
        assert spark.table(f"{database}.{name}_added").count() == 30
        whole = spark.table(f"{database}.{name}")
        assert whole.schema.simpleString() == shop.table(name).schema.simpleString()
        assert whole.count() == shop.table(name).count() + 30
        assert whole.exceptAll(shop.table(name)).count() == 30


def test_a_stop_between_two_tables_leaves_no_half_orders(spark, small_dir, monkeypatch):
    """Made-up failure: the disk is full when the last of the three tables is written."""
    write = output.write_table

    def failing(df, database, table):
        if table == "payments_added":
            raise OSError("no space left")
        return write(df, database, table)

    before = {d.name for d in spark.catalog.listDatabases()}
    monkeypatch.setattr(output, "write_table", failing)
    with pytest.raises(OSError):
        jobs.seed_orders(spark, small_dir)
    database, = {d.name for d in spark.catalog.listDatabases()} - before
    assert not any(spark.catalog.tableExists(f"{database}.{name}") for name in ("shop_orders", "order_items", "payments"))

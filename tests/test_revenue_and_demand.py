"""Collected money per product and demand forecasts."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tradeflow.model import SHOP_SCHEMAS
from tradeflow.operators import forecast, revenue
from tradeflow.plans import jobs
from tradeflow.sources.tables import load_shop

from conftest import rows_of, same_rows, sql_rows


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_collected_revenue_equals_sql(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert same_rows(rows_of(jobs.collected_revenue_by_product(spark, folder)),
                     sql_rows(folder, revenue.COLLECTED_REVENUE_BY_PRODUCT_SQL))


def test_spare_cents_go_to_the_shares_that_lost_most(spark):
    lines = [(1, product, 1, Decimal(1), Decimal(1)) for product in (7, 8, 9)]  # equal shares, two cents left over
    lines += [(2, 7, 1, Decimal(2), Decimal(2)), (2, 8, 1, Decimal(1), Decimal(1)), (2, 6, 1, Decimal(0), Decimal(0))]
    lines += [(3, 6, 1, Decimal(0), Decimal(0))]  # nothing of value: its money belongs to no product
    paid = [(order, "Card", Decimal(amount), "Paid", None) for order, amount in ((1, "0.05"), (2, "0.02"), (3, "4"), (4, "5"))]
    paid.append((1, "Card", Decimal(100), "Failed", None))
    found = revenue.collected_revenue_by_product(spark.createDataFrame(lines, SHOP_SCHEMAS["order_items"]),
                                                 spark.createDataFrame(paid, SHOP_SCHEMAS["payments"]))
    assert {r.product_id: (str(r.ordered_amount), str(r.collected_amount)) for r in found.collect()} == {
        7: ("3.00", "0.03"), 8: ("2.00", "0.03"), 9: ("1.00", "0.01"), 6: ("0.00", "0.00"), None: ("0.00", "9.00")}


def test_forecast_beats_last_week_and_ignores_the_weeks_it_is_judged_by(spark, small_dir):
    shop = load_shop(spark, small_dir)
    found = forecast.demand_forecast(shop.order_items, shop.shop_orders).collect()
    days = {r.order_id: r.order_date.date() for r in shop.shop_orders.collect()}
    last = max(days.values())
    sold = Counter()
    for line in shop.order_items.collect():
        if line.order_id in days:
            sold[line.product_id, (last - days[line.order_id]).days // 7] += line.quantity
    products = {product for product, _ in sold}
    assert sorted((r.product_id, r.week_start) for r in found) == sorted(
        (p, last - timedelta(days=7 * week + 6)) for p in products for week in range(-4, 4))
    known = [r for r in found if r.week_start <= last]
    assert all(r.quantity == sold[r.product_id, (last - r.week_start).days // 7] for r in known)
    assert all(r.quantity is None for r in found if r.week_start > last) and min(r.forecast for r in found) >= 0

    def error(guess):
        return sum((guess(r) - r.quantity) ** 2 for r in known)

    assert error(lambda r: r.forecast) < min(error(lambda r: 0), error(lambda r: sold[r.product_id, 4]))

    recent = F.col("order_date").cast("date") > F.lit(last - timedelta(days=28))
    changed = shop.order_items.join(shop.shop_orders.select("order_id", recent.alias("recent")), "order_id").withColumn(
        "quantity", F.when(F.col("recent"), 1000).otherwise(F.col("quantity")))
    again = forecast.demand_forecast(changed.select(*shop.order_items.columns), shop.shop_orders).collect()
    assert {(r.product_id, r.week_start, r.forecast) for r in again if r.week_start <= last} == {
        (r.product_id, r.week_start, r.forecast) for r in known}


def test_forecast_is_the_weighted_mean_of_earlier_weeks(spark):
    """One product sold twice a week, another once long ago."""
    start = datetime(2024, 1, 3, 12)
    orders = [(n, 1, "Paid", start + timedelta(weeks=n), None) for n in range(20)]
    lines = [(n, 5, 2, Decimal(1), Decimal(2)) for n in range(20)] + [(0, 6, 8, Decimal(1), Decimal(8))]
    found = forecast.demand_forecast(spark.createDataFrame(lines, SHOP_SCHEMAS["order_items"]),
                                     spark.createDataFrame(orders, SHOP_SCHEMAS["shop_orders"])).collect()
    assert {r.forecast for r in found if r.product_id == 5} == {2.0}
    coming, = {r.forecast for r in found if r.product_id == 6 and r.quantity is None}
    means = [8 * 0.5 ** (19 / life) / sum(0.5 ** (n / life) for n in range(20)) for life in forecast.HALF_LIVES]
    assert min(abs(coming - mean) for mean in means) < 1e-6
    assert max(r.week_start for r in found) == date(2024, 1, 3) + timedelta(weeks=19, days=22)


def test_no_orders_no_forecast(spark):
    empty = [spark.createDataFrame([], SHOP_SCHEMAS[name]) for name in ("order_items", "shop_orders")]
    assert forecast.demand_forecast(*empty).collect() == []

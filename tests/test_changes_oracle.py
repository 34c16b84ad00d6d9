"""Change and order jobs against SQL statements of their results, run on DuckDB."""

from __future__ import annotations

import pytest

from tradeflow.operators import changes, orders
from tradeflow.plans import jobs

from conftest import rows_of, same_rows, sql_rows

CASES = {
    "add_customers": (jobs.add_customers, changes.ADD_CUSTOMERS_SQL),
    "add_categories": (jobs.add_categories, changes.ADD_CATEGORIES_SQL),
    "add_products": (jobs.add_products, changes.ADD_PRODUCTS_SQL),
    "append_rows": (jobs.append_rows, changes.APPEND_ROWS_SQL),
    "assign_ids": (jobs.assign_ids, changes.ASSIGN_IDS_SQL),
    "link_product_categories": (jobs.link_product_categories, changes.LINK_PRODUCT_CATEGORIES_SQL),
    "update_phones": (jobs.update_phones, changes.UPDATE_PHONES_SQL),
    "adjust_prices": (jobs.adjust_prices, changes.ADJUST_PRICES_SQL),
    "deactivate_products": (jobs.deactivate_products, changes.DEACTIVATE_PRODUCTS_SQL),
    "restock": (jobs.restock, changes.RESTOCK_SQL),
    "ship_orders": (jobs.ship_orders, changes.SHIP_ORDERS_SQL),
    "delete_orders": (jobs.delete_orders, changes.DELETE_ORDERS_SQL),
    "delete_categories": (jobs.delete_categories, changes.DELETE_CATEGORIES_SQL),
    "update_order_statuses": (jobs.update_order_statuses, orders.UPDATE_ORDER_STATUSES_SQL),
    "place_orders": (jobs.place_orders, orders.PLACE_ORDERS_SQL),
    "checkout_rejection_summary": (jobs.checkout_rejection_summary, orders.CHECKOUT_REJECTION_SUMMARY_SQL),
    "place_single_item_orders": (jobs.place_single_item_orders, orders.PLACE_SINGLE_ITEM_ORDERS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, name, which):
    folder = small_dir if which == "small" else odd_dir
    job, sql = CASES[name]
    got = rows_of(job(spark, folder))
    want = sql_rows(folder, sql)
    assert same_rows(got, want), (name, len(got), len(want),
                                  sorted(set(map(repr, got)) - set(map(repr, want)))[:3],
                                  sorted(set(map(repr, want)) - set(map(repr, got)))[:3])

"""A stored shop that several jobs change one after another."""

from __future__ import annotations

from tradeflow.operators import audit, changes, orders
from tradeflow.plans import jobs
from tradeflow.plans.output import new_database
from tradeflow.plans.stored import StoredShop, query_live_views, run_change_scripts
from tradeflow.sources.tables import load_feed, load_shop

from conftest import rows_of


def sizes(shop) -> dict[str, int]:
    return dict(rows_of(audit.table_row_counts(shop)))


def test_each_step_sees_the_steps_before(spark, odd_dir):
    stored = StoredShop.create(load_shop(spark, odd_dir), new_database(spark, "scripts"))
    feeds = {n: load_feed(spark, odd_dir, n)
             for n in ("customer_requests", "catalog_changes", "checkout_lines", "status_requests")}
    before = sizes(stored.tables())
    done = {step: rows for _, step, rows in rows_of(run_change_scripts(stored, feeds, jobs.NOW))}
    after = sizes(stored.tables())
    assert len(done) == 12
    assert after["customers"] == before["customers"] + done["add_customers"]
    assert after["products"] == before["products"] + done["add_products"]
    orders_tables = ("shop_orders", "order_items", "payments")
    assert sum(after[t] - before[t] for t in orders_tables) == done["place_orders"] - done["delete_orders"]
    links = ("categories", "product_categories")
    assert sum(after[t] - before[t] for t in links) == (
        done["add_categories"] + done["link_product_categories"] - done["delete_categories"])
    assert stored.tables().shop_orders.where("status = 'Cancelled'").count() == 0
    # The same steps on unsaved tables give the same orders.
    shop = load_shop(spark, odd_dir)
    shop = changes.add_customers(shop, feeds["customer_requests"].where("action = 'signup'"), jobs.NOW).shop
    shop = changes.add_products(shop, feeds["catalog_changes"].where("action = 'add_product'")).shop
    placed = orders.place_orders(shop, feeds["checkout_lines"], jobs.NOW).added
    assert sum(df.count() for df in placed.values()) == done["place_orders"]

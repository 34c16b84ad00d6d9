"""Runnable jobs: each takes a session and the folder holding the shop's Parquet tables.

A job loads the tables it needs, runs one operation and returns its result as a DataFrame.
Jobs that change tables also write the changed tables (and their result) into a fresh catalog
database of their own, then return the result as read back from that database, so the caller's
action does not recompute the change.  The fixed clock and seed below make every run of a job
on the same input produce the same rows.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.model import Change
from tradeflow.operators import (allotment, audit, changes, derive, forecast, identity, learning, orders, pseudonyms,
                                 reports, revenue, sketches, timing, trends)
from tradeflow.plans import feeds, output, repair, sales_totals, stored, timeline, workflows
from tradeflow.plans.output import new_database, write_added, write_table, write_tables
from tradeflow.plans.stored import StoredShop
from tradeflow.session import checkpoint_root, run_token
from tradeflow.sources.tables import load_feed, load_shop, table_path
from tradeflow.streaming import alerts, matching
from tradeflow.streaming import checkout as checkout_stream
from tradeflow.streaming import payments as payment_streams
from tradeflow.streaming import status as status_stream
from tradeflow.streaming.ledger import stream_path

# Time stamped on every row a job writes, and the seed of every random draw.
NOW = "2025-02-01 00:00:00"
SEED = 42


def _catalog_requests(spark: SparkSession, folder: str, action: str) -> DataFrame:
    return load_feed(spark, folder, "catalog_changes").where(F.col("action") == action)


def _customer_requests(spark: SparkSession, folder: str, action: str) -> DataFrame:
    return load_feed(spark, folder, "customer_requests").where(F.col("action") == action)


def save_change(spark: SparkSession, job: str, change: Change, folder: str) -> DataFrame:
    """Write the changed tables, the rejected requests and the result; return the stored result.

    ``folder`` holds the tables as they were.  A change that only adds rows writes just those.
    """
    database = new_database(spark, f"tf_{job}")
    stored = write_table(change.applied, database, f"{job}_result")
    if change.added is None:
        write_tables({name: change.shop.table(name) for name in change.changed_tables}, database)
    else:
        write_added({name: df.select(*change.shop.table(name).columns) for name, df in change.added.items()},
                    {name: table_path(folder, name) for name in change.added}, database)
    if change.rejected is not None:
        write_table(change.rejected, database, f"{job}_rejected")
    return stored


# ---------------------------------------------------------------------------------------------
# Reports (read only)


def categories_preview(spark: SparkSession, folder: str) -> DataFrame:
    return reports.categories_preview(load_shop(spark, folder))


def active_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.active_products(load_shop(spark, folder))


def top_priced_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_priced_products(load_shop(spark, folder))


def latest_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.latest_customers(load_shop(spark, folder))


def latest_orders(spark: SparkSession, folder: str) -> DataFrame:
    return reports.latest_orders(load_shop(spark, folder))


def products_with_categories(spark: SparkSession, folder: str) -> DataFrame:
    return reports.products_with_categories(load_shop(spark, folder))


def products_with_stock(spark: SparkSession, folder: str) -> DataFrame:
    return reports.products_with_stock(load_shop(spark, folder))


def product_stock_view(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_stock_view(load_shop(spark, folder))


def order_summary_view(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_summary_view(load_shop(spark, folder))


def lowest_stock(spark: SparkSession, folder: str) -> DataFrame:
    return reports.lowest_stock(load_shop(spark, folder))


def latest_order_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return reports.latest_order_summaries(load_shop(spark, folder))


def orders_with_payment(spark: SparkSession, folder: str) -> DataFrame:
    return reports.orders_with_payment(load_shop(spark, folder))


def order_details(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_details(load_shop(spark, folder))


def orders_without_payment(spark: SparkSession, folder: str) -> DataFrame:
    return reports.orders_without_payment(load_shop(spark, folder))


def unpaid_orders(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unpaid_orders(load_shop(spark, folder))


def customer_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_order_counts(load_shop(spark, folder))


def frequent_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.frequent_customers(load_shop(spark, folder))


def paid_sales_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    return reports.paid_sales_by_customer(load_shop(spark, folder))


def repeat_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.repeat_customers(load_shop(spark, folder))


def best_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.best_sellers(load_shop(spark, folder))


def low_stock_best_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.low_stock_best_sellers(load_shop(spark, folder))


def category_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_sales(load_shop(spark, folder))


def monthly_paid_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_paid_sales(load_shop(spark, folder))


def inactive_products_sold(spark: SparkSession, folder: str) -> DataFrame:
    return reports.inactive_products_sold(load_shop(spark, folder))


def order_total_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_total_mismatches(load_shop(spark, folder))


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return reports.payment_reconciliation(load_shop(spark, folder))


def double_paid_orders(spark: SparkSession, folder: str) -> DataFrame:
    return reports.double_paid_orders(load_shop(spark, folder))


def duplicate_customer_emails(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duplicate_customer_emails(load_shop(spark, folder))


def namesake_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.namesake_customers(load_shop(spark, folder))


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return trends.customer_lifetime_value(load_shop(spark, folder))


def daily_order_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return trends.daily_order_status_counts(load_shop(spark, folder))


def payment_option_mix(spark: SparkSession, folder: str) -> DataFrame:
    return trends.payment_option_mix(load_shop(spark, folder))


def stock_cover_days(spark: SparkSession, folder: str) -> DataFrame:
    return trends.stock_cover_days(load_shop(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return trends.customer_cohort_retention(load_shop(spark, folder))


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return trends.basket_size_distribution(load_shop(spark, folder))


def category_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    return trends.category_revenue_trend(load_shop(spark, folder))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return audit.table_row_counts(load_shop(spark, folder))


def integrity_violations(spark: SparkSession, folder: str) -> DataFrame:
    return audit.integrity_violations(load_shop(spark, folder))


def checkout_rejection_summary(spark: SparkSession, folder: str) -> DataFrame:
    return orders.checkout_rejection_summary(load_shop(spark, folder), load_feed(spark, folder, "checkout_lines"))


# ---------------------------------------------------------------------------------------------
# Derived rows (read only)


def month_end_receivables(spark: SparkSession, folder: str) -> DataFrame:
    return trends.month_end_receivables(load_shop(spark, folder))


def allot_stock_to_orders(spark: SparkSession, folder: str) -> DataFrame:
    return allotment.allot_stock_to_orders(load_shop(spark, folder))


def initial_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return derive.initial_inventory(load_shop(spark, folder).products, NOW)


def price_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return derive.price_order_lines(load_feed(spark, folder, "checkout_lines"), load_shop(spark, folder).products)


def categorize_products(spark: SparkSession, folder: str) -> DataFrame:
    shop = load_shop(spark, folder)
    return derive.categorize_products(shop.products, shop.categories)


def random_pick(spark: SparkSession, folder: str) -> DataFrame:
    """Two distinct active products, uniformly at random for seed 42."""
    active = load_shop(spark, folder).products.where(F.col("is_active")).select("product_id", "sku", "price")
    return orders.random_pick(active, "product_id", k=2, seed=SEED)


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids for every sign-up request, above the current maximum, in request order."""
    from tradeflow.functions.ids import assign_ids as number, next_id_base
    signups = _customer_requests(spark, folder, "signup").select("request_id")
    customers = load_shop(spark, folder).customers
    return number(signups, next_id_base(customers, "customer_id"), "customer_id").select("request_id", "customer_id")


# ---------------------------------------------------------------------------------------------
# Changes (write the changed tables)


def append_rows(spark: SparkSession, folder: str) -> DataFrame:
    change = changes.append_products(load_shop(spark, folder), _catalog_requests(spark, folder, "add_product"))
    return save_change(spark, "append_rows", change, folder)


def add_customers(spark: SparkSession, folder: str) -> DataFrame:
    change = changes.add_customers(load_shop(spark, folder), _customer_requests(spark, folder, "signup"), NOW)
    return save_change(spark, "add_customers", change, folder)


def add_categories(spark: SparkSession, folder: str) -> DataFrame:
    change = changes.add_categories(load_shop(spark, folder), _catalog_requests(spark, folder, "add_category"))
    return save_change(spark, "add_categories", change, folder)


def add_products(spark: SparkSession, folder: str) -> DataFrame:
    change = changes.add_products(load_shop(spark, folder), _catalog_requests(spark, folder, "add_product"))
    return save_change(spark, "add_products", change, folder)


def link_product_categories(spark: SparkSession, folder: str) -> DataFrame:
    change = changes.link_product_categories(load_shop(spark, folder),
                                             _catalog_requests(spark, folder, "link_category"))
    return save_change(spark, "link_product_categories", change, folder)


def update_phones(spark: SparkSession, folder: str) -> DataFrame:
    change = changes.update_phones(load_shop(spark, folder), _customer_requests(spark, folder, "phone"))
    return save_change(spark, "update_phones", change, folder)


def adjust_prices(spark: SparkSession, folder: str) -> DataFrame:
    change = changes.adjust_prices(load_shop(spark, folder), _catalog_requests(spark, folder, "reprice"))
    return save_change(spark, "adjust_prices", change, folder)


def deactivate_products(spark: SparkSession, folder: str) -> DataFrame:
    change = changes.deactivate_products(load_shop(spark, folder), _catalog_requests(spark, folder, "deactivate"))
    return save_change(spark, "deactivate_products", change, folder)


def restock(spark: SparkSession, folder: str) -> DataFrame:
    change = changes.restock(load_shop(spark, folder), _catalog_requests(spark, folder, "restock"), NOW)
    return save_change(spark, "restock", change, folder)


def ship_orders(spark: SparkSession, folder: str) -> DataFrame:
    requests = changes.shipping_requests(load_feed(spark, folder, "status_requests"))
    change = changes.ship_orders(load_shop(spark, folder), requests)
    return save_change(spark, "ship_orders", change, folder)


def delete_orders(spark: SparkSession, folder: str) -> DataFrame:
    shop = load_shop(spark, folder)
    change = changes.delete_orders(shop, changes.cancelled_orders(shop.shop_orders))
    return save_change(spark, "delete_orders", change, folder)


def delete_categories(spark: SparkSession, folder: str) -> DataFrame:
    change = changes.delete_categories(load_shop(spark, folder), _catalog_requests(spark, folder, "delete_category"))
    return save_change(spark, "delete_categories", change, folder)


def recompute_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    change = derive.recompute_order_totals(load_shop(spark, folder))
    return save_change(spark, "recompute_order_totals", change, folder)


def record_payments(spark: SparkSession, folder: str) -> DataFrame:
    change = derive.record_payments(load_shop(spark, folder), NOW)
    return save_change(spark, "record_payments", change, folder)


def place_orders(spark: SparkSession, folder: str) -> DataFrame:
    change = orders.place_orders(load_shop(spark, folder), load_feed(spark, folder, "checkout_lines"), NOW)
    return save_change(spark, "place_orders", change, folder)


def place_single_item_orders(spark: SparkSession, folder: str) -> DataFrame:
    requests = orders.single_item_requests(load_feed(spark, folder, "checkout_lines"))
    change = orders.place_single_item_orders(load_shop(spark, folder), requests, NOW)
    return save_change(spark, "place_single_item_orders", change, folder)


def update_order_statuses(spark: SparkSession, folder: str) -> DataFrame:
    change = orders.update_order_statuses(load_shop(spark, folder), load_feed(spark, folder, "status_requests"))
    return save_change(spark, "update_order_statuses", change, folder)


def seed_orders(spark: SparkSession, folder: str) -> DataFrame:
    change = orders.seed_orders(load_shop(spark, folder), NOW, n=30, seed=SEED)
    return save_change(spark, "seed_orders", change, folder)


# ---------------------------------------------------------------------------------------------
# Feeds and whole-shop workflows


def apply_customer_requests(spark: SparkSession, folder: str) -> DataFrame:
    change = feeds.apply_customer_requests(load_shop(spark, folder), load_feed(spark, folder, "customer_requests"), NOW)
    return save_change(spark, "apply_customer_requests", change, folder)


def apply_catalog_changes(spark: SparkSession, folder: str) -> DataFrame:
    change = feeds.apply_catalog_changes(load_shop(spark, folder), load_feed(spark, folder, "catalog_changes"), NOW)
    return save_change(spark, "apply_catalog_changes", change, folder)


def apply_all_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the four request feeds in order and switch the live shop database to the result."""
    feeds_in = {name: load_feed(spark, folder, name)
                for name in ("customer_requests", "catalog_changes", "checkout_lines", "status_requests")}
    return workflows.apply_all_requests(spark, load_shop(spark, folder), feeds_in, NOW, live_database="tf_live_shop")


def replay_all_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the four feeds as one timeline; returns what became of each basket."""
    feeds_in = {name: load_feed(spark, folder, name) for name in timeline.FEED_ORDER}
    change = timeline.replay_all_requests(load_shop(spark, folder), feeds_in, NOW)
    return save_change(spark, "replay_all_requests", change, folder)


def repair_shop(spark: SparkSession, folder: str) -> DataFrame:
    """Write a mended copy of the shop and count what merged and what was set aside."""
    return repair.repair_shop(load_shop(spark, folder), new_database(spark, "tf_repaired"))


def run_change_scripts(spark: SparkSession, folder: str) -> DataFrame:
    """Store the shop and run all insert, update and delete steps on it, one after another."""
    shop = StoredShop.create(load_shop(spark, folder), new_database(spark, "tf_scripts"))
    feeds_in = {name: load_feed(spark, folder, name)
                for name in ("customer_requests", "catalog_changes", "checkout_lines", "status_requests")}
    return stored.run_change_scripts(shop, feeds_in, NOW)


def best_sellers_through_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Store the shop, run all change steps on it and show the best sellers after each."""
    shop = StoredShop.create(load_shop(spark, folder), new_database(spark, "tf_best_sellers"))
    feeds_in = {name: load_feed(spark, folder, name)
                for name in ("customer_requests", "catalog_changes", "checkout_lines", "status_requests")}
    return sales_totals.best_sellers_through_changes(shop, feeds_in, NOW)


def query_live_views(spark: SparkSession, folder: str) -> DataFrame:
    """Store the shop with its views and show how the views follow changes of the tables."""
    shop = StoredShop.create(load_shop(spark, folder), new_database(spark, "tf_live_views"))
    return stored.query_live_views(shop, _catalog_requests(spark, folder, "restock"),
                                   load_feed(spark, folder, "checkout_lines"), NOW)


def publish_shop(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the eight tables into a new database and count them back."""
    database = new_database(spark, "tf_published")
    return output.publish_shop(spark, load_shop(spark, folder), database)


def ingest_shop_tables(spark: SparkSession, folder: str) -> DataFrame:
    return workflows.ingest_shop_tables(spark, folder, new_database(spark, "tf_ingest"))


def materialize_shop_views(spark: SparkSession, folder: str) -> DataFrame:
    return workflows.materialize_shop_views(load_shop(spark, folder), new_database(spark, "tf_views"))


def seed_shop(spark: SparkSession, folder: str) -> DataFrame:
    """Seed a fresh shop from the folder's customers, categories and products."""
    return workflows.seed_shop(load_shop(spark, folder), NOW, SEED, new_database(spark, "tf_seeded"))


# ---------------------------------------------------------------------------------------------
# Prices, payments and buyers over time


def price_periods(spark: SparkSession, folder: str) -> DataFrame:
    return timing.price_periods(load_shop(spark, folder).products, load_feed(spark, folder, "catalog_changes"),
                                load_feed(spark, folder, "checkout_lines"))


def time_to_payment(spark: SparkSession, folder: str) -> DataFrame:
    shop = load_shop(spark, folder)
    return timing.time_to_payment(shop.shop_orders, shop.payments, NOW)


def active_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Store one summary of buyers for each day, and report from these alone."""
    summaries = write_table(timing.daily_buyers(load_shop(spark, folder).shop_orders), new_database(spark, "tf_buyers"),
                            "daily_buyers")
    return timing.active_buyers(summaries)


def collected_revenue_by_product(spark: SparkSession, folder: str) -> DataFrame:
    shop = load_shop(spark, folder)
    return revenue.collected_revenue_by_product(shop.order_items, shop.payments)


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    shop = load_shop(spark, folder)
    return forecast.demand_forecast(shop.order_items, shop.shop_orders)


# ---------------------------------------------------------------------------------------------
# Sharing data


def pseudonymise_shop(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """Write copies of the tables with personal data in which pseudonyms stand for it; returns these.

    Without a ``secret`` a random one is used and forgotten, so that nobody can compute pseudonyms again.
    """
    secret = secret or secrets.token_hex(32)
    tables = {"customers": load_shop(spark, folder).customers,
              "customer_requests": load_feed(spark, folder, "customer_requests"),
              "checkout_lines": load_feed(spark, folder, "checkout_lines")}
    stored_copies = write_tables({name: pseudonyms.pseudonymise(table, secret) for name, table in tables.items()},
                                 new_database(spark, "tf_pseudonyms"))
    rows = []
    for name, table in stored_copies.items():
        missing = {c: F.lit(None).cast("string") for c in pseudonyms.PSEUDONYMS if c not in table.columns}
        row_id = "customer_id" if name == "customers" else "request_id"
        rows.append(table.withColumns(missing).select(
            F.lit(name).alias("table_name"), F.col(row_id).alias("row_id"), *pseudonyms.PSEUDONYMS))
    return reduce(DataFrame.unionByName, rows)


# ---------------------------------------------------------------------------------------------
# Sketches, graphs and models


def approx_distinct_buyers_per_product(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_buyers_per_product(load_shop(spark, folder))


def order_total_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.order_total_percentiles(load_shop(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_top_products(load_shop(spark, folder))


def product_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.product_pair_counts(load_shop(spark, folder))


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return identity.customer_identity_clusters(load_shop(spark, folder).customers)


def co_purchase_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return learning.co_purchase_recommendations(load_shop(spark, folder), k=10, seed=SEED)


def payment_failure_risk(spark: SparkSession, folder: str) -> DataFrame:
    return learning.payment_failure_risk(load_shop(spark, folder), seed=SEED)


# ---------------------------------------------------------------------------------------------
# Streaming (a run with the ``root`` folder of an earlier one resumes it; by default each starts anew)


def _stream_root(spark: SparkSession, job: str) -> str:
    return f"{checkpoint_root(spark).rstrip('/')}/streams/{job}_{run_token()}"


def streaming_checkout(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Place the checkout feed as a stream; returns one outcome per basket."""
    root = root or _stream_root(spark, "streaming_checkout")
    return checkout_stream.streaming_checkout(spark, load_shop(spark, folder), stream_path(folder, "checkout_lines"),
                                              root, NOW)


def streaming_status_updates(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Apply the status feed as a stream; returns the current status of every changed order.

    Also writes the orders table with these statuses, and the refused requests with their reason.
    """
    root = root or _stream_root(spark, "streaming_status_updates")
    job = status_stream.streaming_status_updates(spark, load_shop(spark, folder).shop_orders,
                                                 stream_path(folder, "status_requests"), root)
    write_tables({"shop_orders": job.current_orders(), "refused_requests": job.refused()},
                 new_database(spark, "tf_streamed_statuses"))
    return job.statuses()


def streaming_paid_sales_by_customer(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    shop = load_shop(spark, folder)
    root = root or _stream_root(spark, "streaming_paid_sales_by_customer")
    return payment_streams.streaming_paid_sales_by_customer(spark, shop.shop_orders, shop.customers,
                                                            stream_path(folder, "payments"), root)


def hourly_paid_amount_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or _stream_root(spark, "hourly_paid_amount_stream")
    return payment_streams.hourly_paid_amount_stream(spark, stream_path(folder, "payments"), root)


def streaming_payment_matching(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or _stream_root(spark, "streaming_payment_matching")
    return matching.streaming_payment_matching(spark, stream_path(folder, "shop_orders"), stream_path(folder, "payments"), root)


def unpaid_order_alerts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or _stream_root(spark, "unpaid_order_alerts")
    return alerts.unpaid_order_alerts(spark, stream_path(folder, "shop_orders"), stream_path(folder, "payments"), root, NOW)

"""Replaying all request feeds as one timeline.

Applied feed by feed, a basket would meet prices, products and customers as all changes of the day
left them.  Here every request gets a place on one timeline, and meets the shop as it stood there:
a basket pays the price of its moment, and an order can only be changed once it has been placed.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.ids import number_in_order
from tradeflow.functions.keys import match_key
from tradeflow.functions.sequence import sum_earlier
from tradeflow.model import MONEY, Change, Shop
from tradeflow.operators import orders
from tradeflow.operators.derive import distinct_lines, lowest_id_per_key
from tradeflow.plans import feeds
from tradeflow.session import cut_lineage

# At equal times, requests of an earlier feed in this list come first.
FEED_ORDER = ("customer_requests", "catalog_changes", "checkout_lines", "status_requests")


def timeline(feeds_in: dict[str, DataFrame]) -> DataFrame:
    """``feed, request_id, tick``: the place from 1 of every request of all feeds.

    Requests are ordered by time, then feed, then request_id.  A basket comes when its last line does.
    """
    moments = [feeds_in[name].groupBy("request_id").agg(F.max("requested_at").alias("moment"))
               .select(F.lit(place).alias("feed"), "request_id", "moment") for place, name in enumerate(FEED_ORDER)]
    return number_in_order(reduce(DataFrame.union, moments), ["moment", "feed", "request_id"], "tick")


def sold_products(products: DataFrame, requests: DataFrame, applied: DataFrame) -> DataFrame:
    """For each SKU, the product that a basket line buys while it is for sale.

    Returns its key ``_key``, ``product_id``, the ``price`` it starts with, the tick ``since`` which it
    exists (0 if it always did) and the tick ``until`` which it is active (null: to the end).

    ``requests`` are the catalogue changes with ticks as request_id, ``applied`` their outcome.
    """
    old = lowest_id_per_key(products.where("is_active"), "sku", "product_id", "price")
    added = requests.where("is_active").join(
        applied.where("action = 'add_product' AND applied").select("request_id", F.col("new_id").alias("product_id")),
        "request_id").select(match_key("sku").alias("_key"), "product_id", "price", F.col("request_id").alias("since"))
    items = old.withColumn("since", F.lit(0).cast("bigint")).unionByName(added)
    retired = requests.where("action = 'deactivate'").select(match_key("sku").alias("_key"), F.col("request_id").alias("_at"))
    ends = retired.join(items.select("_key", "since"), "_key").where("_at > since").groupBy("_key").agg(
        F.min("_at").alias("until"))
    return items.join(ends, "_key", "left")


def price_at_tick(lines: DataFrame, items: DataFrame, requests: DataFrame) -> DataFrame:
    """Basket ``lines`` with the product for sale at their ``tick`` and its price then (null if none)."""
    deltas = requests.where("action = 'reprice'").select(
        match_key("sku").alias("_key"), F.col("request_id").alias("tick"), F.col("price_delta").alias("_delta"))
    # A change that came before the product did not touch it.
    deltas = deltas.join(items.select("_key", "since"), "_key").where("tick > since").drop("since")
    keyed = lines.withColumn("_key", match_key("sku"))
    asked = keyed.where("_key IS NOT NULL").select("_key", "tick").distinct().withColumn("_delta", F.lit(None).cast(MONEY))
    moved = sum_earlier(deltas.withColumn("_asked", F.lit(False)).unionByName(asked.withColumn("_asked", F.lit(True))),
                        "_key", "tick", "_delta", "_moved").where("_asked").select("_key", "tick", "_moved")
    for_sale = (F.col("tick") > F.col("since")) & (F.col("until").isNull() | (F.col("tick") < F.col("until")))
    found = moved.join(items, "_key").where(for_sale).select(
        "_key", "tick", "product_id", (F.col("price") + F.col("_moved")).cast(MONEY).alias("price"))
    return keyed.join(found, ["_key", "tick"], "left").drop("_key", "sku")


def replay_all_requests(shop: Shop, feeds_in: dict[str, DataFrame], now: datetime | str) -> Change:
    """Apply the four feeds one request at a time in order of ``requested_at``.

    Each request follows the rules of its feed's own job: :func:`~tradeflow.plans.feeds.apply_customer_requests`,
    :func:`~tradeflow.plans.feeds.apply_catalog_changes`, :func:`~tradeflow.operators.orders.place_orders` and
    :func:`~tradeflow.operators.orders.update_order_statuses`.  Products and categories that lack a required
    value are not added.  New orders are numbered in the order in which their baskets run.

    ``applied`` has one row for each basket: ``request_id, new_order_id, total_amount, error_number,
    reason`` and ``final_status``, the order's status in the end.  ``rejected`` names the refused
    baskets and status requests, with their ``feed``.
    """
    ticks = timeline(feeds_in)
    of_feed = {name: ticks.where(F.col("feed") == place).select("request_id", "tick")
               for place, name in enumerate(FEED_ORDER)}

    def with_tick(name: str) -> DataFrame:
        return feeds_in[name].join(of_feed[name], "request_id")

    def renumbered(name: str) -> DataFrame:
        return cut_lineage(with_tick(name).drop("request_id").withColumnRenamed("tick", "request_id"))

    # Customers and catalogue do not depend on orders, so their own jobs can run in order of ticks.
    catalog_in = renumbered("catalog_changes").where(
        "NOT (action = 'add_product' AND (name IS NULL OR sku IS NULL OR price IS NULL OR is_active IS NULL))"
        " AND NOT (action = 'add_category' AND category_name IS NULL)")
    customers_in = renumbered("customer_requests")
    customers = feeds.apply_customer_requests(shop, customers_in, now)
    catalog = feeds.apply_catalog_changes(shop, catalog_in, now)

    # A basket does not know customers who sign up after it.
    joined = customers.applied.where("action = 'signup' AND applied").select("request_id").join(
        customers_in.select("request_id", match_key("email").alias("_email")), "request_id")
    joined = joined.where("_email IS NOT NULL").withColumnRenamed("request_id", "_joined")
    lines = distinct_lines(feeds_in["checkout_lines"]).join(of_feed["checkout_lines"], "request_id").withColumn(
        "_email", match_key("email")).join(joined, "_email", "left").withColumn(
        "email", F.when(F.col("_joined").isNull() | (F.col("_joined") < F.col("tick")), F.col("email"))).select(
        "request_id", "line_no", "email", "sku", "quantity", "payment_option", "tick")
    items = cut_lineage(sold_products(shop.products, catalog_in, cut_lineage(catalog.applied)))
    priced = price_at_tick(cut_lineage(lines), items, catalog_in).withColumn("amount", F.col("quantity") * F.col("price"))
    decided, rows = orders.decide_in_order(
        shop.with_tables(customers=customers.shop.customers), priced.drop("tick"), of_feed["checkout_lines"], now)
    decided = cut_lineage(decided)

    # An order takes status changes from the moment it exists.
    verdicts = cut_lineage(orders.status_verdicts(feeds_in["status_requests"]).join(of_feed["status_requests"], "request_id"))
    placed = decided.where("new_order_id IS NOT NULL").select(F.col("new_order_id").alias("order_id"), F.col("tick").alias("_placed"))
    final = verdicts.where("error_number IS NULL").join(placed, "order_id", "left").where(
        "_placed IS NULL OR tick > _placed").groupBy("order_id").agg(F.max_by("status", "tick").alias("_final"))
    final = cut_lineage(final)
    every_order = shop.shop_orders.unionByName(rows["shop_orders"]).join(final, "order_id", "left").withColumn(
        "status", F.coalesce("_final", "status")).select(*shop.shop_orders.columns)
    after = shop.with_tables(
        customers=customers.shop.customers, products=catalog.shop.products, categories=catalog.shop.categories,
        product_categories=catalog.shop.product_categories, inventory=catalog.shop.inventory, shop_orders=every_order,
        order_items=shop.order_items.unionByName(rows["order_items"]), payments=shop.payments.unionByName(rows["payments"]))

    results = orders.basket_results(decided).join(final.withColumnRenamed("order_id", "new_order_id"), "new_order_id", "left")
    results = results.select(*orders.RESULT_COLUMNS, F.when(F.col("new_order_id").isNotNull(), F.coalesce(
        "_final", F.lit("Paid"))).alias("final_status"))
    refused = [orders.rejected_requests(df).withColumn("feed", F.lit(name))
               for name, df in (("checkout_lines", decided), ("status_requests", verdicts))]
    return Change(after, results, refused[0].unionByName(refused[1]), tuple(shop.tables()))

"""Allotting the stock on hand to paid orders that wait for shipment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.model import Shop
from tradeflow.session import cut_lineage

ALLOT_STOCK_TO_ORDERS_SQL = """
WITH wanted AS (SELECT o.order_id, o.order_date, i.product_id, sum(i.quantity) AS quantity
                FROM shop_orders o JOIN order_items i ON i.order_id = o.order_id
                WHERE o.status = 'Paid' AND i.quantity > 0 GROUP BY ALL),
stock AS (SELECT product_id, greatest(sum(stock_quantity), 0) AS stock FROM inventory GROUP BY 1),
served AS (SELECT w.*, coalesce(s.stock, 0) - sum(quantity) OVER (
                      PARTITION BY w.product_id ORDER BY order_date, order_id) + quantity AS left_over
           FROM wanted w LEFT JOIN stock s ON s.product_id = w.product_id)
SELECT order_id, product_id, CAST(quantity AS BIGINT) AS quantity,
       CAST(greatest(least(quantity, left_over), 0) AS BIGINT) AS allotted,
       bool_and(left_over >= quantity) OVER (PARTITION BY order_id) AS can_ship
FROM served
"""


def allot_stock_to_orders(shop: Shop) -> DataFrame:
    """Serve Paid orders oldest first; each gets what it wants of a product or what is left of it.

    Returns one row per order and product: ``quantity`` wanted, ``allotted``, and ``can_ship``, true
    when the order gets everything it wants.

    A best-seller may be on a third of all orders, so its queue isn't gathered in one task: orders
    are dealt into ranges of their age, and what a range leaves over is carried to the next.
    """
    lines = (shop.order_items.where("quantity > 0").groupBy("order_id", "product_id")
             .agg(F.sum("quantity").alias("quantity")))
    paid = shop.shop_orders.where(F.col("status") == "Paid").select("order_id", "order_date")
    wanted = cut_lineage(lines.join(paid, "order_id").repartitionByRange("order_date", "order_id", "product_id")
                         .withColumn("_range", F.spark_partition_id()))

    earlier = Window.partitionBy("product_id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    stock = shop.inventory.groupBy("product_id").agg(F.greatest(F.sum("stock_quantity"), F.lit(0)).alias("_stock"))
    left = (wanted.groupBy("product_id", "_range").agg(F.sum("quantity").alias("_all"))
            .withColumn("_before", F.coalesce(F.sum("_all").over(earlier), F.lit(0)))
            .join(stock, "product_id", "left")
            .select("product_id", "_range", (F.coalesce("_stock", F.lit(0)) - F.col("_before")).alias("_left")))

    queue = Window.partitionBy("product_id", "_range").orderBy("order_date", "order_id").rowsBetween(
        Window.unboundedPreceding, 0)
    served = (wanted.withColumn("_taken", F.sum("quantity").over(queue) - F.col("quantity"))
              .join(left, ["product_id", "_range"])
              .withColumn("allotted", F.greatest(F.least("quantity", F.col("_left") - F.col("_taken")), F.lit(0))))
    short = served.where("allotted < quantity").select("order_id").distinct().withColumn("_short", F.lit(True))
    return served.join(short, "order_id", "left").select(
        "order_id", "product_id", "quantity", "allotted", F.col("_short").isNull().alias("can_ship"))

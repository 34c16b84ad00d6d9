"""Approximate and co-occurrence analytics over order lines: distinct buyers, percentiles,
heavy hitters and frequently co-bought product pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.model import Shop

# Registers of the distinct-count sketch, as a power of two: the estimate's standard deviation is
# about 1.2%, so a 5% error is four of them away.
BUYERS_SKETCH_BITS = 13

# Rank accuracy of the percentile sketch: the returned value's rank is within 1/accuracy of the
# group size from the exact rank.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_buyers_per_product(shop: Shop, bits: int = BUYERS_SKETCH_BITS) -> DataFrame:
    """Estimated number of distinct customers per product (lines of missing orders ignored).

    Each task builds one HyperLogLog sketch, which stays small for few buyers, per product and only sketches are shuffled, so a
    product holding a tenth of all lines costs no more than any other.
    """
    buyers = shop.order_items.select("order_id", "product_id").join(
        shop.shop_orders.select("order_id", "customer_id"), "order_id")
    return buyers.groupBy("product_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", F.lit(bits))).cast("double").alias("approx_buyers"))


def order_total_percentiles(shop: Shop, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of non-null order totals per stored status."""
    pct = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (shop.shop_orders.where(F.col("total_amount").isNotNull())
            .groupBy("status")
            .agg(F.count(F.lit(1)).alias("order_count"), pct.alias("_p"))
            .select("status", "order_count",
                    F.col("_p")[0].cast("double").alias("p50"),
                    F.col("_p")[1].cast("double").alias("p90"),
                    F.col("_p")[2].cast("double").alias("p99")))


APPROX_TOP_PRODUCTS_SQL = """
SELECT product_id, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM order_items) AS approx_share
FROM order_items GROUP BY product_id
HAVING CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM order_items) >= 0.01
"""


def approx_top_products(shop: Shop, support: float = 0.01) -> DataFrame:
    """Products holding at least ``support`` of all order lines, with their share.

    The product domain is tiny next to the line count, so per-product counts with map-side
    partial aggregation are one pass and a shuffle of at most (tasks x products) rows; they give
    exact shares, well within the tolerance a frequent-items sketch would need.
    """
    total = shop.order_items.agg(F.count(F.lit(1))).scalar()
    counts = shop.order_items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    share = (F.col("_n") / total).cast("double")
    return counts.select("product_id", share.alias("approx_share")).where(F.col("approx_share") >= support)


PRODUCT_PAIR_COUNTS_SQL = """
WITH baskets AS (
  SELECT DISTINCT i.order_id, i.product_id
  FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, CAST(count(*) AS BIGINT) AS order_count
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 20
"""


# About how many products of one order are compared with each other in one place.
BLOCK_PRODUCTS = 256
# About how many order lines one task holds while it pairs products.
TASK_LINES = 250_000


def tasks_for(lines: int) -> int:
    return 1 + lines // TASK_LINES


def known_baskets(shop: Shop, tasks: int) -> DataFrame:
    """The distinct ``order_id, product_id`` of known orders.

    Hardly any line is a repeat, so lines are dealt to ``tasks`` by order before repeats are looked for:
    a task that read a large file would otherwise hold all of its lines in memory.
    """
    lines = shop.order_items.select("order_id", "product_id").repartition(tasks, "order_id")
    return lines.join(shop.shop_orders.select("order_id").repartition(tasks, "order_id"), "order_id").distinct()


def product_pair_counts(shop: Shop, min_orders: int = 20) -> DataFrame:
    """Unordered product pairs found together in at least ``min_orders`` orders (known orders)."""
    tasks = tasks_for(shop.order_items.count())
    return pair_counts(known_baskets(shop, tasks), min_orders, tasks=tasks)


def pair_counts(baskets: DataFrame, min_orders: int, block: int = BLOCK_PRODUCTS, tasks: int | None = None) -> DataFrame:
    """Pairs of products in at least ``min_orders`` of the distinct (order_id, product_id) rows.

    A pair can only reach the threshold if each of its products does, so products in fewer orders are
    left out first (not for a threshold of 2, which nearly all products reach).  An order's products are dealt into blocks of about ``block``, and every two blocks
    meet in a cell of their own.  Most orders have one cell; the pairs of a very large one are
    spread over many, so no task has to form them all.  ``tasks`` share the work, by default as many
    as the rows need, so that the memory of each stays the same however many rows there are.
    """
    tasks = tasks or tasks_for(baskets.count())
    kept = baskets.where(F.col("product_id").isNotNull())
    if min_orders > 2:
        frequent = (baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
                    .where(F.col("_orders") >= min_orders).select("product_id"))
        kept = kept.join(frequent, "product_id", "left_semi")
    kept = kept.repartition(tasks, "order_id")
    sizes = (kept.groupBy("order_id").agg(F.count(F.lit(1)).alias("_products")).where(F.col("_products") > 1)
             .select("order_id", F.ceil(F.col("_products") / block).alias("_blocks")))
    dealt = kept.join(sizes, "order_id").withColumn("_own", F.pmod(F.xxhash64("product_id"), "_blocks"))
    met = dealt.withColumn("_met", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1)))
    cell = ["order_id", "_low", "_high"]
    cells = met.select("order_id", F.least("_own", "_met").alias("_low"), F.greatest("_own", "_met").alias("_high"),
                       "product_id", "_own").repartition(tasks, *cell)
    pairs = cells.withColumnsRenamed({"product_id": "product_a", "_own": "_own_a"}).join(
        cells.withColumnsRenamed({"product_id": "product_b", "_own": "_own_b"}), cell)
    # Products of one block are paired where their block meets itself, and nowhere else.
    once = (F.col("_own_a") == F.col("_own_b")) == (F.col("_low") == F.col("_high"))
    return (pairs.where((F.col("product_a") < F.col("product_b")) & once)
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("order_count"))
            .where(F.col("order_count") >= min_orders))

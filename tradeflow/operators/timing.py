"""When prices held, when customers paid and when they bought."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.keys import match_key
from tradeflow.functions.sequence import last_earlier, sum_earlier
from tradeflow.operators.derive import distinct_lines, lowest_id_per_key, ts

# Stands before every change in the order of time; doubles hold it and all microseconds exactly.
START = -(1 << 51)


def _micros(moment: str) -> Column:
    return F.unix_micros(F.col(moment).cast("timestamp"))


PRICE_PERIODS_SQL = """
WITH changes AS (SELECT lower(trim(sku)) AS k, requested_at AS moment, sum(coalesce(price_delta, 0)) AS delta
                 FROM catalog_changes WHERE action = 'reprice' AND sku IS NOT NULL GROUP BY 1, 2 HAVING delta <> 0),
periods AS (SELECT product_id, CAST(NULL AS TIMESTAMP) AS valid_from, CAST(price AS DECIMAL(20,2)) AS price FROM products
            UNION ALL
            SELECT product_id, moment, CAST(price + sum(delta) OVER (PARTITION BY product_id ORDER BY moment) AS DECIMAL(20,2))
            FROM products JOIN changes ON k = lower(trim(sku))),
spans AS (SELECT *, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM periods),
sold AS (SELECT lower(trim(sku)) AS k, min(product_id) AS product_id FROM products WHERE is_active GROUP BY 1),
lines AS (SELECT product_id, quantity, requested_at
          FROM (SELECT DISTINCT ON (request_id, line_no) * FROM checkout_lines) l JOIN sold ON k = lower(trim(l.sku)))
SELECT s.product_id, valid_from, valid_to, price, CAST(count(requested_at) AS BIGINT) AS lines_asked,
       CAST(coalesce(sum(CASE WHEN quantity > 0 THEN quantity END), 0) AS BIGINT) AS quantity_asked,
       CAST(coalesce(sum(CASE WHEN quantity > 0 THEN quantity END), 0) * price AS DECIMAL(38,2)) AS amount_asked
FROM spans s LEFT JOIN lines l ON l.product_id = s.product_id
  AND (valid_from IS NULL OR requested_at >= valid_from) AND (valid_to IS NULL OR requested_at < valid_to)
GROUP BY 1, 2, 3, 4
"""


def price_periods(products: DataFrame, catalog_changes: DataFrame, checkout_lines: DataFrame) -> DataFrame:
    """Every product's prices over time, each with what checkout lines asked for while it held.

    Changes of one moment act together, and those that leave the price as it was start no period.
    A line counts for the lowest active product with its SKU, in the period of its time.

    Prices are worked out per SKU and found by a search for the latest change before a line, over ranges
    of time; a best seller's lines and changes are therefore spread over many tasks.
    """
    changes = catalog_changes.where("action = 'reprice' AND sku IS NOT NULL").groupBy(
        match_key("sku").alias("_key"), F.col("requested_at").alias("valid_from")).agg(
        F.sum(F.coalesce("price_delta", F.lit(0))).alias("_delta")).where("_delta <> 0").withColumn("_at", _micros("valid_from"))
    starts = products.select(match_key("sku").alias("_key")).where("_key IS NOT NULL").distinct().select(
        "_key", F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.lit(0).alias("_delta"), F.lit(START).alias("_at"))
    steps = sum_earlier(changes.unionByName(starts), "_key", "_at", "_delta", "_before")
    # The next change is the latest earlier one when time runs backwards.
    steps = last_earlier(steps.withColumn("_back", -F.col("_at")), "_key", "_back", {"valid_to": "valid_from"})

    asked = distinct_lines(checkout_lines).groupBy(match_key("sku").alias("_key"), "requested_at").agg(
        F.count("*").alias("_lines"), F.sum(F.when(F.col("quantity") > 0, F.col("quantity"))).alias("_quantity"))
    # A change comes before lines of its own moment.
    moments = steps.select("_key", F.col("_at"), (2 * F.col("_at")).alias("_order"), F.lit(None).cast("bigint").alias("_lines"),
                           F.lit(None).cast("bigint").alias("_quantity"))
    probes = asked.where("_key IS NOT NULL").select("_key", F.lit(None).cast("bigint").alias("_at"),
                                                    (2 * _micros("requested_at") + 1).alias("_order"), "_lines", "_quantity")
    met = last_earlier(moments.unionByName(probes), "_key", "_order", {"_since": "_at"}).where("_lines IS NOT NULL")
    met = met.groupBy("_key", "_since").agg(F.sum("_lines").alias("_lines"), F.sum("_quantity").alias("_quantity"))
    sold = lowest_id_per_key(products.where("is_active"), "sku", "product_id")
    met = met.join(sold, "_key").select("product_id", F.col("_since").alias("_at"), "_lines", "_quantity")

    priced = products.withColumn("_key", match_key("sku")).join(steps, "_key", "left")
    price = (F.col("price") + F.coalesce(F.col("_before") + F.col("_delta"), F.lit(0))).cast("decimal(20,2)")
    quantity = F.coalesce("_quantity", F.lit(0)).cast("bigint")
    return priced.join(met, ["product_id", "_at"], "left").select(
        "product_id", "valid_from", "valid_to", price.alias("price"),
        F.coalesce("_lines", F.lit(0)).cast("bigint").alias("lines_asked"), quantity.alias("quantity_asked"),
        (quantity.cast("decimal(18,0)") * price).cast("decimal(38,2)").alias("amount_asked"))


TIME_TO_PAYMENT_SQL = """
WITH paid AS (SELECT order_id, min(coalesce(paid_at, order_date)) AS moment
              FROM payments JOIN shop_orders USING (order_id)
              WHERE payment_status = 'Paid' AND coalesce(paid_at, order_date) <= TIMESTAMP '2025-02-01' GROUP BY 1),
waits AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, moment IS NOT NULL AS is_paid,
                 greatest(0, CAST(floor((epoch_us(coalesce(moment, TIMESTAMP '2025-02-01')) - epoch_us(order_date)) / 3600000000) AS BIGINT))
                   AS wait_hours
          FROM shop_orders LEFT JOIN paid USING (order_id) WHERE order_date <= TIMESTAMP '2025-02-01'),
hours AS (SELECT order_month, wait_hours, count(*) AS n, count(*) FILTER (is_paid) AS paid_orders FROM waits GROUP BY 1, 2),
risk AS (SELECT *, sum(n) OVER (PARTITION BY order_month ORDER BY wait_hours DESC) AS at_risk FROM hours)
SELECT order_month, wait_hours, CAST(at_risk AS BIGINT) AS at_risk, CAST(paid_orders AS BIGINT) AS paid_orders,
       product(1 - paid_orders / at_risk) OVER (PARTITION BY order_month ORDER BY wait_hours) AS share_unpaid
FROM risk WHERE paid_orders > 0
"""


def time_to_payment(shop_orders: DataFrame, payments: DataFrame, now: datetime | str) -> DataFrame:
    """The share of each month's orders still unpaid after so many hours (Kaplan-Meier estimate).

    Orders not yet paid count for as long as they have been watched, so that recent months do not look
    slow.  An order is paid at its first Paid payment up to ``now``; one without a time counts as paid at
    once.  One row for each month and wait at which an order was paid.
    """
    paid = payments.where(F.col("payment_status") == "Paid").groupBy("order_id").agg(
        F.min(F.when(F.col("paid_at") <= ts(now), F.col("paid_at"))).alias("_paid_at"),
        F.max(F.col("paid_at").isNull()).alias("_at_once"))
    orders = shop_orders.where(F.col("order_date") <= ts(now)).join(paid, "order_id", "left").withColumn(
        "_paid_at", F.least("_paid_at", F.when(F.col("_at_once"), F.col("order_date")))).withColumn(
        "_end", F.coalesce("_paid_at", ts(now)))
    hours = F.floor((_micros("_end") - _micros("order_date")) / 3_600_000_000)
    counts = orders.groupBy(F.trunc("order_date", "month").alias("order_month"),
                            F.greatest(hours, F.lit(0)).cast("bigint").alias("wait_hours")).agg(
        F.count("*").alias("_orders"), F.count("_paid_at").alias("paid_orders"))
    # A month has at most one row for each hour since it began, so these windows stay small.
    month = Window.partitionBy("order_month")
    risk = counts.withColumn("at_risk", F.sum("_orders").over(month.orderBy(F.desc("wait_hours")))).where("paid_orders > 0")
    left = 1 - F.col("paid_orders") / F.col("at_risk")
    return risk.select("order_month", "wait_hours", "at_risk", "paid_orders",
                       F.product(left).over(month.orderBy("wait_hours")).alias("share_unpaid"))


SKETCH_BITS = 13


def daily_buyers(shop_orders: DataFrame) -> DataFrame:
    """One summary (``buyers``, a HyperLogLog sketch) of each day's customers, for days with orders."""
    return shop_orders.groupBy(F.col("order_date").cast("date").alias("day")).agg(
        F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"))


def buyers_between(summaries: DataFrame, first: date, last: date) -> int:
    """About how many distinct customers ordered from ``first`` to ``last``, from daily summaries alone."""
    days = summaries.where(F.col("day").between(F.lit(first), F.lit(last)))
    return days.agg(F.hll_sketch_estimate(F.hll_union_agg("buyers"))).first()[0] or 0


def active_buyers(summaries: DataFrame, periods: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Distinct buyers in the days up to and with each day: ``day`` and ``buyers_<n>d`` for each period.

    Each day's summary is handed on to the days whose periods hold it, and merged there.
    """
    span = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    handed = summaries.select("buyers", F.posexplode(F.sequence("day", F.date_add("day", max(periods) - 1))).alias("_after", "day"))
    merged = handed.groupBy("day").agg(*[F.hll_sketch_estimate(F.hll_union_agg(
        F.when(F.col("_after") < n, F.col("buyers")))).alias(f"buyers_{n}d") for n in periods])
    return days.join(merged, "day", "left").select("day", *[F.coalesce(f"buyers_{n}d", F.lit(0)).alias(f"buyers_{n}d")
                                                            for n in periods])

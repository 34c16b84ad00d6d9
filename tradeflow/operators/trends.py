"""Reports for retention, order flow, payments and stock planning.

Customer lifetime value, sign-up cohort retention, orders per day and status, basket sizes, the
mix of payment options, category revenue per month, and how many days the stock on hand lasts at
the historical sales rate.  Each is a set of map-side-combined
aggregations joined on keys, so a hot customer, day or product costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.model import MONEY_SUM, Shop


def _money_sum(col: str | Column) -> Column:
    return F.sum(col).cast(MONEY_SUM)


CUSTOMER_LIFETIME_VALUE_SQL = """
WITH o AS (SELECT customer_id, count(*) AS order_count, min(order_date) AS first_order_date,
                  max(order_date) AS last_order_date
           FROM shop_orders GROUP BY customer_id),
     p AS (SELECT s.customer_id, sum(p.amount) AS paid_amount
           FROM payments p JOIN shop_orders s ON s.order_id = p.order_id
           WHERE p.payment_status = 'Paid' GROUP BY s.customer_id)
SELECT c.customer_id, c.full_name, CAST(coalesce(o.order_count, 0) AS BIGINT) AS order_count,
       o.first_order_date, o.last_order_date,
       CAST(coalesce(p.paid_amount, 0) AS DECIMAL(20,2)) AS paid_amount
FROM customers c LEFT JOIN o ON o.customer_id = c.customer_id LEFT JOIN p ON p.customer_id = c.customer_id
"""


def customer_lifetime_value(shop: Shop) -> DataFrame:
    """Every customer with order count, first and last order date and money collected.

    Money collected is the sum of the customer's Paid payment rows (each row once).  Customers
    without orders have a count and amount of 0 and NULL dates.
    """
    per_customer = (shop.shop_orders.groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("order_count"),
                         F.min("order_date").alias("first_order_date"),
                         F.max("order_date").alias("last_order_date")))
    paid = (shop.payments.where(F.col("payment_status") == "Paid").select("order_id", "amount")
            .join(shop.shop_orders.select("order_id", "customer_id"), "order_id")
            .groupBy("customer_id").agg(F.sum("amount").alias("_paid")))
    return (shop.customers.select("customer_id", "full_name")
            .join(per_customer, "customer_id", "left")
            .join(paid, "customer_id", "left")
            .select("customer_id", "full_name",
                    F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
                    "first_order_date", "last_order_date",
                    F.coalesce("_paid", F.lit(0)).cast(MONEY_SUM).alias("paid_amount")))


DAILY_ORDER_STATUS_COUNTS_SQL = """
SELECT CAST(order_date AS DATE) AS order_day, status, CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_amount
FROM shop_orders GROUP BY 1, 2
"""


def daily_order_status_counts(shop: Shop) -> DataFrame:
    """Orders and their summed totals per calendar day of order_date and stored status."""
    return (shop.shop_orders.groupBy(F.to_date("order_date").alias("order_day"), "status")
            .agg(F.count(F.lit(1)).alias("order_count"), _money_sum("total_amount").alias("total_amount")))


PAYMENT_OPTION_MIX_SQL = """
SELECT payment_option, payment_status, CAST(count(*) AS BIGINT) AS payment_count,
       CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
       CAST(sum(amount) AS DECIMAL(20,2)) AS amount,
       CASE WHEN (SELECT sum(amount) FROM payments) <> 0
            THEN CAST(sum(amount) AS DOUBLE) / (SELECT CAST(sum(amount) AS DOUBLE) FROM payments) END AS amount_share
FROM payments GROUP BY 1, 2
"""


def payment_option_mix(shop: Shop) -> DataFrame:
    """Payment rows, distinct orders and amount per option and status as stored, with the share
    of all money on payment rows (NULL when that total is zero)."""
    total = shop.payments.agg(F.sum("amount")).scalar()
    grouped = (shop.payments.groupBy("payment_option", "payment_status")
               .agg(F.count(F.lit(1)).alias("payment_count"), F.countDistinct("order_id").alias("order_count"),
                    F.sum("amount").alias("_amount")))
    share = F.when(total != 0, F.col("_amount").cast("double") / total.cast("double"))
    return grouped.select("payment_option", "payment_status", "payment_count", "order_count",
                          F.col("_amount").cast(MONEY_SUM).alias("amount"), share.alias("amount_share"))


STOCK_COVER_DAYS_SQL = """
WITH span AS (SELECT CAST(date_diff('day', CAST(min(order_date) AS DATE), CAST(max(order_date) AS DATE)) + 1
                          AS BIGINT) AS days
              FROM shop_orders),
     sold AS (SELECT i.product_id, sum(i.quantity) AS units
              FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id GROUP BY i.product_id)
SELECT v.product_id, v.stock_quantity, CAST(coalesce(s.units, 0) AS BIGINT) AS units_sold,
       span.days AS history_days,
       CASE WHEN coalesce(s.units, 0) > 0 THEN v.stock_quantity * span.days / CAST(s.units AS DOUBLE) END
         AS cover_days
FROM inventory v CROSS JOIN span LEFT JOIN sold s ON s.product_id = v.product_id
"""


def stock_cover_days(shop: Shop) -> DataFrame:
    """Days of stock left on each inventory row at the product's average daily units sold.

    The rate is units on lines of known orders divided by the length of the order history in
    days (first to last order day, inclusive).  ``cover_days`` is NULL for products that have not
    sold a positive number of units.
    """
    days = shop.shop_orders.agg(
        (F.datediff(F.to_date(F.max("order_date")), F.to_date(F.min("order_date"))) + 1).cast("bigint")).scalar()
    sold = (shop.order_items.select("order_id", "product_id", "quantity")
            .join(shop.shop_orders.select("order_id"), "order_id", "left_semi")
            .groupBy("product_id").agg(F.sum("quantity").alias("_units")))
    units = F.coalesce("_units", F.lit(0)).cast("bigint")
    return (shop.inventory.select("product_id", "stock_quantity").join(sold, "product_id", "left")
            .select("product_id", "stock_quantity", units.alias("units_sold"), days.alias("history_days"),
                    F.when(units > 0, (F.col("stock_quantity") * days) / units.cast("double")).alias("cover_days")))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH c AS (SELECT customer_id, CAST(date_trunc('month', created_at) AS DATE) AS cohort_month FROM customers),
     sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
     act AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month
             FROM shop_orders)
SELECT c.cohort_month, a.order_month,
       CAST(date_diff('month', c.cohort_month, a.order_month) AS INTEGER) AS months_since,
       CAST(s.cohort_size AS BIGINT) AS cohort_size, CAST(count(*) AS BIGINT) AS active_customers,
       CAST(count(*) AS DOUBLE) / s.cohort_size AS retention
FROM c JOIN act a ON a.customer_id = c.customer_id JOIN sizes s ON s.cohort_month = c.cohort_month
WHERE a.order_month >= c.cohort_month
GROUP BY c.cohort_month, a.order_month, s.cohort_size
"""


def customer_cohort_retention(shop: Shop) -> DataFrame:
    """Per sign-up month (cohort) and later order month: how many of the cohort's customers
    ordered that month, and their share of the cohort.

    Activity is reduced to distinct (customer, month) pairs before the join, so a customer
    with many orders in a month counts once and never multiplies rows.
    """
    cohorts = shop.customers.select("customer_id", F.trunc(F.to_date("created_at"), "month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (shop.shop_orders.select("customer_id", F.trunc(F.to_date("order_date"), "month").alias("order_month"))
              .distinct())
    since = F.months_between("order_month", "cohort_month").cast("int")
    return (cohorts.join(active, "customer_id")
            .where(F.col("order_month") >= F.col("cohort_month"))
            .groupBy("cohort_month", "order_month").agg(F.count(F.lit(1)).alias("active_customers"))
            .join(sizes, "cohort_month")
            .select("cohort_month", "order_month", since.alias("months_since"), "cohort_size", "active_customers",
                    (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention")))


BASKET_SIZE_DISTRIBUTION_SQL = """
WITH s AS (SELECT o.order_id, count(DISTINCT i.product_id) AS n
           FROM shop_orders o LEFT JOIN order_items i ON i.order_id = o.order_id GROUP BY o.order_id)
SELECT CAST(n AS BIGINT) AS distinct_products, CAST(count(*) AS BIGINT) AS order_count FROM s GROUP BY 1
"""


def basket_size_distribution(shop: Shop) -> DataFrame:
    """Number of orders per count of distinct products on their lines (0 for orders without lines)."""
    per_order = (shop.order_items.select("order_id", "product_id").distinct()
                 .groupBy("order_id").agg(F.count(F.lit(1)).alias("_n")))
    return (shop.shop_orders.select("order_id").join(per_order, "order_id", "left")
            .groupBy(F.coalesce("_n", F.lit(0)).cast("bigint").alias("distinct_products"))
            .agg(F.count(F.lit(1)).alias("order_count")))


CATEGORY_REVENUE_TREND_SQL = """
WITH links AS (SELECT DISTINCT product_id, category_id FROM product_categories),
     m AS (SELECT l.category_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
                  sum(i.line_total) AS revenue
           FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id
           JOIN links l ON l.product_id = i.product_id
           GROUP BY 1, 2)
SELECT m.category_id, c.name AS category_name, m.month, CAST(m.revenue AS DECIMAL(20,2)) AS revenue,
       CAST(m.revenue - p.revenue AS DECIMAL(20,2)) AS change_from_previous_month
FROM m JOIN categories c ON c.category_id = m.category_id
LEFT JOIN m p ON p.category_id = m.category_id AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
"""


def category_revenue_trend(shop: Shop) -> DataFrame:
    """Revenue of lines of known orders per category and calendar month of order_date, with the
    change against the calendar month before (NULL when the category sold nothing that month).

    A product linked to a category twice counts once.  The month before is found with an
    equi-join on (category, month), not a window over the category's months.
    """
    links = shop.product_categories.select("product_id", "category_id").distinct()
    lines = (shop.order_items.select("order_id", "product_id", "line_total")
             .join(shop.shop_orders.select("order_id", F.trunc(F.to_date("order_date"), "month").alias("month")),
                   "order_id"))
    # Summed per product first, so a product with many lines meets its links once a month.
    sold = lines.groupBy("product_id", "month").agg(F.sum("line_total").alias("revenue"))
    monthly = sold.join(links, "product_id").groupBy("category_id", "month").agg(F.sum("revenue").alias("revenue"))
    before = monthly.select("category_id", F.add_months("month", 1).alias("month"), F.col("revenue").alias("_prev"))
    return (monthly.join(before, ["category_id", "month"], "left")
            .join(shop.categories.select("category_id", F.col("name").alias("category_name")), "category_id")
            .select("category_id", "category_name", "month", F.col("revenue").cast(MONEY_SUM).alias("revenue"),
                    (F.col("revenue") - F.col("_prev")).cast(MONEY_SUM).alias("change_from_previous_month")))


MONTH_END_RECEIVABLES_SQL = """
WITH months AS (SELECT unnest(generate_series(date_trunc('month', min(order_date)), max(order_date),
                                              INTERVAL 1 MONTH)) AS month FROM shop_orders),
owed AS (SELECT m.month, o.order_id, o.total_amount - coalesce(sum(p.amount), 0) AS amount
         FROM months m JOIN shop_orders o ON o.order_date < m.month + INTERVAL 1 MONTH
         LEFT JOIN payments p ON p.order_id = o.order_id AND p.payment_status = 'Paid'
              AND coalesce(p.paid_at, o.order_date) < m.month + INTERVAL 1 MONTH
         GROUP BY m.month, o.order_id, o.total_amount)
SELECT CAST(m.month AS DATE) AS month, count(*) FILTER (amount > 0) AS open_orders,
       CAST(coalesce(sum(amount) FILTER (amount > 0), 0) AS DECIMAL(20,2)) AS amount_owed
FROM months m LEFT JOIN owed ON owed.month = m.month GROUP BY m.month
"""


def month_end_receivables(shop: Shop) -> DataFrame:
    """What customers still owed at the end of each month: ``month, open_orders, amount_owed``.

    An order owes its total less the Paid rows received by then, and never less than nothing.  Each
    order gives only the months in which what it owes changes; running sums over the calendar do
    the rest, so orders are never repeated for every month.
    """
    placed = F.trunc(F.col("order_date").cast("date"), "month")
    paid = (shop.payments.where(F.col("payment_status") == "Paid")
            .groupBy("order_id", F.trunc(F.col("paid_at").cast("date"), "month").alias("month"))
            .agg(F.sum("amount").alias("_paid")))
    orders = shop.shop_orders.where(F.col("total_amount").isNotNull()).select(
        "order_id", "total_amount", placed.alias("_placed"))
    received = paid.join(orders, "order_id").withColumn("month", F.greatest("month", "_placed"))
    events = orders.select("*", F.col("_placed").alias("month"), F.lit(0).cast(MONEY_SUM).alias("_paid")).unionByName(
        received)
    monthly = events.groupBy("order_id", "total_amount", "month").agg(F.sum("_paid").alias("_paid"))
    by_month = Window.partitionBy("order_id").orderBy("month")
    owed = monthly.withColumn("_owed", F.greatest(
        F.col("total_amount") - F.sum("_paid").over(by_month), F.lit(0)).cast(MONEY_SUM))
    before = F.coalesce(F.lag("_owed").over(by_month), F.lit(0))
    changes = (owed.select("month", (F.col("_owed") - before).alias("_more"),
                           ((F.col("_owed") > 0).cast("int") - (before > 0).cast("int")).alias("_opened"))
               .groupBy("month").agg(F.sum("_more").alias("_more"), F.sum("_opened").alias("_opened")))
    calendar = (shop.shop_orders.agg(F.min(placed).alias("_first"), F.max(placed).alias("_last"))
                .where(F.col("_first").isNotNull())
                .select(F.explode(F.sequence("_first", "_last", F.expr("interval 1 month"))).alias("month")))
    # One row per calendar month, so a window over all of them stays small.
    so_far = Window.orderBy("month")
    return calendar.join(changes, "month", "left").select(
        "month", F.coalesce(F.sum("_opened").over(so_far), F.lit(0)).cast("bigint").alias("open_orders"),
        F.coalesce(F.sum("_more").over(so_far), F.lit(0)).cast(MONEY_SUM).alias("amount_owed"))

"""Rows derived from other tables: starting inventory, priced lines, payments, category links, totals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.functions.keys import match_key
from tradeflow.model import MAX_MONEY, MONEY, Change, Shop


def ts(value: datetime | str) -> Column:
    """A timestamp-without-time-zone literal, fixed once per call (never the clock per row)."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    return F.lit(value).cast(T.TimestampNTZType())


def fits_money(amount: Column) -> Column:
    """True when a (wider) decimal amount fits decimal(10,2)."""
    return (amount <= F.lit(MAX_MONEY).cast("decimal(10,2)")) & (amount >= -F.lit(MAX_MONEY).cast("decimal(10,2)"))


INITIAL_INVENTORY_SQL = """
SELECT product_id,
       CAST(CASE WHEN product_id % 5 = 0 THEN 0 WHEN product_id % 3 = 0 THEN 10 ELSE 25 END AS INTEGER)
         AS stock_quantity,
       TIMESTAMP '2025-02-01 00:00:00' AS updated_at
FROM products
"""


def initial_inventory(products: DataFrame, now: datetime | str) -> DataFrame:
    """One starting inventory row per product, active or not.

    Stock is 0 when the id divides by 5, else 10 when it divides by 3, else 25; the first
    matching branch wins, so multiples of 15 start empty.
    """
    stock = (F.when(F.col("product_id") % 5 == 0, 0).when(F.col("product_id") % 3 == 0, 10).otherwise(25))
    return products.select("product_id", stock.cast("int").alias("stock_quantity"), ts(now).alias("updated_at"))


def lowest_id_per_key(df: DataFrame, key_col: str, id_col: str, *extra: str) -> DataFrame:
    """For each match key of ``key_col``: the row with the lowest ``id_col`` (plus ``extra`` columns).

    Resolves a natural key that may be stored in several spellings to one row, as the shop's
    lookups do.  NULL keys are dropped: they match nothing.
    """
    keyed = df.select(match_key(key_col).alias("_key"), id_col, *extra).where(F.col("_key").isNotNull())
    if not extra:
        return keyed.groupBy("_key").agg(F.min(id_col).alias(id_col))
    best = F.min(F.struct(id_col, *extra))
    return keyed.groupBy("_key").agg(best.alias("_best")).select("_key", "_best.*")


def distinct_lines(checkout_lines: DataFrame) -> DataFrame:
    """Checkout lines with repeats removed: rows equal in (request_id, line_no) are copies."""
    return checkout_lines.dropDuplicates(["request_id", "line_no"])


PRICE_ORDER_LINES_SQL = """
WITH lines AS (SELECT DISTINCT ON (request_id, line_no) * FROM checkout_lines),
prod AS (SELECT lower(trim(sku)) AS k, arg_min(product_id, product_id) AS product_id,
                arg_min(price, product_id) AS price
         FROM products GROUP BY 1)
SELECT l.request_id, l.line_no, p.product_id, l.quantity, p.price AS unit_price,
       CASE WHEN l.quantity * p.price <= 99999999.99 THEN CAST(l.quantity * p.price AS DECIMAL(10,2)) END
         AS line_total
FROM lines l JOIN prod p ON p.k = lower(trim(l.sku))
"""


def price_order_lines(checkout_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Price each distinct checkout line at its product's current price.

    The SKU resolves to the lowest product id with that SKU, active or not.  line_total is
    NULL when the quantity is NULL or the amount does not fit decimal(10,2).
    """
    prices = lowest_id_per_key(products, "sku", "product_id", "price")
    lines = distinct_lines(checkout_lines).select("request_id", "line_no", "quantity", match_key("sku").alias("_key"))
    amount = F.col("quantity") * F.col("price")
    return (lines.join(prices, "_key")
            .select("request_id", "line_no", "product_id", "quantity", F.col("price").alias("unit_price"),
                    F.when(fits_money(amount), amount.cast(MONEY)).alias("line_total")))


RECORD_PAYMENTS_SQL = """
SELECT o.order_id, 'Card' AS payment_option, o.total_amount AS amount, 'Paid' AS payment_status,
       TIMESTAMP '2025-02-01 00:00:00' AS paid_at
FROM shop_orders o
WHERE o.total_amount IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.order_id = o.order_id)
"""


def payment_rows(orders: DataFrame, now: datetime | str, option: str | Column = "Card") -> DataFrame:
    """One full Paid payment per given order (``order_id``, ``total_amount``), stamped ``now``."""
    option_col = F.lit(option) if isinstance(option, str) else option
    return orders.select("order_id", option_col.alias("payment_option"), F.col("total_amount").alias("amount"),
                         F.lit("Paid").alias("payment_status"), ts(now).alias("paid_at"))


def record_payments(shop: Shop, now: datetime | str, option: str = "Card") -> Change:
    """A full Paid payment for each order with a total and no payment row of any status."""
    unpaid = (shop.shop_orders.where(F.col("total_amount").isNotNull())
              .join(shop.payments.select("order_id"), "order_id", "left_anti"))
    new = payment_rows(unpaid, now, option)
    return Change(shop.with_tables(payments=shop.payments.unionByName(new)), new, None, ("payments",), {"payments": new})


# Rules that link products to categories: (name substring, required active flag, category).
# A NULL field matches every product.  Substrings match ignoring case.
DEFAULT_CATEGORY_RULES = [
    ("Shoes", None, "Shoes"),
    ("Jacket", None, "Clothing"),
    ("Jacket", None, "Outdoor"),
    ("Bag", None, "Bags"),
    ("Sports", None, "Sportswear"),
    ("Sports", None, "New Arrivals"),
    (None, False, "Sale"),
]

CATEGORY_RULES_SCHEMA = "name_pattern string, is_active boolean, category_name string"

CATEGORIZE_PRODUCTS_SQL = """
WITH rules(name_pattern, is_active, category_name) AS (VALUES
  ('Shoes', NULL, 'Shoes'), ('Jacket', NULL, 'Clothing'), ('Jacket', NULL, 'Outdoor'),
  ('Bag', NULL, 'Bags'), ('Sports', NULL, 'Sportswear'), ('Sports', NULL, 'New Arrivals'),
  (NULL, false, 'Sale'))
SELECT DISTINCT p.product_id, c.category_id
FROM products p
JOIN rules r ON (r.name_pattern IS NULL OR contains(lower(p.name), lower(r.name_pattern)))
            AND (r.is_active IS NULL OR p.is_active = r.is_active)
JOIN categories c ON c.name = r.category_name
"""


def categorize_products(products: DataFrame, categories: DataFrame, rules: list[tuple] = DEFAULT_CATEGORY_RULES) -> DataFrame:
    """Distinct (product_id, category_id) links from name and status rules.

    The rules are written in code, so their number is known and they are broadcast; the rule test
    runs as a nested-loop join that scans products once.  Category names resolve by exact name with
    an equi-join whose strategy the adaptive planner picks from the measured size of categories; a
    rule whose category does not exist adds nothing.
    """
    rules = products.sparkSession.createDataFrame(rules, CATEGORY_RULES_SCHEMA)
    r = F.broadcast(rules.select(F.lower("name_pattern").alias("_pattern"), F.col("is_active").alias("_active"),
                                 "category_name"))
    cond = ((F.col("_pattern").isNull() | F.lower(F.col("name")).contains(F.col("_pattern")))
            & (F.col("_active").isNull() | (F.col("is_active") == F.col("_active"))))
    cats = categories.select("category_id", F.col("name").alias("category_name"))
    return (products.select("product_id", "name", "is_active").join(r, cond)
            .join(cats, "category_name")
            .select("product_id", "category_id").distinct())


RECOMPUTE_ORDER_TOTALS_SQL = """
SELECT o.order_id, CAST(l.s AS DECIMAL(10,2)) AS total_amount
FROM shop_orders o LEFT JOIN (SELECT order_id, sum(line_total) AS s FROM order_items GROUP BY order_id) l
  ON l.order_id = o.order_id
"""


def recompute_order_totals(shop: Shop, order_ids: DataFrame | None = None) -> Change:
    """Set each targeted order's total to the sum of its lines (NULL when it has none).

    ``order_ids`` limits the change to some orders; by default every order is recomputed.  A sum
    that does not fit decimal(10,2) fails the job (ANSI cast), as it would fail the statement.
    """
    sums = shop.order_items.groupBy("order_id").agg(F.sum("line_total").alias("_sum"))
    orders = shop.shop_orders.join(sums, "order_id", "left")
    new_total = F.col("_sum").cast(MONEY)
    if order_ids is not None:
        targeted = order_ids.select("order_id").distinct().withColumn("_hit", F.lit(True))
        orders = orders.join(targeted, "order_id", "left")
        new_total = F.when(F.col("_hit"), new_total).otherwise(F.col("total_amount"))
    updated = orders.withColumn("total_amount", new_total)
    new_orders = updated.select(*shop.shop_orders.columns)
    applied = updated.where(F.col("_hit")) if order_ids is not None else updated
    return Change(shop.with_tables(shop_orders=new_orders), applied.select("order_id", "total_amount"), None,
                  ("shop_orders",))

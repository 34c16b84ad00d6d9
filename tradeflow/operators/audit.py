"""Audits: row counts and the constraints the shop relies on but Parquet cannot enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.keys import match_key
from tradeflow.model import ORDER_STATUSES, SHOP_TABLES, Shop

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {name}" for name in SHOP_TABLES)


def table_row_counts(shop: Shop) -> DataFrame:
    """Row count of each of the eight shop tables (repeated rows included; empty gives 0)."""
    rows = [shop.table(name).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
            for name in SHOP_TABLES]
    out = rows[0]
    for df in rows[1:]:
        out = out.unionByName(df)
    return out


# Order of the checks in the report.
INTEGRITY_CHECKS = (
    "duplicate_customer_id", "duplicate_email", "duplicate_sku", "duplicate_category_name",
    "duplicate_inventory", "duplicate_link",
    "orphan_order_customer", "orphan_item_order", "orphan_item_product", "orphan_payment_order",
    "orphan_inventory_product", "orphan_link_product", "orphan_link_category",
    "invalid_order_status",
)

_STATUS_LIST = ", ".join(f"'{s}'" for s in ORDER_STATUSES)

INTEGRITY_VIOLATIONS_SQL = f"""
SELECT 'duplicate_customer_id' AS check_name, CAST(count(*) - count(DISTINCT customer_id) AS BIGINT) AS violation_count FROM customers
UNION ALL SELECT 'duplicate_email', CAST(count(*) - count(DISTINCT lower(trim(email))) AS BIGINT) FROM customers
UNION ALL SELECT 'duplicate_sku', CAST(count(*) - count(DISTINCT lower(trim(sku))) AS BIGINT) FROM products
UNION ALL SELECT 'duplicate_category_name', CAST(count(*) - count(DISTINCT lower(trim(name))) AS BIGINT) FROM categories
UNION ALL SELECT 'duplicate_inventory', CAST(count(*) - count(DISTINCT product_id) AS BIGINT) FROM inventory
UNION ALL SELECT 'duplicate_link', CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT product_id, category_id FROM product_categories)) AS BIGINT) FROM product_categories
UNION ALL SELECT 'orphan_order_customer', CAST(count(*) AS BIGINT) FROM shop_orders o WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
UNION ALL SELECT 'orphan_item_order', CAST(count(*) AS BIGINT) FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
UNION ALL SELECT 'orphan_item_product', CAST(count(*) AS BIGINT) FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
UNION ALL SELECT 'orphan_payment_order', CAST(count(*) AS BIGINT) FROM payments p WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = p.order_id)
UNION ALL SELECT 'orphan_inventory_product', CAST(count(*) AS BIGINT) FROM inventory i WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
UNION ALL SELECT 'orphan_link_product', CAST(count(*) AS BIGINT) FROM product_categories l WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id)
UNION ALL SELECT 'orphan_link_category', CAST(count(*) AS BIGINT) FROM product_categories l WHERE NOT EXISTS (SELECT 1 FROM categories c WHERE c.category_id = l.category_id)
UNION ALL SELECT 'invalid_order_status', CAST(count(*) AS BIGINT) FROM shop_orders WHERE status IS NULL OR status NOT IN ({_STATUS_LIST})
"""


def _duplicates(df: DataFrame, name: str, *keys) -> DataFrame:
    """Rows minus distinct keys, as one (check_name, violation_count) row."""
    keyed = df.select(*keys)
    per_key = keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.lit(name).alias("check_name"),
                       F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("violation_count"))


def _orphans(child: DataFrame, parent: DataFrame, key: str, name: str) -> DataFrame:
    """Child rows whose key has no parent row (repeated rows count each time).

    Rows are counted per key before the join, so a best seller's lines are not moved.
    """
    rows = child.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    missing = rows.join(parent.select(key).distinct(), key, "left_anti")
    return missing.agg(F.lit(name).alias("check_name"), F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violation_count"))


def integrity_violations(shop: Shop) -> DataFrame:
    """One row per check (14 rows, zeros included): duplicate keys, orphans and invalid statuses.

    Duplicate counts are rows minus distinct keys, computed with one aggregate per key so no
    key's rows are gathered in one place.  Text keys compare trimmed and lower-cased.
    """
    s = shop
    parts = [
        _duplicates(s.customers, "duplicate_customer_id", "customer_id"),
        _duplicates(s.customers, "duplicate_email", match_key("email").alias("k")),
        _duplicates(s.products, "duplicate_sku", match_key("sku").alias("k")),
        _duplicates(s.categories, "duplicate_category_name", match_key("name").alias("k")),
        _duplicates(s.inventory, "duplicate_inventory", "product_id"),
        _duplicates(s.product_categories, "duplicate_link", "product_id", "category_id"),
        _orphans(s.shop_orders, s.customers, "customer_id", "orphan_order_customer"),
        _orphans(s.order_items, s.shop_orders, "order_id", "orphan_item_order"),
        _orphans(s.order_items, s.products, "product_id", "orphan_item_product"),
        _orphans(s.payments, s.shop_orders, "order_id", "orphan_payment_order"),
        _orphans(s.inventory, s.products, "product_id", "orphan_inventory_product"),
        _orphans(s.product_categories, s.products, "product_id", "orphan_link_product"),
        _orphans(s.product_categories, s.categories, "category_id", "orphan_link_category"),
        s.shop_orders.agg(F.lit("invalid_order_status").alias("check_name"),
                          F.count(F.when(F.col("status").isNull() | ~F.col("status").isin(*ORDER_STATUSES), 1))
                          .cast("bigint").alias("violation_count")),
    ]
    out = parts[0]
    for df in parts[1:]:
        out = out.unionByName(df)
    return out

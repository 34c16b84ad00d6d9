"""Bulk inserts, updates and deletes as pure functions from tables and requests to new tables.

Each operation takes a DataFrame of requests (with a ``request_id`` giving their sequence) and
returns a :class:`~tradeflow.model.Change`.  A batch has the effect of applying its requests one
at a time in request_id order: insert-if-absent keeps the first request per key, an overwrite
keeps the last one, and increments add up.  Requests are reduced to one row per key *before*
they are joined to a table, so a repeated request never multiplies target rows.

Natural keys (email, SKU, category name) match ignoring case and surrounding spaces; a NULL
key matches nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.ids import assign_ids, next_id_base
from tradeflow.functions.keys import canonical_status, match_key
from tradeflow.model import MONEY, Change, Shop
from tradeflow.operators.derive import lowest_id_per_key, ts


def first_new_per_key(requests: DataFrame, key_col: str, existing: DataFrame, existing_key_col: str) -> DataFrame:
    """Requests whose key matches no existing row and no earlier request (NULL keys never match)."""
    keyed = requests.withColumn("_key", match_key(key_col))
    taken = existing.select(match_key(existing_key_col).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    with_key = keyed.where(F.col("_key").isNotNull())
    # Only the earliest request of each key can be applied; a key cannot be split across tasks.
    earliest = (with_key.groupBy("_key").agg(F.min("request_id").alias("request_id"))
                .join(taken, "_key", "left_anti"))
    chosen = with_key.join(earliest, ["_key", "request_id"], "left_semi")
    return chosen.unionByName(keyed.where(F.col("_key").isNull())).drop("_key")


def append_rows(table: DataFrame, rows: DataFrame, id_col: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Unguarded bulk load: every row is appended with an id above the current maximum.

    Returns ``(new_table, applied)`` where ``applied`` is ``request_id, id_col, *columns``.
    """
    numbered = assign_ids(rows.select("request_id", *columns), next_id_base(table, id_col), id_col)
    applied = numbered.select("request_id", id_col, *columns)
    return table.unionByName(applied.select(*table.columns)), applied


def add_customers(shop: Shop, requests: DataFrame, now: datetime | str) -> Change:
    """Insert sign-ups whose email is new; never update an existing customer."""
    new = first_new_per_key(requests.select("request_id", "email", "full_name", "phone"), "email",
                             shop.customers, "email")
    rows = new.withColumn("created_at", ts(now))
    customers, applied = append_rows(shop.customers, rows, "customer_id",
                                     ["email", "full_name", "phone", "created_at"])
    return Change(shop.with_tables(customers=customers), applied, None, ("customers",),
                  {"customers": applied.select(*shop.customers.columns)})


def add_categories(shop: Shop, requests: DataFrame) -> Change:
    """Insert requested categories (``category_name``) whose name is new; a null name is refused."""
    named = requests.select("request_id", F.col("category_name").alias("name")).where(F.col("name").isNotNull())
    new = first_new_per_key(named, "name", shop.categories, "name")
    categories, applied = append_rows(shop.categories, new, "category_id", ["name"])
    return Change(shop.with_tables(categories=categories), applied, None, ("categories",),
                  {"categories": applied.select(*shop.categories.columns)})


def add_products(shop: Shop, requests: DataFrame) -> Change:
    """Insert requested products whose SKU is new.  No inventory row is created.

    A request that lacks a name, SKU, price or active flag is refused and doesn't hold its SKU.
    """
    whole = requests.select("request_id", "name", "sku", "price", "is_active").dropna()
    new = first_new_per_key(whole, "sku", shop.products, "sku")
    products, applied = append_rows(shop.products, new, "product_id", ["name", "sku", "price", "is_active"])
    return Change(shop.with_tables(products=products), applied, None, ("products",),
                  {"products": applied.select(*shop.products.columns)})


def append_products(shop: Shop, requests: DataFrame) -> Change:
    """Append every requested product as given, with no check on its SKU."""
    products, applied = append_rows(shop.products, requests, "product_id", ["name", "sku", "price", "is_active"])
    return Change(shop.with_tables(products=products), applied, None, ("products",),
                  {"products": applied.select(*shop.products.columns)})


def link_product_categories(shop: Shop, requests: DataFrame) -> Change:
    """Link products to categories by SKU and category name when both exist and the pair is new.

    Each name resolves to the lowest matching id.  Several requests for one pair give one link.
    """
    prods = lowest_id_per_key(shop.products, "sku", "product_id")
    cats = lowest_id_per_key(shop.categories, "name", "category_id")
    pairs = (requests.select(match_key("sku").alias("_key"), match_key("category_name").alias("_ckey"))
             .join(prods, "_key")
             .join(cats.withColumnRenamed("_key", "_ckey"), "_ckey")
             .select("product_id", "category_id").distinct()
             .join(shop.product_categories, ["product_id", "category_id"], "left_anti"))
    links = shop.product_categories.unionByName(pairs)
    return Change(shop.with_tables(product_categories=links), pairs, None, ("product_categories",),
                  {"product_categories": pairs})


def update_phones(shop: Shop, requests: DataFrame) -> Change:
    """Overwrite phones by email; the last request per email wins and NULL is a valid new phone."""
    latest = (requests.select(match_key("email").alias("_key"), "request_id", "phone")
              .where(F.col("_key").isNotNull())
              .groupBy("_key")
              .agg(F.max_by(F.struct("phone"), "request_id").alias("_new")))
    joined = (shop.customers.withColumn("_key", match_key("email"))
              .join(latest, "_key", "left"))
    hit = F.col("_new").isNotNull()
    customers = joined.withColumn("phone", F.when(hit, F.col("_new.phone")).otherwise(F.col("phone")))
    applied = customers.where(hit).select("customer_id", "email", "phone")
    return Change(shop.with_tables(customers=customers.select(*shop.customers.columns)), applied, None,
                  ("customers",))


def adjust_prices(shop: Shop, requests: DataFrame) -> Change:
    """Add the summed ``price_delta`` of each SKU's requests to every product with that SKU.

    Not idempotent; a NULL delta adds nothing.  A price outside decimal(10,2) fails the job.
    """
    deltas = (requests.select(match_key("sku").alias("_key"), "price_delta")
              .where(F.col("_key").isNotNull())
              .groupBy("_key").agg(F.coalesce(F.sum("price_delta"), F.lit(0)).alias("_delta")))
    joined = shop.products.withColumn("_key", match_key("sku")).join(deltas, "_key", "left")
    hit = F.col("_delta").isNotNull()
    updated = joined.withColumn("old_price", F.col("price")).withColumn(
        "price", F.when(hit, (F.col("price") + F.col("_delta")).cast(MONEY)).otherwise(F.col("price")))
    applied = updated.where(hit).select("product_id", "sku", "old_price", F.col("price").alias("new_price"))
    return Change(shop.with_tables(products=updated.select(*shop.products.columns)), applied, None, ("products",))


def deactivate_products(shop: Shop, requests: DataFrame) -> Change:
    """Soft delete: clear the active flag of every product with a requested SKU; keep dependents."""
    keys = requests.select(match_key("sku").alias("_key")).where(F.col("_key").isNotNull()).distinct()
    joined = (shop.products.withColumn("_key", match_key("sku"))
              .join(keys.withColumn("_hit", F.lit(True)), "_key", "left"))
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    updated = joined.withColumn("was_active", F.col("is_active")).withColumn(
        "is_active", F.when(hit, F.lit(False)).otherwise(F.col("is_active")))
    applied = updated.where(hit).select("product_id", "sku", "was_active", "is_active")
    return Change(shop.with_tables(products=updated.select(*shop.products.columns)), applied, None, ("products",))


def restock(shop: Shop, requests: DataFrame, now: datetime | str) -> Change:
    """Add requested quantities to every inventory row of products with the SKU; stamp ``now``.

    Products without an inventory row are skipped; unmatched rows keep their values.
    """
    per_key = (requests.select(match_key("sku").alias("_key"), "quantity")
               .where(F.col("_key").isNotNull())
               .groupBy("_key").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("_add")))
    per_product = (shop.products.select("product_id", match_key("sku").alias("_key"))
                   .join(per_key, "_key")
                   .groupBy("product_id").agg(F.sum("_add").alias("_add")))
    joined = shop.inventory.join(per_product, "product_id", "left")
    hit = F.col("_add").isNotNull()
    updated = (joined.withColumn("old_stock", F.col("stock_quantity"))
               .withColumn("stock_quantity",
                           F.when(hit, (F.col("stock_quantity") + F.col("_add")).cast("int"))
                           .otherwise(F.col("stock_quantity")))
               .withColumn("updated_at", F.when(hit, ts(now)).otherwise(F.col("updated_at"))))
    applied = updated.where(hit).select("product_id", "old_stock", "stock_quantity", "updated_at")
    return Change(shop.with_tables(inventory=updated.select(*shop.inventory.columns)), applied, None, ("inventory",))


def ship_orders(shop: Shop, requests: DataFrame) -> Change:
    """Set each requested order (``order_id``) to Shipped, whatever its status was."""
    ids = requests.select("order_id").where(F.col("order_id").isNotNull()).distinct().withColumn("_hit", F.lit(True))
    joined = shop.shop_orders.join(ids, "order_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    updated = joined.withColumn("old_status", F.col("status")).withColumn(
        "status", F.when(hit, F.lit("Shipped")).otherwise(F.col("status")))
    applied = updated.where(hit).select("order_id", "old_status", "status")
    return Change(shop.with_tables(shop_orders=updated.select(*shop.shop_orders.columns)), applied, None,
                  ("shop_orders",))


def shipping_requests(status_requests: DataFrame) -> DataFrame:
    """Status requests that ask for Shipped in any spelling."""
    return status_requests.where(canonical_status("new_status") == "Shipped")


def delete_orders(shop: Shop, order_ids: DataFrame) -> Change:
    """Remove orders together with all their lines and payments, repeats included.

    All three tables are filtered with the same (deduplicated) key set, so the parts of an
    order always go together.  ``applied`` reports rows deleted and left per table.
    """
    ids = order_ids.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    new = {name: shop.table(name).join(ids, "order_id", "left_anti").select(*shop.table(name).columns)
           for name in ("shop_orders", "order_items", "payments")}
    counts = None
    for name in ("shop_orders", "order_items", "payments"):
        marked = shop.table(name).join(ids.withColumn("_hit", F.lit(1)), "order_id", "left")
        row = marked.agg(F.lit(name).alias("table_name"),
                         F.count(F.col("_hit")).alias("rows_deleted"),
                         F.count(F.when(F.col("_hit").isNull(), F.lit(1))).alias("rows_left"))
        counts = row if counts is None else counts.unionByName(row)
    return Change(shop.with_tables(**new), counts, None, ("shop_orders", "order_items", "payments"))


def cancelled_orders(shop_orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly Cancelled."""
    return shop_orders.where(F.col("status") == "Cancelled").select("order_id")


def delete_categories(shop: Shop, requests: DataFrame) -> Change:
    """Delete categories by name (``category_name``) with all their links; products stay."""
    keys = requests.select(match_key("category_name").alias("_key")).where(F.col("_key").isNotNull()).distinct()
    doomed = shop.categories.withColumn("_key", match_key("name")).join(keys, "_key", "left_semi").drop("_key")
    links_removed = (shop.product_categories.join(doomed.select("category_id"), "category_id", "left_semi")
                     .groupBy("category_id").agg(F.count(F.lit(1)).alias("links_removed")))
    applied = (doomed.join(links_removed, "category_id", "left")
               .select("category_id", "name", F.coalesce("links_removed", F.lit(0)).cast("bigint").alias("links_removed")))
    ids = doomed.select("category_id")
    new = shop.with_tables(
        categories=shop.categories.join(ids, "category_id", "left_anti").select(*shop.categories.columns),
        product_categories=shop.product_categories.join(ids, "category_id", "left_anti")
        .select(*shop.product_categories.columns))
    return Change(new, applied, None, ("categories", "product_categories"))


# ---------------------------------------------------------------------------------------------
# The results of the jobs above, stated in SQL over the shop tables and request feeds.

_ADD_SQL = """
WITH r AS (SELECT *, lower(trim({col})) AS k FROM {feed} WHERE action = '{action}'{given}),
keep AS (
  SELECT * FROM r
  WHERE k IS NULL OR (request_id = (SELECT min(r2.request_id) FROM r r2 WHERE r2.k = r.k)
                      AND NOT EXISTS (SELECT 1 FROM {table} t WHERE lower(trim(t.{table_col})) = r.k)))
SELECT request_id,
       CAST((SELECT coalesce(max({id}), 0) FROM {table}) + row_number() OVER (ORDER BY request_id) AS BIGINT) AS {id},
       {columns}
FROM keep
"""

ADD_CUSTOMERS_SQL = _ADD_SQL.format(
    given="", col="email", feed="customer_requests", action="signup", table="customers", table_col="email", id="customer_id",
    columns="email, full_name, phone, TIMESTAMP '2025-02-01 00:00:00' AS created_at")

ADD_CATEGORIES_SQL = _ADD_SQL.format(
    given=" AND category_name IS NOT NULL", col="category_name", feed="catalog_changes", action="add_category", table="categories", table_col="name",
    id="category_id", columns="category_name AS name")

ADD_PRODUCTS_SQL = _ADD_SQL.format(
    given=" AND name IS NOT NULL AND sku IS NOT NULL AND price IS NOT NULL AND is_active IS NOT NULL",
    col="sku", feed="catalog_changes", action="add_product", table="products", table_col="sku", id="product_id",
    columns="name, sku, price, is_active")

APPEND_ROWS_SQL = """
SELECT request_id,
       CAST((SELECT coalesce(max(product_id), 0) FROM products) + row_number() OVER (ORDER BY request_id) AS BIGINT)
         AS product_id,
       name, sku, price, is_active
FROM catalog_changes WHERE action = 'add_product'
"""

ASSIGN_IDS_SQL = """
SELECT request_id,
       CAST((SELECT coalesce(max(customer_id), 0) FROM customers) + row_number() OVER (ORDER BY request_id) AS BIGINT)
         AS customer_id
FROM customer_requests WHERE action = 'signup'
"""

LINK_PRODUCT_CATEGORIES_SQL = """
WITH p AS (SELECT lower(trim(sku)) AS k, min(product_id) AS product_id FROM products GROUP BY 1),
c AS (SELECT lower(trim(name)) AS k, min(category_id) AS category_id FROM categories GROUP BY 1)
SELECT DISTINCT p.product_id, c.category_id
FROM catalog_changes r
JOIN p ON p.k = lower(trim(r.sku))
JOIN c ON c.k = lower(trim(r.category_name))
WHERE r.action = 'link_category'
  AND NOT EXISTS (SELECT 1 FROM product_categories pc
                  WHERE pc.product_id = p.product_id AND pc.category_id = c.category_id)
"""

UPDATE_PHONES_SQL = """
WITH r AS (SELECT lower(trim(email)) AS k, phone,
                  row_number() OVER (PARTITION BY lower(trim(email)) ORDER BY request_id DESC) AS rn
           FROM customer_requests WHERE action = 'phone')
SELECT c.customer_id, c.email, r.phone
FROM customers c JOIN r ON r.k = lower(trim(c.email)) AND r.rn = 1
"""

ADJUST_PRICES_SQL = """
WITH d AS (SELECT lower(trim(sku)) AS k, coalesce(sum(price_delta), 0) AS delta
           FROM catalog_changes WHERE action = 'reprice' AND sku IS NOT NULL GROUP BY 1)
SELECT p.product_id, p.sku, p.price AS old_price, CAST(p.price + d.delta AS DECIMAL(10,2)) AS new_price
FROM products p JOIN d ON d.k = lower(trim(p.sku))
"""

DEACTIVATE_PRODUCTS_SQL = """
SELECT p.product_id, p.sku, p.is_active AS was_active, false AS is_active
FROM products p
WHERE lower(trim(p.sku)) IN (SELECT lower(trim(sku)) FROM catalog_changes WHERE action = 'deactivate')
"""

RESTOCK_SQL = """
WITH q AS (SELECT lower(trim(sku)) AS k, coalesce(sum(quantity), 0) AS q
           FROM catalog_changes WHERE action = 'restock' AND sku IS NOT NULL GROUP BY 1),
pq AS (SELECT p.product_id, sum(q.q) AS q FROM products p JOIN q ON q.k = lower(trim(p.sku)) GROUP BY 1)
SELECT i.product_id, i.stock_quantity AS old_stock, CAST(i.stock_quantity + pq.q AS INTEGER) AS stock_quantity,
       TIMESTAMP '2025-02-01 00:00:00' AS updated_at
FROM inventory i JOIN pq ON pq.product_id = i.product_id
"""

SHIP_ORDERS_SQL = """
SELECT o.order_id, o.status AS old_status, 'Shipped' AS status
FROM shop_orders o
WHERE o.order_id IN (SELECT order_id FROM status_requests WHERE lower(trim(new_status)) = 'shipped')
"""

DELETE_ORDERS_SQL = """
WITH d AS (SELECT DISTINCT order_id FROM shop_orders WHERE status = 'Cancelled')
SELECT 'shop_orders' AS table_name,
       CAST(count(*) FILTER (WHERE order_id IN (SELECT order_id FROM d)) AS BIGINT) AS rows_deleted,
       CAST(count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM d)) AS BIGINT) AS rows_left
FROM shop_orders
UNION ALL
SELECT 'order_items', CAST(count(*) FILTER (WHERE order_id IN (SELECT order_id FROM d)) AS BIGINT),
       CAST(count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM d)) AS BIGINT) FROM order_items
UNION ALL
SELECT 'payments', CAST(count(*) FILTER (WHERE order_id IN (SELECT order_id FROM d)) AS BIGINT),
       CAST(count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM d)) AS BIGINT) FROM payments
"""

DELETE_CATEGORIES_SQL = """
WITH d AS (SELECT * FROM categories
           WHERE lower(trim(name)) IN (SELECT lower(trim(category_name)) FROM catalog_changes
                                       WHERE action = 'delete_category'))
SELECT d.category_id, d.name,
       CAST((SELECT count(*) FROM product_categories pc WHERE pc.category_id = d.category_id) AS BIGINT) AS links_removed
FROM d
"""

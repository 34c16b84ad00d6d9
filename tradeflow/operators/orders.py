"""Order workflows: basket checkout, single-item orders, status changes, seeding and random picks.

A request is decided *before* anything is written: every check runs on the request's rows, the
first failing check gives the refusal, and only accepted requests receive ids and produce
rows.  Header, lines and payment of an order all derive from the same accepted set, so a
refused request leaves nothing behind (all-or-nothing per request).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.ids import assign_ids, next_id_base
from tradeflow.functions.keys import canonical_status, hash_to_long, match_key, seeded_hash
from tradeflow.model import (ERR_CUSTOMER, ERR_GENERIC, ERR_OVERFLOW, ERR_PRODUCT, ERR_TOTAL, MAX_MONEY, MONEY,
                             Change, Shop)
from tradeflow.operators.derive import distinct_lines, lowest_id_per_key, ts
from tradeflow.session import cut_lineage


def _max_money() -> Column:
    return F.lit(MAX_MONEY).cast("decimal(10,2)")


RESULT_COLUMNS = ("request_id", "new_order_id", "total_amount", "error_number", "reason")


def _verdict(checks: list[tuple[Column, int, str]]) -> tuple[Column, Column]:
    """(error_number, reason) of the first failing check, NULL when all pass."""
    number = reason = None
    for failed, err, why in checks:
        if number is None:
            number, reason = F.when(failed, F.lit(err)), F.when(failed, F.lit(why))
        else:
            number, reason = number.when(failed, F.lit(err)), reason.when(failed, F.lit(why))
    return number.cast("int"), reason


def _with_new_order_ids(verdicts: DataFrame, shop_orders: DataFrame, base: Column | None = None,
                        issued: DataFrame | None = None, order_by: str = "request_id") -> DataFrame:
    """Give accepted requests order ids above ``base`` (default: the current maximum), in order of ``order_by``.

    Requests in ``issued`` (request_id, new_order_id) keep the id that they have.

    ``verdicts`` must be stored (checkpointed) rows; the accepted ones are numbered straight from them.
    """
    accepted = verdicts.where(F.col("error_number").isNull())
    rejected = verdicts.where(F.col("error_number").isNotNull()).withColumn("new_order_id", F.lit(None).cast("bigint"))
    if base is None:
        base = next_id_base(shop_orders, "order_id")
    if issued is None:
        return assign_ids(accepted, base, "new_order_id", order_by, stored=True).unionByName(rejected)
    kept = accepted.join(issued, "request_id")
    fresh = cut_lineage(accepted.join(issued, "request_id", "left_anti"))
    return assign_ids(fresh, base, "new_order_id", stored=True).unionByName(kept).unionByName(rejected)


def _order_rows(decided: DataFrame, priced_lines: DataFrame, now: datetime | str) -> dict[str, DataFrame]:
    """Header, line and payment rows of the accepted requests in ``decided``."""
    accepted = decided.where(F.col("new_order_id").isNotNull())
    headers = accepted.select(F.col("new_order_id").alias("order_id"), "customer_id", F.lit("Paid").alias("status"),
                              ts(now).alias("order_date"), F.col("total_amount").cast(MONEY).alias("total_amount"))
    lines = (priced_lines.join(accepted.select("request_id", "new_order_id"), "request_id")
             .select(F.col("new_order_id").alias("order_id"), "product_id", "quantity",
                     F.col("price").alias("unit_price"), F.col("amount").cast(MONEY).alias("line_total")))
    payments = accepted.select(F.col("new_order_id").alias("order_id"),
                               F.coalesce("payment_option", F.lit("Card")).alias("payment_option"),
                               F.col("total_amount").cast(MONEY).alias("amount"), F.lit("Paid").alias("payment_status"),
                               ts(now).alias("paid_at"))
    return {"shop_orders": headers, "order_items": lines, "payments": payments}


def _append_orders(shop: Shop, rows: dict[str, DataFrame]) -> Shop:
    return shop.with_tables(**{name: shop.table(name).unionByName(df) for name, df in rows.items()})


def basket_results(decided: DataFrame) -> DataFrame:
    accepted = F.col("error_number").isNull()
    return decided.select("request_id", "new_order_id",
                          F.when(accepted, F.col("total_amount").cast(MONEY)).alias("total_amount"),
                          "error_number", "reason")


def rejected_requests(decided: DataFrame) -> DataFrame:
    return decided.where(F.col("error_number").isNotNull()).select("request_id", "error_number", "reason")


# ---------------------------------------------------------------------------------------------
# Basket checkout


def priced_basket_lines(shop: Shop, checkout_lines: DataFrame, active_only: bool = True) -> DataFrame:
    """Distinct checkout lines with the matching product (lowest id) and its current price.

    ``amount`` is quantity x price in full precision (never overflows); ``product_id`` is NULL
    when the SKU matches no (active) product.  The product lookup has one row per SKU key, so
    Spark broadcasts it when it is small at run time and otherwise splits the hot best-seller key
    with the adaptive skew-join handling.
    """
    products = shop.products.where(F.col("is_active")) if active_only else shop.products
    lookup = lowest_id_per_key(products, "sku", "product_id", "price")
    return (distinct_lines(checkout_lines)
            .select("request_id", "line_no", "email", "quantity", "payment_option", match_key("sku").alias("_key"))
            .join(lookup, "_key", "left")
            .withColumn("amount", F.col("quantity") * F.col("price"))
            .drop("_key"))


def checkout_verdicts(shop: Shop, checkout_lines: DataFrame, priced: DataFrame | None = None) -> DataFrame:
    """One row per basket: customer, total, line count and the first failing check (if any).

    Checks in order: 50001 customer_not_found, 50002 product_unavailable (a line without an
    active product), 50000 invalid_quantity (NULL or <= 0), 8115 amount_overflow (a line or the
    total above 99999999.99), 50003 non_positive_total.
    """
    if priced is None:
        priced = priced_basket_lines(shop, checkout_lines)
    baskets = priced.groupBy("request_id").agg(
        F.min("email").alias("email"),
        F.min("payment_option").alias("payment_option"),
        F.count(F.lit(1)).alias("line_count"),
        F.max(F.col("product_id").isNull()).alias("_missing"),
        F.max(F.col("quantity").isNull() | (F.col("quantity") <= 0)).alias("_bad_qty"),
        F.max(F.coalesce(F.col("amount") > _max_money(), F.lit(False))).alias("_line_over"),
        F.sum("amount").alias("total_amount"))
    customers = lowest_id_per_key(shop.customers, "email", "customer_id")
    joined = baskets.withColumn("_key", match_key("email")).join(customers, "_key", "left").drop("_key")
    number, reason = _verdict([
        (F.col("customer_id").isNull(), ERR_CUSTOMER, "customer_not_found"),
        (F.col("_missing"), ERR_PRODUCT, "product_unavailable"),
        (F.col("_bad_qty"), ERR_GENERIC, "invalid_quantity"),
        (F.col("_line_over") | (F.col("total_amount") > _max_money()), ERR_OVERFLOW, "amount_overflow"),
        (F.col("total_amount").isNull() | (F.col("total_amount") <= 0), ERR_TOTAL, "non_positive_total"),
    ])
    return joined.select("request_id", "customer_id", "payment_option", "line_count", "total_amount",
                         number.alias("error_number"), reason.alias("reason"))


def place_orders(shop: Shop, checkout_lines: DataFrame, now: datetime | str, id_base: Column | None = None) -> Change:
    """Place each basket as one Paid order with its lines and one full card payment, or refuse it.

    Lines sharing a request_id form one basket; a line repeated with the same line_no counts
    once.  ``applied`` (the per-basket result) carries new_order_id and total_amount, or
    error_number and reason for a refused basket; ``rejected`` lists the refusals.  New ids
    start above ``id_base`` (default: the largest order id in the shop).
    """
    decided, rows = decide_baskets(shop, checkout_lines, now, id_base)
    return Change(_append_orders(shop, rows), basket_results(decided), rejected_requests(decided),
                  ("shop_orders", "order_items", "payments"), rows)


def decide_baskets(shop: Shop, checkout_lines: DataFrame, now: datetime | str,
                   id_base: Column | None = None,
                   issued: DataFrame | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Decide every basket and build the new rows of the accepted ones.

    New order ids start above ``id_base``; baskets in ``issued`` keep theirs.

    Returns the per-basket decisions (with ``new_order_id``) and the header, line and payment
    rows to append, all derived from the same decisions.
    """
    priced = cut_lineage(priced_basket_lines(shop, checkout_lines))
    verdicts = cut_lineage(checkout_verdicts(shop, checkout_lines, priced))
    decided = _with_new_order_ids(verdicts, shop.shop_orders, id_base, issued)
    return decided, _order_rows(decided, priced, now)


def decide_in_order(shop: Shop, priced: DataFrame, order: DataFrame,
                    now: datetime | str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Decide baskets whose lines are priced already; ``order`` (request_id, tick) says which runs first.

    Returns the same as :func:`decide_baskets`, with ``tick``.
    """
    priced = cut_lineage(priced)
    verdicts = cut_lineage(checkout_verdicts(shop, priced, priced).join(order, "request_id"))
    decided = _with_new_order_ids(verdicts, shop.shop_orders, order_by="tick")
    return decided, _order_rows(decided, priced, now)


CHECKOUT_REJECTION_SUMMARY_COLUMNS = ("outcome", "error_number", "basket_count", "line_count")


def checkout_rejection_summary(shop: Shop, checkout_lines: DataFrame) -> DataFrame:
    """How many baskets checkout would accept, and how many it would refuse for each reason."""
    return (checkout_verdicts(shop, checkout_lines)
            .groupBy(F.coalesce("reason", F.lit("accepted")).alias("outcome"), "error_number")
            .agg(F.count(F.lit(1)).alias("basket_count"), F.sum("line_count").cast("bigint").alias("line_count")))


# ---------------------------------------------------------------------------------------------
# Single-item order procedure


def single_item_requests(checkout_lines: DataFrame) -> DataFrame:
    """Baskets with exactly one distinct line, as one request row each."""
    lines = distinct_lines(checkout_lines)
    one_line = lines.groupBy("request_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 1)
    return lines.join(one_line.select("request_id"), "request_id", "left_semi")


def place_single_item_orders(shop: Shop, requests: DataFrame, now: datetime | str) -> Change:
    """Validate and write one Paid order, line and payment per request (email, sku, quantity, option).

    Inactive and zero-priced products are sold.  Checks in order: customer_not_found,
    product_not_found, invalid_quantity (all 50000), amount_overflow (8115).
    """
    customers = lowest_id_per_key(shop.customers, "email", "customer_id")
    products = lowest_id_per_key(shop.products, "sku", "product_id", "price")
    joined = (requests.select("request_id", "line_no", "quantity", "payment_option",
                              match_key("email").alias("_ckey"), match_key("sku").alias("_key"))
              .join(customers.withColumnRenamed("_key", "_ckey"), "_ckey", "left")
              .join(products, "_key", "left")
              .withColumn("amount", F.col("quantity") * F.col("price"))
              .withColumn("total_amount", F.col("amount")))
    number, reason = _verdict([
        (F.col("customer_id").isNull(), ERR_GENERIC, "customer_not_found"),
        (F.col("product_id").isNull(), ERR_GENERIC, "product_not_found"),
        (F.col("quantity").isNull() | (F.col("quantity") <= 0), ERR_GENERIC, "invalid_quantity"),
        (F.col("amount") > _max_money(), ERR_OVERFLOW, "amount_overflow"),
    ])
    verdicts = cut_lineage(joined.withColumn("error_number", number).withColumn("reason", reason).drop("_ckey", "_key"))
    decided = _with_new_order_ids(verdicts, shop.shop_orders)
    priced = decided.select("request_id", "product_id", "quantity", "price", "amount")
    rows = _order_rows(decided, priced, now)
    return Change(_append_orders(shop, rows), basket_results(decided), rejected_requests(decided),
                  ("shop_orders", "order_items", "payments"), rows)


# ---------------------------------------------------------------------------------------------
# Status changes


def status_verdicts(status_requests: DataFrame) -> DataFrame:
    """Each request with its canonical status, or error 50000 invalid_status."""
    canon = canonical_status("new_status")
    return status_requests.select(
        "request_id", "order_id", canon.alias("status"),
        F.when(canon.isNull(), F.lit(ERR_GENERIC)).cast("int").alias("error_number"),
        F.when(canon.isNull(), F.lit("invalid_status")).alias("reason"))


def update_order_statuses(shop: Shop, requests: DataFrame) -> Change:
    """Apply status requests in request order; each order ends with its latest valid request.

    Any status may follow any other.  A valid request for an unknown order gives no row; an
    invalid one (NULL, empty, unknown word) is refused.  Payments are untouched.
    """
    verdicts = status_verdicts(requests)
    valid = verdicts.where(F.col("error_number").isNull())
    existing = shop.shop_orders.select("order_id")
    applied_valid = valid.join(existing, "order_id", "left_semi")
    final = valid.groupBy("order_id").agg(F.max_by("status", "request_id").alias("_final"))
    orders = (shop.shop_orders.join(final, "order_id", "left")
              .withColumn("status", F.coalesce("_final", "status"))
              .select(*shop.shop_orders.columns))
    result = applied_valid.unionByName(verdicts.where(F.col("error_number").isNotNull()))
    return Change(shop.with_tables(shop_orders=orders),
                  result.select("request_id", "order_id", "status", "error_number", "reason"),
                  rejected_requests(verdicts), ("shop_orders",))


# ---------------------------------------------------------------------------------------------
# Random picks and seeding


def random_pick(df: DataFrame, key: str, k: int = 1, seed: int = 0) -> DataFrame:
    """Exactly ``min(k, rows)`` distinct rows, uniformly without replacement, with pick_rank 1..k.

    The sort key is a seeded md5 of the row key, so the pick is reproducible for a seed and does
    not depend on partitioning.  Only the k smallest hashes are kept per task (top-k), so no
    full sort or single-task gather of the input happens.
    """
    hashed = df.withColumn("_h", seeded_hash(seed, key))
    top = hashed.orderBy("_h", key).limit(k)
    return (top.withColumn("pick_rank", F.row_number().over(Window.orderBy("_h", key)).cast("int"))
            .drop("_h"))


def numbered(df: DataFrame, key: str, position: str = "_pos") -> DataFrame:
    """``df`` with a dense 1-based ``position`` by unique ``key``, computed without one-task windows."""
    zero = F.lit(0).cast("bigint")
    return assign_ids(df, zero, position, order_by=key)


def seed_orders(shop: Shop, now: datetime | str, n: int = 30, seed: int = 0) -> Change:
    """``n`` random Paid orders: a random customer buys one unit of a random active product by card.

    Customers and active products are drawn uniformly with replacement from seeded hashes of
    the order number; the draw is a position in a dense numbering of each table, resolved by an
    equi-join (no per-row driver loop, no cross join).
    """
    spark = shop.shop_orders.sparkSession
    customers = numbered(shop.customers.select("customer_id"), "customer_id")
    products = numbered(shop.products.where(F.col("is_active")).select("product_id", "price"), "product_id")
    n_customers = shop.customers.agg(F.count(F.lit(1))).scalar()
    n_products = shop.products.where(F.col("is_active")).agg(F.count(F.lit(1))).scalar()
    base = next_id_base(shop.shop_orders, "order_id")
    draws = spark.range(n).select(
        (base + F.col("id") + 1).alias("order_id"),
        (hash_to_long(seeded_hash(seed, F.lit("customer"), F.col("id"))) % n_customers + 1).alias("_cpos"),
        (hash_to_long(seeded_hash(seed, F.lit("product"), F.col("id"))) % n_products + 1).alias("_ppos"))
    seeded = (draws.join(customers.withColumnRenamed("_pos", "_cpos"), "_cpos")
              .join(products.withColumnRenamed("_pos", "_ppos"), "_ppos")
              .select("order_id", "customer_id", "product_id", F.lit(1).alias("quantity"),
                      F.col("price").alias("unit_price"), F.col("price").alias("total_amount"),
                      F.lit("Paid").alias("status"), F.lit("Card").alias("payment_option"),
                      F.lit("Paid").alias("payment_status"), ts(now).alias("paid_at")))
    rows = {
        "shop_orders": seeded.select("order_id", "customer_id", "status", ts(now).alias("order_date"), "total_amount"),
        "order_items": seeded.select("order_id", "product_id", "quantity", "unit_price",
                                     F.col("unit_price").alias("line_total")),
        "payments": seeded.select("order_id", "payment_option", F.col("total_amount").alias("amount"),
                                  "payment_status", "paid_at"),
    }
    return Change(_append_orders(shop, rows), seeded, None, ("shop_orders", "order_items", "payments"), rows)


# ---------------------------------------------------------------------------------------------
# The results of the order workflows, stated in SQL over the shop tables and request feeds.

_STATUS_CASE = ("CASE lower(trim(new_status)) WHEN 'pending' THEN 'Pending' WHEN 'paid' THEN 'Paid' "
                "WHEN 'cancelled' THEN 'Cancelled' WHEN 'shipped' THEN 'Shipped' "
                "WHEN 'completed' THEN 'Completed' END")

UPDATE_ORDER_STATUSES_SQL = f"""
WITH v AS (SELECT request_id, order_id, {_STATUS_CASE} AS status FROM status_requests)
SELECT request_id, order_id, status, CAST(NULL AS INTEGER) AS error_number, CAST(NULL AS VARCHAR) AS reason
FROM v WHERE status IS NOT NULL AND order_id IN (SELECT order_id FROM shop_orders)
UNION ALL
SELECT request_id, order_id, NULL, 50000, 'invalid_status' FROM v WHERE status IS NULL
"""

_BASKETS_SQL = """
WITH l AS (SELECT DISTINCT ON (request_id, line_no) * FROM checkout_lines),
cust AS (SELECT lower(trim(email)) AS k, min(customer_id) AS customer_id FROM customers GROUP BY 1),
prod AS (SELECT lower(trim(sku)) AS k, min(product_id) AS product_id, arg_min(price, product_id) AS price
         FROM products WHERE is_active GROUP BY 1),
pl AS (SELECT l.*, p.product_id, p.price, l.quantity * p.price AS amount
       FROM l LEFT JOIN prod p ON p.k = lower(trim(l.sku))),
b AS (SELECT request_id, min(email) AS email, count(*) AS line_count,
             bool_or(product_id IS NULL) AS missing,
             bool_or(quantity IS NULL OR quantity <= 0) AS bad_qty,
             bool_or(coalesce(amount > 99999999.99, false)) AS line_over,
             sum(amount) AS total
      FROM pl GROUP BY request_id),
v AS (SELECT b.*, c.customer_id,
             CASE WHEN c.customer_id IS NULL THEN 50001 WHEN missing THEN 50002 WHEN bad_qty THEN 50000
                  WHEN line_over OR total > 99999999.99 THEN 8115 WHEN total IS NULL OR total <= 0 THEN 50003
             END AS error_number,
             CASE WHEN c.customer_id IS NULL THEN 'customer_not_found' WHEN missing THEN 'product_unavailable'
                  WHEN bad_qty THEN 'invalid_quantity' WHEN line_over OR total > 99999999.99 THEN 'amount_overflow'
                  WHEN total IS NULL OR total <= 0 THEN 'non_positive_total' END AS reason
      FROM b LEFT JOIN cust c ON c.k = lower(trim(b.email)))
"""

PLACE_ORDERS_SQL = _BASKETS_SQL + """
SELECT request_id,
       CASE WHEN error_number IS NULL THEN CAST((SELECT max(order_id) FROM shop_orders)
            + row_number() OVER (PARTITION BY error_number IS NULL ORDER BY request_id) AS BIGINT) END AS new_order_id,
       CASE WHEN error_number IS NULL THEN CAST(total AS DECIMAL(10,2)) END AS total_amount,
       CAST(error_number AS INTEGER) AS error_number, reason
FROM v
"""

CHECKOUT_REJECTION_SUMMARY_SQL = _BASKETS_SQL + """
SELECT coalesce(reason, 'accepted') AS outcome, CAST(error_number AS INTEGER) AS error_number,
       CAST(count(*) AS BIGINT) AS basket_count, CAST(sum(line_count) AS BIGINT) AS line_count
FROM v GROUP BY 1, 2
"""

PLACE_SINGLE_ITEM_ORDERS_SQL = """
WITH l AS (SELECT DISTINCT ON (request_id, line_no) * FROM checkout_lines),
one AS (SELECT * FROM l WHERE request_id IN (SELECT request_id FROM l GROUP BY 1 HAVING count(*) = 1)),
cust AS (SELECT lower(trim(email)) AS k, min(customer_id) AS customer_id FROM customers GROUP BY 1),
prod AS (SELECT lower(trim(sku)) AS k, min(product_id) AS product_id, arg_min(price, product_id) AS price
         FROM products GROUP BY 1),
v AS (SELECT one.request_id, one.quantity * p.price AS amount,
             CASE WHEN c.customer_id IS NULL THEN 'customer_not_found' WHEN p.product_id IS NULL THEN 'product_not_found'
                  WHEN one.quantity IS NULL OR one.quantity <= 0 THEN 'invalid_quantity'
                  WHEN one.quantity * p.price > 99999999.99 THEN 'amount_overflow' END AS reason
      FROM one LEFT JOIN cust c ON c.k = lower(trim(one.email)) LEFT JOIN prod p ON p.k = lower(trim(one.sku)))
SELECT request_id,
       CASE WHEN reason IS NULL THEN CAST((SELECT max(order_id) FROM shop_orders)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY request_id) AS BIGINT) END AS new_order_id,
       CASE WHEN reason IS NULL THEN CAST(amount AS DECIMAL(10,2)) END AS total_amount,
       CAST(CASE WHEN reason = 'amount_overflow' THEN 8115 WHEN reason IS NOT NULL THEN 50000 END AS INTEGER)
         AS error_number,
       reason
FROM v
"""

"""Mending a dirty shop, so that it keeps every constraint that its scripts rely on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.keys import canonical_status, match_key
from tradeflow.model import SHOP_TABLES, Shop
from tradeflow.operators import audit
from tradeflow.plans.output import write_table
from tradeflow.session import cut_lineage

# Tables whose rows are one thing if this text is equal, ignoring case and surrounding spaces.
NATURAL_KEYS = {"customers": ("customer_id", "email"), "products": ("product_id", "sku"), "categories": ("category_id", "name")}
# What each table's rows point to, in the order in which it is checked.  Parents stand before their children.
PARENTS = {
    "shop_orders": {"customer_id": "customers"},
    "inventory": {"product_id": "products"},
    "product_categories": {"product_id": "products", "category_id": "categories"},
    "order_items": {"order_id": "shop_orders", "product_id": "products"},
    "payments": {"order_id": "shop_orders"},
}

# Ids that need a change are broadcast up to this many, at 8 or 16 bytes each.
MOST_BROADCAST = 1_000_000


def looked_up(ids: DataFrame) -> DataFrame:
    """``ids`` stored, and broadcast if they are few.

    In a shop that is mostly clean few ids are merged or missing, so the rows that name them need not be moved.
    Spark would take stored ids to be as many as the rows they were picked from.
    """
    stored = cut_lineage(ids)
    return F.broadcast(stored) if stored.limit(MOST_BROADCAST + 1).count() <= MOST_BROADCAST else stored


def merged_ids(table: DataFrame, id_col: str, text: str) -> DataFrame:
    """``id_col, into``: rows that give way to the row with the lowest id of their text.  A null text is nobody's copy."""
    keyed = table.select(id_col, match_key(text).alias("_key")).where("_key IS NOT NULL")
    shared = keyed.groupBy("_key").agg(F.min(id_col).alias("into"), F.count("*").alias("_rows")).where("_rows > 1")
    return keyed.join(shared, "_key").where(F.col(id_col) > F.col("into")).select(id_col, "into")


def renamed(table: DataFrame, id_col: str, merged: DataFrame) -> DataFrame:
    """``table`` with every merged id replaced by the one it merged into."""
    joined = table.join(merged, id_col, "left").withColumn(id_col, F.coalesce("into", id_col))
    return joined.select(*table.columns)


def checked(table: DataFrame, parents: dict[str, DataFrame], reason: Column) -> DataFrame:
    """``table`` with ``reason``: why a row cannot stay, or null.  ``parents`` has the tables that ids must be in."""
    rows = table
    for id_col, parent in parents.items():
        missing = table.select(id_col).distinct().join(parent.select(id_col), id_col, "left_anti")
        rows = rows.join(looked_up(missing.withColumn(f"_no_{id_col}", F.lit(True))), id_col, "left")
        unknown = F.col(id_col).isNull() | F.col(f"_no_{id_col}")
        reason = F.coalesce(reason, F.when(unknown, F.lit(f"unknown {id_col}")))
    return rows.select(*table.columns, reason.alias("reason"))


def merged_stock(inventory: DataFrame, merged: DataFrame) -> DataFrame:
    """One row for each product.

    Of several counts of one product the latest holds, and of those the lowest.  The stock of
    products that merged is added up, since each lies on a shelf of its own.
    """
    last = inventory.groupBy("product_id").agg(
        F.max("updated_at").alias("updated_at"),
        F.max_by("stock_quantity", F.struct("updated_at", -F.col("stock_quantity"))).alias("stock_quantity"))
    whole = renamed(last, "product_id", merged).groupBy("product_id").agg(
        F.sum("stock_quantity").cast("int").alias("stock_quantity"), F.max("updated_at").alias("updated_at"))
    return whole.select(*inventory.columns)


def repair_shop(shop: Shop, database: str) -> DataFrame:
    """Write a mended copy of ``shop`` to ``database``, and set aside what cannot be mended.

    Customers, products and categories with one email, SKU or name merge into the lowest id, and all
    rows follow.  Order statuses get their canonical spelling.  Orders with another status, and rows
    that name something missing or set aside, go to ``<table>_quarantine`` with a reason.  Then each
    product keeps one row of stock and each link one row; repeated lines and payments are real and stay.

    Also writes ``integrity_audit`` of the mended tables.  Returns for each table ``table_name, rows_in,
    rows_merged, rows_quarantined, rows_kept``.
    """
    spark: SparkSession = shop.products.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    merged = {name: looked_up(merged_ids(shop.table(name), *key)) for name, key in NATURAL_KEYS.items()}
    of_id = {id_col: merged[name] for name, (id_col, _) in NATURAL_KEYS.items()}
    none = F.lit(None).cast("string")
    kept, aside = {}, {}
    for name, (id_col, _) in NATURAL_KEYS.items():
        kept[name] = write_table(shop.table(name).join(merged[name], id_col, "left_anti").select(*shop.table(name).columns),
                                 database, name)
        aside[name] = write_table(shop.table(name).limit(0).withColumn("reason", none), database, f"{name}_quarantine")
    for name, parents in PARENTS.items():
        table, reason = shop.table(name), none
        if name == "shop_orders":
            reason = F.when(canonical_status("status").isNull(), F.lit("unknown status"))
        stock = name == "inventory"
        for id_col in parents:
            if id_col in of_id and not stock:
                table = renamed(table, id_col, of_id[id_col])
        # Stock is merged by its own product first, so its rows keep their ids until then.
        known = {id_col: shop.table(parent) if stock else kept[parent] for id_col, parent in parents.items()}
        rows = checked(table, known, reason)
        good = rows.where("reason IS NULL").drop("reason")
        if name == "shop_orders":
            good = good.withColumn("status", canonical_status("status"))
        elif stock:
            good = merged_stock(good, of_id["product_id"])
        elif name == "product_categories":
            good = good.distinct()
        kept[name] = write_table(good, database, name)
        aside[name] = write_table(rows.where("reason IS NOT NULL"), database, f"{name}_quarantine")
    write_table(audit.integrity_violations(Shop(**kept)), database, "integrity_audit")

    def count(df: DataFrame, column: str) -> DataFrame:
        return df.agg(F.count("*").alias(column))

    def summary(name: str) -> DataFrame:
        counts = shop.table(name).agg(F.lit(name).alias("table_name"), F.count("*").alias("rows_in"),
                                      count(aside[name], "n").scalar().alias("rows_quarantined"),
                                      count(kept[name], "n").scalar().alias("rows_kept"))
        gone = F.col("rows_in") - F.col("rows_quarantined") - F.col("rows_kept")
        return counts.select("table_name", "rows_in", gone.alias("rows_merged"), "rows_quarantined", "rows_kept")

    return write_table(reduce(DataFrame.union, map(summary, SHOP_TABLES)), database, "repair_summary")

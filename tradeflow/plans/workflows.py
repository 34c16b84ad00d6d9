"""Whole-shop workflows: ingest with quarantine, publish, view materialisation, seeding, and the
run that applies all four request feeds and switches the live shop only when every step worked."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.keys import canonical_status
from tradeflow.model import NULLABLE_COLUMNS, SHOP_SCHEMAS, SHOP_TABLES, Change, Shop
from tradeflow.operators import audit, derive, orders, reports
from tradeflow.plans import feeds
from tradeflow.plans.output import new_database, publish_shop, switch_shop, write_table, write_tables
from tradeflow.session import cut_lineage
from tradeflow.sources.tables import check_schema, shop_from_catalog, table_path


def _count(df: DataFrame) -> F.Column:
    """Row count of ``df`` as a scalar subquery (evaluated once, no join)."""
    return df.agg(F.count(F.lit(1))).scalar()


# ---------------------------------------------------------------------------------------------
# Ingest


def validation_reason(name: str, df: DataFrame) -> F.Column:
    """Why a row of table ``name`` fails validation, or NULL when it passes.

    A required column (every column but the nullable ones) must not be NULL; an order status
    must be one of the five in any case and spacing.
    """
    reason = None
    for field in SHOP_SCHEMAS[name].fields:
        if field.name in NULLABLE_COLUMNS.get(name, set()):
            continue
        failed = F.col(field.name).isNull()
        text = F.lit(f"null {field.name}")
        reason = F.when(failed, text) if reason is None else reason.when(failed, text)
    if name == "shop_orders":
        bad = canonical_status("status").isNull()
        reason = reason.when(bad, F.lit("invalid status"))
    return reason


def ingest_shop_tables(spark: SparkSession, folder: str, database: str) -> DataFrame:
    """Read the eight raw tables with their declared schemas, validate every row, quarantine failures.

    A missing column or a wrong type fails the job (before any row is read).  Passing rows are
    written as catalog tables under the table's name, with order statuses in canonical spelling;
    failing rows are written to ``<table>_quarantine`` with a reason.  Repeated rows and keys are
    loaded as they are.  Returns ``table_name, rows_read, rows_loaded, rows_quarantined``.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    counts = []
    for name in SHOP_TABLES:
        raw = check_schema(spark.read.parquet(table_path(folder, name)), SHOP_SCHEMAS[name], name)
        checked = raw.withColumn("_reason", validation_reason(name, raw))
        good = checked.where(F.col("_reason").isNull()).drop("_reason")
        if name == "shop_orders":
            good = good.withColumn("status", canonical_status("status"))
        bad = checked.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
        loaded = write_table(good, database, name)
        quarantined = write_table(bad, database, f"{name}_quarantine")
        counts.append((name, raw, loaded, quarantined))
    out = None
    for name, raw, loaded, quarantined in counts:
        row = raw.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_read"),
                      _count(loaded).alias("rows_loaded"), _count(quarantined).alias("rows_quarantined"))
        out = row if out is None else out.unionByName(row)
    return out


# ---------------------------------------------------------------------------------------------
# Views


def materialize_shop_views(shop: Shop, database: str) -> DataFrame:
    """Write the product-stock and order-summary views as tables; report their row counts."""
    spark = shop.products.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    written = write_tables({"product_stock_view": reports.product_stock_view(shop),
                            "order_summary_view": reports.order_summary_view(shop)}, database)
    out = None
    for name, df in written.items():
        row = df.agg(F.lit(name).alias("view_name"), F.count(F.lit(1)).alias("row_count"))
        out = row if out is None else out.unionByName(row)
    return out


# ---------------------------------------------------------------------------------------------
# Seeding


def seed_shop(base: Shop, now: datetime | str, seed: int, database: str) -> DataFrame:
    """Seed an empty shop from a customer list, a category list and a catalogue.

    Inventory is derived from product ids, category links from the name rules, and one random
    Paid order per customer (random customer and active product, with replacement) is seeded.
    The shop is published to ``database``; the result is the row count of each table.
    """
    spark = base.customers.sparkSession
    empty = {name: spark.createDataFrame([], SHOP_SCHEMAS[name]) for name in SHOP_TABLES}
    shop = Shop(**{**empty, "customers": base.customers, "categories": base.categories, "products": base.products})
    shop = shop.with_tables(inventory=derive.initial_inventory(shop.products, now),
                            product_categories=derive.categorize_products(shop.products, shop.categories))
    n_orders = base.customers.count()
    seeded = orders.seed_orders(shop, now, n=n_orders, seed=seed).shop
    publish_shop(spark, seeded, database)
    return audit.table_row_counts(shop_from_catalog(spark, database))


# ---------------------------------------------------------------------------------------------
# All feeds


def _materialised(change: Change) -> Change:
    """Checkpoint a step's per-request outcome, which the summary and later steps read again.

    The changed tables themselves stay plans: each step stores its own intermediate results
    (new ids, verdicts, priced lines), so a table's plan is a scan, those stored rows and keyed
    joins, and writing whole tables after every step would multiply the output written by the
    number of steps.  They are written once, in the new version.
    """
    return Change(change.shop, cut_lineage(change.applied),
                  None if change.rejected is None else cut_lineage(change.rejected), change.changed_tables)


def apply_all_requests(spark: SparkSession, shop: Shop, feeds_in: dict[str, DataFrame], now: datetime | str,
                       live_database: str, version_prefix: str = "tf_shop") -> DataFrame:
    """Apply customer requests, catalogue changes, checkout baskets and status requests, in order.

    Each step runs on the tables the previous one produced.  The new shop is written to a new
    version database; only after every table is written are the live names switched to it, so a
    failure leaves the live shop untouched, and a rerun (same inputs, same clock) writes the same
    shop again.  The integrity audit of the result is stored beside it.  Returns one row per feed:
    ``feed_name, requests, applied, rejected``.
    """
    customers = _materialised(feeds.apply_customer_requests(shop, feeds_in["customer_requests"], now))
    catalog = _materialised(feeds.apply_catalog_changes(customers.shop, feeds_in["catalog_changes"], now))
    checkout = _materialised(orders.place_orders(catalog.shop, feeds_in["checkout_lines"], now))
    statuses = _materialised(orders.update_order_statuses(checkout.shop, feeds_in["status_requests"]))
    final = statuses.shop

    version = new_database(spark, version_prefix)
    written = write_tables(final.tables(), version)
    write_table(audit.integrity_violations(Shop(**written)), version, "integrity_audit")
    switch_shop(spark, version, live_database)

    def summary(feed: str, requests: DataFrame, applied: DataFrame, rejected: DataFrame | None) -> DataFrame:
        n_rej = _count(rejected) if rejected is not None else F.lit(0).cast("bigint")
        return requests.agg(F.lit(feed).alias("feed_name"), F.countDistinct("request_id").alias("requests"),
                            _count(applied).alias("applied"), n_rej.alias("rejected"))

    rows = [
        summary("customer_requests", feeds_in["customer_requests"], customers.applied.where("applied"), None),
        summary("catalog_changes", feeds_in["catalog_changes"], catalog.applied.where("applied"), None),
        summary("checkout_lines", feeds_in["checkout_lines"],
                checkout.applied.where(F.col("new_order_id").isNotNull()), checkout.rejected),
        summary("status_requests", feeds_in["status_requests"],
                statuses.applied.where(F.col("error_number").isNull()), statuses.rejected),
    ]
    out = rows[0]
    for df in rows[1:]:
        out = out.unionByName(df)
    return write_table(out, version, "feed_summary")

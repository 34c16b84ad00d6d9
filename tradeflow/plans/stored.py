"""A shop kept as catalog tables that jobs change one after another.

The eight tables have fixed names in one database.  A change that only adds rows is inserted into
them.  Any other change writes new files for the tables it touches, and points the names at them
once all are written, so readers never meet a half-written table.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.model import Change, Shop
from tradeflow.operators import changes, orders
from tradeflow.plans.output import write_tables
from tradeflow.session import cut_lineage, run_token
from tradeflow.sources.tables import shop_from_catalog


class StoredShop:
    """The shop stored in ``database``; ``tables()`` always gives its present state."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark, self.database = spark, database

    @classmethod
    def create(cls, shop: Shop, database: str) -> StoredShop:
        """Store ``shop`` under its table names; refuses if the database holds any of them."""
        spark = shop.products.sparkSession
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        write_tables(shop.tables(), database)
        return cls(spark, database)

    def tables(self) -> Shop:
        return shop_from_catalog(self.spark, self.database)

    def apply(self, change: Change) -> None:
        """Write the tables that ``change`` touches, or just its rows when it only adds some."""
        if change.added is not None:
            # New ids follow from the tables, so all rows are settled before any table grows.
            rows = {name: cut_lineage(df) for name, df in change.added.items()}
            for name, df in rows.items():
                df.select(*change.shop.table(name).columns).write.insertInto(f"{self.database}.{name}")
            return
        root = f"{self.spark.catalog.getDatabase(self.database).locationUri}/versions/{run_token()}"
        for name in change.changed_tables:
            change.shop.table(name).write.parquet(f"{root}/{name}")
        for name in change.changed_tables:
            self.spark.sql(f"ALTER TABLE `{self.database}`.`{name}` SET LOCATION '{root}/{name}'")

    def define_views(self) -> None:
        """Name the product-stock and order-summary views; they show the tables as they are when read."""
        db = f"`{self.database}`"
        self.spark.sql(f"""
            CREATE OR REPLACE VIEW {db}.product_stock_view AS
            SELECT product_id, name, sku, price, is_active, stock_quantity, updated_at
            FROM {db}.inventory JOIN {db}.products USING (product_id)""")
        self.spark.sql(f"""
            CREATE OR REPLACE VIEW {db}.order_summary_view AS
            SELECT order_id, order_date, status AS order_status, total_amount, full_name AS customer_name, email,
                   payment_status, payment_option, paid_at
            FROM {db}.customers JOIN {db}.shop_orders USING (customer_id) LEFT JOIN {db}.payments USING (order_id)""")


def change_steps(feeds_in: dict[str, DataFrame], now: datetime | str) -> dict[str, tuple[Callable[[Shop], Change], str]]:
    """Each step's change, and how the rows it updated or deleted are counted in what it applied."""
    def customer(action: str) -> DataFrame:
        return feeds_in["customer_requests"].where(F.col("action") == action)

    def catalog(action: str) -> DataFrame:
        return feeds_in["catalog_changes"].where(F.col("action") == action)

    to_ship = changes.shipping_requests(feeds_in["status_requests"])
    each = "count(*)"
    return {
        "add_customers": (lambda s: changes.add_customers(s, customer("signup"), now), each),
        "add_categories": (lambda s: changes.add_categories(s, catalog("add_category")), each),
        "add_products": (lambda s: changes.add_products(s, catalog("add_product")), each),
        "link_product_categories": (lambda s: changes.link_product_categories(s, catalog("link_category")), each),
        "place_orders": (lambda s: orders.place_orders(s, feeds_in["checkout_lines"], now), each),
        "update_phones": (lambda s: changes.update_phones(s, customer("phone")), each),
        "adjust_prices": (lambda s: changes.adjust_prices(s, catalog("reprice")), each),
        "deactivate_products": (lambda s: changes.deactivate_products(s, catalog("deactivate")), each),
        "restock": (lambda s: changes.restock(s, catalog("restock"), now), each),
        "ship_orders": (lambda s: changes.ship_orders(s, to_ship), each),
        "delete_orders": (lambda s: changes.delete_orders(s, changes.cancelled_orders(s.shop_orders)),
                          "sum(rows_deleted)"),
        "delete_categories": (lambda s: changes.delete_categories(s, catalog("delete_category")),
                              "coalesce(sum(1 + links_removed), 0)"),
    }


def run_change_scripts(stored: StoredShop, feeds_in: dict[str, DataFrame], now: datetime | str) -> DataFrame:
    """Insert, update and delete in twelve steps, each on the tables as the step before left them.

    Returns ``step_no, step, rows_changed``: the rows inserted, matched by an update or deleted.
    """
    done = []
    for number, (step, (change_of, counted)) in enumerate(change_steps(feeds_in, now).items(), 1):
        change = change_of(stored.tables())
        if change.added is None:
            rows = change.applied.selectExpr(counted).first()[0]
            stored.apply(change)
        else:
            before = _sizes(stored, change)
            stored.apply(change)
            rows = _sizes(stored, change) - before
        done.append((number, step, rows))
    return stored.spark.createDataFrame(done, "step_no int, step string, rows_changed bigint")


def _sizes(stored: StoredShop, change: Change) -> int:
    """Rows in the tables that the change touches; Parquet footers alone tell."""
    return sum(stored.tables().table(name).count() for name in change.changed_tables)


def query_live_views(stored: StoredShop, restocks: DataFrame, checkout_lines: DataFrame,
                     now: datetime | str) -> DataFrame:
    """How both views differ after stock arrived and orders were placed in the tables below them.

    Returns ``view_name, rows_before, rows_after, rows_new, rows_gone``; a row counts as often as it
    occurs.
    """
    views = ("product_stock_view", "order_summary_view")
    stored.define_views()
    before = {view: cut_lineage(stored.spark.table(f"{stored.database}.{view}")) for view in views}
    stored.apply(changes.restock(stored.tables(), restocks, now))
    stored.apply(orders.place_orders(stored.tables(), checkout_lines, now))
    out = None
    for view in views:
        after = stored.spark.table(f"{stored.database}.{view}")
        both = before[view].withColumn("_new", F.lit(0)).unionByName(after.withColumn("_new", F.lit(1)))
        kinds = both.groupBy(*after.columns).agg(F.sum("_new").alias("_after"), F.sum(1 - F.col("_new")).alias("_before"))

        def total(rows: F.Column, name: str) -> F.Column:
            return F.coalesce(F.sum(rows), F.lit(0)).cast("bigint").alias(name)

        more = F.col("_after") - F.col("_before")
        row = kinds.agg(total(F.col("_before"), "rows_before"), total(F.col("_after"), "rows_after"),
                        total(F.greatest(more, F.lit(0)), "rows_new"), total(F.greatest(-more, F.lit(0)), "rows_gone"))
        row = row.select(F.lit(view).alias("view_name"), "*")
        out = row if out is None else out.unionByName(row)
    return out

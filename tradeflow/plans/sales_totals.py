"""Best sellers kept current while the shop changes, without counting all order lines again."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.model import MONEY_SUM, Change, Shop
from tradeflow.operators.reports import top_sellers
from tradeflow.plans.output import write_table
from tradeflow.plans.stored import StoredShop, change_steps
from tradeflow.session import cut_lineage, run_token

TOTALS = "product_totals"


def line_totals(order_items: DataFrame, sign: int = 1) -> DataFrame:
    """Lines, quantity and revenue per product; with sign -1, what they take away from the totals."""
    return order_items.groupBy("product_id").agg(
        (sign * F.count("*")).alias("line_count"), (sign * F.sum("quantity")).cast("bigint").alias("total_quantity"),
        (sign * F.sum("line_total")).cast(MONEY_SUM).alias("total_revenue"))


def difference(before: Shop, change: Change) -> DataFrame | None:
    """How ``change`` alters the totals, from the lines that it adds or deletes alone; None if it has none."""
    if "order_items" not in change.changed_tables:
        return None
    if change.added is not None:
        return line_totals(change.added["order_items"])
    deleted = before.shop_orders.join(change.shop.shop_orders, "order_id", "left_anti").select("order_id")
    return line_totals(before.order_items.join(deleted, "order_id", "left_semi"), -1)


def steps_with_totals(stored: StoredShop, feeds_in: dict[str, DataFrame], now: datetime | str) -> Iterator[int]:
    """Run the change scripts on ``stored``; yields 0 at first and each step's number once it is done.

    At each of these moments the table ``product_totals`` beside the shop has the totals of every
    product on an order line.  New totals are written in full, one row for each product, and then take the
    place of the old ones.
    """
    spark, database = stored.spark, stored.database
    write_table(line_totals(stored.tables().order_items), database, TOTALS)
    yield 0
    for number, (change_of, _) in enumerate(change_steps(feeds_in, now).values(), 1):
        before = stored.tables()
        change = change_of(before)
        if change.added is not None:
            # Stored first, so that the totals and the shop get the same rows.
            change = replace(change, added={name: cut_lineage(df) for name, df in change.added.items()})
        altered = difference(before, change)
        if altered is not None:
            totals = spark.table(f"{database}.{TOTALS}").unionByName(altered).groupBy("product_id").agg(
                F.sum("line_count").alias("line_count"), F.sum("total_quantity").alias("total_quantity"),
                F.sum("total_revenue").cast(MONEY_SUM).alias("total_revenue")).where("line_count > 0")
            place = f"{spark.catalog.getDatabase(database).locationUri}/versions/{run_token()}/{TOTALS}"
            totals.write.parquet(place)
        stored.apply(change)
        if altered is not None:
            spark.sql(f"ALTER TABLE `{database}`.`{TOTALS}` SET LOCATION '{place}'")
        yield number


def best_sellers_through_changes(stored: StoredShop, feeds_in: dict[str, DataFrame], now: datetime | str,
                                 n: int = 5) -> DataFrame:
    """The ``n`` best sellers before the change scripts (``step_no`` 0) and after each of their steps."""
    found = []
    for step in steps_with_totals(stored, feeds_in, now):
        top = top_sellers(stored.spark.table(f"{stored.database}.{TOTALS}"), stored.tables().products, n).collect()
        found += [(step, place, *row) for place, row in enumerate(top, 1)]
    return stored.spark.createDataFrame(found, "step_no int, place int, product_id bigint, product_name string, "
                                               "total_quantity bigint, total_revenue decimal(20,2)")

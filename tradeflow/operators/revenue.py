"""What the money collected from each order earned for its products."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.ids import number_in_order
from tradeflow.model import MONEY_SUM
from tradeflow.session import cut_lineage

CENTS = "decimal(18,0)"

COLLECTED_REVENUE_BY_PRODUCT_SQL = """
WITH money AS (SELECT order_id, CAST(100 * sum(amount) AS HUGEINT) AS cents
               FROM payments WHERE payment_status = 'Paid' GROUP BY 1),
weights AS (SELECT order_id, product_id, CAST(100 * sum(line_total) AS HUGEINT) AS weight
            FROM order_items GROUP BY 1, 2 HAVING sum(line_total) > 0),
totals AS (SELECT order_id, CAST(sum(weight) AS HUGEINT) AS total FROM weights GROUP BY 1),
parts AS (SELECT order_id, product_id, cents, sign(cents) AS way, abs(cents) * weight // total AS share,
                 abs(cents) * weight % total AS lost
          FROM weights JOIN totals USING (order_id) JOIN money USING (order_id)),
ranked AS (SELECT *, abs(cents) - sum(share) OVER (PARTITION BY order_id) AS spare,
                  row_number() OVER (PARTITION BY order_id ORDER BY lost DESC, product_id) AS place FROM parts),
earned AS (SELECT product_id, way * (share + CASE WHEN place <= spare THEN 1 ELSE 0 END) AS cents FROM ranked
           UNION ALL SELECT NULL, cents FROM money WHERE order_id NOT IN (SELECT order_id FROM totals)),
every AS (SELECT product_id, line_total AS ordered, 0 AS cents FROM order_items
          UNION ALL SELECT product_id, 0, cents FROM earned)
SELECT product_id, CAST(sum(ordered) AS DECIMAL(20,2)) AS ordered_amount,
       CAST(CAST(sum(cents) AS DECIMAL(30,2)) / 100 AS DECIMAL(20,2)) AS collected_amount
FROM every GROUP BY 1
"""


def collected_revenue_by_product(order_items: DataFrame, payments: DataFrame) -> DataFrame:
    """Spread each order's Paid payments over its products, in proportion to their line totals.

    Shares are whole cents.  They are rounded towards zero, and the cents left over go one each to the
    shares that lost most, so that all shares of an order add up to its money.  Money of orders
    without a product of positive value has a row of its own, with a null ``product_id``.

    The shares that lost something are ranked by one sort over all orders, so that an order with very many
    products needs no task of its own.
    """
    money = payments.where(F.col("payment_status") == "Paid").groupBy("order_id").agg(
        (100 * F.sum("amount")).cast(CENTS).alias("_cents"))
    ordered = order_items.groupBy("order_id", "product_id").agg(F.sum("line_total").alias("_ordered"))
    weights = ordered.where("_ordered > 0").withColumn("_weight", (100 * F.col("_ordered")).cast(CENTS))
    totals = weights.groupBy("order_id").agg(F.sum("_weight").cast(CENTS).alias("_total"))
    parts = cut_lineage(weights.join(money.join(totals, "order_id"), "order_id").selectExpr(
        "order_id", "product_id", "_total", "sign(_cents) AS _sign", "abs(_cents) * _weight div _total AS _share",
        "-(abs(_cents) * _weight % _total) AS _lost"))

    ranked = number_in_order(parts.where("_lost < 0").drop("_share"), ["order_id", "_lost", "product_id"], "_place")
    spare = ranked.groupBy("order_id").agg(F.min("_place").alias("_first"), F.sum("_lost").alias("_all"))
    spared = ranked.join(spare, "order_id").where("_place - _first < -_all div _total")

    unspread = money.join(totals, "order_id", "left_anti").agg(
        F.sum("_cents").alias("_cents"), F.count("*").alias("_orders")).where("_orders > 0")
    nothing = "CAST(0 AS DECIMAL(20,2)) AS _ordered"
    earned = [parts.selectExpr("product_id", nothing, f"CAST(_sign * _share AS {CENTS}) AS _cents"),
              spared.selectExpr("product_id", nothing, f"CAST(_sign AS {CENTS}) AS _cents"),
              unspread.selectExpr("CAST(NULL AS BIGINT) AS product_id", nothing, "_cents")]
    sold = order_items.selectExpr("product_id", "line_total AS _ordered", f"CAST(0 AS {CENTS}) AS _cents")
    return reduce(DataFrame.unionByName, earned, sold).groupBy("product_id").agg(
        F.sum("_ordered").cast(MONEY_SUM).alias("ordered_amount"),
        (F.sum("_cents") / 100).cast(MONEY_SUM).alias("collected_amount"))

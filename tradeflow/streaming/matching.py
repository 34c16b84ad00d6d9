"""Orders and payments matched while both stream in.

A stream-stream join keeps every order and payment in its state, without a watermark, so that partners find each other
however far apart they arrive.  Each micro-batch appends what arrived and what matched to a batch
ledger; the current matches follow from it by counting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.model import SHOP_SCHEMAS
from tradeflow.streaming.ledger import BatchLedger

MATCHED, NO_PAYMENT, NO_ORDER = "matched", "no_payment", "no_order"
ORDER = ["order_date", "order_status", "total_amount"]
PAYMENT = ["payment_option", "payment_status", "amount", "paid_at"]
_TYPES = {f.name: f.dataType for table in ("shop_orders", "payments") for f in SHOP_SCHEMAS[table]} | {"order_status": T.StringType()}
MATCHES = T.StructType([T.StructField(name, _TYPES[name]) for name in ["order_id", *ORDER, *PAYMENT]]
                       + [T.StructField("match_state", T.StringType())])

PAYMENT_MATCHING_SQL = """
SELECT order_id, order_date, o.status AS order_status, total_amount, payment_option, payment_status, amount, paid_at,
       CASE WHEN p.amount IS NULL THEN 'no_payment' WHEN o.status IS NULL THEN 'no_order' ELSE 'matched' END AS match_state
FROM shop_orders o FULL JOIN payments p USING (order_id)
"""


def arrivals_and_matches(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Every order as unpaid, every payment as without order, and every pair of both (stream or batch)."""
    def rows(of: DataFrame, state: str) -> DataFrame:
        return of.select(*[(F.col(f.name) if f.name in of.columns else F.lit(None).cast(f.dataType)).alias(f.name)
                           for f in MATCHES.fields[:-1]], F.lit(state).alias("match_state"))

    orders = orders.select("order_id", "order_date", F.col("status").alias("order_status"), "total_amount")
    payments = payments.select("order_id", *PAYMENT)
    return rows(orders, NO_PAYMENT).union(rows(payments, NO_ORDER)).union(rows(orders.join(payments, "order_id"), MATCHED))


def current_matches(log: DataFrame) -> DataFrame:
    """What is left of ``arrivals_and_matches`` when each match takes its order and payment out of the unmatched."""
    def unless(columns: list[str], state: str) -> list[Column]:
        """The row as it was when its partner had not arrived."""
        return [F.lit(None).cast(_TYPES[c]).alias(c) if c in columns else F.col(c) for c in MATCHES.fieldNames()[:-1]] + [
            F.lit(state).alias("match_state"), F.lit(-1).alias("_rows")]

    matched = log.where(F.col("match_state") == MATCHED)
    counts = log.select(*MATCHES.fieldNames(), F.lit(1).alias("_rows")).union(
        matched.select(*unless(PAYMENT, NO_PAYMENT))).union(matched.select(*unless(ORDER, NO_ORDER)))
    left = counts.groupBy(*MATCHES.fieldNames()).agg(F.sum("_rows").alias("_rows")).where("_rows > 0")
    return left.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_rows"))).select(*MATCHES.fieldNames())


def streaming_payment_matching(spark: SparkSession, orders_path: str, payments_path: str, root: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Match the orders and payments available at both paths; returns the current matches.

    One row for each payment of a known order (``matched``), each order without any payment
    (``no_payment``) and each payment without order (``no_order``).  Repeated payments each give a row.
    Nothing is too late to be matched.  A run with the ``root`` of an earlier one resumes it, so it neither loses nor
    repeats rows.
    """
    root = root.rstrip("/")
    ledger = BatchLedger(spark, f"{root}/batches")

    def read(table: str, path: str) -> DataFrame:
        reader = spark.readStream.schema(SHOP_SCHEMAS[table])
        return (reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader).parquet(path)

    def process(batch: DataFrame, batch_id: int) -> None:
        if not ledger.is_committed(batch_id):
            ledger.commit(batch_id, {"matches": batch})

    stream = arrivals_and_matches(read("shop_orders", orders_path), read("payments", payments_path))
    stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{root}/checkpoint").trigger(
        availableNow=True).start().awaitTermination()
    return current_matches(ledger.read("matches", MATCHES))

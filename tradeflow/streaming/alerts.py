"""Alerts for orders that are still unpaid a day after they were placed, from two streams.

A streaming aggregation keeps one small row for each order: what the order says and its first Paid payment.
It gives the same row in whatever order and batches both arrive.  Alerts are a log of raised and withdrawn ones.
It is brought up to date after each micro-batch for the orders that changed and for those that have
come due since, so an order needs no further row to raise its alert.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.model import MONEY, SHOP_SCHEMAS
from tradeflow.streaming.ledger import BatchLedger

DUE_AFTER = "INTERVAL 24 HOURS"
# Stands for the time of payments that count as made in time whatever the order's date.
AT_ONCE = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"

ALERT = [T.StructField("order_id", T.LongType()), T.StructField("customer_id", T.LongType()),
         T.StructField("total_amount", MONEY), T.StructField("due_at", T.TimestampNTZType())]
STATES = T.StructType([*ALERT, T.StructField("in_time", T.BooleanType())])
LOG = T.StructType([*ALERT, T.StructField("change", T.IntegerType())])
PROGRESS = T.StructType([T.StructField("clock", T.TimestampNTZType()), T.StructField("batches", T.LongType())])

UNPAID_ORDER_ALERTS_SQL = """
SELECT order_id, customer_id, total_amount, order_date + INTERVAL 24 HOUR AS due_at
FROM shop_orders o
WHERE order_date + INTERVAL 24 HOUR <= TIMESTAMP '2025-02-01' AND NOT EXISTS (
  SELECT * FROM payments p WHERE p.order_id = o.order_id AND payment_status = 'Paid'
  AND (paid_at IS NULL OR paid_at <= order_date + INTERVAL 24 HOUR))
"""


def order_states(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """For each order, when it is due and whether it was paid in time (stream or batch)."""
    placed = orders.select("order_id", F.struct("order_date", "customer_id", "total_amount").alias("placed"),
                           F.lit(None).cast("timestamp_ntz").alias("paid_at"))
    paid = payments.where(F.col("payment_status") == "Paid").select(
        "order_id", F.lit(None).cast(placed.schema["placed"].dataType).alias("placed"),
        F.coalesce("paid_at", F.expr(AT_ONCE)).alias("paid_at"))
    states = placed.union(paid).groupBy("order_id").agg(F.max("placed").alias("placed"), F.min("paid_at").alias("paid_at"))
    return states.withColumn("due_at", F.col("placed.order_date") + F.expr(DUE_AFTER)).select(
        "order_id", "placed.customer_id", "placed.total_amount", "due_at",
        F.coalesce(F.col("paid_at") <= F.col("due_at"), F.lit(False)).alias("in_time"))


class UnpaidOrderAlerts:
    """The states of all orders and the log of alerts under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.states = BatchLedger(spark, f"{self.root}/states")
        self.log = BatchLedger(spark, f"{self.root}/alerts")

    def process(self, batch: DataFrame, batch_id: int, now: datetime) -> None:
        """Store the orders' new states, then raise and withdraw alerts."""
        if not self.states.is_committed(batch_id):
            self.states.commit(batch_id, {"orders": batch})
        self.update(now)

    def update(self, now: datetime) -> None:
        """Bring the log up to date with all stored states and the time.

        It is safe to repeat: an update that was not committed is made good by the next one.
        """
        number, newest = self.log.last_batch(), self.states.last_batch()
        done = self.log.read_batch("progress", PROGRESS, number).first()
        clock, batches = (None, -1) if done is None else done
        if newest is None or (clock, batches) == (now, newest):
            return
        states = self.states.read("orders", STATES)
        touched = F.col("batch_id") > batches
        if clock is not None and clock < now:
            touched |= F.col("due_at").between(F.lit(clock), F.lit(now))
        ids = states.where(touched).select("order_id").distinct()
        alert = [f.name for f in ALERT]
        latest = states.join(ids, "order_id", "left_semi").groupBy("order_id").agg(
            F.max_by(F.struct(*alert[1:], "in_time"), "batch_id").alias("s")).select("order_id", "s.*")
        raised = self.log.read("log", LOG).groupBy("order_id").agg(F.sum("change").alias("raised"))
        wanted = (F.coalesce(F.col("due_at") <= F.lit(now), F.lit(False)) & ~F.col("in_time")).cast("int")
        changes = latest.join(raised, "order_id", "left").withColumn(
            "change", (wanted - F.coalesce("raised", F.lit(0))).cast("int")).where("change <> 0")
        self.log.commit(0 if number is None else number + 1, {
            "log": changes.select(*alert, "change"), "progress": self.spark.createDataFrame([(now, newest)], PROGRESS)})

    def alerts(self) -> DataFrame:
        """Alerts raised and not withdrawn."""
        alert = [f.name for f in ALERT]
        return self.log.read("log", LOG).groupBy(*alert).agg(F.sum("change").alias("_raised")).where(
            "_raised > 0").select(*alert)


def unpaid_order_alerts(spark: SparkSession, orders_path: str, payments_path: str, root: str, now: datetime | str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the orders and payments available at both paths; returns the alerts that stand at ``now``.

    An order is paid in time if a Paid payment was made up to 24 hours after it was placed; one without a
    time counts.  An order paid later keeps its alert; if a payment made in time arrives after the alert,
    the alert is withdrawn.  Resumable with the same ``root``, also just to let time pass.
    """
    job = UnpaidOrderAlerts(spark, root)
    moment = datetime.fromisoformat(now) if isinstance(now, str) else now

    def read(table: str, path: str) -> DataFrame:
        reader = spark.readStream.schema(SHOP_SCHEMAS[table])
        return (reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader).parquet(path)

    states = order_states(read("shop_orders", orders_path), read("payments", payments_path))
    states.writeStream.outputMode("update").foreachBatch(lambda batch, number: job.process(batch, number, moment)).option(
        "checkpointLocation", f"{job.root}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    job.update(moment)
    return job.alerts()

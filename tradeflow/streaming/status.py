"""Continuous order-status updates from a stream of status requests.

Each micro-batch validates its requests (the same rules as the batch update), keeps the valid
ones that name an existing order and the refused ones with their reason, and commits both
through a :class:`BatchLedger`.  An order's current status is its valid request with the highest
request_id over everything committed, so arrival order, batch boundaries and restarts do not
matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.model import FEED_SCHEMAS
from tradeflow.operators.orders import status_verdicts
from tradeflow.streaming.ledger import BatchLedger
from tradeflow.streaming.lookups import sender

APPLIED = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("order_id", T.LongType()),
                        T.StructField("status", T.StringType())])
REFUSED = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("order_id", T.LongType()),
                        T.StructField("error_number", T.IntegerType()), T.StructField("reason", T.StringType())])


class StatusStream:
    def __init__(self, spark: SparkSession, shop_orders: DataFrame, root: str):
        self.spark, self.shop_orders = spark, shop_orders
        self.root = root.rstrip("/")
        self.ledger = BatchLedger(spark, f"{self.root}/batches")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.ledger.is_committed(batch_id):
            return
        verdicts = status_verdicts(batch)
        valid = verdicts.where(F.col("error_number").isNull())
        asked = valid.select("order_id").distinct()
        known = self.shop_orders.select("order_id").join(sender(asked)(asked), "order_id")
        applied = valid.join(known, "order_id", "left_semi").select("request_id", "order_id", "status")
        refused = verdicts.where(F.col("error_number").isNotNull()).select(
            "request_id", "order_id", "error_number", "reason")
        self.ledger.commit(batch_id, {"applied": applied, "refused": refused})

    def statuses(self) -> DataFrame:
        """``order_id, status``: each order's latest valid request over all committed batches."""
        return (self.ledger.read("applied", APPLIED)
                .groupBy("order_id").agg(F.max_by("status", "request_id").alias("status")))

    def refused(self) -> DataFrame:
        return self.ledger.read("refused", REFUSED).drop("batch_id")

    def current_orders(self) -> DataFrame:
        """The orders table with every streamed status applied (an upsert by order_id)."""
        return (self.shop_orders.join(self.statuses().withColumnRenamed("status", "_new"), "order_id", "left")
                .withColumn("status", F.coalesce("_new", "status"))
                .select(*self.shop_orders.columns))


def streaming_status_updates(spark: SparkSession, shop_orders: DataFrame, source_path: str, root: str,
                             max_files_per_trigger: int | None = None) -> StatusStream:
    """Apply every status request available at ``source_path``; resumable with the same ``root``."""
    job = StatusStream(spark, shop_orders, root)
    reader = spark.readStream.schema(FEED_SCHEMAS["status_requests"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(source_path).writeStream.foreachBatch(job.process)
             .option("checkpointLocation", f"{job.root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return job

"""Continuous checkout: baskets from a stream of checkout lines, with the batch checkout's outcomes.

No line is ever too late.  Every micro-batch decides the baskets that it brings lines of, each over
all its lines so far, by the same code as the batch checkout and against the shop as it stood
before the stream.  A basket whose lines arrive in several micro-batches is therefore decided
several times; its latest decision counts and replaces the earlier ones with all their rows.  It
keeps the order id that it was once given.  Results do not depend on how the lines are split over
micro-batches, on their order or on restarts.

Lines, decisions and rows are kept in a :class:`BatchLedger`.  Request ids rise with time, so the
earlier lines of a micro-batch's baskets are read from the files that hold its range of ids.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.model import FEED_SCHEMAS, SHOP_SCHEMAS, Shop
from tradeflow.operators import orders
from tradeflow.session import cut_lineage
from tradeflow.streaming.ledger import BatchLedger

LINES = FEED_SCHEMAS["checkout_lines"]
PROGRESS = T.StructType([T.StructField("max_order_id", T.LongType())])
RESULTS = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("new_order_id", T.LongType()),
    T.StructField("total_amount", T.DecimalType(10, 2)), T.StructField("error_number", T.IntegerType()),
    T.StructField("reason", T.StringType())])


class CheckoutStream:
    """State and outputs of one continuous checkout, kept under ``root``."""

    def __init__(self, spark: SparkSession, shop: Shop, root: str, now: datetime | str):
        self.spark, self.shop, self.now = spark, shop, now
        self.root = root.rstrip("/")
        self.batches = BatchLedger(spark, f"{self.root}/batches")
        self.start_max_id = shop.shop_orders.agg(F.max("order_id")).first()[0] or 0

    def _decide(self, new_lines: DataFrame) -> dict[str, DataFrame]:
        new_lines = cut_lineage(new_lines.select(*LINES.fieldNames()))
        span = new_lines.agg(F.min("request_id"), F.max("request_id")).first()
        touched = new_lines.select("request_id").distinct()

        def of_touched(name: str, schema: T.StructType) -> DataFrame:
            earlier = self.batches.read(name, schema).where(F.col("request_id").between(*map(F.lit, span)))
            return earlier.drop("batch_id").join(touched, "request_id", "left_semi")

        issued = cut_lineage(of_touched("results", RESULTS).groupBy("request_id").agg(
            F.max("new_order_id").alias("new_order_id")).where("new_order_id IS NOT NULL"))
        last = self.batches.read_batch("progress", PROGRESS, self.batches.last_batch()).first()
        max_id = self.start_max_id if last is None else last["max_order_id"]
        lines = cut_lineage(of_touched("lines", LINES).unionByName(new_lines))
        decided, rows = orders.decide_baskets(self.shop, lines, self.now, F.lit(max_id).cast("bigint"), issued)
        decided = cut_lineage(decided)
        new_max = max(max_id, decided.agg(F.max("new_order_id")).first()[0] or 0)
        return {"lines": new_lines, "results": orders.basket_results(decided),
                "progress": self.spark.createDataFrame([(new_max,)], PROGRESS), **rows}

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` function: decide the batch's baskets and commit, once per batch id."""
        if not self.batches.is_committed(batch_id):
            self.batches.commit(batch_id, self._decide(batch))

    def _latest(self) -> DataFrame:
        """The decision that counts for each basket, with the ``batch_id`` that made it."""
        made = F.struct("batch_id", *RESULTS.fieldNames()[1:])
        latest = self.batches.read("results", RESULTS).groupBy("request_id").agg(F.max(made).alias("made"))
        return latest.select("request_id", "made.*")

    def results(self) -> DataFrame:
        """One row per basket, refused ones with their reason."""
        return self._latest().select(*RESULTS.fieldNames())

    def new_rows(self, name: str) -> DataFrame:
        """Rows of accepted baskets for ``shop_orders``, ``order_items`` or ``payments``."""
        current = self._latest().select(F.col("new_order_id").alias("order_id"), "batch_id")
        rows = self.batches.read(name, SHOP_SCHEMAS[name]).join(current, ["order_id", "batch_id"], "left_semi")
        return rows.select(*SHOP_SCHEMAS[name].fieldNames())


def streaming_checkout(spark: SparkSession, shop: Shop, source_path: str, root: str, now: datetime | str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the checkout stream over everything available at ``source_path`` and return the outcomes.

    The stream checkpoint lives in ``<root>/checkpoint``; running again with the same ``root``
    resumes where the previous run stopped.
    """
    job = CheckoutStream(spark, shop, root, now)
    reader = spark.readStream.schema(LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(source_path).writeStream.foreachBatch(job.process)
             .option("checkpointLocation", f"{job.root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return job.results()

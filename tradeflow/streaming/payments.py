"""Continuous reports over the payment stream: paid sales per customer name, and money per hour.

Each micro-batch commits its own sales per name, and the report sums those of all batches.  The
hourly report sums tumbling one-hour windows of ``paid_at`` per micro-batch and keeps the partial sums in a
batch ledger; a window is declared final once, when the event-time watermark passes its end,
and rows that arrive later still add to its total, so no row is ever dropped as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.model import MONEY_SUM, SHOP_SCHEMAS
from tradeflow.streaming.ledger import BatchLedger
from tradeflow.streaming.lookups import sender

PAYMENTS = SHOP_SCHEMAS["payments"]
REPORT = T.StructType([T.StructField("full_name", T.StringType()), T.StructField("total_sales", MONEY_SUM)])
WINDOWS = T.StructType([T.StructField("window_start", T.TimestampNTZType()),
                        T.StructField("window_end", T.TimestampNTZType()),
                        T.StructField("paid_amount", MONEY_SUM),
                        T.StructField("payment_count", T.LongType())])


def _reader(spark: SparkSession, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(PAYMENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader


# ---------------------------------------------------------------------------------------------
# Paid sales per customer name


def paid_sales(payments: DataFrame, shop_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order totals per customer name, counted once for each Paid row of ``payments``.

    Payments are counted per order, and totals summed per customer, before either is looked up.
    """
    paid = payments.where(F.col("payment_status") == "Paid").groupBy("order_id").agg(F.count("*").alias("times"))
    send = sender(paid)
    per_customer = (shop_orders.select("order_id", "customer_id", "total_amount").join(send(paid), "order_id")
                    .groupBy("customer_id").agg(F.sum(F.col("total_amount") * F.col("times")).alias("sales")))
    return (customers.select("customer_id", "full_name").join(send(per_customer), "customer_id")
            .groupBy("full_name").agg(F.sum("sales").cast(MONEY_SUM).alias("total_sales")))


def streaming_paid_sales_by_customer(spark: SparkSession, shop_orders: DataFrame, customers: DataFrame,
                                     source_path: str, root: str,
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep paid sales per name current while payments stream in; returns the report.

    Order totals are counted once per Paid payment row (repeats and double payments count each
    time), against the orders and customers as they stand.  Resumable with the same ``root``.
    """
    root = root.rstrip("/")
    ledger = BatchLedger(spark, f"{root}/batches")

    def process(batch: DataFrame, batch_id: int) -> None:
        if not ledger.is_committed(batch_id):
            ledger.commit(batch_id, {"sales": paid_sales(batch, shop_orders, customers)})

    query = (_reader(spark, max_files_per_trigger).parquet(source_path).writeStream.foreachBatch(process)
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return paid_sales_report(ledger)


def paid_sales_report(ledger: BatchLedger) -> DataFrame:
    """Every name with its sales over all committed batches; null if no order of it has a total."""
    return (ledger.read("sales", REPORT).groupBy("full_name")
            .agg(F.sum("total_sales").cast(MONEY_SUM).alias("total_sales")))


# ---------------------------------------------------------------------------------------------
# Money per hour


def paid_events(payments: DataFrame) -> DataFrame:
    """Paid rows with a paid_at, with ``event_time``: paid_at as a timestamp for event-time operators.

    Watermarks need a time-zone-aware timestamp; paid_at holds UTC wall-clock time, so the cast
    (in the UTC session the jobs run in) keeps the same instant and hour boundaries.
    """
    return (payments.where((F.col("payment_status") == "Paid") & F.col("paid_at").isNotNull())
            .withColumn("event_time", F.col("paid_at").cast("timestamp")))


def hourly_paid_amounts(events: DataFrame) -> DataFrame:
    """Paid events summed per tumbling hour of event time (stream or batch)."""
    return (events.groupBy(F.window("event_time", "1 hour").alias("w"))
            .agg(F.sum("amount").cast(MONEY_SUM).alias("paid_amount"), F.count(F.lit(1)).alias("payment_count"))
            .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                    F.col("w.end").cast("timestamp_ntz").alias("window_end"),
                    "paid_amount", "payment_count"))


PROGRESS = T.StructType([T.StructField("max_event_time", T.TimestampNTZType())])
WINDOW_KEY = ["window_start", "window_end"]


class HourlyStream:
    """Per-window partial sums of each micro-batch, and the windows declared final, under ``root``.

    Every micro-batch adds its own sums per window (late rows included) and moves the watermark
    to ``newest paid_at - lateness``; windows whose end the watermark has passed are declared
    final once, with their totals so far.  The report sums the partials of every committed
    batch, so a row that arrives after its window was declared final is still counted.
    """

    def __init__(self, spark: SparkSession, root: str, lateness: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.lateness = lateness
        self.batches = BatchLedger(spark, f"{self.root}/batches")
        self.drained = BatchLedger(spark, f"{self.root}/drained")

    def totals(self) -> DataFrame:
        """Every window with the sums of all committed partials."""
        return (self.batches.read("partials", WINDOWS).groupBy(*WINDOW_KEY)
                .agg(F.sum("paid_amount").cast(MONEY_SUM).alias("paid_amount"),
                     F.sum("payment_count").alias("payment_count")))

    def declared(self) -> DataFrame:
        """Windows declared final so far (each once), including by a drain."""
        return self.batches.read("final", WINDOWS).drop("batch_id").unionByName(
            self.drained.read("final", WINDOWS).drop("batch_id"))

    def _behind(self, moment):
        """``moment`` minus the allowed lateness."""
        stamp = moment.isoformat(sep=" ")
        return self.spark.sql(f"SELECT TIMESTAMP_NTZ '{stamp}' - INTERVAL {self.lateness}").first()[0]

    def _newly_final(self, totals: DataFrame, watermark) -> DataFrame:
        ready = totals if watermark is None else totals.where(F.col("window_end") <= F.lit(watermark))
        return ready.join(self.declared().select(*WINDOW_KEY), WINDOW_KEY, "left_anti")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` function: add the batch's sums and declare passed windows final, once."""
        if self.batches.is_committed(batch_id):
            return
        events = paid_events(batch.select(*PAYMENTS.fieldNames()))
        partials = hourly_paid_amounts(events)
        last = self.batches.last_batch()
        before = self.batches.read_batch("progress", PROGRESS, last).first()
        seen_before = None if before is None else before[0]
        newest = [t for t in (seen_before, events.agg(F.max("paid_at")).first()[0]) if t is not None]
        seen = max(newest, default=None)
        if seen is None:
            final = partials.where(F.lit(False))
        else:
            watermark = self._behind(seen)
            # Windows that ended by the previous watermark were declared then; earlier partials
            # are only needed for the windows this batch's watermark passes.
            earlier = self.batches.read("partials", WINDOWS).drop("batch_id").where(
                F.col("window_end") <= F.lit(watermark))
            if seen_before is not None:
                earlier = earlier.where(F.col("window_end") > F.lit(self._behind(seen_before)))
            merged = (earlier.unionByName(partials.where(F.col("window_end") <= F.lit(watermark)))
                      .groupBy(*WINDOW_KEY).agg(F.sum("paid_amount").cast(MONEY_SUM).alias("paid_amount"),
                                                F.sum("payment_count").alias("payment_count")))
            final = self._newly_final(merged, watermark)
        progress = self.spark.createDataFrame([(seen,)], PROGRESS)
        self.batches.commit(batch_id, {"partials": partials, "progress": progress, "final": final})

    def drain(self) -> None:
        """Declare every remaining window final: the input of a bounded replay is exhausted."""
        last = self.batches.last_batch()
        marker = -1 if last is None else last
        if not self.drained.is_committed(marker):
            self.drained.commit(marker, {"final": self._newly_final(self.totals(), None)})


def hourly_paid_amount_stream(spark: SparkSession, source_path: str, root: str, lateness: str = "6 hours",
                              max_files_per_trigger: int | None = None, drain: bool = False) -> DataFrame:
    """Money collected per hour of paid_at over the payment stream; returns every window's total.

    Windows are declared final once the watermark (``lateness`` behind the newest paid_at seen)
    passes their end; no row is dropped as late, since the totals sum every batch's partials.
    Windows still open at the end of a run stay open for the next one; with ``drain``, for input
    that is known to be complete, they are declared final too.  Resumable with the same ``root``.
    """
    job = HourlyStream(spark, root, lateness)
    query = (_reader(spark, max_files_per_trigger).parquet(source_path).writeStream.foreachBatch(job.process)
             .option("checkpointLocation", f"{job.root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    if drain:
        job.drain()
    return job.totals()

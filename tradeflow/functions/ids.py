"""Dense key assignment without a single-partition window.

New rows get ids ``max(existing) + 1, +2, ...`` in the order of a unique sort column (normally
``request_id``), so child rows can reuse them.  A global ``row_number()`` would move every row
to one task, and ``monotonically_increasing_id()`` depends on partitioning.  Instead the sort
column is cut into key ranges at approximate quantiles (so ranges hold about the same number of
rows however the keys are spread), each range is numbered with ``row_number()`` in its own
task, and each range is shifted by the running count of the ranges before it.  The result
equals the global numbering and does not depend on how the input is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.sequence import in_ranges
from tradeflow.session import cut_lineage

# Target number of rows per key range; each range is numbered by one task.
BUCKET_ROWS = 1 << 20


def next_id_base(existing: DataFrame, id_col: str) -> Column:
    """Scalar subquery: the current maximum id, 0 for an empty table (so numbering starts at 1)."""
    return existing.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint")).scalar()


def assign_ids(rows: DataFrame, base: Column, id_col: str, order_by: str = "request_id",
               bucket_rows: int = BUCKET_ROWS, stored: bool = False, splits: list[float] | None = None) -> DataFrame:
    """Add ``id_col = base + rank of order_by`` (1-based) to every row.

    ``order_by`` must be unique among ``rows``.  Unless the caller says the rows are already
    ``stored`` (read from a checkpoint or table, through deterministic steps only), they are
    materialised once (reliable checkpoint), so the statistics and the numbering read the same rows.
    ``splits`` are known range bounds of ``order_by``.  The offsets table has one row per range of ``bucket_rows`` rows, so Spark decides how to join it.
    """
    if not stored:
        rows = cut_lineage(rows)
    bucketed = in_ranges(rows, order_by, bucket_rows, splits)
    counts = bucketed.groupBy("_le_range").agg(F.count(F.lit(1)).alias("_ids_n"))
    # One row per non-empty range: the running count of all rows in earlier ranges.
    offsets = counts.select(
        "_le_range",
        F.coalesce(
            F.sum("_ids_n").over(Window.orderBy("_le_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).cast("bigint").alias("_ids_offset"),
    )
    within = Window.partitionBy("_le_range").orderBy(order_by)
    return (
        bucketed.join(offsets, "_le_range")
        .withColumn(id_col, (base + F.col("_ids_offset") + F.row_number().over(within)).cast("bigint"))
        .drop("_le_range", "_ids_offset")
    )


def number_in_order(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add ``name``: each row's place from 1 in the order of any columns (nulls first), stored.

    The rows are sorted over many tasks; each part is numbered on its own and shifted by the number
    of rows in the parts before it.
    """
    ordered = cut_lineage(rows.orderBy(*order).withColumn("_ids_part", F.spark_partition_id()))
    parts = ordered.groupBy("_ids_part").agg(F.count(F.lit(1)).alias("_ids_n"))
    before = Window.orderBy("_ids_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_ids_part", F.coalesce(F.sum("_ids_n").over(before), F.lit(0)).alias("_ids_offset"))
    within = Window.partitionBy("_ids_part").orderBy(*order)
    placed = ordered.withColumn(name, F.row_number().over(within)).join(offsets, "_ids_part")
    return placed.select(*rows.columns, (F.col(name) + F.col("_ids_offset")).cast("bigint").alias(name))

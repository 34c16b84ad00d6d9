"""What earlier rows of a key left behind, without gathering a key's rows in one task.

A feed applied one request at a time needs, for every request, the state its key was left in
by the requests before it.  ``Window.partitionBy(key).orderBy(order)`` computes that, but moves
every row of a key to one task, so a key holding a third of the feed becomes one huge task.
Here the order column is cut into ranges at approximate quantiles, and each (key, range) is a
window partition of bounded size.  What a range inherits from earlier ranges of its key comes
from a small table with one row per (key, range).
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows per range of the order column; there are always at least two ranges.
RANGE_ROWS = 1 << 20


def range_splits(df: DataFrame, order: str, range_rows: int = RANGE_ROWS) -> list[float]:
    """Bounds of ranges of ``order`` with about ``range_rows`` rows each, from one approximate-quantile pass."""
    ranges = max(2, -(-df.count() // range_rows))
    probs = [i / ranges for i in range(1, ranges)]
    accuracy = max(10_000, 10 * ranges)
    bounds = df.agg(F.percentile_approx(F.col(order).cast("double"), probs, accuracy)).first()[0] or [0.0]
    return [float("-inf"), *sorted(set(bounds)), float("inf")]


def in_ranges(df: DataFrame, order: str, range_rows: int = RANGE_ROWS, splits: list[float] | None = None) -> DataFrame:
    """Add ``_le_range``, the range of ``order`` that a row falls into.

    A row's range is a binary search over ``splits``, so every branch of a plan places a row alike.
    Callers that range several parts of one table pass its splits, so that it is surveyed only once.
    """
    splits = splits or range_splits(df, order, range_rows)
    splitter = Bucketizer(splits=splits, inputCol="_le_key", outputCol="_le_range")
    return splitter.transform(df.withColumn("_le_key", F.col(order).cast("double"))).drop("_le_key")


def running_extremes(df: DataFrame, key: str, order: str, value: str, range_rows: int = RANGE_ROWS,
                     splits: list[float] | None = None) -> DataFrame:
    """The highest and lowest running sum of ``value`` per key in ``order``: ``key``, ``highest``, ``lowest``."""
    so_far = Window.partitionBy(key, "_le_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    within = in_ranges(df.select(key, order, value), order, range_rows, splits).withColumn("_sum", F.sum(value).over(so_far))
    ranges = within.groupBy(key, "_le_range").agg(
        F.max("_sum").alias("_high"), F.min("_sum").alias("_low"), F.sum(value).alias("_all"))
    earlier = Window.partitionBy(key).orderBy("_le_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_before", F.coalesce(F.sum("_all").over(earlier), F.lit(0)))
    return ranges.groupBy(key).agg(F.max(F.col("_before") + F.col("_high")).alias("highest"),
                                   F.min(F.col("_before") + F.col("_low")).alias("lowest"))


def last_earlier(df: DataFrame, key: str, order: str, values: dict[str, str],
                 range_rows: int = RANGE_ROWS, splits: list[float] | None = None) -> DataFrame:
    """Add, for each ``out: value`` pair, ``out`` = the last non-null ``value`` among rows with the
    same ``key`` and a smaller ``order`` (NULL when there is none).

    ``key`` must be non-null and ``order`` unique within a key.
    """
    ranged = in_ranges(df, order, range_rows, splits)
    before = Window.partitionBy(key, "_le_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.select("*", *[F.last(v, ignorenulls=True).over(before).alias(f"_le_in_{out}")
                                  for out, v in values.items()])

    # Last non-null value of each (key, range): the one with the greatest order among non-null rows.
    range_last = ranged.groupBy(key, "_le_range").agg(
        *[F.max(F.struct(F.when(F.col(v).isNotNull(), F.col(order)).alias("o"), F.col(v).alias("v")))["v"]
          .alias(f"_le_last_{out}") for out, v in values.items()])
    earlier_ranges = Window.partitionBy(key).orderBy("_le_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = range_last.select(key, "_le_range",
                                *[F.last(f"_le_last_{out}", ignorenulls=True).over(earlier_ranges)
                                  .alias(f"_le_carry_{out}") for out in values])

    joined = within.join(carried, [key, "_le_range"])
    return joined.select(*df.columns, *[F.coalesce(f"_le_in_{out}", f"_le_carry_{out}").alias(out)
                                        for out in values])


def sum_earlier(df: DataFrame, key: str, order: str, value: str, out: str, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows with the same ``key`` and a smaller ``order`` (0 if none).

    Nulls in ``value`` add nothing.  Rows may share an ``order``; they don't count for each other.
    """
    total = F.coalesce(F.sum(value), F.lit(0))
    ranged = in_ranges(df, order, range_rows)
    # An order lies in one range, so earlier rows are those of earlier ranges and earlier ones within.
    before = Window.partitionBy(key, "_le_range").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    level = Window.partitionBy(key, "_le_range", order)
    within = ranged.withColumn("_le_in", F.coalesce(F.sum(value).over(before), F.lit(0))
                               - F.coalesce(F.sum(value).over(level), F.lit(0)))
    earlier = Window.partitionBy(key).orderBy("_le_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy(key, "_le_range").agg(total.alias("_le_sum"))
    carried = sums.select(key, "_le_range", F.coalesce(F.sum("_le_sum").over(earlier), F.lit(0)).alias("_le_carry"))
    return within.join(carried, [key, "_le_range"]).select(*df.columns, (F.col("_le_in") + F.col("_le_carry")).alias(out))

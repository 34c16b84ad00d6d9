"""Weekly demand of every product, and a forecast for the coming weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.session import cut_lineage

WEEKS = 4
# Weeks after which demand counts half; which of them to use is learned.  Ties go to the first.
HALF_LIVES = (64, 32, 16, 8, 4, 2, 1)


def weekly_demand(order_items: DataFrame, shop_orders: DataFrame, last_day: Column) -> DataFrame:
    """``product_id, week, quantity`` for weeks with demand; week 0 ends on ``last_day``, 1 is before it."""
    week = F.floor(F.date_diff(last_day, F.col("order_date").cast("date")) / 7).cast("int")
    weeks = shop_orders.select("order_id", week.alias("week"))
    return order_items.join(weeks, "order_id").groupBy("product_id", "week").agg(F.sum("quantity").alias("quantity"))


def _smoothed(since: int, half_life: int, weeks: int) -> Column:
    """Mean weekly demand from week ``since`` back to the first of ``weeks``, in which older weeks count less."""
    keep = 0.5 ** (1 / half_life)
    everything = sum(keep ** n for n in range(weeks - since))
    if not everything:
        return F.lit(0.0)
    weight = F.pow(F.lit(keep), F.col("week") - since)
    # Rounded, so that the order in which rows are added up never shows.
    mean = F.round(F.sum(F.when(F.col("week") >= since, F.col("quantity") * weight)) / everything, 6)
    return F.greatest(F.coalesce(mean, F.lit(0.0)), F.lit(0.0))


def demand_forecast(order_items: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Each product's demand in the last four weeks with its forecast, and a forecast for the next four.

    A week has seven days; the last one ends on the day of the latest order.  The forecast is an
    exponentially weighted mean of all earlier weeks, those without demand included.  How fast old weeks
    fade is chosen by the squared error over the four weeks before those to forecast, so the forecast of
    the known weeks never uses them.  Lines of missing orders don't count.

    All candidates are sums over a product's weeks, so one aggregation finds them, however its lines are
    spread.  Without orders there are no rows.
    """
    first, last = shop_orders.agg(F.min(F.col("order_date").cast("date")), F.max(F.col("order_date").cast("date"))).first()
    weeks = 0 if last is None else (last - first).days // 7 + 1
    # Blocks of weeks to forecast, by their latest week: a trial for the known weeks, those, and the coming ones.
    trial, known, coming = WEEKS, 0, -WEEKS

    def demand(week: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("week") == week, F.col("quantity"))), F.lit(0))

    products = cut_lineage(weekly_demand(order_items, shop_orders, F.lit(last).cast("date")).groupBy("product_id").agg(
        *[_smoothed(block + WEEKS, life, weeks).alias(f"from_{block + WEEKS}_{life}")
          for block in (trial, known, coming) for life in HALF_LIVES],
        *[demand(week).cast("bigint").alias(f"week_{week}") for week in range(2 * WEEKS)]))

    def error(block: int, life: int) -> Column:
        """Squared error over the block's weeks, less the part that is the same for all forecasts."""
        forecast = F.col(f"from_{block + WEEKS}_{life}")
        total = sum(F.col(f"week_{week}") for week in range(block, block + WEEKS))
        return F.coalesce(F.sum(WEEKS * forecast * forecast - 2 * forecast * total), F.lit(0.0))

    errors = products.agg(*[F.round(error(block, life), 3) for block in (trial, known) for life in HALF_LIVES]).first()
    count = len(HALF_LIVES)
    best = {block: HALF_LIVES[min(range(count), key=found.__getitem__)]
            for block, found in ((known, errors[:count]), (coming, errors[count:]))}

    def row(week: int) -> Column:
        block = known if week >= 0 else coming
        return F.struct(F.date_sub(F.lit(last).cast("date"), 7 * week + 6).alias("week_start"),
                        (F.col(f"week_{week}") if week >= 0 else F.lit(None).cast("bigint")).alias("quantity"),
                        F.col(f"from_{block + WEEKS}_{best[block]}").alias("forecast"))

    return products.select("product_id", F.inline(F.array(*[row(week) for week in range(WEEKS - 1, -WEEKS - 1, -1)])))

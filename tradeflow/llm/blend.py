"""Mixing sources to target weights: how often each document is taken into a training mix."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.session import cut_lineage

BLOCK = 32
SEED = 42
# Source tables beyond this many rows are joined like any other table instead of being broadcast.
BROADCAST_ROWS = 100_000
WHITE_SPACE = " \t\n\x0b\x0c\r"


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    marked = F.regexp_replace(text, r"[^\x20\x09-\x0D]++", "x")
    return F.coalesce(F.length(F.translate(marked, WHITE_SPACE, "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to ``sizes`` (source, source_size, one row for each source).

    Sources in order of code points, null last, have ``weights`` in turn.  They share ``share``
    times all sizes by weight, but none gets more than ``most`` times its own size; what lies above
    goes to the others by weight.
    """
    # The sources are sorted over many tasks; each part is numbered and shifted by the parts before it.
    ordered = cut_lineage(sizes.orderBy(F.col("source").asc_nulls_last()).withColumn("part", F.spark_partition_id()))
    parts = ordered.groupBy("part").agg(F.count("*").alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("earlier"))
    inside = Window.partitionBy("part").orderBy(F.col("source").asc_nulls_last())
    number = F.col("earlier") + F.row_number().over(inside) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = cut_lineage(ordered.join(parts, "part").withColumn("number", number).withColumn(
        "weight", F.element_at(cycle, (F.col("number") % len(weights) + 1).cast("int"))).drop("part", "earlier"))

    most_words = F.col("source_size") * float(most)
    total = share * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    rate, capped = 0.0, -1
    while True:
        full = most_words <= F.col("weight") * rate
        state = weighed.agg(F.sum(F.when(full, most_words).otherwise(0.0)).alias("given"), F.count_if(full).alias("full"),
                            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open")).first()
        if state.full == capped or not state.open:
            break
        capped, rate = state.full, (total - state.given) / state.open
    if capped >= 0 and not state.open:
        rate = float("inf")
    return weighed.withColumn("target", F.least(most_words, F.col("weight") * rate)).drop("weight")


def chance(*keys: Column | int) -> Column:
    """A number from 0 up to 1 that depends only on ``keys``."""
    drawn = F.xxhash64(F.lit(SEED), *[F.lit(k) if isinstance(k, int) else k for k in keys])
    return F.shiftrightunsigned(drawn, 11) / float(1 << 53)


def settle_block(units: Column, level: int) -> Column:
    """Pair the block's documents until one fraction is left: ``held``, and ``done`` with 0 or 1 each.

    ``units`` is an array of documents with ``size`` and ``part``, the chance of one more copy.  Of
    two documents, one gives words to the other until one of the chances is 0 or 1.  Which one gives
    is drawn so that every chance stays the same on average; the words of both together never change.
    """
    def pair(state: Column, new: Column) -> Column:
        old = state["held"]
        gives = F.least(old["part"] * old["size"], (1 - new["part"]) * new["size"])
        takes = F.least((1 - old["part"]) * old["size"], new["part"] * new["size"])
        giving = chance(level, new["doc_id"], new["size"]) * (gives + takes) < takes
        old_ends = F.when(giving, old["part"] * old["size"] <= (1 - new["part"]) * new["size"]).otherwise(
            (1 - old["part"]) * old["size"] <= new["part"] * new["size"])
        words = F.when(giving, gives).otherwise(-takes)
        bounded = lambda part: F.greatest(F.lit(0.0), F.least(F.lit(1.0), part))
        held = F.when(old_ends, new.withField("part", bounded(new["part"] + words / new["size"]))).otherwise(
            old.withField("part", bounded(old["part"] - words / old["size"])))
        ended = F.when(old_ends, old.withField("part", F.when(giving, 0.0).otherwise(1.0))).otherwise(
            new.withField("part", F.when(giving, 1.0).otherwise(0.0)))
        return F.struct(held.alias("held"), F.concat(state["done"], F.array(ended)).alias("done"))

    start = F.struct(units[0].alias("held"), F.filter(units, lambda _: F.lit(False)).alias("done"))
    return F.aggregate(F.slice(units, 2, F.greatest(F.size(units) - 1, F.lit(0))), start, pair)


def settle(units: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Round the chances in ``units`` (number, unit): settled tables, and one document left for each source.

    A tree of small blocks: each level settles all but one document of every block, and those left
    over form the blocks of the next level.
    """
    counts = units.groupBy("number").agg(F.count("*").alias("many"))
    rows = counts.agg(F.max("many")).first()[0] or 0
    left = with_sources(units, counts)
    settled, level = [], 0
    while True:
        blocks = F.ceil(F.col("many") / BLOCK).cast("long")
        place = F.pmod(F.xxhash64(F.lit(level), "unit.doc_id", "unit.size"), blocks)
        blocked = left.groupBy("number", place.alias("block")).agg(
            F.sort_array(F.collect_list("unit")).alias("units"), F.max(blocks).alias("many"))
        found = cut_lineage(blocked.select("number", "many", settle_block(F.col("units"), level).alias("found")))
        settled.append(found.select("number", F.explode("found.done").alias("unit")))
        left = found.select("number", "many", F.col("found.held").alias("unit"))
        level, rows = level + 1, -(-rows // BLOCK)
        if rows <= 1:
            return settled, left.drop("many")


def with_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Join columns of ``sources`` by number; a hot source then needs no shuffle."""
    return rows.join(F.broadcast(sources) if sources.count() <= BROADCAST_ROWS else sources, "number")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1.0,), share: float = 1.0, most: int = 2) -> DataFrame:
    """Take whole documents so that every source comes near its target number of words.

    ``docs`` has doc_id, source and text; ``source_targets`` describes the targets.  Every document
    of a source is due the same number of copies, target / source_size.  It gets the whole part of
    that, and pivotal rounding decides who gets one copy more: pairs of documents trade chances until
    each is 0 or 1, keeping the source's words.  Documents above the source's average length come
    first.  What rounding the last of them adds or removes is made up for by the chances of the
    shorter ones, so that a source misses its target by about one short document.

    Returns doc_id, ``size`` (words), ``source_size``, ``target`` and ``taken`` (words, with
    repeats).  The same table gives the same mix however it is partitioned.  A null or empty text has
    size 0; null sources are one source; repeated rows and null ids are rounded row by row; other
    columns are ignored.  An empty table gives no rows.
    """
    sized = cut_lineage(docs.select("source", "doc_id", word_count(F.col("text")).alias("size")).groupBy(
        "source", "doc_id", "size").agg(F.count("*").alias("copies")))
    sizes = sized.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("source_size"),
                                        F.sum("copies").alias("documents"))
    due = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # Shares that are whole but for floating-point error count as whole.
    whole = F.floor(due + 1e-9)
    sources = cut_lineage(source_targets(sizes, weights, share, most).withColumn("whole", whole).withColumn(
        "part", F.greatest(due - whole, F.lit(0.0))))
    few = sources.count() <= BROADCAST_ROWS
    named = (F.broadcast(sources) if few else sources).withColumnRenamed("source", "of")
    rows = sized.join(named, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "short", F.col("size") * F.col("documents") <= F.col("source_size"))
    open_ = (F.col("size") > 0) & (F.col("part") > 1e-9)

    def units(chosen: DataFrame) -> DataFrame:
        """Equal rows share one unit: whole copies are certain, only the rest is drawn."""
        sure = F.floor(F.col("copies") * F.col("part") + 1e-9)
        rest = F.greatest(F.col("copies") * F.col("part") - sure, F.lit(0.0))
        return chosen.select("number", F.struct("size", "doc_id", "copies", sure.cast("long").alias("sure"),
                                                rest.alias("part")).alias("unit"))

    def ended(last: DataFrame, level: int) -> DataFrame:
        """Draw the document that no other is left to trade with."""
        drawn = (chance(level, F.col("unit.doc_id"), F.col("number")) < F.col("unit.part")).cast("double")
        return last.select("number", F.col("unit").withField("part", drawn).alias("unit"),
                           ((drawn - F.col("unit.part")) * F.col("unit.size")).alias("excess"))

    long_done, long_last = settle(units(rows.where(open_ & ~F.col("short"))))
    long_last = cut_lineage(ended(long_last, -1))
    short = rows.where(open_ & F.col("short"))
    room = short.groupBy("number").agg(F.sum(F.col("size") * F.col("copies")).alias("room")).join(
        long_last.select("number", "excess"), "number", "left")
    evened = F.col("part") - F.coalesce(F.col("excess"), F.lit(0.0)) / F.col("room")
    short_done, short_last = settle(units(with_sources(short, room).withColumn(
        "part", F.greatest(F.lit(0.0), F.least(F.lit(1.0), evened)))))
    short_last = ended(short_last, -2)

    drawn = reduce(DataFrame.union, [*long_done, *short_done, long_last.drop("excess"), short_last.drop("excess")])
    drawn = drawn.select("number", "unit.doc_id", "unit.size", "unit.copies",
                         (F.col("unit.sure") + F.col("unit.part").cast("long")).alias("more"))
    certain = rows.where(~open_).select("number", "doc_id", "size", "copies", F.lit(0).cast("long").alias("more"))
    taken = with_sources(certain.union(drawn), sources.select("number", "source_size", "target", "whole"))
    each = taken.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    times = F.col("whole") + (F.col("copy") <= F.col("more")).cast("long")
    return each.select("doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken"))

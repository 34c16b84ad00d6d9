"""Finding the customer meant by a mistyped email."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.keys import match_key

MOST_EDITS = 2


def _shortened(text: str) -> Column:
    """Hashes of a text and of all that is left of it without one of its characters."""
    def without(place: Column) -> Column:
        return F.xxhash64(F.concat(F.substr(text, F.lit(1), place - 1), F.substr(text, place + 1)))

    return F.array_distinct(F.transform(F.sequence(F.lit(0), F.length(text)), without))


def _lookups(texts: DataFrame, text: str, name: str) -> DataFrame:
    """``name, _hash``: each text's own hash, once for every hash of its shortened texts."""
    return texts.select(F.xxhash64(text).alias(name), F.explode(_shortened(text)).alias("_hash"))


def match_emails(typed: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``match_id`` and ``distance``: the customer whose email is nearest to ``typed_email``.

    Emails match ignoring case and surrounding spaces.  Found are all emails that one typing error away
    from the typed one: a character too few, too many or wrong, or two neighbours swapped.  ``distance``
    counts the characters to insert, delete or replace; a swap takes two.  Of equally near
    customers the one with the lowest id is taken; without a match both columns are null.

    Two texts one error apart are equal after taking at most one character out of each, so equal hashes
    of shortened texts find all pairs.  Each email is looked up once, however many rows share it, and a
    shortened text can only come from the few emails that differ from it by one character.

    The lookups are many times the emails, which Spark's size estimates do not foresee.  So they are
    merged, never broadcast, and hold hashes only; the texts join the few pairs found.
    """
    known = customers.select(match_key("email").alias("_email"), "customer_id").where("_email IS NOT NULL").groupBy(
        "_email").agg(F.min("customer_id").alias("_id"))
    asked = typed.select(match_key("typed_email").alias("_asked")).where("_asked IS NOT NULL").distinct()
    pairs = _lookups(asked, "_asked", "_from").hint("merge").join(_lookups(known, "_email", "_to"), "_hash").select(
        "_from", "_to").distinct()
    texts = pairs.join(asked.withColumn("_from", F.xxhash64("_asked")), "_from").join(
        known.withColumn("_to", F.xxhash64("_email")), "_to")
    # Beyond the threshold the distance is -1; only texts whose hashes collide are that far apart.
    near = texts.withColumn("_distance", F.levenshtein("_asked", "_email", MOST_EDITS)).where("_distance >= 0")
    best = near.groupBy("_asked").agg(F.min(F.struct("_distance", "_id")).alias("_best"))
    return typed.join(best, match_key("typed_email") == F.col("_asked"), "left").select(
        *[typed[c] for c in typed.columns], F.col("_best._id").alias("match_id"), F.col("_best._distance").alias("distance"))

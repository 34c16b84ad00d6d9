"""Column expressions shared by the jobs: natural-key matching, statuses, seeded hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeflow.model import ORDER_STATUSES


def match_key(col: Column | str) -> Column:
    """Key under which emails, SKUs, statuses and category names match.

    Matching ignores case and surrounding spaces, so the stored spelling never splits a key.
    Keys are plain strings (no collation) so joins and aggregates keep hash-based plans.
    """
    return F.lower(F.trim(F.col(col) if isinstance(col, str) else col))


def phone_key(col: Column | str) -> Column:
    """Digits of a phone number with a leading country code 46 replaced by 0; NULL if none."""
    digits = F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"[^0-9]", "")
    return F.when(F.length(digits) > 0, F.regexp_replace(digits, "^46", "0"))


def canonical_status(col: Column | str) -> Column:
    """Canonical spelling of a requested order status, or NULL when it is not one of the five."""
    key = match_key(col)
    expr = None
    for status in ORDER_STATUSES:
        expr = (F.when(key == status.lower(), F.lit(status)) if expr is None
                else expr.when(key == status.lower(), F.lit(status)))
    return expr


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """Reproducible pseudo-random sort key: md5 of the seed and the row key.

    Depends only on the row's own values, never on partitioning or evaluation order, so a plan
    that Spark evaluates twice (once per output table) picks the same rows both times.
    """
    parts = [F.lit(str(seed))] + [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in cols]
    return F.md5(F.concat_ws(":", *parts))


def hash_to_long(h: Column) -> Column:
    """Non-negative 60-bit integer from the first 15 hex digits of an md5 string."""
    return F.conv(F.substring(h, 1, 15), 16, 10).cast("bigint")

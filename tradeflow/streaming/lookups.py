"""Looking up the few keys of a micro-batch in a large table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_SENT = 1_000_000


def sender(keys: DataFrame, most: int = MOST_SENT) -> Callable[[DataFrame], DataFrame]:
    """How to join ``keys``, and what has at most one row for each of them, to a large table.

    Up to ``most`` keys are sent to where the table is read, so that the table itself is only
    scanned; more keys, as a first run over a long backlog has, are joined as Spark sees fit.
    """
    if keys.limit(most + 1).count() <= most:
        return F.broadcast
    return lambda rows: rows

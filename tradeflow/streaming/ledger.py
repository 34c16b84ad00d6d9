"""Exactly-once outputs for ``foreachBatch`` sinks, on plain Parquet folders.

Spark re-runs the last uncommitted micro-batch after a restart, so a ``foreachBatch`` function can
see the same batch id twice.  Every attempt writes its tables to a folder of its own
(``<root>/<table>/batch_id=<n>/attempt=<token>``) and then appends one commit row.  Readers only
see the first committed attempt of each batch, so a crash between the writes and the commit
leaves nothing visible, and a replayed batch that finds its commit skips its work.  Nothing is
ever overwritten or deleted.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"
COMMIT_SCHEMA = "batch_id bigint, attempt string, committed_at timestamp"


def stream_path(folder: str, name: str) -> str:
    """Stream source path of a table stored as ``<folder>/<name>.parquet``.

    The file source needs a directory or a glob; the one-character class makes the table's own
    path a glob that matches the file (or directory) itself and nothing else.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


class BatchLedger:
    """Per-batch tables with commit records under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, path: str, schema: str | T.StructType) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def commits(self) -> DataFrame:
        """One row per committed batch: the attempt that counts (the first to commit)."""
        found = self._read(f"{self.root}/{COMMITS}", COMMIT_SCHEMA)
        if found is None:
            return self.spark.createDataFrame([], COMMIT_SCHEMA).select("batch_id", "attempt")
        return found.groupBy("batch_id").agg(F.min_by("attempt", "committed_at").alias("attempt"))

    def is_committed(self, batch_id: int) -> bool:
        return self.commits().where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def last_batch(self) -> int | None:
        row = self.commits().agg(F.max("batch_id")).first()
        return None if row is None else row[0]

    def commit(self, batch_id: int, tables: dict[str, DataFrame]) -> None:
        """Write every table of one batch attempt, then record the commit."""
        attempt = f"a{uuid.uuid4().hex}"
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{self.root}/{name}/batch_id={batch_id}/attempt={attempt}")
        stamp = datetime.now(timezone.utc).replace(tzinfo=None)
        (self.spark.createDataFrame([(batch_id, attempt, stamp)], COMMIT_SCHEMA)
         .coalesce(1).write.mode("append").parquet(f"{self.root}/{COMMITS}"))

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """All committed rows of a table, with their ``batch_id``."""
        full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType()),
                                                   T.StructField("attempt", T.StringType())])
        rows = self._read(f"{self.root}/{name}", full)
        if rows is None:
            return self.spark.createDataFrame([], full).drop("attempt")
        return rows.join(self.commits(), ["batch_id", "attempt"], "left_semi").drop("attempt")

    def read_batch(self, name: str, schema: T.StructType, batch_id: int | None) -> DataFrame:
        """Committed rows of one batch (empty when ``batch_id`` is None)."""
        if batch_id is None:
            return self.spark.createDataFrame([], schema)
        return self.read(name, schema).where(F.col("batch_id") == batch_id).drop("batch_id")

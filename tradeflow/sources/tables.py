"""Reading the shop's tables and request feeds from a folder of Parquet files.

Each table is ``<folder>/<name>.parquet`` (a file or a directory of part files).  Reads use the
declared schema: a missing column or a column of another type fails the job before any task
runs, instead of surfacing later as a wrong result.  Only the declared columns are selected, so
Catalyst prunes the scan to what each job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tradeflow.model import FEED_SCHEMAS, SHOP_SCHEMAS, Shop


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, expected: T.StructType, name: str) -> DataFrame:
    """Return ``df`` reduced to the declared columns, or raise :class:`SchemaMismatch`."""
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(f"column {field.name} is {found[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[f.name for f in expected.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one shop table or request feed with its declared schema."""
    schema = SHOP_SCHEMAS.get(name) or FEED_SCHEMAS.get(name)
    if schema is None:
        raise KeyError(f"unknown table {name}")
    return check_schema(spark.read.parquet(table_path(folder, name)), schema, name)


def load_shop(spark: SparkSession, folder: str) -> Shop:
    """The eight shop tables under ``folder`` as a :class:`Shop`."""
    return Shop(**{name: read_table(spark, folder, name) for name in SHOP_SCHEMAS})


def load_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One request feed (checkout_lines, status_requests, customer_requests, catalog_changes)."""
    if name not in FEED_SCHEMAS:
        raise KeyError(f"unknown feed {name}")
    return read_table(spark, folder, name)


def shop_from_catalog(spark: SparkSession, database: str) -> Shop:
    """The eight shop tables published in a catalog database."""
    return Shop(**{name: check_schema(spark.table(f"{database}.{name}"), schema, name)
                   for name, schema in SHOP_SCHEMAS.items()})

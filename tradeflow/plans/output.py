"""Writing job results to the session catalog.

A job never overwrites or deletes what another run wrote: each run writes into a database of its
own (``<prefix>_<timestamp>_<random>``), created on first use, in the warehouse location the
cluster configures.  A stable name can then be switched to a finished version with views, so
readers never see a half-written shop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.model import SHOP_TABLES, Shop
from tradeflow.session import run_token


class TableExists(RuntimeError):
    """A job refused to overwrite an existing table."""


def new_database(spark: SparkSession, prefix: str) -> str:
    """Create a fresh, uniquely named database for one run and return its name."""
    name = f"{prefix}_{run_token()}".lower()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
    return name


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    return spark.catalog.tableExists(f"{database}.{table}")


def write_table(df: DataFrame, database: str, table: str) -> DataFrame:
    """Write ``df`` as a new managed table and return the table as read back.

    Reading back means callers continue from the stored rows instead of recomputing the plan.
    """
    spark = df.sparkSession
    if table_exists(spark, database, table):
        raise TableExists(f"{database}.{table} already exists")
    df.write.mode("errorifexists").format("parquet").saveAsTable(f"`{database}`.`{table}`")
    return spark.table(f"`{database}`.`{table}`")


def write_tables(tables: dict[str, DataFrame], database: str) -> dict[str, DataFrame]:
    """Write several tables into ``database``, refusing if any of them exists already."""
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    clashes = [name for name in tables if table_exists(spark, database, name)]
    if clashes:
        raise TableExists(f"{database} already has {', '.join(clashes)}")
    return {name: write_table(df, database, name) for name, df in tables.items()}


def write_added(added: dict[str, DataFrame], stored_in: dict[str, str], database: str) -> None:
    """Store new rows only, as ``<table>_added``, and name each whole table in ``database``.

    ``stored_in`` has the folder or file in which each table's earlier rows lie as Parquet; they are not
    copied.  The names appear once the new rows of all tables are stored, so readers never meet an
    order without its lines or payment.
    """
    written = write_tables({f"{name}_added": df for name, df in added.items()}, database)
    for name in added:
        rows = written[f"{name}_added"]
        columns = ", ".join(f"`{c}`" for c in rows.columns)
        rows.sparkSession.sql(
            f"CREATE VIEW `{database}`.`{name}` AS SELECT {columns} FROM parquet.`{stored_in[name]}` "
            f"UNION ALL SELECT {columns} FROM `{database}`.`{name}_added`")


def publish_shop(spark: SparkSession, shop: Shop, database: str) -> DataFrame:
    """Create ``database`` if absent and write the eight shop tables under their names.

    If any of the eight names exists already, nothing is written and :class:`TableExists` is
    raised.  Returns ``(table_name, row_count)`` counted from the published tables.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    clashes = [name for name in SHOP_TABLES if table_exists(spark, database, name)]
    if clashes:
        raise TableExists(f"{database} already has {', '.join(clashes)}")
    written = write_tables(shop.tables(), database)
    counts = [written[name].agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
              for name in SHOP_TABLES]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


def switch_shop(spark: SparkSession, version_database: str, live_database: str) -> None:
    """Point the stable ``live_database`` names at the tables of a finished version.

    Called only after every table of the version is written, so readers of the live names see
    either the old shop or the new one.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{live_database}`")
    for name in SHOP_TABLES:
        spark.sql(f"CREATE OR REPLACE VIEW `{live_database}`.`{name}` AS "
                  f"SELECT * FROM `{version_database}`.`{name}`")

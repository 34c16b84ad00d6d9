"""Data model of the shop: declared schemas, the table bundle and the result of a change.

Every job works on a :class:`Shop`, an immutable bundle of the eight shop tables, and every
job that changes tables returns a :class:`Change`: the new tables plus the requests that took
effect and those that were refused with a reason.  Nothing is updated in place; a change is a
pure function from DataFrames to DataFrames, and writing the result is a separate step.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Order statuses the shop accepts, in their canonical spelling.
ORDER_STATUSES = ("Pending", "Paid", "Cancelled", "Shipped", "Completed")

# Error numbers and reasons used when a request is refused.  50000 is the number a bare
# RAISERROR with a message gives; 8115 is the arithmetic-overflow error of a decimal cast.
ERR_GENERIC = 50000
ERR_CUSTOMER = 50001
ERR_PRODUCT = 50002
ERR_TOTAL = 50003
ERR_OVERFLOW = 8115

# Largest amount a decimal(10,2) money column can hold.
MAX_MONEY = "99999999.99"

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)

SHOP_SCHEMAS: dict[str, T.StructType] = {
    "customers": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]),
    "categories": T.StructType([
        T.StructField("category_id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]),
    "products": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("price", MONEY),
        T.StructField("is_active", T.BooleanType()),
    ]),
    "inventory": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("stock_quantity", T.IntegerType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]),
    "product_categories": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
    ]),
    "shop_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("total_amount", MONEY),
    ]),
    "order_items": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
        T.StructField("line_total", MONEY),
    ]),
    "payments": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("payment_option", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("payment_status", T.StringType()),
        T.StructField("paid_at", T.TimestampNTZType()),
    ]),
}

FEED_SCHEMAS: dict[str, T.StructType] = {
    "checkout_lines": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("email", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("payment_option", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]),
    "status_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("new_status", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]),
    "customer_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]),
    "catalog_changes": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", MONEY),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("price_delta", MONEY),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]),
}

# Columns that may hold NULL; every other shop column is required.
NULLABLE_COLUMNS = {
    "customers": {"phone"},
    "shop_orders": {"total_amount"},
    "payments": {"payment_status", "paid_at"},
}

SHOP_TABLES = tuple(SHOP_SCHEMAS)

REJECTED_SCHEMA = "request_id bigint, error_number int, reason string"


@dataclass(frozen=True)
class Shop:
    """The eight shop tables as DataFrames."""

    customers: DataFrame
    categories: DataFrame
    products: DataFrame
    inventory: DataFrame
    product_categories: DataFrame
    shop_orders: DataFrame
    order_items: DataFrame
    payments: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def with_tables(self, **tables: DataFrame) -> Shop:
        return replace(self, **tables)


@dataclass(frozen=True)
class Change:
    """Outcome of a batch of requests.

    ``shop`` holds the tables after the change, ``applied`` the requests that took effect (with
    the ids they created or the values they set) and ``rejected`` the refused requests as
    ``(request_id, error_number, reason)`` or None when the operation never refuses.  ``added`` has the
    new rows by table when the change does nothing but append rows.
    """

    shop: Shop
    applied: DataFrame
    rejected: DataFrame | None = None
    changed_tables: tuple[str, ...] = ()
    added: dict[str, DataFrame] | None = None

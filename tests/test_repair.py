"""Mending a dirty shop against the same steps in plain Python."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tradeflow.plans.repair import  checked, repair_shop
from tradeflow.sources.tables import load_shop


def test_rows_are_checked_where_they_lie(spark, capsys):
    lines = spark.createDataFrame([(1, 5), (1, 6), (2, 5), (None, 5), (3, None), (9, 9)], "order_id bigint, product_id bigint")
    parents = {"order_id": spark.range(1, 4).toDF("order_id"), "product_id": spark.range(5, 6).toDF("product_id")}
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    adaptive = spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold")
    try:
        # As if every table were too large to be broadcast.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
        rows = checked(lines, parents, F.lit(None).cast("string"))
        found = {tuple(r) for r in rows.collect()}
        rows.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", adaptive)
    assert found == {(1, 5, None), (2, 5, None), (1, 6, "unknown product_id"), (3, None, "unknown product_id"),
                     (None, 5, "unknown order_id"), (9, 9, "unknown order_id")}
    assert "hashpartitioning" not in capsys.readouterr().out

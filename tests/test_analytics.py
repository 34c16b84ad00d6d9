"""Sketches, identity clusters, random picks, seeding, id assignment and models, each checked
against an exact or brute-force computation, a reproducibility property or held-out data."""

from __future__ import annotations

import os
import random
import re
import tempfile
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tradeflow.functions.ids import assign_ids
from tradeflow.operators import identity, orders, sketches
from tradeflow.plans.output import TableExists, publish_shop
from tradeflow.sources.tables import SchemaMismatch, load_shop, read_table

from conftest import duck


def records(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_distinct_buyers_within_error_bounds(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    exact = dict(duck(folder).execute(
        "SELECT i.product_id, count(DISTINCT o.customer_id) FROM order_items i "
        "JOIN shop_orders o ON o.order_id = i.order_id GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in sketches.approx_distinct_buyers_per_product(load_shop(spark, folder)).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[p] - n) / n for p, n in exact.items()]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_percentiles_within_rank_tolerance(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    values = defaultdict(list)
    for r in records(folder, "shop_orders"):
        if r["total_amount"] is not None:
            values[r["status"]].append(float(r["total_amount"]))
    rows = sketches.order_total_percentiles(load_shop(spark, folder)).collect()
    assert {r["status"] for r in rows} == set(values)
    for r in rows:
        data = sorted(values[r["status"]])
        n = len(data)
        assert r["order_count"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = sum(x < v for x in data) + 1
            hi = sum(x <= v for x in data)
            target = q * n
            assert hi >= lo, "percentile must be a value of the group"
            assert min(abs(k - target) for k in range(lo, hi + 1)) <= 0.01 * n + 1


def union_find_clusters(customers):
    parent = {c["customer_id"]: c["customer_id"] for c in customers}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for c in customers:
        keys = ["e:" + c["email"].strip(" ").lower()]
        digits = "".join(ch for ch in (c["phone"] or "") if ch.isdigit())
        if digits:
            keys.append("p:" + ("0" + digits[2:] if digits.startswith("46") else digits))
        for k in keys:
            if k in owner:
                a, b = find(owner[k]), find(c["customer_id"])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[k] = c["customer_id"]
    roots = {c: find(c) for c in parent}
    members = defaultdict(list)
    for c, r in roots.items():
        members[r].append(c)
    return {c: (min(members[r]), len(members[r])) for c, r in roots.items()}


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_identity_clusters_equal_union_find(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    want = union_find_clusters(records(folder, "customers"))
    got = {r[0]: (r[1], r[2]) for r in identity.customer_identity_clusters(load_shop(spark, folder).customers).collect()}
    assert got == want
    assert any(size > 1 for _, size in want.values())


def test_random_pick_is_reproducible_and_partition_independent(spark, small_dir):
    active = load_shop(spark, small_dir).products.where("is_active").select("product_id", "sku", "price")
    one = [tuple(r) for r in orders.random_pick(active.coalesce(1), "product_id", k=2, seed=42).collect()]
    many = [tuple(r) for r in orders.random_pick(active.repartition(7), "product_id", k=2, seed=42).collect()]
    assert sorted(one) == sorted(many)
    assert len(one) == 2 and len({r[0] for r in one}) == 2 and sorted(r[3] for r in one) == [1, 2]
    other = orders.random_pick(active, "product_id", k=2, seed=7).collect()
    assert len(other) == 2
    everything = orders.random_pick(active, "product_id", k=10_000, seed=42).count()
    assert everything == active.count()


def test_random_pick_is_roughly_uniform(spark):
    # Made-up keys 0..19: over many seeds every key should be picked about equally often.
    df = spark.range(20).withColumnRenamed("id", "key")
    counts = defaultdict(int)
    for seed in range(200):
        for r in orders.random_pick(df, "key", k=1, seed=seed).collect():
            counts[r["key"]] += 1
    assert len(counts) == 20 and max(counts.values()) < 30


def test_assign_ids_equals_global_numbering(spark):
    # Made-up sparse request ids, numbered with tiny buckets so many buckets are used.
    ids = [3, 5, 6, 10, 11, 40, 41, 42, 100, 1000, 1001, 5000]
    df = spark.createDataFrame([(i,) for i in ids], "request_id bigint").repartition(5)
    got = {r[0]: r[1] for r in assign_ids(df, F.lit(7).cast("bigint"), "new_id", bucket_rows=2).collect()}
    assert got == {rid: 7 + k for k, rid in enumerate(sorted(ids), start=1)}
    empty = spark.createDataFrame([], "request_id bigint")
    assert assign_ids(empty, F.lit(0).cast("bigint"), "new_id").count() == 0


def test_assign_ids_with_clustered_keys_and_an_outlier(spark):
    # Made-up ids: a dense run, a second run far away and one huge outlier.
    ids = list(range(1, 3001)) + list(range(10**9, 10**9 + 500)) + [10**15]
    df = spark.createDataFrame([(i,) for i in ids], "request_id bigint").repartition(7)
    numbered = assign_ids(df, F.lit(0).cast("bigint"), "new_id", bucket_rows=100)
    got = {r[0]: r[1] for r in numbered.collect()}
    assert got == {rid: k for k, rid in enumerate(sorted(ids), start=1)}


def brute_force_pairs(baskets, min_orders):
    per_order = defaultdict(set)
    for order, product in baskets:
        per_order[order].add(product)
    counts = defaultdict(int)
    for products in per_order.values():
        for a in products:
            for b in products:
                if a < b:
                    counts[(a, b)] += 1
    return {pair: n for pair, n in counts.items() if n >= min_orders}


@pytest.mark.parametrize("heavy_orders", [1, 2, 6])
def test_pair_counts_with_heavy_orders_equal_brute_force(spark, heavy_orders):
    # Made-up baskets: many small orders plus a few orders holding most products.
    rng = random.Random(heavy_orders)
    baskets = set()
    for order in range(1, 400):
        for product in rng.sample(range(1, 40), rng.randint(1, 5)):
            baskets.add((order, product))
    for order in range(1000, 1000 + heavy_orders):
        for product in rng.sample(range(1, 60), 45):
            baskets.add((order, product))
    df = spark.createDataFrame(sorted(baskets), "order_id bigint, product_id bigint")
    got = {(r.product_a, r.product_b): r.order_count
           for r in sketches.pair_counts(df, min_orders=3, block=8).collect()}
    assert got == brute_force_pairs(baskets, 3)


def test_tasks_that_pair_products_grow_in_number_not_in_size(spark, monkeypatch, capsys):
    # Made-up baskets, and so small a task that they need 7.
    monkeypatch.setattr(sketches, "TASK_LINES", 100)
    df = spark.range(600).selectExpr("id DIV 3 AS order_id", "id % 3 AS product_id")
    pairs = sketches.pair_counts(df, min_orders=2)
    pairs.explain()
    assert re.search(r"hashpartitioning\(order_id#\d+L, _low#\d+L, _high#\d+L, 7\)", capsys.readouterr().out)
    assert {tuple(r) for r in pairs.collect()} == {(0, 1, 200), (0, 2, 200), (1, 2, 200)}


def test_seed_orders_draws_existing_rows(spark, small_dir):
    shop = load_shop(spark, small_dir)
    change = orders.seed_orders(shop, "2025-02-01 00:00:00", n=30, seed=42)
    rows = change.applied.collect()
    top = shop.shop_orders.agg(F.max("order_id")).first()[0]
    assert sorted(r["order_id"] for r in rows) == list(range(top + 1, top + 31))
    customers = {r[0] for r in shop.customers.select("customer_id").collect()}
    active = {r[0]: r[1] for r in shop.products.where("is_active").select("product_id", "price").collect()}
    assert all(r["customer_id"] in customers and active[r["product_id"]] == r["unit_price"] for r in rows)
    again = orders.seed_orders(shop, "2025-02-01 00:00:00", n=30, seed=42).applied.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    assert change.shop.shop_orders.count() == shop.shop_orders.count() + 30


def test_publish_refuses_to_overwrite(spark, small_dir):
    shop = load_shop(spark, small_dir)
    counts = {r[0]: r[1] for r in publish_shop(spark, shop, "publish_twice").collect()}
    assert counts["order_items"] == shop.order_items.count() and len(counts) == 8
    with pytest.raises(TableExists):
        publish_shop(spark, shop, "publish_twice")


def test_wrong_column_type_fails_before_reading(spark):
    # A made-up products table whose price is stored as a double.
    folder = tempfile.mkdtemp(prefix="bad-schema-")
    spark.createDataFrame([(1, "x", "SKU-1", 1.5, True)],
                          "product_id bigint, name string, sku string, price double, is_active boolean") \
        .write.parquet(os.path.join(folder, "products.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "products")

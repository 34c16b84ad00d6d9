"""Mistyped emails and pseudonyms.  All emails, names and numbers are made up for the tests."""

from __future__ import annotations

import hashlib
import hmac
import random

from pyspark.sql import functions as F

from tradeflow.functions.keys import match_key, phone_key
from tradeflow.operators import orders, pseudonyms
from tradeflow.operators.emails import match_emails
from tradeflow.operators.identity import customer_identity_clusters
from tradeflow.plans import jobs
from tradeflow.sources.tables import load_feed, load_shop

from conftest import rows_of, same_rows


def edits(a: str, b: str) -> int:
    """Levenshtein distance."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_nearest_email_is_found_for_every_single_error(spark):
    draw = random.Random(3)
    known = [(n, "".join(draw.choices("ab@", k=draw.randint(0, 9)))) for n in range(300)] + [(900, " ÅSA@b "), (901, None)]
    typed = ["".join(draw.choices("ab@", k=draw.randint(0, 9))) for _ in range(200)] + ["sa@b", "åsa@b", None, "zzzzzzzz", ""]
    customers = spark.createDataFrame(known, "customer_id bigint, email string")
    asked = spark.createDataFrame(list(enumerate(typed)), "row int, typed_email string")
    found = match_emails(asked, customers).collect()
    assert sorted(r.row for r in found) == list(range(len(typed)))
    clean = [(n, email.strip().lower()) for n, email in known if email is not None]
    for r in found:
        near = [] if r.typed_email is None else [(edits(r.typed_email, email), n) for n, email in clean]
        if r.match_id is None:
            assert r.distance is None and (not near or min(near)[0] > 1)
        else:
            assert (r.distance, r.match_id) in near and r.distance <= 2
            assert r.distance == min(near)[0] and (r.distance == 2 or r.match_id == min(near)[1])


def test_swapped_neighbours_are_found(spark):
    customers = spark.createDataFrame([(1, "maria@shop.test"), (2, "karl@shop.test")], "customer_id bigint, email string")
    asked = spark.createDataFrame([("amria@shop.test",), ("kalr@shop.test",)], "typed_email string")
    assert sorted(tuple(r) for r in match_emails(asked, customers).collect()) == [
        ("amria@shop.test", 1, 2), ("kalr@shop.test", 2, 2)]


def test_lookups_of_shortened_emails_are_not_broadcast(spark, capsys):
    # Few emails, so that Spark's own estimate would broadcast them.
    customers = spark.createDataFrame([(1, "maria@shop.test"), (2, "karl@shop.test")], "customer_id bigint, email string")
    match_emails(customers.select(F.col("email").alias("typed_email")), customers).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join [_hash" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_pseudonyms_keep_what_is_equal(spark, odd_dir):
    shop, lines = load_shop(spark, odd_dir), load_feed(spark, odd_dir, "checkout_lines")
    people = shop.customers
    hidden = pseudonyms.pseudonymise(people, "first")
    kinds = {"email": match_key("email"), "full_name": F.col("full_name"), "phone": phone_key("phone")}
    both = people.select("customer_id", *[key.alias(f"{c}_key") for c, key in kinds.items()]).join(hidden, "customer_id").cache()
    for column in kinds:
        pairs = both.select(column, f"{column}_key").distinct().collect()
        assert len({r[0] for r in pairs}) == len({r[1] for r in pairs}) == len(pairs) > 100
        assert not {r[0] for r in pairs} & {r[0] for r in people.select(column).collect()} - {None}
    assert both.where("phone IS NOT NULL AND NOT phone RLIKE '^0[0-9]+$'").isEmpty()
    other = pseudonyms.pseudonymise(people, "second")
    assert other.join(hidden, ["email"]).isEmpty() and other.join(hidden, ["phone"]).isEmpty()

    assert same_rows(rows_of(customer_identity_clusters(hidden)), rows_of(customer_identity_clusters(people)))
    now = jobs.NOW
    placed = orders.place_orders(shop.with_tables(customers=hidden), pseudonyms.pseudonymise(lines, "first"), now)
    assert same_rows(rows_of(placed.applied), rows_of(orders.place_orders(shop, lines, now).applied))


def test_pseudonyms_are_a_keyed_hash(spark):
    row = spark.createDataFrame([(" Eva@Shop.test",)], "email string")
    key = hashlib.sha256(b"email:my secret").digest()
    want = hmac.new(key, b"eva@shop.test", "sha256").hexdigest()
    assert pseudonyms.pseudonymise(row, "my secret").first()[0] == f"{want}@example.invalid"


def test_stored_copies_differ_in_personal_data_only(spark, small_dir):
    rows = jobs.pseudonymise_shop(spark, small_dir, "secret")
    tables = {"customers": load_shop(spark, small_dir).customers,
              **{name: load_feed(spark, small_dir, name) for name in ("customer_requests", "checkout_lines")}}
    assert {r[0]: r[1] for r in rows.groupBy("table_name").count().collect()} == {n: t.count() for n, t in tables.items()}
    database = max(d.name for d in spark.catalog.listDatabases("tf_pseudonyms*"))
    for name, table in tables.items():
        kept = [c for c in table.columns if c not in pseudonyms.PSEUDONYMS]
        assert same_rows(rows_of(spark.table(f"{database}.{name}").select(*kept)), rows_of(table.select(*kept)))

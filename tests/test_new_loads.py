"""Fetched loan sources, JSON deliveries and the repair of a loaded warehouse, on rows worked out by hand."""

from __future__ import annotations

import datetime
import json
import os

import pytest

from cardwise.operators.repair import repair_warehouse
from cardwise.operators.warehouse import build_card_warehouse
from cardwise.plans.catalog import current_version
from cardwise.plans.json_load import UnreadableFiles, load_card_json_files
from cardwise.plans.loan_sources import fetch_loan_sources
from tests.rows import branch, customer, raw, txn


def _fetches(spark, scratch, rows):
    """rows: (fetch_id, url, day, body); a body of None names no file."""
    found = []
    for fetch_id, url, day, body in rows:
        path = os.path.join(scratch, f"{fetch_id}.json")
        if body is not None:
            with open(path, "w") as out:
                out.write(body)
        found.append((fetch_id, url, datetime.datetime(2020, 3, day), f"file://{path}"))
    return spark.createDataFrame(found, "fetch_id bigint, url string, fetched_at timestamp, address string")


def test_good_fetches_replace_their_source_only(spark, scratch):
    # Made-up applications.
    one, two = ({"Application_ID": f"LN{n:010d}", "Credit_History": "1"} for n in (1, 2))
    root = os.path.join(scratch, "loans")

    def table(*rows):
        got = fetch_loan_sources(_fetches(spark, scratch, rows), root)
        return sorted((r.url, r.fetch_id, r.application_id, r.credit_history) for r in got.collect())

    first = [(1, "a", 1, json.dumps([one, one])), (2, "a", 2, "[{"), (3, "b", 1, json.dumps([two])), (4, "c", 1, None), (5, "d", 1, "")]
    loaded = [("a", 1, "LN0000000001", 1)] * 2 + [("b", 3, "LN0000000002", 1)]
    assert table(*first) == loaded
    assert table(*first) == loaded
    failed = spark.read.parquet(f"{current_version(spark, root)}/failed").collect()
    assert {r.fetch_id: r.reason for r in failed} == {2: "malformed", 4: "http_error", 5: "malformed"}
    assert table((6, "a", 5, "[]")) == loaded[2:]
    assert table((7, "a", 4, json.dumps([two])), (8, "b", 9, None)) == loaded[2:]  # older than the empty answer
    assert table((9, "a", 5, json.dumps([two]))) == [("a", 9, "LN0000000002", 1), loaded[2]]


def test_json_files_load_unchanged_or_not_at_all(spark, scratch):
    def deliver(name, text):
        os.makedirs(os.path.join(scratch, os.path.dirname(name)), exist_ok=True)
        with open(os.path.join(scratch, name), "w") as out:
            out.write(text)

    customers = [customer(7, CREDIT_CARD_NO="0049", FIRST_NAME=" zoë", CUST_PHONE=(1 << 53) + 1), customer(1 << 40)]
    for row in customers:
        del row["APT_NO"]
    deliver("customers/1.json", json.dumps(customers[:1], indent=2))
    deliver("customers/2.json", json.dumps(customers[1:], indent=2))
    deliver("branches/1.json", json.dumps([branch(3)], indent=1))
    deliver("transactions/1.json", json.dumps([txn(1, 7, 3, TRANSACTION_VALUE=0.1), txn(2, 8, 3)], indent=4))
    paths = {"customer_records": f"{scratch}/customers", "branch_records": f"{scratch}/branches", "credit_records": f"{scratch}/transactions"}
    root = f"{scratch}/warehouse"
    summary = {r.table_name: tuple(r)[1:] for r in load_card_json_files(spark, paths, root).collect()}
    assert summary == {"customers": (2, 1, 1, 0), "branches": (1, 1, 0, 0), "transactions": (2, 1, 1, 0)}
    before = current_version(spark, root)
    loaded = spark.read.parquet(f"{before}/customers").first()
    assert (loaded.credit_card_no, loaded.first_name, loaded.full_street_address) == ("0049", " Zoë", "Elm Street")
    assert spark.read.parquet(f"{before}/transactions").first().transaction_value == 0.1
    deliver("branches/2.json", json.dumps([branch(4)])[:-9])  # cut off
    with pytest.raises(UnreadableFiles, match="2.json"):
        load_card_json_files(spark, paths, root)
    assert current_version(spark, root) == before


def test_repair_releases_what_can_be_settled(spark):
    new, old = "2018-07-09T19:34:35.741-04:00", "2018-07-01T19:34:35.741-04:00"
    customers = [
        customer(1, LAST_UPDATED=old), customer(1, LAST_UPDATED=new, STREET_NAME="New"), customer(1, LAST_UPDATED=None, APT_NO="9"),
        customer(2, LAST_UPDATED=new), customer(2, LAST_UPDATED=new, APT_NO="9"), customer(2, LAST_UPDATED=old, APT_NO="8"),
        customer(3, LAST_UPDATED=old), customer(3, LAST_UPDATED=new, STREET_NAME="x" * 60), customer(4),
    ]
    branches = [branch(1), branch(2, LAST_UPDATED=None), branch(2, BRANCH_STREET="New")]
    records = [
        txn(1, 1, 1), txn(2, 1, 2), txn(3, 2, 2), txn(4, 4, 1), txn(5, 1, 1), txn(5, 1, 1, DAY=4), txn(6, None, 2), txn(7, 1, 99), txn(8, 4, 2),
    ]
    wh = build_card_warehouse(raw(spark, "customer_records", customers), raw(spark, "branch_records", branches), raw(spark, "credit_records", records))
    repaired, released = repair_warehouse(wh)
    assert sorted(map(tuple, released.collect())) == [
        ("branches", 2), ("customers", 1), ("transactions", 1), ("transactions", 2), ("transactions", 6), ("transactions", 8),
    ]
    assert {r.ssn: r.full_street_address for r in repaired.customers.collect()} == {1: "1 New", 4: "1 Elm Street"}
    assert sorted((r.table_name, r.key_value, r.rule) for r in repaired.quarantine.collect()) == [
        *[("customers", 2, "conflicting_key")] * 3, *[("customers", 3, "conflicting_key")] * 2,
        ("transactions", 3, "foreign_key:cust_ssn"), *[("transactions", 5, "conflicting_key")] * 2,
        ("transactions", 7, "foreign_key:branch_code"),
    ]
    assert repair_warehouse(repaired)[1].count() == 0

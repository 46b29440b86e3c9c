"""Load rules, the load summary, and restarts of the warehouse load."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cardwise.operators.conform import conform_transactions
from cardwise.operators.warehouse import TRANSACTIONS, build_card_warehouse, check_references, check_table, key_versions
from cardwise.plans.catalog import LOAD_STEPS, LoadStopped, current_version, load_card_warehouse, read_tables
from tests.conftest import data_dir
from tests.rows import branch, customer, raw, txn


def _warehouse(spark):
    customers = [
        customer(1), customer(1),                      # exact repeat: loads once
        customer(2), customer(2, STREET_NAME="Oak"),   # re-sent with a change: conflicting key
        customer(None),                                # NULL key
        customer(3, CUST_STATE="NYC"),                 # too wide
        customer(4),
    ]
    branches = [branch(10), branch(11, BRANCH_NAME="x" * 51)]
    txns = [
        txn(100, 1, 10), txn(100, 1, 10),              # repeat
        txn(101, 2, 10),                               # customer not loaded
        txn(102, 1, 11),                               # branch not loaded
        txn(103, None, None),                          # NULL references are fine
        txn(104, 4, 10, DAY=31),                       # impossible date: loaded, undated
        txn(105, 1, 10), txn(105, 1, 10, TRANSACTION_VALUE=11.0),  # corrected re-send: conflicting
    ]
    return build_card_warehouse(
        raw(spark, "customer_records", customers), raw(spark, "branch_records", branches),
        raw(spark, "credit_records", txns),
    )


def test_load_rules(spark):
    wh = _warehouse(spark)
    assert sorted(r.ssn for r in wh.customers.collect()) == [1, 4]
    assert sorted(r.branch_code for r in wh.branches.collect()) == [10]
    assert sorted(r.transaction_id for r in wh.transactions.collect()) == [100, 103, 104]
    summary = {r.table_name: r for r in wh.summary.collect()}
    assert (summary["customers"].rows_read, summary["customers"].rows_loaded, summary["customers"].rows_quarantined) == (7, 2, 4)
    assert (summary["transactions"].rows_read, summary["transactions"].rows_loaded, summary["transactions"].rows_quarantined) == (8, 3, 4)
    assert summary["transactions"].undated == 1
    rules = {(r.table_name, r.key_value, r.rule) for r in wh.quarantine.collect()}
    assert ("customers", 2, "conflicting_key") in rules
    assert ("customers", None, "null_key") in rules
    assert ("customers", 3, "width:cust_state") in rules
    assert ("branches", 11, "width:branch_name") in rules
    assert ("transactions", 101, "foreign_key:cust_ssn") in rules
    assert ("transactions", 102, "foreign_key:branch_code") in rules
    assert ("transactions", 105, "conflicting_key") in rules


def _snapshot(spark, target):
    wh = read_tables(spark, target)
    return {
        name: sorted(map(tuple, getattr(wh, name).collect()), key=repr)
        for name in ("customers", "branches", "transactions", "quarantine", "summary")
    }


@pytest.mark.parametrize("stop_after", LOAD_STEPS)
def test_restart_after_any_step_equals_one_run(spark, scratch, stop_after):
    source = data_dir("sf0.001")
    whole = load_card_warehouse(spark, source, os.path.join(scratch, "whole"))
    root = os.path.join(scratch, "stopped")
    with pytest.raises(LoadStopped):
        load_card_warehouse(spark, source, root, stop_after=stop_after)
    assert current_version(spark, root) is None  # nothing published before every table is written
    resumed = load_card_warehouse(spark, source, root)
    assert _snapshot(spark, resumed) == _snapshot(spark, whole)
    again = load_card_warehouse(spark, source, root)
    assert again == resumed


def test_quarantine_summary_accounts_for_every_unloaded_record(spark):
    from cardwise.plans import reports

    source = data_dir("odd")
    summary = {r.table_name: r for r in reports.load_summary(spark, source).collect()}
    by_rule = reports.quarantine_summary_by_rule(spark, source).collect()
    assert {r.table_name for r in by_rule} <= set(summary)
    # Each quarantined record is counted under at least one rule.
    for table, row in summary.items():
        counted = sum(r.records for r in by_rule if r.table_name == table)
        assert counted >= row.rows_quarantined


def test_written_warehouse_equals_the_lazy_one(spark):
    from cardwise.operators.conform import BRANCH_COLUMNS, CUSTOMER_COLUMNS, TRANSACTION_COLUMNS
    from cardwise.plans.catalog import card_warehouse, raw_card_warehouse

    source = data_dir("odd")
    lazy, written = raw_card_warehouse(spark, source), card_warehouse(spark, source)
    for name, cols in (("customers", CUSTOMER_COLUMNS), ("branches", BRANCH_COLUMNS), ("transactions", TRANSACTION_COLUMNS)):
        a = sorted(map(tuple, getattr(lazy, name).select(*cols).collect()), key=repr)
        b = sorted(map(tuple, getattr(written, name).select(*cols).collect()), key=repr)
        assert a == b, name
    assert sorted(map(tuple, lazy.summary.collect())) == sorted(map(tuple, written.summary.collect()))


def test_only_repeated_keys_are_aggregated(spark):
    # Made-up transactions: 1 stands once, 2 twice alike, 3 twice with another value.
    rows = conform_transactions(raw(spark, "credit_records", [
        txn(1, 1, 1), txn(2, 1, 1), txn(2, 1, 1), txn(3, 1, 1), txn(3, 1, 1, TRANSACTION_VALUE=2.0), txn(None, 1, 1),
    ]))
    found = {(r.transaction_id, r.single, r.records) for r in key_versions(rows, TRANSACTIONS).collect()}
    assert found == {(2, True, 2), (3, False, 2)}
    candidates, _, _ = check_table(rows, TRANSACTIONS)
    assert sorted((r.transaction_id, r.records) for r in candidates.collect()) == [(1, 1), (2, 2)]


def test_references_are_checked_without_dealing_out_transactions(spark, scratch):
    """More customers than Spark would broadcast: transactions meet only the references that are missing."""
    customers = spark.range(3_000_000).selectExpr("cast(id as int) ssn")
    branches = spark.range(10).selectExpr("cast(id as int) branch_code")
    rows = [txn(1, 5, 3), txn(2, 3_000_001, 3), txn(3, None, 11), txn(4, None, None), txn(5, 3_000_001, 11)]
    records = conform_transactions(raw(spark, "credit_records", rows)).withColumn("records", F.lit(1))

    def keep(missing, name):
        missing.write.parquet(f"{scratch}/{name}")
        return spark.read.parquet(f"{scratch}/{name}")

    loaded, orphans = check_references(records, customers, branches, keep)
    assert sorted(r.transaction_id for r in loaded.collect()) == [1, 4]
    assert sorted((r.key_value, r.rule) for r in orphans.collect()) == [
        (2, "foreign_key:cust_ssn"), (3, "foreign_key:branch_code"), (5, "foreign_key:branch_code"), (5, "foreign_key:cust_ssn"),
    ]
    for table in (loaded, orphans):
        assert "Exchange hashpartitioning" not in table._jdf.queryExecution().executedPlan().toString()

"""Erased customers, people entered twice and churn scores, on small tables and against brute force."""

from __future__ import annotations

import os
import random

import pytest

from cardwise.operators.churn import churn_scores
from cardwise.operators.erasure import erase_customers
from cardwise.operators.warehouse import build_card_warehouse
from cardwise.plans import erasure
from cardwise.plans.catalog import card_warehouse, read_tables, write_tables
from cardwise.plans.erasure import warehouse_without
from cardwise.plans.reports import customer_churn_scores
from tests.conftest import data_dir
from tests.rows import branch, customer, raw, txn

EDITS = "edit_seq bigint, ssn bigint, field string"


def _rows(table):
    return sorted(map(str, table.collect()))


def test_erased_customers_leave_only_their_sums(spark):
    customers = [customer(1), customer(2, CREDIT_CARD_NO="4900000000000001"), customer(3), customer(3, APT_NO="9")]
    records = [
        txn(1, 1, 1), txn(2, 2, 1, CREDIT_CARD_NO="4900000000000001"), txn(3, 3, 1), txn(4, 2, 9), txn(5, 1, 9), txn(6, 8, 1),
    ]
    wh = build_card_warehouse(
        raw(spark, "customer_records", customers), raw(spark, "branch_records", [branch(1)]), raw(spark, "credit_records", records)
    )
    edits = spark.createDataFrame([(1, 1, "a"), (2, 2, "b"), (2, 2, "b"), (3, None, "c"), (4, 8, "d")], EDITS)
    requests = spark.createDataFrame([(1,), (1,), (3,), (8,), (None,), (1 << 40,)], "ssn bigint")
    left, log = erase_customers(wh, edits, requests)
    assert [r.ssn for r in left.customers.collect()] == [2]
    assert sorted((r.transaction_id, r.cust_ssn, r.cust_cc_no) for r in left.transactions.collect()) == [
        (1, None, None), (2, 2, "4900000000000001"),
    ]
    assert [(r.key_value, r.rule) for r in left.quarantine.collect()] == [(4, "foreign_key:branch_code")]
    assert sorted(r.edit_seq for r in log.collect()) == [2, 2, 3]
    again, log_again = erase_customers(left, log, requests)
    assert _rows(again.transactions) == _rows(left.transactions) and _rows(log_again) == _rows(log)
    assert _rows(again.customers) == _rows(left.customers) and _rows(again.quarantine) == _rows(left.quarantine)


def test_no_version_keeps_the_erased(spark):
    edits = spark.createDataFrame([], EDITS)
    everyone = spark.read.parquet(os.path.join(data_dir("sf0.001"), "customer_records.parquet")).selectExpr("SSN as ssn")
    target = warehouse_without(spark, data_dir("sf0.001"), edits, everyone)
    assert read_tables(spark, target).customers.count() == 0
    assert read_tables(spark, target).transactions.where("cust_ssn is not null").count() == 0
    place = os.path.dirname(target.removeprefix("file:"))
    assert [name for name in os.listdir(place) if not name.startswith(".")] == ["warehouse"]


def test_few_requests_in_a_large_table_do_not_deal_out_transactions(spark, monkeypatch):
    plans = []

    def write(wh, target, files):
        plans.append(wh.transactions._jdf.queryExecution().executedPlan().toString())
        write_tables(wh, target, files)

    monkeypatch.setattr(erasure, "write_tables", write)
    requests = spark.range(3_000_000).selectExpr("id as ssn").where("ssn % 1000000 = 7")
    warehouse_without(spark, data_dir("sf0.001"), spark.createDataFrame([], EDITS), requests)
    assert len(plans) == 1 and "SortMergeJoin" not in plans[0]


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _ranked_right(rows, score):
    """Share of pairs of one who stopped and one who didn't in which the first scores higher; equal ones count half."""
    gone, stay = ([score(r) for r in rows if r.stopped is s] for s in (True, False))
    return sum((a > b) + (a == b) / 2 for a in gone for b in stay) / (len(gone) * len(stay))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_churn_scores_rank_as_well_as_past_use(spark, scale):
    rows = customer_churn_scores(spark, data_dir(scale)).collect()
    known = [r for r in rows if r.stopped is not None]
    start = known[0].period + "01"
    past = card_warehouse(spark, data_dir(scale)).transactions.where(f"timeid < '{start}' and cust_ssn is not null")
    used = {r.cust_ssn: r["count"] for r in past.groupBy("cust_ssn").count().collect()}
    assert {r.ssn for r in known} == set(used) and all(0 <= r.stop_probability <= 1 for r in rows)
    if len({r.stopped for r in known}) == 2:
        assert _ranked_right(known, lambda r: r.stop_probability) >= 0.97 * _ranked_right(known, lambda r: -used[r.ssn])


def test_churn_periods(spark):
    rows = [(1, "20180105"), (1, "20180605"), (2, "20180110"), (3, "20180601"), (None, "20190101"), (4, None)]
    table = spark.createDataFrame(rows, "cust_ssn int, timeid string")
    found = sorted((r.period, r.ssn, r.stopped) for r in churn_scores(table).collect())
    assert found == [("201804", 1, False), ("201804", 2, True), ("201807", 1, None), ("201807", 2, None), ("201807", 3, None)]
    assert churn_scores(table.limit(0)).count() == 0
    assert [r.period for r in churn_scores(table.where("cust_ssn = 3")).collect()] == ["201807"]

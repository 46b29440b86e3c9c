"""Application history, tokens for analysts, forecasts and cohorts, on rows worked out by hand."""

from __future__ import annotations

import datetime
import json
import os

import pytest
from pyspark.sql import functions as F

from cardwise.operators import billing
from cardwise.operators.loan_history import application_history, contradictory_ids
from cardwise.operators.loans import like_for_like_gaps
from cardwise.operators.pseudonyms import pseudonymize
from cardwise.plans import reports
from cardwise.plans.catalog import card_warehouse
from tests.conftest import data_dir
from tests.rows import raw


def _day(n):
    return datetime.datetime(2020, 3, n)


def test_history_drops_equal_neighbours_and_closes_intervals(spark):
    def response(fetch_id, day, *applications):
        # Made-up applications: (id, status).
        body = json.dumps([{"Application_ID": i, "Application_Status": s} for i, s in applications])
        return dict(fetch_id=fetch_id, url="u", status_code=200, fetched_at=_day(day), body=body)

    loans = [("A", "N"), ("A", "N"), ("B", "Y"), ("B", "N"), ("C", None)]
    table = raw(spark, "loan_applications", [{"Application_ID": i, "Application_Status": s} for i, s in loans])
    feed = raw(spark, "loan_feed", [
        response(1, 2, ("A", "N"), ("A", "Y"), ("B", "Y"), (None, "Y")), response(2, 3, ("A", "Y"), ("C", None)),
        response(4, 5, ("A", "N")), response(3, 5, ("A", "Y")),
    ])
    got = application_history(table, feed).orderBy("application_id", "version_no").collect()
    assert [tuple(r)[:5] for r in got] == [
        ("A", 1, None, _day(2), "N"), ("A", 2, _day(2), _day(5), "Y"), ("A", 3, _day(5), None, "N"),
        ("B", 1, _day(2), None, "Y"), ("C", 1, None, None, None),
    ]
    assert [tuple(r) for r in contradictory_ids(table).collect()] == [("B", 2)]


def test_history_of_an_id_in_many_ranges(spark):
    """One id with most versions lies in several ranges; numbers and intervals go on over their borders."""
    versions = [("YNNY"[k % 4], k) for k in range(4000)]
    rows = [
        dict(fetch_id=k, url="u", status_code=200, fetched_at=_day(1) + datetime.timedelta(minutes=k),
             body=json.dumps([{"Application_ID": "hot", "Application_Status": s}, {"Application_ID": f"id{k:05}"}]))
        for s, k in versions
    ]
    got = application_history(raw(spark, "loan_applications", []), raw(spark, "loan_feed", rows)).where("application_id = 'hot'")
    expected, last = [], None
    for status, k in versions:
        if status != last:
            expected.append((status, _day(1) + datetime.timedelta(minutes=k)))
        last = status
    ends = [start for _, start in expected[1:]] + [None]
    assert [(r.version_no, r.application_status, r.valid_from, r.valid_to) for r in got.orderBy("version_no").collect()] == [
        (n + 1, s, start, end) for n, ((s, start), end) in enumerate(zip(expected, ends))
    ]


def test_history_ends_with_the_merged_loan_table(spark):
    last = reports.loan_application_history(spark, data_dir("odd")).where("valid_to is null")
    merged = reports.upsert_loan_applications(spark, data_dir("odd"))
    fed = last.where("valid_from is not null").select(*[F.col(c.lower()).alias(c) for c in
                                                       ["application_id", *merged.columns[1:]]])
    assert fed.exceptAll(merged.withColumnRenamed("Application_ID", "application_id")).isEmpty()


def test_tokens_depend_on_the_secret_and_do_not_show(spark, scratch):
    wh = card_warehouse(spark, data_dir("sf0.001"))
    secret, other = b"made-up secret for this test", b"another made-up secret"
    table, customers = pseudonymize(wh.transactions, wh.customers, secret)
    assert "made-up" not in table._jdf.queryExecution().toString()
    rows = table.join(wh.transactions.select("transaction_id", "cust_ssn", "cust_cc_no"), "transaction_id").collect()
    assert len(rows) == wh.transactions.count()
    for key, token in (("cust_ssn", "customer_token"), ("cust_cc_no", "card_token")):
        pairs = {(r[key], r[token]) for r in rows}
        assert len(pairs) == len({k for k, _ in pairs}) == len({t for _, t in pairs})
        assert all((k is None) == (t is None) for k, t in pairs)
    assert not {r.customer_token for r in rows if r.customer_token} & {
        r.customer_token for r in pseudonymize(wh.transactions, wh.customers, other)[0].collect()}
    assert {r.customer_token for r in rows if r.cust_state} <= {r.customer_token for r in customers.collect()}
    with pytest.raises(ValueError):
        pseudonymize(wh.transactions, wh.customers, b"short")


def _spend(spark, rows):
    return spark.createDataFrame(rows, "cust_ssn int, branch_code int, timeid string, transaction_value double")


def test_statements_are_written_once(spark):
    first = reports.monthly_statements(spark, data_dir("sf0.001"))
    assert all(os.path.getsize(f.removeprefix("file://")) for f in first.inputFiles())
    assert sorted(reports.monthly_statements(spark, data_dir("sf0.001")).inputFiles()) == sorted(first.inputFiles())


def test_gaps_compare_applicants_who_are_alike(spark):
    # Made-up applications: (self-employed, income, status).
    rows = [("Yes", "low", "Y"), ("Yes", "low", "N"), ("No", "low", "N"), ("No", "high", "Y"), ("No", "high", "Y"), (None, "low", "Y")]
    table = raw(spark, "loan_applications", [
        {"Application_ID": str(n), "Self_Employed": s, "Income": i, "Application_Status": y} for n, (s, i, y) in enumerate(rows)
    ])
    got = {(r.attribute, r.value): tuple(r)[2:] for r in like_for_like_gaps(table).collect()}
    assert got == {
        ("Self_Employed", "Yes"): (2, 2, pytest.approx(50 - 200 / 3, abs=1e-6), 50.0),
        ("Self_Employed", "No"): (3, 1, pytest.approx(200 / 3 - 50, abs=1e-6), -50.0),
        ("Income", "low"): (4, 1, -50.0, -100.0), ("Income", "high"): (2, 2, 50.0, 100.0),
    }


def test_billing_joins_without_products_or_python(spark):
    wh = card_warehouse(spark, data_dir("sf0.001"))
    plan = billing.monthly_statements(wh.transactions, wh.customers, wh.branches)._jdf.queryExecution().executedPlan().toString()
    assert not any(op in plan for op in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"))

"""Request validation, batch lookups and the billing run on hand-built rows."""

from __future__ import annotations

from cardwise.operators.billing import format_statements, monthly_statements, statement_due_dates
from cardwise.operators.warehouse import build_card_warehouse
from tests.rows import branch, customer, raw, txn


def _request(rid, **kw):
    base = dict(request_id=rid, zip="12345", card="4900000000000001", phone="(234) 567-8901", month="2",
                year="2018", start_date="2/3/2018", end_date="02/28/2018")
    base.update(kw)
    return base


def _warehouse(spark):
    customers = [
        customer(1, CUST_PHONE=2345678901), customer(2, CUST_PHONE=2345678901, FIRST_NAME="bo"),
        customer(3, CUST_PHONE=9995550000),
    ]
    branches = [branch(10, BRANCH_CITY="First"), branch(11, BRANCH_CITY="Second")]
    txns = [
        txn(1, 1, 11, DAY=3, TRANSACTION_VALUE=1.10, CREDIT_CARD_NO="4900000000000001"),
        txn(2, 1, 10, DAY=3, TRANSACTION_VALUE=2.20, CREDIT_CARD_NO="4900000000000001"),
        txn(3, 2, 10, DAY=28, TRANSACTION_VALUE=-0.30, CREDIT_CARD_NO="4900000000000001"),
        txn(4, 2, 10, DAY=2, TRANSACTION_VALUE=5.0, CREDIT_CARD_NO="4900000000000002"),
        txn(5, 3, 10, MONTH=12, DAY=1, TRANSACTION_VALUE=None, CREDIT_CARD_NO="4900000000000003"),
    ]
    return build_card_warehouse(
        raw(spark, "customer_records", customers), raw(spark, "branch_records", branches),
        raw(spark, "credit_records", txns),
    )


def test_statement_header_sum_and_text(spark):
    wh = _warehouse(spark)
    st = monthly_statements(wh.transactions, wh.customers, wh.branches)
    rows = {(r.cust_cc_no, r.year, r.month): r for r in st.collect()}
    first = rows[("4900000000000001", "2018", "02")]
    assert first.transaction_count == 3
    assert first.payment_due == 3.0
    assert first.branch_city == "Second"  # the first line by (timeid, transaction_id) used branch 11
    assert rows[("4900000000000003", "2018", "12")].payment_due is None
    total = sum(r.payment_due or 0 for r in rows.values())
    assert round(total, 2) == 8.0
    text = {(r.cust_cc_no, r.month): r for r in format_statements(st).collect()}
    line = text[("4900000000000001", "02")]
    assert line.account_line == "Account# 4900 0000 0000 0001"
    assert line.period_line == "February, 2018"
    assert line.amount_due == "$3.00"
    due = {r.month: r.due_date for r in statement_due_dates(st).collect()}
    assert due == {"02": "2018/03/08", "12": "2019/01/05"}


def test_statement_lines_are_not_dealt_out_by_customer(spark):
    """Also with more customers than Spark would broadcast, lines are shuffled by card and month only."""
    wh = _warehouse(spark)
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = spark.createDataFrame(wh.transactions.collect(), wh.transactions.schema)
        plan = monthly_statements(lines, wh.customers, wh.branches)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    assert "hashpartitioning(cust_cc_no" in plan and "hashpartitioning(cust_ssn" not in plan


def test_due_date_in_leap_year(spark):
    df = spark.createDataFrame([("c", "2020", "02")], "cust_cc_no string, year string, month string")
    assert statement_due_dates(df).first().due_date == "2020/03/07"

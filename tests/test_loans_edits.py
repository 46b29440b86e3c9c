"""Loan rates and shares, and customer edit normalization and application."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from cardwise.functions.money import pct
from cardwise.operators import loans
from cardwise.operators.edits import apply_edits, normalize_edits
from cardwise.operators.warehouse import build_card_warehouse
from tests.rows import branch, customer, raw


def _loan(i, status, married, gender, self_employed):
    return dict(Application_ID=f"LN{i:010d}", Application_Status=status, Married=married, Gender=gender,
                Self_Employed=self_employed, Credit_History=1)


def test_rates_and_empty_segment(spark):
    rows = [_loan(1, "Y", "Yes", "Male", "Yes"), _loan(2, "N", "Yes", "Male", "Yes"), _loan(3, None, "Yes", "Male", "Yes"),
            _loan(4, "Y", "No", "Female", "yes")]
    df = raw(spark, "loan_applications", rows)
    r = loans.self_employed_approval_rate(df).first()
    assert (r.applicants, r.approved, r.approval_rate_pct) == (3, 1, 33.33)
    m = loans.married_male_rejection_rate(df).first()
    assert (m.applicants, m.rejected, m.rejection_rate_pct) == (3, 1, 33.33)
    empty = loans.married_male_rejection_rate(df.where("false")).first()
    assert (empty.applicants, empty.rejection_rate_pct) == (0, None)


def test_crosstab_zero_cells_and_shares(spark):
    rows = [_loan(1, "Y", "Yes", "Male", "Yes"), _loan(2, "N", "Yes", "Male", "No"), _loan(3, "N", "Yes", "Male", "No"),
            _loan(4, "Y", "Yes", "Male", "yes")]
    df = raw(spark, "loan_applications", rows)
    cells = {(r.application_status, r.self_employed): r.applications for r in loans.status_crosstab(df).collect()}
    assert cells == {("Y", "Yes"): 1, ("Y", "No"): 0, ("Y", "yes"): 1, ("N", "Yes"): 0, ("N", "No"): 2, ("N", "yes"): 0}
    joint = loans.joint_shares(df).collect()
    assert abs(sum(r.pct_of_all for r in joint) - 100.0) < 0.2


def test_pct_rounds_half_up(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 0), (1, 200)], "a long, b long")
    got = [r[0] for r in df.select(pct(F.col("a"), F.col("b"), 1)).collect()]
    assert got == [12.5, 33.3, 66.7, None, 0.5]


def _customers(spark):
    wh = build_card_warehouse(
        raw(spark, "customer_records", [customer(1), customer(2)]),
        raw(spark, "branch_records", [branch(1)]),
        raw(spark, "credit_records", []),
    )
    return wh.customers.drop("records")


def _edit(seq, ssn, field, value, minute=0):
    return dict(edit_seq=seq, ssn=ssn, field=field, new_value=value,
                edited_at=datetime.datetime(2019, 1, 1, 0, minute))


def test_normalize_rules(spark):
    c = _customers(spark)
    rows = [
        _edit(1, 1, "FIRST_NAME", "mary ANN"), _edit(2, 1, "SSN", "3"), _edit(3, 9, "CUST_CITY", "X"),
        _edit(4, 1, "CUST_CITY", ""), _edit(5, 1, "CUST_STATE", "dc"), _edit(6, 1, "CUST_STATE", "ny"),
        _edit(7, 1, "CUST_PHONE", "+1 (555) 010-2233"), _edit(8, 1, "CUST_PHONE", "555.010.2233"),
        _edit(9, 1, "CUST_ZIP", "١٢٣٤٥"), _edit(10, 1, "CUST_EMAIL", "a@b.c"), _edit(11, 1, "cust_city", "Y"),
        _edit(12, 1, "CUST_CITY", " "), _edit(12, 1, "CUST_CITY", " "),
    ]
    got = {r.edit_seq: r for r in normalize_edits(raw(spark, "customer_edits", rows), c).collect()}
    assert len(got) == 12
    assert got[1].new_value == "Mary ann" and got[1].accepted
    assert [got[i].reason for i in (2, 3, 4, 5, 7, 9, 10, 11)] == [
        "not_editable", "unknown_customer", "missing_value", "invalid_value", "invalid_value",
        "invalid_value", "invalid_value", "not_editable"]
    assert got[6].new_value == "NY" and got[8].new_value == "(555)010-2233"
    assert got[12].accepted and got[12].new_value == " "


def test_apply_last_valid_edit_wins_and_is_idempotent(spark):
    c = _customers(spark)
    rows = [_edit(1, 1, "CUST_CITY", "Later", 5), _edit(2, 1, "CUST_CITY", "Latest", 1), _edit(3, 1, "CUST_ZIP", "1234", 9)]
    normalized = normalize_edits(raw(spark, "customer_edits", rows), c)
    once = {r.ssn: r for r in apply_edits(c, normalized).collect()}
    assert once[1].cust_city == "Latest"
    assert once[1].cust_zip == "12345"  # the invalid zip is not applied
    assert once[1].last_updated == datetime.datetime(2019, 1, 1, 0, 5)  # greatest edited_at of accepted edits
    assert once[2] == {r.ssn: r for r in c.collect()}[2]
    twice = apply_edits(apply_edits(c, normalized), normalized).collect()
    assert sorted(map(tuple, twice)) == sorted(map(tuple, once.values()))
    no_edits = apply_edits(c, normalized.where("false")).collect()
    assert sorted(map(tuple, no_edits)) == sorted(map(tuple, c.collect()))


def test_edit_history_with_one_hot_customer_field(spark):
    from cardwise.operators.edits import edit_history

    c = _customers(spark)
    # Made-up edit log: customer 1's city is edited far more often than anything else.
    rows = [_edit(i, 1, "CUST_CITY", f"City {i}") for i in range(1, 2001)]
    rows += [_edit(3000 + i, 2, "CUST_STATE", "ny" if i % 2 else "tx") for i in range(5)]
    rows += [_edit(4000, 1, "CUST_ZIP", "bad")]
    normalized = normalize_edits(raw(spark, "customer_edits", rows), c)
    got = {r.edit_seq: r.previous_value for r in edit_history(c, normalized, partitions=8).collect()}
    original = {r.ssn: r for r in c.collect()}
    expected = {1: original[1].cust_city}
    expected.update({i: f"City {i - 1}" for i in range(2, 2001)})
    states = ["NY" if i % 2 else "TX" for i in range(5)]
    expected.update({3000: original[2].cust_state})
    expected.update({3000 + i: states[i - 1] for i in range(1, 5)})
    assert got == expected

"""Conform rules on hand-built records, including odd ones."""

from __future__ import annotations

import datetime
import hashlib

from pyspark.sql import functions as F

from cardwise.operators.conform import conform_branches, conform_customers, conform_transactions, phone_suffix
from tests.rows import branch, customer, raw, txn


def test_customer_keys_names_address_and_timestamps(spark):
    rows = [
        customer(3000000000),
        customer(100, FIRST_NAME="mARY aNN", LAST_NAME="smith-JONES", MIDDLE_NAME="ÉLISE", APT_NO=None),
        customer(101, APT_NO=None, STREET_NAME=None, LAST_UPDATED="N/A", FIRST_NAME="  amélie "),
    ]
    out = {r.ssn: r for r in conform_customers(raw(spark, "customer_records", rows)).collect()}
    assert None in out  # 3000000000 does not fit a 32-bit key
    assert out[100].first_name == "Mary Ann"
    assert out[100].last_name == "Smith-jones"
    assert out[100].middle_name == "élise"
    assert out[100].full_street_address == "Elm Street"
    assert out[101].full_street_address == ""
    assert out[101].first_name == "  Amélie "
    assert out[101].last_updated is None
    assert out[100].last_updated == datetime.datetime(2018, 7, 9, 23, 34, 35, 741000)


def test_customer_phone_completion(spark):
    rows = [
        customer(200, CUST_PHONE=2345678),
        customer(201, CUST_PHONE=2345678901),
        customer(202, CUST_PHONE=None),
        customer(None, CUST_PHONE=2345678901),
        customer(203, CUST_PHONE=12345),
    ]
    df = conform_customers(raw(spark, "customer_records", rows))
    got = {r.ssn: r.cust_phone for r in df.where("ssn IS NOT NULL").collect()}
    suffix = spark.range(1).select(phone_suffix(F.lit(200))).first()[0]
    expected_suffix = str(100 + int(hashlib.md5(b"0:200").hexdigest()[:8], 16) % 900)
    assert suffix == expected_suffix
    assert got[200] == f"(234)567-8{expected_suffix}"
    assert got[201] == "(234)567-8901"
    assert got[202] is None
    assert got[203] is None
    assert df.where("ssn IS NULL").first().cust_phone is None


def test_transaction_date_key(spark):
    rows = [
        txn(1, 1, 1, YEAR=2018, MONTH=2, DAY=3),
        txn(2, 1, 1, YEAR=2018, MONTH=2, DAY=30),
        txn(3, 1, 1, YEAR=None),
        txn(4, 1, 1, YEAR=2020, MONTH=2, DAY=29),
        txn(5, 1, 1, YEAR=999, MONTH=1, DAY=1),
        txn(6, 1, 1, YEAR=2018, MONTH=4, DAY=31),
        txn(5000000000, 1, 1),
    ]
    out = {r.transaction_id: r.timeid for r in conform_transactions(raw(spark, "credit_records", rows)).collect()}
    assert out[1] == "20180203"
    assert out[2] is None and out[3] is None and out[5] is None and out[6] is None
    assert out[4] == "20200229"
    assert None in out


def test_branch_zip_and_phone(spark):
    rows = [
        branch(1, BRANCH_ZIP=2134), branch(2, BRANCH_ZIP=None), branch(3, BRANCH_ZIP=501),
        branch(4, BRANCH_ZIP=123456), branch(5, BRANCH_PHONE="555123456"), branch(6, BRANCH_PHONE="555123456a"),
        branch(7, BRANCH_PHONE="5551234567\n"),
    ]
    out = {r.branch_code: r for r in conform_branches(raw(spark, "branch_records", rows)).collect()}
    assert [out[i].branch_zip for i in (1, 2, 3, 4)] == ["02134", "99999", "501", "123456"]
    assert out[1].branch_phone == "(555)123-4567"
    assert out[5].branch_phone is None and out[6].branch_phone is None and out[7].branch_phone is None


def test_iso_timestamps_with_any_fraction_and_offset(spark):
    from cardwise.functions.dates import parse_iso_instant

    df = spark.createDataFrame(
        [("2018-07-09T19:34:35-04:00",), ("2018-07-09T19:34:35.7Z",), ("2018-07-09",), ("2018-02-30T10:00:00.000-05:00",)],
        "s string",
    )
    got = [r[0] for r in df.select(parse_iso_instant(F.col("s"))).collect()]
    assert got == [datetime.datetime(2018, 7, 9, 23, 34, 35), datetime.datetime(2018, 7, 9, 19, 34, 35, 700000), None, None]


def test_date_parts_out_of_integer_range_give_null(spark):
    rows = [txn(1, 1, 1, YEAR=50_000_000_000, MONTH=1, DAY=1), txn(2, 1, 1, YEAR=2018, MONTH=2**40, DAY=1)]
    out = [r.timeid for r in conform_transactions(raw(spark, "credit_records", rows)).collect()]
    assert out == [None, None]

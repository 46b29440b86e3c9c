"""Builders of small raw tables for unit tests.

All names, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

from cardwise.sources.raw import RAW_SCHEMAS


def raw(spark, name: str, rows: list[dict]):
    schema = RAW_SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def customer(ssn, **kw):
    base = dict(
        SSN=ssn, FIRST_NAME="ann", MIDDLE_NAME="B", LAST_NAME="lee", CREDIT_CARD_NO=f"49{(ssn or 0):014d}",
        APT_NO="1", STREET_NAME="Elm Street", CUST_CITY="Springfield", CUST_STATE="NY",
        CUST_COUNTRY="United States", CUST_ZIP="12345", CUST_PHONE=2345678901, CUST_EMAIL="a@example.com",
        LAST_UPDATED="2018-07-09T19:34:35.741-04:00",
    )
    base.update(kw)
    return base


def branch(code, **kw):
    base = dict(
        BRANCH_CODE=code, BRANCH_NAME="Sample Bank", BRANCH_STREET="Main Street", BRANCH_CITY="Springfield",
        BRANCH_STATE="NY", BRANCH_ZIP=12345, BRANCH_PHONE="5551234567", LAST_UPDATED="2018-01-05T09:00:00.000-05:00",
    )
    base.update(kw)
    return base


def txn(tid, ssn, code, **kw):
    base = dict(
        TRANSACTION_ID=tid, CUST_SSN=ssn, CREDIT_CARD_NO=f"49{ssn:014d}" if ssn else None, BRANCH_CODE=code,
        YEAR=2018, MONTH=2, DAY=3, TRANSACTION_TYPE="Healthcare", TRANSACTION_VALUE=10.0,
    )
    base.update(kw)
    return base

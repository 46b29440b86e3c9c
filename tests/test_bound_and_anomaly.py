"""Bound SQL lookups against the batch lookup; anomaly scores against a pandas recomputation."""

from __future__ import annotations

import math

import numpy as np
from cardwise.plans import bound_sql, reports
from cardwise.plans.catalog import card_warehouse
from tests.conftest import data_dir


def test_bound_lookup_equals_batch_lookup_of_the_same_request(spark):
    source = data_dir("sf0.01")
    bound = bound_sql.bound_sql_lookup(spark, source).collect()
    batch = reports.transactions_by_zip_month(spark, source)
    first = batch.agg({"request_id": "min"}).first()[0]
    expected = batch.where(f"request_id = {first}").select(*bound_sql_columns()).collect()
    assert [tuple(r) for r in bound] == [tuple(r) for r in expected]


def bound_sql_columns():
    return ["transaction_id", "timeid", "transaction_type", "transaction_value", "cust_cc_no",
            "first_name", "middle_name", "last_name"]

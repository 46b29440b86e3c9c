"""Joins split at a hot customer, and jobs whose tables are written and read back."""

from __future__ import annotations

import json

import pytest
from cardwise.operators.loan_feed import flatten_feed
from cardwise.plans import reports
from cardwise.sources import fs
from tests.conftest import data_dir
from tests.rows import raw


@pytest.fixture()
def eager_splits(spark):
    """Settings under which small tables meet the rules for splitting a skewed join."""
    wanted = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_feed_fields_with_odd_names_can_be_written(spark, scratch):
    # Made-up application objects.
    body = json.dumps([
        {"Application_ID": "A1", "Gender": "Male", "gender": "x", "it's": "quoted", "Foo": "1", "fetch_id": "f"},
        {"Application_ID": "A2", "gender": "Female", "foo": "2", "credit_history": "1", "": "blank?"},
    ])
    flat = flatten_feed(raw(spark, "loan_feed", [{"fetch_id": 1, "status_code": 200, "body": body}]))
    flat.write.parquet(f"{scratch}/flat")
    got = {r.application_id: r.asDict() for r in spark.read.parquet(f"{scratch}/flat").collect()}
    assert [got[a]["gender"] for a in ("A1", "A2")] == ["Male", "Female"]
    assert [got[a]["foo"] for a in ("A1", "A2")] == ["1", "2"]
    assert (got["A1"]["it's"], got["A1"]["feed_fetch_id"], got["A2"]["credit_history"]) == ("quoted", "f", 1)
    assert got["A2"][""] == "blank?"


@pytest.mark.parametrize("job, kept, name", [
    (reports.load_loan_feed, "loan-feed", "applications"),
    (reports.upsert_loan_applications, "merged-loans", "applications"),
    (reports.apply_customer_edits, "edited-customers", "customers"),
])
def test_written_tables_read_back_and_stay_on_a_rerun(spark, job, kept, name):
    source = data_dir("odd")
    first = sorted(map(repr, job(spark, source).collect()))
    root = f"{reports.warehouse_root(spark, source)}/{kept}"
    version = fs.read_pointer(spark, f"{root}/_CURRENT")
    assert sorted(map(repr, spark.read.parquet(f"{root}/versions/{version}/{name}").collect())) == first
    assert not spark.read.parquet(f"{root}/versions/{version}/rejected").isEmpty()
    assert sorted(map(repr, job(spark, source).collect())) == first
    assert fs.read_pointer(spark, f"{root}/_CURRENT") == version

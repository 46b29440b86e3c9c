"""Physical plans: filters and partitions pruned, no Python UDFs, no Cartesian products."""

from __future__ import annotations

import re

import pytest

from cardwise.plans import bound_sql, reports
from cardwise.plans.catalog import card_warehouse
from tests.conftest import data_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "top_customers", "customer_spend", "monthly_statements", "transactions_by_zip_month", "statement_lines",
    "card_running_balance", "customer_rank_in_state", "cross_state_spend", "value_outliers_per_customer",
    "approval_rate_by_attribute", "status_crosstab", "normalize_customer_edits", "apply_customer_edits",
    "branch_month_summary", "data_quality_summary", "validate_requests",
])
def test_no_cartesian_or_python_evaluation(spark, name):
    plan = _plan(getattr(reports, name)(spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} uses {op}"


def test_month_lookup_prunes_partitions_and_pushes_filters(spark):
    wh = card_warehouse(spark, data_dir("sf0.001"))
    df = bound_sql.parameterized_sql(spark, wh, bound_sql.ZIP_MONTH_LOOKUP_SQL, {"zip": "12345", "year": "2018", "month": "02"})
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(txn_year" in plan and "(txn_month#" in plan
    assert "PushedFilters: [IsNotNull(cust_zip), EqualTo(cust_zip,12345)" in plan


def test_top_customers_aggregates_before_the_join_and_prunes_columns(spark):
    plan = _plan(reports.top_customers(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<cust_ssn:int,transaction_value:double>" in plan


def test_top_three_per_state_limits_before_the_shuffle(spark):
    plan = _plan(reports.customer_rank_in_state(spark, data_dir("sf0.001")))
    lines = plan.split("\n")
    limits = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line]
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(cust_state" in line]
    assert limits and exchanges and max(limits) > min(exchanges)

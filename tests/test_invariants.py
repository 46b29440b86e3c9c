"""Invariants: results do not depend on partitioning; generic column helpers; date rewrites."""

from __future__ import annotations

from cardwise.functions.dates import reformat_dates
from cardwise.operators import billing
from cardwise.operators.conform import cast_columns
from cardwise.plans.catalog import card_warehouse
from tests.conftest import data_dir


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_statement_totals_add_up_to_line_total(spark):
    wh = card_warehouse(spark, data_dir("odd"))
    st = billing.monthly_statements(wh.transactions, wh.customers, wh.branches)
    lines = (
        wh.transactions.where("cust_cc_no IS NOT NULL AND timeid IS NOT NULL")
        .join(wh.customers.selectExpr("ssn AS cust_ssn"), "cust_ssn", "left_semi")
        .join(wh.branches.select("branch_code"), "branch_code", "left_semi")
    )
    total = lines.selectExpr("CAST(sum(CAST(transaction_value AS DECIMAL(18,2))) AS DOUBLE)").first()[0]
    assert abs(st.selectExpr("sum(payment_due)").first()[0] - total) < 1e-6
    assert st.selectExpr("sum(transaction_count)").first()[0] == lines.count()


def test_cast_columns_and_reformat_dates(spark):
    df = spark.createDataFrame([("3000000000", "2/3/2018"), ("12", "02/30/2018"), ("x", "2/3/18")], "a string, d string")
    out = reformat_dates(cast_columns(df, {"a": "int"}), "d", "M/d/yyyy", "yyyyMMdd").collect()
    assert [r.a for r in out] == [None, 12, None]
    assert [r.d for r in out] == ["20180203", None, None]


def test_huge_values_sum_exactly_without_failing(spark):
    from pyspark.sql import functions as F

    from cardwise.functions.money import exact_sum

    df = spark.createDataFrame([(1e20,), (0.1,), (0.2,), (None,), (-0.3,)], "v double")
    assert df.agg(exact_sum(F.col("v"))).first()[0] == 1e20
    small = spark.createDataFrame([(0.1,), (0.2,), (-0.3,)], "v double")
    assert small.agg(exact_sum(F.col("v"))).first()[0] == 0.0

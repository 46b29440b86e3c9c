"""Caller-supplied SELECT statements over the warehouse tables, with bound values.

The warehouse tables are registered as the temporary views ``customers``,
``branches`` and ``transactions`` (with the txn_year and txn_month partition
columns, so a filter on them prunes partitions), and the statement runs with
named parameter markers bound by Spark, never by string formatting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.operators.lookups import request_rules, year_month_key
from cardwise.operators.warehouse import CardWarehouse
from cardwise.plans.catalog import card_warehouse
from cardwise.sources.raw import read_raw

# The console's "transactions of a ZIP code in a month" lookup, newest first.
ZIP_MONTH_LOOKUP_SQL = """
SELECT t.transaction_id, t.timeid, t.transaction_type, t.transaction_value, t.cust_cc_no,
       c.first_name, c.middle_name, c.last_name
FROM transactions t JOIN customers c ON t.cust_ssn = c.ssn
WHERE c.cust_zip = :zip AND t.txn_year = :year AND t.txn_month = :month
ORDER BY t.timeid DESC, t.transaction_id
"""


def parameterized_sql(spark: SparkSession, wh: CardWarehouse, sql: str, args: dict) -> DataFrame:
    """Run ``sql`` over the warehouse views with ``args`` bound to its :name markers."""
    wh.customers.createOrReplaceTempView("customers")
    wh.branches.createOrReplaceTempView("branches")
    wh.transactions.createOrReplaceTempView("transactions")
    return spark.sql(sql, args=args)


def bound_sql_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ZIP-and-month lookup bound to the first valid typed request (smallest request_id)."""
    wh = card_warehouse(spark, source_dir)
    rules = request_rules()
    first = (
        read_raw(spark, source_dir, "lookup_requests")
        .where(F.coalesce(rules["zip"] & rules["month"] & rules["year"], F.lit(False)))
        .select("zip", year_month_key(F.col("year"), F.col("month")).alias("ym"))
        .orderBy("request_id").limit(1).collect()
    )
    if not first:
        args = {"zip": "", "year": "", "month": ""}
    else:
        args = {"zip": first[0].zip, "year": first[0].ym[:4], "month": first[0].ym[4:]}
    return parameterized_sql(spark, wh, ZIP_MONTH_LOOKUP_SQL, args)

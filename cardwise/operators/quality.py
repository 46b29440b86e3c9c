"""Data-quality reports: one row per failing record or field, with the rule broken.

The console re-prompted on a bad value and the database rejected bad keys; here
both become jobs over whole tables. Each report is one scan (plus one
aggregation or anti-join for keys and references).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.functions.text import ascii_digits, has_exactly, valid_email, valid_state
from cardwise.operators.warehouse import BRANCHES, CUSTOMERS, TRANSACTIONS, TableSpec

REQUIRED_TEXT = ("first_name", "last_name", "full_street_address", "cust_city", "cust_country")


def validate_customers(c: DataFrame) -> DataFrame:
    """One row per customer and field that breaks the console's format rules."""
    rules = {
        "cust_phone": F.length(ascii_digits(F.col("cust_phone"))) == 10,
        "cust_email": valid_email(F.col("cust_email")),
        "cust_state": valid_state(F.col("cust_state")),
        "cust_zip": has_exactly(F.col("cust_zip"), 5),
        **{name: F.length(F.col(name)) > 0 for name in REQUIRED_TEXT},
    }
    order = ["first_name", "last_name", "cust_phone", "cust_email", "full_street_address", "cust_city",
             "cust_state", "cust_zip", "cust_country"]
    failures = F.array_compact(F.array(*[
        F.when(~F.coalesce(rules[name], F.lit(False)), F.struct(F.lit(name).alias("field"), F.col(name).cast("string").alias("value")))
        for name in order
    ]))
    return c.select("ssn", F.explode(failures).alias("f")).select("ssn", "f.field", "f.value")


def primary_key_violations(conformed: DataFrame, spec: TableSpec) -> DataFrame:
    """Key values that are NULL or held by more than one record (exact repeats count)."""
    return (
        conformed.groupBy(F.col(spec.key).cast("long").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("record_count"))
        .where(F.col("key_value").isNull() | (F.col("record_count") > 1))
        .select(F.lit(spec.name).alias("table_name"), "key_value", "record_count")
    )


def foreign_key_violations(transactions: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Transaction records whose non-NULL customer or branch reference has no record."""
    cust_keys = customers.where(F.col("ssn").isNotNull()).select(F.col("ssn").alias("cust_ssn"))
    branch_keys = branches.where(F.col("branch_code").isNotNull()).select("branch_code")
    missing_cust = transactions.where(F.col("cust_ssn").isNotNull()).join(cust_keys, "cust_ssn", "left_anti").select(
        "transaction_id", F.lit("cust_ssn").alias("column_name"), F.col("cust_ssn").alias("missing_value")
    )
    missing_branch = transactions.where(F.col("branch_code").isNotNull()).join(branch_keys, "branch_code", "left_anti").select(
        "transaction_id", F.lit("branch_code").alias("column_name"), F.col("branch_code").alias("missing_value")
    )
    return missing_cust.unionByName(missing_branch)


def width_violations(conformed: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per record and text column longer than its declared width."""
    checks = F.array_compact(F.array(*[
        F.when(F.length(F.col(c)) > n, F.struct(F.lit(c).alias("column_name"), F.length(F.col(c)).alias("length")))
        for c, n in spec.widths.items()
    ]))
    return conformed.select(
        F.lit(spec.name).alias("table_name"), F.col(spec.key).cast("long").alias("key_value"),
        F.explode(checks).alias("w"),
    ).select("table_name", "key_value", "w.column_name", F.col("w.length").cast("int").alias("length"))


def all_primary_key_violations(customers: DataFrame, branches: DataFrame, transactions: DataFrame) -> DataFrame:
    return (
        primary_key_violations(customers, CUSTOMERS)
        .unionByName(primary_key_violations(branches, BRANCHES))
        .unionByName(primary_key_violations(transactions, TRANSACTIONS))
    )


def all_width_violations(customers: DataFrame, branches: DataFrame, transactions: DataFrame) -> DataFrame:
    return (
        width_violations(customers, CUSTOMERS)
        .unionByName(width_violations(branches, BRANCHES))
        .unionByName(width_violations(transactions, TRANSACTIONS))
    )


def data_quality_summary(pk: DataFrame, fk: DataFrame, widths: DataFrame, formats: DataFrame) -> DataFrame:
    """Violation counts per table and rule across key, reference, width and format checks."""
    parts = [
        pk.groupBy("table_name").agg(F.sum("record_count").alias("violations")).select(
            "table_name", F.lit("primary_key").alias("rule"), "violations"
        ),
        fk.groupBy(F.concat(F.lit("foreign_key:"), F.col("column_name")).alias("rule")).agg(
            F.count(F.lit(1)).alias("violations")
        ).select(F.lit("transactions").alias("table_name"), "rule", "violations"),
        widths.groupBy("table_name", F.concat(F.lit("width:"), F.col("column_name")).alias("rule")).agg(
            F.count(F.lit(1)).alias("violations")
        ),
        formats.groupBy(F.concat(F.lit("format:"), F.col("field")).alias("rule")).agg(
            F.count(F.lit(1)).alias("violations")
        ).select(F.lit("customers").alias("table_name"), "rule", "violations"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rule", F.col("violations").cast("long")).where(F.col("violations") > 0)

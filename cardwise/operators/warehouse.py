"""The card warehouse load rules: conform, check keys, widths and references.

``build_card_warehouse`` returns lazy DataFrames for the loaded customers,
branches and transactions, the quarantined records with the rule each broke,
and a per-table summary. Writing them is the job of ``cardwise.plans``.

Key checks first count the records of each key, which moves keys only. For the keys
of several records, an aggregation keeps the least and greatest conformed row: if they
are equal the key has exactly one distinct row (exact repeats count once); otherwise its
versions conflict and all of them are quarantined. Rows whose key stands once are taken
as they are. Both aggregations combine map-side, so a key or record repeated very often
does not land whole in one task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.functions.dates import month_of, year_of
from cardwise.operators.conform import (
    BRANCH_COLUMNS, CUSTOMER_COLUMNS, TRANSACTION_COLUMNS,
    conform_branches, conform_customers, conform_transactions,
)

# Declared text widths of the warehouse tables, in characters.
CUSTOMER_WIDTHS = {
    "first_name": 50, "middle_name": 50, "last_name": 50, "credit_card_no": 16,
    "full_street_address": 50, "cust_city": 50, "cust_state": 2, "cust_country": 50,
    "cust_zip": 5, "cust_phone": 15, "cust_email": 50,
}
BRANCH_WIDTHS = {
    "branch_name": 50, "branch_street": 50, "branch_city": 50, "branch_state": 2,
    "branch_zip": 5, "branch_phone": 15,
}
TRANSACTION_WIDTHS = {"cust_cc_no": 16, "timeid": 8, "transaction_type": 50}


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: str
    columns: tuple[str, ...]
    widths: dict[str, int]


CUSTOMERS = TableSpec("customers", "ssn", CUSTOMER_COLUMNS, CUSTOMER_WIDTHS)
BRANCHES = TableSpec("branches", "branch_code", BRANCH_COLUMNS, BRANCH_WIDTHS)
TRANSACTIONS = TableSpec("transactions", "transaction_id", TRANSACTION_COLUMNS, TRANSACTION_WIDTHS)
TABLE_SPECS = (CUSTOMERS, BRANCHES, TRANSACTIONS)

# How quarantined records are written as text and read back, with nothing lost.
RECORD_JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
QUARANTINE_COLUMNS = ("table_name", "key_value", "rule", "record", "record_count")


@dataclass
class CardWarehouse:
    """Loaded tables of the card warehouse plus what the load quarantined."""

    customers: DataFrame
    branches: DataFrame
    transactions: DataFrame
    quarantine: DataFrame
    summary: DataFrame


def width_failures(spec: TableSpec, row: Column) -> Column:
    """Array of ``width:<column>`` rules the row breaks (empty when none)."""
    checks = [
        F.when(F.length(row[c]) > n, F.lit(f"width:{c}")) for c, n in spec.widths.items()
    ]
    return F.array_compact(F.array(*checks))


def repeated_keys(conformed: DataFrame, spec: TableSpec) -> DataFrame:
    """The non-NULL keys of more than one record."""
    return conformed.where(F.col(spec.key).isNotNull()).groupBy(spec.key).count().where("count > 1").select(spec.key)


def key_versions(conformed: DataFrame, spec: TableSpec, repeated: DataFrame | None = None) -> DataFrame:
    """One row per repeated key: its least conformed row, whether that is its only one, and the record count.

    ``repeated`` may give the ``repeated_keys`` when they are already computed.
    """
    row = F.struct(*[F.col(c) for c in spec.columns])
    repeated = repeated_keys(conformed, spec) if repeated is None else repeated
    return (
        conformed.join(repeated, spec.key, "left_semi")
        .groupBy(spec.key)
        .agg(F.min(row).alias("lo"), F.max(row).alias("hi"), F.count(F.lit(1)).alias("records"))
        .withColumn("single", F.col("lo").eqNullSafe(F.col("hi")))
        .drop("hi")
    )


def _quarantine_rows(df: DataFrame, spec: TableSpec, rule: Column, row: Column, records: Column) -> DataFrame:
    return df.select(
        F.lit(spec.name).alias("table_name"),
        F.col(spec.key).cast("long").alias("key_value"),
        rule.alias("rule"),
        F.to_json(row, RECORD_JSON).alias("record"),
        records.cast("long").alias("record_count"),
    )


def check_table(
    conformed: DataFrame, spec: TableSpec, versions: DataFrame | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split a conformed table into (candidate rows, quarantine, versions).

    Candidates have a non-NULL key with one distinct row and no width failure;
    they still carry ``records``, the number of input records behind them.
    ``versions`` may be given when already computed (for example read back from
    a staged table), so the key aggregation runs once per load.
    """
    if versions is None:
        versions = key_versions(conformed, spec)
    row_all = F.struct(*[F.col(c) for c in spec.columns])
    once = conformed.where(F.col(spec.key).isNotNull()).join(versions.select(spec.key), spec.key, "left_anti").select(
        row_all.alias("row"), F.lit(1).cast("long").alias("records")
    )
    single = once.unionByName(versions.where("single").select(F.col("lo").alias("row"), "records")).select(
        "row", "records", width_failures(spec, F.col("row")).alias("fails")
    )
    candidates = single.where(F.size("fails") == 0).select("row.*", "records")

    null_keys = _quarantine_rows(
        conformed.where(F.col(spec.key).isNull()), spec, F.lit("null_key"), row_all, F.lit(1)
    )
    conflicting = versions.where(~F.col("single")).select(spec.key)
    conflicts = _quarantine_rows(
        conformed.join(conflicting, spec.key, "left_semi"), spec, F.lit("conflicting_key"),
        row_all, F.lit(1),
    )
    too_wide = single.where(F.size("fails") > 0).select(
        "row", "records", F.explode("fails").alias("rule")
    ).select("row.*", "records", "rule")
    widths = _quarantine_rows(too_wide, spec, F.col("rule"), row_all, F.col("records"))
    return candidates, null_keys.unionByName(conflicts).unionByName(widths), versions


def _summary(spec: TableSpec, conformed: DataFrame, loaded: DataFrame, undated: Column | None) -> DataFrame:
    rows_read = conformed.agg(F.count(F.lit(1))).scalar()
    done = loaded.agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.coalesce(F.sum("records"), F.lit(0)).alias("records_loaded"),
        (F.count_if(undated) if undated is not None else F.lit(0)).cast("long").alias("undated"),
    ).withColumn("rows_read", rows_read)
    return done.select(
        F.lit(spec.name).alias("table_name"),
        F.col("rows_read").cast("long"),
        F.col("rows_loaded").cast("long"),
        (F.col("rows_read") - F.col("records_loaded")).cast("long").alias("rows_quarantined"),
        F.col("undated"),
    )


def with_month_partition(transactions: DataFrame) -> DataFrame:
    """Add txn_year and txn_month (text of timeid), the partition columns of the table."""
    return transactions.withColumn("txn_year", year_of(F.col("timeid"))).withColumn(
        "txn_month", month_of(F.col("timeid"))
    )


def unknown_references(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The values of ``column`` in ``rows`` that the one-column table ``keys`` lacks, each once."""
    used = rows.where(F.col(column).isNotNull()).select(column).distinct()
    return used.join(keys.toDF(column), column, "left_anti")


def check_references(
    transactions: DataFrame, customers: DataFrame, branches: DataFrame,
    keep: Callable[[DataFrame, str], DataFrame] = lambda t, name: t,
) -> tuple[DataFrame, DataFrame]:
    """Split checked transactions into those whose customer and branch are loaded, and quarantine rows of the others.

    The transactions meet only the references that are missing: few, as a rule, so they are
    not dealt out by customer. ``keep`` may write these down under the given name and read
    them back, so that they are sought once and Spark knows how few they are.
    """
    no_customer = keep(unknown_references(transactions, "cust_ssn", customers.select("ssn")), "customers")
    no_branch = keep(unknown_references(transactions, "branch_code", branches.select("branch_code")), "branches")
    known_customer, known_branch = F.col("_c_missing").isNull(), F.col("_b_missing").isNull()
    tagged = (
        transactions.join(no_customer.withColumn("_c_missing", F.lit(True)), "cust_ssn", "left")
        .join(no_branch.withColumn("_b_missing", F.lit(True)), "branch_code", "left")
    )
    loaded = tagged.where(known_customer & known_branch).select(*TRANSACTION_COLUMNS, "records")
    orphans = tagged.where(~(known_customer & known_branch))
    row_all = F.struct(*[F.col(c) for c in TRANSACTIONS.columns])
    orphan_rule = F.explode(F.array_compact(F.array(
        F.when(~known_customer, F.lit("foreign_key:cust_ssn")),
        F.when(~known_branch, F.lit("foreign_key:branch_code")),
    )))
    orphan_q = _quarantine_rows(
        orphans.select("*", orphan_rule.alias("_rule")), TRANSACTIONS, F.col("_rule"), row_all,
        F.col("records"),
    )
    return loaded, orphan_q


def load_rules(
    customers: DataFrame, branches: DataFrame, transactions: DataFrame,
    versions: dict[str, DataFrame] | None = None, keep: Callable[[DataFrame, str], DataFrame] = lambda t, name: t,
) -> CardWarehouse:
    """Apply the load rules to conformed customers, branches and transactions.

    The loaded tables keep a ``records`` column (input records behind each row),
    which the writer drops. ``versions`` maps table names to precomputed
    ``key_versions`` results; for ``keep`` see ``check_references``.
    """
    versions = versions or {}
    cust_ok, cust_q, _ = check_table(customers, CUSTOMERS, versions.get("customers"))
    br_ok, br_q, _ = check_table(branches, BRANCHES, versions.get("branches"))
    tx_ok, tx_q, _ = check_table(transactions, TRANSACTIONS, versions.get("transactions"))

    tx_loaded, orphan_q = check_references(tx_ok, cust_ok, br_ok, keep)
    quarantine = cust_q.unionByName(br_q).unionByName(tx_q).unionByName(orphan_q)
    summary = (
        _summary(CUSTOMERS, customers, cust_ok, None)
        .unionByName(_summary(BRANCHES, branches, br_ok, None))
        .unionByName(_summary(TRANSACTIONS, transactions, tx_loaded, F.col("timeid").isNull()))
    )
    return CardWarehouse(
        customers=cust_ok.select(*CUSTOMER_COLUMNS, "records"),
        branches=br_ok.select(*BRANCH_COLUMNS, "records"),
        transactions=tx_loaded,
        quarantine=quarantine,
        summary=summary,
    )


def build_card_warehouse(
    customer_records: DataFrame, branch_records: DataFrame, credit_records: DataFrame
) -> CardWarehouse:
    """Raw records -> loaded tables, quarantine and summary (all lazy)."""
    return load_rules(
        conform_customers(customer_records),
        conform_branches(branch_records),
        conform_transactions(credit_records),
    )

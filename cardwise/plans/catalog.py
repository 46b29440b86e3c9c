"""Materialized card warehouse, keyed by a fingerprint of its raw inputs.

Analytical queries read the loaded tables written by one load of the raw
records instead of recomputing the load for every report. The tables live in a
``warehouse/<fingerprint>`` folder under the shared checkpoint folder; a
``_COMMITTED`` marker is written last, so a stopped load is redone and readers
never see a partial version. Transactions are partitioned by the year and month
of ``timeid`` so month lookups prune partitions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwise.operators.conform import BRANCH_COLUMNS, CUSTOMER_COLUMNS, TRANSACTION_COLUMNS
from cardwise.operators.conform import conform_branches, conform_customers, conform_transactions
from cardwise.operators.warehouse import (
    TABLE_SPECS, CardWarehouse, build_card_warehouse, key_versions, load_rules, repeated_keys,
    with_month_partition,
)
from cardwise.session import shared_dir, use_utc
from cardwise.sources import fs
from cardwise.sources.raw import read_raw, table_path

CARD_SOURCES = ("customer_records", "branch_records", "credit_records")

CUSTOMERS_SCHEMA = T.StructType(
    [T.StructField("ssn", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in CUSTOMER_COLUMNS[1:-1]]
    + [T.StructField("last_updated", T.TimestampType())]
)
BRANCHES_SCHEMA = T.StructType(
    [T.StructField("branch_code", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in BRANCH_COLUMNS[1:-1]]
    + [T.StructField("last_updated", T.TimestampType())]
)
TRANSACTIONS_SCHEMA = T.StructType([
    T.StructField("cust_cc_no", T.StringType()),
    T.StructField("timeid", T.StringType()),
    T.StructField("cust_ssn", T.IntegerType()),
    T.StructField("branch_code", T.IntegerType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("transaction_value", T.DoubleType()),
    T.StructField("transaction_id", T.IntegerType()),
    T.StructField("txn_year", T.StringType()),
    T.StructField("txn_month", T.StringType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("key_value", T.LongType()),
    T.StructField("rule", T.StringType()),
    T.StructField("record", T.StringType()),
    T.StructField("record_count", T.LongType()),
])
SUMMARY_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("rows_quarantined", T.LongType()),
    T.StructField("undated", T.LongType()),
])


def raw_card_warehouse(spark: SparkSession, source_dir: str) -> CardWarehouse:
    """The lazy (unwritten) warehouse over the raw records under ``source_dir``."""
    use_utc(spark)
    return build_card_warehouse(
        read_raw(spark, source_dir, "customer_records"),
        read_raw(spark, source_dir, "branch_records"),
        read_raw(spark, source_dir, "credit_records"),
    )


def _staged_warehouse(spark: SparkSession, records: dict[str, DataFrame], target: str) -> CardWarehouse:
    """The warehouse of a load, with each table's repeated keys and their versions written once
    to ``target/_repeated/<table>`` and ``target/_versions/<table>`` and read back by every later step.

    The staged tables keep the aggregations from running again for the tables, the quarantine
    and the summary. They are small unless most keys are repeated, and Spark knows their size,
    so the rows themselves need not be dealt out by key to be checked. ``target/_unknown/<table>``
    does the same for the customers and branches that transactions name but that are not loaded.
    """
    conformed = {
        "customers": conform_customers(records["customer_records"]),
        "branches": conform_branches(records["branch_records"]),
        "transactions": conform_transactions(records["credit_records"]),
    }

    def staged(table: DataFrame, name: str) -> DataFrame:
        path = f"{target}/{name}"
        if not fs.exists(spark, f"{path}/_SUCCESS"):
            table.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    def stage(spec):
        rows = conformed[spec.name]
        repeated = staged(repeated_keys(rows, spec), f"_repeated/{spec.name}")
        return staged(key_versions(rows, spec, repeated), f"_versions/{spec.name}")

    found = run_concurrently([lambda spec=spec: stage(spec) for spec in TABLE_SPECS])
    versions = {spec.name: table for spec, table in zip(TABLE_SPECS, found)}
    return load_rules(
        conformed["customers"], conformed["branches"], conformed["transactions"], versions,
        lambda missing, name: staged(missing, f"_unknown/{name}"),
    )


# A month is sorted by one task for each of its files: small ones are sorted in memory.
TARGET_FILE_BYTES = 64 * 1024 * 1024


def files_per_month(spark: SparkSession, input_bytes: int | None = None, months: int = 24) -> int:
    """Files to write per month partition: about TARGET_FILE_BYTES each for the given
    input size, at most an eighth of the shuffle width, at least one."""
    cap = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // 8)
    if input_bytes is None:
        return cap
    return max(1, min(cap, -(-input_bytes // (TARGET_FILE_BYTES * months))))


def write_month_partitioned(transactions: DataFrame, path: str, files: int | None = None) -> None:
    """Write transactions partitioned by txn_year and txn_month of ``timeid``.

    Each month is spread over ``files`` files by a hash of the transaction id, so
    one busy month is written by many tasks instead of one.
    """
    spark = transactions.sparkSession
    files_per_month_ = files or files_per_month(spark)
    salt = F.pmod(F.xxhash64("transaction_id"), F.lit(files_per_month_))
    (
        with_month_partition(transactions)
        .repartition("txn_year", "txn_month", salt)
        .write.mode("overwrite")
        .partitionBy("txn_year", "txn_month")
        .parquet(path)
    )


def read_tables(spark: SparkSession, target: str) -> CardWarehouse:
    """Read a written warehouse version."""
    read = spark.read
    return CardWarehouse(
        customers=read.schema(CUSTOMERS_SCHEMA).parquet(f"{target}/customers"),
        branches=read.schema(BRANCHES_SCHEMA).parquet(f"{target}/branches"),
        transactions=read.schema(TRANSACTIONS_SCHEMA).parquet(f"{target}/transactions"),
        quarantine=read.schema(QUARANTINE_SCHEMA).parquet(f"{target}/quarantine"),
        summary=read.schema(SUMMARY_SCHEMA).parquet(f"{target}/summary"),
    )


def run_concurrently(tasks: list) -> list:
    """Run independent Spark jobs at the same time from driver threads; results in order.

    Each task is a whole job (a table write); running them together keeps the
    cluster busy while one job waits on a narrow stage. The first failure is raised.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


#: Number of the load rules: part of the name of all that is written by them. Raise it when a rule changes.
RULES = 3


def rules_digest() -> str:
    """Names the load rules in version folders, so that changed rules make a new version."""
    return f"rules{RULES}"


class LoadStopped(RuntimeError):
    """Raised when a load is told to stop after a step (used to exercise restarts)."""


LOAD_STEPS = ("customers", "branches", "transactions", "quarantine", "summary")


def _write_step(wh: CardWarehouse, step: str, target: str, files: int | None = None) -> None:
    if step == "customers":
        wh.customers.select(*CUSTOMER_COLUMNS).write.mode("overwrite").parquet(f"{target}/customers")
    elif step == "branches":
        wh.branches.select(*BRANCH_COLUMNS).write.mode("overwrite").parquet(f"{target}/branches")
    elif step == "transactions":
        write_month_partitioned(wh.transactions.select(*TRANSACTION_COLUMNS), f"{target}/transactions", files)
    elif step == "quarantine":
        wh.quarantine.write.mode("overwrite").parquet(f"{target}/quarantine")
    else:
        wh.summary.coalesce(1).write.mode("overwrite").parquet(f"{target}/summary")


def write_tables(wh: CardWarehouse, target: str, files: int | None = None) -> None:
    """Write all tables of a warehouse as one version folder."""
    run_concurrently([lambda step=step: _write_step(wh, step, target, files) for step in LOAD_STEPS])


def load_card_warehouse(spark: SparkSession, source_dir: str, root: str, stop_after: str | None = None) -> str:
    """Load the raw card records under ``source_dir`` into the warehouse at ``root``; returns the version folder.

    The version is named by the input files and the load rules (see ``load_records``).
    """
    paths = [table_path(source_dir, n) for n in CARD_SOURCES]
    version = f"{fs.fingerprint(spark, *paths)}-{rules_digest()}"
    files = files_per_month(spark, fs.total_bytes(spark, table_path(source_dir, "credit_records")))
    return load_records(spark, lambda: {n: read_raw(spark, source_dir, n) for n in CARD_SOURCES}, root, version, files, stop_after)


def load_records(
    spark: SparkSession, records: Callable[[], dict[str, DataFrame]], root: str, version: str,
    files: int | None = None, stop_after: str | None = None,
) -> str:
    """Load raw card records as version ``version`` of the warehouse at ``root``.

    All tables of a load go to ``root/versions/<version>``; a step whose folder already
    has Spark's ``_SUCCESS`` marker is not redone, so a stopped load started again
    resumes, and a step stopped mid-write is overwritten. Only when every table is
    written does ``root/_CURRENT`` point to the new version (a new pointer entry,
    renamed into place); until then readers keep the previous complete version.
    ``records`` is called only if there is something to load, and may refuse by raising.
    Other tables under ``root`` (the loan table) are never touched. The independent table
    writes run as concurrent jobs. Returns the version folder.
    """
    use_utc(spark)
    target = f"{root}/versions/{version}"
    if fs.read_pointer(spark, f"{root}/_CURRENT") == version:
        return target
    wh = _staged_warehouse(spark, records(), target)
    steps = LOAD_STEPS if stop_after is None else LOAD_STEPS[: LOAD_STEPS.index(stop_after) + 1]
    pending = [step for step in steps if not fs.exists(spark, f"{target}/{step}/_SUCCESS")]
    run_concurrently([lambda step=step: _write_step(wh, step, target, files) for step in pending])
    if stop_after is not None:
        raise LoadStopped(stop_after)
    fs.publish_pointer(spark, f"{root}/_CURRENT", version)
    return target


def publish_tables(spark: SparkSession, root: str, version: str, tables: Callable[[], dict[str, DataFrame]]) -> str:
    """Write a job's tables to ``root/versions/<version>`` and make that the current version.

    A version that is current already is left as it is, and ``tables`` is not called.
    Readers keep the previous version until all tables are written. Returns the folder.
    """
    target = f"{root}/versions/{version}"
    if fs.read_pointer(spark, f"{root}/_CURRENT") != version:
        for name, table in tables().items():
            table.write.mode("overwrite").parquet(f"{target}/{name}")
        fs.publish_pointer(spark, f"{root}/_CURRENT", version)
    return target


def current_version(spark: SparkSession, root: str) -> str | None:
    version = fs.read_pointer(spark, f"{root}/_CURRENT")
    return f"{root}/versions/{version}" if version else None


def warehouse_root(spark: SparkSession, source_dir: str) -> str:
    """The shared-folder warehouse used by the reports for one source folder."""
    return f"{shared_dir(spark)}/warehouse/{hashlib.sha256(source_dir.encode()).hexdigest()[:16]}"


def card_warehouse(spark: SparkSession, source_dir: str) -> CardWarehouse:
    """The loaded card warehouse for the raw records under ``source_dir``.

    Loads and writes it on first use for these inputs; later calls read it.
    """
    return read_tables(spark, load_card_warehouse(spark, source_dir, warehouse_root(spark, source_dir)))

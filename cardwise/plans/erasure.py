"""The erasure job: a card warehouse written without the customers who asked to be erased."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cardwise.operators.conform import TRANSACTION_COLUMNS
from cardwise.operators.erasure import erase_customers
from cardwise.plans.catalog import files_per_month, load_card_warehouse, read_tables, write_tables
from cardwise.session import shared_dir, use_utc
from cardwise.sources import fs
from cardwise.sources.raw import table_path


def warehouse_without(spark: SparkSession, source_dir: str, edits: DataFrame, requests: DataFrame) -> str:
    """Load the raw card records and write them, and ``edits``, without the customers in ``requests``; returns the folder.

    The load that still holds these customers, and the requests, are this run's own and deleted at its end,
    also when a step fails, so no version of the returned tables ever shows them. Warehouses
    that other jobs wrote from the same records are not touched: their owner deletes them.
    """
    use_utc(spark)
    place = f"{shared_dir(spark)}/erasures/{uuid.uuid4().hex}"
    loading, target = f"{place}/loading", f"{place}/warehouse"
    try:
        # Written down, the requests have a size that Spark knows: while they are few, no table is dealt out by customer.
        requests.select("ssn").where("ssn is not null").distinct().write.parquet(f"{loading}/requests")
        asked = spark.read.parquet(f"{loading}/requests")
        wh, log = erase_customers(read_tables(spark, load_card_warehouse(spark, source_dir, loading)), edits, asked)
        write_tables(wh, target, files_per_month(spark, fs.total_bytes(spark, table_path(source_dir, "credit_records"))))
        log.write.parquet(f"{target}/edits")
    finally:
        fs.remove_own(spark, loading)
    return target


def transactions_after_erasure(spark: SparkSession, source_dir: str, edits: DataFrame, requests: DataFrame) -> DataFrame:
    """All loaded transactions, those of erased customers without SSN and card number."""
    return read_tables(spark, warehouse_without(spark, source_dir, edits, requests)).transactions.select(*TRANSACTION_COLUMNS)

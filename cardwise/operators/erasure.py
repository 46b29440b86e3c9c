"""Erasure of customers from the card warehouse and its edit log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.operators.conform import CUSTOMER_COLUMNS, TRANSACTION_COLUMNS
from cardwise.operators.skew import dealt_anew
from cardwise.operators.warehouse import CardWarehouse


def erase_customers(wh: CardWarehouse, edits: DataFrame, requests: DataFrame) -> tuple[CardWarehouse, DataFrame]:
    """The warehouse and the edit log without the people whose ``ssn`` is in ``requests``.

    Their customer, edit and quarantine rows go. Their loaded transactions stay without SSN
    and card number, so totals of branches and months keep their values. NULL requests ask
    for nothing and repeated ones ask once. Rows of others stay as they are, also those
    with the same card number. Erasing again changes nothing. The load summary stays.
    """
    erased = dealt_anew(requests.where("ssn is not null").select(F.col("ssn").cast("long").alias("_erased")).distinct())

    def others(rows: DataFrame, ssn: Column) -> DataFrame:
        return rows.withColumn("_ssn", ssn.cast("long")).join(erased, F.col("_ssn") == F.col("_erased"), "left_anti").drop("_ssn")

    marked = wh.transactions.select(*TRANSACTION_COLUMNS).join(erased, F.col("cust_ssn") == F.col("_erased"), "left")
    stays = F.col("_erased").isNull()
    transactions = marked.select(*[
        F.when(stays, F.col(c)).alias(c) if c in ("cust_ssn", "cust_cc_no") else c for c in TRANSACTION_COLUMNS
    ])
    # A quarantined customer names its SSN in one field, a transaction its customer's in another.
    held = F.coalesce(F.get_json_object("record", "$.ssn"), F.get_json_object("record", "$.cust_ssn"))
    return CardWarehouse(
        customers=others(wh.customers.select(*CUSTOMER_COLUMNS), F.col("ssn")), branches=wh.branches,
        transactions=transactions, quarantine=others(wh.quarantine, held), summary=wh.summary,
    ), others(edits, F.col("ssn"))

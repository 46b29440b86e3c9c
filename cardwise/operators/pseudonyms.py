"""Copies of the card tables for analysts: keyed tokens stand for SSNs and card numbers."""

from __future__ import annotations

import hashlib
import hmac
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def token_of(secret: bytes, kind: str):
    """A function of a column: a token of 32 hex digits for each value, NULL for NULL.

    Tokens are keyed digests, so nobody can compute or search them without the secret.
    It travels inside the pickled function: neither plans nor event logs show it, as
    they would a column's literal.
    """
    if len(secret) < 16:
        raise ValueError("a secret of at least 16 bytes is needed")

    @F.pandas_udf("string")
    def token(values: pd.Series) -> pd.Series:
        @lru_cache(maxsize=100_000)
        def one(value: str) -> str:
            return hmac.new(secret, f"{kind}:{value}".encode(), hashlib.sha256).hexdigest()[:32]

        return values.map(one, na_action="ignore")

    def apply(column: Column) -> Column:
        return token(column.cast("string"))

    return apply


def pseudonymize(transactions: DataFrame, customers: DataFrame, secret: bytes) -> tuple[DataFrame, DataFrame]:
    """Transactions with their customer's state, and customers, both with the same tokens and no contact details."""
    customer, card = token_of(secret, "customer"), token_of(secret, "card")
    states = customers.select(F.col("ssn").alias("cust_ssn"), "cust_state")
    copy = transactions.join(states, "cust_ssn", "left").select(
        "transaction_id", customer(F.col("cust_ssn")).alias("customer_token"), card(F.col("cust_cc_no")).alias("card_token"),
        "cust_state", "timeid", "branch_code", "transaction_type", "transaction_value",
    )
    return copy, customers.select(
        customer(F.col("ssn")).alias("customer_token"), card(F.col("credit_card_no")).alias("card_token"),
        "cust_city", "cust_state", "cust_zip", "cust_country", "last_updated",
    )

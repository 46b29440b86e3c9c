"""Conform raw records into the customer, transaction and branch table forms.

Each conform step is one projection over its input: one output row per input
record, repeats included. Typed keys use ``try_cast``, so a key that is NULL or
does not fit a 32-bit integer becomes NULL (and is later reported by the key
checks) instead of wrapping or failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.functions.dates import parse_iso_instant, timeid_from_parts
from cardwise.functions.text import ascii_digits, has_exactly, phone_from_digits, title_words

CUSTOMER_COLUMNS = (
    "ssn", "first_name", "middle_name", "last_name", "credit_card_no", "full_street_address",
    "cust_city", "cust_state", "cust_country", "cust_zip", "cust_phone", "cust_email",
    "last_updated",
)
TRANSACTION_COLUMNS = (
    "cust_cc_no", "timeid", "cust_ssn", "branch_code", "transaction_type",
    "transaction_value", "transaction_id",
)
BRANCH_COLUMNS = (
    "branch_code", "branch_name", "branch_street", "branch_city", "branch_state",
    "branch_zip", "branch_phone", "last_updated",
)


def as_int(col: Column) -> Column:
    """A 64-bit key as a 32-bit integer; out of range or NULL gives NULL."""
    return col.try_cast("int")


def phone_suffix(raw_ssn: Column, seed: int = 0) -> Column:
    """Three stable digits (100-999) that complete a seven-digit phone.

    The digits come from the md5 of ``"<seed>:<ssn>"``, so every load of the same
    record gives the same phone. They are invented and must not be used to
    contact anyone.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), raw_ssn.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 900 + 100).cast("string")


def complete_customer_phone(raw_phone: Column, raw_ssn: Column, seed: int = 0) -> Column:
    """Digits of the raw phone, completed when seven long, written (ddd)ddd-dddd or NULL."""
    digits = ascii_digits(raw_phone.cast("string"))
    completed = F.when(F.length(digits) == 7, F.concat(digits, phone_suffix(raw_ssn, seed))).otherwise(digits)
    return F.when(raw_ssn.isNotNull() & raw_phone.isNotNull(), phone_from_digits(completed))


def compose_address(apt: Column, street: Column) -> Column:
    """Apartment, a space, then street; a NULL part is skipped with its space."""
    return F.concat_ws(" ", apt, street)


def repair_zip(zip_text: Column) -> Column:
    """Four characters gain a leading zero, NULL becomes 99999, other lengths stay."""
    return (
        F.when(zip_text.isNull(), F.lit("99999"))
        .when(F.length(zip_text) == 4, F.concat(F.lit("0"), zip_text))
        .otherwise(zip_text)
    )


def conform_customers(raw: DataFrame, seed: int = 0) -> DataFrame:
    """customer_records -> the thirteen-column customer form."""
    return raw.select(
        as_int(F.col("SSN")).alias("ssn"),
        title_words(F.col("FIRST_NAME")).alias("first_name"),
        F.lower(F.col("MIDDLE_NAME")).alias("middle_name"),
        title_words(F.col("LAST_NAME")).alias("last_name"),
        F.col("CREDIT_CARD_NO").alias("credit_card_no"),
        compose_address(F.col("APT_NO"), F.col("STREET_NAME")).alias("full_street_address"),
        F.col("CUST_CITY").alias("cust_city"),
        F.col("CUST_STATE").alias("cust_state"),
        F.col("CUST_COUNTRY").alias("cust_country"),
        F.col("CUST_ZIP").alias("cust_zip"),
        complete_customer_phone(F.col("CUST_PHONE"), F.col("SSN"), seed).alias("cust_phone"),
        F.col("CUST_EMAIL").alias("cust_email"),
        parse_iso_instant(F.col("LAST_UPDATED")).alias("last_updated"),
    )


def conform_transactions(raw: DataFrame) -> DataFrame:
    """credit_records -> the seven-column transaction form with a yyyyMMdd date key."""
    return raw.select(
        F.col("CREDIT_CARD_NO").alias("cust_cc_no"),
        timeid_from_parts(F.col("YEAR"), F.col("MONTH"), F.col("DAY")).alias("timeid"),
        as_int(F.col("CUST_SSN")).alias("cust_ssn"),
        as_int(F.col("BRANCH_CODE")).alias("branch_code"),
        F.col("TRANSACTION_TYPE").alias("transaction_type"),
        F.col("TRANSACTION_VALUE").alias("transaction_value"),
        as_int(F.col("TRANSACTION_ID")).alias("transaction_id"),
    )


def conform_branches(raw: DataFrame) -> DataFrame:
    """branch_records -> the eight-column branch form."""
    phone = F.col("BRANCH_PHONE")
    return raw.select(
        as_int(F.col("BRANCH_CODE")).alias("branch_code"),
        F.col("BRANCH_NAME").alias("branch_name"),
        F.col("BRANCH_STREET").alias("branch_street"),
        F.col("BRANCH_CITY").alias("branch_city"),
        F.col("BRANCH_STATE").alias("branch_state"),
        repair_zip(F.col("BRANCH_ZIP").cast("string")).alias("branch_zip"),
        F.when(has_exactly(phone, 10), phone_from_digits(phone)).alias("branch_phone"),
        parse_iso_instant(F.col("LAST_UPDATED")).alias("last_updated"),
    )


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the named columns with ``try_cast``: text that does not parse and numbers
    out of range become NULL instead of failing the job or wrapping around."""
    return df.select(*[
        F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns
    ])

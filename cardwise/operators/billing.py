"""Billing run: one statement per card and month over all cards.

The statement header comes from the month's first line by (timeid,
transaction_id), taken with ``min_by`` inside the same aggregation that sums the
payment due, so the billing run is one shuffle by (card, year, month) with
map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.functions.dates import month_of, year_of
from cardwise.functions.money import MONEY, exact_sum

HEADER_COLUMNS = (
    "first_name", "middle_name", "last_name", "full_street_address", "cust_city", "cust_state",
    "cust_zip", "cust_country", "branch_name", "branch_street", "branch_city", "branch_state",
    "branch_zip", "branch_phone",
)


_HALF = 2 ** 31
_WORD = 2 ** 32


def _pack(high, low):
    """Two 32-bit integers as one long that orders by (high, low)."""
    return high.cast("long") * F.lit(_WORD) + (low.cast("long") + F.lit(_HALF))


def _unpack(packed):
    return F.shiftright(packed, 32).cast("int"), ((packed.bitwiseAND(F.lit(_WORD - 1))) - F.lit(_HALF)).cast("int")


def monthly_statements(t: DataFrame, c: DataFrame, b: DataFrame) -> DataFrame:
    """Statements per card, year and month: line count, payment due and header.

    Lines are transactions with a card, a date key, a customer and a branch. ``t``
    holds loaded transactions: the load keeps back those whose customer or branch
    is not in ``c`` or ``b``, so lines need not be dealt out by customer to look
    them up again. The aggregation keeps the first line's (customer, branch) with
    ``min_by`` over packed longs, so it is a hash aggregation that combines map-side
    even for a card with a very large share of all lines; the header details are
    joined to one row per statement afterwards.
    """
    lines = t.dropna(subset=["cust_cc_no", "timeid", "cust_ssn", "branch_code"])
    first_line = _pack(F.col("timeid").cast("int"), F.col("transaction_id"))
    header_keys = _pack(F.col("cust_ssn"), F.col("branch_code"))
    statements = lines.groupBy(
        "cust_cc_no", year_of(F.col("timeid")).alias("year"), month_of(F.col("timeid")).alias("month")
    ).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        exact_sum(F.col("transaction_value")).alias("payment_due"),
        F.min_by(header_keys, first_line).alias("h"),
    )
    head_ssn, head_branch = _unpack(F.col("h"))
    cust = c.select(F.col("ssn").alias("_ssn"), *HEADER_COLUMNS[:8])
    br = b.select(F.col("branch_code").alias("_branch"), *HEADER_COLUMNS[8:])
    return (
        statements.select("*", head_ssn.alias("_ssn"), head_branch.alias("_branch"))
        .join(cust, "_ssn")
        .join(br, "_branch")
        .select("cust_cc_no", "year", "month", "transaction_count", "payment_due", *HEADER_COLUMNS)
    )


def _text(col):
    return F.coalesce(col, F.lit(""))


def card_groups(card) -> F.Column:
    """Card number cut into groups of four characters from the left, joined by spaces."""
    return F.regexp_replace(card, "(.{4})(?=.)", "$1 ")


def format_statements(statements: DataFrame) -> DataFrame:
    """Mail-ready text lines of each statement."""
    first_day = F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.lit(1))
    return statements.select(
        "cust_cc_no", "year", "month",
        F.concat_ws(" ", "first_name", "middle_name", "last_name").alias("customer_name"),
        F.col("full_street_address").alias("address_line"),
        F.concat(_text(F.col("cust_city")), F.lit(", "), _text(F.col("cust_state")), F.lit(" "), _text(F.col("cust_zip"))).alias("city_line"),
        F.concat(_text(F.col("branch_city")), F.lit(", "), _text(F.col("branch_state")), F.lit(" "), _text(F.col("branch_zip"))).alias("branch_line"),
        F.concat(F.lit("Account# "), card_groups(F.col("cust_cc_no"))).alias("account_line"),
        F.concat(F.date_format(first_day, "MMMM"), F.lit(", "), F.col("year")).alias("period_line"),
        F.concat(F.lit("$"), F.col("payment_due").cast(MONEY).cast("string")).alias("amount_due"),
    )


def statement_due_dates(statements: DataFrame) -> DataFrame:
    """Due date of each statement: the first day of the billed month plus 35 days."""
    first_day = F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.lit(1))
    return statements.select(
        "cust_cc_no", "year", "month", F.date_format(F.date_add(first_day, 35), "yyyy/MM/dd").alias("due_date")
    )


def statement_corrections(
    issued: DataFrame, gained: DataFrame, transactions: DataFrame, customers: DataFrame, branches: DataFrame
) -> DataFrame:
    """Full new statements for every card and month that has more lines than its issued statement.

    ``gained`` are transactions that the tables have gained since: only their cards and
    months are billed again. Beside the statement's columns stand previous_count and
    previous_due, 0 if there was none. Issued statements that got their correction need
    no other.
    """
    key = ["cust_cc_no", "year", "month"]
    billed = gained.where("cust_cc_no is not null and timeid is not null").select(
        "cust_cc_no", year_of(F.col("timeid")).alias("year"), month_of(F.col("timeid")).alias("month")
    ).distinct()
    again = transactions.withColumns({"year": year_of(F.col("timeid")), "month": month_of(F.col("timeid"))}).join(
        billed, key, "left_semi"
    ).drop("year", "month")
    before = issued.select(*key, F.col("transaction_count").alias("previous_count"), F.col("payment_due").alias("previous_due"))
    zero = {"previous_count": 0, "previous_due": 0.0}
    return monthly_statements(again, customers, branches).join(before, key, "left").fillna(zero).where(
        "transaction_count > previous_count"
    )

"""Text rules: name case, phone digits, e-mail and state checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fifty US state codes accepted by the console; DC is not among them.
STATE_CODES = (
    "AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "FL", "GA",
    "HI", "ID", "IL", "IN", "IA", "KS", "KY", "LA", "ME", "MD",
    "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV", "NH", "NJ",
    "NM", "NY", "NC", "ND", "OH", "OK", "OR", "PA", "RI", "SC",
    "SD", "TN", "TX", "UT", "VT", "VA", "WA", "WV", "WI", "WY",
)

# E-mail pattern of the console, anchored at both ends (\z also rejects a trailing newline).
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\z"


def title_words(col: Column) -> Column:
    """Upper-case the first character of every space-separated word, lower-case the rest."""
    return F.initcap(col)


def capitalize_first(col: Column) -> Column:
    """Upper-case the first character of the whole value and lower-case the rest."""
    return F.concat(F.upper(F.substring(col, 1, 1)), F.lower(col.substr(F.lit(2), F.length(col))))


def ascii_digits(col: Column) -> Column:
    """Keep only the ASCII digits 0-9 of a text."""
    return F.regexp_replace(col, "[^0-9]", "")


def phone_from_digits(digits: Column) -> Column:
    """Write ten digits as (ddd)ddd-dddd; anything else gives NULL."""
    return F.when(
        F.length(digits) == 10,
        F.concat(
            F.lit("("), F.substring(digits, 1, 3), F.lit(")"),
            F.substring(digits, 4, 3), F.lit("-"), F.substring(digits, 7, 4),
        ),
    )


def format_phone(col: Column) -> Column:
    """Console phone rule: strip everything but ASCII digits, require ten, format them."""
    return phone_from_digits(ascii_digits(col))


def has_exactly(col: Column, n: int) -> Column:
    """True when the text is exactly n ASCII digits (NULL stays NULL)."""
    return col.rlike(rf"^[0-9]{{{n}}}\z")


def valid_email(col: Column) -> Column:
    return col.rlike(EMAIL_PATTERN)


def valid_state(col: Column) -> Column:
    return F.upper(col).isin(*STATE_CODES)


def join_names(*cols: Column) -> Column:
    """Join name parts by single spaces, skipping NULL parts."""
    return F.concat_ws(" ", *cols)

"""Money arithmetic: sums are exact decimals, returned as double."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough that no double a feed could plausibly carry overflows the cast (ANSI mode
# would fail the job), rounded to cents.
MONEY = "decimal(30,2)"


def as_money(col: Column) -> Column:
    return col.cast(MONEY)


def exact_sum(col: Column) -> Column:
    """Sum of the non-NULL values as exact cents (decimal), so totals do not depend on
    partition order; the result is a double, NULL when every value is NULL."""
    return F.sum(as_money(col)).cast("double")


def pct(part: Column, whole: Column, places: int) -> Column:
    """100 * part / whole for counts, rounded half-up to ``places`` decimals, computed
    in exact integer arithmetic; NULL when whole is 0."""
    scale = 10 ** places
    x = part.cast("long") * (200 * scale) + whole.cast("long")
    y = whole.cast("long") * 2
    quotient = ((x - F.pmod(x, y)).cast("decimal(38,0)") / y.cast("decimal(38,0)")).cast("long")
    return F.when(whole != 0, quotient.cast("double") / F.lit(float(scale)))

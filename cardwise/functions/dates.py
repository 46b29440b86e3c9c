"""Date keys and date text used across the warehouse."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time with an offset; the fraction of a second is optional (1-9 digits).
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"


def parse_iso_instant(col: Column) -> Column:
    """ISO-8601 text with an offset, e.g. 2018-07-09T19:34:35.741-04:00, as a UTC instant.

    Text that does not parse gives NULL. The session time zone must be UTC.
    """
    return F.try_to_timestamp(col, F.lit(ISO_INSTANT_FORMAT))


def timeid_from_parts(year: Column, month: Column, day: Column) -> Column:
    """yyyyMMdd of a real Gregorian date with a year from 1000 to 9999, else NULL."""
    in_range = (
        year.between(1000, 9999) & month.between(1, 12) & day.between(1, 31)
    )
    ts = F.try_make_timestamp_ntz(
        years=year.try_cast("int"), months=month.try_cast("int"), days=day.try_cast("int"),
        hours=F.lit(0), mins=F.lit(0), secs=F.lit(0),
    )
    return F.when(in_range, F.date_format(ts, "yyyyMMdd"))


def timeid_to_date(timeid: Column) -> Column:
    return F.try_to_date(timeid, "yyyyMMdd")


def listing_date(timeid: Column) -> Column:
    """yyyyMMdd written MM/dd/yyyy, as the console lists transactions."""
    return F.concat(
        F.substring(timeid, 5, 2), F.lit("/"), F.substring(timeid, 7, 2), F.lit("/"),
        F.substring(timeid, 1, 4),
    )


def parse_console_date(col: Column) -> Column:
    """M/D/YYYY text (one- or two-digit month and day) as a date; anything else NULL."""
    shaped = col.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z")
    parsed = F.try_to_date(col, "M/d/yyyy")
    return F.when(shaped & (F.year(parsed) >= 1), parsed)


def year_of(timeid: Column) -> Column:
    return F.substring(timeid, 1, 4)


def month_of(timeid: Column) -> Column:
    return F.substring(timeid, 5, 2)


def reformat_dates(df, column: str, source: str, target: str, alias: str | None = None):
    """Rewrite a text date column from one pattern to another; unparseable text gives NULL.

    Patterns are Spark datetime patterns, e.g. ``M/d/yyyy`` (which also reads
    ``02/03/2018``) to ``yyyyMMdd``.
    """
    parsed = F.try_to_date(F.col(column), source)
    return df.withColumn(alias or column, F.date_format(parsed, target))

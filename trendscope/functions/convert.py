"""Lenient text-to-number and calendar-hour conversions for trend rows.

Raw trend files carry hour, rank and volume as text.  The conversion keeps the
integer part of plain decimal text ('3.7' -> 3, '-3.7' -> -3, '007' -> 7) and
turns everything else (blanks, exponents, thousands separators, words, values
outside 32 bits) into null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, ASCII digits, optional dot with ASCII digits; nothing else.
INTEGER_TEXT = r"^([+-]?[0-9]+)(\.[0-9]+)?\z"

# A calendar date written as four, two and two digits joined by '-'.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

HOURS_PER_DAY = 24


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(text: Column | str) -> Column:
    """Integer part of decimal text as int, or null when the text is not a number.

    Plain integer text, the common case, is cast directly: when the first and
    last characters are digits, nothing is trimmed, so a successful cast means
    the text was an integer.  Anything else goes through the exact pattern.
    """
    t = _col(text)
    # ':' follows '9', so the two comparisons look at the first character only.
    plain = (t >= "0") & (t < ":") & F.substring(t, -1, 1).between("0", "9")
    exact = F.regexp_extract(t, INTEGER_TEXT, 1).try_cast("int")
    return F.coalesce(F.when(plain, t.try_cast("int")), exact)


def iso_date(text: Column | str) -> Column:
    """The date written in ``text`` when it is a real yyyy-MM-dd date, else null.

    A cheap shape check (four, two and two digits) guards a cast to date, which
    uses Spark's hand-written date parser (no formatter) and rejects days past
    the month's end and February 29 outside leap years.  The expression stays
    small and cheap, which matters where it is evaluated inside a filter, since
    filters get no common-subexpression elimination.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_TEXT), t.try_cast("date"))


def calendar_hour(date_text: Column | str, hour: Column | str) -> Column:
    """Hours since 1970-01-01 00:00 for a valid date and an hour 0 to 23, else null.

    Consecutive calendar hours differ by exactly one, across midnight and month
    ends, so runs and lags over hours become integer arithmetic.
    """
    day = F.unix_date(iso_date(date_text)).cast("bigint")
    # Looking the hour up gives null outside the day. A comparison would convert its text
    # again each time, since filters get no common-subexpression elimination.
    return day * HOURS_PER_DAY + F.get(F.lit(list(range(HOURS_PER_DAY))), _col(hour))


def hour_index_date(index: Column | str) -> Column:
    """yyyy-MM-dd text of a calendar-hour index."""
    idx = _col(index)
    return F.date_format(F.date_from_unix_date(F.floor(idx / HOURS_PER_DAY).cast("int")), "yyyy-MM-dd")


def hour_index_hour(index: Column | str) -> Column:
    """Hour of day (int) of a calendar-hour index."""
    return F.pmod(_col(index), F.lit(HOURS_PER_DAY)).cast("int")

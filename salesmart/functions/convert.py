"""Typing of landing text and calendar helpers, all built-in Spark expressions.

Every function maps Columns to a Column, so it stays inside whole-stage
codegen and never raises on dirty input: text that does not fit a type
becomes NULL, and the validation rules report why.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal notation: optional sign, digits, optional fraction.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Month/day/year hour:minute, one or two digits for month, day and hour.
TIMESTAMP_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"
TIMESTAMP_FORMAT = "M/d/yyyy H:mm"
# Month/day/year, one or two digits for month and day.
DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"

MONEY_TYPE = "decimal(7,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(c) -> Column:
    """True when the text is a plain decimal number (no currency signs)."""
    return _col(c).rlike(NUMBER_PATTERN)


def to_money(c) -> Column:
    """Text to decimal(7,2), rounding half away from zero.

    NULL for non-numeric text and for values whose rounded magnitude reaches
    100000, which decimal(7,2) cannot hold.
    """
    c = _col(c)
    return F.when(is_number(c), c.try_cast(MONEY_TYPE))


def to_whole(c) -> Column:
    """Text to a long, rounding half away from zero ('2.5' is 3, '07' is 7)."""
    c = _col(c)
    return F.when(is_number(c), c.try_cast("decimal(38,0)").try_cast("bigint"))


def parse_timestamp(c) -> Column:
    """M/d/yyyy H:mm text to a zoneless timestamp; NULL for other forms.

    A regular expression fixes the form. The parts, put in year-month-day
    order, are then cast, which rejects impossible dates such as 2/30, takes
    half the time of parsing by format and knows no session time zone.
    """
    c = _col(c)
    month, month_day, year_time = F.substring_index(c, "/", 1), F.substring_index(c, "/", 2), F.substring_index(c, "/", -1)
    day, year = F.substring_index(month_day, "/", -1), F.substring_index(year_time, " ", 1)
    ordered = F.concat(year, F.lit("-"), month, F.lit("-"), day, F.lit(" "), F.substring_index(c, " ", -1))
    return F.when(c.rlike(TIMESTAMP_PATTERN), ordered.try_cast("timestamp_ntz"))


def parse_date(c) -> Column:
    """M/d/yyyy text to a date; NULL for other forms and impossible dates."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "M/d/yyyy"))


def month_start(c) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def midnights_between(start, end) -> Column:
    """Number of midnights crossed from start to end (23:59 to 00:01 is 1)."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def exact_mean_2dp(total, count) -> Column:
    """Mean of whole numbers, rounded half away from zero to two places.

    Uses integer arithmetic on the exact sum, so no double or intermediate
    decimal rounding can move a value across a half. NULL when count is 0
    or NULL.
    """
    total = _col(total).cast("bigint")
    count = _col(count).cast("bigint")
    magnitude = (F.abs(total) * 200 + count).cast("decimal(38,0)")
    double = (count * 2).cast("decimal(38,0)")
    # Decimal division rounds its quotient, so take the remainder off first.
    hundredths = ((magnitude - magnitude % double) / double).cast("bigint")
    signed = F.when(total < 0, -hundredths).otherwise(hundredths)
    return F.when(count > 0, (signed.cast("decimal(20,0)") / F.lit(100)).cast("decimal(7,2)"))

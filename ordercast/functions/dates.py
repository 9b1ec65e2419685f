"""Week and date column builders.

Weeks start on Monday: a pandas weekly period (``W`` = ``W-SUN``) ends on Sunday, so its
start is the Monday on or before the date.  ``F.trunc(date, "week")`` is exactly that and
keeps the result a ``date`` (``date_trunc`` would turn zone-less timestamps into zoned ones).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month-year text as the shop exports it: month without or with a leading zero, a dash and
# a four-digit year, e.g. 7-2022 or 07-2022.
MONTH_YEAR_PATTERN = r"^([0-9]{1,2})-([0-9]{4})\z"
# A full ISO date, e.g. 2022-07-15.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Timestamp text as written into uploaded workbooks.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(c) -> Column:
    """Monday on or before the date of ``c`` (a date or timestamp)."""
    return F.trunc(F.to_date(_col(c)), "week")


def monday_on_or_after(c) -> Column:
    """Monday on or after the date of ``c``: a Sunday maps to the next day."""
    return F.trunc(F.date_add(F.to_date(_col(c)), 6), "week")


def wall_micros(c) -> Column:
    """Microseconds since 1970 as a clock without a time zone counts them: days always have 24 hours."""
    c = _col(c)
    seconds = F.unix_date(F.to_date(c)).cast("long") * 86_400 + F.hour(c) * 3_600 + F.minute(c) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")


def parse_month_year(c) -> Column:
    """Lenient parse of month-year text into a date; anything unparseable becomes null.

    ``M-yyyy`` or ``MM-yyyy`` with month 1 to 12 gives the first of that month, a valid
    ``yyyy-MM-dd`` gives that date.  Surrounding spaces are not allowed.
    """
    c = _col(c)
    month = F.regexp_extract(c, MONTH_YEAR_PATTERN, 1)
    year = F.regexp_extract(c, MONTH_YEAR_PATTERN, 2)
    month_no = month.try_cast("int")
    is_month_year = c.rlike(MONTH_YEAR_PATTERN) & month_no.between(1, 12)
    return (
        F.when(is_month_year, F.make_date(year.try_cast("int"), month_no, F.lit(1)))
        .when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
    )


def parse_date_lenient(c, formats: tuple[str, ...] = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd")) -> Column:
    """First format that parses wins; text no format accepts becomes null."""
    c = _col(c)
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(fmt)) for fmt in formats]).cast("timestamp_ntz")


def parse_date_strict(c) -> Column:
    """Cast text to a zone-less timestamp; under ANSI mode bad text fails the job."""
    return _col(c).cast("timestamp_ntz")


def future_week(last_week, step, anchor: str = "MON") -> Column:
    """The ``step``-th ``anchor`` weekday strictly after ``last_week`` (step counts from 1)."""
    first = F.next_day(_col(last_week), anchor)
    return F.date_add(first, (_col(step) - 1) * 7)

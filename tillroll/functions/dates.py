"""Day-first date parsing and calendar attributes as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first text: one or two digit day and month, four digit year, e.g. 3/7/2021 or 03/07/2021.
DAY_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
DAY_FIRST_FORMAT = "d/M/yyyy"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_parse_day_first(text: str | Column) -> Column:
    """Day-first date, or NULL when the text is missing, malformed or not a real calendar date."""
    t = _col(text)
    return F.when(t.rlike(DAY_FIRST_PATTERN), F.try_to_date(t, DAY_FIRST_FORMAT))


def parse_day_first(text: str | Column, what: str = "order_date") -> Column:
    """Day-first date that fails the running job on missing or invalid text."""
    t = _col(text)
    parsed = try_parse_day_first(t)
    return F.when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit(f"invalid {what}: "), F.coalesce(t, F.lit("NULL")))))


def date_key(d: str | Column) -> Column:
    """The date as an integer yyyymmdd."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_name(d: str | Column) -> Column:
    """Full English month name, e.g. January."""
    return F.date_format(_col(d), "MMMM")


def weekday_name(d: str | Column) -> Column:
    """Full English weekday name, e.g. Monday."""
    return F.date_format(_col(d), "EEEE")


def is_weekend(d: str | Column) -> Column:
    """True on Saturdays and Sundays (weekday counts Monday as 0)."""
    return F.weekday(_col(d)) >= 5


def month_start(d: str | Column) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(d), "month")


def month_index(d: str | Column) -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    d = _col(d)
    return F.year(d) * 12 + F.month(d) - 1


def period_label(year: str | Column, month: str | Column) -> Column:
    """Zero-padded YYYY-MM label."""
    return F.format_string("%04d-%02d", _col(year), _col(month))

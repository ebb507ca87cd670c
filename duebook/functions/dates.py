"""Date and time expressions. Only the current date depends on the session time zone."""

import calendar
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_date, lit, trunc


def date_literal(value: date) -> Column:
    """Build a date literal via an ISO string to avoid time zone and legacy calendar shifts."""
    return lit(value.isoformat()).cast("date")


def as_of_date(as_of: date | None = None) -> Column:
    """Return ``as_of`` as a date column, defaulting to the current date."""
    return current_date() if as_of is None else date_literal(as_of)


def is_one_of(column_name: str, dates: Iterable[date]) -> Column:
    return col(column_name).isin([date_literal(value) for value in dates])


def month_start(date_column: Column | str) -> Column:
    return trunc(date_column, "month")


def quarter_start(date_column: Column | str) -> Column:
    return trunc(date_column, "quarter")


def week_start(date_column: Column | str) -> Column:
    """Return the Monday on or before the given date."""
    return trunc(date_column, "week")


def month_number(date_column: Column | str) -> Column:
    """Return a month index in which consecutive calendar months differ by one."""
    return F.year(date_column) * 12 + F.month(date_column) - 1


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two timestamps, with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def month_ends(start_date: date, end_date: date) -> list[date]:
    """Return the month-end dates between ``start_date`` and ``end_date``, inclusive."""
    candidates = (
        date(year, month, calendar.monthrange(year, month)[1])
        for year in range(start_date.year, end_date.year + 1)
        for month in range(1, 13)
    )
    if dates_in_range := [
        month_end for month_end in candidates if start_date <= month_end <= end_date
    ]:
        return dates_in_range
    raise ValueError(f"no month ends between {start_date} and {end_date}")

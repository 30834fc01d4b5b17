"""Calendar arithmetic on date and ``timestamp_ntz`` columns.

``timestamp_diff``, ``date_trunc`` and ``date_format`` convert ``timestamp_ntz`` values to the
session time zone, which shifts them at DST transitions. These expressions are time zone independent.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    dayofmonth,
    floor,
    lit,
    make_date,
    month,
    pmod,
    trunc,
    year,
)

SECONDS_PER_DAY = 86_400


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date (at midnight) or a naive datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def completed_years(start: Column, end: Column) -> Column:
    """Return the number of full years between two dates; negative if ``start`` is later.

    A year completes on the anniversary. In non-leap years, 29 February's anniversary is 1 March.
    """
    return call_function("div", _yyyymmdd(end) - _yyyymmdd(start), lit(10_000)).cast(
        "int"
    )


def _yyyymmdd(date_col: Column) -> Column:
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def whole_seconds(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated to an integer."""
    return (end - start).cast("long")


def exact_seconds(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def epoch_microseconds(timestamp: Column) -> Column:
    """Return the microseconds since the Unix epoch."""
    return (
        exact_seconds(timestamp_ntz_literal(date(1970, 1, 1)), timestamp) * 10**6
    ).cast("long")


def days_between(start: Column, end: Column) -> Column:
    """Return the fractional days from ``start`` to ``end``."""
    return whole_seconds(start, end) / SECONDS_PER_DAY


def month_start(timestamp: Column) -> Column:
    """Truncate to the first day of the month."""
    return trunc(timestamp.cast("date"), "month")


def week_start(timestamp: Column) -> Column:
    """Truncate to the first day of the week (Monday)."""
    return trunc(timestamp.cast("date"), "week")


def month_index(timestamp: Column) -> Column:
    """Return the months since January of year 0, so that consecutive months differ by one."""
    date_col = timestamp.cast("date")
    return year(date_col) * 12 + month(date_col) - 1


def month_from_index(index: Column) -> Column:
    """Convert a ``month_index`` value to the first day of that month."""
    return make_date(floor(index / 12).cast("int"), pmod(index, 12) + 1, lit(1))

"""Date expressions: mixed-format parsing, month bounds and day ranges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date formats accepted in extracts, tried in this order; the day always comes
# before the month, ISO is year-month-day, and a two-digit year means 20yy.
DATE_FORMATS = ("yyyy-M-d", "d.M.yyyy", "d-M-yyyy", "d/M/yyyy", "d.M.yy")
# Each format may carry a time of day, which is dropped.
TIME_SUFFIX = "[ H:m:s]"


def parse_mixed_date(col: Column | str, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """Parse text whose date format varies by row; a bad value gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(*[F.try_to_date(c, f + TIME_SUFFIX) for f in formats])


def as_date(value: dt.date | str) -> dt.date:
    """Accept a date or ISO text."""
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def lit_date(value: dt.date | str) -> Column:
    return F.lit(as_date(value))


def month_start(col: Column | str) -> Column:
    return F.trunc(F.col(col) if isinstance(col, str) else col, "month")


def year_months(year: int) -> list[dt.date]:
    """First days of the twelve months of a year."""
    return [dt.date(year, m, 1) for m in range(1, 13)]


def day_range(first: dt.date, last: dt.date) -> list[dt.date]:
    """The days from first to last, both included."""
    return [first + dt.timedelta(days=k) for k in range((last - first).days + 1)]


def month_bounds(first_day: dt.date) -> tuple[dt.date, dt.date]:
    """First and last day of the month starting on ``first_day``."""
    nxt = dt.date(first_day.year + first_day.month // 12, first_day.month % 12 + 1, 1)
    return first_day, nxt - dt.timedelta(days=1)


def report_period(report_date: dt.date | str) -> tuple[dt.date, dt.date]:
    """Form 101 period for a report date: the whole month before it.

    The report date must be the first day of a month.
    """
    d = as_date(report_date)
    if d.day != 1:
        raise ValueError(f"report date {d} is not the first day of a month")
    prev_last = d - dt.timedelta(days=1)
    return prev_last.replace(day=1), prev_last


def day_sequence(start: Column, end: Column) -> Column:
    """Days from start to end inclusive; callers ensure start <= end
    (``sequence`` counts backwards when the bounds are reversed)."""
    return F.sequence(start, end, F.expr("INTERVAL 1 DAY"))


def month_sequence(start: Column, end: Column) -> Column:
    """First days of the months from the month of start to that of end."""
    return F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("INTERVAL 1 MONTH"))

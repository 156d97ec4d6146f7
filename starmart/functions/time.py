"""Calendar expressions over epoch-millisecond and timestamp columns.

All functions build native Spark expressions, so they stay inside whole-stage
code generation.  Results assume a UTC session (see ``starmart.session``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ms_to_timestamp(ms: Column) -> Column:
    """Timestamp of an epoch-millisecond value, keeping the milliseconds."""
    return F.timestamp_millis(ms)


def week_sunday(ts: Column) -> Column:
    """Week of the year with weeks starting on Sunday, 0 to 53.

    Days before the first Sunday of the year are in week 0 (``%U``).
    """
    return ((F.dayofyear(ts) + 7 - F.dayofweek(ts)) / 7).cast("int")


def weekday_sunday0(ts: Column) -> Column:
    """Day of the week, Sunday 0 to Saturday 6."""
    return F.dayofweek(ts) - 1


def calendar_parts(ms: Column, week: str = "iso") -> dict[str, Column]:
    """Hour, day, week, month, year and weekday of an epoch-ms column as smallints.

    ``week`` is ``"iso"`` for ISO 8601 week numbers (1 to 53) or ``"sunday"``
    for Sunday-based weeks (0 to 53).  ``year`` is always the calendar year.
    """
    ts = epoch_ms_to_timestamp(ms)
    wk = F.weekofyear(ts) if week == "iso" else week_sunday(ts)
    parts = {
        "hour": F.hour(ts),
        "day": F.dayofmonth(ts),
        "week": wk,
        "month": F.month(ts),
        "year": F.year(ts),
        "weekday": weekday_sunday0(ts),
    }
    return {k: v.cast("smallint") for k, v in parts.items()}


def year_month(ms: Column) -> tuple[Column, Column]:
    """UTC calendar year and month of an epoch-ms column, as smallints."""
    ts = epoch_ms_to_timestamp(ms)
    return F.year(ts).cast("smallint"), F.month(ts).cast("smallint")


def month_start(d: Column, months_back: int = 0) -> Column:
    """First day of the month of date ``d`` shifted back by ``months_back``."""
    return F.trunc(F.add_months(d, -months_back), "month")


def month_end(d: Column, months_back: int = 0) -> Column:
    """Last day of the month of date ``d`` shifted back by ``months_back``."""
    return F.last_day(F.add_months(d, -months_back))


def overdue_days(start: Column, end: Column, allowed_days: Column) -> Column:
    """Whole days by which ``end - start`` exceeds the allowance; 0 within it or when end is null."""
    elapsed = F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(86_400_000_000))
    return F.coalesce(F.greatest(elapsed - allowed_days, F.lit(0)), F.lit(0)).cast("bigint")


def file_date(file_name: Column) -> Column:
    """The ``YYYY-MM-DD`` date embedded in a log file name, as a date."""
    return F.to_date(F.regexp_extract(file_name, r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")

"""Time conversions and calendar parts as built-in Column expressions.

Event logs carry epoch milliseconds; warehouse tables store timestamps without
a zone. Every conversion here is zone-free (``TIMESTAMP_NTZ``), so results do
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_second(ts: Column | str) -> Column:
    """Epoch milliseconds to a zone-free timestamp, dropping the milliseconds.

    The seconds are ``floor(ts / 1000)``; the subtraction of the non-negative
    remainder keeps the division exact, so values before 1970 also floor.
    """
    ts = _col(ts)
    seconds = ((ts - F.pmod(ts, F.lit(1000))) / F.lit(1000)).cast("long")
    return F.timestamp_add("SECOND", seconds, _epoch())


def epoch_ms_to_timestamp(ts: Column | str) -> Column:
    """Epoch milliseconds to a zone-free timestamp, keeping the milliseconds."""
    return F.timestamp_add("MILLISECOND", _col(ts).cast("long"), _epoch())


def timestamp_to_date(t: Column | str) -> Column:
    """Drop the time of day."""
    return F.to_date(_col(t))


def iso_week(t: Column | str) -> Column:
    """ISO-8601 week number (2025-12-29 is week 1 of the next ISO year)."""
    return F.weekofyear(_col(t))


def weekday_sunday_zero(t: Column | str) -> Column:
    """Day of week with Sunday 0 through Saturday 6."""
    return F.dayofweek(_col(t)) - 1


def iso_weekday(t: Column | str) -> Column:
    """ISO day of week with Monday 1 through Sunday 7."""
    return F.weekday(_col(t)) + 1


def is_weekend(t: Column | str) -> Column:
    """True on Saturday and Sunday, false otherwise (also for NULL input)."""
    return F.coalesce(iso_weekday(t).isin(6, 7), F.lit(False))


def date_key(t: Column | str) -> Column:
    """Eight-digit integer yyyymmdd (2025-02-15 gives 20250215)."""
    t = _col(t)
    return (F.year(t) * 10000 + F.month(t) * 100 + F.dayofmonth(t)).cast("int")


def calendar_parts(t: Column | str) -> dict[str, Column]:
    """Hour, day of month, ISO week, month, calendar year and weekday (Sunday 0)."""
    t = _col(t)
    return {
        "hour": F.hour(t),
        "day": F.dayofmonth(t),
        "week": iso_week(t),
        "month": F.month(t),
        "year": F.year(t),
        "weekday": weekday_sunday_zero(t),
    }

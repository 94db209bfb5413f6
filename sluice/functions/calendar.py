"""Calendar expressions in a named time zone.

Instants are stored in UTC; weekday and weekend tests must use the local
wall clock of the zone the schedule lives in (by default India Standard
Time, where local midnight is 18:30 UTC of the previous day).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "Asia/Kolkata"
SATURDAY = 5  # weekday() numbers Monday 0 .. Sunday 6


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_time(ts, zone: str = DEFAULT_ZONE) -> Column:
    """Wall-clock time in ``zone`` of a UTC instant column."""
    return F.from_utc_timestamp(_col(ts), zone)


def local_weekday(ts, zone: str = DEFAULT_ZONE) -> Column:
    """Weekday of the instant in ``zone``: Monday 0 to Sunday 6 (INT)."""
    return F.weekday(local_time(ts, zone)).cast("int")


def is_local_weekend(ts, zone: str = DEFAULT_ZONE) -> Column:
    """True when the instant falls on a Saturday or Sunday in ``zone``."""
    return local_weekday(ts, zone) >= SATURDAY


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, independent of the session zone."""
    return F.to_date(F.from_utc_timestamp(_col(ts), "UTC"))


def in_interval(ts, start, end) -> Column:
    """Half-open interval test ``start <= ts < end``; NULL ``ts`` is out."""
    start_c = F.lit(start) if not isinstance(start, Column) else start
    end_c = F.lit(end) if not isinstance(end, Column) else end
    c = _col(ts)
    return c.isNotNull() & (c >= start_c) & (c < end_c)

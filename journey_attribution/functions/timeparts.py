"""Time helpers that do not depend on the session time zone.

Dates are UTC dates.  They are computed from epoch microseconds so that a
job gives the same answer whatever ``spark.sql.session.timeZone`` is, and
window bounds are turned into timestamp literals so that Parquet scans can
skip row groups outside them.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column | str) -> Column:
    """Days since 1970-01-01 of the UTC date of a timestamp, as an int (exact integer floor)."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_hour(ts: Column | str) -> Column:
    """A timestamp truncated to its UTC hour."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def utc_date(ts: Column | str) -> Column:
    """The UTC date of a timestamp."""
    return F.date_from_unix_date(utc_day(ts))


def epoch_day(d: date) -> int:
    return (d - date(1970, 1, 1)).days


def day_start(d: date) -> datetime:
    """Midnight UTC at the start of a date, as an aware datetime."""
    return datetime.combine(d, time(0), tzinfo=timezone.utc)


def within_dates(ts: Column | str, first: date, last: date) -> Column:
    """True when the UTC date of ``ts`` lies in [first, last].

    Written as a half-open timestamp range so the filter reaches the scan.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return (c >= F.lit(day_start(first))) & (c < F.lit(day_start(last + timedelta(days=1))))

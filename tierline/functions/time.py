"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(c: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever ``spark.sql.session.timeZone`` is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(MICROS_PER_DAY)).cast("int"))


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """Exact difference in hours (microseconds / 3.6e9) as double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_HOUR))


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Exact difference in days (microseconds / 8.64e10) as double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_DAY))

"""UTC calendar buckets of timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: str | Column) -> Column:
    """UTC date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_day(ts), "month")


def utc_hour(ts: str | Column) -> Column:
    """The instant truncated to its UTC hour."""
    micros = F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_HOUR) * _MICROS_PER_HOUR
    return F.timestamp_micros(micros)

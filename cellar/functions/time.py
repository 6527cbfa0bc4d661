"""UTC calendar buckets of timestamps, independent of the session time zone.

Spark's ``to_date`` and ``date_trunc`` follow ``spark.sql.session.timeZone``.
The laboratory's days, months and hours are UTC, so these helpers work on
microseconds since the epoch instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(c: str | Column) -> Column:
    """The UTC calendar date of a timestamp, as DATE."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(c)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(c: str | Column) -> Column:
    """First day of the UTC month of a timestamp, as DATE."""
    return F.trunc(utc_day(c), "month")


def utc_hour(c: str | Column) -> Column:
    """A timestamp truncated to its UTC hour, as TIMESTAMP."""
    micros = F.unix_micros(_col(c))
    return F.timestamp_micros(
        F.floor(micros / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in hours, as DOUBLE with microsecond precision."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(
        float(_MICROS_PER_HOUR))

"""Time-zone independent time columns.

Days and hours are computed from microseconds since 1970, so results do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86400 * MICROS_PER_SECOND


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_trunc(ts: Column, unit_micros: int) -> Column:
    """Timestamp truncated to a whole multiple of ``unit_micros`` since 1970."""
    m = F.unix_micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(unit_micros)))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in seconds, as double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)


def ts_nanos(ts: Column) -> Column:
    """Nanoseconds since 1970 of a timestamp, as DECIMAL(20,0)."""
    return (F.unix_micros(ts).cast("decimal(20,0)") * F.lit(1000)).cast("decimal(20,0)")

"""Time helpers for trade times given as epoch milliseconds.

Trade times are plain BIGINT milliseconds, and a few arrive in other units,
so every conversion here uses exact integer arithmetic and yields null
instead of failing when a value is out of range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def floor_ms(ms: Column, unit_ms: int) -> Column:
    """Largest multiple of ``unit_ms`` at or below ``ms`` (exact for negatives too); null when out of range."""
    return F.try_subtract(ms, F.pmod(ms, F.lit(unit_ms).cast("long")))


def ceil_ms(ms: Column, unit_ms: int) -> Column:
    """Smallest multiple of ``unit_ms`` at or above ``ms``."""
    down = floor_ms(ms, unit_ms)
    return F.when(down == ms, down).otherwise(F.try_add(down, F.lit(unit_ms).cast("long")))


def ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a TIMESTAMP; null when out of Spark's range."""
    return F.timestamp_micros(F.try_multiply(ms, F.lit(1000).cast("long")))


def utc_day(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond time; null stays null.

    Computed arithmetically, so the session time zone plays no part.
    """
    days = (floor_ms(ms, MS_PER_DAY) / F.lit(MS_PER_DAY)).cast("long")
    return F.date_from_unix_date(days.try_cast("int"))


def timestamp_ms(ts: Column) -> Column:
    """A TIMESTAMP as epoch milliseconds, the sub-millisecond part truncated."""
    return F.unix_millis(ts)


def utc_hour(ts: Column) -> Column:
    """A TIMESTAMP truncated to its UTC hour, whatever the session time zone."""
    return ms_to_timestamp(floor_ms(timestamp_ms(ts), MS_PER_HOUR))


def utc_date_of_timestamp(ts: Column) -> Column:
    """UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    return utc_day(timestamp_ms(ts))

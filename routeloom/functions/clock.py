"""Arithmetic on timestamps without a time zone.

``date_trunc``, ``date_format``, ``timestampdiff`` and ``unix_micros`` convert a ``TIMESTAMP_NTZ``
through the session time zone, which shifts timestamps that fall in a DST gap. Interval arithmetic
does not, so these helpers use it instead.
"""

from datetime import datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def duration_to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def time_literal(timestamp: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal. Plain ``lit`` would apply the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide using exact integer arithmetic, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def epoch_micros(timestamp: Column) -> Column:
    """Convert ``timestamp``, interpreted as UTC, to epoch microseconds."""
    return F.call_function("div", timestamp - F.expr(_EPOCH), F.expr(_MICROSECOND))


def epoch_millis(timestamp: Column) -> Column:
    """Convert ``timestamp``, interpreted as UTC, to epoch milliseconds, rounding down."""
    return floor_divide(epoch_micros(timestamp), 1000)


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a ``TIMESTAMP_NTZ`` in UTC."""
    return F.expr(_EPOCH) + micros * F.expr(_MICROSECOND)


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a ``TIMESTAMP_NTZ`` in UTC."""
    return from_epoch_micros(millis * 1000)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a ``TIMESTAMP`` to UTC ``TIMESTAMP_NTZ``. A cast would use the session time zone."""
    return from_epoch_micros(F.unix_micros(timestamp))


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded down."""
    return floor_divide(epoch_micros(end) - epoch_micros(start), 1000)


def floor_time(timestamp: Column, interval: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval``."""
    return timestamp - F.pmod(
        epoch_micros(timestamp), F.lit(duration_to_micros(interval))
    ) * F.expr(_MICROSECOND)


def same_day_at(timestamp: Column, time_of_day: time) -> Column:
    """Combine the date of ``timestamp`` with ``time_of_day``, truncated to the minute."""
    since_midnight = timedelta(hours=time_of_day.hour, minutes=time_of_day.minute)
    return floor_time(timestamp, timedelta(days=1)) + since_midnight

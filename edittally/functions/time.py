"""Calendar arithmetic on epoch seconds, independent of the session time zone.

Weekdays and UTC dates are computed from the day number ``floor(seconds / 86400)``
with integer arithmetic, so no timestamp formatting (which follows the session zone
and locale) is involved.  1970-01-01 was a Thursday.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Sunday first (day number 0 of this list is Sunday).
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

SECONDS_PER_DAY = 86_400


def epoch_day(seconds: Column) -> Column:
    """UTC day number (days since 1970-01-01, rounding toward minus infinity)."""
    return F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int")


def weekday_of_day(day: Column) -> Column:
    """Full English weekday name of a day number."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, (F.pmod(day + F.lit(4), F.lit(7)) + F.lit(1)).cast("int"))


def weekday_name(seconds: Column) -> Column:
    """Weekday of the UTC calendar date of ``seconds``."""
    return weekday_of_day(epoch_day(seconds))


def epoch_to_date(seconds: Column) -> Column:
    """UTC calendar date of ``seconds``."""
    return F.date_from_unix_date(epoch_day(seconds))


def epoch_to_timestamp(seconds: Column) -> Column:
    """The instant ``seconds`` after the epoch, as TIMESTAMP."""
    return F.timestamp_seconds(seconds)


def local_epoch_day(seconds: Column, tz: str) -> Column:
    """Day number of the local calendar date of ``seconds`` in zone ``tz``.

    ``from_utc_timestamp`` shifts the instant by the zone's offset at that instant
    (daylight saving included); the shifted value's seconds give the local day.
    """
    local = F.from_utc_timestamp(F.timestamp_seconds(seconds), F.lit(tz))
    return epoch_day(F.unix_seconds(local))


def wrap_int32_millis(seconds: Column) -> Column:
    """Milliseconds ``seconds * 1000`` wrapped to 32-bit two's complement.

    This reproduces an ``int * int`` overflow: the product wraps once the magnitude
    exceeds 2,147,483 seconds.  ``seconds`` must itself fit in 32 bits.
    """
    return F.pmod(seconds * F.lit(1000) + F.lit(2**31), F.lit(2**32)) - F.lit(2**31)


def utc_hour(seconds: Column) -> Column:
    """UTC hour of day, 0 to 23."""
    return (F.pmod(seconds, F.lit(SECONDS_PER_DAY)) / F.lit(3600)).cast("int")

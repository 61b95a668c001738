"""Calendar parts of epoch-millisecond timestamps.

Every expression here is pure integer arithmetic on the epoch value, so results do
not depend on the session time zone: days, weekdays and hours are UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
# Epoch values below this are seconds rather than milliseconds (10 digits, not 13).
MILLIS_FLOOR = 10**12


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_digits(ts: Column | str) -> Column:
    """Length of the decimal text of an epoch value: 13 for ms, 10 for seconds."""
    return F.length(_col(ts).cast("string"))


def is_millis(ts: Column | str) -> Column:
    """True when the epoch value is in milliseconds (at least 10^12)."""
    return _col(ts) >= F.lit(MILLIS_FLOOR)


def event_time(ts: Column | str) -> Column:
    """Instant of ``floor(ts / 1000)`` seconds after the epoch, as a timestamp."""
    return F.timestamp_seconds(F.floor(_col(ts) / F.lit(1000)))


def epoch_day(ts: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(_col(ts) / F.lit(MS_PER_DAY)).cast("int"))


def day_of_week(ts: Column | str) -> Column:
    """UTC weekday of an epoch-millisecond value, 1 = Sunday to 7 = Saturday."""
    days = F.floor(_col(ts) / F.lit(MS_PER_DAY))
    # 1970-01-01 was a Thursday, weekday 5.
    return (F.pmod(days + F.lit(4), F.lit(7)) + F.lit(1)).cast("int")


def hour_of_day(ts: Column | str) -> Column:
    """UTC hour, 0 to 23, of an epoch-millisecond value."""
    return F.pmod(F.floor(_col(ts) / F.lit(MS_PER_HOUR)), F.lit(24)).cast("int")

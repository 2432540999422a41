"""Epoch-millisecond helpers that do not depend on the session time zone.

All calendar fields are UTC and computed with integer arithmetic on the epoch
value, so results are the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
MAX_TIMESTAMP_MS = (2**63 - 1) // 1000 - MS_PER_DAY
US_PER_HOUR = 3_600_000_000
US_PER_DAY = 86_400_000_000


def floor_to(ms: Column, step_ms: int) -> Column:
    """Largest multiple of ``step_ms`` not above ``ms`` (floor, also for negatives); null if a long cannot hold it."""
    return F.try_subtract(ms, F.pmod(ms, F.lit(step_ms).cast("long")))


def utc_date_of_ms(ms: Column) -> Column:
    """UTC calendar date of an epoch-ms value; null beyond the calendar's range."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).try_cast("int"))


def utc_hour_of_ms(ms: Column) -> Column:
    """UTC hour of day (0-23) of an epoch-ms value."""
    return F.pmod(F.floor(ms / F.lit(MS_PER_HOUR)), F.lit(24)).cast("int")


def utc_clock_of_ms(ms: Column) -> Column:
    """``HH:mm:ss`` of an epoch-ms value in UTC."""
    secs = F.floor(ms / F.lit(1000))
    return F.format_string(
        "%02d:%02d:%02d",
        F.pmod(F.floor(secs / 3600), F.lit(24)),
        F.pmod(F.floor(secs / 60), F.lit(60)),
        F.pmod(secs, F.lit(60)),
    )


def ts_to_ms(ts: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP, microseconds truncated."""
    return F.floor(F.unix_micros(ts) / F.lit(1000)).cast("long")


def utc_date_of_ts(ts: Column) -> Column:
    """UTC calendar date of a TIMESTAMP."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(US_PER_DAY)).cast("int"))


def truncate_ts_to_hour(ts: Column) -> Column:
    """A TIMESTAMP truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(US_PER_HOUR)) * F.lit(US_PER_HOUR))


def ms_to_ts(ms: Column) -> Column:
    """Epoch milliseconds as a TIMESTAMP (an instant) for event-time windows.

    Null for times that a TIMESTAMP cannot hold, such as those of a clock in nanoseconds.
    """
    return F.when(F.abs(ms) < F.lit(MAX_TIMESTAMP_MS), F.timestamp_millis(ms))

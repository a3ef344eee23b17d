"""Calendar and epoch arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
# Days before or after 1970 that have a date: about 2.7 million years.
MOST_DAYS = 1_000_000_000
# Milliseconds before or after 1970 that have a timestamp, with room for a window around them.
MOST_MS = 9_223_000_000_000_000


def floor_div(a: Column, b: int) -> Column:
    """Floor division of an integral column by a positive constant."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def timestamp_from_ms(ms: Column) -> Column:
    """The timestamp of epoch milliseconds; null for times that no timestamp can hold."""
    return F.when(ms.between(-MOST_MS, MOST_MS), F.timestamp_millis(ms))


def local_day_from_ms(ms: Column, utc_offset_hours: int = 8) -> Column:
    """``yyyy-MM-dd`` date of epoch milliseconds at a fixed UTC offset (UTC+8 by default).

    Null for times too far away to have a date, such as nanoseconds read as milliseconds.
    """
    shifted = F.try_add(ms.cast("long"), F.lit(utc_offset_hours * 3_600_000).cast("long"))
    days = F.floor(shifted.cast("decimal(20,0)") / F.lit(MS_PER_DAY)).cast("long")
    known = days.between(-MOST_DAYS, MOST_DAYS)
    return F.date_from_unix_date(F.when(known, days).cast("int")).cast("string")


def local_day_from_ts(ts: Column, utc_offset_hours: int = 8) -> Column:
    """``yyyy-MM-dd`` date of a timestamp at a fixed UTC offset."""
    micros = F.unix_micros(ts)
    return local_day_from_ms(floor_div(micros, 1000), utc_offset_hours)


def bucket_start(ts: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned interval of ``size_ms`` holding timestamp ``ts``."""
    micros = F.unix_micros(ts)
    size_us = size_ms * 1000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size_us)))


def ms_bucket_start(ms: Column, size_ms: int) -> Column:
    """Start, as epoch ms, of the aligned interval of ``size_ms`` holding ``ms``."""
    return ms - F.pmod(ms, F.lit(size_ms))

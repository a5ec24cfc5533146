"""Exact timestamp arithmetic using integer microseconds since the epoch."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def floor_time(ts: Column | str, interval: Column | int) -> Column:
    """Round ``ts`` down to a multiple of ``interval`` microseconds."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(interval)))


def ceil_time(ts: Column | str, interval: int) -> Column:
    """Round ``ts`` up to a multiple of ``interval`` microseconds."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros + F.pmod(-micros, F.lit(interval)))


def floor_to_hour(ts: Column | str) -> Column:
    return floor_time(ts, HOUR)


def add_micros(ts: Column | str, micros: Column | int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / SECOND


def instant(micros: int | None) -> Column:
    """Build a timestamp literal from epoch microseconds, which avoids depending on Python's local time zone."""
    return F.timestamp_micros(F.lit(micros).cast("bigint"))

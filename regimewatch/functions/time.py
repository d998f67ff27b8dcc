"""UTC calendar buckets that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    us = F.unix_micros(ts)
    return F.date_from_unix_date(((us - F.pmod(us, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int"))


def utc_floor(ts: Column, micros: int) -> Column:
    """Timestamp truncated to a multiple of ``micros`` since the epoch."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to its UTC hour."""
    return utc_floor(ts, MICROS_PER_HOUR)


def bucket_of(ts: Column, micros: int) -> Column:
    """Index of the ``micros``-wide epoch-aligned bucket holding ``ts``."""
    us = F.unix_micros(ts)
    return ((us - F.pmod(us, F.lit(micros))) / micros).cast("long")

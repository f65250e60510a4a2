"""Date and time arithmetic in UTC, independent of the Spark session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def midnight(day: date) -> Column:
    """Return the start of a UTC day as a constant expression, which allows predicate pushdown."""
    return F.timestamp_seconds(F.lit((day - date(1970, 1, 1)).days * SECONDS_PER_DAY))


def period_index(ts: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of length ``seconds`` from the Unix epoch to the timestamp."""
    return F.floor(F.unix_seconds(ts) / seconds)


def period_start(ts: Column | str, seconds: int) -> Column:
    """Round the timestamp down to a multiple of ``seconds``."""
    return F.timestamp_seconds(period_index(ts, seconds) * seconds)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(period_index(ts, SECONDS_PER_DAY).cast("int"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` with each rounded down to whole seconds, as used for session timeouts."""
    return F.unix_seconds(end) - F.unix_seconds(start)

"""Arithmetic on epoch times: periods, dates, time zones and window ends."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_S = 3600
DAY_S = 86400


def floor_to(value: Column | str, step: Column | int) -> Column:
    """Round ``value`` down to the nearest multiple of ``step``."""
    value = _to_column(value)
    return value - F.pmod(value, F.lit(step))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Compute ``floor(value / divisor)`` in exact integer arithmetic."""
    return F.call_function("div", floor_to(value, divisor), F.lit(divisor))


def utc_date(epoch_s: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(floor_div(epoch_s, DAY_S).cast("int"))


def utc_date_of_ms(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(floor_div(epoch_ms, DAY_S * 1000).cast("int"))


def utc_hour_of_day(epoch_s: Column | str) -> Column:
    """Extract the UTC hour (0 to 23) from epoch seconds."""
    return F.pmod(floor_div(epoch_s, HOUR_S), F.lit(24)).cast("int")


def to_local_timestamp(timestamp: Column, zone: str) -> Column:
    """Convert ``timestamp`` to local time in ``zone``, as a timestamp without time zone."""
    local_us = F.unix_micros(F.from_utc_timestamp(timestamp, zone))
    return F.timestamp_add(
        "MICROSECOND", local_us, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def midnight_s(day: date) -> int:
    """Return the start of a UTC date in epoch seconds."""
    return (day - date(1970, 1, 1)).days * DAY_S


def first_window_end_ms(
    ts_s: Column | str, size_s: Column | int, slide_s: Column | int
) -> Column:
    """Return the end of the earliest sliding window that contains epoch second ``ts_s``."""
    return (floor_to(_to_column(ts_s) - size_s, slide_s) + (slide_s + size_s)) * 1000


def last_window_end_ms(
    ts_s: Column | str, size_s: Column | int, slide_s: Column | int
) -> Column:
    """Return the end of the latest sliding window that contains epoch second ``ts_s``."""
    return (floor_to(ts_s, slide_s) + size_s) * 1000


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value

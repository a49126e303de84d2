"""Time expressions. All assume the session time zone is UTC (see ``session.configure``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact shapes of an hourly series entry the matcher reads: minutes, optional
# seconds, no zone.
HOUR_ENTRY_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?$"
# Stored record times: seconds with an optional fraction, no zone.
ISO_SECONDS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"
WEATHER_KEY_PREFIX = "weather_data/"


def utc_timestamp(value) -> Column:
    """A timestamp literal for a naive UTC datetime or ISO text.

    Built from text and cast in the session zone (UTC), so it does not depend
    on the local zone of the Python process.
    """
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp")


def usable_ms(ms: Column) -> Column:
    """Epoch milliseconds that fall into the years 1 to 9999; null for all others.

    Times in micro- or nanoseconds land far beyond and would stop the whole job.
    """
    return F.when(ms.between(-62_135_596_800_000, 253_402_300_799_999), ms)


def epoch_ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a UTC timestamp, keeping the milliseconds."""
    return F.timestamp_millis(usable_ms(ms))


def epoch_ms_to_second(ms: Column) -> Column:
    """Epoch milliseconds to a UTC timestamp cut to whole seconds, toward 1970."""
    return F.timestamp_millis(usable_ms(ms - ms % 1000))


def floor_hour(t: Column) -> Column:
    return F.date_trunc("hour", t)


def day_offset(day: Column, n: int) -> Column:
    """The date ``n`` days before ``day``."""
    return F.date_sub(day, n)


def iso_event_time(ms: Column) -> Column:
    """ISO text of an epoch-millisecond time: seconds, plus six fraction digits
    only when the milliseconds are not zero (``2024-01-01T10:59:00.123000``)."""
    t = F.timestamp_millis(usable_ms(ms))
    millis = F.pmod(ms, F.lit(1000))
    fraction = F.when(
        millis != 0, F.concat(F.lit("."), F.lpad((millis * 1000).cast("string"), 6, "0"))
    ).otherwise(F.lit(""))
    return F.concat(F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss"), fraction)


def weather_key(event_id: Column, ms: Column, prefix: str = WEATHER_KEY_PREFIX) -> Column:
    """Stored-record key ``<prefix><id>_<yyyy-MM-ddTHH-mm-ss>.json``; a missing id reads ``unknown``."""
    return F.concat(
        F.lit(prefix),
        F.coalesce(event_id, F.lit("unknown")),
        F.lit("_"),
        F.date_format(F.timestamp_millis(usable_ms(ms)), "yyyy-MM-dd'T'HH-mm-ss"),
        F.lit(".json"),
    )


def parse_hour_entry(text: Column) -> Column:
    """An hourly series time (``yyyy-MM-ddTHH:mm`` with optional ``:ss``) as UTC;
    null for any other shape, including texts with a zone offset."""
    return F.when(text.rlike(HOUR_ENTRY_PATTERN), F.try_to_timestamp(text))


def parse_iso_time(text: Column) -> Column:
    """A ``yyyy-MM-ddTHH:mm:ss[.fraction]`` text as UTC; null when it has another shape."""
    return F.when(text.rlike(ISO_SECONDS_PATTERN), F.try_to_timestamp(text))


def micros_between(a: Column, b: Column) -> Column:
    """Absolute distance between two timestamps in microseconds (long)."""
    return F.abs(F.unix_micros(a) - F.unix_micros(b))


def time_bucket(t: Column, width_seconds: int) -> Column:
    """Start of the fixed-width bucket holding ``t``, aligned to 1970-01-01 00:00:00 UTC."""
    width_us = F.lit(int(width_seconds) * 1_000_000)
    us = F.unix_micros(t)
    return F.timestamp_micros(us - F.pmod(us, width_us))

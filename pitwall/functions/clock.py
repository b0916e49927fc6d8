"""Instants and UTC offsets. Nothing here depends on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_MISSING_SECONDS_PATTERN = r"(?<=T\d\d:\d\d)(?!:)"
_UTC_OFFSET_PATTERN = r"\A[+-]?(\d\d):(\d\d):(\d\d)\z"


def parse_iso_timestamp(text: Column) -> Column:
    """An ISO 8601 date and time with offset as a timestamp; null for any other text."""
    with_seconds = F.regexp_replace(text, _MISSING_SECONDS_PATTERN, ":00")
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp")
    )


def offset_seconds(text: Column) -> Column:
    """A UTC offset ``HH:MM:SS`` in seconds. A sign applies to the whole value."""
    hours, minutes, seconds = (
        F.regexp_extract(text, _UTC_OFFSET_PATTERN, part).try_cast("int")
        for part in (1, 2, 3)
    )
    return F.when(text.startswith("-"), -1).otherwise(1) * (
        hours * 3600 + minutes * 60 + seconds
    )


def utc_year(instant: Column) -> Column:
    """The year in which an instant falls in UTC."""
    return F.year(_to_local_timestamp(instant, F.lit(0)))


def truncate_to_utc_day(instant: Column) -> Column:
    """The start of the UTC day in which an instant falls."""
    microseconds = F.unix_micros(instant)
    return F.timestamp_micros(
        microseconds - F.pmod(microseconds, F.lit(24 * 3600 * 1_000_000))
    )


def format_local_time(instant: Column, offset: Column) -> Column:
    """What a clock ``offset`` seconds ahead of UTC shows, written like ``2024-03-09 17:05:00``."""
    return F.substring_index(
        _to_local_timestamp(instant, offset).cast("string"), ".", 1
    )


def _to_local_timestamp(instant: Column, offset: Column) -> Column:
    microseconds = F.unix_micros(instant) + offset.cast("bigint") * 1_000_000
    return F.timestamp_add(
        "MICROSECOND", microseconds, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )

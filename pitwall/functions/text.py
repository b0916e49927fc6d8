"""Parsers for numbers and lap times in string columns. Malformed input returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, exponent and surrounding spaces. A plain cast would also
# accept "NaN", "Infinity" and "1d".
_NUMBER_PATTERN = r" *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *"


def number(column: str) -> Column:
    """Parse a decimal number, such as ``" 3 "`` or ``"2.1e2"``, as a double."""
    return F.when(
        _matches_fully(column, _NUMBER_PATTERN), F.col(column).try_cast("double")
    )


def parse_bigint(column: str) -> Column:
    """Parse an integer with optional sign and surrounding spaces as a bigint. Overflow returns null."""
    return F.when(
        _matches_fully(column, r" *[+-]?\d+ *"), F.col(column).try_cast("bigint")
    )


def parse_unsigned_int(column: str) -> Column:
    """Parse a string consisting only of one to nine digits as an int."""
    return F.when(_matches_fully(column, r"\d{1,9}"), F.col(column).try_cast("int"))


def parse_lap_seconds(column: str) -> Column:
    """Parse a ``minutes:seconds`` lap time, such as ``"1:25.664"``, into seconds."""
    minutes = F.substring_index(column, ":", 1).try_cast("double")
    seconds = F.substring_index(column, ":", -1).try_cast("double")
    return F.when(
        _matches_fully(column, f"{_NUMBER_PATTERN}:{_NUMBER_PATTERN}"),
        minutes * 60 + seconds,
    )


def _matches_fully(column: str, pattern: str) -> Column:
    return F.col(column).rlike(rf"\A{pattern}\z")

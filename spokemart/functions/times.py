"""Parsing of the feeds' mixed timestamp formats, and UTC calendar arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokemart.functions.columns import ColumnOrName, first_match, remembered
from spokemart.functions.numbers import DECIMAL_PATTERN

HOUR_S = 3_600
DAY_S = 24 * HOUR_S
SECOND_US = 1_000_000
HOUR_US = HOUR_S * SECOND_US
DAY_US = DAY_S * SECOND_US

# Some feeds end their timestamps with both an offset and a Z.
DUPLICATE_UTC_SUFFIX = "+00:00Z"
# Epoch values at or above this threshold are milliseconds; lower values are seconds.
EPOCH_MILLIS_THRESHOLD = 100_000_000_000

# Epoch seconds for the first second of year 1 and the last second of year 9999.
_FIRST_S = -62_135_596_800
_LAST_S = 253_402_300_799

_YEAR = r"(?!0000)\d{4}"
_DATE = rf"{_YEAR}-\d\d-\d\d"
_CLOCK = r"\d\d:\d\d:\d\d"
_DATE_TIME = rf"{_DATE}[T ]{_CLOCK}(\.\d++)?"
_ZONE = r" ?([+-]\d\d(:?\d\d)?|[A-Z][A-Za-z/_]{2,})"
_DAY_FIRST = rf"(\d\d)/(\d\d)/({_YEAR}) ({_CLOCK})"


@remembered
def instant(text: ColumnOrName) -> Column:
    """Parse an ISO 8601, `dd/MM/yyyy HH:mm:ss` or epoch string with microsecond precision.

    The time zone defaults to UTC. Other formats, invalid dates and years outside 1 to 9999 return
    null. The format is detected first, because a plain cast would read `86400` as a year and give
    `13:30` today's date. Common formats are tried first and need no range check.
    """
    value = F.trim(text)
    without_zone = F.substring_index(F.substring_index(value, "+", 1), "Z", 1)
    epoch = value.try_cast("bigint")
    parsed_by_pattern = {
        rf"{_DATE_TIME}(\+00:00)?Z?": _parse_utc(without_zone),
        r"\d{1,11}": F.timestamp_seconds(epoch),
        r"[1-9]\d{11,13}": F.timestamp_millis(epoch),
        _DAY_FIRST: _parse_utc(F.regexp_replace(value, _DAY_FIRST, "$3-$2-$1 $4")),
        _DATE_TIME + _ZONE: _null_if_out_of_range(value.try_cast("timestamp")),
        _DATE: _parse_utc(value, missing=" 00:00:00"),
        rf"{_DATE}[T ]\d\d:\d\d": _parse_utc(value, missing=":00"),
        rf"{DECIMAL_PATTERN}([eE][+-]?\d{{1,3}})?": _null_if_out_of_range(
            _from_epoch(_parse_decimal(value))
        ),
    }
    return first_match(
        (value.rlike(rf"^{pattern}\z"), parsed)
        for pattern, parsed in parsed_by_pattern.items()
    )


def classify_timestamp_format(text: ColumnOrName, parsed: ColumnOrName) -> Column:
    """Return the format `instant` used to parse `text` into `parsed`, or the failure reason."""
    value = F.trim(text)
    return (
        F.when(F.isnull(text), "missing")
        .when(F.isnull(parsed), "unreadable")
        .when(value.rlike(f"^{_DATE}"), "iso")
        .when(value.contains("/"), "day_first")
        .when(_parse_decimal(value) >= EPOCH_MILLIS_THRESHOLD, "epoch_ms")
        .otherwise("epoch_s")
    )


def period_number(timestamp: ColumnOrName, period_s: int, offset_s: int = 0) -> Column:
    """Return the number of whole periods from the Unix epoch to the timestamp plus `offset_s`."""
    return F.floor((F.unix_seconds(timestamp) + offset_s) / period_s)


def date_from_epoch_day(epoch_day: Column) -> Column:
    """Convert a number of days since 1970-01-01 to a date."""
    return F.date_from_unix_date(epoch_day.cast("int"))


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_epoch_day(period_number(timestamp, DAY_S))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(period_number(timestamp, HOUR_S) * HOUR_S)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / SECOND_US


def _parse_decimal(text: Column) -> Column:
    """Parse an epoch value as a decimal, because scaling a double can be off by a microsecond."""
    return text.try_cast("decimal(30, 15)")


def _from_epoch(epoch: Column) -> Column:
    unit_us = (
        F.when(epoch >= EPOCH_MILLIS_THRESHOLD, 1_000)
        .otherwise(SECOND_US)
        .cast("decimal(7)")
    )
    return F.timestamp_micros((epoch * unit_us).try_cast("bigint"))


def _parse_utc(text: Column, missing: str = "") -> Column:
    return F.concat(text, F.lit(f"{missing}Z")).try_cast("timestamp")


def _null_if_out_of_range(timestamp: Column) -> Column:
    return F.when(F.unix_seconds(timestamp).between(_FIRST_S, _LAST_S), timestamp)

"""Parse, truncate and format dates and timestamps, always in UTC."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# ISO 8601 regex fragments for validating input, since Spark's casts also accept strings like "2024-1-5" or "12:30".
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_DATETIME_TO_MINUTE = rf"{_DATE}[T ]\d\d:\d\d"
_DATETIME_TO_SECOND = rf"{_DATETIME_TO_MINUTE}:\d\d(?:\.\d+)?"
_OFFSET = r"[+-]\d\d(?::?\d\d)?"
# The ISO 8601 basic format omits separators. Both basic and extended formats allow a comma before fractional seconds.
_ALTERNATE_TIMESTAMP_PATTERNS = (
    rf"(?!0000)(\d{{4}})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)([.,]\d+)?(?:Z|({_OFFSET}))?",
    rf"(?!0000)(\d{{4}})-(\d\d)-(\d\d)[T ](\d\d):(\d\d):(\d\d)(,\d+)(?:Z|({_OFFSET}))?",
)


def utc(
    year: int, month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0
) -> datetime:
    """Build a timezone-aware UTC datetime."""
    return datetime(year, month, day, hour, minute, second, tzinfo=UTC)


def parse_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null if it is invalid."""
    return F.when(_full_match(text, _DATE), text.try_cast("date"))


def parse_minute(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-ddTHH:mm`` string as ``timestamp_ntz``, returning null if it is invalid."""
    return F.when(
        _full_match(text, rf"{_DATE}T\d\d:\d\d"), text.try_cast("timestamp_ntz")
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no time zone."""
    normalized = (
        F.when(_full_match(text, _DATETIME_TO_SECOND), F.concat(text, F.lit("Z")))
        .when(_full_match(text, f"{_DATETIME_TO_SECOND}(?:Z|{_OFFSET})"), text)
        .when(
            _full_match(text, f"{_DATETIME_TO_MINUTE}(?:Z|{_OFFSET})?"),
            F.regexp_replace(text, f"({_DATETIME_TO_MINUTE})Z?", "$1:00UTC"),
        )
        .when(_full_match(text, _DATE), F.concat(text, F.lit("T00:00:00Z")))
    )
    for pattern in _ALTERNATE_TIMESTAMP_PATTERNS:
        reformatted = F.translate(
            F.regexp_replace(text, pattern, "$1-$2-$3T$4:$5:$6$7UTC$8"), ",", "."
        )
        normalized = normalized.when(_full_match(text, pattern), reformatted)
    return normalized.try_cast("timestamp")


def parse_rfc3339(text: Column) -> Column:
    """Parse an RFC 3339 timestamp. Unlike ISO 8601, the format requires seconds and a time zone."""
    normalized = F.translate(text, "tz", "TZ")
    return F.when(
        _full_match(normalized, rf"{_DATETIME_TO_SECOND}(?:Z|[+-]\d\d:\d\d)"),
        normalized.try_cast("timestamp"),
    )


def format_event_time(instant: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, truncating fractional seconds."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return (epoch + F.unix_seconds(instant).cast("interval second")).cast("string")


def period_number(instant: Column, seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(instant) / seconds)


def period_start(instant: Column, seconds: int) -> Column:
    """Truncate a timestamp to the start of its fixed-length period."""
    return F.timestamp_seconds(period_number(instant, seconds) * seconds)


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(instant, DAY).cast("int"))


def month_label(date: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring_index(date.cast("string"), "-", 2)


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in whole seconds, rounded toward negative infinity."""
    return F.unix_seconds(F.timestamp_micros(F.unix_micros(end) - F.unix_micros(start)))


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")

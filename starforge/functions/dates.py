"""Date and `timestamp_ntz` helpers. All results are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions.text import extract_digits

COMPACT_TIMESTAMP_PATTERN = (
    r"^(?!0000)(\d{4})(\d{2})(\d{2})([01]\d|2[0-3])([0-5]\d)([0-5]\d)\z"
)


def date_series(start_date: Column, end_date: Column) -> Column:
    """Return all dates in the inclusive range, or null if a bound is null or the range is reversed."""
    return F.when(start_date <= end_date, F.sequence(start_date, end_date))


def sunday_week_of_year(date_col: Column | str) -> Column:
    """Return the Sunday-based week number (0 to 53). Dates before the year's first Sunday are in week 0."""
    return F.floor((F.dayofyear(date_col) + 7 - F.dayofweek(date_col)) / 7)


def week_ending_on(date_col: Column | str) -> Column:
    """Return the Sunday that ends the Monday-based week containing `date_col`."""
    return F.date_add(F.trunc(date_col, "week"), 6)


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a `timestamp_ntz` literal, converting timezone-aware datetimes to UTC."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_utc_timestamp_ntz(timestamp: Column | str) -> Column:
    """Convert a timezone-aware timestamp to `timestamp_ntz` in UTC."""
    epoch = timestamp_ntz_literal(datetime(1970, 1, 1))
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def format_compact_timestamp(timestamp: Column) -> Column:
    """Format a `timestamp_ntz` as `yyyyMMddHHmmss`.

    Avoids `date_format`, which converts through the session time zone and shifts times in a DST gap.
    """
    return F.substring(extract_digits(timestamp.cast("string")), 1, 14)


def parse_compact_timestamp(text: Column) -> Column:
    """Parse `yyyyMMddHHmmss` as `timestamp_ntz`, returning null for invalid timestamps."""
    formatted = F.regexp_replace(text, COMPACT_TIMESTAMP_PATTERN, "$1-$2-$3 $4:$5:$6")
    return F.when(
        text.rlike(COMPACT_TIMESTAMP_PATTERN), formatted.try_cast("timestamp_ntz")
    )

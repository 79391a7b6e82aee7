"""Date string parsing, local time conversion and ISO formats for exports and requests."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    convert_timezone,
    lit,
    regexp_substr,
    rpad,
    substring,
    translate,
    when,
)

from fitsync.functions import ColumnOrName, column

LOCAL_ZONE = "Europe/Rome"

# Sentinel values the database uses for missing dates.
ZERO_DATES = ("0000-00-00", "0000-00-00 00:00:00")

# CSV and JSON output formats for date and timestamp columns: ISO 8601 with milliseconds.
ISO_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "dateFormat": "yyyy-MM-dd'T00:00:00.000Z'",
}

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME_PATTERN = (
    rf"[ T]{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d+)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?"
)


def is_zero_date(value: ColumnOrName) -> Column:
    return column(value).cast("string").isin(*ZERO_DATES)


def nullify_zero_date(value: ColumnOrName) -> Column:
    """Replace zero dates with null. Other values, even empty or invalid strings, are unchanged."""
    return when(~is_zero_date(value), column(value))


def parse_strict_date(text: ColumnOrName) -> Column:
    """Parse a valid date formatted exactly as ``yyyy-MM-dd``; return null otherwise."""
    return regexp_substr(text, lit(rf"\A{_DATE_PATTERN}\z")).try_cast("date")


def parse_utc_date(text: ColumnOrName) -> Column:
    """Parse an ISO date, or timestamp with optional offset, to a UTC date; null if invalid."""
    iso_text = regexp_substr(text, lit(rf"\A{_DATE_PATTERN}(?:{_TIME_PATTERN})?\z"))
    midnight = substring(iso_text, 1, 10).try_cast("date").cast("timestamp_ntz")
    time_of_day = regexp_substr(text, lit(_HOUR_MINUTE_PATTERN))
    offset = regexp_substr(text, lit(rf"[+-]{_HOUR_MINUTE_PATTERN}\z"))
    return (midnight + _parse_interval(time_of_day) - _parse_interval(offset)).cast(
        "date"
    )


def to_local_time(timestamp: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Convert a UTC timestamp to local time in ``zone``, accounting for daylight saving time."""
    return convert_timezone(lit("UTC"), lit(zone), timestamp)


def to_local_date(timestamp: ColumnOrName) -> Column:
    return to_local_time(timestamp).cast("date")


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp like ``2025-03-09T14:30:00.000Z``, truncated to milliseconds.

    ``date_format`` would convert through the session time zone and shift times in its DST gap.
    """
    text = column(timestamp).cast("string")
    whole_seconds = translate(substring(text, 1, 19), " ", "T")
    return concat(
        whole_seconds, lit("."), rpad(substring(text, 21, 3), 3, "0"), lit("Z")
    )


def _parse_interval(hours_and_minutes: Column) -> Column:
    return coalesce(hours_and_minutes, lit("00:00")).cast("interval hour to minute")

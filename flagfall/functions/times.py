"""Parse and format trip times and ingestion timestamps, always in UTC.

Trip times must match `yyyy-MM-dd HH:mm:ss` exactly. Ingestion timestamps are ISO-8601 strings with
an offset or `Z`.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    current_timestamp,
    date_from_unix_date,
    format_string,
    lit,
    pmod,
    substring,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

from flagfall.functions.columns import ColumnOrName, as_column
from flagfall.functions.numbers import floor_div

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

_YEAR_PATTERN = r"(?!0000)\d{4}"
_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"
_TIME_OF_DAY_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_TRIP_TIME_PATTERN = rf"\A{_DATE_PATTERN} {_TIME_OF_DAY_PATTERN}\z"
_DISPLAY_TIME_PATTERN = (
    rf"\A\d\d/\d\d/{_YEAR_PATTERN} (?:0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M\z"
)
_ISO_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}T{_TIME_OF_DAY_PATTERN}(?:\.\d{{1,6}})?(?:Z|[+-]\d\d:\d\d)\z"
)
_DATE_PREFIX_PATTERN = rf"\A{_DATE_PATTERN}(?:[T ]|\z)"


def to_time(text: ColumnOrName) -> Column:
    """Parse a trip time as a UTC timestamp, returning null for other formats or invalid dates."""
    text = as_column(text)
    return when(
        text.rlike(_TRIP_TIME_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )


def to_displayed_time(text: ColumnOrName) -> Column:
    """Like `to_time`, but the 12-hour form '01/31/2024 07:15:00 PM' is read too."""
    text = as_column(text)
    parsed_12h = try_to_timestamp(concat(text, lit("Z")), lit("MM/dd/yyyy hh:mm:ss aX"))
    return when(text.rlike(_DISPLAY_TIME_PATTERN), parsed_12h).otherwise(to_time(text))


def parse_trip_date(text: ColumnOrName) -> Column:
    """Parse the date of a trip time, returning null whenever `to_time` does."""
    return _parse_date_if_matches(as_column(text), _TRIP_TIME_PATTERN)


def stamp_instant(stamp: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp and apply its offset, returning null if it is invalid."""
    stamp = as_column(stamp)
    return when(stamp.rlike(_ISO_TIMESTAMP_PATTERN), stamp.try_cast("timestamp"))


def stamp_date(stamp: ColumnOrName) -> Column:
    """Parse a timestamp's date prefix, ignoring time and offset. Return null if it has none."""
    return _parse_date_if_matches(as_column(stamp), _DATE_PREFIX_PATTERN)


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ISO-8601 in UTC, e.g. '2024-01-05T07:32:58.255780+00:00'."""
    second_of_hour = pmod(unix_seconds(timestamp), HOUR_SECONDS)
    formatted = format_string(
        "%sT%02d:%02d:%02d.%06d+00:00",
        utc_date(timestamp).cast("string"),
        utc_hour(timestamp),
        floor_div(second_of_hour, 60),
        second_of_hour % 60,
        pmod(unix_micros(timestamp), 1_000_000),
    )
    return when(as_column(timestamp).isNotNull(), formatted)


def ensure_timezone(dt: datetime) -> datetime:
    """Return a timezone-aware datetime, treating naive input as UTC."""
    return dt if dt.tzinfo else dt.replace(tzinfo=UTC)


def fixed_or_current_timestamp(fixed_time: datetime | None) -> Column:
    """Return `fixed_time` (UTC if naive), defaulting to the query or batch start time."""
    return (
        current_timestamp() if fixed_time is None else lit(ensure_timezone(fixed_time))
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor_div(unix_seconds(timestamp), DAY_SECONDS).cast("int")
    )


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (pmod(unix_seconds(timestamp), DAY_SECONDS) / HOUR_SECONDS).cast("int")


def _parse_date_if_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(pattern), substring(text, 1, 10).try_cast("date"))

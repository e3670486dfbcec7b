"""Parse and format the service's dates and timestamps independently of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    replace,
    substring_index,
    timestamp_add,
    unix_micros,
    when,
)

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
_UTC_OFFSET_PATTERN = r"(Z|[+-][0-9]{2}:?[0-9]{2})"


def parse_instant(text: Column) -> Column:
    """Parse ``YYYY-MM-DDThh:mm:ss[.ffffff]`` plus ``Z`` or a UTC offset as a timestamp, or null if invalid.

    The regex rejects input that Spark's lenient cast would accept, such as a missing offset or
    surrounding whitespace. The cast then rejects out-of-range dates, times and offsets.
    """
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"),
        text.try_cast("timestamp"),
    )


def parse_date(text: Column) -> Column:
    """Parse a strict ``YYYY-MM-DD`` string as a date, or null if invalid."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def to_utc_timestamp_ntz(instant: Column) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(instant), epoch)


def format_instant(instant: Column) -> Column:
    """Format a timestamp as a UTC string for range predicates, truncated to whole seconds.

    ``date_format`` is avoided because it converts through the session time zone, which
    shifts times that fall into that zone's daylight-saving gap.
    """
    whole_seconds = substring_index(
        to_utc_timestamp_ntz(instant).cast("string"), ".", 1
    )
    return concat(replace(whole_seconds, lit(" "), lit("T")), lit(".000Z"))


def format_date(day: Column) -> Column:
    """Format a date as midnight UTC, in the same format as :func:`format_instant`."""
    return concat(day.cast("string"), lit("T00:00:00.000Z"))

"""Strict date parsing and calendar arithmetic, independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapweave.functions.text import is_full_match

DATE_PATTERN = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
TIMESTAMP_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
MICROSECOND = timedelta(microseconds=1)
EPOCH = datetime(1970, 1, 1)


def date_literal(value: date) -> Column:
    """Create a date literal. Works for any year."""
    return F.lit(value.isoformat()).cast("date")


def timestamp_literal(value: datetime) -> Column:
    """Create a timestamp literal without a time zone (`timestamp_ntz`)."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def parse_date(text: Column) -> Column:
    """Parse a year-month-day string as a date (year 1 or later), returning null if invalid.

    A plain cast would also accept surrounding whitespace, signs, times and partial dates.
    """
    return F.when(is_full_match(text, f"(?!0000){DATE_PATTERN}"), text.try_cast("date"))


def parse_moment(text: Column) -> Column:
    """Parse a `yyyy-MM-dd HH:mm:ss` string as `timestamp_ntz`, returning null if invalid."""
    return F.when(
        is_full_match(text, f"(?!0000){TIMESTAMP_PATTERN}"),
        text.try_cast("timestamp_ntz"),
    )


def iso_weekday(value: Column | str) -> Column:
    """Return the ISO weekday of a date or timestamp (Monday = 1, Sunday = 7)."""
    return F.weekday(value) + 1


def iso_weekday_of_text(text: Column) -> Column:
    """Return the ISO weekday of the date in a string's first ten characters, or null if invalid."""
    return iso_weekday(parse_date(F.substring(text, 1, len("yyyy-MM-dd"))))


def week_start(value: Column | str) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return F.trunc(value, "week")


def month_start(value: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(value, "month")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    parts = (extract(timestamp) for extract in (F.year, F.month, F.dayofmonth, F.hour))
    return F.make_timestamp_ntz(*parts, F.lit(0), F.lit(0))


def elapsed_units(
    timestamp: Column, unit: timedelta, since: datetime = datetime.min
) -> Column:
    """Count the whole units from `since` to `timestamp`, ignoring daylight saving time."""
    return F.call_function("div", timestamp - timestamp_literal(since), F.lit(unit))


def timestamp_from_micros(micros: Column) -> Column:
    """Convert the result of `elapsed_units(timestamp, MICROSECOND)` back to a timestamp."""
    return timestamp_literal(datetime.min) + F.lit(MICROSECOND) * micros


def as_utc_instant(timestamp: Column) -> Column:
    """Interpret a local timestamp as UTC, since watermarks do not accept `timestamp_ntz`."""
    return F.timestamp_micros(elapsed_units(timestamp, MICROSECOND, since=EPOCH))

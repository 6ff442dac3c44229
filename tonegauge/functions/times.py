"""Post timestamp helpers. All functions use UTC, regardless of the session time zone and parser policy."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    date_sub,
    floor,
    format_string,
    instr,
    lit,
    ltrim,
    pmod,
    substring,
    substring_index,
    timestamp_seconds,
    try_make_timestamp,
    unix_date,
    unix_seconds,
    weekday,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Matches a leading month/day/year hour:minute. The year must have two digits or be 1900 or later.
_POST_TIME_PATTERN = r"\A *\d\d?/\d\d?/(?:19|[2-9]\d)?\d\d \d\d?:\d\d?(?!\d)"


def parse_post_time(raw: Column, century_pivot: int = 69) -> Column:
    """Parse a timestamp like `2/24/24 9:05`, ignoring anything after the minute. Returns null if invalid.

    Two-digit years at or above `century_pivot` map to the 1900s, and lower ones to the 2000s.
    """
    text = ltrim(raw)

    def parse_int_before(separator: str, occurrence: int, after: str) -> Column:
        return substring_index(
            substring_index(text, separator, occurrence), after, -1
        ).try_cast("int")

    month = parse_int_before("/", 1, after="/")
    day = parse_int_before("/", 2, after="/")
    year = parse_int_before(" ", 1, after="/")
    hour = parse_int_before(":", 1, after=" ")
    minute = coalesce(
        *(
            substring(text, instr(text, ":") + 1, width).try_cast("int")
            for width in (2, 1)
        )
    )
    century = when(year < century_pivot, 2000).when(year < 100, 1900).otherwise(0)
    timestamp = try_make_timestamp(
        year + century, month, day, hour, minute, lit(0), lit("Z")
    )
    return when(raw.rlike(_POST_TIME_PATTERN), timestamp)


def is_valid_post_time(raw: Column) -> Column:
    """Check whether `parse_post_time` can parse the value. Never returns null."""
    return parse_post_time(raw).isNotNull()


def format_post_time(timestamp: Column) -> Column:
    """Format a timestamp in the raw post format, e.g. `3/5/24 07:04`."""
    day = extract_date(timestamp)
    minute = pmod(_periods_since_epoch(timestamp, MINUTE), lit(60))
    return format_string(
        "%d/%d/%02d %02d:%02d",
        F.month(day),
        F.day(day),
        F.year(day) % 100,
        extract_hour(timestamp),
        minute,
    )


def _periods_since_epoch(timestamp: Column, period_seconds: int) -> Column:
    return floor(unix_seconds(timestamp) / period_seconds)


def extract_date(timestamp: Column) -> Column:
    """Return the calendar date of a timestamp."""
    return date_from_unix_date(_periods_since_epoch(timestamp, DAY).cast("int"))


def hours_since_epoch(timestamp: Column) -> Column:
    """Return whole hours since the Unix epoch, for use in hourly window range frames."""
    return _periods_since_epoch(timestamp, HOUR)


def extract_hour(timestamp: Column) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return pmod(hours_since_epoch(timestamp), lit(24)).cast("int")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_seconds(hours_since_epoch(timestamp) * HOUR)


def week_start(timestamp: Column) -> Column:
    """Return the date of the Monday on or before the timestamp."""
    day = extract_date(timestamp)
    return date_sub(day, weekday(day))


def replace_date(timestamp: Column, new_date: date) -> Column:
    """Replace the date of a timestamp, preserving the time of day."""
    midnight = unix_date(lit(new_date)).cast("bigint") * DAY
    return timestamp_seconds(midnight + pmod(unix_seconds(timestamp), lit(DAY)))

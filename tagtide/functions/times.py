"""Helpers for post timestamps and report dates.

Days, weeks and hours are in UTC unless a time zone is given, regardless of the session time zone.
"""

import re
from datetime import UTC, date, datetime, tzinfo
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    timestamp_seconds,
    trunc,
    try_to_date,
    try_to_timestamp,
    unix_seconds,
    when,
)

HOUR_SECONDS = 3600
DAY_SECONDS = 86400

# Format of created_at, e.g. "Tue Jan 02 03:04:05 +0900 2024".
_CREATED_AT_PATTERN = r"\A(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4}\z"
_CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"

# Format of report dates: month/day/year, leading zeros optional.
_REPORT_DATE_PATTERN = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"


def parse_post_time(column: str = "created_at") -> Column:
    """Parse a column in the `created_at` format as a timestamp; null if it is malformed or not a valid time.

    The weekday is redundant and is not validated against the date.
    """
    text = col(column)
    return when(
        text.rlike(_CREATED_AT_PATTERN),
        try_to_timestamp(text.substr(5, 26), lit(_CREATED_AT_FORMAT)),
    )


def day_of(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY_SECONDS).cast("int"))


def week_of(timestamp: Column | str) -> Column:
    """Return the Monday that starts a timestamp's UTC week."""
    return trunc(day_of(timestamp), "week")


def hour_of(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / HOUR_SECONDS) * HOUR_SECONDS
    )


def start_of_day(day: date, time_zone: str = "UTC") -> Column:
    """Return the timestamp at which a day starts in the given time zone."""
    return _timestamp_literal(
        datetime(day.year, day.month, day.day, tzinfo=parse_zone(time_zone))
    )


def end_of_day(day: date, time_zone: str = "UTC") -> Column:
    """Return 23:59:59 on a day in the given time zone, using the later occurrence if DST makes it ambiguous."""
    return _timestamp_literal(
        datetime(
            day.year,
            day.month,
            day.day,
            23,
            59,
            59,
            tzinfo=parse_zone(time_zone),
            fold=1,
        )
    )


def _timestamp_literal(dt: datetime) -> Column:
    return timestamp_seconds(lit(int(dt.timestamp())))


def parse_report_date(column: str) -> Column:
    """Parse a month/day/year column as a date; null if it is malformed or not a valid date."""
    text = col(column)
    return when(
        text.rlike(rf"\A{_REPORT_DATE_PATTERN}\z"), try_to_date(text, "M/d/yyyy")
    )


def parse_date(value: date | str) -> date:
    """Parse a month/day/year argument, raising ValueError if it is missing or malformed."""
    if isinstance(value, date):
        return date(value.year, value.month, value.day)
    match = (
        re.fullmatch(_REPORT_DATE_PATTERN, value) if isinstance(value, str) else None
    )
    if match is None:
        raise ValueError(
            f"Expected a date written month/day/year, such as 01/31/2024, but got {value!r}"
        )
    month, day, year = map(int, match.groups())
    try:
        return date(year, month, day)
    except ValueError as error:
        raise ValueError(f"{value!r} is not a real date: {error}") from None


def parse_zone(name: str) -> tzinfo:
    """Read a time zone's name, such as Europe/Berlin, raising ValueError if there is no such zone."""
    try:
        return UTC if name == "UTC" else ZoneInfo(name)
    except (ZoneInfoNotFoundError, ValueError, OSError):
        raise ValueError(f"There is no time zone {name!r}") from None

"""Date and time helpers that use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    pmod,
    timestamp_seconds,
    unix_seconds,
    weekday,
)

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400


def utc_hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, _SECONDS_PER_HOUR))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(timestamp: Column) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    day = utc_date(timestamp)
    return date_sub(day, weekday(day))

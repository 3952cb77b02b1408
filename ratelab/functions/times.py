"""Date and timestamp expressions, independent of the session and system time zones."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    timestamp_add,
    timestamp_seconds,
    translate,
    unix_micros,
    unix_seconds,
    when,
)

from ratelab import defaults

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# 9999-12-31 23:59:59 UTC. Larger values are either milliseconds or invalid.
MAX_EPOCH_SECONDS = 253_402_300_799


def is_valid_epoch(seconds: Column) -> Column:
    return seconds.between(0, MAX_EPOCH_SECONDS)


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if outside the years 1970 to 9999."""
    return when(is_valid_epoch(seconds), timestamp_seconds(seconds))


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index, counted from the epoch, of the fixed-length period containing the timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        period_number(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def local_day(timestamp: Column | str, zone: str = defaults.TIME_ZONE) -> Column:
    """Return the timestamp's calendar date in ``zone``."""
    return utc_day(timestamp if zone == "UTC" else from_utc_timestamp(timestamp, zone))


def snapshot_label(timestamp: Column | str, zone: str = defaults.TIME_ZONE) -> Column:
    """Format the timestamp as local time in ``zone``, in the form ``2024-03-05/17-04-09``."""
    seconds = unix_seconds(from_utc_timestamp(timestamp, zone))
    local_time = timestamp_add(
        "SECOND", seconds, lit("1970-01-01").cast("timestamp_ntz")
    )
    return translate(local_time.cast("string"), " :", "/-")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, rounded down."""
    return floor((unix_micros(end) - unix_micros(start)) / 1_000_000)

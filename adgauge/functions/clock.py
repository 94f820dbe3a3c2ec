"""UTC date and time helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    timestamp_millis,
    try_subtract,
    unix_millis,
    unix_seconds,
)

from adgauge.functions.numeric import ColumnOrName, floor_div

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
DAY_SECONDS = DAY_MS // SECOND_MS
MICROS_PER_MS = 1000


def epoch_ms_to_date(epoch_ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor_div(epoch_ms, DAY_MS).cast("int"))


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to a UTC date."""
    return epoch_ms_to_date(unix_millis(timestamp))


def floor_timestamp(timestamp: ColumnOrName, period_ms: int) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period."""
    epoch_ms = unix_millis(timestamp)
    return timestamp_millis(epoch_ms - pmod(epoch_ms, period_ms))


def format_time_of_day(timestamp: ColumnOrName) -> Column:
    """Format a timestamp's UTC time of day as `HH:mm:ss`."""
    seconds = pmod(unix_seconds(timestamp), DAY_SECONDS)
    return format_string(
        "%02d:%02d:%02d", floor(seconds / 3600), floor(seconds / 60) % 60, seconds % 60
    )


def within(earlier: ColumnOrName, later: ColumnOrName, max_gap: int) -> Column:
    """Check that `later - earlier <= max_gap` for integer times; false on null or overflow."""
    return coalesce(try_subtract(later, earlier) <= max_gap, lit(False))

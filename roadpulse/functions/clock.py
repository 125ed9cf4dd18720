"""UTC date and time helpers. They use epoch arithmetic, so results do not depend on the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_seconds,
    weekday,
)

MINUTE_S = 60
HOUR_S = 3_600
DAY_S = 86_400
WEEK_S = 7 * DAY_S

# Default window size for the speed series and allowed lateness for streaming jobs.
WINDOW_MINUTES = 5
WINDOW_S = WINDOW_MINUTES * MINUTE_S
MAX_DELAY_S = 60

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def as_utc(timestamp: datetime | str) -> datetime:
    """Convert a datetime or ISO 8601 string to a UTC datetime. Naive values are assumed to be UTC."""
    if isinstance(timestamp, str):
        timestamp = datetime.fromisoformat(timestamp)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def timestamp_literal(timestamp: datetime | str) -> Column:
    """Build a timestamp literal, normalizing the input with :func:`as_utc`."""
    return timestamp_micros(
        lit((as_utc(timestamp) - _EPOCH) // timedelta(microseconds=1))
    )


def floor_to(value: Column, step: int | Column) -> Column:
    """Round the integer ``value`` down (toward negative infinity) to a multiple of ``step``."""
    return value - pmod(value, lit(step))


def window_end_ms(ts_ms: Column, minutes: int | Column = WINDOW_MINUTES) -> Column:
    """Return the exclusive end of the epoch-aligned tumbling window containing ``ts_ms``."""
    size_ms = minutes * MINUTE_S * 1000
    return floor_to(ts_ms, size_ms) + size_ms


def add_seconds(timestamp: Column, seconds: int | Column) -> Column:
    """Add elapsed seconds to a timestamp, dropping any fractional seconds."""
    return timestamp_seconds(unix_seconds(timestamp) + seconds)


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return timestamp_seconds(floor_to(unix_seconds(timestamp), HOUR_S))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY_S).cast("int"))


def slot_of_day(timestamp: Column, slot_s: int) -> Column:
    """Return the zero-based index of the timestamp's ``slot_s``-second slot within the UTC day."""
    return (pmod(unix_seconds(timestamp), lit(DAY_S)) / slot_s).cast("int")


def hour_of_day(timestamp: Column) -> Column:
    """Return the UTC hour of a timestamp (0 to 23)."""
    return slot_of_day(timestamp, HOUR_S)


def is_weekend(timestamp: Column) -> Column:
    """Check whether a timestamp falls on a Saturday or Sunday in UTC."""
    return weekday(utc_date(timestamp)) >= 5


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp for index documents, e.g. ``2025-03-17T08:15:00+0000``."""
    epoch_s = unix_seconds(timestamp)
    parts = (
        hour_of_day(timestamp),
        slot_of_day(timestamp, MINUTE_S) % 60,
        pmod(epoch_s, lit(MINUTE_S)),
    )
    time_of_day = concat_ws(":", *[lpad(part.cast("string"), 2, "0") for part in parts])
    return concat(
        utc_date(timestamp).cast("string"), lit("T"), time_of_day, lit("+0000")
    )

"""Date and timestamp helpers that do not depend on the session time zone or fail on invalid values."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    date_sub,
    expr,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_micros,
    timestamp_millis,
    try_subtract,
    unix_micros,
    weekday,
    when,
)

from clickloom.functions.values import nearest_integer

# Durations in microseconds, the unit of the export's event timestamps.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Inclusive bounds of the years 1 to 9999, in epoch microseconds.
FIRST_MICROS = -62_135_596_800_000_000
LAST_MICROS = 253_402_300_799_999_999

PACIFIC = "America/Los_Angeles"


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp; null outside the years 1 to 9999."""
    return when(micros.between(FIRST_MICROS, LAST_MICROS), timestamp_micros(micros))


def from_millis(millis: Column) -> Column:
    """Convert browser epoch milliseconds to a timestamp, rounding half away from zero; null outside years 1 to 9999."""
    rounded_millis = when(millis < 0, -1).otherwise(1) * nearest_integer(
        F.abs(millis.cast("double"))
    )
    return when(
        rounded_millis.between(FIRST_MICROS // 1000, LAST_MICROS // 1000),
        timestamp_millis(rounded_millis),
    )


def seconds_between(start_micros: Column | str, end_micros: Column | str) -> Column:
    """Return the fractional seconds between two epoch microsecond values, or null on overflow."""
    return try_subtract(end_micros, start_micros) / SECOND


def _epoch_day(timestamp: Column | str) -> Column:
    micros = unix_micros(timestamp)
    return call_function("div", micros - pmod(micros, lit(DAY)), lit(DAY))


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(_epoch_day(timestamp).cast("int"))


def utc_midnight(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC day."""
    return timestamp_micros(_epoch_day(timestamp) * DAY)


def date_in_zone(timestamp: Column | str, time_zone: str) -> Column:
    """Return the timestamp's date in a named time zone or at an offset such as '+10:00'."""
    return utc_date(from_utc_timestamp(timestamp, time_zone))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return date_sub(day, weekday(day))


def event_date() -> Column:
    """Parse the event date, which is in the site's time zone; null unless it is a valid yyyyMMdd date."""
    iso_date = "concat_ws('-', left(event_date, 4), substr(event_date, 5, 2), right(event_date, 2))"
    return expr(
        rf"if(event_date RLIKE r'^(?!0000)[0-9]{{8}}\z', try_cast({iso_date} AS date), NULL)"
    )


def event_time() -> Column:
    """Return the timestamp of an export event."""
    return from_micros(col("event_timestamp"))


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def shard_name(day: date) -> str:
    """Return the daily shard name (yyyyMMdd) for a date."""
    return day.isoformat().replace("-", "")

"""UTC date and time functions that are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    pmod,
    sequence,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    transform,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

MICROS_PER_SECOND = 1_000_000

_EPOCH = datetime.fromtimestamp(0, UTC)

# Event timestamp format: yyyy-MM-dd HH:mm:ss. Year 0000 is not a valid calendar year.
EVENT_TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_or_now(dt: datetime | None) -> Column:
    """Return ``dt`` as a timestamp literal, or the query's current timestamp if it is ``None``."""
    return current_timestamp() if dt is None else lit(as_utc(dt))


def duration_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_epoch_micros(dt: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch."""
    return duration_micros(as_utc(dt) - _EPOCH)


def from_epoch_micros(microseconds: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=microseconds)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def to_seconds(microseconds: Column) -> Column:
    """Convert microseconds to decimal seconds without losing precision."""
    return (microseconds.cast("decimal(20,0)") / MICROS_PER_SECOND).cast(
        "decimal(20,6)"
    )


def shift_timestamp(time: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by an exact duration."""
    return timestamp_micros(unix_micros(time) + duration_micros(duration))


def time_bucket_index(time: Column | str, width: timedelta) -> Column:
    """Return the index of a timestamp's fixed-width bucket, counted from the Unix epoch."""
    return floor(unix_seconds(time) / width.total_seconds())


def time_bucket_start(time: Column | str, width: timedelta) -> Column:
    """Truncate a timestamp to the start of its UTC minute, hour or other fixed-width bucket."""
    return timestamp_seconds(
        time_bucket_index(time, width) * int(width.total_seconds())
    )


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket_index(time, DAY).cast("int"))


def hour_of_day(time: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(time_bucket_index(time, HOUR), lit(24)).cast("int")


def is_weekend(time: Column | str) -> Column:
    """Return whether a timestamp falls on a Saturday or Sunday in UTC."""
    return weekday(utc_date(time)) >= 5


def start_of_week(date: Column | str) -> Column:
    """Return the Monday of the week containing a date."""
    return date_sub(date, weekday(date))


def week_start(time: Column | str) -> Column:
    """Return the Monday of the UTC week containing a timestamp."""
    return start_of_week(utc_date(time))


def hour_sequence(start: datetime, end: datetime) -> Column:
    """Return an array of hourly timestamps from ``start`` (inclusive) to ``end`` (exclusive)."""
    hourly_micros = sequence(
        lit(to_epoch_micros(start)),
        lit(to_epoch_micros(end) - 1),
        lit(duration_micros(HOUR)),
    )
    return transform(hourly_micros, timestamp_micros)


def parse_event_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as UTC. Return null for other formats or invalid times."""
    epoch_seconds = (text.try_cast("timestamp_ntz") - _epoch_ntz()).cast("long")
    return when(
        text.rlike(rf"\A{EVENT_TIME_PATTERN}\z"), timestamp_seconds(epoch_seconds)
    )


def format_utc(time: Column | str) -> Column:
    """Format a timestamp in UTC without a zone suffix, keeping any fractional seconds."""
    return timestamp_add("MICROSECOND", unix_micros(time), _epoch_ntz()).cast("string")


def format_event_time(time: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, truncating fractional seconds."""
    return format_utc(timestamp_seconds(unix_seconds(time)))


def _epoch_ntz() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")

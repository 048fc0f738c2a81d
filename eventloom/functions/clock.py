"""UTC date and time arithmetic.

Calculations use epoch microseconds, so days and hours are UTC regardless of the session time zone.
"""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    coalesce,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    transform,
    unix_micros,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_utc_date(dt: datetime) -> date:
    """Return the UTC date of a datetime."""
    return dt.astimezone(UTC).date()


def truncate_to_hour(dt: datetime) -> datetime:
    """Truncate a datetime to the start of its UTC hour."""
    return dt.astimezone(UTC).replace(minute=0, second=0, microsecond=0)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time(), UTC)


def _floor_micros(ts: Column | str, interval: timedelta) -> Column:
    epoch_micros = unix_micros(ts)
    return epoch_micros - pmod(epoch_micros, lit(to_micros(interval)))


def time_bucket(ts: Column | str, interval: timedelta) -> Column:
    """Return a timestamp's bucket index, counting buckets of size `interval` from the epoch."""
    return call_function("div", _floor_micros(ts, interval), lit(to_micros(interval)))


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(ts, DAY).cast("int"))


def utc_midnight(ts: Column | str) -> Column:
    """Truncate a timestamp to midnight UTC."""
    return timestamp_micros(_floor_micros(ts, DAY))


def utc_hour(ts: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(_floor_micros(ts, HOUR))


def add_duration(ts: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(ts) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)


def elapsed_time(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the time from `start` to `end` in the given unit, including the fractional part."""
    return micros_between(start, end) / to_micros(unit)


def follows_within(
    start: Column | str, ts: Column | str, duration: timedelta
) -> Column:
    """Check whether `ts` is in `[start, start + duration)`. False if either timestamp is null."""
    return coalesce(
        micros_between(start, ts).between(0, to_micros(duration) - 1), lit(False)
    )


def hourly_sequence(start: datetime, num_hours: int) -> Column:
    """Return an array of `num_hours` hourly timestamps beginning at `start`."""
    start_micros = unix_micros(lit(start))
    return transform(
        array_repeat(start_micros, num_hours),
        lambda micros, index: timestamp_micros(
            micros + index.cast("long") * to_micros(HOUR)
        ),
    )

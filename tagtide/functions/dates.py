"""Date and time bucketing. All expressions use epoch time, so they are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
DAYS_PER_WEEK = 7
MICROS_PER_SECOND = 1_000_000


def time_bucket(instant: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of width ``seconds`` that contains the timestamp."""
    return F.floor(F.unix_seconds(instant) / seconds)


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        time_bucket(instant, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(instant, SECONDS_PER_DAY).cast("int"))


def utc_week(instant: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return F.trunc(utc_day(instant), "week")


def local_day(instant: Column | str, zone: str) -> Column:
    """The instant's date in a time zone such as ``America/New_York``."""
    return utc_day(F.from_utc_timestamp(instant, zone))


def local_midnight(day: Column | str, zone: str) -> Column:
    """Return the timestamp at which a date begins in the given time zone."""
    return F.to_utc_timestamp(
        F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY), zone
    )


def add_seconds(instant: Column | str, seconds: int) -> Column:
    """Add a number of elapsed seconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(instant) + seconds * MICROS_PER_SECOND)


def day_range(start: Column | str, end: Column | str, step: int = 1) -> Column:
    """Return an array of the dates from ``start`` to ``end`` inclusive, ``step`` days apart."""
    epoch_days = F.sequence(F.unix_date(start), F.unix_date(end), F.lit(step))
    return F.transform(epoch_days, lambda epoch_day: F.date_from_unix_date(epoch_day))

"""Wall-clock timestamp arithmetic that is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, hour, minute, timestamp_seconds

from wardline.functions.columns import as_column

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def interval(duration: timedelta) -> Column:
    """Convert a timedelta to an interval literal."""
    return expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)")


def as_utc_timestamp(timestamp: Column | str) -> Column:
    """Interpret a wall-clock timestamp as UTC, since watermarks don't accept ``TIMESTAMP_NTZ``."""
    return timestamp_seconds(seconds_between(expr(_EPOCH), timestamp))


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Bucket timestamps into periods of ``duration``, returning an index that is non-decreasing over time."""
    return floor(
        (as_column(timestamp) - expr(_EPOCH)).cast("bigint") / duration.total_seconds()
    )


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its period, with each day split into equal periods."""
    if timedelta(days=1) % duration or duration % timedelta(minutes=1):
        raise ValueError(
            f"{duration} does not divide a day into periods of whole minutes"
        )
    minute_of_day = hour(timestamp) * 60 + minute(timestamp)
    start_minute = minute_of_day - minute_of_day % (duration // timedelta(minutes=1))
    midnight = as_column(timestamp).cast("date").cast("timestamp_ntz")
    return midnight + interval(timedelta(minutes=1)) * start_minute

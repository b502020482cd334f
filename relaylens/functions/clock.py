"""Arithmetic on UTC ``TIMESTAMP_NTZ`` values, independent of the session time zone.

``date_trunc``, ``date_format`` and ``timestampdiff`` first interpret the value in the session time
zone, which shifts it by an hour around DST transitions. These functions avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    convert_timezone,
    expr,
    lit,
    substring_index,
    timestamp_add,
    timestamp_micros,
    unix_micros,
)

from relaylens.functions.columns import ColumnOrName, as_column
from relaylens.functions.numbers import quotient

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
_EPOCH = "1970-01-01"


def timestamp_literal(text: str) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal from text like ``2025-03-10`` or ``2025-03-10 12:30``."""
    return lit(text).cast("timestamp_ntz")


def interval_seconds(seconds: int) -> Column:
    """Build an interval literal of the given number of seconds."""
    return expr(f"INTERVAL {seconds:d} SECONDS")


def to_calendar_date(time: ColumnOrName) -> Column:
    return as_column(time).cast("date")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    elapsed = as_column(end) - as_column(start)
    return call_function("div", elapsed, expr("INTERVAL 1 MICROSECOND"))


def epoch_micros(time: ColumnOrName) -> Column:
    return micros_between(timestamp_literal(_EPOCH), time)


def from_epoch_micros(micros: ColumnOrName) -> Column:
    return timestamp_add("MICROSECOND", micros, timestamp_literal(_EPOCH))


def time_bucket_index(time: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing ``time``, counted from the epoch."""
    return quotient(epoch_micros(time), bucket_seconds * MICROS_PER_SECOND)


def time_bucket_start(bucket_index: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the start timestamp of the bucket with the given ``time_bucket_index``."""
    return from_epoch_micros(
        as_column(bucket_index) * (bucket_seconds * MICROS_PER_SECOND)
    )


def ntz_to_timestamp(time: ColumnOrName) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to the ``TIMESTAMP`` type that watermarks require."""
    return timestamp_micros(epoch_micros(time))


def timestamp_to_ntz(timestamp: ColumnOrName) -> Column:
    return from_epoch_micros(unix_micros(timestamp))


def format_local_time(time: ColumnOrName, time_zone: str) -> Column:
    """Format a UTC timestamp as local time in ``time_zone``, e.g. ``2025-03-09 15:04:05``."""
    local_time = convert_timezone(lit("UTC"), lit(time_zone), time)
    return substring_index(local_time.cast("string"), ".", 1)

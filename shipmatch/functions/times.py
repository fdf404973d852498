"""Arithmetic on wall-clock (``timestamp_ntz``) timestamps.

Spark's standard helpers convert to the session time zone first, which shifts times near daylight saving
transitions. These functions skip that conversion, so every day has 24 hours.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_sub,
    expr,
    lit,
    pmod,
    weekday,
)

# Durations in microseconds.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EPOCH = datetime(1970, 1, 1)
LARGEST_LONG = 2**63 - 1


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def _microsecond_interval() -> Column:
    return expr("INTERVAL '0.000001' SECOND")


def to_micros(timestamp: Column | str) -> Column:
    """Convert a wall-clock timestamp to microseconds since the epoch."""
    since_epoch = (
        col(timestamp) if isinstance(timestamp, str) else timestamp
    ) - timestamp_ntz_literal(EPOCH)
    return call_function("div", since_epoch, _microsecond_interval())


def from_micros(epoch_micros: Column) -> Column:
    """Convert microseconds since the epoch to a wall-clock timestamp. Inverse of ``to_micros``."""
    return timestamp_ntz_literal(EPOCH) + _microsecond_interval() * epoch_micros


def whole(duration: Column, unit: int) -> Column:
    """Floor-divide a duration in microseconds by ``unit``, without loss of precision at any magnitude."""
    return call_function("div", duration - pmod(duration, lit(unit)), lit(unit))


def descending_time_key(timestamp: Column | str) -> Column:
    """Build a sort key that puts later times first and nulls last, for APIs that only sort ascending."""
    return coalesce(-to_micros(timestamp), lit(LARGEST_LONG))


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before a date or timestamp."""
    day = timestamp.cast("date")
    return date_sub(day, weekday(day))

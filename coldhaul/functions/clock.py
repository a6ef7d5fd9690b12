"""Arithmetic on TIMESTAMP_NTZ columns.

`date_trunc`, `unix_micros` and `timestamp_diff` convert through the session time zone, so daylight
saving time can shift their results. These expressions are independent of the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_timestamp,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The slot origin is a midnight earlier than any data, so slot indices are never negative.
_FIRST_MIDNIGHT = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_UNIX_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_UNIX_EPOCH_SECOND = (date(1970, 1, 1) - date.min).days * DAY


def seconds_interval(seconds: float) -> Column:
    """Return an interval literal with microsecond precision."""
    return expr(f"INTERVAL '{seconds:.6f}' SECOND")


def start_of_day(day: date) -> Column:
    """Return the start of `day` as a literal, which allows predicate pushdown."""
    return expr(f"TIMESTAMP_NTZ '{day} 00:00:00'")


def previous_microsecond(time: Column) -> Column:
    """Return the last representable timestamp before `time`."""
    return time - seconds_interval(1e-6)


def exact_seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(18,6)")


def seconds_between(start: Column, end: Column) -> Column:
    return exact_seconds_between(start, end).cast("double")


def time_slot_index(time: Column, slot_seconds: int, offset_seconds: int = 0) -> Column:
    """Return the index of the time slot containing `time` plus `offset_seconds`.

    Slots are aligned to midnight.
    """
    # `unix_timestamp` is cheaper but truncates towards the epoch, so only use it from 1970 onwards.
    seconds = when(time >= expr(_UNIX_EPOCH), unix_timestamp(time) + _UNIX_EPOCH_SECOND)
    seconds = seconds.otherwise((time - expr(_FIRST_MIDNIGHT)).cast("bigint"))
    return floor((seconds + offset_seconds) / slot_seconds)


def ceil_slot_index(time: Column, slot_seconds: int) -> Column:
    """Return the index of the first slot that starts at or after `time`."""
    return time_slot_index(previous_microsecond(time), slot_seconds) + 1


def slot_start(slot_index: Column, slot_seconds: int) -> Column:
    return expr(_FIRST_MIDNIGHT) + seconds_interval(slot_seconds) * slot_index


def to_date(time: Column) -> Column:
    return time.cast("date")


def start_of_month(time: Column) -> Column:
    """Return the first day of the month."""
    return trunc(to_date(time), "month")


def week_of(time: Column) -> Column:
    """Return the Monday on or before `time`."""
    return trunc(to_date(time), "week")


def to_instant(time: Column) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to the zone-aware timestamp that watermarks require."""
    micros = exact_seconds_between(expr(_UNIX_EPOCH), time) * 1_000_000
    return timestamp_micros(micros.cast("bigint"))


def from_instant(instant: Column) -> Column:
    """Convert a zone-aware timestamp to a TIMESTAMP_NTZ in UTC; the inverse of `to_instant`."""
    return expr(_UNIX_EPOCH) + seconds_interval(1e-6) * unix_micros(instant)

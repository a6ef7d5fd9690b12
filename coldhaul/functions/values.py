"""Timestamp and number parsing. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    octet_length,
    regexp_replace,
    rtrim,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

from coldhaul.schemas import NUMBER, TEXT, TIME

# Spark's casts also accept "NaN", "1e3" or "2026-1", so validate the format first.
NUMBER_PATTERN = r"^ *[+-]?[0-9]{1,12}(?:\.[0-9]+)? *\z"
TIME_PATTERN = (
    r"^ *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?(?:Z|[+-][0-9]{2}:[0-9]{2})?)? *\z"
)
_MIN_LENGTH_WITH_OFFSET = len("2026-01-01T00:00:00+00:00")

# Enough decimal places for any double.
_FULL_PRECISION_FORMAT = "%.340f"


def quoted_column(name: str) -> Column:
    """Reference a column by its exact name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def blank_to_null(text: Column) -> Column:
    return when(text != "", text)


def parse_number(text: Column, data_type: str = NUMBER) -> Column:
    """Parse 1 to 12 digits with an optional sign and fraction, ignoring surrounding spaces."""
    return when(text.rlike(NUMBER_PATTERN), text.try_cast(data_type))


def parse_time(text: Column) -> Column:
    """Parse an ISO date or datetime (offset optional) to UTC, regardless of the session time zone."""
    # The cast keeps the wall-clock time and discards the offset, which is applied afterwards.
    local_time = text.try_cast(TIME)
    suffix = substring(rtrim(text), -6, 6)
    offset = suffix.try_cast("interval hour to minute")
    has_offset = (octet_length(text) >= _MIN_LENGTH_WITH_OFFSET) & suffix.rlike(
        "^[+-]..:"
    )
    utc_time = when(has_offset, local_time - offset).otherwise(local_time)
    return when(text.rlike(TIME_PATTERN), utc_time)


def parse_as(text: Column, data_type: str) -> Column:
    """Parse text as one of the field types in `coldhaul.schemas`."""
    if data_type == TEXT:
        return blank_to_null(text)
    if data_type == TIME:
        return parse_time(text)
    return parse_number(text, data_type)


def format_decimal(number: Column) -> Column:
    """Format a double without scientific notation (e.g. 0.00015) so `parse_number` can parse it."""
    # The JVM uses scientific notation outside this range.
    in_fixed_range = (F.abs(number) >= 1e-3) & (F.abs(number) < 1e7)
    fixed_point = regexp_replace(
        format_string(_FULL_PRECISION_FORMAT, number), r"(?<=[0-9])0++\z", ""
    )
    return when(~in_fixed_range, fixed_point).otherwise(number.cast("string"))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def to_cents(amount: Column) -> Column:
    """Cast an amount to a two-place decimal, rounding half up, so that sums are exact."""
    return amount.cast("decimal(16,2)")


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def null_to_zero(value: Column) -> Column:
    return coalesce(value, lit(0))

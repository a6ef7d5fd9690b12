"""Encoding and parsing of telemetry payloads: UTF-8 JSON objects, optionally base64-encoded.

Fields are parsed as variants, so a single parse distinguishes a missing key (SQL null) from a JSON
null, and a JSON number from a string.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    coalesce,
    col,
    from_json,
    lit,
    octet_length,
    replace,
    schema_of_variant,
    struct,
    to_json,
    try_to_binary,
    try_validate_utf8,
    when,
)

from coldhaul.functions.values import NUMBER_PATTERN, format_decimal, finite_or_null
from coldhaul.schemas import NUMBER, Field

_CORRUPT_RECORD_COLUMN = "_unparsed"
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def encode_payload(fields: Sequence[Field]) -> Column:
    """Serialise the columns as a JSON object of strings, encoding null as the empty string."""
    string_columns = []
    for field in fields:
        value = col(field.name)
        text = format_decimal(value) if field.kind == NUMBER else value.cast("string")
        string_columns.append(coalesce(text, lit("")).alias(field.name))
    return to_json(struct(*string_columns))


def to_base64(text: Column) -> Column:
    """Encode as single-line standard base64; Spark's `base64` wraps lines at 76 characters."""
    return replace(base64(text.cast("binary")), lit("\r\n"), lit(""))


def from_base64(data: Column) -> Column:
    """Decode standard padded base64 to bytes, returning null for any other input."""
    # Spark's decoder would otherwise accept missing padding and whitespace.
    is_standard = octet_length(data) % 4 == 0
    for whitespace in " \t\r\n":
        is_standard &= ~data.contains(whitespace)
    return try_to_binary(when(is_standard, data), lit("base64"))


def payload_decode(data: Column) -> Column:
    """Decode base64 data to text, returning null for invalid base64 or invalid UTF-8."""
    return try_validate_utf8(from_base64(data).cast("string"))


def parse_payload(text: Column, field_names: Sequence[str]) -> Column:
    """Parse JSON into a struct of variants. The result is only valid where `is_json_object` is true."""
    schema = ", ".join(
        [
            *(f"`{name}` variant" for name in field_names),
            f"{_CORRUPT_RECORD_COLUMN} string",
        ]
    )
    return from_json(text, schema, _JSON_OPTIONS)


def is_json_object(payload: Column) -> Column:
    return payload.isNotNull() & payload[_CORRUPT_RECORD_COLUMN].isNull()


def parse_payload_as_strings(text: Column, field_names: Sequence[str]) -> Column:
    """Parse JSON into a struct of strings. Unlike variants, these distinguish 25.0 from 25."""
    return from_json(
        text, ", ".join(f"`{name}` string" for name in field_names), _JSON_OPTIONS
    )


def json_string(value: Column) -> Column:
    """Extract a JSON string, returning null for any other value."""
    return when(_is_string(value), value.try_cast("string"))


def json_number(value: Column, data_type: str = NUMBER) -> Column:
    """Cast a JSON number or numeric string to `data_type`, returning null for any other value."""
    text = value.try_cast("string")
    # Checking a variant's type is slow and only needed for formats such as 1e-5.
    is_json_number = (
        ~_is_string(value) & finite_or_null(text.try_cast(NUMBER)).isNotNull()
    )
    return when(text.rlike(NUMBER_PATTERN) | is_json_number, text.try_cast(data_type))


def json_text(value: Column, value_text: Column) -> Column:
    """Return a JSON string's content, or a number in its shortest decimal form, keeping the point."""
    decimal_text = when(
        value_text.contains("E"), format_decimal(value_text.try_cast(NUMBER))
    )
    return coalesce(json_string(value), decimal_text, value_text)


def _is_string(value: Column) -> Column:
    return schema_of_variant(value) == "STRING"

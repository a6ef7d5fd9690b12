"""Decode broker messages into readings. All functions support batch and streaming DataFrames.

Each source is first normalised to *records*: rows with a `message_id` that identifies the
record's position in the source, its base64 `data`, and `text`, the decoded content or null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    from_json,
    posexplode,
    posexplode_outer,
    try_validate_utf8,
    when,
)

from coldhaul.functions.payload import (
    from_base64,
    is_json_object,
    json_number,
    json_string,
    payload_decode,
    parse_payload,
    to_base64,
)
from coldhaul.functions.values import parse_time
from coldhaul.operators.cleaning import with_column_evaluated_once
from coldhaul.schemas import TELEMETRY

MEASURES = ("temperatura", "latitud", "longitud")

_EVENT_DDL = "Records array<struct<kinesis: struct<data: string>>>, damaged string"


def explode_envelopes(envelopes: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode `records` into one row per entry, with its 0-based `position` and base64 `data`.

    With `keep_empty`, an envelope without records produces one row with a null position.
    """
    explode = posexplode_outer if keep_empty else posexplode
    entries = envelopes.select(
        "id_sobre", "recibido", explode("records.kinesis").alias("position", "_entry")
    )
    message_id = concat_ws(":", "id_sobre", "position").alias("message_id")
    return decode_data(
        entries.select("id_sobre", "position", "recibido", message_id, "_entry.*")
    )


def event_records(events: DataFrame) -> DataFrame:
    """Extract records from Kinesis trigger events, given as one JSON document per `file`.

    An event without `Records` produces no rows. Malformed JSON produces a single record with the
    whole document as its data, so it ends up in the dead-letter output.
    """
    event = from_json("document", _EVENT_DDL, {"columnNameOfCorruptRecord": "damaged"})
    corrupt_data = when(col("event.damaged").isNotNull(), array("event.damaged"))
    entries = with_column_evaluated_once(events, "event", event).select(
        "file", posexplode(corrupt_data.otherwise(col("event.Records.kinesis.data")))
    )
    message_id = concat_ws(":", "file", "pos").alias("message_id")
    return decode_data(entries.select(message_id, col("col").alias("data")))


def published_records(messages: DataFrame, is_base64: bool) -> DataFrame:
    """Extract records from `publish_telemetry` output, whose values are base64 or plain JSON."""
    message_id = concat_ws(":", "publication", "seq", "key").alias("message_id")
    if is_base64:
        return decode_data(messages.select(message_id, col("value").alias("data")))
    return _plain_records(messages, message_id)


def kafka_records(messages: DataFrame) -> DataFrame:
    """Extract records from Spark's Kafka source, whose binary values are plain JSON."""
    message_id = concat_ws(":", "topic", "partition", "offset").alias("message_id")
    return _plain_records(messages, message_id)


def decode_data(records: DataFrame) -> DataFrame:
    return with_column_evaluated_once(records, "text", payload_decode(col("data")))


def parse_records(records: DataFrame) -> DataFrame:
    """Add the parsed `payload`, a `readable` flag, and `evento` as a string."""
    parsed = with_column_evaluated_once(
        records, "payload", parse_payload(col("text"), TELEMETRY.columns)
    )
    is_readable = is_json_object(col("payload"))
    event_type = when(is_readable, col("payload.evento").try_cast("string"))
    return parsed.withColumns({"readable": is_readable, "evento": event_type})


def unreadable_reason() -> Column:
    """Return the first decoding error of a parsed record, or null if it is readable."""
    reason = (
        when(col("data").isNull(), "no_data")
        .when(from_base64(col("data")).isNull(), "bad_base64")
        .when(col("text").isNull(), "bad_utf8")
        .otherwise("bad_json")
    )
    return when(~col("readable"), reason)


def with_typed_payload(parsed: DataFrame) -> DataFrame:
    """Add the payload fields as typed telemetry columns; missing or invalid values become null."""
    payload = col("payload")
    values = {name: json_string(payload[name]) for name in ("vehiculo", "evento")}
    values["timestamp"] = payload["timestamp"].try_cast("string")
    values |= {name: json_number(payload[name]) for name in MEASURES}
    return with_column_evaluated_once(
        parsed.withColumns(values), "timestamp", parse_time(col("timestamp"))
    )


def decode_readings(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the `keep` columns and then the typed telemetry columns of each readable record."""
    readable = parse_records(records).filter("readable")
    return with_typed_payload(readable).select(*keep, *TELEMETRY.columns)


def _plain_records(messages: DataFrame, message_id: Column) -> DataFrame:
    """Build records from plain JSON; `data` is still base64 so dead letters can hold any bytes."""
    value = col("value")
    text = try_validate_utf8(value.cast("string"))
    return messages.select(
        message_id, to_base64(value).alias("data"), text.alias("text")
    )

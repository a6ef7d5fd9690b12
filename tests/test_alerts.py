"""Tests for the telemetry-to-alerts pipeline. All malformed messages are synthetic."""

import base64
import itertools
import json
import math

import pytest

from coldhaul.operators import messages
from coldhaul.plans import publish
from coldhaul.schemas import CRITICAL, ENVELOPES_DDL, MESSAGES_DDL, TELEMETRY
from coldhaul.sources.streams import read_parquet_stream
from tests.tables import (
    BASE_TIME,
    encode,
    make_payload,
    read_rows,
    record,
    write_lines,
    write_rows,
)

PAYLOAD_WITHOUT_LATITUDE = {
    key: value for key, value in make_payload().items() if key != "latitud"
}
LATIN_1_PAYLOAD = json.dumps(make_payload(vehiculo="Ñ1"), ensure_ascii=False).encode(
    "latin-1"
)

ROUTING_CASES = [
    (encode(make_payload()), "alert", None),
    (encode(make_payload(temperatura="9.5", latitud="5.5")), "alert", None),
    (encode(make_payload(temperatura=None)), "alert", None),
    (encode(make_payload(extra={"evento": "OK"})), "alert", None),
    (encode(json.dumps(make_payload()).replace("_", "\\u005f")), "alert", None),
    (encode(make_payload()), "alert", None),
    (encode(make_payload(evento="OK", temperatura=99)), "pass", None),
    (encode(make_payload(evento="temp_critica")), "pass", None),
    (encode(make_payload(evento=[CRITICAL])), "pass", None),
    (encode({"Evento": CRITICAL}), "pass", None),
    (encode({}), "pass", None),
    (encode(PAYLOAD_WITHOUT_LATITUDE), "dead", "missing_field"),
    (None, "dead", "no_data"),
    ("a", "dead", "bad_base64"),
    (encode(LATIN_1_PAYLOAD), "dead", "bad_utf8"),
    (encode(encode(make_payload(vehiculo="V2"))), "dead", "bad_json"),
    (encode(json.dumps(make_payload())[:-3]), "dead", "bad_json"),
    (encode(json.dumps([make_payload()])), "dead", "bad_json"),
    (encode("{'evento': 'OK'}"), "dead", "bad_json"),
    (encode("null"), "dead", "bad_json"),
    ("", "dead", "bad_json"),
]
ENVELOPES = [
    (1, BASE_TIME, [record(data) for data, _, _ in ROUTING_CASES]),
    (2, BASE_TIME, None),
    (3, BASE_TIME, []),
]


@pytest.fixture
def envelope_stream(spark, tmp_path):
    write_rows(tmp_path / "inbox" / "first.parquet", "sobres", ENVELOPES)
    return read_parquet_stream(spark, str(tmp_path / "inbox"), ENVELOPES_DDL)


def try_decode_base64(data: str | bytes | None) -> bytes | None:
    try:
        return base64.b64decode(data, validate=True)
    except (TypeError, ValueError):
        return None


def parse_json_object(content: bytes | None, encoding: str = "utf-8") -> dict | None:
    try:
        value = json.loads(content.decode(encoding))
    except (AttributeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def is_alert(payload: dict | None) -> bool:
    return (
        bool(payload)
        and payload.get("evento") == CRITICAL
        and payload.keys() >= make_payload().keys()
    )


def read_record_data(data_dir: str) -> dict[tuple[int, int], str | None]:
    return {
        (envelope_id, position): ((entry or {}).get("kinesis") or {}).get("data")
        for envelope_id, _, records in read_rows(data_dir, "sobres")
        for position, entry in enumerate(records or [])
    }


def load_sendable_readings(data_dir: str) -> list[tuple]:
    def normalize_missing(value):
        return (
            None
            if value == "" or (isinstance(value, float) and math.isnan(value))
            else value
        )

    return [
        tuple(map(normalize_missing, row))
        for row in read_rows(data_dir, "sensores")
        if row[0]
    ]


def test_publish_logs_skipped_input_and_is_idempotent(spark, tmp_path, caplog):
    topic = str(tmp_path / "topic")
    assert not publish.publish_csv(spark, str(tmp_path / "absent"), topic, "january")
    assert "nothing published" in caplog.text
    lines = (
        ",".join(TELEMETRY.columns),
        "V1,2026-01-01,0,0,25,TEMP_CRITICA",
        ",2026-01-01,0,0,4,OK",
    )
    for _ in range(2):
        assert publish.publish_csv(
            spark, write_lines(tmp_path / "s.csv", *lines), topic, "january"
        )
    assert "skipped 1 readings without a vehicle" in caplog.text
    (message,) = spark.read.schema(MESSAGES_DDL).parquet(topic).collect()
    assert (message.key, message.seq, json.loads(message.value)["evento"]) == (
        "V1",
        1,
        CRITICAL,
    )


def test_publish_tolerates_malformed_values(spark, tmp_path):
    lines = [
        "V1,2026-01-01T10:00:00Z,1.5E-4,2,ERR,OK",
        "V2,2026-01-01 05:00:00-05:00,1,2,3,OK",
        "V3,soon,1",
    ]
    source = write_lines(
        tmp_path / "s.csv", ",".join(TELEMETRY.columns).upper(), *lines
    )
    publish.publish_csv(spark, source, str(tmp_path / "topic"), "p")
    published = spark.read.parquet(str(tmp_path / "topic")).orderBy("key").collect()
    assert [list(json.loads(message.value).values()) for message in published] == [
        ["V1", "2026-01-01 10:00:00", "0.00015", "2.0", "", "OK"],
        ["V2", "2026-01-01 10:00:00", "1.0", "2.0", "3.0", "OK"],
        ["V3", "", "1.0", "", "", ""],
    ]


def test_publish_scans_source_once_and_skips_it_on_rerun(spark, tmp_path, bytes_read):
    lines = (f"V{i},2026-01-01,1,2,3,OK" for i in range(50_000))
    source = write_lines(tmp_path / "s.csv", ",".join(TELEMETRY.columns), *lines)
    for _ in range(2):
        publish.publish_csv(spark, source, str(tmp_path / "topic"), "p", by_time=False)
        assert 1 <= bytes_read() / (tmp_path / "s.csv").stat().st_size < 1.5
    assert spark.read.parquet(str(tmp_path / "topic")).count() == 50_000

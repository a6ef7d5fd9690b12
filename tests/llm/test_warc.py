"""Tests that derived WARC records reference their source responses and that archives round-trip.

All responses are synthetic, and some are deliberately corrupted.
"""

import gzip
import json
import time
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coldhaul.llm import warc
from coldhaul.llm.html_text import parse_html
from tests.comparison import assert_same_rows
from tests.llm import corpus

PAGE_HTML = (
    '<html><head><meta name="author" content="A &amp; B"><TITLE>Caf&eacute;</TITLE>'
    '<script src=a.js>if (a < b) x = "</p>"</script></head><body><!-- <p>hidden -->'
    "<p title='a > b'>Crème <b>brû</b>lée\n today<p>1 < 2<br><a href=\"/menu?a=1&amp;b\">Menu</a>"
)
EXPECTED_TEXT = "Café\nCrème brûlée today\n1 < 2\nMenu"


def make_response_record(payload: bytes, *headers: str, **overrides: str) -> bytes:
    block = "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + payload
    fields = {
        "Type": "response",
        "Record-ID": "<urn:uuid:1>",
        "Date": "2026-01-01T00:00:00Z",
        "Target-URI": "https://example.org/",
        "Block-Digest": warc.digest(block),
        "Payload-Digest": warc.digest(payload),
    }
    return warc.format_record(
        [(f"WARC-{k}", v) for k, v in (fields | overrides).items()], block
    )


def get_record_block(row: dict) -> bytes:
    record = warc.parse_message(row["record"])
    block = record.body.removesuffix(warc.RECORD_END)
    assert len(block) == int(record.get("content-length"))
    assert warc.digest(block) == record.get("warc-block-digest") == row["block_digest"]
    return block


def test_metadata_and_conversion_records_preserve_provenance():
    source = make_response_record(
        PAGE_HTML.encode(), "Set-Cookie: a", "Set-Cookie: b", "X-Note: one\r\n  two"
    )
    metadata, conversion = warc.build_derived_rows(source)
    for row in (metadata, conversion):
        record = warc.parse_message(row["record"])
        assert (
            record.get("warc-refers-to")
            == "<urn:uuid:1>"
            != record.get("warc-record-id")
        )
        assert record.get("warc-target-uri") == "https://example.org/"
        assert record.get("warc-date") == "2026-01-01T00:00:00Z"
        assert (row["source_payload_digest"], row["problem"]) == (
            warc.digest(PAGE_HTML.encode()),
            None,
        )
    concurrent_id = warc.parse_message(metadata["record"]).get("warc-concurrent-to")
    assert concurrent_id == conversion["record_id"]
    assert get_record_block(conversion).decode() == EXPECTED_TEXT

    envelope = json.loads(get_record_block(metadata))["Envelope"]
    assert envelope["WARC-Header-Metadata"] == dict(warc.parse_message(source).fields)
    http = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert http["Headers"] == {"Set-Cookie": ["a", "b"], "X-Note": "one two"}
    assert http["HTML-Metadata"]["Head"]["Metas"] == [
        {"name": "author", "content": "A & B"}
    ]
    assert [link["url"] for link in http["HTML-Metadata"]["Links"]] == [
        "a.js",
        "/menu?a=1&b",
    ]


def test_converts_chunked_gzipped_latin_1_payload():
    compressed = gzip.compress(PAGE_HTML.encode("latin-1"))
    chunks = compressed[:9], compressed[9:], b""
    payload = b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
    headers = "Content-Type: text/html; charset=ISO-8859-1", "Content-Encoding: gzip"
    _, conversion = warc.build_derived_rows(
        make_response_record(payload, *headers, "Transfer-Encoding: chunked")
    )
    assert get_record_block(conversion).decode() == EXPECTED_TEXT


@pytest.mark.parametrize(
    "coding, pack",
    [
        ("gzip", gzip.compress),
        ("deflate", zlib.compress),
        ("deflate", lambda data: zlib.compress(data)[2:-4]),
        ("br", lambda data: pa.compress(data, "brotli", asbytes=True)),
        ("zstd", lambda data: pa.compress(data, "zstd", asbytes=True)),
    ],
)
def test_decompresses_payload_or_reports_error(monkeypatch, coding, pack):
    def derive_rows(payload: bytes) -> list[dict]:
        return warc.build_derived_rows(
            make_response_record(payload, f"Content-Encoding: {coding}")
        )

    compressed = pack(PAGE_HTML.encode())
    _, conversion = derive_rows(compressed)
    assert (get_record_block(conversion).decode(), conversion["problem"]) == (
        EXPECTED_TEXT,
        None,
    )
    assert [row["problem"] for row in derive_rows(b"")] == [None, None]
    assert derive_rows(compressed[:-30])[0]["problem"] in (
        "truncated",
        "undecodable_payload",
    )
    monkeypatch.setattr(warc, "MAX_UNPACKED_BYTES", 100)
    assert [row["problem"] for row in derive_rows(compressed)] == [
        "undecodable_payload"
    ]


@pytest.mark.parametrize(
    "written_in, in_header, in_page",
    [
        ("utf-16", "utf-8", ""),
        ("utf-8-sig", "iso-8859-1", ""),
        ("cp1252", "ISO-8859-1", "utf-8"),
        ("cp1252", "unheard-of", "windows-1252"),
        ("utf-8", "", "utf-16"),
        ("utf-8", "base64", "idna"),
    ],
)
def test_charset_detection_follows_browser_rules(written_in, in_header, in_page):
    page = f"<meta charset={in_page}>“Café” for 3 €".encode(written_in)
    source = make_response_record(page, f"Content-Type: text/html; charset={in_header}")
    assert (
        get_record_block(warc.build_derived_rows(source)[1]).decode()
        == "“Café” for 3 €"
    )


@pytest.mark.parametrize(
    "opening", ["<", "<a ", '<a b="', "<!--", "<script>", "<a b= ", "</", "&#"]
)
def test_parses_unclosed_markup_in_linear_time(opening):
    start_time = time.process_time()
    parse_html(opening * 200_000)
    parse_html(opening + "9" * 10_000)
    assert time.process_time() - start_time < 5


@settings(deadline=None, max_examples=300)
@given(st.integers(0, 700), st.integers(0, 20), st.binary(max_size=8))
def test_corrupt_records_do_not_raise(offset, n_deleted, inserted):
    source = make_response_record(
        PAGE_HTML.encode(), "Content-Type: text/html; charset=utf-8"
    )
    assert (
        len(
            warc.build_derived_rows(
                source[:offset] + inserted + source[offset + n_deleted :]
            )
        )
        <= 2
    )


def test_handles_edge_case_rows(frame):
    both_types = ["metadata", "conversion"]
    cases = [
        (make_response_record(b""), both_types, None),
        (make_response_record(b""), both_types, None),
        (make_response_record(b"<p>word</p>" * 400_000), both_types, None),
        (
            make_response_record(b"\x89PNG", "Content-Type: image/png"),
            ["metadata"],
            None,
        ),
        (
            make_response_record(b"plain", "Content-Encoding: gzip"),
            ["metadata"],
            "undecodable_payload",
        ),
        (
            make_response_record(b"abc").replace(b"\nabc", b"\nabd"),
            both_types,
            "digest_mismatch",
        ),
        (make_response_record(b"long enough")[:-9], both_types, "truncated"),
        (
            make_response_record(b"cut by the crawler", Truncated="length"),
            both_types,
            "truncated",
        ),
        (make_response_record(b"", Type="request"), [], None),
        (b"", [None], "not_a_record"),
        (None, [None], "not_a_record"),
    ]
    records_df = frame("record binary", [case[:1] for case in cases])
    records_df = corpus.with_conflicting_columns(records_df, "problem")
    expected = [
        (warc_type, problem)
        for _, warc_types, problem in cases
        for warc_type in warc_types
    ]
    assert_same_rows(
        warc.derive_records(records_df).select("warc_type", "problem"), expected
    )
    assert warc.derive_records(frame("record binary", [])).collect() == []


def test_write_read_round_trip_preserves_bytes(spark, frame, tmp_path):
    records = [
        make_response_record(body)
        for body in (bytes(range(256)), make_response_record(b"a nested archive"), b"")
    ]
    warc.write_warc(
        frame("record binary", zip([*records, None])), str(tmp_path / "out")
    )
    (tmp_path / "out" / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records))
    )
    (tmp_path / "out" / "damaged.warc").write_bytes(
        b"".join([*records, b"junk\r\n", records[0]])
    )
    result_df = warc.read_warc(spark, str(tmp_path / "out"))
    assert_same_rows(result_df.select("record"), zip([*records * 3, None]))
    offsets = [
        row.offset for row in result_df.filter("file LIKE '%damaged.warc'").collect()
    ]
    assert offsets == [sum(map(len, records[:n])) for n in range(4)]

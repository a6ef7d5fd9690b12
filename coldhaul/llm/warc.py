"""Read and write web archives (WARC, ISO 28500) and derive metadata and plain-text records.

Each response produces a `metadata` record with its headers, digests and links as JSON. Text
responses also produce a `conversion` record. Crawls publish these as WAT and WET files. Both
reference their source record in WARC-Refers-To and keep its target URI and date.
"""

import base64
import codecs
import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from coldhaul.llm.html_text import Page, parse_html
from coldhaul.llm.words import CHUNK_BYTES

RECORD_END = b"\r\n\r\n"
HTML_TYPES = ("text/html", "application/xhtml+xml")
# Payloads that decompress to more than this size are reported as a problem and not converted.
MAX_UNPACKED_BYTES = 256 << 20
# HTTP content encodings that zlib doesn't support, mapped to their Arrow codec names.
ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}
BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}

DERIVED_SCHEMA = pa.schema(
    [
        *(
            (name, pa.string())
            for name in ("warc_type", "record_id", "refers_to", "target_uri")
        ),
        *(
            (name, pa.string())
            for name in ("warc_date", "block_digest", "source_payload_digest")
        ),
        ("problem", pa.string()),
        ("record", pa.binary()),
    ]
)
_RECORD_SCHEMA = pa.schema(
    [("file", pa.string()), ("offset", pa.int64()), ("record", pa.binary())]
)

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)


class Message(NamedTuple):
    """A WARC or HTTP message: start line, header fields (original order and case) and body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    def get(self, name: str) -> str | None:
        """Return the first value of a header, or None if absent. `name` must be lower case."""
        for key, value in self.fields:
            if key.lower() == name:
                return value
        return None


def derive_records(records: DataFrame, record_column: str = "record") -> DataFrame:
    """Return the metadata and conversion records for each response, using `DERIVED_SCHEMA`.

    Does not shuffle. Derived ids depend only on the source record, so reruns are byte-identical and
    duplicate responses produce duplicate rows. Other record types are skipped. A null or malformed
    record produces one row with only `problem` set. A response that is truncated, fails digest
    validation or can't be decoded still gets a metadata record, with `problem` set. An empty page
    produces an empty conversion record. Empty input gives empty output. Other columns are not read.
    """

    def derive_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sources = (record.as_py() for batch in batches for record in batch["record"])
        return _batched(
            (row for source in sources for row in build_derived_rows(source)),
            DERIVED_SCHEMA,
        )

    raw_df = records.select(col(record_column).cast("binary").alias("record"))
    return raw_df.mapInArrow(derive_partition, from_arrow_schema(DERIVED_SCHEMA))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at `path` into (`file`, `offset`, `record`) rows.

    Each task holds one file in memory at its on-disk size, about 1 GB at most by WARC convention.
    If a file is corrupt, its unreadable remainder is returned as a single null record.
    """

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            {"file": file.as_py(), "offset": offset, "record": record}
            for batch in batches
            for file, content in zip(batch["path"], batch["content"])
            for offset, record in _split_file(content.as_buffer())
        )
        return _batched(rows, _RECORD_SCHEMA)

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(split_files, from_arrow_schema(_RECORD_SCHEMA))


def write_warc(records: DataFrame, path: str, *partition_by: str) -> None:
    """Write the non-null values of `record` to a new directory, one gzipped WARC file per task.

    Partition by "warc_type" to write metadata and conversion records to separate directories.
    """
    # Spark's text writer leaves bytes unchanged and re-appends the terminator as the line separator.
    unterminated_record = col("record").substr(
        lit(1), F.length("record") - len(RECORD_END)
    )
    output_df = records.where("record IS NOT NULL").select(
        *partition_by, unterminated_record.cast("string")
    )
    output_df.write.partitionBy(*partition_by).text(path, "gzip", RECORD_END.decode())


def parse_message(data: bytes) -> Message:
    header, *body = _BLANK_LINE.split(data, maxsplit=1)
    first_line, *lines = _HEADER_FOLD.sub(" ", header.decode("utf-8", "replace")).split(
        "\n"
    )
    pairs = (line.partition(":") for line in lines)
    fields = [(name.strip(), value.strip()) for name, colon, value in pairs if colon]
    return Message(first_line.strip(), fields, b"".join(body))


def format_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialise a WARC record, adding Content-Length and omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return header.encode() + RECORD_END + block + RECORD_END


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_derived_rows(record: bytes | None) -> list[dict]:
    """Build the `derive_records` output rows for a single source record."""
    source = parse_message(record or b"")
    length = _content_length(source)
    if length is None:
        return [{"problem": "not_a_record"}]
    if source.get("warc-type") != "response":
        return []
    block = source.body[:length]
    if block.startswith(b"HTTP/"):
        http = parse_message(block)
    else:
        http = Message("", [("Content-Type", source.get("content-type") or "")], block)

    block_digest, payload_digest = map(
        source.get, ("warc-block-digest", "warc-payload-digest")
    )
    try:
        page, problem = _extract_page(http)
    except (ValueError, OSError, zlib.error):
        page, problem = None, "undecodable_payload"
    if len(block) < length or source.get("warc-truncated"):
        problem = "truncated"
    elif _is_digest_mismatch(block_digest, block) or _is_digest_mismatch(
        payload_digest, http.body
    ):
        problem = "digest_mismatch"
    block_digest = block_digest or digest(block)
    payload_digest = payload_digest or digest(http.body)

    response = {
        "Status-Line": http.first_line,
        "Headers": _group_headers_by_name(http.fields),
        "Entity-Length": len(http.body),
        "Entity-Digest": payload_digest,
    }
    if page:
        head = {"Title": page.title, "Metas": page.metas}
        response["HTML-Metadata"] = {"Head": head, "Links": page.links}
    envelope = {
        "Format": source.first_line,
        "WARC-Header-Metadata": _group_headers_by_name(source.fields),
        "Payload-Metadata": {
            "Block-Digest": block_digest,
            "HTTP-Response-Metadata": response,
        },
    }
    contents = {"metadata": ("application/json", json.dumps({"Envelope": envelope}))}
    if page:
        contents["conversion"] = ("text/plain; charset=utf-8", page.text)
    common_fields = {"source_payload_digest": payload_digest, "problem": problem}
    return [
        row | common_fields for row in _linked_records(source, block_digest, contents)
    ]


def _linked_records(
    source: Message, source_digest: str, contents: dict[str, tuple[str, str]]
) -> Iterator[dict]:
    """Yield one record per type, linked to the source. Metadata also links to any conversion."""
    refers_to, uri, date = map(
        source.get, ("warc-record-id", "warc-target-uri", "warc-date")
    )
    source_key = f"{refers_to} {uri} {date} {source_digest}"
    ids = {
        warc_type: f"<{uuid.uuid5(uuid.NAMESPACE_URL, warc_type + source_key).urn}>"
        for warc_type in contents
    }
    for warc_type, (content_type, text) in contents.items():
        block = text.encode("utf-8", "replace")
        block_digest = digest(block)
        fields = [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", ids[warc_type]),
            ("WARC-Date", date),
            ("WARC-Target-URI", uri),
            ("WARC-Refers-To", refers_to),
            (
                "WARC-Concurrent-To",
                ids.get("conversion") if warc_type == "metadata" else None,
            ),
            ("WARC-Block-Digest", block_digest),
            ("Content-Type", content_type),
        ]
        yield {
            "warc_type": warc_type,
            "record_id": ids[warc_type],
            "refers_to": refers_to,
            "target_uri": uri,
            "warc_date": date,
            "block_digest": block_digest,
            "record": format_record(fields, block),
        }


def _content_length(record: Message) -> int | None:
    declared_length = record.get("content-length") or ""
    is_valid = record.first_line.startswith("WARC/") and re.fullmatch(
        "[0-9]{1,15}", declared_length
    )
    return int(declared_length) if is_valid else None


def _group_headers_by_name(fields: list[tuple[str, str]]) -> dict[str, str | list[str]]:
    """Map each header name to its value, or to a list of values if the header is repeated."""
    grouped: dict[str, list[str]] = {}
    for name, value in fields:
        grouped.setdefault(name, []).append(value)
    return {
        name: values if values[1:] else values[0] for name, values in grouped.items()
    }


def _is_digest_mismatch(expected: str | None, data: bytes) -> bool:
    """Return True if a base32 or hex digest doesn't match `data`. Skips unknown algorithms."""
    algorithm, _, value = (expected or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, data).digest()
    return value != actual.hex() and value.upper().rstrip("=") != (
        base64.b32encode(actual).decode().rstrip("=")
    )


def _extract_page(http: Message) -> tuple[Page | None, str | None]:
    """Parse an HTML or text response into (page, problem), flagging truncated payloads."""
    content_type = (http.get("content-type") or "text/html").lower()
    if not content_type.startswith(("text/", *HTML_TYPES)):
        return None, None
    payload = http.body
    if "chunked" in (http.get("transfer-encoding") or "").lower():
        payload = _decode_chunked(payload)
    payload, is_complete = _decompress_payload(
        payload, (http.get("content-encoding") or "identity").lower()
    )
    text = payload.decode(_detect_charset(payload, content_type), "replace")
    page = (
        parse_html(text)
        if content_type.startswith(HTML_TYPES)
        else Page(text, None, [], [])
    )
    return page, None if is_complete else "truncated"


def _decompress_payload(payload: bytes, encoding: str) -> tuple[bytes, bool]:
    """Return the decompressed payload and whether the compressed stream was complete."""
    if encoding == "identity" or not payload:
        return payload, True
    if encoding in ARROW_CODECS:
        stream = pa.CompressedInputStream(
            pa.BufferReader(payload), ARROW_CODECS[encoding]
        )
        data, is_complete = bytearray(), True
        while len(data) <= MAX_UNPACKED_BYTES and (chunk := stream.read(CHUNK_BYTES)):
            data += chunk
    else:
        # Many servers omit the zlib header, whose first byte specifies compression method 8.
        is_raw_deflate = encoding == "deflate" and payload[0] & 0x0F != zlib.DEFLATED
        decompressor = zlib.decompressobj(
            -zlib.MAX_WBITS if is_raw_deflate else zlib.MAX_WBITS | 32
        )
        data = decompressor.decompress(payload, MAX_UNPACKED_BYTES + 1)
        is_complete = decompressor.eof
    if len(data) > MAX_UNPACKED_BYTES:
        raise ValueError("the payload unpacks to an implausible size")
    return bytes(data), is_complete


def _decode_chunked(payload: bytes) -> bytes:
    stream, chunks = io.BytesIO(payload), []
    while (size := int(stream.readline().partition(b";")[0].strip() or b"0", 16)) > 0:
        chunks.append(stream.read(min(size, len(payload))))
        stream.readline()
    return b"".join(chunks)


def _detect_charset(payload: bytes, content_type: str) -> str:
    """Detect the charset using browser precedence: BOM, HTTP header, page declaration, UTF-8."""
    for bom, charset in BYTE_ORDER_MARKS.items():
        if payload.startswith(bom):
            return charset
    if header_charset := _declared_charset(content_type.encode()):
        return header_charset
    # If the declaration is readable as ASCII, the page can't be UTF-16 or UTF-32.
    page_charset = _declared_charset(payload[:1024]) or "utf-8"
    return "utf-8" if page_charset.startswith("utf-") else page_charset


def _declared_charset(text: bytes) -> str | None:
    """Return the charset declared in `text`, if supported. Latin-1 and ASCII map to Windows-1252."""
    if not (charset_match := _CHARSET.search(text)):
        return None
    try:
        name = codecs.lookup(charset_match[1].decode()).name
        # Reject Python's non-text codecs, such as base64.
        b" ".decode(name, "replace")
    except (LookupError, ValueError):
        return None
    return "cp1252" if name in ("ascii", "iso8859-1") else name


def _split_file(content: pa.Buffer) -> Iterator[tuple[int, bytes | None]]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    offset = 0
    try:
        while line := stream.readline():
            if line.strip():
                yield offset, _read_record(line, stream)
            offset = stream.tell()
    except (ValueError, EOFError, OSError, zlib.error):
        yield offset, None


def _read_record(first_line: bytes, stream: BinaryIO) -> bytes:
    parts = [first_line]
    while parts[-1].strip():
        parts.append(stream.readline())
    remaining_bytes = _content_length(parse_message(b"".join(parts)))
    if remaining_bytes is None:
        raise ValueError("no record begins here")
    while remaining_bytes and (chunk := stream.read(min(remaining_bytes, CHUNK_BYTES))):
        parts.append(chunk)
        remaining_bytes -= len(chunk)
    return b"".join(parts if remaining_bytes else [*parts, RECORD_END])


def _batched(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    buffered_rows, buffered_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        buffered_bytes += len(row.get("record") or b"") + 100
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffered_rows, schema)
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield pa.RecordBatch.from_pylist(buffered_rows, schema)

"""Build, read and write web archive (WARC 1.1) records as DataFrames.

Each record is a row with two columns: ``header``, the raw version line and named fields, and
``block``, the record content.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, get, lit, regexp_extract_all

from costloom.errors import require_columns
from costloom.llm.arrays import SLICE_SIZE, slice_batches
from costloom.llm.corpus import text_or_empty

RECORD_SCHEMA = "header string, block binary"
CRLF = "\r\n"

Record = tuple[str, bytes]

_GZIP_MAGIC = b"\x1f\x8b"


def digest(content: bytes) -> str:
    """Return the conventional WARC digest of a block or payload: Base32-encoded SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_record_id(*key_parts: object) -> str:
    """Return a deterministic record ID, so that a retried task writes the same ID."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def build_record(fields: Mapping[str, object], block: bytes) -> Record:
    """Build a record with its length and digest, omitting null fields and escaping line breaks."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {value}" for name, value in all_fields.items() if value is not None
    )
    escaped_lines = (line.replace("\r", "%0D").replace("\n", "%0A") for line in lines)
    return CRLF.join(["WARC/1.1", *escaped_lines, ""]), block


def parse_fields(header: str) -> list[tuple[str, str]]:
    """Parse a WARC or HTTP header into ordered, unfolded name-value pairs, skipping line one."""
    fields: list[tuple[str, str]] = []
    for line in header.split("\n")[1:]:
        if fields and line.startswith((" ", "\t")):
            name, value = fields.pop()
            fields.append((name, f"{value} {line.strip()}"))
        elif ":" in line:
            name, _, value = line.partition(":")
            fields.append((name.strip(), value.strip()))
    return fields


def to_lowercase_field_map(fields: list[tuple[str, str]]) -> dict[str, str]:
    """Map each lowercased field name to its first value, for case-insensitive lookups."""
    return {name.lower(): value for name, value in reversed(fields)}


def header_field(name: str) -> Column:
    """Extract a field from the ``header`` column, or null if it is missing or empty."""
    matches = regexp_extract_all(
        "header", lit(rf"\n(?i:\Q{name}\E):[ \t]*+([^\r\n]+)"), 1
    )
    return get(matches, 0)


def to_record_batches(records: Iterable[Record]) -> Iterator[pa.RecordBatch]:
    """Group records into Arrow batches of bounded size."""
    schema = pa.schema({"header": pa.string(), "block": pa.binary()})
    headers, blocks, size = [], [], 0
    for header, block in records:
        headers.append(header)
        blocks.append(block)
        size += len(header) + len(block)
        if size >= SLICE_SIZE:
            yield pa.record_batch([headers, blocks], schema=schema)
            headers, blocks, size = [], [], 0
    yield pa.record_batch([headers, blocks], schema=schema)


def build_response_records(pages: DataFrame, fetched_at: datetime) -> DataFrame:
    """Convert each row of ``page_id``, ``url`` and ``html`` to an HTTP 200 response record.

    Null HTML becomes an empty body, and a null URL becomes ``about:blank``. The page ID is stored
    in the ``Page-ID`` field. Duplicate rows produce identical records. Other columns are ignored.
    """
    require_columns(pages.columns, ["page_id", "url", "html"], "The page table")
    warc_date = f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def build_response(page_id: int | None, url: str, body: bytes) -> Record:
        payload_digest = digest(body)
        fields = {
            "WARC-Type": "response",
            "WARC-Record-ID": make_record_id(page_id, url, warc_date, payload_digest),
            "WARC-Date": warc_date,
            "WARC-Target-URI": url or "about:blank",
            "WARC-Payload-Digest": payload_digest,
            "Page-ID": page_id,
            "Content-Type": "application/http; msgtype=response",
        }
        http_lines = ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8"]
        http_header = CRLF.join([*http_lines, f"Content-Length: {len(body)}", CRLF])
        return build_record(fields, http_header.encode() + body)

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            yield from to_record_batches(
                map(build_response, *batch.to_pydict().values())
            )

    body = text_or_empty("html").cast("binary").alias("html")
    normalized_pages = pages.select("page_id", text_or_empty("url").alias("url"), body)
    return normalized_pages.mapInArrow(convert_batches, RECORD_SCHEMA)


def write_warc(records: DataFrame, output_dir: str, compress: bool = False) -> None:
    """Write one WARC file per partition to a new directory, optionally gzipping each file.

    Spark's text writer passes bytes through unchanged and commits each task's files exactly once.
    """
    record = concat(concat("header", lit(CRLF)).cast("binary"), "block").cast("string")
    compression = "gzip" if compress else "none"
    records.select(record).write.text(
        output_dir, compression=compression, lineSep=2 * CRLF
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all WARC files at ``path``, whether uncompressed or gzipped per file or per record.

    Records are delimited by their declared lengths, so a block may contain arbitrary bytes and each
    file is read by a single task. Data outside records is skipped. A truncated file yields the
    records before the truncation point. If it is uncompressed, it also yields the partial record,
    which then fails digest verification.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                stream = io.BufferedReader(pa.BufferReader(content.as_buffer()), 2**16)
                is_gzipped = stream.peek(2).startswith(_GZIP_MAGIC)
                yield from to_record_batches(
                    _parse_records(gzip.open(stream) if is_gzipped else stream)
                )

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("content")
        .mapInArrow(parse_files, RECORD_SCHEMA)
    )


def _parse_records(stream: BinaryIO) -> Iterator[Record]:
    try:
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                continue
            header_lines = [line]
            while (line := stream.readline()).strip():
                header_lines.append(line)
            header = b"".join(header_lines).decode(errors="replace")
            content_length = to_lowercase_field_map(parse_fields(header)).get(
                "content-length", ""
            )
            if content_length.isdecimal() and len(content_length) <= 10:
                yield header, stream.read(int(content_length))
    except (EOFError, gzip.BadGzipFile, zlib.error):
        return

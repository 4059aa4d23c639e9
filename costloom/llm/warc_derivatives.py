"""Derive metadata and plain-text records from WARC response records."""

from __future__ import annotations

import base64
import hashlib
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from costloom.errors import require_columns
from costloom.llm import warc
from costloom.llm.arrays import slice_batches
from costloom.llm.corpus import text_or_empty
from costloom.llm.web_content import parse_response, extract_page

# Header fields copied from a response to its derived records.
_INHERITED_FIELDS = ("WARC-Date", "WARC-Target-URI", "Page-ID")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


def derive_records(records: DataFrame) -> DataFrame:
    """Derive ``metadata`` and ``conversion`` records from each response, skipping other types.

    Both reference the response in ``WARC-Refers-To`` and copy its date and target URI. The
    conversion record contains the page's plain text and is only produced for HTML and text
    responses. The metadata record is JSON containing all WARC and HTTP headers of the source, its
    digests and their verification results, the page's title, meta tags and links, and the
    conversion record's ID.

    A null header or block is treated as empty, an empty page produces an empty conversion, and long
    pages are never truncated. IDs are deterministic, so duplicate inputs produce identical derived
    records. Other columns are ignored, empty input produces an empty result, and no shuffle is
    required.
    """
    require_columns(records.columns, ["header", "block"], "The record table")

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return warc.to_record_batches(
            derived_record
            for batch in slice_batches(batches, "block")
            for header, block in zip(*batch.to_pydict().values())
            for derived_record in _build_derived_records(header, block or b"")
        )

    source_records = records.select(text_or_empty("header").alias("header"), "block")
    return source_records.mapInArrow(derive_batches, warc.RECORD_SCHEMA)


def _build_derived_records(header: str, block: bytes) -> Iterator[warc.Record]:
    fields = warc.parse_fields(header)
    field_map = warc.to_lowercase_field_map(fields)
    if field_map.get("warc-type") != "response":
        return
    source_id = field_map.get("warc-record-id") or warc.make_record_id(
        header, warc.digest(block)
    )
    response = parse_response(block)
    page = extract_page(response)

    def build_header_fields(
        record_type: str, content_type: str
    ) -> dict[str, str | None]:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": warc.make_record_id(source_id, record_type),
            "WARC-Refers-To": source_id,
            **{name: field_map.get(name.lower()) for name in _INHERITED_FIELDS},
            "Content-Type": content_type,
        }

    conversion_fields = build_header_fields("conversion", "text/plain; charset=utf-8")
    envelope = {
        "WARC-Header-Metadata": fields,
        "Block": _describe_content(block, field_map.get("warc-block-digest")),
        "Payload": _describe_content(
            response.payload, field_map.get("warc-payload-digest")
        ),
        "HTTP-Response-Metadata": {
            "Status": response.status,
            "Headers": response.headers,
        },
        "HTML-Metadata": page
        and {"Title": page.title, "Metas": page.metas, "Links": page.links},
        "Conversion-Record-ID": page and conversion_fields["WARC-Record-ID"],
    }
    metadata = json.dumps({"Envelope": envelope}).encode()
    yield warc.build_record(
        build_header_fields("metadata", "application/json"), metadata
    )
    if page:
        yield warc.build_record(conversion_fields, page.text.encode(errors="replace"))


def _describe_content(content: bytes, declared_digest: str | None) -> dict[str, object]:
    """Return the length, the digest (computed if undeclared) and whether a declared one matches."""
    algorithm, _, expected = (
        (declared_digest or "").lower().replace("-", "").partition(":")
    )
    verified = None
    if algorithm in _DIGEST_ALGORITHMS:
        actual = hashlib.new(algorithm, content).digest()
        encoded_digests = (
            base64.b32encode(actual).decode().lower().rstrip("="),
            actual.hex(),
        )
        verified = expected.rstrip("=") in encoded_digests
    digest = declared_digest or warc.digest(content)
    return {"Length": len(content), "Digest": digest, "Verified": verified}

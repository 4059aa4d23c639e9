"""Tests for WARC files and derived records. All pages and corrupt files here are synthetic."""

import gzip
import json
from datetime import UTC, datetime

import pytest

from costloom.llm import warc, web_content
from costloom.llm.corpus import TABLES
from costloom.llm.warc_derivatives import derive_records
from costloom.llm.web_content import parse_html, parse_response, extract_page
from tests.llm import corpora

NOON = datetime(2026, 3, 4, 12, tzinfo=UTC)
PAGE = """<!DOCTYPE html><html><head><title>Tea &amp; cake</title><meta name=robots content='none'>
<script>let a = "</p><a href=no>";</script><style>p {}</style></head><body><!-- <p>hidden -->
<h1>Caf&eacute;</h1>
<p>One <b>bo</b>ld   word<br>2 < 3 <A title="x > y" HREF="/a?b&amp;c">here</a>"""
NESTED_WARC_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0é"


def make_response_records(spark, rows):
    pages_df = spark.createDataFrame(rows, TABLES["pages"])
    return warc.build_response_records(
        pages_df.withColumn("header", pages_df.url), NOON
    )


def fields(record):
    return dict(warc.parse_fields(record.header))


def collect_by_warc_type(records_df):
    return {fields(record)["WARC-Type"]: record for record in records_df.collect()}


def test_parse_html_extracts_visible_text_title_and_links():
    page = parse_html(PAGE)
    assert page.text == "Café\nOne bold word\n2 < 3 here"
    assert page.title == "Tea & cake"
    assert page.metas == [{"name": "robots", "content": "none"}]
    assert page.links == [{"path": "A@/href", "url": "/a?b&c"}]


@pytest.mark.parametrize("opening", ["<script>", "<!--", '<a b="', "<p "])
def test_parse_html_ignores_content_after_unclosed_markup(opening):
    assert parse_html("seen" + opening * 100_001).text == "seen"


def test_decodes_chunked_gzipped_latin1_body():
    body = gzip.compress("<p>Größe".encode("latin-1"))
    http_header = (
        "HTTP/1.1 404 Gone\r\nContent-Type: text/html;\r\n charset=ISO-8859-1\r\n"
    )
    http_header += "Content-Encoding: gzip\r\nTransfer-Encoding: chunked\r\n\r\n"
    chunks = b"".join(
        b"%x\r\n%s\r\n" % (len(part), part) for part in (body[:11], body[11:], b"")
    )
    response = parse_response(http_header.encode() + chunks)
    assert (response.status, response.payload, extract_page(response).text) == (
        404,
        body,
        "Größe",
    )


@pytest.mark.parametrize("compress", [False, True])
def test_records_round_trip_through_warc_files(spark, output_dir, compress):
    rows = [
        (1, "http://a.example/", PAGE),
        (2, "x\r\nForged: 1", NESTED_WARC_PAYLOAD),
        (None, None, None),
    ]
    binary_record = warc.build_record({"WARC-Type": "resource"}, bytes(range(256)))
    records_df = make_response_records(spark, rows * 2).union(
        spark.createDataFrame([binary_record], warc.RECORD_SCHEMA)
    )
    warc.write_warc(records_df, output_dir, compress)
    actual = sorted(warc.read_warc(spark, output_dir).collect())
    assert actual == sorted(records_df.collect())
    assert len(actual) == 7 and not any("Forged" in fields(record) for record in actual)


def test_truncated_multi_member_gzip_is_read_up_to_last_complete_record(
    spark, tmp_path
):
    records = [
        warc.build_record({"WARC-Type": "resource"}, b"%d" % n * 50) for n in range(3)
    ]
    members = [
        gzip.compress(b"%s\r\n%s\r\n\r\n" % (header.encode(), block))
        for header, block in records
    ]
    (tmp_path / "cut.warc.gz").write_bytes(b"".join(members)[:-40])
    (tmp_path / "notes.txt").write_text("no archive")
    assert warc.read_warc(spark, str(tmp_path)).collect() == records[:2]


def test_derived_records_reference_source_and_preserve_its_headers(spark):
    source_df = make_response_records(spark, [(9, "http://a.example/", PAGE)])
    source_fields = fields(source_df.first())
    records_by_type = collect_by_warc_type(
        derive_records(corpora.with_conflicting_columns(source_df))
    )
    assert records_by_type["conversion"].block.decode() == parse_html(PAGE).text
    for record in records_by_type.values():
        derived_fields = fields(record)
        assert (
            derived_fields["WARC-Refers-To"]
            == source_fields["WARC-Record-ID"]
            != derived_fields["WARC-Record-ID"]
        )
        assert (derived_fields["WARC-Target-URI"], derived_fields["Page-ID"]) == (
            "http://a.example/",
            "9",
        )
        assert derived_fields["WARC-Date"] == "2026-03-04T12:00:00Z"
        assert derived_fields["WARC-Block-Digest"] == warc.digest(record.block)
        assert int(derived_fields["Content-Length"]) == len(record.block)

    envelope = json.loads(records_by_type["metadata"].block)["Envelope"]
    assert dict(envelope["WARC-Header-Metadata"]) == source_fields
    expected_payload = {
        "Length": len(PAGE),
        "Digest": warc.digest(PAGE.encode()),
        "Verified": True,
    }
    assert envelope["Payload"] == expected_payload
    assert envelope["HTTP-Response-Metadata"]["Status"] == 200
    assert (
        envelope["Conversion-Record-ID"]
        == fields(records_by_type["conversion"])["WARC-Record-ID"]
    )


def test_digest_is_base32_sha1():
    assert warc.digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_corrupt_image_yields_only_metadata_and_non_responses_are_skipped(spark):
    image_response = b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89PNG"
    header, block = warc.build_record({"WARC-Type": "response"}, image_response)
    rows = [
        (header, block + b"!"),
        warc.build_record({"WARC-Type": "request"}, b""),
        (None, None),
    ]
    [metadata] = derive_records(
        spark.createDataFrame(rows, warc.RECORD_SCHEMA)
    ).collect()
    assert json.loads(metadata.block)["Envelope"]["Block"]["Verified"] is False


def test_converts_null_duplicate_and_very_long_pages(spark):
    rows = [
        (None, None, None),
        (1, "u", "<p>line" * 400_000),
        (2, "v", "x"),
        (2, "v", "x"),
    ]
    derived_df = derive_records(make_response_records(spark, rows))
    conversions = derived_df.filter(
        warc.header_field("warc-type") == "conversion"
    ).collect()
    assert sorted(len(record.block) for record in conversions) == [
        0,
        1,
        1,
        5 * 400_000 - 1,
    ]
    assert len(set(conversions)) == 3


def test_empty_input_yields_no_records(spark, output_dir):
    warc.write_warc(make_response_records(spark, []), output_dir)
    assert derive_records(warc.read_warc(spark, output_dir)).collect() == []


def test_gzipped_page_over_64_mib_is_converted_without_truncation(spark):
    body = (
        PAGE.encode()
        + (b"<!--" + b" " * 2**16 + b"-->") * 1100
        + b"<p>End <img src=last>"
    )
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Encoding: gzip\r\n\r\n"
    )
    record = warc.build_record(
        {"WARC-Type": "response"}, http_header + gzip.compress(body, 1)
    )
    records_by_type = collect_by_warc_type(
        derive_records(spark.createDataFrame([record], warc.RECORD_SCHEMA))
    )
    assert (
        records_by_type["conversion"].block.decode() == parse_html(PAGE).text + "\nEnd"
    )
    html_metadata = json.loads(records_by_type["metadata"].block)["Envelope"][
        "HTML-Metadata"
    ]
    assert (html_metadata["Title"], html_metadata["Links"][-1]["url"]) == (
        "Tea & cake",
        "last",
    )


@pytest.mark.parametrize("kind", ["text/html", "text/plain"])
@pytest.mark.parametrize(
    ("declared", "actual"),
    [
        ("utf-8", "utf-8-sig"),
        ("utf-16", "utf-16"),
        ("utf-16", "utf-16-le"),
        ("hex", "utf-8"),
    ],
)
def test_extract_page_is_independent_of_chunk_boundaries(
    monkeypatch, kind, declared, actual
):
    body = f"{PAGE} Größe 😀 <a href='open>{PAGE}<b c=\"never>closed".encode(actual)
    headers = [("Content-Type", f"{kind}; charset={declared}")]
    expected = extract_page(web_content.Response(200, headers, body))
    headers = [*headers, ("Content-Encoding", "gzip")]
    for chunk_size in range(4, 120):
        monkeypatch.setattr(web_content, "PIECE_BYTES", chunk_size)
        assert (
            extract_page(web_content.Response(200, headers, gzip.compress(body)))
            == expected
        )
    assert extract_page(web_content.Response(200, headers, b"not packed")) is None

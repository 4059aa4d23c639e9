"""Parse archived HTTP responses into headers, payload and page text."""

from __future__ import annotations

import codecs
import html
import re
import sys
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

from costloom.llm.warc import to_lowercase_field_map, parse_fields

# Chunk size for streaming decompression and parsing. The number of chunks is not limited.
PIECE_BYTES = 1024**2

_HEADER_END = re.compile(rb"\r?\n\r?\n|\Z")
_STATUS_LINE = re.compile(r"HTTP/\S+ +(\d{3})")
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]{1,8})[^\n]*\n")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.IGNORECASE)

# Elements that start a new line in the extracted text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote br caption dd details div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th
    tr ul""".split()
)
# Maps each linking element to the attribute that holds its URL.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
}

_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"""<(?: (script|style|template|title)(?![\w-]){_TAG_REST}>?(.*?)(?:</\1[^>]*+>?|\Z)
            | (/?[a-z][^\s/>]*+)({_TAG_REST})>?
            | !--.*?(?:-->|\Z)
            | [!?][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
# Accepts unterminated quotes, since the closing quote may arrive in a later chunk.
_PARTIAL_MARKUP = re.compile(
    _MARKUP.pattern.replace('[^"]*+"', '[^"]*+"?').replace("[^']*+'", "[^']*+'?"),
    _MARKUP.flags,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)\s*+(?:=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


class Response(NamedTuple):
    """An HTTP response. ``payload`` is the raw body with any chunked transfer encoding removed."""

    status: int | None
    headers: list[tuple[str, str]]
    payload: bytes


class Page(NamedTuple):
    """A page's visible text (one line per block element), title, meta tags and links."""

    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def parse_response(block: bytes) -> Response:
    """Parse a response block. A non-HTTP block is treated entirely as payload."""
    if not block.startswith(b"HTTP/"):
        return Response(None, [], block)
    header_end = _HEADER_END.search(block)
    header_text = block[: header_end.start()].decode("latin-1")
    body = block[header_end.end() :]
    status_match = _STATUS_LINE.match(header_text)
    headers = parse_fields(header_text)
    if (
        "chunked"
        in to_lowercase_field_map(headers).get("transfer-encoding", "").lower()
    ):
        body = _decode_chunked_body(body)
    return Response(status_match and int(status_match[1]), headers, body)


def extract_page(response: Response) -> Page | None:
    """Extract an HTML or plain-text page. Return None for other types or if decompression fails."""
    header_map = to_lowercase_field_map(response.headers)
    content_type = header_map.get("content-type", "").lower()
    if "html" not in content_type and not content_type.startswith("text/plain"):
        return None
    encoding = header_map.get("content-encoding", "").lower()
    # Retry as UTF-8 if the declared charset is unknown or decoding fails.
    for charset_hint in (content_type, "charset=utf-8"):
        chunks = _decode_text_chunks(
            _decompress_payload(response.payload, encoding), charset_hint
        )
        try:
            if "html" in content_type:
                return _parse_html_chunks(chunks)
            return Page("".join(chunks), None, [], [])
        except (LookupError, UnicodeError):
            continue
        except zlib.error:
            break
    return None


def parse_html(source: str) -> Page:
    """Parse HTML in a single pass, tolerating malformed nesting and truncated input."""
    return _parse_html_chunks([source])


def _split_at_markup_boundaries(chunks: Iterable[str]) -> Iterator[str]:
    """Re-chunk the input so that splits only occur after a tag, comment or hidden element."""
    buffer, carryover_length = "", 0
    for chunk in chunks:
        # Wait for the buffer to double before rescanning, so one long element takes linear time.
        if len(buffer) > 2 * carryover_length:
            markup_ends = (markup.end() for markup in _PARTIAL_MARKUP.finditer(buffer))
            split_at = max((end for end in markup_ends if end < len(buffer)), default=0)
            yield buffer[:split_at]
            buffer, carryover_length = buffer[split_at:], len(buffer) - split_at
        buffer += chunk
    yield buffer


def _tokenize_html(source: str) -> Iterator[tuple[str | None, ...]]:
    """Yield the leading text, then each markup match's capture groups with the following text."""
    return zip(*[chain([None] * 4, _MARKUP.split(source))] * 5)


def _parse_html_chunks(chunks: Iterable[str]) -> Page:
    tokens = chain.from_iterable(
        map(_tokenize_html, _split_at_markup_boundaries(chunks))
    )
    lines, title, metas, links = [[]], None, [], []
    for hidden_tag, hidden_content, tag, attributes, text in tokens:
        if tag:
            tag = tag.lower()
            if tag.lstrip("/") in _BLOCK_TAGS:
                lines.append([])
            elif tag == "meta":
                metas.append(_parse_attributes(attributes))
            elif tag in _LINK_ATTRIBUTES and (
                url := _parse_attributes(attributes).get(_LINK_ATTRIBUTES[tag])
            ):
                links.append(
                    {"path": f"{tag.upper()}@/{_LINK_ATTRIBUTES[tag]}", "url": url}
                )
        elif hidden_tag and title is None and hidden_tag.lower() == "title":
            title = _normalize_text(hidden_content)
        if text:
            lines[-1].append(text)
    text = "\n".join(
        filter(None, (_normalize_text("".join(line)) for line in lines if line))
    )
    return Page(text, title, metas, links)


def _normalize_text(markup: str) -> str:
    return " ".join(html.unescape(markup).split())


def _parse_attributes(source: str) -> dict[str, str]:
    matches = _ATTRIBUTE.findall(source)
    return {name.lower(): html.unescape(a or b or c) for name, a, b, c in matches}


def _decode_chunked_body(body: bytes) -> bytes:
    chunks, offset = [], 0
    while (size_match := _CHUNK_SIZE.match(body, offset)) and (
        not chunks or chunks[-1]
    ):
        offset = size_match.end() + int(size_match[1], 16)
        chunks.append(body[size_match.end() : offset])
    return b"".join(chunks) if chunks else body


def _decompress_payload(payload: bytes, encoding: str) -> Iterator[bytes]:
    if encoding in ("", "identity"):
        yield payload
        return
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
    while not decompressor.eof and (
        chunk := decompressor.decompress(payload, PIECE_BYTES)
    ):
        yield chunk
        payload = decompressor.unconsumed_tail


def _decode_text_chunks(chunks: Iterator[bytes], content_type: str) -> Iterator[str]:
    first_chunk = next(chunks, b"")
    second_chunk = next(chunks, None)
    charset_match = _CHARSET.search(content_type) or _CHARSET.search(
        first_chunk[:1024].decode("latin-1")
    )
    charset = codecs.lookup(charset_match[1] if charset_match else "utf-8").name
    # bytes.decode also rejects non-text codecs.
    first_text = first_chunk.decode(charset, errors="replace")
    if second_chunk is None:
        yield first_text.removeprefix("\ufeff")
        return
    if charset in ("utf-16", "utf-32"):
        # The incremental UTF-16 and UTF-32 decoders require a byte order mark (BOM).
        boms = tuple(
            "\ufeff".encode(f"{charset}-{byte_order}") for byte_order in ("le", "be")
        )
        charset += "" if first_chunk.startswith(boms) else f"-{sys.byteorder[0]}e"
    decoder = codecs.getincrementaldecoder(charset)(errors="replace")
    yield decoder.decode(first_chunk + second_chunk).removeprefix("\ufeff")
    yield from map(decoder.decode, chunks)
    yield decoder.decode(b"", final=True)

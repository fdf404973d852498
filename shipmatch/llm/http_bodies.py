"""Decode raw HTTP response bodies recorded by a crawler into page text (RFC 9110 and 9112).

Crawlers truncate long responses, and some decode a body but leave its encoding header in place. Each step therefore
decodes as much as it can, and returns the body unchanged if it does not match the declared encoding.
"""

import codecs
import re
import zlib

import pyarrow as pa

from shipmatch.workers import register_pickle_by_value

register_pickle_by_value(__name__)

BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# The HTML standard requires a page to declare its charset within this many bytes.
CHARSET_SNIFF_BYTES = 1024
# Maps HTTP content encodings to Arrow codec names.
ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}

_CHUNK_HEADER_PATTERN = re.compile(
    rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[ \t]*(?:;[^\n]*|\r)?\n"
)
_CHARSET_PATTERN = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_META_TAG_PATTERN = re.compile(r"<meta\s[^>]*", re.IGNORECASE)


def _decode_chunked(body: bytes) -> bytes:
    chunks, position = [], 0
    while chunk_header := _CHUNK_HEADER_PATTERN.match(body, position):
        position = chunk_header.end() + int(chunk_header[1], 16)
        chunks.append(body[chunk_header.end() : position])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else body


def _inflate(body: bytes, encoding: str) -> bytes:
    """Decompress a gzip or deflate body. Servers send ``deflate`` both with and without the required zlib header."""
    auto_detect_wbits = 32 + zlib.MAX_WBITS
    raw_wbits = -zlib.MAX_WBITS
    for wbits in (
        (auto_detect_wbits, raw_wbits)
        if encoding == "deflate"
        else (auto_detect_wbits,)
    ):
        try:
            return zlib.decompressobj(wbits).decompress(body)
        except zlib.error:
            continue
    return body


def _apply_decoder(body: bytes, encoding: str) -> bytes:
    if encoding == "chunked":
        return _decode_chunked(body)
    if encoding in ("gzip", "x-gzip", "deflate"):
        return _inflate(body, encoding)
    if encoding in ARROW_CODECS:
        try:
            return pa.input_stream(
                pa.py_buffer(body), compression=ARROW_CODECS[encoding]
            ).read()
        except OSError:
            return body
    return body


def decode_http_body(headers: dict[str, str], body: bytes) -> bytes:
    """Decode the body's transfer and content encodings in reverse order of application."""
    encodings = (
        f"{headers.get('content-encoding', '')},{headers.get('transfer-encoding', '')}"
    )
    for encoding in reversed(encodings.lower().split(",")):
        body = _apply_decoder(body, encoding.strip())
    return body


def decode_page_text(content_type: str, body: bytes) -> str:
    """Decode the body using the first known charset from the content type, a byte order mark or a meta tag.

    Falls back to UTF-8. Invalid bytes become replacement characters.
    """
    bom_charsets = (
        charset for bom, charset in BYTE_ORDER_MARKS.items() if body.startswith(bom)
    )
    meta_tags = " ".join(
        _META_TAG_PATTERN.findall(body[:CHARSET_SNIFF_BYTES].decode("latin-1"))
    )
    for charset in (
        *_CHARSET_PATTERN.findall(content_type),
        *bom_charsets,
        *_CHARSET_PATTERN.findall(meta_tags),
    ):
        try:
            return body.decode(charset, errors="replace")
        except (LookupError, UnicodeError):
            continue
    return body.decode(errors="replace")

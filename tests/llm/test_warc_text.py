# The pages in this file are synthetic test data, and some are deliberately corrupted.

import gzip
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_text
from tonegauge.llm.warc_text import decode_payload

PAGE = f"<p>{generate_text(1, 3000)} 😀</p>"
MAX_PAYLOAD_BYTES = 1 << 20


def chunked(body):
    chunks = [*(body[start : start + 1000] for start in range(0, len(body), 1000)), b""]
    return b"".join(b"%X;note=1\r\n%s\r\n" % (len(chunk), chunk) for chunk in chunks)


CONTENT_ENCODINGS = [
    ("identity", bytes),
    ("gzip", gzip.compress),
    ("deflate", zlib.compress),
    ("deflate", lambda body: zlib.compress(body, wbits=-zlib.MAX_WBITS)),
    ("br", lambda body: pa.compress(body, "brotli", asbytes=True)),
    ("zstd", lambda body: pa.compress(body, "zstd", asbytes=True)),
    ("deflate, GZIP", lambda body: gzip.compress(zlib.compress(body))),
]


def extract_response_text(body, *headers):
    return decode_payload(
        body,
        "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]),
        "application/http",
        MAX_PAYLOAD_BYTES,
    )


@pytest.mark.parametrize(("coding", "encode"), CONTENT_ENCODINGS)
def test_decodes_content_encodings_with_and_without_chunking(coding, encode):
    body = encode(PAGE.encode())
    header = f"content-encoding: {coding}"
    assert (
        extract_response_text(body, header)
        == extract_response_text(chunked(body), "Transfer-Encoding: chunked", header)
        == PAGE
    )
    assert extract_response_text(b"", header) == ""


@pytest.mark.parametrize(("coding", "encode"), CONTENT_ENCODINGS[1:])
def test_size_limit_applies_only_to_decompression(coding, encode):
    assert (
        extract_response_text(
            encode(b"a" * MAX_PAYLOAD_BYTES), f"Content-Encoding: {coding}"
        )
        == "a" * MAX_PAYLOAD_BYTES
    )
    assert (
        extract_response_text(
            encode(b"a" * (MAX_PAYLOAD_BYTES + 1)), f"Content-Encoding: {coding}"
        )
        is None
    )
    assert (
        extract_response_text(b"a" * 2 * MAX_PAYLOAD_BYTES)
        == "a" * 2 * MAX_PAYLOAD_BYTES
    )


def test_handles_already_decoded_and_truncated_bodies():
    headers = "Content-Encoding: gzip", "Transfer-Encoding: chunked"
    assert extract_response_text(PAGE.encode(), *headers) == PAGE
    partial_text = extract_response_text(
        chunked(gzip.compress(PAGE.encode()))[:5500], *headers
    )
    assert len(partial_text) > 5000 and PAGE.startswith(partial_text[:-1])


@pytest.mark.parametrize(
    ("text", "charset", "media_type"),
    [
        ("привет", "koi8-r", 'text/plain; Charset="KOI8-R"'),
        ("“café”", "cp1252", "text/html;charset=iso-8859-1"),
        ("café", "cp1252", "text/html"),
        ("café", "utf-8", "application/ld+json; charset=nonsense"),
        ("café", "utf-16", "text/html; charset=utf-8"),
        ("<meta charset=windows-1251>привет", "cp1251", "text/html"),
        ("<meta charset=windows-1251>привет", "utf-8", "text/html; charset=utf-8"),
        ("<meta charset=UTF-16>привет", "utf-8", "text/html"),
        (
            "<?xml version='1.0' encoding='Shift_JIS'?>①漢字",
            "cp932",
            "application/xhtml+xml",
        ),
        ("\\ud800", "ascii", "text/plain; charset=unicode_escape"),
        ("00ff", "ascii", "text/plain; charset=hex"),
    ],
)
def test_detects_charset_from_bom_header_or_markup(text, charset, media_type):
    assert (
        extract_response_text(text.encode(charset), f"Content-Type: {media_type}")
        == text
    )
    assert (
        decode_payload(text.encode(charset), None, media_type, MAX_PAYLOAD_BYTES)
        == text
    )


@pytest.mark.parametrize(
    "field",
    [
        "Content-Type: image/png",
        "Content-Encoding: unheard-of",
        "Content-Encoding: zstd",
    ],
)
def test_returns_none_for_non_text_or_undecodable_payload(field):
    assert extract_response_text(b"plain words", field) is None


@settings(deadline=None, database=None)
@given(
    st.binary(),
    st.sampled_from([b"", b"\x1f\x8b", b"f\r\n"]),
    st.sampled_from(["chunked", *dict(CONTENT_ENCODINGS)]),
)
def test_decoding_arbitrary_bytes_never_raises_or_returns_invalid_unicode(
    body, prefix, coding
):
    (
        extract_response_text(prefix + body, f"Transfer-Encoding: {coding}") or ""
    ).encode()

"""Decode archived payloads to text. Crawlers store them as sent: possibly chunked, compressed and in any charset."""

import codecs
import re
import zlib
from contextlib import suppress

import pyarrow as pa

_TEXTUAL_TYPE = re.compile(
    r"\s*(text/|[^;]*[/+-](xml|json|javascript|warc-fields)\s*(;|$)|;|$)", re.IGNORECASE
)
_CHUNK_HEAD = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_CHARSET = re.compile(
    r"""(?:charset|encoding)\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII
)
_DECLARATION = re.compile(rf"<(?:meta|\?xml)\b[^>]*?{_CHARSET.pattern}", _CHARSET.flags)
_DECLARATION_BYTES = 1024
_READ_BYTES = 1 << 18
_GZIP_MAGIC = b"\x1f\x8b"
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Browsers decode these charsets as their supersets, and pages rely on that.
_CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gb18030",
    "shift_jis": "cp932",
}
# Python codecs that are not web charsets. Some produce strings that are not valid Unicode.
_DISALLOWED_CODECS = (
    "idna",
    "punycode",
    "raw-unicode-escape",
    "undefined",
    "unicode-escape",
    "utf-7",
)


def decode_payload(
    payload: bytes, http_head: str | None, content_type: str | None, max_bytes: int
) -> str | None:
    """Reverse the content and transfer encodings listed in `http_head`, then decode the payload to text.

    The charset comes from the byte order mark, the header or the page's own declaration. It defaults to UTF-8, or
    Windows-1252 if there are no valid multibyte UTF-8 sequences. The record's `content_type` is used only when there
    is no HTTP head. A truncated body yields partial text if its encoding allows. Returns None for non-text media
    types, unknown encodings, corrupt bodies and bodies that decompress to more than `max_bytes`.
    """
    media_type = (
        (content_type or "") if http_head is None else _field(http_head, "content-type")
    )
    if not _TEXTUAL_TYPE.match(media_type):
        return None
    encodings = ",".join(
        _field(http_head or "", name)
        for name in ("content-encoding", "transfer-encoding")
    )
    try:
        for encoding in reversed(re.findall(r"[\w-]+", encodings.lower())):
            payload = _decode_http_body(encoding, payload, max_bytes)
    except (OSError, ValueError, zlib.error):
        return None
    return _decode_text(payload, media_type)


def _field(http_head: str, name: str) -> str:
    return ",".join(
        re.findall(rf"^{name}:([^\r\n]*)", http_head, re.IGNORECASE | re.MULTILINE)
    )


def _decode_http_body(encoding: str, body: bytes, max_bytes: int) -> bytes:
    """Reverse one HTTP encoding. Some crawlers dechunk or gunzip but keep the header; such bodies pass through."""
    match encoding:
        case "identity":
            return body
        case "chunked":
            return _dechunk(body) if _CHUNK_HEAD.match(body) else body
        case "gzip" | "x-gzip" if not body.startswith(_GZIP_MAGIC):
            return body
        case "gzip" | "x-gzip" | "deflate":
            inflated = _inflate(body, max_bytes + 1)
        case "br" | "zstd":
            inflated = _decompress(
                body, "brotli" if encoding == "br" else encoding, max_bytes + 1
            )
        case _:
            raise ValueError(f"Unknown coding: {encoding}")
    if len(inflated) > max_bytes:
        raise ValueError(f"A body inflates to more than {max_bytes} bytes")
    return inflated


def _dechunk(body: bytes) -> bytes:
    chunks, offset = [], 0
    while (chunk_header := _CHUNK_HEAD.match(body, offset)) and (
        n_bytes := int(chunk_header[1], 16)
    ):
        offset = chunk_header.end() + n_bytes
        chunks.append(body[chunk_header.end() : offset])
    return b"".join(chunks)


def _inflate(body: bytes, read_limit: int) -> bytes:
    """Decompress gzip or deflate. Servers may omit the zlib header, detected as two bytes forming a multiple of 31."""
    has_header = body.startswith(_GZIP_MAGIC) or (
        body[:1] and body[0] % 16 == 8 and int.from_bytes(body[:2]) % 31 == 0
    )
    return zlib.decompressobj(
        32 + zlib.MAX_WBITS if has_header else -zlib.MAX_WBITS
    ).decompress(body, read_limit)


def _decompress(body: bytes, codec: str, read_limit: int) -> bytes:
    content = bytearray()
    with pa.CompressedInputStream(pa.BufferReader(body), codec) as stream:
        while len(content) < read_limit and (chunk := stream.read(_READ_BYTES)):
            content += chunk
    return bytes(content)


def _decode_text(content: bytes, media_type: str) -> str:
    for bom, charset in _BYTE_ORDER_MARKS.items():
        if content.startswith(bom):
            return content.decode(charset, "replace")
    # Ignore in-page UTF-16 declarations: a tag that is readable as ASCII cannot be UTF-16.
    declared = _DECLARATION.findall(content[:_DECLARATION_BYTES].decode("latin-1"))
    for label in (
        *_CHARSET.findall(media_type),
        *(label for label in declared if "utf-16" not in label.lower()),
    ):
        with suppress(LookupError):
            if (charset := codecs.lookup(label).name) not in _DISALLOWED_CODECS:
                return content.decode(
                    _CHARSET_SUPERSETS.get(charset, charset), "replace"
                )
    return content.decode(
        "cp1252" if content.decode(errors="ignore").isascii() else "utf-8", "replace"
    )

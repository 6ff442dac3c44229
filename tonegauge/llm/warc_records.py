"""Read and write individual WARC records (ISO 28500), either uncompressed or as one gzip member per record."""

import io
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

Headers = dict[str, str]
Record = tuple[Headers, Callable[[], bytes]]

_GZIP_MAGIC = b"\x1f\x8b"
# Gzip header with an extra field, "ML", that stores the member length so readers can seek past the member.
# Other programs ignore the field.
_SIZED_MEMBER_PREFIX = (
    _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff" + b"\x0c\x00" + b"ML\x08\x00"
)
_LENGTH = struct.Struct("<Q")
_TRAILER = struct.Struct("<II")
_HEADER_BYTES = 512
_MAX_LINE_BYTES = 1 << 24
_MAX_LENGTH_DIGITS = 13
# Maximum size of a Spark binary value.
_MAX_BLOCK_BYTES = (1 << 31) - 1
_SKIP_BYTES = 1 << 16
_TRUNCATED_MESSAGE = "The archive ends inside a record"


def encode_record(headers: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialise one record. Line breaks in header values are percent-encoded so they cannot terminate the header."""
    fields = (
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in headers.items()
    )
    record = (
        "\r\n".join(
            ["WARC/1.1", *fields, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )
    if not compress:
        return record
    deflater = zlib.compressobj(level=3, wbits=-zlib.MAX_WBITS)
    body = (
        deflater.compress(record)
        + deflater.flush()
        + _TRAILER.pack(zlib.crc32(record), len(record) & 0xFFFFFFFF)
    )
    return (
        _SIZED_MEMBER_PREFIX
        + _LENGTH.pack(len(_SIZED_MEMBER_PREFIX) + _LENGTH.size + len(body))
        + body
    )


def read_records(file: BinaryIO, start: int, end: int) -> Iterator[Record]:
    """Yield `(headers, read_block)` for each record in a byte range aligned to record boundaries.

    Header names are lowercased. If `read_block` is not called, the block is skipped: by seeking in uncompressed
    files and sized gzip members, and by decompressing and discarding it in other gzip files.
    """
    while file.seek(start) < end:
        head = file.read(len(_SIZED_MEMBER_PREFIX) + _LENGTH.size)
        file.seek(start)
        if not head.startswith(_SIZED_MEMBER_PREFIX):
            yield from (
                _read_gzip_records(file, end)
                if head.startswith(_GZIP_MAGIC)
                else _read_plain_records(file, end)
            )
            return
        start += max(
            int.from_bytes(head[len(_SIZED_MEMBER_PREFIX) :], "little"), len(head)
        )
        if start > end:
            raise ValueError(_TRUNCATED_MESSAGE)
        yield _read_single_record(_read_gzip_records(file, start))


def _read_plain_records(file: BinaryIO, end: int) -> Iterator[Record]:
    def skip(n_bytes: int) -> bool:
        target_offset = file.tell() + n_bytes
        return file.seek(min(target_offset, end)) == target_offset

    return _parse_records(file, lambda: file.tell() >= end, skip)


def _read_gzip_records(file: BinaryIO, end: int) -> Iterator[Record]:
    inflated = io.BufferedReader(_Inflater(file, end), _HEADER_BYTES)
    return _parse_records(
        inflated, lambda: False, lambda n_bytes: _discard_bytes(inflated, n_bytes)
    )


def _read_single_record(member_records: Iterator[Record]) -> Record:
    """Return a gzip member's record. Reading its block consumes the rest of the member to verify the checksum."""
    headers, read_block = next(member_records, (None, None))
    if headers is None:
        raise ValueError("A gzip member holds no record")

    def read_and_verify() -> bytes:
        block = read_block()
        next(member_records, None)
        return block

    return headers, read_and_verify


def _parse_records(
    stream: BinaryIO, is_at_end: Callable[[], bool], skip: Callable[[int], bool]
) -> Iterator[Record]:
    n_unread = 0

    def read_block() -> bytes:
        nonlocal n_unread
        if n_unread > _MAX_BLOCK_BYTES:
            raise ValueError(f"A block of {n_unread} bytes is too large to read")
        block = stream.read(n_unread)
        if len(block) < n_unread:
            raise ValueError(_TRUNCATED_MESSAGE)
        n_unread = 0
        return block

    while not is_at_end() and (line := stream.readline(_MAX_LINE_BYTES)):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected the start of a record, found {line[:40]!r}")
        headers = _read_headers(stream)
        n_unread = int(headers["content-length"])
        yield headers, read_block
        if not skip(n_unread):
            raise ValueError(_TRUNCATED_MESSAGE)


def _read_headers(stream: BinaryIO) -> Headers:
    """Parse headers, unfolding continuation lines (leading space or tab) and joining repeated fields with commas."""
    headers, name = {}, ""
    while (
        line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t":
            separator, value = " ", line
        else:
            name, _, value = line.partition(":")
            name, separator = name.lower(), ", "
        value = value.strip(" \t")
        headers[name] = (
            headers[name] + separator + value if headers.get(name) else value
        )
    length = headers.get("content-length", "")
    if not length.isdecimal() or len(length.lstrip("0")) > _MAX_LENGTH_DIGITS:
        raise ValueError("A record has no valid Content-Length")
    return headers


def _discard_bytes(stream: BinaryIO, n_bytes: int) -> bool:
    while n_bytes and (chunk := stream.read(min(n_bytes, _SKIP_BYTES))):
        n_bytes -= len(chunk)
    return n_bytes == 0


class _Inflater(io.RawIOBase):
    """A stream over concatenated gzip members. Unlike `gzip.GzipFile`, it decompresses only the bytes requested."""

    def __init__(self, file: BinaryIO, end: int):
        self._file, self._end = file, end
        self._member, self._pending = None, b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while True:
            self._pending = self._pending or self._file.read(
                min(len(buffer) + 4096, self._end - self._file.tell())
            )
            if self._member is None or self._member.eof:
                if not self._pending:
                    return 0
                self._member = zlib.decompressobj(16 + zlib.MAX_WBITS)
            content = self._member.decompress(self._pending, len(buffer))
            if not (content or self._pending or self._member.eof):
                raise ValueError(_TRUNCATED_MESSAGE)
            self._pending = (
                self._member.unused_data
                if self._member.eof
                else self._member.unconsumed_tail
            )
            if content:
                buffer[: len(content)] = content
                return len(content)

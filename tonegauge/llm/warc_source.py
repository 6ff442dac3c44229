"""Python data source that provides the `warc` format for `spark.read` and `DataFrame.write`.

The reader plans partitions from the file listing, evaluates pushed-down predicates on each record's headers, and reads
blocks only for matching records. Paths can be on any file system that PyArrow supports.
"""

import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    Filter,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructType,
)

from tonegauge.llm.warc_filters import to_predicate, get_filter_column
from tonegauge.llm.warc_records import Headers, encode_record, read_records
from tonegauge.llm.warc_text import decode_payload

# Maps column names to standard WARC header fields.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
}
# Guards against decompression bombs, where a few kilobytes expand to gigabytes.
MAX_INFLATED_BYTES = 64 << 20

_HTTP_HEAD = re.compile(rb"(?:HTTP/[0-9.]+ ([0-9]{3}))?.*?(?:\r?\n\r?\n|\Z)", re.DOTALL)
_ARCHIVE_PATH_PATTERN = re.compile(r"(/[^._/][^/]*)+\.(warc|wet|wat)(\.gz)?")
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1 << 10
_BUFFER_BYTES = 1 << 16
_OPEN_COST_BYTES = 1 << 20


class WarcDataSource(DataSource):
    """WARC source with one row per record: `file`, the header columns, `content_length`, `headers` (lowercase keys),
    and the block split into `http_status`, `http_head` (both null for non-HTTP records) and `payload`.

    Common options: `header_columns` (additional columns, as `column=Header-Name,...`).
    Read options: `payloads` (false omits the three block columns), `texts` (true adds the decoded payload as `text`),
    `max_inflated_bytes` (decompressed size above which `text` is null), `report_damage` (true reports corrupt
    archives in a `damage` column instead of failing) and `partition_bytes` (target partition size).
    Write options: `compression` (`gzip` or `none`), `file_bytes` (size at which to roll over to a new file) and
    `split_bytes` (spacing of the record offsets in each file's sidecar index, which readers use as split points).
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        schema = StructType()
        for column in ("file", *self._header_columns()):
            schema.add(column, StringType())
        schema.add("content_length", LongType()).add(
            "headers", MapType(StringType(), StringType())
        )
        if self._is_on("payloads", True):
            schema.add("http_status", IntegerType()).add("http_head", StringType()).add(
                "payload", BinaryType()
            )
        if self._is_on("texts", False):
            schema.add("text", StringType())
        if self._is_on("report_damage", False):
            schema.add("damage", StringType())
        return schema

    def reader(self, schema: StructType) -> "WarcReader":
        partition_bytes = int(self.options.get("partition_bytes", 128 << 20))
        max_inflated_bytes = int(
            self.options.get("max_inflated_bytes", MAX_INFLATED_BYTES)
        )
        return WarcReader(
            self.options["path"],
            schema,
            self._header_columns(),
            partition_bytes,
            max_inflated_bytes,
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("Archives are only appended to")
        compression = self.options.get("compression", "gzip")
        if compression not in ("gzip", "none"):
            raise ValueError(f"Unknown compression: {compression}")
        sizes = int(self.options.get("file_bytes", 1 << 30)), int(
            self.options.get("split_bytes", 1 << 20)
        )
        return WarcWriter(
            self.options["path"], self._header_columns(), compression == "gzip", *sizes
        )

    def _is_on(self, option: str, default: bool) -> bool:
        return self.options.get(option, str(default)).lower() == "true"

    def _header_columns(self) -> dict[str, str]:
        pairs = filter(None, self.options.get("header_columns", "").split(","))
        return HEADER_COLUMNS | dict(pair.split("=") for pair in pairs)


@dataclass
class WarcPartition(InputPartition):
    """Byte ranges `(file, start, end)` aligned to record boundaries."""

    ranges: list[tuple[str, int, int]]


class WarcReader(DataSourceReader):
    def __init__(
        self,
        path: str,
        schema: StructType,
        header_columns: dict[str, str],
        partition_bytes: int,
        max_inflated: int,
    ):
        self._path = path
        self._partition_bytes = partition_bytes
        self._max_inflated = max_inflated
        self._schema = to_arrow_schema(schema)
        self._columns = set(schema.names)
        self._fields = {column: name.lower() for column, name in header_columns.items()}
        self._conditions: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Push down supported filters on header columns and yield the rest for Spark to evaluate."""
        for condition in filters:
            if get_filter_column(condition) in (
                *self._fields,
                "content_length",
            ) and to_predicate(condition):
                self._conditions.append(condition)
            else:
                yield condition

    def partitions(self) -> list[WarcPartition]:
        """Split large files at indexed offsets and bin-pack small ones. Files without an index are read whole."""
        partitions, n_bytes = [WarcPartition([])], 0
        for file, start, end in self._ranges():
            if n_bytes and n_bytes + end - start > self._partition_bytes:
                partitions.append(WarcPartition([]))
                n_bytes = 0
            partitions[-1].ranges.append((file, start, end))
            n_bytes += end - start + _OPEN_COST_BYTES
        return partitions

    def read(self, partition: WarcPartition) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for row in chain.from_iterable(
            self._rows(*byte_range) for byte_range in partition.ranges
        ):
            rows.append(row)
            n_bytes += (
                _ROW_BYTES + len(row.get("payload", b"")) + len(row.get("text") or "")
            )
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _ranges(self) -> Iterator[tuple[str, int, int]]:
        filesystem, root = _resolve_file_system(self._path)
        root_info = filesystem.get_file_info(root)
        entries = (
            [root_info]
            if root_info.is_file
            else filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        )
        sizes = {entry.path: entry.size for entry in entries if entry.is_file}
        for file, size in sorted(sizes.items()):
            if file != root and not _ARCHIVE_PATH_PATTERN.fullmatch(file[len(root) :]):
                continue
            split_offsets = [0]
            if size > self._partition_bytes and _offsets_path(file) in sizes:
                with filesystem.open_input_stream(_offsets_path(file)) as offsets_file:
                    for offset in map(int, offsets_file.read().split()):
                        if offset - split_offsets[-1] >= self._partition_bytes:
                            split_offsets.append(offset)
            yield from (
                (file, start, end) for start, end in pairwise([*split_offsets, size])
            )

    def _rows(self, path: str, start: int, end: int) -> Iterator[dict]:
        predicates = [
            (get_filter_column(condition), to_predicate(condition))
            for condition in self._conditions
        ]
        with io.BufferedReader(
            _resolve_file_system(self._path)[0].open_input_file(path), _BUFFER_BYTES
        ) as file:
            try:
                for headers, read_block in read_records(file, start, end):
                    row = {
                        column: headers.get(name)
                        for column, name in self._fields.items()
                    }
                    row |= {
                        "file": path,
                        "content_length": int(headers["content-length"]),
                        "headers": headers,
                    }
                    if all(predicate(row[column]) for column, predicate in predicates):
                        yield row | self._block_columns(headers, read_block)
            except (ValueError, zlib.error) as error:
                message = f"Damaged archive {path} before byte {file.tell()} of the range {start} to {end}: {error}"
                if "damage" not in self._columns:
                    raise ValueError(message) from error
                if all(predicate(None) for _, predicate in predicates):
                    yield {"file": path, "damage": message}

    def _block_columns(self, headers: Headers, read_block: Callable[[], bytes]) -> dict:
        if self._columns.isdisjoint(("http_status", "http_head", "payload", "text")):
            return {}
        content_type = headers.get("content-type")
        parts = _parse_block(read_block(), content_type)
        if "text" in self._columns:
            parts["text"] = decode_payload(
                parts["payload"],
                parts.get("http_head"),
                content_type,
                self._max_inflated,
            )
        return parts


@dataclass
class WrittenFiles(WriterCommitMessage):
    names: list[str]


@dataclass
class WarcWriter(DataSourceArrowWriter):
    """Writes each row as a record: any non-null header columns as headers, `http_head` and `payload` as the block.

    Tasks write hidden staging files. The commit renames only the files from the one attempt per task that Spark
    accepts, so failed and retried tasks produce no partial or duplicate output.
    """

    path: str
    header_columns: dict[str, str]
    compress: bool
    file_bytes: int
    split_bytes: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> WrittenFiles:
        filesystem, root = _resolve_file_system(self.path)
        filesystem.create_dir(root)
        names = []
        records = (self._encode(row) for batch in batches for row in _iter_rows(batch))
        for first_record in records:
            names.append(f"part-{uuid4().hex}.warc{'.gz' if self.compress else ''}")
            offsets, n_bytes = [0], 0
            with filesystem.open_output_stream(
                f"{root}/.{names[-1]}", compression=None, buffer_size=_BUFFER_BYTES
            ) as file:
                for record in chain([first_record], records):
                    if n_bytes - offsets[-1] >= self.split_bytes:
                        offsets.append(n_bytes)
                    n_bytes += file.write(record)
                    if n_bytes >= self.file_bytes:
                        break
            with filesystem.open_output_stream(
                _offsets_path(f"{root}/{names[-1]}")
            ) as offsets_file:
                offsets_file.write(" ".join(map(str, offsets)).encode())
        return WrittenFiles(names)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        filesystem, root = _resolve_file_system(self.path)
        filesystem.create_dir(root)
        for name in chain.from_iterable(
            message.names for message in messages if message
        ):
            filesystem.move(f"{root}/.{name}", f"{root}/{name}")

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        filesystem, root = _resolve_file_system(self.path)
        for name in chain.from_iterable(
            message.names for message in messages if message
        ):
            filesystem.delete_file(f"{root}/.{name}")
            filesystem.delete_file(_offsets_path(f"{root}/{name}"))

    def _encode(self, row: dict) -> bytes:
        headers = {
            name: row[column]
            for column, name in self.header_columns.items()
            if row.get(column) is not None
        }
        block = (row.get("http_head") or "").encode("latin-1") + (
            row.get("payload") or b""
        )
        return encode_record(headers, block, self.compress)


def _resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and the path within it. As in Hadoop, local paths are not URL-decoded."""
    if re.match(r"file:|(?![\w+.-]+://)", path):
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", path).rstrip("/")
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path).rstrip("/"))


def _offsets_path(file: str) -> str:
    directory, slash, name = file.rpartition("/")
    return f"{directory}{slash}_{name}.offsets"


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    return chain.from_iterable(
        batch.slice(offset, 256).to_pylist() for offset in range(0, batch.num_rows, 256)
    )


def _parse_block(block: bytes, content_type: str | None) -> dict:
    if not (content_type or "").lower().startswith("application/http"):
        return {"payload": block}
    head = _HTTP_HEAD.match(block)
    status = head[1] and int(head[1])
    return {
        "http_status": status,
        "http_head": head[0].decode("latin-1"),
        "payload": block[head.end() :],
    }

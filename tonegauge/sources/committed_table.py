"""Parquet tables with exactly-once writes per batch or set of input files.

Each write goes to a hidden staging directory, along with metadata identifying its input, and the directory is then
renamed to `commit=<number>`. A crash before the rename leaves the table unchanged; after it, the metadata tells a
retry that the input is already committed. Like Spark's streaming checkpoints, this requires a file system with atomic
renames and a single writer at a time.

Every eight small commits are compacted into one directory, every eight of those into another, and so on, so a table
of a million small commits is read from a few dozen directories. Nothing is deleted: apart from the latest commit's own
directory, any that its metadata does not reference are no longer read and can be left to a retention policy.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any, NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import BooleanType, StructType

from tonegauge import schemas
from tonegauge.filesystem import Location
from tonegauge.sources.tables import repartition_small_input

_COMMIT_METADATA_FILE = "_commit.json"
_RECENT_COMMIT_FILE = "_recent"
_MERGE_COUNT = 8
_MAX_MERGED_BYTES = 256 << 20


class InputOffset(NamedTuple):
    """An offset in an ordered source: a streaming batch ID or another table's commit number."""

    source: str
    number: int


class PendingChanges(NamedTuple):
    """Unprocessed rows from an upstream table, and the offset reached once they are consumed."""

    rows: DataFrame
    position: InputOffset


class Segment(NamedTuple):
    """Data added by commits `first` to `last`. Only adopted external tables have an absolute `path` and no size."""

    first: int
    last: int
    path: str
    n_bytes: int | None


@dataclass(frozen=True)
class Commit:
    """Metadata stored with each write: data segments, the `ledger` of loaded files, and consumed input offsets."""

    table_id: str = field(default_factory=lambda: uuid4().hex)
    number: int = 0
    segments: Sequence[Segment] = ()
    ledger: Sequence[Segment] = ()
    positions: Mapping[str, int] = field(default_factory=dict)
    properties: Mapping[str, Any] = field(default_factory=dict)

    @property
    def first_live_commit(self) -> int:
        return self.segments[0].first if self.segments else 1


class CommittedTable:
    """A table that supports atomic appends and overwrites."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self._root = Location(spark, path)
        self._last_seen = 0

    def head(self) -> Commit:
        """Return the latest commit, which has number 0 if nothing has been written yet."""
        self._last_seen = self._last_seen or self._recent_commit()
        while (self._root / _commit_dir_name(self._last_seen + 1)).exists():
            self._last_seen += 1
        return self.note(self._last_seen)

    def note(self, number: int) -> Commit:
        """Read the metadata for the given commit number."""
        if number == 0:
            return Commit()
        metadata = json.loads(
            (
                self._root / f"{_commit_dir_name(number)}/{_COMMIT_METADATA_FILE}"
            ).read_text()
        )
        return Commit(
            **metadata
            | {
                name: [Segment(*seg) for seg in metadata[name]]
                for name in ("segments", "ledger")
            }
        )

    def position(self) -> InputOffset:
        """Return this table's latest offset, for downstream tables to track."""
        head = self.head()
        return InputOffset(head.table_id, head.number)

    def contains(self, position: InputOffset) -> bool:
        """Return whether the input up to the given offset has already been committed."""
        return self.head().positions.get(position.source, -1) >= position.number

    def pending_from(self, upstream: "CommittedTable") -> PendingChanges | None:
        """Return the rows appended to `upstream` since the last consumed offset, or None if up to date."""
        position = upstream.position()
        last_consumed = self.head().positions.get(position.source, 0)
        if last_consumed >= position.number:
            return None
        return PendingChanges(
            upstream.read(after=last_consumed, through=position.number), position
        )

    def loaded_files(self) -> DataFrame:
        """Return all files loaded into the table, in a `file` column."""
        return self._read_ledger(self.head().ledger)

    def new_files(self, files: Sequence[str]) -> list[str]:
        """Return the subset of `files` that has not been loaded yet."""
        if not (files and self.head().ledger):
            return list(files)
        candidates = self.spark.createDataFrame(pa.table({"file": list(files)}))
        return sorted(
            row.file
            for row in candidates.join(
                self.loaded_files(), "file", "left_anti"
            ).collect()
        )

    def read(
        self, after: int = 0, through: int | None = None, with_commit: bool = False
    ) -> DataFrame:
        """Read the whole table or a range of commits, optionally including the `commit` number column."""
        commit = self.head() if through is None else self.note(through)
        rows = self._read_segments(
            [segment for segment in commit.segments if segment.last > after]
        )
        rows = rows.where(col("commit") > after) if after else rows
        return rows if with_commit else rows.drop("commit")

    def append(
        self,
        rows: DataFrame,
        position: InputOffset | None = None,
        files: Sequence[str] = (),
        **properties: Any,
    ) -> None:
        """Append `rows`, recording their source `position` or `files` and setting table properties."""
        self._commit(rows, self.head(), position, files, properties)

    def adopt(self, path: str) -> None:
        """Idempotently register an external Parquet table without copying it. It must not change afterwards."""
        table = Location(self.spark, path)
        head = self.head()
        table.require("Table")
        if all(segment.path != table.uri for segment in head.segments):
            self._commit(table, head, None, (), {})

    def replace(
        self,
        rows: DataFrame,
        position: InputOffset | None = None,
        files: Sequence[str] = (),
        **properties: Any,
    ) -> None:
        """Like `append`, but overwrite the table with `rows`, which may be derived from its current contents."""
        self._commit(
            rows, replace(self.head(), segments=()), position, files, properties
        )

    def start_over(
        self,
        rows: DataFrame,
        position: InputOffset | None = None,
        files: Sequence[str] = (),
        **properties: Any,
    ) -> None:
        """Like `replace`, but for a full refresh independent of the current rows: earlier inputs count as new again."""
        head = self.head()
        self._commit(
            rows, Commit(head.table_id, head.number), position, files, properties
        )

    def _commit(
        self,
        rows: DataFrame | Location,
        base: Commit,
        position: InputOffset | None,
        files: Sequence[str],
        properties: Mapping[str, Any],
    ) -> None:
        number = base.number + 1
        commit_dir = _commit_dir_name(base.number + 1)
        segments = self._merged(base.segments, self._read_segments, "parquet")
        ledger = self._merged(base.ledger, self._read_ledger, "json")
        with (self._root / commit_dir).staged() as staging_dir:
            if isinstance(rows, Location):
                segments.append(Segment(number, number, rows.uri, None))
            else:
                _conform_to_schema(rows, self.schema).write.parquet(staging_dir.uri)
                segments.append(Segment(number, number, commit_dir, staging_dir.size()))
            if files:
                entries = "".join(json.dumps({"file": file}) + "\n" for file in files)
                (staging_dir / "_ledger/files.json").create_text(entries)
                # Ledger sequence numbers advance only on commits that load files.
                ledger_seq = ledger[-1].last + 1 if ledger else 1
                ledger.append(
                    Segment(
                        ledger_seq,
                        ledger_seq,
                        f"{commit_dir}/_ledger/files.json",
                        len(entries),
                    )
                )
            positions = {**base.positions, **dict([position] if position else [])}
            commit = Commit(
                base.table_id,
                number,
                segments,
                ledger,
                positions,
                {**base.properties, **properties},
            )
            (staging_dir / _COMMIT_METADATA_FILE).create_text(
                json.dumps(asdict(commit))
            )
        if number % _MERGE_COUNT == 0:
            (self._root / _RECENT_COMMIT_FILE).replace_text(str(number))

    def _merged(
        self,
        segments: Sequence[Segment],
        read: Callable[[Sequence[Segment]], DataFrame],
        file_format: str,
    ) -> list[Segment]:
        """Recursively compact trailing segments while enough small ones each span the same number of commits."""
        earlier = segments[:-_MERGE_COUNT]
        tail = segments[-_MERGE_COUNT:]
        n_bytes = sum(
            _MAX_MERGED_BYTES if segment.n_bytes is None else segment.n_bytes
            for segment in tail
        )
        spans = {segment.last - segment.first for segment in tail}
        if len(tail) < _MERGE_COUNT or len(spans) > 1 or n_bytes >= _MAX_MERGED_BYTES:
            return list(segments)
        first, last = tail[0].first, tail[-1].last
        path = f"_merged/{first}-{last}-{uuid4().hex}"
        read(tail).coalesce(1).write.save((self._root / path).uri, file_format)
        return self._merged(
            [*earlier, Segment(first, last, path, (self._root / path).size())],
            read,
            file_format,
        )

    def _read_segments(self, segments: Sequence[Segment]) -> DataFrame:
        root = self._root.uri
        schema = schemas.schema(self.schema, commit=schemas.BIGINT)
        commit_paths, compacted_paths, scans = [], [], []
        for first, last, path, n_bytes in segments:
            if n_bytes is None:
                external_df = repartition_small_input(
                    self.spark.read.schema(self.schema).parquet(path), path
                )
                scans.append(
                    external_df.select(
                        *self.schema.names, lit(first).cast("bigint").alias("commit")
                    )
                )
            else:
                (commit_paths if first == last else compacted_paths).append(
                    f"{root}/{path}"
                )
        if commit_paths:
            scans.append(
                self.spark.read.schema(schema)
                .option("basePath", root)
                .parquet(*commit_paths)
            )
        if compacted_paths:
            scans.append(self.spark.read.schema(schema).parquet(*compacted_paths))
        return (
            reduce(DataFrame.union, scans)
            if scans
            else _conform_to_schema(self.spark.range(1).select(), schema).limit(0)
        )

    def _read_ledger(self, segments: Sequence[Segment]) -> DataFrame:
        return self.spark.read.json(
            [f"{self._root.uri}/{segment.path}" for segment in segments], "file string"
        )

    def _recent_commit(self) -> int:
        """Return a recent commit number, using the hint file to avoid a directory listing where possible."""
        hint = self._root / _RECENT_COMMIT_FILE
        if (
            hint.exists()
            and (
                self._root / _commit_dir_name(number := int(hint.read_text()))
            ).exists()
        ):
            return number
        return int((self._root.last_name("commit=*") or "0").removeprefix("commit="))


class KeyedTable:
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Reads return the latest row for each key. The table is fully rewritten every `compact_every` commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_every: int = 32,
    ):
        self.schema = schema
        self._keys = list(keys)
        self._compact_every = compact_every
        self.changes = CommittedTable(
            spark, path, schemas.schema(schema, removed=BooleanType())
        )

    def read(self) -> DataFrame:
        """Return the current rows. Filters on key columns are pushed down to the file scan."""
        head = self.changes.head()
        changes = self.changes.read(through=head.number, with_commit=True)
        latest = (
            self._latest(changes) if head.number > head.first_live_commit else changes
        )
        return latest.where(~col("removed")).select(*self.schema.names)

    def upsert(self, rows: DataFrame, position: InputOffset | None = None) -> None:
        """Insert or update one row per key. Rows whose optional `removed` column is true delete the key instead."""
        if "removed" not in rows.columns:
            rows = rows.withColumn("removed", lit(False))
        head = self.changes.head()
        if head.number + 1 - head.first_live_commit < self._compact_every:
            self.changes.append(rows, position)
            return
        updates = _conform_to_schema(rows, self.changes.schema).withColumn(
            "commit", lit(head.number + 1)
        )
        latest = self._latest(self.changes.read(with_commit=True).unionByName(updates))
        self.changes.replace(latest.where(~col("removed")), position)

    def _latest(self, changes: DataFrame) -> DataFrame:
        value_columns = [
            name for name in self.changes.schema.names if name not in self._keys
        ]
        latest = changes.groupBy(*self._keys).agg(
            max_by(struct(*value_columns), "commit").alias("latest")
        )
        return latest.select(*self._keys, "latest.*")


def _commit_dir_name(number: int) -> str:
    return f"commit={number:010d}"


def _conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast `rows` to `schema`, dropping extra columns and filling missing ones with nulls."""
    existing_columns = set(rows.columns)
    values = (
        col(name) if name in existing_columns else lit(None) for name in schema.names
    )
    return rows.select(
        *(
            value.cast(column.dataType).alias(column.name)
            for value, column in zip(values, schema)
        )
    )

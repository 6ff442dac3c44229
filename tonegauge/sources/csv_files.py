"""Read and write CSV files with a header row, double-quoted fields and backslash-escaped quotes."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    from_csv,
    inline,
    input_file_block_start,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring_index,
    translate,
    trim,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tonegauge import schemas
from tonegauge.filesystem import Location
from tonegauge.functions.numbers import INTEGER_PATTERN
from tonegauge.operators.joins import fits_broadcast
from tonegauge.sources.tables import as_reader_path, file_stream_reader
from tonegauge.workspace import checkpoint

# Lines that Spark's CSV reader skips as blank: only spaces and control characters.
BLANK_LINE_PATTERN = r"\A[\x00-\x20]*+\z"

_MAX_FIELDS = 1 << 20
_FIELD_OPTIONS = {
    "lineSep": "\n",
    "escape": "\\",
    "charToEscapeQuoteEscaping": "\\",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # When a line break splits a long text value, every comma in the remainder is parsed as a delimiter.
    "maxColumns": _MAX_FIELDS,
}
_FILE_OPTIONS = {"recursiveFileLookup": True, "lineSep": "\n"}
# This delimiter never occurs within a line, so the reader skips headers and blank lines and returns the rest unsplit.
_WHOLE_LINE_OPTIONS = {"sep": "\n", "quote": ""}

_QUOTED_TEXT = r'(?:[^"\\]+|\\.)*+'
_UP_TO_OPENING_QUOTE = rf'(?s)\A(?:(?>"{_QUOTED_TEXT}"|[^",][^,]*|),)*+"'
_HEADER_NAME = rf'(?s)\G(?>"({_QUOTED_TEXT})"|([^,]*)),'


@dataclass(frozen=True)
class CsvLayout:
    """Overrides for the default input layout, which has columns in schema order and LF line endings.

    Attributes:
        columns: comma-separated column names in file order; with `by_header`, the columns to select.
        by_header: resolve columns by name from each file's header, ignoring ASCII case and extra columns.
        windows_line_ends: strip carriage returns before a line feed or at the end of a field.
    """

    columns: str | None = None
    by_header: bool = False
    windows_line_ends: bool = False

    def schema_or(self, default: StructType) -> StructType:
        """Return an all-string schema for `columns`, or `default` if no columns are set."""
        return (
            schemas.string_schema(name.strip() for name in self.columns.split(","))
            if self.columns
            else default
        )


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType,
    layout: CsvLayout = CsvLayout(),
    *,
    multiline: bool = False,
    with_source: bool = False,
    skip_header: bool = True,
    max_file_bytes: int | None = None,
) -> DataFrame:
    """Read CSV with an explicit schema. Fails if a column is missing from the layout or, with `by_header`, a header.

    Empty and missing fields become null, as do values that cannot be cast to their type. Extra fields are ignored,
    blank lines are skipped and whitespace is preserved.

    Args:
        multiline: allow quoted fields to span lines. Each file is then read by a single task; see `csv_parts` for
            very large files. Otherwise each line is a record, and a quoted line break splits a record in two.
        with_source: prepend the columns added by `with_source_file`.
        skip_header: skip the first record of each file.
        max_file_bytes: skip files larger than this, so the caller can read them separately.
    """
    scanner = _CsvScanner(
        lambda: spark.read,
        path if isinstance(path, str) else list(path),
        skip_header,
        max_file_bytes,
    )

    def read_fields(names: list[str]) -> DataFrame:
        if multiline:
            return _drop_blank_records(
                _strip_carriage_returns(scanner.records(names), names, layout), names
            )
        return _split_into_fields(*scanner.lines(names), names, layout)

    return _cast_to_schema(
        _bind_columns(read_fields, scanner, schema.names, layout), schema, with_source
    )


def stream_csv_lines(
    spark: SparkSession,
    path: str,
    header: Sequence[str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream raw lines from files arriving under a directory, to be parsed with `parse_csv_lines`."""
    Location(spark, path).require("CSV input")
    scanner = _CsvScanner(
        lambda: file_stream_reader(
            spark, schemas.string_schema(["value"]), files_per_batch
        ),
        path,
    )
    content_lines, blank_lines = scanner.lines(header)
    return content_lines.union(blank_lines)


def parse_csv_lines(
    lines: DataFrame, schema: StructType, layout: CsvLayout = CsvLayout()
) -> DataFrame:
    """Parse a micro-batch from `stream_csv_lines` into one record per line, like `read_csv(with_source=True)`."""
    uris = lines.select("source_file").distinct().collect() if layout.by_header else []
    scanner = _CsvScanner(
        lambda: lines.sparkSession.read, [as_reader_path(uri) for (uri,) in uris]
    )
    records = _bind_columns(
        lambda names: _split_into_fields(lines, lines.limit(0), names, layout),
        scanner,
        schema.names,
        layout,
    )
    return _cast_to_schema(records, schema, with_source=True)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files to a new directory. Values round-trip through `read_csv(multiline=True)`."""
    df.write.options(**_FIELD_OPTIONS, header=True, quoteAll=True).csv(
        path, mode="errorifexists"
    )


def append_gzip_tsv(df: DataFrame, path: str) -> None:
    """Append gzip-compressed TSV files with a header row to a directory."""
    df.write.options(**_FIELD_OPTIONS, header=True, sep="\t", compression="gzip").csv(
        path, mode="append"
    )


def ends_inside_quotes(line: Column) -> Column:
    """Return whether a line ends in an unclosed quoted field, assuming it starts a record."""
    return line.rlike(rf"{_UP_TO_OPENING_QUOTE}{_QUOTED_TEXT}\\?\z")


def with_source_file(df: DataFrame) -> DataFrame:
    """Add `source_file` and `file_id`. The ID is the path's `file_id=` partition value, or else a hash of the path."""
    path = col("_metadata.file_path")
    partition_value = substring_index(substring_index(path, "/file_id=", -1), "/", 1)
    parsed_id = when(path.contains("/file_id="), partition_value.try_cast("bigint"))
    return df.withColumns(
        {"file_id": coalesce(parsed_id, xxhash64(path)), "source_file": path}
    )


@dataclass(frozen=True)
class _CsvScanner:
    """Scans a set of files as records, lines or headers. Every scan adds the `with_source_file` columns."""

    new_reader: Callable[[], DataFrameReader | DataStreamReader]
    paths: str | list[str]
    skip_header: bool = True
    max_bytes: int | None = None

    def records(self, names: list[str]) -> DataFrame:
        options = {
            **_FIELD_OPTIONS,
            "multiLine": True,
            "columnNameOfCorruptRecord": "raw_record",
        }
        return self._scan("csv", [*names, "raw_record"], **options)

    def lines(self, header: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Return the non-blank and the blank lines as two DataFrames with a `line` column.

        Only the CSV reader can skip the headers of split files, and only the text reader returns tab-only lines. The
        single column is named after the expected header, so that Spark warns about header mismatches.
        """
        content_lines = self._scan(
            "csv", [",".join(header)], **_WHOLE_LINE_OPTIONS
        ).toDF("line", "file_id", "source_file")
        return content_lines, self._text().where(col("line").rlike(BLANK_LINE_PATTERN))

    def headers(self) -> DataFrame:
        """Return each `source_file` with the lowercased column `names` from its header."""
        lines = self._text().where(
            ~col("line").rlike(BLANK_LINE_PATTERN) & (input_file_block_start() == 0)
        )
        numbered_lines = lines.withColumn("line_no", monotonically_increasing_id())
        terminated_header = regexp_replace(min_by("line", "line_no"), r"\r?\z", ",")
        header = translate(terminated_header, ascii_uppercase, ascii_lowercase)
        quoted, unquoted = (
            regexp_extract_all(header, lit(_HEADER_NAME), group) for group in (1, 2)
        )
        names = zip_with(quoted, unquoted, lambda left, right: concat(left, right))
        return numbered_lines.groupBy("source_file").agg(names.alias("names"))

    def _text(self) -> DataFrame:
        return self._scan("text", ["line"])

    def _scan(
        self, file_format: str, columns: list[str], **options: object
    ) -> DataFrame:
        reader = self.new_reader().options(
            **{**_FILE_OPTIONS, **options}, header=self.skip_header
        )
        df = reader.load(self.paths, file_format, schemas.string_schema(columns))
        if self.max_bytes is not None:
            df = df.where(col("_metadata.file_size") <= self.max_bytes)
        return with_source_file(df)


def _bind_columns(
    read_fields: Callable[[list[str]], DataFrame],
    scanner: _CsvScanner,
    required_columns: list[str],
    layout: CsvLayout,
) -> DataFrame:
    """Resolve `required_columns` by position or by header. `read_fields` assigns names to CSV fields by position."""
    if not layout.by_header:
        names = layout.schema_or(schemas.string_schema(required_columns)).names
        if missing := [name for name in required_columns if name not in names]:
            raise ValueError(f"The columns lack {', '.join(missing)}")
        return read_fields(names)

    positions = array(
        *(
            array_position("names", name.lower()).cast("int")
            for name in required_columns
        )
    )
    headers = checkpoint(
        scanner.headers().select("source_file", positions.alias("places"))
    )
    n_fields, n_bytes, invalid_header = headers.agg(
        coalesce(F.max(array_max("places")), lit(1)),
        zeroifnull(F.sum(octet_length("source_file") + 64 + 4 * len(required_columns))),
        F.min(when(array_contains("places", 0), struct("source_file", "places"))),
    ).first()
    if invalid_header:
        missing = [
            name
            for name, position in zip(required_columns, invalid_header.places)
            if not position
        ]
        raise ValueError(
            f"The header of {invalid_header.source_file} lacks {', '.join(missing)}"
        )
    positional_names = [f"_field{position}" for position in range(n_fields)]
    lookup = (
        broadcast(headers) if fits_broadcast(headers.sparkSession, n_bytes) else headers
    )
    resolved_columns = {
        name: array(*positional_names)[col("places")[i] - 1]
        for i, name in enumerate(required_columns)
    }
    return (
        read_fields(positional_names)
        .join(lookup, "source_file")
        .withColumns(resolved_columns)
    )


def _strip_carriage_returns(
    df: DataFrame, names: list[str], layout: CsvLayout
) -> DataFrame:
    cleaned = {name: regexp_replace(name, r"\r(?=\n|\z)", "") for name in names}
    return df.withColumns(cleaned) if layout.windows_line_ends else df


def _drop_blank_records(records: DataFrame, names: list[str]) -> DataFrame:
    # In multiline mode, the reader parses a line of spaces as a record with missing fields.
    is_blank = (trim(col(names[0])) == "") & col("raw_record").rlike(BLANK_LINE_PATTERN)
    return records.where(~is_blank.eqNullSafe(True))


def _split_into_fields(
    content_lines: DataFrame,
    blank_lines: DataFrame,
    names: list[str],
    layout: CsvLayout,
) -> DataFrame:
    """Parse lines into fields.

    `blank_lines` populate only the first field. The rest are null literals, so filtering on one prunes that scan.
    """
    line = col("line")
    is_empty = trim(line) == ""
    content_lines, blank_lines = (
        _strip_carriage_returns(df, ["line"], layout).where(~is_empty)
        for df in (content_lines, blank_lines)
    )
    # Spark misparses an unclosed field that ends in its opening quote or a lone backslash, so double that character.
    suffix = (
        when(line.endswith('"') & line.rlike(rf"{_UP_TO_OPENING_QUOTE}\z"), '"')
        .when(
            line.endswith("\\")
            & line.rlike(rf"{_UP_TO_OPENING_QUOTE}{_QUOTED_TEXT}\\\z"),
            "\\",
        )
        .otherwise("")
    )
    fields = from_csv(
        concat(line, suffix), schemas.string_schema(names).toDDL(), _FIELD_OPTIONS
    )
    parsed = content_lines.select("file_id", "source_file", inline(array(fields)))
    return parsed.unionByName(
        blank_lines.withColumnRenamed("line", names[0]), allowMissingColumns=True
    )


def _cast_to_schema(
    records: DataFrame, schema: StructType, with_source: bool
) -> DataFrame:
    columns: list[Column | str] = ["file_id", "source_file"] if with_source else []
    for field in schema:
        value = col(field.name)
        is_integer = field.dataType in (schemas.INT, schemas.BIGINT)
        value = when(
            value.rlike(rf"\A{INTEGER_PATTERN}\z") if is_integer else value != "", value
        )
        columns.append(value.try_cast(field.dataType).alias(field.name))
    return records.select(*columns)

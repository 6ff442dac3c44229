"""Split large CSV files at record boundaries, so that no task has to process a whole file.

Spark cannot split a file with multiline quoted fields, because a line alone does not show whether it starts inside
quotes. However, each line's effect on the quote state is known: it preserves the state, toggles it, or resets it to
a fixed value. These transitions are aggregated per block of lines and accumulated from the start of the file, giving
the exact starting state of every block. Each part is a standalone CSV file with a copy of the header.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    first,
    floor,
    last,
    lit,
    max_by,
    md5,
    min_by,
    monotonically_increasing_id,
    pmod,
    size,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tonegauge.sources.csv_files import (
    BLANK_LINE_PATTERN,
    CsvLayout,
    ends_inside_quotes,
    read_csv,
    with_source_file,
)
from tonegauge.workspace import new_scratch_path, spill

_MIN_LINES_PER_PART = 50_000
_MAX_LINES_PER_PART = 1_000_000
_MAX_UNSPLIT_BYTES = 256 << 20


def read_records(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType,
    layout: CsvLayout = CsvLayout(),
    max_uncut_bytes: int = _MAX_UNSPLIT_BYTES,
) -> DataFrame:
    """Read multiline CSV records with their `file_id`. Files larger than `max_uncut_bytes` are split first."""
    paths = path if isinstance(path, str) else list(path)
    records = read_csv(
        spark,
        paths,
        schema,
        layout,
        multiline=True,
        with_source=True,
        max_file_bytes=max_uncut_bytes,
    )
    all_lines = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    large_file_lines = all_lines.where(col("_metadata.file_size") > max_uncut_bytes)
    if not large_file_lines.isEmpty():
        # Materialize the lines, because a rescan might split and number them differently.
        numbered_lines = spill(
            with_source_file(large_file_lines).select(
                "file_id",
                md5("source_file").alias("file"),
                col("_metadata.file_block_start").alias("block"),
                monotonically_increasing_id().alias("line_no"),
                col("value").alias("raw_line"),
            )
        )
        parts_path = new_scratch_path(spark, "parts")
        _write_parts(_split_into_parts(numbered_lines), parts_path)
        records = records.unionByName(
            read_csv(
                spark, parts_path, schema, layout, multiline=True, with_source=True
            )
        )
    return records.drop("source_file")


def unpack_files(
    lines: DataFrame, path: str, lines_per_part: int | None = None
) -> None:
    """Rebuild files from `file_id, line_no, raw_line` rows in a new directory, partitioned by `file_id`."""
    n_lines, max_line_no = lines.agg(count("*"), zeroifnull(F.max("line_no"))).first()
    if lines_per_part is None:
        lines_per_task = n_lines // (
            2 * lines.sparkSession.sparkContext.defaultParallelism
        )
        lines_per_part = min(
            max(lines_per_task, _MIN_LINES_PER_PART), _MAX_LINES_PER_PART
        )

    # Readers skip blank lines when looking for the header, so replace a blank header with a placeholder comma.
    is_blank_header = (col("line_no") == 1) & col("raw_line").rlike(BLANK_LINE_PATTERN)
    lines = lines.withColumn(
        "raw_line", when(is_blank_header, ",").otherwise(col("raw_line"))
    )
    if max_line_no > lines_per_part:
        block = floor((col("line_no") - 1) / lines_per_part)
        _write_parts(
            _split_into_parts(
                lines.withColumns({"file": col("file_id"), "block": block})
            ),
            path,
        )
    else:
        _write_parts(lines.withColumn("part", lit(0)), path)


def _summarize_quote_state(lines: DataFrame) -> DataFrame:
    """Compute the quote-state transition for each block of lines.

    A block resets the state to `sets` (unless null), then toggles it `n_flips` times. If the block starts inside
    quotes, `closes_at` is the line that ends the open record.
    """
    line = col("raw_line")
    line_no = col("line_no")
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    transitions = lines.withColumns(
        {
            "from_outside": line.contains('"') & ends_inside_quotes(line),
            "from_inside": ~line.contains('"')
            | ends_inside_quotes(concat(lit('"'), line)),
        }
    )
    reset_line_no = when(from_outside == from_inside, line_no)
    toggle_line_nos = collect_list(when(from_outside & ~from_inside, line_no))
    blocks = transitions.groupBy("file", "file_id", "block").agg(
        min_by(line, when(~line.rlike(BLANK_LINE_PATTERN), line_no)).alias(
            "first_line"
        ),
        F.min(when(~from_inside, line_no)).alias("closes_at"),
        max_by(from_outside.cast("int"), reset_line_no).alias("sets"),
        coalesce(F.max(reset_line_no), lit(-1)).alias("set_at"),
        toggle_line_nos.alias("flips"),
    )
    return blocks.withColumn(
        "n_flips",
        size(F.filter("flips", lambda toggle_line_no: toggle_line_no > col("set_at"))),
    )


def _split_into_parts(lines: DataFrame) -> DataFrame:
    """Assign a `part` to each line of a `file`, ordered by `block` and `line_no`, and add a header to each part.

    A part begins at the first record that starts in a block. The window sorts one row per block, never the lines.
    """
    file_window = Window.partitionBy("file").orderBy("block")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    reset_offset = last(col("sets") - col("flips_before"), ignorenulls=True).over(
        preceding_window
    )
    starts_inside_quotes = (
        pmod(zeroifnull(reset_offset) + col("flips_before"), lit(2)) == 1
    )
    boundaries = spill(
        _summarize_quote_state(lines)
        .withColumn("flips_before", zeroifnull(F.sum("n_flips").over(preceding_window)))
        .withColumn(
            "cut_after", when(starts_inside_quotes, col("closes_at")).otherwise(-1)
        )
        .select(
            "file",
            "file_id",
            "block",
            "cut_after",
            count("cut_after").over(preceding_window).alias("n_before"),
            first("first_line", ignorenulls=True)
            .over(preceding_window)
            .alias("header"),
        )
    )
    header = col("header")
    closed_header = when(
        ends_inside_quotes(header), concat(header, lit(' "'))
    ).otherwise(header)
    headers = boundaries.where(
        header.isNotNull() & col("cut_after").isNotNull()
    ).withColumns(
        {"number": col("n_before") + 1, "line_no": lit(-1), "raw_line": closed_header}
    )
    part_number = col("n_before") + when(
        col("line_no") > col("cut_after"), 1
    ).otherwise(0)
    part_lines = (
        lines.join(boundaries, ["file", "file_id", "block"])
        .withColumn("number", part_number)
        .unionByName(headers)
    )
    return part_lines.withColumn("part", concat_ws("_", "file", "number"))


def _write_parts(lines: DataFrame, path: str) -> None:
    sort_columns = [
        name
        for name in ("file_id", "part", "block", "line_no")
        if name in lines.columns
    ]
    sorted_lines = lines.repartition("file_id", "part").sortWithinPartitions(
        sort_columns
    )
    sorted_lines.select("file_id", "part", "raw_line").write.partitionBy(
        "file_id", "part"
    ).text(path)

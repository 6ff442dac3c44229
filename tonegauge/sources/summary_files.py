"""Publish the hourly summary as a single CSV or JSON file for dashboards.

Each version is written to a staging directory and renamed over the previous one. Readers never see a partial file,
a failed run leaves the previous version in place, and the output directory is never emptied.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from tonegauge import schemas
from tonegauge.filesystem import Location

_SUMMARY_HEADERS = tuple(
    ",".join(schemas.HOURLY_SUMMARY.names).encode() + line_ending
    for line_ending in (b"\n", b"\r\n")
)


def write_summary(summary: DataFrame, path: str) -> None:
    """Write a single CSV file with a header to the directory, sorted by date and hour (ascending, nulls first)."""
    sorted_summary = (
        summary.select(*schemas.HOURLY_SUMMARY.names)
        .repartition(1)
        .sortWithinPartitions("date", "hour")
    )
    _write_single_file(
        sorted_summary.write.option("header", True).csv,
        resolve_summary_file(summary.sparkSession, path),
    )


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored summary. Fails if the directory is missing."""
    Location(spark, path).require("Summary folder")
    return spark.read.csv(
        path, header=True, schema=schemas.HOURLY_SUMMARY, mode="FAILFAST"
    )


def write_json_array(df: DataFrame, path: str) -> None:
    """Write the `json` column to `summary.json` in the directory as a single array, ordered by `position`."""
    sorted_objects = sort_array(collect_list(struct("position", "json")))["json"]
    array_df = df.agg(
        concat(lit("["), array_join(sorted_objects, ","), lit("]")).alias("json")
    )
    _write_single_file(array_df.write.text, resolve_json_file(df.sparkSession, path))


def resolve_summary_file(spark: SparkSession, path: str) -> Location:
    """Return the target file for `write_summary`: the existing summary, whatever its name, or else `summary.csv`.

    Fails if the directory contains unrelated data, or multiple files, which cannot be replaced atomically.
    """
    output_dir = Location(spark, path)
    match _list_data_files(output_dir):
        case []:
            return output_dir / "summary.csv"
        case [name] if (output_dir / name).is_file() and (
            output_dir / name
        ).starts_with(_SUMMARY_HEADERS):
            return output_dir / name
    raise FileExistsError(
        f"{output_dir.uri} holds something other than one earlier summary file"
    )


def resolve_json_file(spark: SparkSession, path: str) -> Location:
    """Return the target file for `write_json_array`. Fails if the directory contains unrelated data."""
    output_dir = Location(spark, path)
    if set(_list_data_files(output_dir)) - {"summary.json"}:
        raise FileExistsError(
            f"{output_dir.uri} holds other files than an earlier summary.json"
        )
    return output_dir / "summary.json"


def _write_single_file(write: Callable[[str], None], target: Location) -> None:
    with target.workplace() as staging_dir:
        staged_output = staging_dir / "output"
        write(staged_output.uri)
        [part_file] = _list_data_files(staged_output)
        (staged_output / part_file).rename_over(target)


def _list_data_files(directory: Location) -> list[str]:
    return (
        [name for name in directory.names() if not name.startswith(("_", "."))]
        if directory.exists()
        else []
    )

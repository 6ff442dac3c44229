"""Read the Parquet tables in a data directory, each a file or directory named `<table>.parquet`."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tonegauge import schemas
from tonegauge.filesystem import Location

TABLE_SCHEMAS = {
    "airline_posts": schemas.POSTS,
    "training_posts": schemas.TRAINING_POSTS,
    "post_csv_lines": schemas.FILE_LINES,
    "training_csv_lines": schemas.FILE_LINES,
    "submissions": schemas.SUBMISSIONS,
    "stop_words": schemas.STOP_WORDS,
}

_MIN_BYTES_PER_TASK = 256 << 10
_REPARTITION_THRESHOLD_BYTES_PER_CORE = 16 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Recursively list the data files at a path as glob-escaped reader paths. Fails if the path is missing."""
    Location(spark, path).require("Input")
    uris = spark.read.text(path, recursiveFileLookup=True).inputFiles()
    return sorted(map(as_reader_path, uris))


def as_reader_path(uri: str) -> str:
    """Decode a file URI reported by Spark and escape glob characters, so that it matches only that file."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(uri))


def file_stream_reader(
    spark: SparkSession, schema: StructType, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that processes files in arrival order, without Spark's default file age cutoff."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file, or the files that arrive in a directory, as a stream."""
    source = Location(spark, path)
    source.require("Stream input")
    # The file source accepts a single file only when its path is a glob pattern.
    pattern = re.sub(r"([^/]+)$", r"{\1}", path) if source.is_file() else path
    return (
        file_stream_reader(spark, schema, files_per_batch)
        .parquet(pattern)
        .select(*schema.names)
    )


def repartition_small_input(df: DataFrame, path: str) -> DataFrame:
    """Repartition a small input across the available cores, since tokenizing costs far more than reading.

    An input already large enough to use all cores is returned unchanged, avoiding a shuffle.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_bytes = Location(spark, path).size()
    n_partitions = min(n_cores, n_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(n_partitions)
        if n_partitions > 1
        and n_bytes < n_cores * _REPARTITION_THRESHOLD_BYTES_PER_CORE
        else df
    )

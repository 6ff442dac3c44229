"""Jobs that ingest raw posts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tonegauge import schemas
from tonegauge.operators.cleaning import get_dropped_posts, with_cleaning_outcome
from tonegauge.sources.csv_files import CsvLayout
from tonegauge.sources.csv_parts import read_records
from tonegauge.sources.post_store import PostStore
from tonegauge.sources.tables import list_files, repartition_small_input

log = logging.getLogger(__name__)


def import_posts(spark: SparkSession, input_path: str, posts_path: str) -> None:
    """Incrementally copy a Parquet table into the post store, ingesting each file once."""
    store = PostStore(spark, posts_path)
    new_files = store.new_files(list_files(spark, input_path))
    if new_files:
        store.append(
            repartition_small_input(
                spark.read.schema(schemas.POSTS).parquet(*new_files), input_path
            ),
            files=new_files,
        )
    log.info("Imported %d new files", len(new_files))


def adopt_posts(spark: SparkSession, input_path: str, posts_path: str) -> None:
    """Register an existing Parquet table in the post store without copying its data.

    The table must not be modified afterwards. Registering it again is a no-op.
    """
    PostStore(spark, posts_path).adopt(input_path)


def append_posts(
    spark: SparkSession,
    input_path: str,
    posts_path: str,
    layout: CsvLayout = CsvLayout(),
) -> None:
    """Append all records from CSV files to the post store, ingesting each file once.

    The load is atomic, so it is safe to retry after a failure.
    """
    store = PostStore(spark, posts_path)
    new_files = store.new_files(list_files(spark, input_path))
    if new_files:
        store.append(
            read_records(spark, new_files, schemas.POSTS, layout), files=new_files
        )
    log.info("Appended %d new files", len(new_files))


def load_by_header(spark: SparkSession, input_path: str, posts_path: str) -> None:
    """Append CSV files with varying column order and line endings, resolving columns from each file's header.

    If any header is missing a post column, the job fails without storing anything.
    """
    append_posts(
        spark, input_path, posts_path, CsvLayout(by_header=True, windows_line_ends=True)
    )


def audit_posts(spark: SparkSession, input_path: str, dropped_path: str) -> DataFrame:
    """Count a Parquet table's posts by airline and cleaning outcome, and write dropped posts to `dropped_path`."""
    posts = spark.read.schema(schemas.POSTS).parquet(input_path)
    get_dropped_posts(posts).write.parquet(dropped_path)
    return (
        with_cleaning_outcome(posts)
        .groupBy("airline", "outcome")
        .agg(count("*").alias("n_posts"))
    )

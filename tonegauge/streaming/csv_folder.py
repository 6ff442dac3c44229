"""Streaming ingestion of posts from CSV files in a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from tonegauge.operators.cleaning import clean_posts, get_dropped_posts
from tonegauge.operators.scoring import score_posts
from tonegauge.schemas import BIGINT, POSTS, SCORED_POSTS, STRING, schema
from tonegauge.sources.committed_table import CommittedTable, InputOffset
from tonegauge.sources.csv_files import CsvLayout, parse_csv_lines, stream_csv_lines
from tonegauge.sources.model_store import load_model
from tonegauge.streaming.runner import StreamRun


def scored_table(spark: SparkSession, output_path: str) -> CommittedTable:
    """Return the table of valid ingested posts and their predictions."""
    return CommittedTable(
        spark, f"{output_path}/scored", schema(SCORED_POSTS, file_id=BIGINT)
    )


def rejected_table(spark: SparkSession, output_path: str) -> CommittedTable:
    """Return the table of rejected rows, with their source file and rejection reason."""
    rejected_schema = schema(POSTS, file_id=BIGINT, source_file=STRING, reason=STRING)
    return CommittedTable(spark, f"{output_path}/rejected", rejected_schema)


def watch_folder(
    spark: SparkSession,
    input_path: str,
    stop_words_path: str | None,
    model_path: str,
    output_path: str,
    run: StreamRun,
    layout: CsvLayout = CsvLayout(),
) -> StreamingQuery:
    """Score and store posts from CSV files as they arrive, routing invalid rows to the rejected table."""
    model = load_model(spark, model_path, stop_words_path)
    scored_sink = scored_table(spark, output_path)
    rejected_sink = rejected_table(spark, output_path)

    def process_batch(lines: DataFrame, offset: InputOffset) -> None:
        records = parse_csv_lines(lines, POSTS, layout).persist()
        try:
            if not scored_sink.contains(offset):
                scored_sink.append(score_posts(clean_posts(records), model), offset)
            if not rejected_sink.contains(offset):
                rejected_sink.append(get_dropped_posts(records), offset)
        finally:
            records.unpersist()

    header = layout.schema_or(POSTS).names
    return run.for_each_batch(
        stream_csv_lines(spark, input_path, header, run.files_per_batch), process_batch
    )


def counts_by_file(spark: SparkSession, output_path: str) -> DataFrame:
    """Count the stored, rejected and correctly predicted rows for each ingested file."""
    scored = scored_table(spark, output_path).read().select("file_id", "is_equal")
    rejected = rejected_table(spark, output_path).read().select("file_id")
    return (
        scored.unionByName(rejected, allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            count("is_equal").alias("n_stored"),
            count_if(col("is_equal").isNull()).alias("n_rejected"),
            count_if(col("is_equal") == 1).alias("n_correct"),
        )
    )

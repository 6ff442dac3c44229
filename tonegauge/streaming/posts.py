"""Streaming jobs that score and aggregate labelled posts.

Each micro-batch is scored as a static DataFrame, which supports models of any size, and its totals are added to
the stored totals. No watermarks are used, so late posts always count; state grows with time range, not post count.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonegauge.operators import evaluation, summary, trends
from tonegauge.operators.cleaning import clean_posts, timed_posts
from tonegauge.operators.scoring import score_posts
from tonegauge.schemas import (
    BIGINT,
    DOUBLE,
    POSTS,
    SCORED_POSTS,
    STRING,
    TIMESTAMP,
    schema,
)
from tonegauge.sources.committed_table import CommittedTable, KeyedTable, InputOffset
from tonegauge.sources.model_store import load_model
from tonegauge.sources.summary_files import resolve_summary_file, write_summary
from tonegauge.sources.summary_store import SummaryStore
from tonegauge.streaming.runner import BatchHandler, StreamRun
from tonegauge.workspace import checkpoint

_WINDOW_KEYS = ["airline", "window_start"]


def scores_table(spark: SparkSession, path: str) -> CommittedTable:
    """Return the output table of `stream_scores`. It is also readable as plain Parquet, with a `commit` column."""
    return CommittedTable(spark, path, SCORED_POSTS)


def stream_scores(
    spark: SparkSession,
    input_path: str,
    stop_words_path: str | None,
    model_path: str,
    output_path: str,
    run: StreamRun,
) -> StreamingQuery:
    """Clean and score posts as they arrive, and append them to a Parquet table exactly once."""
    table = scores_table(spark, output_path)

    def append_batch(scored_posts: DataFrame, offset: InputOffset) -> None:
        if not table.contains(offset):
            table.append(scored_posts, offset)

    return _start_scoring_query(
        spark, input_path, stop_words_path, model_path, run, append_batch
    )


def stream_summary(
    spark: SparkSession,
    input_path: str,
    stop_words_path: str | None,
    model_path: str,
    output_path: str,
    run: StreamRun,
) -> StreamingQuery:
    """Update the hourly summary CSV file as posts arrive."""
    resolve_summary_file(spark, output_path)
    handler = _make_running_totals_handler(
        spark,
        run,
        lambda totals: write_summary(summary.summary_from_totals(totals), output_path),
    )
    return _start_scoring_query(
        spark, input_path, stop_words_path, model_path, run, handler
    )


def accuracy_table(spark: SparkSession, path: str) -> CommittedTable:
    """Return the output table of `stream_accuracy`."""
    table_schema = schema(
        date=STRING,
        n_posts=BIGINT,
        n_correct=BIGINT,
        accuracy=DOUBLE,
        running_accuracy=DOUBLE,
    )
    return CommittedTable(spark, path, table_schema)


def stream_accuracy(
    spark: SparkSession,
    input_path: str,
    stop_words_path: str | None,
    model_path: str,
    output_path: str,
    run: StreamRun,
) -> StreamingQuery:
    """Update a table of the model's daily and cumulative accuracy as posts arrive."""
    table = accuracy_table(spark, output_path)

    def publish_accuracy(totals: DataFrame) -> None:
        daily = totals.groupBy("date").agg(
            F.sum("count").alias("n_posts"), F.sum("n_correct").alias("n_correct")
        )
        table.replace(evaluation.running_accuracy(daily))

    handler = _make_running_totals_handler(spark, run, publish_accuracy)
    return _start_scoring_query(
        spark, input_path, stop_words_path, model_path, run, handler
    )


def read_windows(spark: SparkSession, path: str) -> DataFrame:
    """Read the totals written by `stream_windows` and return the means for each window."""
    return trends.window_means(_windows_table(spark, path).read())


def stream_windows(
    spark: SparkSession,
    input_path: str,
    stop_words_path: str | None,
    model_path: str,
    output_path: str,
    run: StreamRun,
) -> StreamingQuery:
    """Aggregate airline sentiment over one-hour windows sliding every 15 minutes, upserting only changed windows."""
    table = _windows_table(spark, output_path)

    def upsert_window_totals(scored_posts: DataFrame, offset: InputOffset) -> None:
        if table.changes.contains(offset):
            return
        totals = trends.window_totals(timed_posts(scored_posts))
        if table.changes.head().number > 0:
            batch_totals = checkpoint(totals)
            combined = (
                table.read()
                .join(batch_totals, _WINDOW_KEYS, "left_semi")
                .unionByName(batch_totals)
            )
            totals = combined.groupBy(*_WINDOW_KEYS).agg(
                *summary.sum_aggs(trends.WINDOW_TOTAL_COLUMNS)
            )
        table.upsert(totals, offset)

    return _start_scoring_query(
        spark, input_path, stop_words_path, model_path, run, upsert_window_totals
    )


def _windows_table(spark: SparkSession, path: str) -> KeyedTable:
    table_schema = schema(
        airline=STRING,
        window_start=TIMESTAMP,
        **dict.fromkeys(trends.WINDOW_TOTAL_COLUMNS, BIGINT)
    )
    return KeyedTable(spark, path, table_schema, _WINDOW_KEYS)


def _make_running_totals_handler(
    spark: SparkSession, run: StreamRun, publish: Callable[[DataFrame], None]
) -> BatchHandler:
    """Return a handler that merges scored posts into hourly totals in the checkpoint path and publishes all totals."""
    store = SummaryStore(spark, run.checkpoint_path)

    def merge_and_publish(scored_posts: DataFrame, offset: InputOffset) -> None:
        if not store.contains(offset):
            store.merge(scored_posts, offset)
        publish(store.read())

    return merge_and_publish


def _start_scoring_query(
    spark: SparkSession,
    input_path: str,
    stop_words_path: str | None,
    model_path: str,
    run: StreamRun,
    handler: BatchHandler,
) -> StreamingQuery:
    model = load_model(spark, model_path, stop_words_path)
    posts = clean_posts(run.read_parquet(spark, input_path, POSTS))
    return run.for_each_batch(
        posts, lambda batch_df, offset: handler(score_posts(batch_df, model), offset)
    )

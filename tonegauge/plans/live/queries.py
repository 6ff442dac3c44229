"""Queries that run a streaming job over all available input and return its stored output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tonegauge.jobs.loading import adopt_posts
from tonegauge.plans.dataset import Dataset
from tonegauge.schemas import POSTS
from tonegauge.sources.model_store import load_model
from tonegauge.sources.post_store import PostStore
from tonegauge.sources.summary_files import read_summary
from tonegauge.sources.summary_store import SummaryStore
from tonegauge.streaming import csv_folder, hashtags, posts, submissions, training
from tonegauge.streaming.runner import StreamRun


def job_ingest_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest submissions and return the appended posts, each labelled with its own prediction."""
    data = Dataset(spark, data_dir)
    posts_path = _prepare_posts_table(data)
    _run_stream_to_completion(
        data,
        submissions.ingest,
        data.table_path("submissions"),
        data.new_path("requests"),
        posts_path,
    )
    appended = PostStore(spark, posts_path).read().where(col("seq").isNotNull())
    return appended.select("seq", *POSTS.names).withColumn(
        "sentiment", col("sentiment").try_cast("int")
    )


def job_refresh_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live summary job and return the hourly summary of stored posts and ingested submissions."""
    data = Dataset(spark, data_dir)
    summary_path = data.new_path("summary")
    paths = data.new_path("requests"), _prepare_posts_table(data), summary_path
    _run_stream_to_completion(
        data, submissions.live_summary, data.table_path("submissions"), *paths
    )
    return read_summary(spark, SummaryStore(spark, summary_path).csv_path)


def stream_submission_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by hour received and response status, deduplicating redelivered requests."""
    data = Dataset(spark, data_dir)
    output_path = data.new_path("counts")
    paths = data.new_path("requests"), output_path
    _run_stream_to_completion(
        data, submissions.count_requests, data.table_path("submissions"), *paths
    )
    return submissions.counts_table(spark, output_path).read()


def stream_score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score clean posts as they arrive and return the table they are appended to."""
    return posts.scores_table(
        spark, _run_post_stream(spark, data_dir, posts.stream_scores)
    ).read()


def stream_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly summary incrementally, including posts that arrive arbitrarily late."""
    return read_summary(spark, _run_post_stream(spark, data_dir, posts.stream_summary))


def stream_running_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative model accuracy incrementally as posts arrive."""
    return posts.accuracy_table(
        spark, _run_post_stream(spark, data_dir, posts.stream_accuracy)
    ).read()


def stream_sliding_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predicted sentiment per airline over one-hour windows that slide every fifteen minutes."""
    return posts.read_windows(
        spark, _run_post_stream(spark, data_dir, posts.stream_windows)
    )


def stream_hashtag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize posts by hashtag with a maximum gap of thirty minutes, reporting predicted sentiment per session."""
    return hashtags.read_bursts(
        spark, _run_post_stream(spark, data_dir, hashtags.stream_bursts)
    )


def stream_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored, rejected and correctly predicted rows for each file in a watched directory."""
    data = Dataset(spark, data_dir)
    output_path = data.new_path("watched")
    _run_stream_to_completion(
        data, csv_folder.watch_folder, data.post_files(), output_path
    )
    return csv_folder.counts_by_file(spark, output_path)


def stream_model_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train incrementally on a stream of training posts and return the saved model table."""
    data = Dataset(spark, data_dir)
    input_path = data.table_path("training_posts")
    model_path = data.new_path("model")
    run = StreamRun(data.new_path("checkpoint"))
    training.stream_training(
        spark, input_path, data.stop_words_path(), model_path, run
    ).awaitTermination()
    return load_model(spark, model_path).table()


def _run_stream_to_completion(
    data: Dataset,
    job: Callable[..., StreamingQuery],
    input_path: str,
    *output_paths: str
) -> None:
    run = StreamRun(data.new_path("checkpoint"))
    job(
        data.spark,
        input_path,
        data.stop_words_path(),
        data.model_path(),
        *output_paths,
        run
    ).awaitTermination()


def _run_post_stream(
    spark: SparkSession, data_dir: str, job: Callable[..., StreamingQuery]
) -> str:
    data = Dataset(spark, data_dir)
    output_path = data.new_path("output")
    _run_stream_to_completion(data, job, data.table_path("airline_posts"), output_path)
    return output_path


def _prepare_posts_table(data: Dataset) -> str:
    posts_path = data.new_path("posts")
    adopt_posts(data.spark, data.table_path("airline_posts"), posts_path)
    return posts_path

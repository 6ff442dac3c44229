"""Prediction queries for individual posts and submissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonegauge.jobs import labelling
from tonegauge.operators import cleaning, scoring, submissions
from tonegauge.operators.ordering import top_k
from tonegauge.plans.dataset import Dataset


def score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean post with its predicted polarity and whether the prediction matches its label."""
    return Dataset(spark, data_dir).scored_posts()


def score_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction with its confidence and signed margin, for filtering and ranking posts."""
    scored = Dataset(spark, data_dir).scored_with_confidence()
    return scored.select(
        "tweet_id", "text", "sentiment_computed", "confidence", "margin"
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction with the token that has the largest positive or negative contribution."""
    data = Dataset(spark, data_dir)
    return scoring.explain_predictions(
        data.clean_posts().select("tweet_id", "text"), data.model
    )


def latest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest clean posts with their predictions. Only these ten are scored."""
    data = Dataset(spark, data_dir)
    posts = cleaning.timed_posts(cleaning.clean_posts(data.table("airline_posts")))
    sort_order = [
        col("tweet_timestamp").desc(),
        col("tweet_id").desc(),
        "airline",
        "text",
    ]
    latest = top_k(
        posts.select("tweet_id", "tweet_timestamp", "airline", "text"), sort_order, 10
    )
    return scoring.with_polarity(latest, data.model)


def score_submissions(
    spark: SparkSession, data_dir: str, list_name: str = "custom"
) -> DataFrame:
    """Predict each submission's polarity with the saved model, overriding the model's stop-word list."""
    data = Dataset(spark, data_dir)
    return labelling.score_submissions(
        spark,
        data.table_path("submissions"),
        data.stop_words_path(list_name),
        data.model_path(),
    )


def assign_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign event times to accepted submissions at two-minute intervals, continuing from the latest stored post."""
    data = Dataset(spark, data_dir)
    requests = submissions.deduplicate_submissions(
        submissions.filter_accepted(data.table("submissions")).select("seq")
    )
    latest_time = submissions.get_latest_post_time(data.table("airline_posts"))
    return submissions.with_assigned_time(requests, latest_time.scalar())

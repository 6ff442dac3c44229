"""Queries for post cleaning, timestamp parsing, tokenization and training example preparation."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from tonegauge.functions.labels import POLARITY_NAMES
from tonegauge.jobs.loading import audit_posts
from tonegauge.operators import cleaning, terms
from tonegauge.plans.dataset import Dataset

LABELLED_POSTS_SQL = """
    SELECT tweet_id, airline_sentiment, text
    FROM posts
    WHERE airline_sentiment IN (:negative, :neutral, :positive)
"""


def clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete posts that have a known label name, with polarity cast to an integer."""
    return cleaning.clean_posts(Dataset(spark, data_dir).table("airline_posts"))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw posts by airline and cleaning outcome, quarantining dropped rows with a reason."""
    data = Dataset(spark, data_dir)
    return audit_posts(
        spark, data.table_path("airline_posts"), data.new_path("dropped")
    )


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a clean post's label name and numeric label disagree. Accuracy uses only the numeric label."""
    return cleaning.label_agreement(clean_posts(spark, data_dir))


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each post's raw time into a UTC timestamp, date and hour, or null if it is unparseable."""
    posts = Dataset(spark, data_dir).table("airline_posts")
    return cleaning.with_event_time(posts.select("tweet_id", "tweet_created"))


def valid_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw timestamp with its validity and post count."""
    return cleaning.check_time_validity(Dataset(spark, data_dir).table("airline_posts"))


def rebase_to_day(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 6, 1)
) -> DataFrame:
    """Rebase all posts to the day before `run_date`, so that historical data appears as one recent day."""
    return cleaning.rebase_to_yesterday(
        Dataset(spark, data_dir).table("airline_posts"), run_date
    )


def sql_over_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select raw posts with a known label name using a parameterized SQL query."""
    parameters = {name: name for name in POLARITY_NAMES.values()}
    return cleaning.query_posts(
        Dataset(spark, data_dir).table("airline_posts"), LABELLED_POSTS_SQL, parameters
    )


def text_cleaning_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many posts each text cleaning step changes and how much text it removes."""
    return cleaning.text_cleaning_effects(
        Dataset(spark, data_dir).texts("airline_posts")
    )


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each post, removing retweet markers, mentions, hashtags, URLs and stop words."""
    return _tokenized_posts(Dataset(spark, data_dir)).select(
        "tweet_id", "text", *_token_columns()
    )


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each post's tokens by model hash slot."""
    return terms.hashed_term_counts(
        _tokenized_posts(Dataset(spark, data_dir)).select("tweet_id", "tokens")
    )


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete training posts that have an integer class label and at least one token."""
    return (
        Dataset(spark, data_dir)
        .examples()
        .select("post_id", "label", *_token_columns())
    )


def stop_word_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much each entry of each stop-word list removes from the posts. Some entries never match."""
    data = Dataset(spark, data_dir)
    stop_words = [word for words in data.stop_word_lists.values() for word in words]
    return terms.stop_word_usage(
        data.texts("airline_posts"), data.table("stop_words"), stop_words
    )


def _tokenized_posts(data: Dataset) -> DataFrame:
    return data.with_tokens(data.texts("airline_posts").where(col("text").isNotNull()))


def _token_columns() -> list[Column]:
    return [array_join("tokens", " ").alias("tokens"), size("tokens").alias("n_tokens")]

"""Queries for term, tag and topic analysis of posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonegauge.operators import estimates, scoring, terms, topics
from tonegauge.plans.dataset import Dataset


def tag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by hashtag and mention, both of which are stripped from the text for scoring."""
    return terms.tag_sentiment(Dataset(spark, data_dir).scored_posts())


def complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most distinctive terms in each airline's negative posts, relative to all airlines."""
    return terms.distinctive_terms(_predicted_negative_posts(Dataset(spark, data_dir)))


def complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's topic distribution over posts predicted negative, naming topics by their top terms."""
    return topics.topic_mix(
        _predicted_negative_posts(Dataset(spark, data_dir)), "airline"
    )


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten trending terms per day, with the predicted sentiment of the posts containing them."""
    data = Dataset(spark, data_dir)
    return terms.trending_terms(
        scoring.with_tokens_and_polarity(data.timed_posts(), data.model)
    )


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative number of distinct terms."""
    data = Dataset(spark, data_dir)
    return estimates.estimate_daily_vocabulary(data.with_tokens(data.timed_posts()))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent terms per predicted polarity with approximate counts, for word clouds."""
    data = Dataset(spark, data_dir)
    scored = scoring.with_tokens_and_polarity(data.clean_posts(), data.model)
    return estimates.estimate_frequent_terms(scored, "sentiment_computed")


def _predicted_negative_posts(data: Dataset) -> DataFrame:
    scored = scoring.with_tokens_and_polarity(data.clean_posts(), data.model)
    return scored.where(col("sentiment_computed") == -1).select("airline", "tokens")

"""Queries that aggregate sentiment by hour, day and airline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, struct

from tonegauge.operators import cleaning, estimates, scoring, summary, trends
from tonegauge.operators.ordering import top_k
from tonegauge.plans.dataset import Dataset


def hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare labelled and predicted sentiment for each hour that has posts."""
    return summary.hourly_summary(Dataset(spark, data_dir).scored_posts())


def first_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first thirty rows of the hourly summary in time order, with unparseable timestamps first."""
    return top_k(hourly_summary(spark, data_dir), summary.HOUR_KEYS, 30)


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the labelled and predicted sentiment of stored posts by hour of day."""
    return summary.hour_of_day_profile(
        summary.hourly_totals(Dataset(spark, data_dir).scored_posts())
    )


def airline_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare airlines by post volume, predicted sentiment, labelled sentiment and accuracy."""
    return summary.airline_scorecard(Dataset(spark, data_dir).scored_posts())


def summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the summary at four levels, from airline and hour up to the grand total."""
    return summary.summary_rollup(Dataset(spark, data_dir).scored_posts())


def summary_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily error metrics between the predicted and labelled hourly means."""
    return summary.daily_error_metrics(hourly_summary(spark, data_dir))


def rolling_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each airline's labelled and predicted sentiment over a trailing 24-hour window."""
    return trends.rolling_sentiment(_scored_timed_posts(spark, data_dir))


def negative_spike_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which an airline's negative posts spike above its trailing 24-hour baseline."""
    return trends.negative_spike_hours(_scored_timed_posts(spark, data_dir))


def daily_airline_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by predicted sentiment each day, with the day-over-day change."""
    return trends.daily_airline_ranking(_scored_timed_posts(spark, data_dir))


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the prediction margin for each airline."""
    return estimates.estimate_margin_quantiles(
        Dataset(spark, data_dir).scored_with_confidence()
    )


def approx_daily_sentiment(
    spark: SparkSession, data_dir: str, sample_size: int = 2_000
) -> DataFrame:
    """Estimate daily predicted sentiment by scoring only a reproducible random sample of each day's posts."""
    data = Dataset(spark, data_dir)
    row_id = struct("_metadata.file_name", "_metadata.row_index", "tweet_id")
    posts = cleaning.clean_posts(
        data.table("airline_posts").withColumn("row_id", row_id)
    )
    dated_posts = cleaning.with_event_time(posts).select("row_id", "date", "text")
    sample = estimates.sample_per_group(dated_posts, "date", sample_size, "row_id")
    return (
        scoring.with_polarity(sample, data.model)
        .groupBy("date", col("group_size").alias("n_posts"))
        .agg(
            count("*").alias("n_sampled"),
            avg("sentiment_computed").alias("mean_computed"),
        )
    )


def _scored_timed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    return scoring.score_posts(data.timed_posts(), data.model)

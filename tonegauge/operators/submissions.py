"""Operators for scoring submitted texts and converting them to posts."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    replace,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
)

from tonegauge.functions import times
from tonegauge.functions.labels import polarity_counts, polarity_to_name
from tonegauge.operators.cleaning import clean_posts, with_event_time
from tonegauge.operators.naive_bayes import Model
from tonegauge.operators.ordering import with_running_total
from tonegauge.operators.scoring import score_posts, with_polarity

SUBMISSION_AIRLINE = "American"
SECONDS_BETWEEN_POSTS = 2 * times.MINUTE
# Fallback start time when no stored post has a parseable timestamp.
DEFAULT_START_SECONDS = int(datetime(2000, 1, 1, tzinfo=timezone.utc).timestamp())


def deduplicate_submissions(submissions_df: DataFrame) -> DataFrame:
    """Return one row per `seq`. Redeliveries are exact duplicates, so they are combined before the shuffle."""
    return submissions_df.distinct()


def filter_accepted(requests_df: DataFrame) -> DataFrame:
    """Return requests with non-null `text`, including empty strings."""
    return requests_df.where(col("text").isNotNull())


def rejected(requests_df: DataFrame) -> DataFrame:
    """Return requests with null `text`."""
    return requests_df.where(col("text").isNull())


def score_texts(requests_df: DataFrame, model: Model) -> DataFrame:
    """Add `polarity` and `polarity_name` to the accepted requests."""
    scored_df = with_polarity(filter_accepted(requests_df), model, "polarity")
    return scored_df.withColumn("polarity_name", polarity_to_name(col("polarity")))


def score_requests(requests_df: DataFrame, model: Model) -> DataFrame:
    """Normalise `text` for storage by replacing commas with periods, then add `polarity` (null if rejected)."""
    normalized_df = requests_df.withColumn("text", replace("text", lit(","), lit(".")))
    scored_df = with_polarity(normalized_df, model, "polarity")
    return scored_df.withColumn(
        "polarity", when(col("text").isNotNull(), col("polarity"))
    )


def get_latest_post_time(posts_df: DataFrame) -> DataFrame:
    """Return a single row with the latest parseable timestamp in epoch seconds, or null if there is none.

    Raw values are deduplicated first so that each is parsed only once.
    """
    max_timestamp = F.max(times.parse_post_time(col("tweet_created")))
    return (
        posts_df.select("tweet_created")
        .distinct()
        .agg(unix_seconds(max_timestamp).alias("latest_time"))
    )


def with_assigned_time(requests_df: DataFrame, latest_time: Column) -> DataFrame:
    """Assign `tweet_timestamp` and `tweet_created` at two-minute intervals, ordered by `seq`.

    The first timestamp is two minutes after `latest_time` (epoch seconds). Gaps in `seq` do not affect spacing.
    """
    ranked_df = with_running_total(requests_df, "seq", lit(1), "_rank")
    epoch_seconds = (
        coalesce(latest_time, lit(DEFAULT_START_SECONDS))
        + col("_rank") * SECONDS_BETWEEN_POSTS
    )
    return (
        ranked_df.withColumn("tweet_timestamp", timestamp_seconds(epoch_seconds))
        .withColumn("tweet_created", times.format_post_time(col("tweet_timestamp")))
        .drop("_rank")
    )


def answers_to_posts(scored_requests_df: DataFrame, latest_time: Column) -> DataFrame:
    """Convert accepted requests to posts labelled with their own prediction. IDs are stable across replays."""
    return with_assigned_time(
        filter_accepted(scored_requests_df), latest_time
    ).withColumns(
        {
            "tweet_id": xxhash64("seq", "text"),
            "airline_sentiment": polarity_to_name(col("polarity")),
            "sentiment": col("polarity"),
            "airline": lit(SUBMISSION_AIRLINE),
        }
    )


def label_ages(stored_posts_df: DataFrame, model: Model) -> DataFrame:
    """Count cleaned ingested posts per date and hour, split by whether this model version labelled them.

    `n_after` counts posts labelled by this version and `n_before` those labelled by any other.
    `n_outdated` counts posts whose stored label differs from this model's prediction.
    """
    ingested_df = clean_posts(stored_posts_df.where(col("model_version").isNotNull()))
    is_current = col("model_version") == model.version
    return (
        with_event_time(score_posts(ingested_df, model))
        .groupBy("date", "hour")
        .agg(
            count_if(~is_current).alias("n_before"),
            count_if(is_current).alias("n_after"),
            count_if(col("is_equal") == 0).alias("n_outdated"),
        )
    )


def hourly_answer_counts(scored_requests_df: DataFrame) -> DataFrame:
    """Count total, rejected and per-polarity requests by the hour in which they were received."""
    return scored_requests_df.groupBy(
        times.hour_start(col("received_at")).alias("hour_start")
    ).agg(
        count("*").alias("n_requests"),
        count_if(col("polarity").isNull()).alias("n_rejected"),
        *polarity_counts(col("polarity")),
    )

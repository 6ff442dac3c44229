"""Detect bursts by sessionising each hashtag's posts with a maximum gap between consecutive posts.

A span is a row of `hashtag, first_at, last_at, n_posts, sum_computed`. Merging spans yields the same schema, so
bursts can be updated incrementally from existing bursts and new posts alone.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, unix_seconds

from tonegauge.functions.text import extract_tags
from tonegauge.functions.times import MINUTE
from tonegauge.operators.summary import sum_aggs

DEFAULT_GAP_SECONDS = 30 * MINUTE


def build_hashtag_spans(scored_posts: DataFrame) -> DataFrame:
    """Build one span per hashtag and timestamp. Minute granularity bounds the row count even for hot hashtags."""
    timestamp = col("tweet_timestamp")
    return (
        scored_posts.withColumn("hashtag", explode(extract_tags(col("text"), "#")))
        .groupBy("hashtag", timestamp.alias("first_at"))
        .agg(
            count("*").alias("n_posts"),
            F.sum("sentiment_computed").alias("sum_computed"),
        )
        .withColumn("last_at", col("first_at"))
    )


def merge_spans(spans: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Merge each hashtag's spans that overlap or are at most `gap_seconds` apart."""
    hashtag_window = Window.partitionBy("hashtag").orderBy("first_at", "last_at")
    max_prev_end = F.max("last_at").over(
        hashtag_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "is_apart",
            unix_seconds("first_at") - unix_seconds(max_prev_end) > gap_seconds,
        )
        .withColumn("burst", count_if("is_apart").over(hashtag_window))
        .groupBy("hashtag", "burst")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *sum_aggs(["n_posts", "sum_computed"]),
        )
        .drop("burst")
    )


def find_bursts(spans: DataFrame, min_posts: int = 2) -> DataFrame:
    """Return the merged spans that have at least `min_posts` posts, with their mean predicted sentiment."""
    mean = col("sum_computed") / col("n_posts")
    bursts = spans.where(col("n_posts") >= min_posts)
    return bursts.select(
        "hashtag", "first_at", "last_at", "n_posts", mean.alias("mean_computed")
    )

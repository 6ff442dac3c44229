"""Sentiment trends over time, computed from scored posts with the columns of `timed_posts`.

Posts are always pre-aggregated by airline and period. Window functions then process one row per period, so a
high-volume airline does not cause partition skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    lag,
    rank,
    try_divide,
    when,
    window,
    zeroifnull,
)

from tonegauge.functions import times
from tonegauge.operators.summary import post_total_aggs

WINDOW_TOTAL_COLUMNS = ("n_posts", "n_negative", "sum_computed")


def previous_day_value(value: Column | str, key: str) -> Column:
    """Return `value` for the same `key` on the calendar day before `date`, or null if there is no such row."""
    by_date = Window.partitionBy(key).orderBy("date")
    return when(
        datediff("date", lag("date").over(by_date)) == 1, lag(value).over(by_date)
    )


def rolling_sentiment(scored: DataFrame) -> DataFrame:
    """Compute each airline's mean label and prediction over a trailing 24-hour window, for each hour with posts."""
    hour = times.hour_start(col("tweet_timestamp")).alias("hour_start")
    last_24h = (
        Window.partitionBy("airline")
        .orderBy(times.hours_since_epoch(col("hour_start")))
        .rangeBetween(-23, 0)
    )

    def rolling_sum(column: str) -> Column:
        return F.sum(column).over(last_24h)

    return (
        scored.groupBy("airline", hour)
        .agg(*post_total_aggs())
        .select(
            "airline",
            "hour_start",
            col("count").alias("n_posts"),
            rolling_sum("count").alias("n_posts_24h"),
            try_divide(rolling_sum("sum_sentiment"), rolling_sum("n_labelled")).alias(
                "mean_sentiment_24h"
            ),
            (rolling_sum("sum_computed") / rolling_sum("count")).alias(
                "mean_computed_24h"
            ),
        )
    )


def negative_spike_hours(
    scored: DataFrame,
    min_posts: int = 5,
    spike_factor: int = 4,
    baseline_hours: int = 24,
) -> DataFrame:
    """Find hours where an airline's negative post count is at least `spike_factor` times the preceding hourly mean."""
    hour = times.hour_start(col("tweet_timestamp")).alias("hour_start")
    by_hour = Window.partitionBy("airline").orderBy(
        times.hours_since_epoch(col("hour_start"))
    )
    n_negative = col("n_negative")
    n_before = col("n_before")
    return (
        scored.where(col("sentiment_computed") == -1)
        .groupBy("airline", hour)
        .agg(count("*").alias("n_negative"))
        .withColumn(
            "n_before",
            zeroifnull(
                F.sum(n_negative).over(by_hour.rangeBetween(-baseline_hours, -1))
            ),
        )
        .where(
            (n_negative >= min_posts)
            & (n_negative * baseline_hours >= spike_factor * n_before)
        )
        .select(
            "airline",
            "hour_start",
            "n_negative",
            (n_before / baseline_hours).alias("baseline"),
        )
    )


def daily_airline_ranking(scored: DataFrame) -> DataFrame:
    """Rank airlines by mean predicted sentiment for each day, with the day-over-day change in rank."""
    rank_window = Window.partitionBy("date").orderBy(col("mean_computed").desc())
    return (
        scored.groupBy("date", "airline")
        .agg(
            count("*").alias("n_posts"),
            avg("sentiment_computed").alias("mean_computed"),
        )
        .withColumn("place", rank().over(rank_window))
        .withColumn(
            "places_gained", previous_day_value("place", key="airline") - col("place")
        )
    )


def window_totals(
    scored: DataFrame, duration: str = "60 minutes", slide: str = "15 minutes"
) -> DataFrame:
    """Aggregate `WINDOW_TOTAL_COLUMNS` per airline over sliding windows. The totals are additive across batches."""
    return (
        scored.groupBy("airline", window("tweet_timestamp", duration, slide))
        .agg(
            count("*").alias("n_posts"),
            count_if(col("sentiment_computed") == -1).alias("n_negative"),
            F.sum("sentiment_computed").alias("sum_computed"),
        )
        .select(
            "airline", col("window.start").alias("window_start"), *WINDOW_TOTAL_COLUMNS
        )
    )


def window_means(totals: DataFrame) -> DataFrame:
    """Compute mean predicted sentiment from the output of `window_totals`."""
    return totals.withColumn(
        "mean_computed", col("sum_computed") / col("n_posts")
    ).drop("sum_computed")

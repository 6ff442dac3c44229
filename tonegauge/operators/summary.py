"""Compare labelled and predicted sentiment by hour and other dimensions.

Scored posts are first aggregated to integer totals, which are additive across batches and rollup levels. Means
and differences are derived only from these totals, so rounded values are never re-aggregated. Hourly results
have 24 rows per day regardless of post volume, so they are safe to sort in a single partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    grouping,
    lit,
    min_by,
    row_number,
    sqrt,
    struct,
    to_json,
    try_divide,
    when,
    zeroifnull,
)

from tonegauge.functions.labels import polarity_counts
from tonegauge.functions.numbers import rounded_ratio
from tonegauge.operators.cleaning import with_event_time

HOUR_KEYS = ("date", "hour")
TOTAL_COLUMNS = ("count", "n_labelled", "sum_sentiment", "sum_computed", "n_correct")
COMPARISON_COLUMNS = (
    "average_sentiment",
    "average_sentiment_computed",
    "abs_difference",
    "squared_difference",
)


def post_total_aggs() -> list[Column]:
    """Return the aggregate expressions that compute `TOTAL_COLUMNS` from scored posts."""
    return [
        count("*").alias("count"),
        count("sentiment").alias("n_labelled"),
        F.sum("sentiment").alias("sum_sentiment"),
        F.sum("sentiment_computed").alias("sum_computed"),
        F.sum("is_equal").alias("n_correct"),
    ]


def sum_aggs(columns: Sequence[str] = TOTAL_COLUMNS) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in columns]


def hourly_totals(scored: DataFrame) -> DataFrame:
    """Aggregate totals by `date` and `hour`. Posts with unparseable timestamps form one row with null keys."""
    return with_event_time(scored).groupBy(*HOUR_KEYS).agg(*post_total_aggs())


def with_comparison(totals: DataFrame) -> DataFrame:
    """Add `COMPARISON_COLUMNS`: both means rounded to 2 decimals, and the differences between the rounded means."""
    means = totals.withColumns(
        {
            "_labelled": rounded_ratio(col("sum_sentiment"), col("n_labelled"), 2),
            "_computed": rounded_ratio(col("sum_computed"), col("count"), 2),
        }
    )
    abs_diff = F.abs(col("_labelled") - col("_computed"))
    values = (
        col("_labelled"),
        col("_computed"),
        abs_diff,
        F.round(abs_diff * abs_diff, 2),
    )
    columns = {
        name: value.cast("double") for name, value in zip(COMPARISON_COLUMNS, values)
    }
    return means.withColumns(columns).drop("_labelled", "_computed")


def summary_from_totals(totals: DataFrame) -> DataFrame:
    """Build the hourly summary from the output of `hourly_totals`."""
    return with_comparison(totals).select(*HOUR_KEYS, "count", *COMPARISON_COLUMNS)


def hourly_summary(scored: DataFrame) -> DataFrame:
    """Return the post count and comparison metrics for each date and hour."""
    return summary_from_totals(hourly_totals(scored))


def accuracy_from_totals(totals: DataFrame) -> DataFrame:
    """Return a single row with `n_posts`, `n_correct` and `accuracy` (null if there are no posts)."""
    return totals.agg(
        zeroifnull(F.sum("count")).alias("n_posts"),
        zeroifnull(F.sum("n_correct")).alias("n_correct"),
    ).withColumn("accuracy", try_divide("n_correct", "n_posts"))


def hour_of_day_profile(totals: DataFrame) -> DataFrame:
    """Compute comparison metrics by hour of day across all dates, from the output of `hourly_totals`."""
    return with_comparison(totals.groupBy("hour").agg(*sum_aggs())).select(
        "hour", *COMPARISON_COLUMNS
    )


def airline_scorecard(scored: DataFrame) -> DataFrame:
    """Return the post count, prediction distribution, comparison metrics and accuracy for each airline."""
    totals = scored.groupBy("airline").agg(
        *post_total_aggs(), *polarity_counts(col("sentiment_computed"))
    )
    return with_comparison(totals).select(
        "airline",
        col("count").alias("n_posts"),
        "n_negative",
        "n_neutral",
        "n_positive",
        *COMPARISON_COLUMNS,
        (col("n_correct") / col("count")).alias("accuracy"),
    )


def summary_rollup(scored: DataFrame) -> DataFrame:
    """Compute comparison metrics at the `total`, `airline`, `date` and `hour` levels.

    Posts are pre-aggregated to the finest grain, so the rollup expands only those totals to four levels.
    """
    keys = ("airline", *HOUR_KEYS)
    base_totals = with_event_time(scored).groupBy(*keys).agg(*post_total_aggs())
    level = coalesce(
        *(when(grouping(key) == 0, key) for key in reversed(keys)), lit("total")
    )
    rollup_totals = (
        base_totals.rollup(*keys)
        .agg(level.alias("level"), *sum_aggs())
        .where(col("count") > 0)
    )
    return with_comparison(rollup_totals).select(
        "level", *keys, "count", *COMPARISON_COLUMNS
    )


def filter_labelled_hours(summary: DataFrame) -> DataFrame:
    """Filter an hourly summary to rows that have both a date and a labelled mean."""
    return summary.where(col("date").isNotNull() & col("average_sentiment").isNotNull())


def daily_error_metrics(summary: DataFrame) -> DataFrame:
    """Compute daily error metrics of predicted against labelled hourly means, weighting all hours equally."""
    error = col("average_sentiment_computed") - col("average_sentiment")
    return (
        filter_labelled_hours(summary)
        .groupBy("date")
        .agg(
            count("*").cast("int").alias("n_hours"),
            F.round(avg("abs_difference"), 6).alias("mean_abs_error"),
            F.round(sqrt(avg("squared_difference")), 6).alias("rms_error"),
            F.round(avg(error), 6).alias("bias"),
            min_by("hour", struct(-col("abs_difference"), "hour")).alias("worst_hour"),
        )
    )


def with_json_objects(summary: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add `position` (the row number, nulls first) and `json` (the row as a JSON object, omitting null fields)."""
    return summary.select(
        row_number().over(Window.orderBy(*order_by)).alias("position"),
        "*",
        to_json(struct(*summary.columns), {"ignoreNullFields": "true"}).alias("json"),
    )

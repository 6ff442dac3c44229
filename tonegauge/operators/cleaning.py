"""Filter raw posts to usable rows and parse their labels and timestamps."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    length,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from tonegauge import schemas
from tonegauge.functions import times
from tonegauge.functions.arrays import prevent_inlining
from tonegauge.functions.labels import (
    POLARITY_NAMES,
    is_polarity_name,
    polarity_to_name,
)
from tonegauge.functions.numbers import parse_integer, parse_truncated
from tonegauge.functions.text import CLEANING_STEPS, tokenize


def is_complete(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Check that none of `columns` (default: all) is null, NaN or an empty string. The result is never null."""
    dtypes = dict(df.dtypes)
    conditions = []
    for name in columns or df.columns:
        column = "`{}`".format(name.replace("`", "``"))
        conditions.append(f"{column} IS NOT NULL")
        if dtypes[name] == "string":
            conditions.append(f"{column} != ''")
        elif dtypes[name] in ("float", "double"):
            conditions.append(f"NOT isnan({column})")
    return expr(" AND ".join(conditions))


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null, NaN or empty string in any of `columns` (default: all)."""
    return df.where(is_complete(df, columns))


def is_usable_post(posts: DataFrame) -> Column:
    """Check that a post is complete and has a known label name. The result is never null."""
    return is_complete(posts, schemas.POSTS.names) & is_polarity_name(
        col("airline_sentiment")
    )


def clean_posts(posts: DataFrame) -> DataFrame:
    """Filter to usable posts and parse `sentiment` as an integer, or null if it is not numeric."""
    return posts.where(is_usable_post(posts)).withColumn(
        "sentiment", parse_truncated(col("sentiment"))
    )


def with_cleaning_outcome(posts: DataFrame) -> DataFrame:
    """Add an `outcome` column with the reason a raw post is dropped or only partly usable, otherwise `kept`."""
    outcome = (
        when(
            ~is_polarity_name(col("airline_sentiment")).eqNullSafe(True),
            "unknown_label",
        )
        .when(~is_complete(posts, schemas.POSTS.names), "incomplete")
        .when(parse_truncated(col("sentiment")).isNull(), "kept_no_polarity")
        .when(~times.is_valid_post_time(col("tweet_created")), "kept_no_time")
        .otherwise("kept")
    )
    return posts.withColumn("outcome", outcome)


def get_dropped_posts(posts: DataFrame) -> DataFrame:
    """Return the raw rows that `clean_posts` drops, with an added `reason` column."""
    return with_cleaning_outcome(posts.where(~is_usable_post(posts))).withColumnRenamed(
        "outcome", "reason"
    )


def label_agreement(posts: DataFrame) -> DataFrame:
    """Count clean posts by label name and the numeric label's polarity name (null if invalid), flagging agreement."""
    polarity = col("sentiment")
    polarity_name = when(polarity.isin(*POLARITY_NAMES), polarity_to_name(polarity))
    return (
        posts.groupBy("airline_sentiment", polarity_name.alias("polarity_name"))
        .agg(count("*").alias("n_posts"))
        .withColumn("agrees", col("airline_sentiment").eqNullSafe(col("polarity_name")))
    )


def text_cleaning_effects(posts: DataFrame) -> DataFrame:
    """Count the posts changed and characters removed by each text cleaning step, in order."""
    stages = posts.select(col("text").alias("raw"))
    before = col("raw")
    step_metrics = []
    for position, (step, clean) in enumerate(CLEANING_STEPS.items(), start=1):
        stages = stages.withColumn(step, clean(before))
        after = col(step)
        step_metrics.append(
            struct(
                lit(position).alias("position"),
                lit(step).alias("step"),
                count_if(after != before).alias("n_changed"),
                zeroifnull(F.sum(length(before) - length(after))).alias(
                    "n_chars_removed"
                ),
            )
        )
        before = after
    return stages.agg(array(*step_metrics).alias("rows")).select(inline("rows"))


def with_event_time(posts: DataFrame) -> DataFrame:
    """Add `tweet_timestamp`, `date` and `hour` columns, all null if `tweet_created` cannot be parsed."""
    timestamp = col("tweet_timestamp")
    parsed = prevent_inlining(times.parse_post_time(col("tweet_created")))
    return posts.withColumn("tweet_timestamp", parsed).withColumns(
        {
            "date": times.extract_date(timestamp).cast("string"),
            "hour": times.extract_hour(timestamp),
        }
    )


def timed_posts(posts: DataFrame) -> DataFrame:
    """Add the `with_event_time` columns and drop posts without a valid timestamp."""
    return with_event_time(posts).where(col("tweet_timestamp").isNotNull())


def check_time_validity(posts: DataFrame) -> DataFrame:
    """Count posts per distinct raw timestamp and flag whether each timestamp is valid."""
    counts = posts.groupBy("tweet_created").agg(count("*").alias("n_posts"))
    is_valid = times.is_valid_post_time(col("tweet_created"))
    return counts.select("tweet_created", is_valid.alias("is_valid"), "n_posts")


def rebase_to_yesterday(posts: DataFrame, run_date: date | None = None) -> DataFrame:
    """Move `tweet_created` to the day before `run_date` (default: today), preserving the time of day."""
    yesterday = (run_date or datetime.now(timezone.utc).date()) - timedelta(days=1)
    timestamp = times.parse_post_time(col("tweet_created"))
    return posts.withColumn("tweet_created", times.replace_date(timestamp, yesterday))


def query_posts(
    posts: DataFrame,
    statement: str,
    parameters: Mapping[str, Any] | None = None,
    table_name: str = "posts",
) -> DataFrame:
    """Register `posts` as a temp view and run a SQL statement. Parameters are bound, never interpolated."""
    posts.createOrReplaceTempView(table_name)
    return posts.sparkSession.sql(statement, args=dict(parameters or {}))


def get_labelled_posts(training_posts: DataFrame) -> DataFrame:
    """Return complete training posts whose `sentiment` parses as an integer, adding that value as `label`."""
    labelled = drop_incomplete(training_posts).withColumn(
        "label", parse_integer(col("sentiment"))
    )
    return labelled.where(col("label").isNotNull())


def with_tokens(posts: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    """Tokenise `text` into a `tokens` column."""
    return posts.withColumn(
        "tokens", prevent_inlining(tokenize(col("text"), stop_words))
    )


def build_training_examples(
    training_posts: DataFrame, stop_words: Iterable[str]
) -> DataFrame:
    """Return labelled posts that have at least one token, with `label` and `tokens` columns."""
    return with_tokens(get_labelled_posts(training_posts), stop_words).where(
        size("tokens") > 0
    )

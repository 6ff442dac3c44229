"""Term and tag reports for posts.

Word frequencies are heavily skewed (Zipf's law), so counts are aggregated before any join or window keyed on a word.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    explode,
    inline,
    zeroifnull,
)

from tonegauge.functions.arrays import value_counts
from tonegauge.functions.numbers import exact, rounded_ratio
from tonegauge.functions.text import (
    DEFAULT_NUM_FEATURES,
    keep_words,
    hash_tokens,
    extract_tags,
    words,
)
from tonegauge.operators.joins import lookup_join, estimate_size_bytes
from tonegauge.operators.ordering import top_k_per_group
from tonegauge.operators.trends import previous_day_value
from tonegauge.workspace import checkpoint

# Sentinel appended to every post's terms so the same aggregation also counts posts. Real tokens are never empty.
_ALL_POSTS_KEY = ""


def hashed_term_counts(
    posts: DataFrame, n_slots: int = DEFAULT_NUM_FEATURES
) -> DataFrame:
    """Explode each row's `tokens` into one row per distinct `slot` with its term frequency `tf`, without a shuffle."""
    counts = value_counts(hash_tokens(col("tokens"), n_slots))
    return posts.select("*", inline(counts).alias("slot", "tf")).drop("tokens")


def tag_sentiment(scored: DataFrame) -> DataFrame:
    """Aggregate post sentiment for each hashtag and mention."""
    return (
        scored.withColumn("tag", explode(extract_tags(col("text"))))
        .groupBy("tag")
        .agg(
            count("*").alias("n_posts"),
            count_if(col("sentiment_computed") == -1).alias("n_negative"),
            avg("sentiment").alias("mean_sentiment"),
            avg("sentiment_computed").alias("mean_computed"),
        )
    )


def distinctive_terms(posts: DataFrame, k: int = 10) -> DataFrame:
    """Return each airline's top `k` terms by `excess`: the post count minus the count expected at the overall rate."""
    term, n_posts = col("term"), col("n_posts")
    counts = checkpoint(
        posts.withColumn(
            "term", explode(array_append(array_distinct("tokens"), _ALL_POSTS_KEY))
        )
        .groupBy("airline", "term")
        .agg(count("*").alias("n_posts"))
    )
    airlines = counts.where(term == _ALL_POSTS_KEY).select(
        "airline", n_posts.alias("n_of_airline")
    )
    total_posts = airlines.agg(F.sum("n_of_airline")).scalar()
    term_totals = counts.groupBy("term").agg(F.sum(n_posts).alias("n_with_term"))

    expected_numerator = exact(col("n_of_airline")) * exact(col("n_with_term"))
    excess = rounded_ratio(
        exact(n_posts) * exact(col("n_all")) - expected_numerator, col("n_all"), 6
    )
    candidates = (
        lookup_join(
            counts.where(term != _ALL_POSTS_KEY),
            airlines,
            ["airline"],
            "term",
            estimate_size_bytes(airlines),
        )
        .join(term_totals, "term")
        .withColumn("n_all", total_posts)
        .withColumn("excess", excess.cast("double"))
        .where(col("excess") > 0)
    )
    top_terms = top_k_per_group(
        candidates, "airline", [col("excess").desc(), "term"], k
    )
    return top_terms.select("airline", "position", "term", "n_posts", "excess")


def trending_terms(scored: DataFrame, k: int = 10, min_posts: int = 5) -> DataFrame:
    """Return each date's top `k` terms by day-over-day growth in post count, with their mean predicted sentiment."""
    candidates = (
        scored.withColumn("term", explode(array_distinct("tokens")))
        .groupBy("date", "term")
        .agg(
            count("*").alias("n_posts"),
            avg("sentiment_computed").alias("mean_computed"),
        )
        .withColumn("n_previous", zeroifnull(previous_day_value("n_posts", key="term")))
        .withColumn("growth", (col("n_posts") + 1) / (col("n_previous") + 1))
        .where((col("n_posts") >= min_posts) & (col("growth") > 1))
    )
    top_terms = top_k_per_group(candidates, "date", [col("growth").desc(), "term"], k)
    return top_terms.select(
        "date", "position", "term", "n_posts", "n_previous", "growth", "mean_computed"
    )


def stop_word_usage(
    posts: DataFrame, stop_words: DataFrame, all_stop_words: list[str]
) -> DataFrame:
    """Count matching tokens and posts per list and `word` in `stop_words`. `all_stop_words` must cover every list."""
    matches = value_counts(keep_words(words(col("text")), all_stop_words))
    usage = (
        posts.select(inline(matches).alias("word", "occurrences"))
        .groupBy("word")
        .agg(F.sum("occurrences").alias("n_occurrences"), count("*").alias("n_posts"))
    )
    return (
        stop_words.groupBy("list_name", "word")
        .agg(count("*").alias("n_lines"))
        .join(usage, "word", "left")
        .select("list_name", "word", "n_lines", "n_occurrences", "n_posts")
        .fillna(0)
    )

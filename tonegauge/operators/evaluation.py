"""Evaluation metrics for sentiment predictions on labelled posts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    inline,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tonegauge.functions.arrays import prevent_inlining
from tonegauge.functions.labels import POLARITY_NAMES
from tonegauge.functions.numbers import parse_number, rounded_ratio
from tonegauge.functions.text import strip_newlines
from tonegauge.operators.naive_bayes import Model
from tonegauge.operators.ordering import top_k_per_group, with_running_total
from tonegauge.operators.scoring import with_polarity

# Round margins before comparing them, so floating-point summation order cannot make identical texts differ.
MARGIN_DECIMALS = 6
DEFAULT_BANDS = tuple(i / 4 for i in range(13))


def accuracy(scored_df: DataFrame) -> DataFrame:
    """Return a single row with `n_posts`, `n_correct` and `accuracy` (null for empty input)."""
    counts_df = scored_df.agg(
        count("*").alias("n_posts"), count_if(col("is_equal") == 1).alias("n_correct")
    )
    return counts_df.withColumn("accuracy", try_divide("n_correct", "n_posts"))


def compare_models(posts_df: DataFrame, live: Model, candidate: Model) -> DataFrame:
    """Compare the live and candidate models on cleaned posts.

    Returns a single row counting all posts, those each model predicts correctly, and those only one of them does.
    """
    text, slots = col("text"), col("slots")
    hashed_df = posts_df.withColumn(
        "slots", prevent_inlining(live.settings.slots(text))
    )
    candidate_slots = (
        slots if candidate.settings == live.settings else candidate.settings.slots(text)
    )
    scored_df = with_polarity(
        with_polarity(hashed_df, live, "live", slots),
        candidate,
        "candidate",
        candidate_slots,
    )
    live_correct, candidate_correct = (
        col(name).eqNullSafe(col("sentiment")) for name in ("live", "candidate")
    )
    return scored_df.agg(
        count("*").alias("n_posts"),
        count_if(live_correct).alias("n_live_correct"),
        count_if(candidate_correct).alias("n_candidate_correct"),
        count_if(candidate_correct & ~live_correct).alias("n_gained"),
        count_if(live_correct & ~candidate_correct).alias("n_lost"),
    )


def running_accuracy(daily_df: DataFrame) -> DataFrame:
    """Add daily `accuracy` and cumulative `running_accuracy` from each date's `n_posts` and `n_correct`."""
    cumulative_window = Window.orderBy(col("date").asc_nulls_first())
    return daily_df.withColumns(
        {
            "accuracy": col("n_correct") / col("n_posts"),
            "running_accuracy": F.sum("n_correct").over(cumulative_window)
            / F.sum("n_posts").over(cumulative_window),
        }
    )


def build_evaluation_rows(posts_df: DataFrame, model: Model) -> DataFrame:
    """Return `actual` (the raw label parsed as a number), `predicted` and single-line `text` for each post."""
    return with_polarity(posts_df, model, "predicted").select(
        parse_number(col("sentiment")).alias("actual"),
        col("predicted").cast("double"),
        strip_newlines(col("text")).alias("text"),
    )


def accuracy_percent(evaluation_df: DataFrame) -> DataFrame:
    """Return a single row with the accuracy of `build_evaluation_rows` output, as a percentage to 2 decimals."""
    n_correct = count_if(col("actual") == col("predicted"))
    percent = rounded_ratio(100 * n_correct, count("*"), 2)
    return evaluation_df.agg(percent.cast("double").alias("accuracy_percent"))


def confusion_matrix(scored_df: DataFrame) -> DataFrame:
    """Count posts per (label, prediction) pair, along with each pair's share of the label's posts."""
    counts_df = scored_df.groupBy("sentiment", "sentiment_computed").agg(
        count("*").alias("n_posts")
    )
    return counts_df.withColumn(
        "share", col("n_posts") / F.sum("n_posts").over(Window.partitionBy("sentiment"))
    )


def class_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 for each of the three polarities. Undefined metrics are null."""
    actual = col("sentiment")
    predicted = col("sentiment_computed")
    polarity_aggs = [
        struct(
            lit(polarity).alias("polarity"),
            count_if(actual == polarity).alias("n_actual"),
            count_if(predicted == polarity).alias("n_predicted"),
            count_if((actual == polarity) & (predicted == polarity)).alias("n_correct"),
        )
        for polarity in POLARITY_NAMES
    ]
    counts_df = scored_df.agg(array(*polarity_aggs).alias("rows")).select(
        inline("rows")
    )
    return counts_df.withColumns(
        {
            "precision": try_divide("n_correct", "n_predicted"),
            "recall": try_divide("n_correct", "n_actual"),
            "f1": try_divide(
                2 * col("n_correct"), col("n_actual") + col("n_predicted")
            ),
        }
    )


def filter_polar_posts(posts_df: DataFrame) -> DataFrame:
    """Return the cleaned posts labelled positive or negative."""
    return posts_df.where(col("sentiment").isin(-1, 1))


def roc_auc(scored_df: DataFrame) -> DataFrame:
    """Compute ROC AUC: the probability that a positive post has a higher `margin` than a negative one.

    Ties count as half. Weighting the positives at each margin by the running total of negatives gives an
    exact result without a cross join.
    """
    margin_counts_df = (
        scored_df.where(col("margin").isNotNull())
        .groupBy(F.round("margin", MARGIN_DECIMALS).alias("margin"))
        .agg(
            count_if(col("sentiment") == 1).alias("n_positive"),
            count_if(col("sentiment") == -1).alias("n_negative"),
        )
    )
    negatives_below = col("negatives_so_far") - col("n_negative") / 2
    n_pairs = F.sum("n_positive").cast("double") * F.sum("n_negative")
    return with_running_total(
        margin_counts_df, "margin", col("n_negative"), "negatives_so_far"
    ).agg(
        zeroifnull(F.sum("n_positive")).alias("n_positive"),
        zeroifnull(F.sum("n_negative")).alias("n_negative"),
        try_divide(F.sum(col("n_positive") * negatives_below), n_pairs).alias("auc"),
    )


def calibration_bins(scored_df: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute mean `confidence` and accuracy for equal-width confidence bins."""
    bin_index = floor(col("confidence").cast("decimal(10,9)") * n_bins).cast("int")
    return scored_df.groupBy(least(bin_index, lit(n_bins - 1)).alias("bin")).agg(
        count("*").alias("n_posts"),
        avg("confidence").alias("mean_confidence"),
        avg("is_equal").alias("accuracy"),
    )


def neutral_band_sweep(
    scored_df: DataFrame, bands: Sequence[float] = DEFAULT_BANDS
) -> DataFrame:
    """Compute accuracy for every band in a single pass, treating a `margin` in [-band, band] as neutral."""
    margin = col("margin")
    band_aggs = []
    for band in bands:
        predicted = when(margin > band, 1).when(margin < -band, -1).otherwise(0)
        band_aggs.append(
            struct(
                lit(float(band)).alias("band"),
                count_if(predicted == 0).alias("n_neutral"),
                count_if(predicted == col("sentiment")).alias("n_correct"),
            )
        )
    rank_window = Window.orderBy(col("n_correct").desc(), "band")
    return (
        scored_df.select(
            "sentiment", F.round("margin", MARGIN_DECIMALS).alias("margin")
        )
        .agg(count("*").alias("n_posts"), array(*band_aggs).alias("rows"))
        .select("n_posts", inline("rows"))
        .withColumn("accuracy", try_divide("n_correct", "n_posts"))
        .withColumn("is_best", row_number().over(rank_window) == 1)
        .drop("n_posts")
    )


def find_confident_errors(scored_df: DataFrame, k: int = 10) -> DataFrame:
    """Return each airline's top `k` texts predicted as the opposite polarity, ranked by absolute `margin`."""
    is_opposite = col("sentiment").cast("bigint") * col("sentiment_computed") == -1
    errors_df = (
        scored_df.where(is_opposite & col("margin").isNotNull())
        .groupBy("airline", "text", "sentiment")
        .agg(
            F.round(F.max("margin"), MARGIN_DECIMALS).alias("margin"),
            count("*").alias("n_posts"),
        )
    )
    top_errors_df = top_k_per_group(
        errors_df, "airline", [F.abs("margin").desc(), "text"], k
    )
    return top_errors_df.select(
        "airline", "position", "text", "sentiment", "margin", "n_posts"
    )


def self_label_inflation(scored_df: DataFrame, submissions_df: DataFrame) -> DataFrame:
    """Compute accuracy for labelled posts, for posts ingested from `submissions_df`, and for both combined.

    An ingested post is labelled with the prediction for its stored text, so it is correct by construction and
    does not need scoring. Posts with empty text are incomplete and are excluded.
    """
    labelled_df = accuracy(scored_df).select(
        lit("labelled").alias("source"), "n_posts", "n_correct"
    )
    ingested_df = (
        submissions_df.where(col("text") != "")
        .agg(count_distinct("seq").alias("n_posts"))
        .select(
            lit("ingested").alias("source"),
            "n_posts",
            col("n_posts").alias("n_correct"),
        )
    )
    return (
        labelled_df.unionByName(ingested_df)
        .rollup("source")
        .agg(F.sum("n_posts").alias("n_posts"), F.sum("n_correct").alias("n_correct"))
        .fillna("all", "source")
        .withColumn("accuracy", try_divide("n_correct", "n_posts"))
    )

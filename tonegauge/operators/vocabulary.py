"""Diagnostics for the hashed training vocabulary: term polarity, hash collisions and coverage of other posts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    explode_outer,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from tonegauge.functions.labels import NEGATIVE_CLASS, POSITIVE_CLASS
from tonegauge.functions.text import DEFAULT_NUM_FEATURES, slot_of
from tonegauge.operators.ordering import top_k_per_group
from tonegauge.operators.summary import sum_aggs
from tonegauge.workspace import checkpoint


def _count_terms(examples: DataFrame, n_slots: int, *extra_aggs: Column) -> DataFrame:
    by_term = examples.withColumn("term", explode("tokens")).groupBy("term")
    return by_term.agg(count("*").alias("tf"), *extra_aggs).withColumn(
        "slot", slot_of(col("term"), n_slots)
    )


def top_polar_terms(
    examples: DataFrame, k: int = 50, n_slots: int = DEFAULT_NUM_FEATURES
) -> DataFrame:
    """Return the `k` most positive and `k` most negative slots, each with its most frequent term."""
    label, ratio = col("label"), col("ratio")
    term_counts = _count_terms(
        examples.where(label.isin(NEGATIVE_CLASS, POSITIVE_CLASS)),
        n_slots,
        count_if(label == NEGATIVE_CLASS).alias("tf_negative"),
        count_if(label == POSITIVE_CLASS).alias("tf_positive"),
    )
    most_frequent_term = min_by("term", struct(-col("tf"), "term"))
    slot_ratios = (
        term_counts.groupBy("slot")
        .agg(
            most_frequent_term.alias("term"), *sum_aggs(["tf_negative", "tf_positive"])
        )
        .withColumn("ratio", (col("tf_positive") + 1) / (col("tf_negative") + 1))
        .withColumn("side", explode(lit(["positive", "negative"])))
    )
    sort_key = when(col("side") == "positive", -ratio).otherwise(ratio)
    top_slots = top_k_per_group(slot_ratios, "side", [sort_key, "slot"], k)
    return top_slots.select(
        "side", "position", "slot", "term", "tf_negative", "tf_positive", "ratio"
    )


def slot_collisions(
    examples: DataFrame, n_slots: int = DEFAULT_NUM_FEATURES
) -> DataFrame:
    """Return a histogram of terms per hash slot. `n_shadowed` counts occurrences of all but each slot's top term."""
    return (
        _count_terms(examples, n_slots)
        .groupBy("slot")
        .agg(
            count("*").alias("n_terms"),
            F.sum("tf").alias("tf"),
            F.max("tf").alias("commonest"),
        )
        .groupBy("n_terms")
        .agg(
            count("*").alias("n_slots"),
            F.sum("tf").alias("n_occurrences"),
            F.sum(col("tf") - col("commonest")).alias("n_shadowed"),
        )
    )


def unseen_token_rate(
    posts: DataFrame, examples: DataFrame, n_slots: int = DEFAULT_NUM_FEATURES
) -> DataFrame:
    """Compute the out-of-vocabulary count and rate per `date`, and count tokens whose slot is not in `examples`."""
    vocabulary = checkpoint(_count_terms(examples, n_slots))
    known_terms = vocabulary.select("term", lit(True).alias("is_known"))
    seen_slots = vocabulary.select("slot", lit(True).alias("is_seen")).distinct()

    def count_unmatched_tokens(flag_col: str) -> Column:
        return F.sum(when(col(flag_col).isNull(), col("tf")).otherwise(0))

    return (
        posts.withColumn("term", explode_outer("tokens"))
        .groupBy("date", "term")
        .agg(count("term").alias("tf"))
        .join(known_terms, "term", "left")
        .withColumn("slot", slot_of(col("term"), n_slots))
        .join(seen_slots, "slot", "left")
        .groupBy("date")
        .agg(
            F.sum("tf").alias("n_tokens"),
            count_unmatched_tokens("is_known").alias("n_unknown"),
            count_unmatched_tokens("is_seen").alias("n_unseen"),
        )
        .withColumn("unknown_rate", try_divide("n_unknown", "n_tokens"))
    )

"""Polarity prediction. Scoring with broadcast weights needs no shuffle, so it also works on streaming DataFrames."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    get,
    lit,
    transform,
    zip_with,
)

from tonegauge.functions.arrays import value_counts
from tonegauge.functions.labels import (
    NEGATIVE_CLASS,
    POSITIVE_CLASS,
    class_to_polarity,
    match_flag,
)
from tonegauge.functions.text import hash_tokens
from tonegauge.operators.cleaning import with_tokens
from tonegauge.operators.naive_bayes import Model
from tonegauge.operators.slot_weights import SlotWeights, WeightCount


def with_polarity(
    df: DataFrame,
    model: Model,
    output_col: str = "sentiment_computed",
    slots: Column | None = None,
) -> DataFrame:
    """Add the predicted polarity (-1, 0 or 1) as `output_col`, using `slots` if given and `text` otherwise."""
    slots = model.settings.slots(col("text")) if slots is None else slots
    classified_df = model.classifier.with_class(df, "_class", slots)
    return classified_df.withColumn(output_col, class_to_polarity(col("_class"))).drop(
        "_class"
    )


def with_tokens_and_polarity(df: DataFrame, model: Model) -> DataFrame:
    """Add both `tokens` and `sentiment_computed`, tokenising once."""
    tokenized_df = with_tokens(df, model.settings.stop_words)
    return with_polarity(
        tokenized_df, model, slots=hash_tokens(col("tokens"), model.settings.n_slots)
    )


def _with_match_flag(posts_df: DataFrame) -> DataFrame:
    return posts_df.withColumn(
        "is_equal", match_flag(col("sentiment"), col("sentiment_computed"))
    )


def score_posts(posts_df: DataFrame, model: Model) -> DataFrame:
    """Score cleaned posts, adding `sentiment_computed` and an `is_equal` flag for whether it matches the label."""
    return _with_match_flag(with_polarity(posts_df, model))


def score_posts_with_confidence(posts_df: DataFrame, model: Model) -> DataFrame:
    """Score posts like `score_posts`, also adding `confidence` and `margin` (positive minus negative class score)."""
    classifier = model.classifier
    scored_df = classifier.with_scores(
        posts_df, model.settings.slots(col("text"))
    ).withColumns(
        {
            "_class": classifier.winner(),
            "confidence": classifier.confidence(),
            "margin": classifier.score_of(POSITIVE_CLASS)
            - classifier.score_of(NEGATIVE_CLASS),
        }
    )
    predictions_df = scored_df.withColumn(
        "sentiment_computed", class_to_polarity(col("_class"))
    )
    return _with_match_flag(predictions_df.drop("scores", "_class"))


def explain_predictions(posts_df: DataFrame, model: Model) -> DataFrame:
    """Add `sentiment_computed`, `top_term` and `pull`.

    `top_term` is the term with the largest absolute contribution to the margin; `pull` is its signed contribution.
    """
    scored_df = with_tokens_and_polarity(posts_df, model)
    weights = _margin_weights(model)
    if weights is None:
        null_columns = {
            "top_term": lit(None).cast("string"),
            "pull": lit(None).cast("double"),
        }
        return scored_df.withColumns(null_columns).drop("tokens")

    counts_df = scored_df.withColumn("_terms", value_counts(col("tokens"))).drop(
        "tokens"
    )
    slots = hash_tokens(col("_terms.value"), model.settings.n_slots)
    contributions = zip_with(
        "_terms", "_per_term", lambda term, weight: F.round(weight * term["count"], 6)
    )
    contributions_df = weights.with_token_weights(
        counts_df, "_per_term", slots
    ).withColumn("_pulls", contributions)
    magnitudes = transform("_pulls", lambda contribution: F.abs(contribution))
    # Terms are sorted, so taking the first maximum breaks ties alphabetically.
    top_index = (array_position(magnitudes, array_max(magnitudes)) - 1).cast("int")
    return (
        contributions_df.withColumn("_top", top_index)
        .withColumns(
            {"top_term": get("_terms.value", "_top"), "pull": get("_pulls", "_top")}
        )
        .drop("_terms", "_per_term", "_pulls", "_top")
    )


def _margin_weights(model: Model) -> SlotWeights | None:
    """Return each slot's contribution to the margin, or None if the positive or negative class is missing."""
    positive = model.stats_of(POSITIVE_CLASS)
    negative = model.stats_of(NEGATIVE_CLASS)
    if positive is None or negative is None:
        return None
    entries_df = (
        model.lifts()
        .groupBy("slot")
        .agg(F.sum(class_to_polarity(col("label")) * col("lift")).alias("weight"))
        .withColumns({"variant": lit(0), "output": lit(0)})
    )
    return SlotWeights(
        entries_df,
        WeightCount(model.max_used_slots, model.max_used_slots),
        intercept=np.array([[positive.log_prior - negative.log_prior]]),
        per_token=np.array([[positive.log_unseen - negative.log_unseen]]),
    )

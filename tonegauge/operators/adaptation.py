"""Domain adaptation: adjust a model or its predictions for posts that differ from the training data."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    exp,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
    try_divide,
    when,
)

from tonegauge.functions.labels import (
    POSITIVE_CLASS,
    class_to_polarity,
    polarity_to_class,
)
from tonegauge.functions.text import hash_tokens
from tonegauge.operators.cleaning import with_tokens
from tonegauge.operators.joins import lookup_join, estimate_size_bytes
from tonegauge.operators.naive_bayes import Classifier, Model, Settings, fit
from tonegauge.operators.summary import filter_labelled_hours
from tonegauge.workspace import checkpoint, spill


def fit_polarity_model(posts: DataFrame, settings: Settings) -> Model:
    """Fit a three-class model on clean posts whose `sentiment` is -1, 0 or 1."""
    labelled = posts.withColumn("label", polarity_to_class(col("sentiment")))
    return fit(
        with_tokens(labelled, settings.stop_words).where(size("tokens") > 0), settings
    )


def self_train(
    base: Model,
    unlabelled: DataFrame,
    n_iterations: int = 4,
    min_confidence: float = 0.9,
) -> list[Model]:
    """Run self-training and return the base model followed by one model per iteration.

    Each iteration pseudo-labels the `text` of `unlabelled` with the previous model and adds the high-confidence
    examples to the base model's counts. The text is tokenised once, and the original training data is never read.
    """
    tokenised = spill(
        with_tokens(unlabelled, base.settings.stop_words)
        .where(size("tokens") > 0)
        .select("tokens")
    )
    slots = hash_tokens(col("tokens"), base.settings.n_slots)
    models = [base]
    for _ in range(n_iterations):
        classifier = models[-1].classifier
        is_confident = F.round(classifier.confidence(), 9) >= min_confidence
        confident_examples = classifier.with_scores(tokenised, slots).where(
            is_confident
        )
        models.append(
            base.extended(confident_examples.withColumn("label", classifier.winner()))
        )
    return models


def evaluate_self_training(models: Sequence[Model], posts: DataFrame) -> DataFrame:
    """Compute each `self_train` model's added example count and its accuracy on clean posts, in a single pass."""

    def count_docs(model: Model, label: int | None = None) -> int:
        return sum(
            stats.n_docs for stats in model.classes if label in (None, stats.label)
        )

    def count_added_docs(model: Model, label: int | None = None) -> Column:
        return lit(count_docs(model, label) - count_docs(models[0], label)).cast(
            "bigint"
        )

    posts_per_model = posts.select(
        "sentiment", models[0].settings.slots(col("text")).alias("slots")
    ).withColumn("iteration", explode(sequence(lit(0), lit(len(models) - 1))))
    predictions = Classifier.of_models(models).with_class(
        posts_per_model, "class", col("slots"), col("iteration")
    )
    is_correct = class_to_polarity(col("class")) == col("sentiment")
    model_metrics = []
    for iteration, model in enumerate(models):
        in_iteration = col("iteration") == iteration
        model_metrics.append(
            struct(
                lit(iteration).alias("iteration"),
                count_added_docs(model).alias("n_added"),
                count_added_docs(model, POSITIVE_CLASS).alias("n_added_positive"),
                count_if(in_iteration & is_correct).alias("n_correct"),
                try_divide(
                    count_if(in_iteration & is_correct), count_if(in_iteration)
                ).alias("accuracy"),
            )
        )
    return predictions.agg(array(*model_metrics).alias("rows")).select(inline("rows"))


def estimate_class_shares(
    posts: DataFrame, model: Model, group_col: str, n_iterations: int = 10
) -> DataFrame:
    """Estimate each group's class distribution from unlabelled posts by expectation maximisation.

    Follows Saerens, Latinne and Decaestecker (2002). Posts are scored once; each iteration scans the
    materialised likelihoods and shuffles only one partial sum per task and group.
    """
    class_indices = range(len(model.classes))
    log_likelihoods = [
        col("scores")[i] - model.classes[i].log_prior for i in class_indices
    ]
    # Only likelihood ratios matter, so scale the largest to 1 to keep them from all underflowing.
    scaled = [
        exp(value - col("largest")).alias(f"likelihood_{i}")
        for i, value in enumerate(log_likelihoods)
    ]
    likelihoods = spill(
        model.classifier.with_scores(posts, model.settings.slots(col("text")))
        .withColumn("largest", array_max(array(*log_likelihoods)))
        .select(group_col, monotonically_increasing_id().alias("row"), *scaled)
    )

    def run_em_step(df: DataFrame, shares: Sequence[Column]) -> DataFrame:
        weights = [shares[i] * col(f"likelihood_{i}") for i in class_indices]
        mean_posteriors = [
            avg(weights[i] / col("mass")).alias(f"share_{i}") for i in class_indices
        ]
        weighted = df.withColumn("mass", reduce(add, weights))
        return weighted.groupBy(group_col).agg(
            count("*").alias("n_posts"), *mean_posteriors
        )

    estimates = checkpoint(
        run_em_step(
            likelihoods, [lit(math.exp(stats.log_prior)) for stats in model.classes]
        )
    )
    n_bytes = estimate_size_bytes(estimates)
    current_shares = [col(f"share_{i}") for i in class_indices]
    for _ in range(n_iterations - 1):
        estimates = run_em_step(
            lookup_join(likelihoods, estimates, [group_col], "row", n_bytes),
            current_shares,
        )

    class_shares = [
        struct(lit(stats.label).alias("label"), F.round(share, 6).alias("share"))
        for stats, share in zip(model.classes, current_shares)
    ]
    return estimates.select(group_col, inline(array(*class_shares)), "n_posts")


def correct_hourly_bias(summary: DataFrame, n_held_out_dates: int = 7) -> DataFrame:
    """Return the hours of the latest dates with an `estimate` of the labelled mean, fitted on earlier hours.

    The estimate is a least-squares regression of labelled mean on predicted mean, with hours weighted by post
    count. It falls back to the predicted mean when there are no earlier hours.
    """
    hours = filter_labelled_hours(summary).withColumn(
        "held_out",
        dense_rank().over(Window.orderBy(col("date").desc())) <= n_held_out_dates,
    )
    x = col("average_sentiment_computed")
    y = col("average_sentiment")
    global_window = Window.partitionBy()

    def compute_train_mean(value: Column) -> Column:
        weight = when(~col("held_out"), col("count"))
        return F.sum(weight * value).over(global_window) / F.sum(weight).over(
            global_window
        )

    dx, dy = x - col("mean_x"), y - col("mean_y")
    train_x = when(~col("held_out"), x)
    x_varies = F.min(train_x).over(global_window) < F.max(train_x).over(global_window)
    slope = when(
        x_varies, compute_train_mean(dx * dy) / compute_train_mean(dx * dx)
    ).otherwise(0.0)
    prediction = coalesce(col("mean_y") + slope * dx, x)
    return (
        hours.withColumns(
            {"mean_x": compute_train_mean(x), "mean_y": compute_train_mean(y)}
        )
        .withColumn("estimate", greatest(lit(-1.0), least(lit(1.0), prediction)))
        .where("held_out")
        .select("date", "hour", "count", y, x, "estimate")
    )

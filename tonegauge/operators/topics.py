"""Themes of short posts.

A post of a dozen words is about one thing, so themes are fitted as a mixture of multinomials (Nigam et al.,
"Text Classification from Labeled and Unlabeled Documents using EM", 2000) rather than by LDA. Every iteration
sees every post and every word, equal posts as one weighted row. The mixture stays spread over the cluster: only
the weights of the commonest words are broadcast, and only posts that have other words too are shuffled.
"""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_position,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tonegauge.functions.arrays import typed_literal, prevent_inlining
from tonegauge.functions.text import hash_tokens
from tonegauge.operators.naive_bayes import EXAMPLE_SLOT
from tonegauge.operators.ordering import top_k_per_group
from tonegauge.operators.slot_weights import SlotWeights, WeightCount
from tonegauge.operators.split_rows import SplitRows
from tonegauge.workspace import checkpoint, spill

log = logging.getLogger(__name__)

# A word's rate in a topic is drawn toward its overall rate, as if by this many neutral occurrences. Rare words
# then cannot hold a post in the topic where it happened to start.
_PRIOR_OCCURRENCES = 20.0
# The topics of a random split start out alike. Until they have drifted apart, little progress is no sign of the end.
_MIN_ITERATIONS = 6


def topic_mix(
    posts: DataFrame,
    group: str,
    n_topics: int = 10,
    max_iterations: int = 30,
    tolerance: float = 0.05,
    n_terms: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Find themes in the `tokens` of posts, and count each group's posts by their likeliest theme.

    Returns a row for each group and `topic` that occur together, with the topic's key `terms`, `n_posts` and
    their `share` of the group. Posts without tokens have a null topic.
    """
    terms = sort_array(array_distinct("tokens")).alias("terms")
    merged = posts.groupBy(group, terms).agg(count("*").alias("n_posts"))
    documents = SplitRows.of(
        spill(merged.withColumn("slots", hash_tokens(col("terms")))), n_topics
    )
    mixture = fit_mixture(
        documents.where(size("slots") > 0), n_topics, max_iterations, tolerance, seed
    )
    likeliest = when(
        size("slots") > 0, array_position("scores", array_max("scores")).cast("int")
    )
    with documents.scored(mixture, "scores") as scored:
        assigned = spill(
            scored.select(group, "terms", "n_posts", likeliest.alias("topic"))
        )
    return (
        assigned.groupBy(group, "topic")
        .agg(F.sum("n_posts").alias("n_posts"))
        .withColumn(
            "share", col("n_posts") / F.sum("n_posts").over(Window.partitionBy(group))
        )
        .join(broadcast(_top_terms_per_topic(assigned, n_terms)), "topic", "left")
        .select(group, "topic", "terms", "n_posts", "share")
    )


def fit_mixture(
    documents: DataFrame | SplitRows,
    n_topics: int,
    max_iterations: int,
    tolerance: float,
    seed: int = 0,
) -> SlotWeights:
    """Expectation maximisation from a random split of rows of `slots` that each stand for `n_posts` posts.

    The fit is the log likelihood beyond that of a single topic. Iteration ends once a step adds less than
    `tolerance` of it. The outputs of the result for `slots` are the topics' log odds.
    """
    split = (
        documents
        if isinstance(documents, SplitRows)
        else SplitRows.of(documents, n_topics)
    )
    start = pmod(xxhash64(lit(seed), "slots"), lit(n_topics)).cast("int")
    one_hot = typed_literal(np.eye(n_topics).tolist(), "array<array<double>>")
    mixture, fit = _maximisation_step(
        split.rows.withColumns({"odds": one_hot[start], "best": lit(0.0)}), n_topics
    )
    odds = _per_topic_array("exp(scores[{topic}] - best)", n_topics)
    for iteration in range(1, max_iterations):
        previous_fit = fit
        with split.scored(mixture, "scores") as scored:
            expected = scored.withColumn("best", array_max("scores")).withColumn(
                "odds", odds
            )
            mixture, fit = _maximisation_step(expected, n_topics)
        log.debug("Iteration %d has a fit of %.1f", iteration, fit)
        if iteration >= _MIN_ITERATIONS and abs(fit - previous_fit) <= tolerance * abs(
            fit
        ):
            break
    return mixture


def _maximisation_step(
    documents: DataFrame, n_topics: int
) -> tuple[SlotWeights, float]:
    """The mixture that best explains documents that belong to the topics in proportion to their `odds`.

    Also returns the fit of the mixture behind those odds, which are relative to each document's `best` score.
    """
    weighed = documents.withColumn("mass", _sum_over_topics("odds", n_topics)).select(
        "slots",
        prevent_inlining(
            struct(
                _per_topic_array("odds[{topic}] * n_posts / mass", n_topics).alias(
                    "shares"
                ),
                (col("n_posts") * (col("best") + F.log("mass"))).alias("fit"),
            )
        ).alias("row"),
    )
    counts = checkpoint(
        weighed.withColumn("slot", explode(array_append("slots", EXAMPLE_SLOT)))
        .groupBy("slot")
        .agg(
            _per_topic_array("sum(row.shares[{topic}])", n_topics).alias("counts"),
            F.sum("row.fit").alias("fit"),
        )
    )
    is_token = col("slot") != EXAMPLE_SLOT
    totals = counts.groupBy(is_token).agg(
        _per_topic_array("sum(counts[{topic}])", n_topics), count("*"), F.sum("fit")
    )
    n_documents = np.ones(n_topics)
    n_tokens = np.ones(n_topics)
    n_slots = 0
    fit = 0.0
    for of_tokens, sums, n_rows, summed_fit in totals.take(2):
        if of_tokens:
            n_tokens, n_slots = n_tokens + sums, n_rows
        else:
            n_documents, fit = n_documents + sums, summed_fit

    token_share = typed_literal((n_tokens / n_tokens.sum()).tolist(), "array<double>")[
        col("output")
    ]
    lift = (col("count") / token_share + _PRIOR_OCCURRENCES) / (
        col("overall") + _PRIOR_OCCURRENCES
    )
    entries = (
        counts.where(is_token)
        .withColumn("overall", _sum_over_topics("counts", n_topics))
        .select("slot", "overall", posexplode("counts").alias("output", "count"))
        .withColumns({"variant": lit(0), "weight": F.log(lift)})
    )
    log_priors = np.log(n_documents / n_documents.sum())[None]
    return (
        SlotWeights(
            entries,
            WeightCount(n_slots, n_slots * n_topics),
            log_priors,
            np.zeros((1, n_topics)),
        ),
        fit,
    )


def _per_topic_array(expression: str, n_topics: int) -> Column:
    """An array of a SQL expression for each `{topic}`. Unlike a lambda, this stays in generated code."""
    return expr(
        "array({})".format(
            ", ".join(expression.format(topic=topic) for topic in range(n_topics))
        )
    )


def _sum_over_topics(array: str, n_topics: int) -> Column:
    return expr(" + ".join(f"{array}[{topic}]" for topic in range(n_topics)))


def _top_terms_per_topic(assigned: DataFrame, n_terms: int) -> DataFrame:
    """One row per topic: the words that are frequent in it and concentrated there, strongest first."""
    concentration = col("count") / F.sum("count").over(Window.partitionBy("term"))
    rated = (
        assigned.select("topic", "n_posts", explode("terms").alias("term"))
        .groupBy("topic", "term")
        .agg(F.sum("n_posts").alias("count"))
        .withColumn("strength", col("count") * concentration**2)
    )
    strongest = top_k_per_group(
        rated, "topic", [col("strength").desc(), "term"], n_terms
    )
    in_order = sort_array(collect_list(struct("position", "term")))["term"]
    return strongest.groupBy("topic").agg(array_join(in_order, " ").alias("terms"))

"""Mix sources to target weights by upsampling and downsampling their documents."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tonegauge.llm.documents import hash_to_unit_interval, count_words
from tonegauge.llm.joins import salted_join_with_counts
from tonegauge.operators.ordering import with_running_total
from tonegauge.workspace import spill

Weighting = Callable[[DataFrame], DataFrame]
"""Adds a `weight` column to a DataFrame that has one row per `source` and a `source_size` column."""

_PLAN_COLUMNS = ("size", "source_size", "target", "rate", "n_copies")


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name. A None key matches the null source."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("Weights cannot be negative")
    weight_cases = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    weight = coalesce(*weight_cases, lit(float(default)))
    return lambda sources: sources.withColumn("weight", weight)


def cycling_weights(weights: Sequence[float]) -> Weighting:
    """Assign `weights` round-robin to sources in code point order, with the null source last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        with_sort_key = sources.withColumn(
            "order", struct(col("source").isNull().alias("is_null"), "source")
        )
        ranked = with_running_total(with_sort_key, "order", lit(1), "rank")
        weight = lit([float(weight) for weight in weights])[
            ((col("rank") - 1) % len(weights)).cast("int")
        ]
        return ranked.withColumn("weight", weight).drop("order", "rank")

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    *,
    size: Column | None = None,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seeds: Sequence[int] = range(16),
) -> DataFrame:
    """Compute how many times to sample each row. Adds `size`, `source_size`, `target`, `rate` and `n_copies`.

    The token budget, `budget_share` of all tokens, is allocated to sources by weight. Each target is capped at
    `max_repeats` times the source size, and the excess is redistributed to the other sources. A row gets floor(rate)
    copies, plus one with probability equal to the fractional part of the rate. Sampling is deterministic, based on
    a hash of a seed and the row's id and size. A small source can deviate widely from its target, so each source
    uses the seed in `seeds` that minimises its error.

    `size` is a row's token count and defaults to the word count of `text`; null counts as 0. Null sources are
    grouped as one source. A source with no tokens or zero weight has rate 0. Duplicate rows are each counted and
    get the same number of copies. Ids may be null.
    """
    n_tokens = count_words("text") if size is None else zeroifnull(size).cast("long")
    sized_docs = docs.select(
        struct("*").alias("row"),
        struct("source").alias("group"),
        "doc_id",
        n_tokens.alias("size"),
    )
    doc_sizes = spill(sized_docs.drop("row"))
    source_totals = spill(
        doc_sizes.groupBy("group").agg(
            F.sum("size").alias("source_size"), count("*").alias("n_rows")
        )
    )
    sources = spill(weighting(source_totals.withColumn("source", col("group.source"))))

    token_cap = (max_repeats * col("source_size")).cast("double")
    target = least(
        token_cap,
        _solve_tokens_per_weight(sources, token_cap, budget_share) * col("weight"),
    )
    rate = zeroifnull(try_divide(target, col("source_size")))
    rates = sources.select(
        "group", "n_rows", "source_size", target.alias("target"), rate.alias("rate")
    )

    def evaluate_seed(seed: Column) -> Column:
        sampled_tokens = F.sum(_sample_copy_count(seed) * col("size"))
        return struct(
            F.abs(sampled_tokens - col("target")).alias("miss"), seed.alias("seed")
        )

    best_seed = array_min(array(*(evaluate_seed(lit(seed)) for seed in seeds)))[
        "seed"
    ].alias("seed")
    rates_with_seed = spill(
        salted_join_with_counts(doc_sizes, rates, ["group"], "doc_id")
        .groupBy(*rates.columns)
        .agg(best_seed)
    )
    mix_plan = salted_join_with_counts(
        sized_docs, rates_with_seed, ["group"], "doc_id"
    ).withColumn("n_copies", _sample_copy_count(col("seed")))
    passthrough_columns = (
        col("row")[name].alias(name) for name in docs.drop(*_PLAN_COLUMNS).columns
    )
    return mix_plan.select(*passthrough_columns, *_PLAN_COLUMNS)


def replicate_rows(mix_plan: DataFrame) -> DataFrame:
    """Replicate each row of the `plan_mix` output `n_copies` times, adding a zero-based `copy` index."""
    copy_indices = when(col("n_copies") > 0, sequence(lit(0), col("n_copies") - 1))
    return mix_plan.withColumn("copy", explode(copy_indices))


def _sample_copy_count(seed: Column) -> Column:
    has_extra_copy = hash_to_unit_interval(xxhash64(seed, "doc_id", "size")) < col(
        "rate"
    ) - floor("rate")
    return floor("rate") + has_extra_copy.cast("long")


def _solve_tokens_per_weight(
    sources: DataFrame, token_cap: Column, budget_share: float
) -> float:
    """Solve for tokens per unit weight by water-filling, until uncapped sources absorb the remaining budget."""
    tokens_per_weight = 0.0
    while True:
        is_capped = token_cap <= tokens_per_weight * col("weight")
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            zeroifnull(F.sum(when(is_capped, token_cap))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_estimate = (
            (budget_share * total_tokens - capped_tokens) / uncapped_weight
            if uncapped_weight
            else tokens_per_weight
        )
        if next_estimate <= tokens_per_weight:
            return tokens_per_weight
        tokens_per_weight = next_estimate

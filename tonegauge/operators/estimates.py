"""Fast approximate statistics using sketches and sampling."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    row_number,
    spark_partition_id,
    to_json,
    xxhash64,
)

from tonegauge.operators.joins import lookup_join, estimate_size_bytes
from tonegauge.workspace import checkpoint

# 2^14 registers give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# A frequent-items sketch of this size has an error below 0.025% of the total count.
_TRACKED_TERMS = 10_000
_SKETCH_MERGE_GROUPS = 256
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def estimate_daily_vocabulary(posts: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct counts of `tokens` by `date`, using HyperLogLog sketches."""
    daily_sketches = (
        posts.withColumn("term", explode("tokens"))
        .groupBy("date")
        .agg(
            count("*").alias("n_tokens"),
            hll_sketch_agg("term", _HLL_LOG_REGISTERS).alias("sketch"),
        )
    )
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("date"))
    return daily_sketches.select(
        "date",
        "n_tokens",
        hll_sketch_estimate("sketch").alias("n_terms"),
        hll_sketch_estimate(cumulative_sketch).alias("n_terms_to_date"),
    )


def estimate_frequent_terms(
    posts: DataFrame, group_col: str, min_share: float = 0.005, tol: float = 0.001
) -> DataFrame:
    """Find terms that make up at least `min_share` of a group's `tokens`. Terms up to `tol` below may be included.

    Each task shuffles one sketch per group instead of its full vocabulary. Sketches are merged in two stages
    because there are few groups, and each group's reducer would otherwise receive a sketch from every task.
    """
    threshold = min_share - tol / 2
    max_items_tracked = lit(_TRACKED_TERMS)
    merged_sketches = (
        posts.withColumn("_merge_group", spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .withColumn("term", explode("tokens"))
        .groupBy(group_col, "_merge_group")
        .agg(
            count("*").alias("n_tokens"),
            call_function(
                "approx_top_k_accumulate", col("term"), max_items_tracked
            ).alias("sketch"),
        )
        .groupBy(group_col)
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            call_function(
                "approx_top_k_combine", col("sketch"), max_items_tracked
            ).alias("sketch"),
        )
    )
    max_candidates = lit(math.ceil(1 / (min_share - tol)))
    top_terms = call_function("approx_top_k_estimate", col("sketch"), max_candidates)
    estimates = merged_sketches.select(
        group_col, inline(top_terms).alias("term", "n_estimated"), "n_tokens"
    )
    return estimates.where(col("n_estimated") >= threshold * col("n_tokens"))


def estimate_margin_quantiles(
    scored_posts: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate percentiles of each airline's `margin`."""
    margins = percentile_approx(
        "margin", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    pairs = arrays_zip(lit(list(percentiles)), "margins")
    return (
        scored_posts.where(col("margin").isNotNull())
        .groupBy("airline")
        .agg(margins.alias("margins"), count("*").alias("n_posts"))
        .select("airline", inline(pairs).alias("percent", "margin"), "n_posts")
    )


def sample_per_group(
    df: DataFrame, group_col: str, sample_size: int, id_col: str, seed: int = 0
) -> DataFrame:
    """Sample `sample_size` rows per group (all, if fewer) uniformly without replacement, and add `group_size`.

    Rows with the lowest sort keys are selected. The key is a hash of the unique `id_col`, so the sample is
    deterministic across reruns and task retries. Rows with keys far above the cutoff are dropped before the shuffle
    (Meng, "Scalable Simple Random Sampling and Stratified Sampling", 2013), leaving little more than `sample_size`
    rows even for the largest group. The probability that too few remain is below e^-50.
    """
    keyed = df.withColumn("_group", to_json(array(group_col)))
    group_sizes = checkpoint(
        keyed.groupBy("_group").agg(count("*").alias("group_size"))
    )
    n_candidates = sample_size + 50 + math.sqrt(50**2 + 100 * sample_size)
    sort_key = xxhash64(lit(seed), id_col) / float(2**64) + 0.5
    return (
        lookup_join(
            keyed, group_sizes, ["_group"], id_col, estimate_size_bytes(group_sizes)
        )
        .where(sort_key * col("group_size") <= n_candidates)
        .withColumn(
            "_place",
            row_number().over(Window.partitionBy("_group").orderBy(sort_key, id_col)),
        )
        .where(col("_place") <= sample_size)
        .drop("_group", "_place")
    )

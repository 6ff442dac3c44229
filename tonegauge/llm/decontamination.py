"""Benchmark decontamination using spaced seeds.

A seed hashes only the tokens selected by a mask, so it tolerates substitutions at the other positions.
Benchmark and corpus seeds are joined, and the tokens around each hit are aligned on the seed and compared.
A Bloom filter of the benchmark seeds prunes nearly all corpus seeds before the join. If the benchmark is too
large to broadcast, the seeds of frequently quoted passages are salted to mitigate skew.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    expr,
    getbit,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tonegauge.functions.arrays import prevent_inlining
from tonegauge.llm.documents import KEY_TYPE, row_key, join_findings
from tonegauge.llm.joins import is_broadcastable, salted_join, can_broadcast
from tonegauge.llm.tasks import map_texts
from tonegauge.llm.tokens import combine_hashes, folded_alphabet, tokenize
from tonegauge.workspace import spill

WINDOW_SIZE = 16
MIN_MATCHES = 13
MIN_ITEM_TOKENS = 8
# For any three mismatches in a window, at least one mask avoids them all, so there are no false negatives.
SPACED_SEED_MASKS = ("1111111", "111011101", "1110100111", "1110000100111")

# A hit's context covers every window that can contain its seed.
_LEFT_CONTEXT_SIZE = WINDOW_SIZE - min(map(len, SPACED_SEED_MASKS))
_CONTEXT_SIZE = _LEFT_CONTEXT_SIZE + WINDOW_SIZE
_PAD_TOKEN = 0
_SEEDS_PER_BATCH = 1 << 14
_FILTER_BIT_SHIFTS = (40, 46, 52, 58)
_MIN_FILTER_WORDS = 1 << 16


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return one row per overlapping pair of document and benchmark item `(item_id, text)`.

    Tokens are case-insensitive runs of letters, marks and digits. An overlap is an alignment in which 13 of 16
    consecutive tokens match; items of 8 to 12 tokens must match in full. Shorter, empty and null items are not specific
    enough and never match. `start` and `end` give the span of matched document tokens (zero-based, end exclusive),
    and `n_matched` counts them. Duplicate rows in either input do not add output rows. IDs may be null.
    """
    return (
        _find_matched_tokens(docs, benchmark)
        .groupBy("key", "item_id")
        .agg(
            F.min("place").alias("start"),
            (F.max("place") + 1).alias("end"),
            count("*").alias("n_matched"),
        )
        .select("key.doc_id", "item_id", "start", "end", "n_matched")
    )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add `contaminated`, `n_items` and `n_matched_tokens` using the matching rules of `find_overlaps`.

    Null and empty texts are never flagged. If the benchmark is empty, no documents are flagged.
    """
    overlap_stats = (
        _find_matched_tokens(docs, benchmark)
        .groupBy("key")
        .agg(
            count_distinct(struct("item_id")).alias("n_items"),
            count_distinct("place").alias("n_tokens"),
        )
    )

    def build_output_columns(stats: Column) -> dict[str, Column]:
        counts = {
            "n_items": zeroifnull(stats["n_items"]),
            "n_matched_tokens": zeroifnull(stats["n_tokens"]),
        }
        return {"contaminated": stats.isNotNull(), **counts}

    return join_findings(docs, overlap_stats, row_key(), build_output_columns)


def _find_matched_tokens(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the distinct `(key, item_id, place)` of document tokens that match an item within an overlap."""
    items = benchmark.select("item_id", "text").distinct()
    item_seeds = _extract_seeds(
        items,
        f"item_id {dict(items.dtypes)['item_id']}",
        lambda seeds: np.arange(len(seeds)),
    )
    benchmark_seeds = spill(
        item_seeds.where(col("n_tokens") >= MIN_ITEM_TOKENS).select(
            "seed",
            "item_id",
            col("context").alias("expected"),
            least("n_tokens", lit(MIN_MATCHES)).alias("needed"),
        )
    )
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(benchmark_seeds)
    )
    keyed_docs = docs.select(row_key().alias("key"), "text")
    doc_seeds = _extract_seeds(
        keyed_docs,
        f"key {KEY_TYPE}",
        lambda seeds: _probe_bloom_filter(bloom.value, seeds),
    )
    candidates = (
        doc_seeds.join(broadcast(benchmark_seeds), "seed")
        if is_broadcastable(benchmark_seeds)
        else salted_join(doc_seeds, benchmark_seeds, ["seed"], "key")
    )
    offsets = F.filter(
        sequence(lit(0), lit(_CONTEXT_SIZE - 1)), lambda i: getbit("confirmed", i) == 1
    )
    return (
        candidates.select(
            "key",
            "item_id",
            "place",
            "needed",
            prevent_inlining(_match_bitmask()).alias("agreement"),
        )
        .select(
            "key",
            "item_id",
            "place",
            prevent_inlining(_confirmed_match_bitmask()).alias("confirmed"),
        )
        .select("key", "item_id", "place", explode(offsets).alias("offset"))
        .select(
            "key",
            "item_id",
            (col("place") + col("offset") - _LEFT_CONTEXT_SIZE).alias("place"),
        )
        .distinct()
    )


def _match_bitmask() -> Column:
    """Build a bitmask of the positions where both contexts have the same token, excluding padding."""
    actual = col("context")
    expected = col("expected")
    return sum(
        ((actual[i] == expected[i]) & (actual[i] != _PAD_TOKEN)).cast("int") * (1 << i)
        for i in range(_CONTEXT_SIZE)
    )


def _confirmed_match_bitmask() -> Column:
    """Keep the bits of `agreement` that fall in a window with at least `needed` matches."""
    confirmed = lit(0)
    for start in range(_LEFT_CONTEXT_SIZE + 1):
        window = col("agreement").bitwiseAND((1 << WINDOW_SIZE) - 1 << start)
        confirmed = confirmed.bitwiseOR(
            when(bit_count(window) >= col("needed"), window).otherwise(0)
        )
    return confirmed


def _extract_seeds(
    texts: DataFrame,
    key_field_ddl: str,
    select_indices: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Extract the seeds chosen by `select_indices`, each with its row's key (the first column) and context tokens."""

    def extract_from_batch(batch: pa.RecordBatch) -> Iterator[list]:
        tokens = tokenize(batch["text"].to_pylist(), folded_alphabet("LMN"))
        for mask in SPACED_SEED_MASKS:
            n_seeds = max(len(tokens.hashes) - len(mask) + 1, 0)
            selected_hashes = (
                tokens.hashes[i : i + n_seeds]
                for i, flag in enumerate(mask)
                if flag == "1"
            )
            seeds = combine_hashes(
                np.full(n_seeds, int(mask, 2), np.uint64), *selected_hashes
            )
            seed_idx = select_indices(seeds)
            seed_idx = seed_idx[
                seed_idx + len(mask) <= tokens.bounds[tokens.owners(seed_idx) + 1]
            ]
            for offset in range(0, len(seed_idx), _SEEDS_PER_BATCH):
                positions = seed_idx[offset : offset + _SEEDS_PER_BATCH]
                row_idx = tokens.owners(positions)
                starts = tokens.bounds[row_idx]
                ends = tokens.bounds[row_idx + 1]
                context_idx = positions[:, None] + np.arange(
                    -_LEFT_CONTEXT_SIZE, WINDOW_SIZE
                )
                context = tokens.hashes.view(np.int64).take(context_idx, mode="clip")
                context[
                    (context_idx < starts[:, None]) | (context_idx >= ends[:, None])
                ] = _PAD_TOKEN
                contexts = pa.ListArray.from_arrays(
                    np.arange(len(positions) + 1) * _CONTEXT_SIZE, context.reshape(-1)
                )
                yield [
                    batch[0].take(row_idx),
                    seeds[positions].view(np.int64),
                    positions - starts,
                    ends - starts,
                    contexts,
                ]

    return map_texts(
        texts,
        extract_from_batch,
        f"{key_field_ddl}, seed long, place int, n_tokens int, context array<long>",
    )


def _build_bloom_filter(benchmark_seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter that sets four bits of one 64-bit word per seed.

    Its size is capped at the broadcast limit, beyond which more seeds only raise the false positive rate.
    """
    n_seeds = benchmark_seeds.count()
    n_words = _MIN_FILTER_WORDS
    while n_words < n_seeds and can_broadcast(
        benchmark_seeds.sparkSession, 16 * n_words
    ):
        n_words *= 2
    bits = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in _FILTER_BIT_SHIFTS
        )
    )
    nonzero_words = (
        benchmark_seeds.groupBy(pmod("seed", lit(n_words)).alias("word"))
        .agg(bit_or(bits).alias("bits"))
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words


def _probe_bloom_filter(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    seeds = seeds.view(np.int64)
    indices = np.arange(len(seeds))
    words = bloom[seeds & len(bloom) - 1]
    for shift in _FILTER_BIT_SHIFTS:
        hits = np.flatnonzero(words >> (seeds >> shift & 63) & 1 == 1)
        indices = indices[hits]
        words = words[hits]
        seeds = seeds[hits]
    return indices

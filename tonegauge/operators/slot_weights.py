"""Linear scoring of hashed tokens using sparse weights per slot (hash bucket)."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    size,
    struct,
    transform,
    try_element_at,
)

from tonegauge.functions.arrays import typed_literal, prevent_inlining
from tonegauge.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    salted_join,
)
from tonegauge.workspace import spill


class WeightCount(NamedTuple):
    """Upper bounds on the number of distinct (variant, slot) keys and the number of weight entries."""

    n_keys: int
    n_entries: int

    @classmethod
    def total(cls, counts: Iterable["WeightCount"]) -> "WeightCount":
        return cls(*map(sum, zip((0, 0), *counts)))

    def fits_in_memory(self, spark: SparkSession) -> bool:
        return fits_broadcast(spark, 24 * self.n_keys + 12 * self.n_entries)


@dataclass(frozen=True, eq=False)
class SlotWeights:
    """One or more variants of a linear function that maps a row's slots to a small output vector.

        output = intercept + number of tokens * per_token + sum of token weights

    Weights within the broadcast limit are looked up in Arrow batches, which avoids a shuffle and supports
    streaming. Larger weight tables fall back to built-in operators that explode, join and re-aggregate each
    row, which is about three times slower.

    Attributes:
        entries: `variant, slot, output, weight`; missing entries have weight 0.
        count: upper bounds on the size of `entries`. Storage is sparse, so rare outputs add little overhead.
        intercept: the bias term for each variant and output.
        per_token: the baseline weight added for every token, for each variant and output.
    """

    entries: DataFrame
    count: WeightCount
    intercept: np.ndarray
    per_token: np.ndarray

    @property
    def fits_in_memory(self) -> bool:
        return self.count.fits_in_memory(self.entries.sparkSession)

    def with_outputs(
        self, df: DataFrame, output_col: str, slots: Column, variant: Column
    ) -> DataFrame:
        """Add the output array computed from each row's `slots` using the weights of its `variant`."""
        if self.fits_in_memory:
            return df.withColumn(
                output_col, prevent_inlining(self._sum_in_memory(slots, variant))
            )

        def get_variant_values(values: np.ndarray) -> Column:
            return typed_literal(values.tolist(), "array<array<double>>")[
                col("_variant")
            ]

        def compute_output(intercept: Column, output_index: Column) -> Column:
            weight_sum = aggregate(
                _weights_for_output(output_index),
                lit(0.0),
                lambda acc, weight: acc + weight,
            )
            return (
                intercept
                + size("_weights") * get_variant_values(self.per_token)[output_index]
                + weight_sum
            )

        outputs = transform(get_variant_values(self.intercept), compute_output)
        return (
            self._join(df, slots, variant)
            .withColumn(output_col, outputs)
            .drop("_variant", "_weights")
        )

    def with_token_weights(
        self, df: DataFrame, output_col: str, slots: Column
    ) -> DataFrame:
        """Add an array with the contribution of each element of `slots`. Assumes one variant and one output."""
        per_token = float(self.per_token[0, 0])
        if self.fits_in_memory:
            return df.withColumn(
                output_col, prevent_inlining(self._look_up_in_memory(slots, per_token))
            )
        weights = transform(
            _weights_for_output(lit(0)), lambda weight: weight + per_token
        )
        return (
            self._join(df, slots, lit(0))
            .withColumn(output_col, weights)
            .drop("_variant", "_weights")
        )

    def release(self) -> None:
        """Destroy all copies of the broadcast weights. Any scored DataFrames must be materialised first."""
        if broadcast_lookup := vars(self).pop("_broadcast", None):
            broadcast_lookup.destroy()

    @cached_property
    def _broadcast(self) -> Broadcast:
        """Broadcast lookup: a key index, each key's start offset and entry count, and each entry's output and weight.

        Unknown keys map to position -1, a sentinel with no entries whose start offset points to a weight of 0.
        """
        key = shiftleft(col("variant").cast("bigint"), 32) + col("slot")
        entries = (
            self.entries.select(key.alias("key"), "output", "weight")
            .toArrow()
            .sort_by("key")
        )
        keys, sizes = np.unique(entries["key"].to_numpy(), return_counts=True)
        starts = np.append(0, sizes.cumsum()).astype(np.int32)
        sizes = np.append(sizes, 0).astype(np.int32)
        lookup = (
            pd.Index(keys),
            starts,
            sizes,
            entries["output"].to_numpy(),
            np.append(entries["weight"], 0.0),
        )
        return self.entries.sparkSession.sparkContext.broadcast(lookup)

    def _sum_in_memory(self, slots: Column, variant: Column) -> Column:
        broadcast_lookup = self._broadcast
        intercept = self.intercept
        per_token = self.per_token

        @arrow_udf("array<double>")
        def sum_slot_weights(slot_lists: pa.Array, variant_ids: pa.Array) -> pa.Array:
            index, starts, sizes, entry_outputs, weights = broadcast_lookup.value
            variants = variant_ids.to_numpy().astype(np.int64)
            n_tokens = pc.list_value_length(slot_lists).fill_null(0).to_numpy()
            key_indices = index.get_indexer(
                np.repeat(variants << 32, n_tokens) + slot_lists.flatten().to_numpy()
            )
            counts = sizes[key_indices]
            entry_indices = np.repeat(
                starts[key_indices] + counts - counts.cumsum(), counts
            ) + np.arange(counts.sum())
            offsets = np.arange(len(variants) + 1, dtype=np.int32) * intercept.shape[1]
            flat_indices = (
                np.repeat(np.repeat(offsets[:-1], n_tokens), counts)
                + entry_outputs[entry_indices]
            )
            base_scores = intercept[variants] + n_tokens[:, None] * per_token[variants]
            weight_sums = np.bincount(flat_indices, weights[entry_indices], offsets[-1])
            return pa.ListArray.from_arrays(offsets, base_scores.ravel() + weight_sums)

        return sum_slot_weights(slots, variant)

    def _look_up_in_memory(self, slots: Column, per_token: float) -> Column:
        broadcast_lookup = self._broadcast

        @arrow_udf("array<double>")
        def look_up_slot_weights(slot_lists: pa.Array) -> pa.Array:
            index, starts, _, _, weights = broadcast_lookup.value
            n_tokens = pc.list_value_length(slot_lists).fill_null(0).to_numpy()
            key_indices = index.get_indexer(
                slot_lists.flatten().to_numpy().astype(np.int64)
            )
            offsets = np.append(0, n_tokens.cumsum()).astype(np.int32)
            return pa.ListArray.from_arrays(
                offsets, weights[starts[key_indices]] + per_token
            )

        return look_up_slot_weights(slots)

    def _join(self, df: DataFrame, slots: Column, variant: Column) -> DataFrame:
        """Add `_variant` and `_weights`, an array with one output-to-weight map per token."""
        if df.isStreaming:
            raise ValueError(
                f"The model is too large to score a stream directly: raise {BROADCAST_LIMIT_SETTING}, "
                "or score inside foreachBatch"
            )
        spilled_df = spill(
            df.withColumns(
                {
                    "_row": monotonically_increasing_id(),
                    "_slots": slots,
                    "_variant": variant,
                }
            )
        )
        weight_by_output = map_from_entries(collect_list(struct("output", "weight")))
        weights_df = self.entries.groupBy("variant", "slot").agg(
            weight_by_output.alias("weights")
        )
        tokens_df = spilled_df.select(
            "_row",
            col("_variant").alias("variant"),
            posexplode("_slots").alias("place", "slot"),
        )
        sorted_tokens = array_sort(
            collect_list(struct("place", "weights")), lambda a, b: a.place - b.place
        )
        row_weights_df = (
            salted_join(tokens_df, weights_df, ["variant", "slot"], spread_by="_row")
            .groupBy("_row")
            .agg(sorted_tokens["weights"].alias("_weights"))
        )
        return (
            spilled_df.join(row_weights_df, "_row", "left")
            .withColumn("_weights", coalesce("_weights", array()))
            .drop("_row", "_slots")
        )


def _weights_for_output(output_index: Column) -> Column:
    return transform(
        "_weights",
        lambda weights: coalesce(try_element_at(weights, output_index), lit(0.0)),
    )

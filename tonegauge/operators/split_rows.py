"""Repeated scoring of the same rows with updated weights, for iterative training.

Weights are collected before they are broadcast, so broadcasting all of them would pull the whole vocabulary to
the driver on every iteration. Since a few terms account for most tokens, only their weights are broadcast and
the rest are applied with a shuffle join. Excluding the frequent terms keeps that join free of skew.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    zeroifnull,
)

from tonegauge.operators.slot_weights import SlotWeights, WeightCount
from tonegauge.workspace import checkpoint, spill

# About 5 MB when collected. Weights beyond this limit are still applied, via a join instead of a broadcast.
MAX_BROADCAST_WEIGHTS = 1 << 18


@dataclass(frozen=True, eq=False)
class SplitRows:
    """Materialised rows whose `slots` are split into common (broadcast) and rare (joined) slots.

    Attributes:
        rows: the input rows, plus a `_row` ID, `_rare_slots` and a `_has_rare` flag if any slot is rare.
        common: one row per common `slot`, or None if all slots fit in the broadcast.
        n_common: the number of common slots.
    """

    rows: DataFrame
    common: DataFrame | None
    n_common: int

    @classmethod
    def of(cls, rows: DataFrame, n_outputs: int) -> "SplitRows":
        """Split slots by frequency for weights with `n_outputs` outputs.

        `rows` is read several times and should be materialised.
        """
        n_common = max(MAX_BROADCAST_WEIGHTS // n_outputs, 1)
        slot_counts_df = checkpoint(
            rows.select(explode("slots").alias("slot")).groupBy("slot").count()
        )
        n_slots = slot_counts_df.count()
        if n_slots <= n_common:
            return cls(rows, None, n_slots)

        common_df = checkpoint(
            slot_counts_df.orderBy(col("count").desc(), "slot")
            .limit(n_common)
            .select("slot")
        )
        mask_df = common_df.withColumns(
            {"variant": lit(0), "output": lit(0), "weight": lit(1.0)}
        )
        common_mask = SlotWeights(
            mask_df, WeightCount(n_common, n_common), np.zeros((1, 1)), np.zeros((1, 1))
        )
        split_df = (
            common_mask.with_token_weights(rows, "_marks", col("slots"))
            .withColumn(
                "_rare_slots", F.filter("slots", lambda _, i: col("_marks")[i] == 0)
            )
            .withColumn("_has_rare", zeroifnull(size("_rare_slots")) > 0)
            .withColumn("_row", monotonically_increasing_id())
            .drop("_marks")
        )
        spilled_df = spill(split_df, partition_by="_has_rare")
        common_mask.release()
        return cls(spilled_df, common_df, n_common)

    def where(self, condition: Column) -> "SplitRows":
        return replace(self, rows=self.rows.where(condition))

    @contextmanager
    def scored(self, weights: SlotWeights, name: str) -> Iterator[DataFrame]:
        """Yield the rows with their outputs in column `name`, using single-variant weights fitted on these rows.

        The broadcast is released on exit, so materialise results inside the `with` block.
        """
        if self.common is None:
            bc_weights = weights
            scored_df = bc_weights.with_outputs(self.rows, name, col("slots"), lit(0))
        else:
            outputs = range(weights.intercept.shape[1])
            bc_df = weights.entries.join(broadcast(self.common), "slot", "left_semi")
            bc_weights = replace(
                weights,
                entries=bc_df,
                count=WeightCount(self.n_common, self.n_common * len(outputs)),
            )
            totals = _array_expr(
                f"{name}[{output}] + coalesce(_rare_sums[{output}], 0)"
                for output in outputs
            )
            scored_df = (
                bc_weights.with_outputs(
                    self._with_rare_sums(weights.entries, outputs),
                    name,
                    col("slots"),
                    lit(0),
                )
                .withColumn(name, totals)
                .drop("_rare_sums")
            )
        try:
            yield scored_df
        finally:
            bc_weights.release()

    def _with_rare_sums(self, entries: DataFrame, outputs: range) -> DataFrame:
        """Add `_rare_sums`, the sum of each row's rare-slot weights per output, or null if it has no rare slots."""
        dense_weights = _array_expr(
            f"sum(if(output = {output}, weight, 0))" for output in outputs
        )
        slot_weights_df = entries.groupBy("slot").agg(dense_weights.alias("weights"))
        rare_rows_df = self.rows.where("_has_rare")
        # The join hints stop Spark from collecting and broadcasting a side that it estimates to be small.
        rare_sums_df = (
            rare_rows_df.select("_row", explode("_rare_slots").alias("slot"))
            .join(slot_weights_df.hint("shuffle_hash"), "slot")
            .groupBy("_row")
            .agg(
                _array_expr(f"sum(weights[{output}])" for output in outputs).alias(
                    "_rare_sums"
                )
            )
        )
        return (
            rare_rows_df.join(rare_sums_df.hint("merge"), "_row", "left")
            .unionByName(self.rows.where(~col("_has_rare")), allowMissingColumns=True)
            .drop("_row", "_rare_slots", "_has_rare")
        )


def _array_expr(expressions: Iterator[str]) -> Column:
    return expr(f"array({', '.join(expressions)})")

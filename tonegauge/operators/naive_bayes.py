"""Multinomial Naive Bayes over hashed term counts.

Training takes a single pass with one pre-aggregated shuffle and produces a count per label and slot (hash
bucket). The size of the result is bounded by the number of slots. Counts are additive, so models can be
updated and cross-validated without rereading the training examples.
"""

import hashlib
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, reduce
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_max,
    array_position,
    col,
    count_if,
    exp,
    explode,
    get,
    inline,
    lit,
    log,
    map_from_entries,
    transform,
    when,
)

from tonegauge.functions.arrays import bind, typed_literal
from tonegauge.functions.text import (
    DEFAULT_NUM_FEATURES,
    hash_tokens,
    tokenize,
    filter_valid_words,
)
from tonegauge.operators.slot_weights import SlotWeights, WeightCount
from tonegauge.workspace import checkpoint

# Sentinel slot appended once per example, so a single aggregation yields both token and example counts.
EXAMPLE_SLOT = -1
# Scores this close to the maximum are tied, so floating-point summation order cannot change the prediction.
TIE_TOLERANCE = 1e-9
# Class totals are collected to the driver. Exceeding this limit means the label column is not categorical.
MAX_CLASS_TOTALS = 100_000


class NoExamplesError(ValueError):
    """Raised when there are no training examples."""


@dataclass(frozen=True)
class Settings:
    """Feature extraction and smoothing parameters."""

    stop_words: tuple[str, ...] = ()
    n_slots: int = DEFAULT_NUM_FEATURES
    smoothing: float = 1.0

    def __post_init__(self) -> None:
        if self.n_slots < 1 or self.smoothing <= 0:
            raise ValueError("The number of slots and the smoothing must be positive")
        object.__setattr__(self, "stop_words", filter_valid_words(self.stop_words))

    def slots(self, text: Column) -> Column:
        """Tokenise `text` and hash each token to its slot."""
        return hash_tokens(tokenize(text, self.stop_words), self.n_slots)


class LabelTotals(NamedTuple):
    """Counts of examples, token occurrences and distinct slots for one label."""

    n_docs: int
    n_tokens: int
    n_used_slots: int


@dataclass(frozen=True)
class ClassStats:
    """Fitted statistics for one class. Counts are None for a model imported from probabilities."""

    label: int
    n_docs: int | None
    n_tokens: int | None
    log_prior: float
    log_unseen: float


def count_slots(
    examples_df: DataFrame, slots: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the term frequency `tf` per `label` and `slot`, with example counts under `EXAMPLE_SLOT`."""
    slot = explode(array_append(slots, EXAMPLE_SLOT)).alias("slot")
    return (
        examples_df.select(*by, "label", slot)
        .groupBy(*by, "label", "slot")
        .agg(F.count("*").alias("tf"))
    )


def collect_totals(
    counts_df: DataFrame, group_col: Column
) -> dict[Any, dict[int, LabelTotals]]:
    """Aggregate `count_slots` output by `group_col` and label, and collect the totals to the driver."""
    is_token = col("slot") != EXAMPLE_SLOT
    rows = (
        counts_df.groupBy(group_col, "label")
        .agg(
            F.sum(when(is_token, 0).otherwise(col("tf"))),
            F.sum(when(is_token, col("tf")).otherwise(0)),
            count_if(is_token),
        )
        .take(MAX_CLASS_TOTALS + 1)
    )
    if len(rows) > MAX_CLASS_TOTALS:
        raise ValueError(
            f"More than {MAX_CLASS_TOTALS} classes; is the right column used as the label?"
        )
    totals: dict[Any, dict[int, LabelTotals]] = {}
    for group_key, label, *sums in rows:
        totals.setdefault(group_key, {})[label] = LabelTotals(*sums)
    return totals


def class_stats(
    totals: Mapping[int, LabelTotals], settings: Settings
) -> tuple[ClassStats, ...]:
    """Compute each class's smoothed log prior and unseen-slot log probability, in ascending label order."""
    smoothing = settings.smoothing
    smoothed_n_docs = (
        sum(total.n_docs for total in totals.values()) + len(totals) * smoothing
    )
    return tuple(
        ClassStats(
            label,
            total.n_docs,
            total.n_tokens,
            log_prior=math.log((total.n_docs + smoothing) / smoothed_n_docs),
            log_unseen=math.log(
                smoothing / (total.n_tokens + settings.n_slots * smoothing)
            ),
        )
        for label, total in sorted(totals.items())
    )


class Classifier:
    """Scores rows with a single model, or with one of several model variants selected per row."""

    def __init__(
        self,
        lifts_df: DataFrame,
        variants: Sequence[Sequence[ClassStats]],
        count: WeightCount,
    ):
        """
        Args:
            lifts_df: `variant, label, slot, lift`, where lift is the slot's `log_prob` minus `log_unseen`.
            variants: class statistics for each variant; empty for a variant with no training examples.
            count: upper bounds on the size of `lifts_df`.
        """
        self.labels = sorted({stats.label for classes in variants for stats in classes})
        label_to_index = {label: i for i, label in enumerate(self.labels)}
        shape = (len(variants), max(len(self.labels), 1))
        log_prior = np.full(shape, -np.inf)
        log_unseen = np.zeros(shape)
        for variant, classes in enumerate(variants):
            for stats in classes:
                log_prior[variant, label_to_index[stats.label]] = stats.log_prior
                log_unseen[variant, label_to_index[stats.label]] = stats.log_unseen
        self._labels = typed_literal(self.labels, "array<int>")
        output_index = (array_position(self._labels, col("label")) - 1).cast("int")
        entries_df = lifts_df.select(
            "variant", "slot", output_index.alias("output"), col("lift").alias("weight")
        )
        self._weights = SlotWeights(entries_df, count, log_prior, log_unseen)

    @classmethod
    def of_models(cls, models: Sequence["Model"]) -> "Classifier":
        """Build a classifier with one variant per model, in the given order."""
        lift_dfs = (
            model.lifts().withColumn("variant", lit(i))
            for i, model in enumerate(models)
        )
        count = WeightCount.total(
            WeightCount(model.max_used_slots, model.n_weights) for model in models
        )
        return cls(
            reduce(DataFrame.unionByName, lift_dfs),
            [model.classes for model in models],
            count,
        )

    def release(self) -> None:
        """Release the broadcast weights. Any scored DataFrames must be materialised first."""
        self._weights.release()

    def with_scores(
        self, df: DataFrame, slots: Column, variant: Column | int = 0
    ) -> DataFrame:
        """Add `scores`, the log score for each of `labels`. Labels missing from the variant score -inf."""
        return self._weights.with_outputs(df, "scores", slots, lit(variant))

    def with_class(
        self, df: DataFrame, output_col: str, slots: Column, variant: Column | int = 0
    ) -> DataFrame:
        """Add the predicted class as `output_col`."""
        return (
            self.with_scores(df, slots, variant)
            .withColumn(output_col, self.winner())
            .drop("scores")
        )

    def winner(self) -> Column:
        """Return the highest-scoring class (lowest label on ties), or null if the variant has no classes."""

        def get_top_label(max_score: Column) -> Column:
            position = array_position(
                transform("scores", lambda score: score >= max_score - TIE_TOLERANCE),
                True,
            )
            return when(
                max_score > -math.inf, get(self._labels, (position - 1).cast("int"))
            )

        return bind(array_max("scores"), get_top_label)

    def score_of(self, label: int) -> Column:
        """Return the element of `scores` for `label`, or null if the label is unknown."""
        return (
            col("scores")[self.labels.index(label)]
            if label in self.labels
            else lit(None).cast("double")
        )

    @staticmethod
    def confidence() -> Column:
        """Return the predicted class's probability, using a max-shifted softmax to avoid underflow on long texts."""
        return bind(
            array_max("scores"),
            lambda max_score: 1
            / aggregate(
                "scores", lit(0.0), lambda acc, score: acc + exp(score - max_score)
            ),
        )


@dataclass(frozen=True, eq=False)
class Model:
    """A fitted Naive Bayes model.

    Attributes:
        weights: `label, slot, tf, log_prob` for the slots observed with each label.
        n_weights: the number of rows in `weights`.
        version: the saved version this model was loaded from, if any.
    """

    weights: DataFrame
    n_weights: int
    classes: tuple[ClassStats, ...]
    settings: Settings
    version: int | None = None

    @cached_property
    def classifier(self) -> Classifier:
        return Classifier.of_models([self])

    @property
    def fingerprint(self) -> str:
        """Hash of the training statistics, settings and saved version, used to detect stale predictions."""
        return hashlib.sha256(
            repr((self.n_weights, self.classes, self.settings, self.version)).encode()
        ).hexdigest()

    @property
    def max_used_slots(self) -> int:
        return min(self.n_weights, self.settings.n_slots)

    def stats_of(self, label: int) -> ClassStats | None:
        return next((stats for stats in self.classes if stats.label == label), None)

    def with_stop_words(self, stop_words: Sequence[str]) -> "Model":
        """Return a copy of the model with the same weights and different stop words."""
        return replace(
            self, settings=replace(self.settings, stop_words=tuple(stop_words))
        )

    def table(self) -> DataFrame:
        """Return the weights with their class statistics added to each row."""
        stats = _lookup_class_stats(self.classes)
        return self.weights.withColumns(
            {
                name: stats[name]
                for name in ("n_docs", "n_tokens", "log_prior", "log_unseen")
            }
        )

    def lifts(self) -> DataFrame:
        """Return `label, slot, lift`, where lift is `log_prob` minus the log probability of an unseen slot."""
        lift = col("log_prob") - _lookup_class_stats(self.classes)["log_unseen"]
        return self.weights.select("label", "slot", lift.alias("lift"))

    def counts(self) -> DataFrame:
        """Reconstruct the `count_slots` output that this model was fitted on."""
        if any(stats.n_docs is None for stats in self.classes):
            raise ValueError(
                "An imported model has no counts, so examples cannot be added to it"
            )
        count_rows = [
            {"label": stats.label, "slot": EXAMPLE_SLOT, "tf": stats.n_docs}
            for stats in self.classes
        ]
        example_counts_df = self.weights.sparkSession.range(1, numPartitions=1).select(
            inline(
                typed_literal(
                    count_rows, "array<struct<label: int, slot: int, tf: bigint>>"
                )
            )
        )
        return self.weights.select("label", "slot", "tf").unionByName(example_counts_df)

    def extended(self, examples_df: DataFrame) -> "Model":
        """Return a new model incrementally updated with additional examples (`label`, `tokens`)."""
        new_counts_df = count_slots(
            examples_df, hash_tokens(col("tokens"), self.settings.n_slots)
        )
        merged_df = (
            self.counts()
            .unionByName(new_counts_df)
            .groupBy("label", "slot")
            .agg(F.sum("tf").alias("tf"))
        )
        return fit_from_counts(merged_df, self.settings)


def _lookup_class_stats(classes: Sequence[ClassStats]) -> Column:
    fields = "n_docs: bigint, n_tokens: bigint, log_prior: double, log_unseen: double"
    entries = [{"label": stats.label, "stats": asdict(stats)} for stats in classes]
    stats_by_label = map_from_entries(
        typed_literal(entries, f"array<struct<label: int, stats: struct<{fields}>>>")
    )
    return stats_by_label[col("label")]


def fit_from_counts(counts_df: DataFrame, settings: Settings) -> Model:
    """Fit a model on the output of `count_slots`."""
    counts_df = checkpoint(counts_df)
    totals = collect_totals(counts_df, lit(True)).get(True)
    if not totals:
        raise NoExamplesError(
            "No training examples: none has an integer label and a token"
        )
    classes = class_stats(totals, settings)
    smoothed_n_tokens = _lookup_class_stats(classes)["n_tokens"] + float(
        settings.n_slots * settings.smoothing
    )
    log_prob = log((col("tf") + settings.smoothing) / smoothed_n_tokens)
    weights_df = counts_df.where(col("slot") != EXAMPLE_SLOT).withColumn(
        "log_prob", log_prob
    )
    return Model(
        weights_df,
        sum(total.n_used_slots for total in totals.values()),
        classes,
        settings,
    )


def fit(examples_df: DataFrame, settings: Settings) -> Model:
    """Fit a model on rows with an integer `label` and an array of `tokens`."""
    return fit_from_counts(
        count_slots(examples_df, hash_tokens(col("tokens"), settings.n_slots)), settings
    )

"""Model evaluation on held-out examples.

Texts are tokenised, counted and scored only once, regardless of how many models an experiment compares.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    concat,
    count_if,
    date_from_unix_date,
    explode,
    inline,
    lit,
    log1p,
    pmod,
    posexplode,
    row_number,
    size,
    unix_date,
    when,
    zeroifnull,
)

from tonegauge.functions import times
from tonegauge.functions.arrays import typed_literal
from tonegauge.functions.text import remove_words, hash_tokens, word_pairs, words
from tonegauge.operators.naive_bayes import (
    EXAMPLE_SLOT,
    Classifier,
    Settings,
    LabelTotals,
    class_stats,
    collect_totals,
    count_slots,
)
from tonegauge.operators.slot_weights import WeightCount
from tonegauge.workspace import checkpoint, spill

N_FOLDS = 5


def assign_fold(id_col: str, n_folds: int = N_FOLDS) -> Column:
    """Assign a fold based on the post id, so duplicates never leak between the training and test sets."""
    return pmod(id_col, lit(n_folds)).cast("int")


def is_held_out(id_col: str = "post_id") -> Column:
    """Return whether a post is in the first fold, which is the test set for single-split experiments."""
    return assign_fold(id_col) == 0


def cross_validate(
    examples: DataFrame, settings: Settings, n_folds: int = N_FOLDS
) -> DataFrame:
    """Run k-fold cross-validation and return the accuracy for each fold."""
    grouped = _GroupedExamples(examples, assign_fold("post_id", n_folds), settings)
    folds = list(range(n_folds))
    train_totals = [
        _merge_totals(
            totals for group, totals in grouped.totals.items() if group != fold
        )
        for fold in folds
    ]
    slot_window = Window.partitionBy("slot", "label")
    results = grouped.test(
        folds, train_totals, lambda tf: F.sum(tf).over(slot_window) - tf
    )
    return results.withColumnRenamed("group", "fold")


def backtest_by_week(examples: DataFrame, settings: Settings) -> DataFrame:
    """Return the accuracy for each `posted_at` week after the first, using a model trained on all earlier weeks."""
    grouped = _GroupedExamples(
        examples, unix_date(times.week_start(col("posted_at"))), settings
    )
    weeks = sorted(grouped.totals)
    train_totals: list[dict[int, LabelTotals]] = [{}]
    for week in weeks[:-1]:
        train_totals.append(_merge_totals([train_totals[-1], grouped.totals[week]]))
    prior_weeks = (
        Window.partitionBy("slot", "label")
        .orderBy("group")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    results = grouped.test(weeks, train_totals, lambda tf: F.sum(tf).over(prior_weeks))
    dated_results = results.withColumn(
        "group", date_from_unix_date("group").cast("string")
    )
    return dated_results.where(col("n_train") > 0).withColumnRenamed(
        "group", "week_start"
    )


class _GroupedExamples:
    """Examples partitioned by integer group. Each group is evaluated with a model built from other groups' counts."""

    def __init__(self, examples: DataFrame, group: Column, settings: Settings):
        slots = hash_tokens(col("tokens"), settings.n_slots)
        self._settings = settings
        self._rows = spill(
            examples.select(group.alias("group"), "label", slots.alias("slots")),
            partition_by="group",
        )
        self._counts = checkpoint(count_slots(self._rows, col("slots"), by=["group"]))
        self.totals = collect_totals(self._counts, col("group"))

    def test(
        self,
        groups: list[int],
        train_totals: Sequence[Mapping[int, LabelTotals]],
        train_tf: Callable[[Column], Column],
    ) -> DataFrame:
        """Evaluate each of `groups` with the model built from the corresponding `train_totals`.

        `train_tf` builds a window expression that maps a group's term frequency in a slot to that of its
        training groups, so weights are computed only for the slots the test group uses. If the models do not
        all fit in memory, they are evaluated in batches, and each batch reads only the rows of its own groups.
        """
        labels = sorted({label for totals in self.totals.values() for label in totals})
        lifts = (
            self._counts.where(col("slot") != EXAMPLE_SLOT)
            .withColumn("any_label", explode(typed_literal(labels, "array<int>")))
            .repartition("slot")
            .groupBy("slot", "any_label", "group")
            .agg(
                F.sum(
                    when(col("label") == col("any_label"), col("tf")).otherwise(0)
                ).alias("tf")
            )
            .withColumnRenamed("any_label", "label")
            .withColumn("lift", log1p(train_tf(col("tf")) / self._settings.smoothing))
            .where(col("lift") > 0)
        )
        models = dict(zip(groups, train_totals))
        counts = {
            group: _estimate_weight_count(
                models[group], self.totals.get(group, {}), self._settings
            )
            for group in groups
        }
        batches = _batch_groups(lifts.sparkSession, counts)
        if len(batches) > 1:
            lifts = spill(lifts, partition_by="group")

        def evaluate_batch(batch: list[int]) -> DataFrame:
            variant = (
                array_position(typed_literal(batch, "array<int>"), col("group")) - 1
            ).cast("int")
            in_batch = col("group").isin(batch)
            weights, test_df = (
                df.where(in_batch).withColumn("variant", variant)
                for df in (lifts, self._rows)
            )
            classes = [class_stats(models[group], self._settings) for group in batch]
            classifier = Classifier(
                weights, classes, WeightCount.total(map(counts.get, batch))
            )
            metadata = [
                {"group": group, "n_train": _count_docs(models[group])}
                for group in batch
            ]
            results = _accuracy_by_variant(
                test_df, classifier, metadata, "group: int, n_train: bigint"
            )
            if len(batches) > 1:
                results = checkpoint(results)
                classifier.release()
            return results

        return reduce(DataFrame.unionByName, map(evaluate_batch, batches))


def _batch_groups(
    spark: SparkSession, weight_counts: Mapping[int, WeightCount]
) -> list[list[int]]:
    """Split groups into batches whose weights fit in memory. Groups too large to fit alone share a final batch."""
    batches: list[list[int]] = [[]]
    oversized = [
        group
        for group, count in weight_counts.items()
        if not count.fits_in_memory(spark)
    ]
    for group in (group for group in weight_counts if group not in oversized):
        if not WeightCount.total(
            map(weight_counts.get, [*batches[-1], group])
        ).fits_in_memory(spark):
            batches.append([])
        batches[-1].append(group)
    return [batch for batch in [*batches, oversized] if batch] or [[]]


class Variant(NamedTuple):
    """A model configuration in an experiment: the index of its feature column, and its settings."""

    features: int
    settings: Settings


def fit_variants(
    examples: DataFrame, features: Sequence[Column], variants: Sequence[Variant]
) -> tuple[Classifier, list[int]]:
    """Fit all variants in one pass, each on the examples where its feature column is non-empty.

    Returns the classifier and the number of training examples for each variant.
    """
    exploded = examples.select(
        "label", posexplode(array(*features)).alias("features", "slots")
    )
    counts = checkpoint(
        count_slots(exploded.where(size("slots") > 0), col("slots"), by=["features"])
    )
    totals_by_features = collect_totals(counts, col("features"))
    totals = [totals_by_features.get(variant.features, {}) for variant in variants]
    settings = [variant.settings for variant in variants]

    variant_lookup: list[list[dict]] = [[] for _ in features]
    for index, variant in enumerate(variants):
        variant_lookup[variant.features].append(
            {"variant": index, "smoothing": variant.settings.smoothing}
        )
    row_variants = typed_literal(
        variant_lookup, "array<array<struct<variant: int, smoothing: double>>>"
    )[col("features")]
    lifts = (
        counts.where(col("slot") != EXAMPLE_SLOT)
        .select("*", inline(row_variants))
        .withColumn("lift", log1p(col("tf") / col("smoothing")))
    )
    weight_count = WeightCount.total(
        map(_estimate_weight_count, totals, totals, settings)
    )
    return Classifier(
        lifts, list(map(class_stats, totals, settings)), weight_count
    ), list(map(_count_docs, totals))


def tune(
    examples: DataFrame,
    smoothings: Sequence[float] = (0.01, 0.1, 1.0),
    slot_counts: Sequence[int] = (1 << 12, 1 << 16, 1 << 20),
) -> DataFrame:
    """Grid search smoothing and slot count by held-out accuracy. Ties favour fewer slots, then higher smoothing."""
    df = spill(examples.select(is_held_out().alias("held_out"), "label", "tokens"))
    features = [hash_tokens(col("tokens"), n_slots) for n_slots in slot_counts]
    variants = [
        Variant(index, Settings(n_slots=n_slots, smoothing=smoothing))
        for (index, n_slots), smoothing in product(enumerate(slot_counts), smoothings)
    ]
    classifier, _ = fit_variants(df.where(~col("held_out")), features, variants)
    metadata = [
        {"smoothing": settings.smoothing, "n_slots": settings.n_slots}
        for _, settings in variants
    ]
    test_df = _explode_variants(df.where("held_out"), features, variants)
    results = _accuracy_by_variant(
        test_df, classifier, metadata, "smoothing: double, n_slots: int"
    )
    rank_window = Window.orderBy(
        col("n_correct").desc(), "n_slots", col("smoothing").desc()
    )
    return results.withColumn("is_best", row_number().over(rank_window) == 1)


def compare_stop_lists(
    labelled: DataFrame, stop_lists: Mapping[str, Sequence[str]], settings: Settings
) -> DataFrame:
    """Return held-out accuracy for each stop-word list, plus a baseline with no stop words (null `list_name`).

    Held-out posts are included even if a list removes all their tokens, so every list uses the same test set.
    """
    candidates = {None: (), **stop_lists}
    df = spill(
        labelled.select(
            is_held_out().alias("held_out"), "label", words(col("text")).alias("words")
        )
    )
    features = [
        hash_tokens(remove_words(col("words"), stop_list), settings.n_slots)
        for stop_list in candidates.values()
    ]
    variants = [
        Variant(index, replace(settings, stop_words=tuple(stop_list)))
        for index, stop_list in enumerate(candidates.values())
    ]
    classifier, n_train = fit_variants(df.where(~col("held_out")), features, variants)
    metadata = [
        {"list_name": name, "n_train": count}
        for name, count in zip(candidates, n_train)
    ]
    test_df = _explode_variants(df.where("held_out"), features, variants)
    return _accuracy_by_variant(
        test_df, classifier, metadata, "list_name: string, n_train: bigint"
    )


def compare_with_word_pairs(labelled: DataFrame, settings: Settings) -> DataFrame:
    """Classify each held-out example using unigrams only, and using unigrams plus bigrams.

    Bigrams are built before stop-word removal, so "not good" can be distinguished from "good".
    """
    tokens = remove_words(col("words"), settings.stop_words)
    df = spill(labelled.select("post_id", "label", words(col("text")).alias("words")))
    examples = df.withColumn("tokens", tokens).where(size("tokens") > 0)
    unigram_slots = hash_tokens(col("tokens"), settings.n_slots)
    ngram_slots = hash_tokens(
        concat("tokens", word_pairs(col("words"))), settings.n_slots
    )
    variants = [Variant(0, settings), Variant(1, settings)]
    classifier, _ = fit_variants(
        examples.where(~is_held_out()), [unigram_slots, ngram_slots], variants
    )
    predictions = classifier.with_class(
        examples.where(is_held_out()), "class_words_only", unigram_slots, variant=0
    )
    predictions = classifier.with_class(
        predictions, "class_with_pairs", ngram_slots, variant=1
    )
    return predictions.select(
        "post_id", "label", "class_words_only", "class_with_pairs"
    )


def _explode_variants(
    df: DataFrame, features: Sequence[Column], variants: Sequence[Variant]
) -> DataFrame:
    slots = array(*(col("features")[variant.features] for variant in variants))
    hashed = df.select("label", array(*features).alias("features"))
    return hashed.select("label", posexplode(slots).alias("variant", "slots"))


def _accuracy_by_variant(
    test_df: DataFrame,
    classifier: Classifier,
    metadata: list[dict],
    metadata_schema: str,
) -> DataFrame:
    """Evaluate rows of `variant, slots, label`. Return one row per variant in `metadata`, even with no test rows."""
    prediction = col("winner")
    metrics = (
        classifier.with_class(test_df, "winner", col("slots"), col("variant"))
        .groupBy("variant")
        .agg(
            F.count("*").alias("n_test"),
            count_if(prediction == col("label")).alias("n_correct"),
            avg((prediction == col("label")).cast("int")).alias("accuracy"),
        )
    )
    metadata_df = test_df.sparkSession.range(1, numPartitions=1).select(
        posexplode(typed_literal(metadata, f"array<struct<{metadata_schema}>>")).alias(
            "variant", "description"
        )
    )
    return metadata_df.join(metrics, "variant", "left").select(
        "description.*",
        zeroifnull("n_test").alias("n_test"),
        zeroifnull("n_correct").alias("n_correct"),
        "accuracy",
    )


def _merge_totals(
    group_totals: Iterable[Mapping[int, LabelTotals]],
) -> dict[int, LabelTotals]:
    by_label: dict[int, list[LabelTotals]] = {}
    for totals in group_totals:
        for label, total in totals.items():
            by_label.setdefault(label, []).append(total)
    return {
        label: LabelTotals(*map(sum, zip(*subtotals)))
        for label, subtotals in by_label.items()
    }


def _count_docs(totals: Mapping[int, LabelTotals]) -> int:
    return sum(total.n_docs for total in totals.values())


def _estimate_weight_count(
    trained: Mapping[int, LabelTotals],
    tested: Mapping[int, LabelTotals],
    settings: Settings,
) -> WeightCount:
    """Return upper bounds on the number of weights a model fitted on `trained` has in the slots used by `tested`."""
    n_keys = min(sum(total.n_used_slots for total in tested.values()), settings.n_slots)
    return WeightCount(
        n_keys, sum(min(total.n_used_slots, n_keys) for total in trained.values())
    )

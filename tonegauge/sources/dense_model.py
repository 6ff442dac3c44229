"""Read and write models in the dense format of Spark's RDD-based `mllib.classification.NaiveBayesModel`.

A model directory contains `metadata` (one line of JSON) and `data` (one Parquet row with the log probability of
every label and feature slot). The row's size depends on the model's dimensions, not on the amount of training data.
"""

import json
from collections import Counter

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    inline,
    lit,
    map_from_entries,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from tonegauge.filesystem import Location
from tonegauge.functions.arrays import bind, typed_literal
from tonegauge.operators.naive_bayes import ClassStats, Model, Settings
from tonegauge.workspace import checkpoint

_MODEL_CLASS = "org.apache.spark.mllib.classification.NaiveBayesModel"
_VERSION = "2.0"
_MODEL_TYPE = "multinomial"
_METADATA_SCHEMA = "class string, version string, numFeatures int, numClasses int"
_DATA_SCHEMA = "labels array<double>, pi array<double>, theta array<array<double>>, modelType string"
# A Spark row must be smaller than 2 GiB.
_MAX_ENTRIES = 255 << 20


def read_dense_model(spark: SparkSession, path: str, stop_words: list[str]) -> Model:
    """Read a dense model, keeping only the slots above each label's minimum log probability.

    The format stores neither counts nor stop words; pass the stop words that the model was trained with.
    """
    metadata, classes, weights = _read_model_folder(spark, path)
    sorted_classes = tuple(sorted(classes, key=lambda stats: stats.label))
    return Model(
        weights,
        weights.count(),
        sorted_classes,
        Settings(tuple(stop_words), metadata.numFeatures),
    )


def describe_dense_model(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per weight above its label's minimum, plus a null-slot row per label for the remaining slots."""
    metadata, classes, weights = _read_model_folder(spark, path)
    weight_counts = Counter(dict(weights.groupBy("label").count().collect()))
    defaults = [
        {
            "label": stats.label,
            "theta": stats.log_unseen,
            "n_slots": metadata.numFeatures - weight_counts[stats.label],
        }
        for stats in classes
    ]
    explicit_weights = weights.select(
        "label", "slot", col("log_prob").alias("theta"), lit(1).alias("n_slots")
    )
    entry_type = "struct<label: int, theta: double, n_slots: bigint>"
    default_weights = spark.range(1, numPartitions=1).select(
        inline(typed_literal(defaults, f"array<{entry_type}>"))
    )
    class_index = (
        array_position(
            typed_literal([stats.label for stats in classes], "array<int>"),
            col("label"),
        )
        - 1
    )
    return explicit_weights.unionByName(
        default_weights, allowMissingColumns=True
    ).select(
        col("label").cast("double"),
        "slot",
        class_index.cast("int").alias("position"),
        typed_literal([stats.log_prior for stats in classes], "array<double>")[
            class_index
        ].alias("pi"),
        "theta",
        "n_slots",
        lit(metadata["class"]).alias("model_class"),
        lit(metadata.version).alias("version"),
        lit(metadata.numFeatures).alias("num_features"),
        lit(metadata.numClasses).alias("num_classes"),
        lit(_MODEL_TYPE).alias("model_type"),
    )


def _read_model_folder(
    spark: SparkSession, path: str
) -> tuple[Row, list[ClassStats], DataFrame]:
    """Return the validated metadata, the classes in stored order, and the weights above each label's minimum."""
    Location(spark, path).require("Dense model")
    metadata = spark.read.schema(_METADATA_SCHEMA).json(f"{path}/metadata").first()
    if (
        metadata is None
        or metadata.version != _VERSION
        or not (metadata.numFeatures and metadata.numClasses)
    ):
        raise ValueError(
            f"Not the metadata of a dense model of version {_VERSION}: {metadata}"
        )

    data = spark.read.schema(_DATA_SCHEMA).parquet(f"{path}/data")
    classes = _read_classes(data, metadata.numClasses, metadata.numFeatures)
    class_index = col("place")
    weights = checkpoint(
        data.select(posexplode("theta").alias("place", "log_probs"))
        .select("place", posexplode("log_probs").alias("slot", "log_prob"))
        .where(
            col("log_prob")
            > typed_literal([stats.log_unseen for stats in classes], "array<double>")[
                class_index
            ]
        )
        .select(
            typed_literal([stats.label for stats in classes], "array<int>")[
                class_index
            ].alias("label"),
            "slot",
            lit(None).cast("bigint").alias("tf"),
            "log_prob",
        )
    )
    return metadata, classes, weights


def _read_classes(data: DataFrame, n_classes: int, n_slots: int) -> list[ClassStats]:
    """Validate the data against the metadata and return its classes in stored order."""
    rows = data.select(
        "labels",
        "pi",
        "modelType",
        transform("theta", lambda log_probs: size(log_probs)).alias("sizes"),
        transform("theta", lambda log_probs: array_min(log_probs)).alias("floors"),
    ).take(2)
    if len(rows) != 1 or rows[0].modelType != _MODEL_TYPE:
        raise ValueError(
            f"A dense model must have exactly one row, of type {_MODEL_TYPE}"
        )
    labels, priors, _, sizes, min_log_probs = rows[0]
    if (
        len(labels) != n_classes
        or len(priors) != n_classes
        or sizes != [n_slots] * n_classes
    ):
        raise ValueError(
            f"Metadata promises {n_classes} classes of {n_slots} slots, but the data has "
            f"{len(labels)} labels, {len(priors)} priors and rows of {sizes} slots"
        )
    if len(set(labels)) != n_classes or not all(label.is_integer() for label in labels):
        raise ValueError(f"Labels must be distinct whole numbers: {labels}")
    return [
        ClassStats(int(label), None, None, *log_probs)
        for label, *log_probs in zip(labels, priors, min_log_probs)
    ]


def write_dense_model(model: Model, path: str) -> None:
    """Write a model to a new directory in the dense format, for legacy consumers."""
    spark = model.weights.sparkSession
    model_dir = Location(spark, path)
    model_dir.require_absent("Dense model folder")
    n_slots = model.settings.n_slots
    n_classes = len(model.classes)
    if n_slots * n_classes > _MAX_ENTRIES:
        raise ValueError(f"One row cannot hold {n_classes} classes of {n_slots} slots")

    sorted_entries = sort_array(collect_list(struct("slot", "log_prob")))
    grouped_weights = model.weights.groupBy("label").agg(sorted_entries.alias("seen"))
    entries_by_label = map_from_entries(collect_list(struct("label", "seen")))
    theta = [
        _densify_log_probs(
            try_element_at("by_label", lit(stats.label)), stats.log_unseen, n_slots
        )
        for stats in model.classes
    ]
    data = grouped_weights.agg(entries_by_label.alias("by_label")).select(
        lit([float(stats.label) for stats in model.classes]).alias("labels"),
        lit([stats.log_prior for stats in model.classes]).alias("pi"),
        array(*theta).alias("theta"),
        lit(_MODEL_TYPE).alias("modelType"),
    )
    metadata = {
        "class": _MODEL_CLASS,
        "version": _VERSION,
        "numFeatures": n_slots,
        "numClasses": n_classes,
    }
    with model_dir.staged() as staging_dir:
        data.write.parquet((staging_dir / "data").uri)
        (staging_dir / "metadata/part-00000").create_text(json.dumps(metadata) + "\n")


def _densify_log_probs(
    sparse_entries: Column, log_unseen: float, n_slots: int
) -> Column:
    """Expand `struct<slot, log_prob>` entries, sorted by slot, into a dense array, filling gaps with `log_unseen`."""

    def densify(entries: Column) -> Column:
        def fill_gap_before(index: Column, slot: Column) -> Column:
            previous_slot = coalesce(get(entries, index - 1)["slot"], lit(-1))
            return array_repeat(lit(log_unseen), slot - previous_slot - 1)

        segments = transform(
            entries,
            lambda entry, i: array_append(
                fill_gap_before(i, entry.slot), entry.log_prob
            ),
        )
        return concat(flatten(segments), fill_gap_before(size(entries), lit(n_slots)))

    return bind(coalesce(sparse_entries, array()), densify)

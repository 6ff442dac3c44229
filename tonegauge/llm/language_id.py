"""Language identification: train a subword classifier on a bounded sample and score each document's full text."""

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from tonegauge.filesystem import Location
from tonegauge.functions.arrays import prevent_inlining
from tonegauge.llm.documents import hash_to_unit_interval, make_temp_column_name
from tonegauge.llm.subword_model import SubwordModel, TrainingConfig, fit_subword_model
from tonegauge.llm.tasks import chunk_slices, ship_package
from tonegauge.workspace import spill

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"


def train_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    training: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Train a language classifier using only `text` and `label_col`. Rows with a null label or no letters are skipped.

    The sample of up to `training.max_rows` distinct texts is stratified equally by language and selected by hash,
    so it is deterministic and is not skewed by a dominant language or a heavily duplicated text. If there are no
    usable rows, the model has no labels.
    """
    labelled = docs.select(
        col(label_col).cast("string").alias("label"),
        "text",
        xxhash64("text").alias("hash"),
    ).where(col("label").isNotNull() & col("text").rlike(_LETTER_PATTERN))
    language_counts = spill(
        labelled.groupBy("label").agg(approx_count_distinct("hash").alias("n_texts"))
    )
    n_languages = language_counts.count()
    if n_languages > training.max_rows:
        raise ValueError(
            f"A sample of {training.max_rows} rows cannot cover {n_languages} languages"
        )

    excerpt_start = (
        pmod("hash", greatest(length("text") - training.max_chars + 1, lit(1))).cast(
            "int"
        )
        + 1
    )
    sample = (
        labelled.join(broadcast(language_counts), "label")
        .withColumn("turn", hash_to_unit_interval(col("hash")) * col("n_texts"))
        .where(col("turn") * n_languages < training.max_rows)
        .select(
            "turn",
            "label",
            substring("text", excerpt_start, training.max_chars).alias("text"),
        )
        .distinct()
        .orderBy("turn", "label")
        .take(training.max_rows)
    )
    return fit_subword_model(
        [row.text for row in sample], [row.label for row in sample], training
    )


def identify_language(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Add the predicted language `lang_pred`, its calibrated probability `score`, and a low-confidence flag `rejected`.

    Text that is null or has no letters is labelled `und` with score 0 and rejected, as is all text if the model has
    no labels. Ties are broken by label in code point order. Reads only `text` and requires no shuffle. The size of
    the broadcast model is determined by its buckets and dimensions: at most 8 MiB by default.
    """
    ship_package(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        local_model = broadcast_model.value
        chunk_probabilities = [
            local_model.probabilities(*local_model.logits(texts[chunk].to_pylist()))
            for chunk in chunk_slices(texts)
        ]
        probabilities = np.concatenate(
            [np.empty((0, len(local_model.labels))), *chunk_probabilities]
        )
        top_labels = pa.array(local_model.labels).take(probabilities.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [top_labels, pa.array(probabilities.max(axis=1))], ["label", "score"]
        )

    prediction = struct(lit(UNDETERMINED).alias("label"), lit(0.0).alias("score"))
    if model.labels:
        model_output = arrow_udf(predict, "label string, score double")("text")
        prediction = when(col("text").rlike(_LETTER_PATTERN), model_output).otherwise(
            prediction
        )
    prediction_col = make_temp_column_name()
    label = col(prediction_col)["label"]
    score = col(prediction_col)["score"]
    return (
        docs.withColumn(prediction_col, prevent_inlining(prediction))
        .withColumns(
            {
                "lang_pred": label,
                "score": score,
                "rejected": (score == 0) | (score < model.min_score),
            }
        )
        .drop(prediction_col)
    )


def save_language_model(spark: SparkSession, model: SubwordModel, path: str) -> None:
    """Write a model to a new NumPy archive."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **vars(model))
    Location(spark, path).create_bytes(buffer.getvalue())


def load_language_model(spark: SparkSession, path: str) -> SubwordModel:
    """Load a saved model. Raises an error if the file does not exist."""
    file = Location(spark, path)
    file.require("Language model")
    with np.load(io.BytesIO(file.read_bytes())) as archive:
        fields = {
            name: value if value.ndim == 2 else value.tolist()
            for name, value in archive.items()
        }
    return SubwordModel(**fields | {"labels": tuple(fields["labels"])})

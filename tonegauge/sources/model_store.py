"""Model persistence: weights are stored in Parquet, with classes and settings in the commit metadata."""

from collections.abc import Callable, Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import SparkSession

from tonegauge.filesystem import Location
from tonegauge.operators.naive_bayes import ClassStats, Model, Settings
from tonegauge.schemas import BIGINT, DOUBLE, INT, schema
from tonegauge.sources.committed_table import CommittedTable, InputOffset
from tonegauge.sources.stop_words import read_stop_words

_WEIGHTS_SCHEMA = schema(label=INT, slot=INT, tf=BIGINT, log_prob=DOUBLE)


class ModelStore(CommittedTable):
    """A versioned model directory. Each save adds a version without affecting readers of earlier versions."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _WEIGHTS_SCHEMA)

    def save(
        self, model: Model, offset: InputOffset | None = None, files: Sequence[str] = ()
    ) -> None:
        """Commit `model` as the current version, recording the input offset and newly ingested files."""
        self.replace(model.weights, offset, files, **_build_metadata(model))

    def take_over(self, source_store: "ModelStore") -> None:
        """Commit another store's model as the current version, along with its list of ingested files."""
        model = source_store.load()
        files = [row.file for row in source_store.loaded_files().collect()]
        self.start_over(model.weights, None, files, **_build_metadata(model))

    def load(self) -> Model:
        """Load the current version. Fails if no model has been saved."""
        head = self.head()
        if head.number == 0:
            raise FileNotFoundError(f"Model not found: {self._root.uri}")
        metadata = head.properties
        classes = tuple(ClassStats(**stats) for stats in metadata["classes"])
        weights = self.read(through=head.number)
        return Model(
            weights,
            metadata["n_weights"],
            classes,
            Settings(**metadata["settings"]),
            head.number,
        )


def _build_metadata(model: Model) -> dict[str, Any]:
    return {
        "n_weights": model.n_weights,
        "n_classes": len(model.classes),
        "classes": [asdict(stats) for stats in model.classes],
        "settings": asdict(model.settings),
    }


def save_model(model: Model, path: str, files: Sequence[str] = ()) -> None:
    """Save a model to a new directory, recording the `files` it was trained on. Fails if the directory exists."""
    spark = model.weights.sparkSession
    Location(spark, path).require_absent("Model folder")
    ModelStore(spark, path).save(model, files=files)


def load_model(
    spark: SparkSession, path: str, stop_words_path: str | None = None
) -> Model:
    """Load a saved model, optionally overriding its training stop words with those in `stop_words_path`."""
    model = ModelStore(spark, path).load()
    return (
        model.with_stop_words(read_stop_words(spark, stop_words_path))
        if stop_words_path
        else model
    )


def create_model_provider(
    spark: SparkSession, path: str, stop_words_path: str | None, auto_reload: bool
) -> Callable[[], Model]:
    """Load a model and return a getter for it. With `auto_reload`, the getter reloads when the version changes."""
    store, model = ModelStore(spark, path), load_model(spark, path, stop_words_path)

    def get_model() -> Model:
        nonlocal model
        if auto_reload and store.head().number != model.version:
            model.classifier.release()
            model = load_model(spark, path, stop_words_path)
        return model

    return get_model

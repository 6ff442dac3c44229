"""Incremental model training on a stream of labelled posts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tonegauge.operators.cleaning import build_training_examples
from tonegauge.operators.naive_bayes import NoExamplesError, Settings, fit
from tonegauge.schemas import TRAINING_POSTS
from tonegauge.sources.committed_table import InputOffset
from tonegauge.sources.model_store import ModelStore
from tonegauge.sources.stop_words import read_stop_words
from tonegauge.streaming.runner import StreamRun

log = logging.getLogger(__name__)


def stream_training(
    spark: SparkSession,
    input_path: str,
    stop_words_path: str | None,
    model_path: str,
    run: StreamRun,
) -> StreamingQuery:
    """Incrementally train a saved model on labelled posts, creating it if needed when the first example arrives.

    Each batch with training examples saves a version that the scoring jobs can load. `stop_words_path` applies
    only to a new model; an existing model keeps its saved stop words.
    """
    settings = Settings(tuple(read_stop_words(spark, stop_words_path)))
    store = ModelStore(spark, model_path)

    def train_on_batch(posts: DataFrame, offset: InputOffset) -> None:
        if store.contains(offset):
            return
        if store.head().number > 0:
            saved_model = store.load()
            updated_model = saved_model.extended(
                build_training_examples(posts, saved_model.settings.stop_words)
            )
            if updated_model.classes != saved_model.classes:
                store.save(updated_model, offset)
            return
        try:
            store.save(
                fit(build_training_examples(posts, settings.stop_words), settings),
                offset,
            )
        except NoExamplesError:
            log.info("Batch %d has no examples; there is no model yet", offset.number)

    return run.for_each_batch(
        run.read_parquet(spark, input_path, TRAINING_POSTS), train_on_batch
    )

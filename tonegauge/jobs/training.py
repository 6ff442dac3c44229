"""Jobs that create or update a saved model."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonegauge import schemas
from tonegauge.filesystem import Location
from tonegauge.functions.text import DEFAULT_NUM_FEATURES
from tonegauge.operators.cleaning import clean_posts, build_training_examples
from tonegauge.operators.evaluation import compare_models
from tonegauge.operators.naive_bayes import Settings, fit
from tonegauge.sources.csv_files import CsvLayout
from tonegauge.sources.csv_parts import read_records
from tonegauge.sources.dense_model import read_dense_model, write_dense_model
from tonegauge.sources.model_store import ModelStore, load_model, save_model
from tonegauge.sources.stop_words import read_stop_words
from tonegauge.sources.tables import list_files, repartition_small_input
from tonegauge.workspace import checkpoint

log = logging.getLogger(__name__)


def train(
    spark: SparkSession,
    input_path: str,
    stop_words_path: str | None,
    model_path: str,
    n_slots: int = DEFAULT_NUM_FEATURES,
    smoothing: float = 1.0,
    layout: CsvLayout = CsvLayout(),
) -> None:
    """Train a model on labelled CSV files and save it to a new directory.

    Records that are incomplete, have an invalid label or have no tokens are dropped. If none remain, the job
    fails without saving. Stop words default to the built-in English list. If the layout specifies columns,
    they must include `sentiment` and `text`.
    """
    Location(spark, model_path).require_absent("Model folder")
    settings = Settings(
        tuple(read_stop_words(spark, stop_words_path)), n_slots, smoothing
    )
    files = list_files(spark, input_path)
    model = fit(_read_examples(spark, files, layout, settings), settings)
    save_model(model, model_path, files)
    log.info("Trained on %d examples", sum(stats.n_docs for stats in model.classes))


def update_model(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    layout: CsvLayout = CsvLayout(),
) -> None:
    """Incrementally train a saved model on labelled CSV files it has not yet processed.

    The new counts are added to the saved counts, which is equivalent to retraining on all the data.
    """
    store = ModelStore(spark, model_path)
    model = store.load()
    new_files = store.new_files(list_files(spark, input_path))
    if new_files:
        store.save(
            model.extended(_read_examples(spark, new_files, layout, model.settings)),
            files=new_files,
        )
    log.info("Added %d new files to the model", len(new_files))


def promote_model(
    spark: SparkSession, posts_path: str, model_path: str, candidate_path: str
) -> DataFrame:
    """Promote a saved candidate if it is more accurate than the live model on a Parquet table of labelled posts.

    A tie keeps the live model. Returns one row with the comparison counts and a `promoted` flag.
    """
    live_store = ModelStore(spark, model_path)
    candidate_store = ModelStore(spark, candidate_path)
    posts = clean_posts(
        repartition_small_input(
            spark.read.schema(schemas.POSTS).parquet(posts_path), posts_path
        )
    )
    comparison = compare_models(posts, live_store.load(), candidate_store.load())
    result = checkpoint(
        comparison.withColumn("promoted", col("n_gained") > col("n_lost"))
    )
    result_row = result.first()
    if result_row.promoted:
        live_store.take_over(candidate_store)
    log.info(
        "The candidate gains %d posts and loses %d",
        result_row.n_gained,
        result_row.n_lost,
    )
    return result


def import_model(
    spark: SparkSession, dense_path: str, stop_words_path: str | None, model_path: str
) -> None:
    """Convert a model from MLlib's dense format to the format used by the scoring jobs."""
    save_model(
        read_dense_model(spark, dense_path, read_stop_words(spark, stop_words_path)),
        model_path,
    )


def export_model(spark: SparkSession, model_path: str, dense_path: str) -> None:
    """Export a saved model to a new directory in MLlib's dense format."""
    write_dense_model(load_model(spark, model_path), dense_path)


def _read_examples(
    spark: SparkSession, files: list[str], layout: CsvLayout, settings: Settings
) -> DataFrame:
    records = read_records(spark, files, layout.schema_or(schemas.TRAINING_CSV), layout)
    return build_training_examples(records.drop("file_id"), settings.stop_words)

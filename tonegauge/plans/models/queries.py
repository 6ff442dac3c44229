"""Queries for training, updating and inspecting the polarity model."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tonegauge.jobs import labelling, training
from tonegauge.operators import vocabulary
from tonegauge.operators.cleaning import with_event_time
from tonegauge.operators.naive_bayes import NoExamplesError
from tonegauge.plans.dataset import Dataset
from tonegauge.sources.dense_model import describe_dense_model
from tonegauge.sources.model_store import load_model


def train_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring queries' model, fitted on the training posts, as one row per observed label and slot."""
    return Dataset(spark, data_dir).model.table()


def job_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model from the training files, then reload it and return its table."""
    data = Dataset(spark, data_dir)
    model_path = data.new_path("model")
    training.train(spark, data.training_files(), data.stop_words_path(), model_path)
    return load_model(spark, model_path).table()


def update_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the saved model, fitted on the training posts, with the training files and return its table."""
    data = Dataset(spark, data_dir)
    model_path = data.model_path()
    training.update_model(spark, data.training_files(), model_path)
    return load_model(spark, model_path).table()


def rescore_after_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored posts whose prediction changes after the model is updated with the training files."""
    data = Dataset(spark, data_dir)
    model_path = data.model_path()
    scored_path = data.new_path("scored")
    labelling.score_table(
        spark, data.table_path("airline_posts"), None, model_path, scored_path
    )
    training.update_model(spark, data.training_files(), model_path)
    return labelling.rescore(
        spark, scored_path, None, model_path, data.new_path("summary")
    )


def job_promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build retrained and updated candidates from the training files and test each in turn against the live model."""
    data = Dataset(spark, data_dir)
    files = data.training_files()
    live_path = data.model_path()
    candidates = {"retrained": data.new_path("retrained"), "updated": data.model_path()}
    training.update_model(spark, files, candidates["updated"])
    try:
        training.train(spark, files, data.stop_words_path(), candidates["retrained"])
    except NoExamplesError:
        del candidates["retrained"]

    live_name, results = "initial", []
    for name, path in candidates.items():
        result = training.promote_model(
            spark, data.table_path("airline_posts"), live_path, path
        )
        live_name = name if result.first().promoted else live_name
        results.append(
            result.select(
                lit(name).alias("candidate"), "*", lit(live_name).alias("live_after")
            )
        )
    return reduce(DataFrame.union, results)


def export_dense_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the model fitted on the training posts in the legacy dense format and describe its contents."""
    data = Dataset(spark, data_dir)
    dense_path = data.new_path("dense")
    training.export_model(spark, data.model_path(), dense_path)
    return describe_dense_model(spark, dense_path)


def top_polar_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top fifty hash slots for positive and for negative sentiment, named by their most frequent term."""
    return vocabulary.top_polar_terms(Dataset(spark, data_dir).examples())


def slot_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hash collisions among training terms to check whether there are enough slots."""
    return vocabulary.slot_collisions(Dataset(spark, data_dir).examples())


def unseen_token_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily out-of-vocabulary rate relative to the training data."""
    data = Dataset(spark, data_dir)
    return vocabulary.unseen_token_rate(
        data.with_tokens(with_event_time(data.clean_posts())), data.examples()
    )

"""Batch inference jobs that produce one prediction per text."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonegauge import schemas
from tonegauge.filesystem import Location
from tonegauge.operators import evaluation, linear, submissions
from tonegauge.operators.cleaning import clean_posts, drop_incomplete, with_tokens
from tonegauge.operators.scoring import score_posts, with_polarity
from tonegauge.sources.challenger_store import load_challenger
from tonegauge.sources.committed_table import CommittedTable
from tonegauge.sources.csv_files import CsvLayout, append_gzip_tsv, write_csv
from tonegauge.sources.csv_parts import read_records
from tonegauge.sources.model_store import load_model
from tonegauge.sources.summary_store import SummaryStore
from tonegauge.sources.tables import repartition_small_input
from tonegauge.workspace import new_scratch_path, spill

log = logging.getLogger(__name__)

_PREDICTIONS_SCHEMA = schemas.schema(
    schemas.SCORED_POSTS, previous_computed=schemas.INT
)


class ValidationResult(NamedTuple):
    """The rows written by one `validate` run and their accuracy as a percentage."""

    rows: DataFrame
    accuracy_percent: float | None


def label_files(
    spark: SparkSession,
    input_path: str,
    stop_words_path: str | None,
    model_path: str,
    output_path: str,
    layout: CsvLayout = CsvLayout(),
) -> None:
    """Write the complete posts from CSV files to a new directory, replacing `sentiment` with the prediction.

    If the layout specifies columns, they must include `text` and are all preserved.
    """
    Location(spark, output_path).require_absent("Output folder")
    model = load_model(spark, model_path, stop_words_path)
    write_csv(
        with_polarity(
            _read_complete_records(spark, input_path, layout), model, "sentiment"
        ),
        output_path,
    )


def validate(
    spark: SparkSession,
    input_path: str,
    stop_words_path: str | None,
    model_path: str,
    output_path: str,
    layout: CsvLayout = CsvLayout(),
) -> ValidationResult:
    """Evaluate a saved model on labelled CSV files and append the labels and predictions as gzipped TSV.

    If the layout specifies columns, they must include `text` and `sentiment`.
    """
    model = load_model(spark, model_path, stop_words_path)
    predictions = spill(
        evaluation.build_evaluation_rows(
            _read_complete_records(spark, input_path, layout), model
        )
    )
    accuracy_percent = evaluation.accuracy_percent(predictions).first()[0]
    append_gzip_tsv(predictions.toDF("Actual", "Predicted", "Text"), output_path)
    log.info(
        "Accuracy: %s",
        "no posts to test" if accuracy_percent is None else f"{accuracy_percent:.2f}%",
    )
    return ValidationResult(predictions, accuracy_percent)


def score_submissions(
    spark: SparkSession,
    input_path: str,
    stop_words_path: str | None,
    model_path: str,
    rejected_path: str | None = None,
) -> DataFrame:
    """Deduplicate a Parquet table of submissions by request and score their texts.

    Requests without text are rejected. Their `seq` and timestamp are written to `rejected_path`, which defaults to
    a path in the shared scratch directory. The rejected count and path are logged.
    """
    model = load_model(spark, model_path, stop_words_path)
    raw_submissions = spark.read.schema(schemas.SUBMISSIONS).parquet(input_path)
    rejected = submissions.deduplicate_submissions(
        submissions.rejected(raw_submissions).drop("text")
    )
    rejected_path = rejected_path or new_scratch_path(spark, "rejected")
    rejected.write.parquet(rejected_path)
    n_rejected = spark.read.schema(rejected.schema).parquet(rejected_path).count()
    log.info(
        "Rejected %d requests without text, listed in %s", n_rejected, rejected_path
    )
    return submissions.score_texts(
        submissions.deduplicate_submissions(raw_submissions.select("seq", "text")),
        model,
    ).drop("text")


def rate_with_challenger(
    spark: SparkSession, input_path: str, challenger_path: str
) -> DataFrame:
    """Predict the positive-class probability of each `text` in a Parquet table with a saved linear challenger."""
    challenger, settings = load_challenger(spark, challenger_path)
    tokenized = with_tokens(
        repartition_small_input(spark.read.parquet(input_path), input_path),
        settings.stop_words,
    )
    return linear.with_challenger_prediction(tokenized, challenger).drop("tokens")


def get_predictions_table(spark: SparkSession, scored_path: str) -> CommittedTable:
    """Return the scored posts table, where `previous_computed` is the prediction before the last rescoring."""
    return CommittedTable(spark, scored_path, _PREDICTIONS_SCHEMA)


def score_table(
    spark: SparkSession,
    input_path: str,
    stop_words_path: str | None,
    model_path: str,
    scored_path: str,
) -> None:
    """Clean and score a Parquet table of posts, overwriting the predictions table."""
    model = load_model(spark, model_path, stop_words_path)
    posts = repartition_small_input(
        spark.read.schema(schemas.POSTS).parquet(input_path), input_path
    )
    get_predictions_table(spark, scored_path).replace(
        score_posts(clean_posts(posts), model)
    )


def rescore(
    spark: SparkSession,
    scored_path: str,
    stop_words_path: str | None,
    model_path: str,
    summary_path: str,
) -> DataFrame:
    """Recompute stored predictions, rebuild their summary and return the posts whose prediction changed."""
    model = load_model(spark, model_path, stop_words_path)
    Location(spark, scored_path).require("Scored posts")
    table = get_predictions_table(spark, scored_path)
    table.replace(
        score_posts(
            table.read().withColumn("previous_computed", col("sentiment_computed")),
            model,
        )
    )
    rescored = table.read()
    store = SummaryStore(spark, summary_path)
    store.rebuild(rescored)
    store.publish()
    return rescored.where(col("previous_computed") != col("sentiment_computed")).select(
        "tweet_id",
        "text",
        "tweet_created",
        "sentiment",
        col("previous_computed").alias("old_computed"),
        col("sentiment_computed").alias("new_computed"),
        "is_equal",
    )


def _read_complete_records(
    spark: SparkSession, input_path: str, layout: CsvLayout
) -> DataFrame:
    Location(spark, input_path).require("Input")
    return drop_incomplete(
        read_records(spark, input_path, layout.schema_or(schemas.POSTS), layout).drop(
            "file_id"
        )
    )

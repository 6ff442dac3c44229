"""Jobs that compare labelled and predicted sentiment by hour."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tonegauge import schemas
from tonegauge.operators import summary
from tonegauge.operators.cleaning import clean_posts
from tonegauge.operators.naive_bayes import Model
from tonegauge.operators.scoring import score_posts
from tonegauge.sources.csv_files import CsvLayout, read_csv
from tonegauge.sources.model_store import load_model
from tonegauge.sources.summary_files import (
    resolve_json_file,
    read_summary,
    resolve_summary_file,
    write_json_array,
    write_summary,
)
from tonegauge.sources.summary_store import SummaryStore
from tonegauge.sources.tables import list_files
from tonegauge.workspace import checkpoint

log = logging.getLogger(__name__)


def hourly_report(
    spark: SparkSession,
    input_path: str,
    stop_words_path: str | None,
    model_path: str,
    output_path: str,
    layout: CsvLayout = CsvLayout(),
) -> float | None:
    """Score labelled post files, write their hourly summary to a single CSV file and return the accuracy.

    Overwrites an existing summary. Fails before scoring if the output directory contains other data.
    """
    resolve_summary_file(spark, output_path)
    model = load_model(spark, model_path, stop_words_path)
    totals = checkpoint(
        summary.hourly_totals(_score_files(spark, input_path, layout, model))
    )
    write_summary(summary.summary_from_totals(totals), output_path)
    return report_accuracy(totals)


def profile_json(
    spark: SparkSession,
    input_path: str,
    stop_words_path: str | None,
    model_path: str,
    output_path: str,
    layout: CsvLayout = CsvLayout(),
) -> DataFrame:
    """Score labelled post files and write their hour-of-day profile as a JSON array.

    Returns the profile with each row's `position` in the array and its `json`.
    """
    resolve_json_file(spark, output_path)
    model = load_model(spark, model_path, stop_words_path)
    totals = checkpoint(
        summary.hourly_totals(_score_files(spark, input_path, layout, model))
    )
    report_accuracy(totals)
    json_rows = summary.with_json_objects(summary.hour_of_day_profile(totals), ["hour"])
    write_json_array(json_rows, output_path)
    return json_rows


def summary_json(spark: SparkSession, summary_path: str, output_path: str) -> DataFrame:
    """Export a stored hourly summary as a JSON array without rescoring.

    Returns the summary with each row's `position` in the array and its `json`.
    """
    json_rows = summary.with_json_objects(
        read_summary(spark, summary_path), summary.HOUR_KEYS
    )
    write_json_array(json_rows, output_path)
    return json_rows


def merge_delivery(
    spark: SparkSession,
    input_path: str,
    stop_words_path: str | None,
    model_path: str,
    summary_path: str,
    layout: CsvLayout = CsvLayout(),
) -> DataFrame:
    """Score only the unprocessed post files and merge the results into the summary store.

    Returns the updated summary with each hour's `n_added` post count and merge `outcome` for this run.
    """
    model = load_model(spark, model_path, stop_words_path)
    store = SummaryStore(spark, summary_path)
    new_files = store.new_files(list_files(spark, input_path))
    if new_files:
        store.merge(_score_files(spark, new_files, layout, model), files=new_files)
    store.publish()
    log.info("Merged %d new files into the summary", len(new_files))

    n_added = col("n_added") if new_files else lit(0).cast("bigint")
    outcome = (
        when(n_added == 0, "unchanged")
        .when(n_added == col("count"), "inserted")
        .otherwise("updated")
    )
    return summary.with_comparison(store.read()).select(
        *schemas.HOURLY_SUMMARY.names,
        n_added.alias("n_added"),
        outcome.alias("outcome")
    )


def report_accuracy(totals: DataFrame) -> float | None:
    """Log the post count and accuracy computed from hourly totals, and return the accuracy."""
    metrics = summary.accuracy_from_totals(totals).first()
    log.info("%d posts, accuracy %s", metrics.n_posts, metrics.accuracy)
    return metrics.accuracy


def _score_files(
    spark: SparkSession, path: str | list[str], layout: CsvLayout, model: Model
) -> DataFrame:
    return score_posts(clean_posts(read_csv(spark, path, schemas.POSTS, layout)), model)

"""Parsing, validation, ingestion and reporting for delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tonegauge.jobs import labelling, loading, reports
from tonegauge.operators import csv_quality
from tonegauge.operators.cleaning import is_complete
from tonegauge.plans.dataset import Dataset
from tonegauge.schemas import INT, POSTS, schema, string_schema
from tonegauge.sources.csv_files import read_csv
from tonegauge.sources.post_store import PostStore
from tonegauge.sources.summary_files import read_summary
from tonegauge.sources.summary_store import SummaryStore


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered post files as one record per line, including short, long and malformed lines."""
    return read_csv(
        spark, Dataset(spark, data_dir).post_files(), POSTS, with_source=True
    ).drop("source_file")


def csv_scan_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered post files, allowing quoted line breaks, and flag complete records."""
    records = read_csv(
        spark,
        Dataset(spark, data_dir).post_files(),
        POSTS,
        multiline=True,
        with_source=True,
    )
    return records.drop("source_file").withColumn(
        "is_complete", is_complete(records, POSTS.names)
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered file to reveal schema drift caused by dirty values."""
    input_path = Dataset(spark, data_dir).post_files()
    raw_schema = string_schema(POSTS.names)
    records = read_csv(
        spark,
        input_path,
        raw_schema,
        multiline=True,
        with_source=True,
        skip_header=False,
    )
    return csv_quality.infer_column_types(records, POSTS.names)


def csv_reader_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the usable posts lost from each file when it is read line by line instead of in multiline mode."""
    dataset = Dataset(spark, data_dir)
    input_path = dataset.post_files()
    return csv_quality.compute_reader_loss(
        dataset.table("post_csv_lines"),
        read_csv(spark, input_path, POSTS, with_source=True),
        read_csv(spark, input_path, POSTS, multiline=True, with_source=True),
    )


def append_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery twice and return the stored posts. Loading is idempotent, so the second run adds nothing."""
    dataset = Dataset(spark, data_dir)
    input_path = dataset.post_files()
    posts_path = dataset.new_path("posts")
    loading.adopt_posts(spark, dataset.table_path("airline_posts"), posts_path)
    loading.append_posts(spark, input_path, posts_path)
    loading.append_posts(spark, input_path, posts_path)
    return PostStore(spark, posts_path).read().select("file_id", *POSTS.names)


def summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery into the stored hourly summary and return the result with each hour's change status."""
    dataset = Dataset(spark, data_dir)
    summary_path = dataset.new_path("summary")
    SummaryStore(spark, summary_path).rebuild(dataset.scored_posts())
    return reports.merge_delivery(spark, *_job_input_paths(dataset), summary_path)


def job_hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly report on the delivered posts and return the stored summary with the overall accuracy."""
    dataset = Dataset(spark, data_dir)
    output_path = dataset.new_path("summary")
    accuracy = reports.hourly_report(spark, *_job_input_paths(dataset), output_path)
    return read_summary(spark, output_path).withColumn(
        "accuracy", lit(accuracy).cast("double")
    )


def job_profile_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare labelled and predicted sentiment of the delivered posts by hour of day, with each row also as JSON."""
    dataset = Dataset(spark, data_dir)
    return reports.profile_json(
        spark, *_job_input_paths(dataset), dataset.new_path("profile")
    ).drop("position")


def job_label_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the delivered posts with their predicted sentiment and read back the output files."""
    dataset = Dataset(spark, data_dir)
    output_path = dataset.new_path("labelled")
    labelling.label_files(spark, *_job_input_paths(dataset), output_path)
    return read_csv(spark, output_path, schema(POSTS, sentiment=INT), multiline=True)


def job_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered post's label and prediction, with the overall accuracy as a percentage."""
    dataset = Dataset(spark, data_dir)
    results, accuracy_percent = labelling.validate(
        spark, *_job_input_paths(dataset), dataset.new_path("evaluation")
    )
    return results.withColumn("accuracy_percent", lit(accuracy_percent).cast("double"))


def _job_input_paths(dataset: Dataset) -> tuple[str, str, str]:
    return dataset.post_files(), dataset.stop_words_path(), dataset.model_path()

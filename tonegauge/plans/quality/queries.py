"""Queries that evaluate predictions against labels."""

from pyspark.sql import DataFrame, SparkSession

from tonegauge.operators import evaluation, scoring
from tonegauge.plans.dataset import Dataset


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of clean posts and the prediction accuracy over them."""
    return evaluation.accuracy(Dataset(spark, data_dir).scored_posts())


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate labelled and predicted polarity, as counts and as proportions of each label."""
    return evaluation.confusion_matrix(Dataset(spark, data_dir).scored_posts())


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per polarity to expose weak classes that overall accuracy hides."""
    return evaluation.class_metrics(Dataset(spark, data_dir).scored_posts())


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC for positive versus negative posts, using the margin as the score."""
    return evaluation.roc_auc(_scored_polar_posts(spark, data_dir))


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model confidence with observed accuracy in each confidence bin."""
    return evaluation.calibration_bins(
        Dataset(spark, data_dir).scored_with_confidence()
    )


def neutral_band_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate margin thresholds for classifying posts as neutral, a class the model rarely predicts."""
    return evaluation.neutral_band_sweep(
        Dataset(spark, data_dir).scored_with_confidence()
    )


def confident_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten texts per airline most confidently misclassified as the opposite polarity."""
    return evaluation.find_confident_errors(_scored_polar_posts(spark, data_dir))


def self_label_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy inflation from ingested posts, which are labelled with the model's own prediction."""
    data = Dataset(spark, data_dir)
    return evaluation.self_label_inflation(
        data.scored_posts(), data.table("submissions")
    )


def _scored_polar_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    return scoring.score_posts_with_confidence(
        evaluation.filter_polar_posts(data.clean_posts()), data.model
    )

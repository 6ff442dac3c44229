"""Queries for model validation, tuning and domain adaptation.

Queries that produce a model save it to `model_path`, or to the scratch directory if no path is given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit

from tonegauge.functions.labels import NEGATIVE_CLASS, POLARITY_NAMES, POSITIVE_CLASS
from tonegauge.functions.text import hash_tokens
from tonegauge.operators import (
    adaptation,
    linear,
    scoring,
    submissions,
    summary,
    validation,
)
from tonegauge.operators.cleaning import get_labelled_posts
from tonegauge.operators.naive_bayes import NoExamplesError
from tonegauge.plans.dataset import Dataset
from tonegauge.sources.challenger_store import save_challenger
from tonegauge.sources.model_store import save_model


def cross_validate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate model accuracy on unseen posts using five-fold cross-validation."""
    data = Dataset(spark, data_dir)
    return validation.cross_validate(data.examples(), data.settings)


def backtest_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly retraining, evaluating each week with a model trained only on earlier weeks."""
    data = Dataset(spark, data_dir)
    return validation.backtest_by_week(data.examples(), data.settings)


def tune_smoothing_and_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout accuracy for nine combinations of smoothing and hash slot count, flagging the best."""
    return validation.tune(Dataset(spark, data_dir).examples())


def compare_stop_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the default stop-word list, which removes negations, with the other lists and with no list."""
    data = Dataset(spark, data_dir)
    labelled = get_labelled_posts(data.texts("training_posts"))
    return validation.compare_stop_lists(labelled, data.stop_word_lists, data.settings)


def train_with_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout example's class using unigrams only, and using unigrams plus bigrams."""
    data = Dataset(spark, data_dir)
    return validation.compare_with_word_pairs(
        get_labelled_posts(data.texts("training_posts")), data.settings
    )


def train_on_airline_labels(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train and save a model on airline posts, then score the holdout posts with it and the general model."""
    data = Dataset(spark, data_dir)
    posts = data.clean_posts().where(col("sentiment").isin(*POLARITY_NAMES))
    posts = posts.select("tweet_id", "text", "sentiment")
    is_holdout = validation.is_held_out("tweet_id")
    scored_holdout = scoring.with_tokens_and_polarity(
        posts.where(is_holdout), data.model
    )
    try:
        domain_model = adaptation.fit_polarity_model(
            posts.where(~is_holdout), data.settings
        )
    except NoExamplesError:
        return scored_holdout.withColumn(
            "sentiment_domain", lit(None).cast("int")
        ).drop("tokens")
    save_model(domain_model, model_path or data.new_path("airline-model"))
    slots = hash_tokens(col("tokens"), data.settings.n_slots)
    return scoring.with_polarity(
        scored_holdout, domain_model, "sentiment_domain", slots
    ).drop("tokens")


def train_linear_challenger(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train and save a logistic regression on positive and negative examples, then score the holdout set."""
    data = Dataset(spark, data_dir)
    polar_examples = data.examples().where(
        col("label").isin(NEGATIVE_CLASS, POSITIVE_CLASS)
    )
    examples = polar_examples.select("post_id", "tokens", "label")
    challenger = linear.fit_challenger(examples.where(~validation.is_held_out()))
    if challenger is not None:
        save_challenger(
            spark, challenger, data.settings, model_path or data.new_path("challenger")
        )
    predictions = linear.with_challenger_prediction(
        examples.where(validation.is_held_out()), challenger
    )
    return predictions.withColumn("tokens", array_join("tokens", " "))


def correct_hourly_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-correct the last seven days' hourly predicted means using the labels from earlier hours."""
    return adaptation.correct_hourly_bias(
        summary.hourly_summary(Dataset(spark, data_dir).scored_posts())
    )


def self_training(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Evaluate whether self-training on high-confidence submissions improves accuracy, and save the final model."""
    data = Dataset(spark, data_dir)
    unlabelled = submissions.deduplicate_submissions(
        submissions.filter_accepted(data.table("submissions"))
    )
    models = adaptation.self_train(data.model, unlabelled)
    save_model(models[-1], model_path or data.new_path("adapted-model"))
    return adaptation.evaluate_self_training(models, data.clean_posts())


def estimate_class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each airline's class distribution without its labels, correcting for the training priors."""
    data = Dataset(spark, data_dir)
    return adaptation.estimate_class_shares(data.clean_posts(), data.model, "airline")

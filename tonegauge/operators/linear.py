"""Logistic regression challenger trained on the same hashed term counts as the Naive Bayes model."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, count, count_if, lit, when

from tonegauge.functions.labels import NEGATIVE_CLASS, POSITIVE_CLASS
from tonegauge.functions.text import DEFAULT_NUM_FEATURES, hash_tokens
from tonegauge.workspace import spill


def _with_slot_names(df: DataFrame, n_slots: int) -> DataFrame:
    slots = coalesce(hash_tokens(col("tokens"), n_slots), array())
    return df.withColumn("slot_names", slots.cast("array<string>"))


def fit_challenger(
    examples_df: DataFrame,
    n_slots: int = DEFAULT_NUM_FEATURES,
    l2_penalty: float = 4.0,
    max_iterations: int = 30,
) -> PipelineModel | None:
    """Fit a positive/negative classifier on `label` and `tokens`. Return None unless both classes are present.

    `l2_penalty` is the precision of a Gaussian prior on each feature weight, so regularisation weakens as the
    training set grows. Only observed slots (hash buckets) get a weight, which keeps the optimiser's vectors small.
    """
    is_positive = (col("label") == POSITIVE_CLASS).cast("double")
    train_df = spill(
        _with_slot_names(examples_df, n_slots).select(
            "slot_names", is_positive.alias("is_positive")
        )
    )
    n_examples, n_positive = train_df.agg(
        count("*"), count_if(col("is_positive") == 1)
    ).first()
    if not 0 < n_positive < n_examples:
        return None
    vectorizer = CountVectorizer(
        inputCol="slot_names", outputCol="features", vocabSize=n_slots
    )
    regression = LogisticRegression(
        labelCol="is_positive",
        family="binomial",
        regParam=l2_penalty / n_examples,
        standardization=False,
        maxIter=max_iterations,
        tol=1e-4,
    )
    return Pipeline(stages=[vectorizer, regression]).fit(train_df)


def with_challenger_prediction(
    examples_df: DataFrame, challenger: PipelineModel | None
) -> DataFrame:
    """Add `p_positive` and `predicted_label`. If `challenger` is None, `p_positive` is 0.5."""
    if challenger is None:
        scored_df = examples_df.withColumn("p_positive", lit(0.5))
    else:
        predictions_df = challenger.transform(
            _with_slot_names(examples_df, challenger.stages[0].getVocabSize())
        )
        scored_df = predictions_df.select(
            *examples_df.columns, vector_to_array("probability")[1].alias("p_positive")
        )
    label = when(col("p_positive") > 0.5, POSITIVE_CLASS).otherwise(NEGATIVE_CLASS)
    return scored_df.withColumn("predicted_label", label)

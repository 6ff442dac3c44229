"""Tests for model fitting, scoring, persistence and format conversion. All texts are synthetic."""

import json
import math
import shutil
from collections import Counter

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.linalg import SparseVector
from pyspark.mllib import classification as mllib
from pyspark.mllib.linalg import Vectors
from pyspark.mllib.regression import LabeledPoint
from pyspark.sql.functions import col

from tests import brute_force
from tests.compare import assert_same_rows, rows_of
from tests.samples import (
    EXAMPLE_COLUMNS,
    EXAMPLES,
    EDGE_CASE_TEXTS,
    STOP_WORDS,
    create_df,
    write_lines,
)
from tonegauge.jobs import training
from tonegauge.operators import scoring
from tonegauge.operators.joins import BROADCAST_LIMIT_SETTING
from tonegauge.operators.naive_bayes import NoExamplesError, Settings, fit
from tonegauge.sources.dense_model import read_dense_model, write_dense_model
from tonegauge.sources.model_store import load_model, save_model

TEXTS = [
    "great",
    "delay",
    "unseen",
    "love great",
    "bad great crew great",
    *filter(None, EDGE_CASE_TEXTS),
    "",
]
SMALL_MODEL_SETTINGS = Settings(STOP_WORDS, n_slots=16, smoothing=0.5)


def collect_scores(spark, model, texts=TEXTS):
    texts_df = create_df(spark, enumerate(texts), "place int, text string")
    scored_df = model.classifier.with_scores(
        texts_df, model.settings.slots(col("text"))
    )
    return [row.scores for row in scored_df.orderBy("place").collect()]


def build_feature_vector(tokens, n_features):
    return SparseVector(
        n_features,
        Counter(brute_force.slot(token, n_features) for token in tokens).items(),
    )


@pytest.fixture(params=["broadcast", "join"])
def strategy(request, set_conf):
    if request.param == "join":
        set_conf(BROADCAST_LIMIT_SETTING, "0")


def test_scores_match_reference_implementation(spark, model, strategy):
    reference_model = brute_force.NaiveBayes(EXAMPLES)
    for text, scores in zip(TEXTS, collect_scores(spark, model), strict=True):
        expected = reference_model.scores(brute_force.tokens(text, STOP_WORDS))
        assert scores == pytest.approx([expected[0], expected[4]], rel=1e-12)


def test_scores_match_spark_ml_with_hash_collisions(spark):
    train_df = spark.createDataFrame(
        [(label / 4, build_feature_vector(tokens, 16)) for label, tokens in EXAMPLES]
    )
    spark_ml_model = NaiveBayes(labelCol="_1", featuresCol="_2", smoothing=0.5).fit(
        train_df
    )
    model = fit(create_df(spark, EXAMPLES, EXAMPLE_COLUMNS), SMALL_MODEL_SETTINGS)
    for text, scores in zip(TEXTS, collect_scores(spark, model)):
        expected = spark_ml_model.predictRaw(
            build_feature_vector(brute_force.tokens(text, STOP_WORDS), 16)
        )
        assert scores == pytest.approx(list(expected))


def test_explanations_preserve_duplicate_and_empty_posts(spark, model, strategy):
    texts = [("great delay great",), ("great delay great",), ("the",), ("zebra apple",)]
    reference_model = brute_force.NaiveBayes(EXAMPLES)

    def compute_contribution(term, count):
        return round(
            count
            * (reference_model.log_prob(4, term) - reference_model.log_prob(0, term)),
            6,
        )

    expected = [("great delay great", 1, "great", compute_contribution("great", 2))] * 2
    expected += [
        ("the", -1, None, None),
        ("zebra apple", -1, "apple", compute_contribution("apple", 1)),
    ]
    assert_same_rows(
        scoring.explain_predictions(create_df(spark, texts, "text string"), model),
        expected,
    )


def test_ties_resolve_to_lowest_label(spark):
    balanced_model = fit(
        create_df(spark, [(4, ["up", "both"]), (0, ["down", "both"])], EXAMPLE_COLUMNS),
        Settings(),
    )
    texts = create_df(spark, [("both",), ("up down",), ("",), ("up",)], "text string")
    assert dict(rows_of(scoring.with_polarity(texts, balanced_model))) == {
        "both": -1,
        "up down": -1,
        "": -1,
        "up": 1,
    }


def test_single_class_model_has_full_confidence_and_null_margin(spark):
    single_class_model = fit(
        create_df(spark, [(4, ["up"])], EXAMPLE_COLUMNS), Settings()
    )
    posts = create_df(spark, [("down", 1)], "text string, sentiment int")
    row = scoring.score_posts_with_confidence(posts, single_class_model).first()
    assert (row.sentiment_computed, row.confidence, row.margin) == (1, 1.0, None)
    assert rows_of(scoring.explain_predictions(posts, single_class_model)) == [
        ("down", 1, 1, None, None)
    ]


def test_feature_probabilities_sum_to_one_per_class(model):
    for stats in model.classes:
        seen_probs = [
            math.exp(row.log_prob)
            for row in model.weights.collect()
            if row.label == stats.label
        ]
        unseen_mass = (model.settings.n_slots - len(seen_probs)) * math.exp(
            stats.log_unseen
        )
        assert sum(seen_probs) + unseen_mass == pytest.approx(1, abs=1e-12)


def test_incremental_fit_matches_full_refit(spark, model):
    new_examples = [(2, ["flight", "times"]), (0, ["bad"])]
    refit_model = fit(
        create_df(spark, EXAMPLES + new_examples, EXAMPLE_COLUMNS).repartition(3),
        model.settings,
    )
    updated_model = model.extended(create_df(spark, new_examples, EXAMPLE_COLUMNS))
    assert_same_rows(updated_model.table(), refit_model.table())
    assert updated_model.fingerprint == refit_model.fingerprint != model.fingerprint


def test_fit_requires_examples_and_valid_settings(spark):
    with pytest.raises(NoExamplesError):
        fit(create_df(spark, [], EXAMPLE_COLUMNS), Settings())
    with pytest.raises(ValueError):
        Settings(smoothing=0)


def test_saved_model_loads_in_another_session(spark, model, model_path):
    loaded_model = load_model(spark.newSession(), model_path)
    assert (loaded_model.classes, loaded_model.settings) == (
        model.classes,
        model.settings,
    )
    assert_same_rows(loaded_model.table(), model.table())
    with pytest.raises(FileExistsError):
        save_model(model, model_path)


def test_load_model_overrides_stop_words_and_raises_on_missing_paths(
    spark, model_path, tmp_path
):
    stop_words_path = write_lines(tmp_path / "words", "great")
    assert load_model(spark, model_path, stop_words_path).settings.stop_words == (
        "great",
    )
    with pytest.raises(FileNotFoundError, match="Model"):
        load_model(spark, str(tmp_path / "absent"), stop_words_path)
    with pytest.raises(FileNotFoundError, match="Stop-word"):
        load_model(spark, model_path, str(tmp_path / "absent"))


def test_imported_mllib_model_matches_original_scores(spark, stop_words_path, tmp_path):
    points = [
        LabeledPoint(label, Vectors.fromML(build_feature_vector(tokens, 16)))
        for label, tokens in EXAMPLES
    ]
    mllib_model = mllib.NaiveBayes.train(spark.sparkContext.parallelize(points, 1))
    mllib_model.save(spark.sparkContext, str(tmp_path / "dense"))
    training.import_model(
        spark, str(tmp_path / "dense"), stop_words_path, str(tmp_path / "model")
    )
    imported_model = load_model(spark, str(tmp_path / "model"))
    assert [stats.label for stats in imported_model.classes] == [0, 4]
    for text, scores in zip(TEXTS, collect_scores(spark, imported_model)):
        counts = build_feature_vector(
            brute_force.tokens(text, STOP_WORDS), 16
        ).toArray()
        assert scores == pytest.approx(mllib_model.pi + mllib_model.theta @ counts)
    with pytest.raises(ValueError, match="no counts"):
        imported_model.extended(create_df(spark, EXAMPLES, EXAMPLE_COLUMNS))


def test_mllib_loads_an_exported_model(spark, tmp_path):
    write_dense_model(
        fit(create_df(spark, EXAMPLES, EXAMPLE_COLUMNS), SMALL_MODEL_SETTINGS),
        str(tmp_path / "dense"),
    )
    mllib_model = mllib.NaiveBayesModel.load(
        spark.sparkContext, str(tmp_path / "dense")
    )
    reference_model = brute_force.NaiveBayes(EXAMPLES, 16, 0.5)
    for tokens in (brute_force.tokens(text) for text in TEXTS):
        assert mllib_model.predict(
            Vectors.fromML(build_feature_vector(tokens, 16))
        ) == reference_model.winner(tokens)


def test_dense_round_trip_is_lossless_and_validates_dimensions(
    spark, model, model_path, tmp_path
):
    training.export_model(spark, model_path, str(tmp_path / "dense"))
    imported_model = read_dense_model(spark, str(tmp_path / "dense"), [])
    columns = ["label", "slot", "log_prob", "log_prior", "log_unseen"]
    assert rows_of(imported_model.table().select(columns)) == rows_of(
        model.table().select(columns)
    )

    shutil.copytree(tmp_path / "dense/data", tmp_path / "wrong/data")
    metadata = {"version": "2.0", "numFeatures": 5, "numClasses": 2}
    write_lines(tmp_path / "wrong/metadata/part-00000", json.dumps(metadata))
    with pytest.raises(ValueError, match="Metadata promises"):
        read_dense_model(spark, str(tmp_path / "wrong"), [])

"""Tests for summaries and evaluation metrics, using hand-written predictions."""

from itertools import product

import pytest

from tests.compare import assert_same_rows, rows_of
from tests.samples import create_df
from tonegauge.functions.labels import match_flag
from tonegauge.operators import evaluation, summary


def scored(spark, rows):
    schema = "airline string, tweet_created string, sentiment int, sentiment_computed int, margin double"
    posts = create_df(spark, [("A", "3/1/24 9:00", *row) for row in rows], schema)
    return posts.withColumn(
        "is_equal", match_flag(posts.sentiment, posts.sentiment_computed)
    )


def test_accuracy(spark):
    posts = scored(spark, [(1, 1, 0.0), (1, 0, 0.0), (1, 1, 0.0), (0, 0, 0.0)])
    assert rows_of(evaluation.accuracy(posts)) == [(4, 3, 0.75)]


@pytest.mark.parametrize(
    "pairs, expected",
    [
        ([(-1, -1), (0, -1), (0, -1), (None, -1)], (4, -0.33, -1.0, 0.67, 0.45)),
        ([(1, -1)] * 23 + [(0, 0)] * 17, (40, 0.58, -0.58, 1.16, 1.35)),
        ([(None, 1)], (1, None, 1.0, None, None)),
        ([(2**31 - 1, -1)] * 2, (2, 2.0**31 - 1, -1.0, 2.0**31, 2.0**62)),
    ],
)
def test_differences_are_computed_from_rounded_means(spark, pairs, expected):
    posts = scored(spark, [(*pair, 0.0) for pair in pairs])
    assert rows_of(summary.hourly_summary(posts)) == [("2024-03-01", 9, *expected)]


def test_json_output_has_no_negative_zero(spark):
    posts = scored(spark, [(-1, -1, 0.0)] + [(0, 0, 0.0)] * 300)
    assert (
        "-0.0"
        not in summary.with_json_objects(summary.hourly_summary(posts), ["hour"])
        .first()
        .json
    )


def test_roc_auc_matches_pairwise_concordance(spark):
    positives = [-1.0, 0.5, 0.5, 2.0, 1e4]
    negatives = [-3.0, -1.0, 0.5, 0.5000001, 0.7, 0.7]
    rows = [(1, 0, margin) for margin in positives] + [
        (-1, 0, margin) for margin in [*negatives, None]
    ]
    pair_scores = [
        (p > round(n, 6)) + (p == round(n, 6)) / 2
        for p, n in product(positives, negatives)
    ]
    assert_same_rows(
        evaluation.roc_auc(scored(spark, rows)), [(5, 6, sum(pair_scores) / 30)]
    )


def test_metrics_and_summaries_handle_empty_input(spark):
    empty_df = scored(spark, [])
    assert (
        rows_of(evaluation.accuracy(empty_df))
        == rows_of(evaluation.roc_auc(empty_df))
        == [(0, 0, None)]
    )
    expected_metrics = [
        (polarity, 0, 0, 0, None, None, None) for polarity in (-1, 0, 1)
    ]
    assert_same_rows(evaluation.class_metrics(empty_df), expected_metrics)
    expected_bands = [(step / 4, 0, 0, None, step == 0) for step in range(13)]
    assert_same_rows(evaluation.neutral_band_sweep(empty_df), expected_bands)
    assert (
        rows_of(summary.summary_rollup(empty_df))
        == rows_of(summary.hourly_summary(empty_df))
        == []
    )

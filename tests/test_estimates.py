"""Test approximations against exact results and trained models against held-out data. All texts are synthetic."""

import logging
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests import brute_force
from tests.compare import rows_of, run_in_duckdb
from tests.samples import EXAMPLE_COLUMNS, EXAMPLES, create_df
from tonegauge.jobs import labelling
from tonegauge.operators import adaptation, estimates, linear, topics
from tonegauge.operators.naive_bayes import Settings
from tonegauge.plans import catalog
from tonegauge.plans.experiments import queries as experiments
from tonegauge.plans.language import queries as language
from tonegauge.plans.summaries import queries as summaries
from tonegauge.sources.challenger_store import save_challenger

HOURLY_COLUMNS = "date string, hour int, count bigint, average_sentiment double, average_sentiment_computed double"


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def run_exact_query(query_name, data_dir):
    return run_in_duckdb(
        catalog.render_duckdb_sql(catalog.discover_sql_files()[query_name]), data_dir
    ).to_pylist()


@pytest.fixture(scope="module")
def posts_by(data_dir):
    """Return a function that groups the posts scored by the reference SQL by a given column."""
    posts = run_exact_query("scored_table", data_dir)

    def group_by(column):
        groups = defaultdict(list)
        for post in posts:
            groups[post[column]].append(post)
        return groups

    return group_by


def test_approx_vocabulary_size_is_within_five_percent(spark, data_dir, posts_by):
    tokens = {
        date: sum((post["tokens"] for post in posts), [])
        for date, posts in posts_by("date").items()
    }
    rows = rows_of(language.approx_vocabulary(spark, data_dir))
    assert [row[0] for row in rows] == sorted(
        date for date in tokens if date and tokens[date]
    )
    cumulative_terms = set()
    for date, n_tokens, n_terms, n_terms_to_date in rows:
        cumulative_terms.update(tokens[date])
        assert n_tokens == len(tokens[date])
        assert n_terms == pytest.approx(len(set(tokens[date])), rel=0.05)
        assert n_terms_to_date == pytest.approx(len(cumulative_terms), rel=0.05)


def assert_frequent_terms(rows, counts_by_group):
    for group, counts in counts_by_group.items():
        total = counts.total()
        approx_counts = {
            term: estimate
            for key, term, estimate, n_tokens in rows
            if (key, n_tokens) == (group, total)
        }
        assert approx_counts.keys() >= {
            term for term, count in counts.items() if count >= 0.005 * total
        }
        assert all(counts[term] >= 0.004 * total for term in approx_counts)
        assert all(
            abs(estimate - counts[term]) <= 0.001 * total
            for term, estimate in approx_counts.items()
        )


def test_approx_frequent_terms_are_within_error_bounds(spark, data_dir, posts_by):
    groups = posts_by("sentiment_computed")
    counts = {
        key: Counter(token for post in groups[key] for token in post["tokens"])
        for key in groups
    }
    assert_frequent_terms(
        rows_of(language.approx_frequent_terms(spark, data_dir)), counts
    )


def test_finds_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark):
    counts = Counter(
        {f"rare{i}": 1 for i in range(64_101)}, hot=35_000, just=500, under=399
    )
    tokens = list(counts.elements())
    random.Random(1).shuffle(tokens)
    rows = [
        (1, tokens[start : start + 100]) for start in range(0, len(tokens), 100)
    ] + [(2, []), (3, None)]
    actual = rows_of(
        estimates.estimate_frequent_terms(
            create_df(spark, rows, EXAMPLE_COLUMNS), "label"
        )
    )
    assert [row[:2] for row in actual] == [(1, "hot"), (1, "just")]
    assert_frequent_terms(actual, {1: counts})


def test_approx_quantile_rank_error_is_within_one_percent(spark, data_dir, posts_by):
    posts_by_airline = posts_by("airline")
    rows = rows_of(summaries.approx_margin_quantiles(spark, data_dir))
    assert len(rows) == 5 * len(posts_by_airline)
    for airline, percent, margin, n_posts in rows:
        margins = sorted(post["margin"] for post in posts_by_airline[airline])
        min_rank = max((percent - 1) * n_posts // 100, 1)
        max_rank = math.ceil((percent + 1) * n_posts / 100)
        assert n_posts == len(margins)
        assert margins[min_rank - 1] - 1e-6 <= margin <= margins[max_rank - 1] + 1e-6


def test_daily_sentiment_is_exact_when_unsampled_and_within_tolerance_when_sampled(
    spark, data_dir, posts_by
):
    posts_by_date = posts_by("date")
    rows = rows_of(summaries.approx_daily_sentiment(spark, data_dir, sample_size=280))
    assert {row[0] for row in rows} == posts_by_date.keys()
    for date, n_posts, n_sampled, mean in rows:
        assert (n_posts, n_sampled) == (len(posts_by_date[date]), min(n_posts, 280))
        exact_mean = np.mean(
            [post["sentiment_computed"] for post in posts_by_date[date]]
        )
        assert mean == pytest.approx(
            exact_mean, abs=0.1 if n_sampled < n_posts else 1e-12
        )


def test_sample_per_group_is_uniform_and_deterministic(spark):
    key = when(col("id") < 3, "small").when(col("id") < 600, None).otherwise("hot")
    df = spark.range(100_000).withColumn("key", key)
    sample = rows_of(estimates.sample_per_group(df, "key", 500, "id"))
    assert Counter(row[1:] for row in sample) == {
        ("small", 3): 3,
        (None, 597): 500,
        ("hot", 99_400): 500,
    }
    assert np.mean([row[0] for row in sample if row[1] == "hot"]) == pytest.approx(
        50_300, rel=0.1
    )
    assert (
        rows_of(estimates.sample_per_group(df.repartition(3), "key", 500, "id"))
        == sample
    )


def test_challenger_held_out_accuracy_is_comparable_to_naive_bayes(spark, data_dir):
    examples = [
        row
        for row in run_exact_query("table_examples", data_dir)
        if row["label"] in (0, 4)
    ]
    baseline = brute_force.NaiveBayes(
        (row["label"], row["tokens"]) for row in examples if row["post_id"] % 5
    )
    predictions = experiments.train_linear_challenger(spark, data_dir).collect()
    held_out_ids = [row["post_id"] for row in examples if row["post_id"] % 5 == 0]
    assert sorted(row.post_id for row in predictions) == sorted(held_out_ids)
    assert all(
        row.predicted_label == (4 if row.p_positive > 0.5 else 0) for row in predictions
    )
    accuracy = np.mean([row.predicted_label == row.label for row in predictions])
    assert (
        accuracy
        >= np.mean(
            [baseline.winner(row.tokens.split()) == row.label for row in predictions]
        )
        - 0.03
    )


def test_saved_challenger_scores_unseen_and_very_long_texts(spark, tmp_path):
    challenger = linear.fit_challenger(create_df(spark, EXAMPLES * 20, EXAMPLE_COLUMNS))
    model_dir = str(tmp_path / "saved")
    save_challenger(spark, challenger, Settings(("love",)), model_dir)
    texts = ["delay " * 5000, "unseen", "great " * 5000, "love " * 5000, None]
    create_df(spark, enumerate(texts), "id int, text string").write.parquet(
        str(tmp_path / "texts")
    )
    predictions = sorted(
        labelling.rate_with_challenger(
            spark, str(tmp_path / "texts"), model_dir
        ).collect()
    )
    assert [row.predicted_label for row in predictions] == [0, 0, 4, 0, 0]
    assert all(0 <= row.p_positive <= 1 for row in predictions)


def test_single_class_challenger_predicts_equal_probabilities(spark):
    examples = create_df(spark, EXAMPLES[:2], EXAMPLE_COLUMNS)
    predictions = linear.with_challenger_prediction(
        examples, linear.fit_challenger(examples)
    )
    assert (
        rows_of(predictions.select("p_positive", "predicted_label")) == [(0.5, 0)] * 2
    )


def test_bias_correction_matches_weighted_least_squares_and_reduces_error(
    spark, data_dir
):
    hourly_rows = [
        row
        for row in run_exact_query("hourly_summary", data_dir)
        if None not in row.values()
    ]
    split_date = sorted({row["date"] for row in hourly_rows})[-7]
    train_rows = [row for row in hourly_rows if row["date"] < split_date]
    x, y, counts = (
        [row[column] for row in train_rows]
        for column in ("average_sentiment_computed", "average_sentiment", "count")
    )
    linear_fit = np.poly1d(np.polyfit(x, y, 1, w=np.sqrt(counts)))

    rows = rows_of(experiments.correct_hourly_bias(spark, data_dir))
    assert len(rows) == len(hourly_rows) - len(train_rows)
    weights, labelled, predicted, estimate = np.array([row[2:] for row in rows]).T
    assert estimate == pytest.approx(np.clip(linear_fit(predicted), -1, 1))
    assert weights @ (estimate - labelled) ** 2 < weights @ (predicted - labelled) ** 2


@pytest.mark.parametrize(
    "earlier, expected",
    [
        ([], 0.9),
        ([("2024-01-01", 1, 1, -1.0, 0.1), ("2024-01-01", 2, 3, 0.0, 0.1)], -0.25),
        ([("2024-01-01", 1, 1, -1.0, 0.0), ("2024-01-01", 2, 1, 1.0, 0.1)], 1.0),
    ],
)
def test_bias_correction_handles_empty_history_zero_variance_and_clipping(
    spark, earlier, expected
):
    hourly_rows = [
        *earlier,
        ("2024-01-02", 1, 5, 4.0, 0.9),
        ("2024-01-03", 1, 5, None, 0.0),
        (None, None, 1, 1.0, 1.0),
    ]
    [row] = adaptation.correct_hourly_bias(
        create_df(spark, hourly_rows, HOURLY_COLUMNS), n_held_out_dates=1
    ).collect()
    assert row.estimate == pytest.approx(expected)


def test_topic_mix_recovers_synthetic_topics_and_proportions(spark):
    rng = random.Random(5)
    topic_terms = {
        "bags": ["bag", "belt", "lost", "tag"],
        "food": ["coffee", "cold", "meal", "snack"],
    }
    post_counts = {
        ("North", "bags"): 150,
        ("North", "food"): 48,
        ("South", "bags"): 30,
        ("South", "food"): 170,
    }
    posts = [
        (airline, ["flight", *rng.sample(topic_terms[topic], 3), f"rare{rng.random()}"])
        for airline, topic in Counter(post_counts).elements()
    ]
    posts += [("North", []), ("North", ["bag"] * 5000)]
    posts_df = create_df(spark, posts, "airline string, tokens array<string>")
    actual = {
        (row.airline, " ".join(sorted((row.terms or "").split()))): (
            row.n_posts,
            row.share,
        )
        for row in topics.topic_mix(
            posts_df, "airline", n_topics=2, max_iterations=8, n_terms=4
        ).collect()
    }
    assert actual == {
        ("North", "bag belt lost tag"): (151, 0.755),
        ("North", "coffee cold meal snack"): (48, 0.24),
        ("North", ""): (1, 0.005),
        ("South", "bag belt lost tag"): (30, 0.15),
        ("South", "coffee cold meal snack"): (170, 0.85),
    }


def test_topic_fitting_stops_early_on_convergence(spark, caplog):
    rng = random.Random(1)
    documents = [
        (rng.sample(range(n % 2 * 6, n % 2 * 6 + 6), 4), 5) for n in range(200)
    ]
    with caplog.at_level(logging.DEBUG, "tonegauge"):
        topics.fit_mixture(
            create_df(spark, documents, "slots array<int>, n_posts bigint"),
            2,
            100,
            tolerance=0.01,
        )
    assert 2 < caplog.text.count("Iteration") < 12


def test_complaint_topic_counts_sum_to_negative_posts_per_airline(
    spark, data_dir, posts_by
):
    counts_by_airline = Counter()
    for row in language.complaint_topics(spark, data_dir).collect():
        counts_by_airline[row.airline] += row.n_posts
    assert counts_by_airline == Counter(
        post["airline"] for post in posts_by("sentiment_computed")[-1]
    )

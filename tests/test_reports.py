"""Test report boundary conditions against hand-computed values. All posts are synthetic."""

from datetime import datetime, timedelta

from tests.compare import assert_same_rows
from tests.samples import EXAMPLE_COLUMNS, create_df
from tonegauge.operators import adaptation, evaluation, terms, trends
from tonegauge.operators.naive_bayes import Settings, fit

TIMESTAMPED_COLUMNS = "airline string, tweet_timestamp timestamp, sentiment int, sentiment_computed int, is_equal int"


def make_timestamp(hours, minutes=0):
    return datetime(2024, 3, 1) + timedelta(hours=hours, minutes=minutes)


def test_rolling_means_use_24_hour_window_weighted_by_post_count(spark):
    posts = [
        *[("A", make_timestamp(0, 59), 1, 1, 1)] * 3,
        ("A", make_timestamp(23), -1, -1, 1),
        ("A", make_timestamp(24), None, 0, 0),
        ("A", make_timestamp(48), None, 1, 0),
        ("B", make_timestamp(23), 0, -1, 0),
    ]
    assert_same_rows(
        trends.rolling_sentiment(create_df(spark, posts, TIMESTAMPED_COLUMNS)),
        [
            ("A", make_timestamp(0), 3, 3, 1.0, 1.0),
            ("A", make_timestamp(23), 1, 4, 0.5, 0.5),
            ("A", make_timestamp(24), 1, 2, -1.0, -0.5),
            ("A", make_timestamp(48), 1, 1, None, 1.0),
            ("B", make_timestamp(23), 1, 1, 0.0, -1.0),
        ],
    )


def test_spike_requires_five_posts_and_four_times_trailing_24_hour_mean(spark):
    counts = {
        ("few", 0): 4,
        ("exact", 0): 30,
        ("exact", 24): 5,
        ("short", 0): 31,
        ("short", 24): 5,
        ("forgotten", 0): 31,
        ("forgotten", 25): 5,
    }
    posts = [
        (airline, make_timestamp(hour, 30), 0, -1, 0)
        for (airline, hour), n in counts.items()
        for _ in range(n)
    ]
    assert_same_rows(
        trends.negative_spike_hours(
            create_df(
                spark,
                [*posts, ("few", make_timestamp(0), -1, 0, 0)],
                TIMESTAMPED_COLUMNS,
            )
        ),
        [
            ("exact", make_timestamp(0), 30, 0.0),
            ("exact", make_timestamp(24), 5, 1.25),
            ("short", make_timestamp(0), 31, 0.0),
            ("forgotten", make_timestamp(0), 31, 0.0),
            ("forgotten", make_timestamp(25), 5, 0.0),
        ],
    )


def test_trending_terms_use_previous_calendar_day_as_baseline(spark):
    posts = [
        *[("2024-02-28", ["flat", "up"], 1)] * 5,
        *[("2024-02-29", ["flat", "up", "up"], -1)] * 5,
        *[("2024-02-29", ["up", "rare"], 1)] * 3,
        *[("2024-03-02", ["up"], 0)] * 5,
    ]
    assert_same_rows(
        terms.trending_terms(
            create_df(
                spark,
                posts,
                "date string, tokens array<string>, sentiment_computed int",
            )
        ),
        [
            ("2024-02-28", 1, "flat", 5, 0, 6.0, 1.0),
            ("2024-02-28", 2, "up", 5, 0, 6.0, 1.0),
            ("2024-02-29", 1, "up", 8, 5, 1.5, -0.25),
            ("2024-03-02", 1, "up", 5, 0, 6.0, 0.0),
        ],
    )


def test_confidences_are_rounded_to_nine_places_before_binning(spark):
    posts = [(0.699999999, 1), (0.6999999999, 0), (0.7000000001, 1), (0.9, 0), (1.0, 0)]
    binned_df = evaluation.calibration_bins(
        create_df(spark, posts, "confidence double, is_equal int")
    )
    assert_same_rows(
        binned_df, [(6, 1, 0.699999999, 1.0), (7, 2, 0.7, 0.5), (9, 2, 0.95, 0.0)]
    )


def test_self_training_learns_one_new_term_per_iteration(spark):
    # Ten occurrences give a term 11:1 odds, so the next text containing it exceeds the 0.9 confidence threshold.
    base_model = fit(
        create_df(spark, [(4, ["good"] * 10), (0, ["bad"] * 10)], EXAMPLE_COLUMNS),
        Settings(),
    )
    unlabelled_df = create_df(
        spark,
        [("good" + " nice" * 10,), ("nice" + " fine" * 10,), ("good bad",)],
        "text string",
    )
    posts = create_df(
        spark,
        [(1, "fine bad"), (1, "nice"), (-1, "bad"), (None, "bad")],
        "sentiment int, text string",
    )
    metrics = adaptation.evaluate_self_training(
        adaptation.self_train(base_model, unlabelled_df, n_iterations=3), posts
    )
    assert_same_rows(
        metrics,
        [(0, 0, 0, 1, 0.25), (1, 1, 1, 2, 0.5), (2, 2, 2, 3, 0.75), (3, 2, 2, 3, 0.75)],
    )

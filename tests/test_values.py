"""Tests for parsing and converting timestamps, numbers and labels. The malformed values are synthetic."""

from datetime import datetime, timedelta, timezone
from fractions import Fraction
from itertools import product

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import struct, unix_seconds

from tests import brute_force
from tests.compare import rows_of
from tests.samples import apply_column_function, create_df
from tonegauge.functions import labels, numbers, times
from tonegauge.operators import cleaning
from tonegauge.schemas import POSTS

RAW_TIMES = [
    None,
    "",
    "junk",
    "2024-02-24 11:35:00",
    "2/24/24",
    "2/24/24  1:00",
    "٢/24/24 1:00",
] + [
    f"{prefix}{month_day}/{year} {time_of_day}"
    for prefix, month_day, year, time_of_day in product(
        ["", "  ", "\t"],
        ["3/10", "02/29", "2/30", "13/1", "0/1", "001/1"],
        [
            "24",
            "68",
            "69",
            "00",
            "2023",
            "1900",
            "1899",
            "0024",
            "024",
            "9999",
            "20240",
        ],
        [
            "2:30",
            "00:5",
            "23:59:59",
            "24:00",
            "1:60",
            "1:234",
            "7:05 UTC",
            "7:5.",
            "7:5:09",
        ],
    )
]


@pytest.mark.parametrize(
    "key, value",
    [
        ("spark.sql.session.timeZone", "America/New_York"),
        ("spark.sql.ansi.enabled", "false"),
        ("spark.sql.legacy.timeParserPolicy", "LEGACY"),
    ],
)
def test_timestamp_parsing_is_independent_of_session_config(
    spark, set_conf, key, value
):
    set_conf(key, value)
    expected = [dt and dt.timestamp() for dt in map(brute_force.post_time, RAW_TIMES)]
    assert (
        apply_column_function(
            spark, lambda col: unix_seconds(times.parse_post_time(col)), RAW_TIMES
        )
        == expected
    )


def test_timestamp_formatting_zero_pads_hours_and_minutes(spark):
    raw_times = ["03/05/2024 7:4", "12/31/69 23:59", "1/1/00 0:00"]
    formatted = apply_column_function(
        spark, lambda col: times.format_post_time(times.parse_post_time(col)), raw_times
    )
    assert formatted == ["3/5/24 07:04", "12/31/69 23:59", "1/1/00 00:00"]


def test_rebasing_defaults_to_yesterday(spark):
    start_date = datetime.now(timezone.utc).date()
    rebased_df = cleaning.rebase_to_yesterday(
        create_df(spark, [("2/24/69 11:35",)], "tweet_created string")
    )
    [(timestamp,)] = rows_of(rebased_df)
    assert (timestamp.hour, timestamp.minute) == (11, 35)
    assert (
        start_date
        <= timestamp.date() + timedelta(days=1)
        <= datetime.now(timezone.utc).date()
    )


def test_numeric_parsing_is_strict(spark):
    expected = {
        " +04 ": (4, 4, 4.0),
        "-1.0": (None, -1, -1.0),
        "-0.6": (None, 0, -0.6),
        "2147483647.9": (None, 2147483647, 2147483647.9),
        "2147483648": (None, None, 2147483648.0),
        **dict.fromkeys(
            ["1e0", "1.", ".5", "1\n", "\t1", "NaN", "", None], (None, None, None)
        ),
    }
    parsers = (numbers.parse_integer, numbers.parse_truncated, numbers.parse_number)
    parsed = apply_column_function(
        spark, lambda col: struct(*(parse(col) for parse in parsers)), expected
    )
    assert list(map(tuple, parsed)) == list(expected.values())


def test_ratios_round_half_away_from_zero(spark):
    pairs = [
        (numerator, denominator)
        for denominator in (1, 3, 40, 200, 1000)
        for numerator in range(-210, 211)
    ]
    pairs.append((575 * 10**15 - 1, 10**18))
    df = create_df(spark, [*pairs, (1, 0)], "top bigint, bottom bigint")
    rounded = [
        row[0]
        for row in df.select(numbers.rounded_ratio(df.top, df.bottom, 2)).collect()
    ]
    half = Fraction(1, 2)
    expected = [
        Fraction(int(Fraction(100 * a, b) + (half if a > 0 else -half)), 100)
        for a, b in pairs
    ]
    assert rounded == [*expected, None]


def test_label_encodings(spark):
    assert apply_column_function(
        spark, labels.class_to_polarity, [0, 2, 4, 3, -4], "int"
    ) == [-1, 0, 1, 0, 0]
    assert apply_column_function(
        spark, labels.polarity_to_class, [-1, 0, 1], "int"
    ) == [0, 2, 4]
    assert apply_column_function(spark, labels.polarity_to_name, [-1, 0, 1], "int") == [
        "negative",
        "neutral",
        "positive",
    ]
    with pytest.raises(SparkRuntimeException, match="Not a polarity: 4"):
        apply_column_function(spark, labels.polarity_to_name, [4], "int")


def test_cleaning_requires_exact_labels_and_nulls_unparseable_numbers(spark):
    label_names = ["positive", "negative", "neutral", "Neutral", "neutral\n", None]
    posts = [
        (tweet_id, label, "n/a", " ", "text", "junk")
        for tweet_id, label in enumerate(label_names)
    ]
    posts += [
        (None, "neutral", "0", "A", "text", "junk"),
        (9, "neutral", "0", "", "text", "junk"),
    ]
    cleaned_df = cleaning.clean_posts(create_df(spark, posts, POSTS))
    assert rows_of(cleaned_df.select("tweet_id", "sentiment")) == [
        (0, None),
        (1, None),
        (2, None),
    ]


def test_drop_incomplete_treats_nan_as_missing(spark):
    df = create_df(
        spark,
        [(1.0, "a"), (float("nan"), "b"), (2.0, None)],
        "number double, word string",
    )
    assert rows_of(cleaning.drop_incomplete(df)) == [(1.0, "a")]
    assert cleaning.drop_incomplete(df, ["word"]).count() == 2


def test_query_parameters_prevent_sql_injection(spark):
    posts_df = create_df(spark, [("O'Air",), ("other",)], "airline string")
    statement = "SELECT airline FROM posts WHERE airline = :name"
    assert rows_of(cleaning.query_posts(posts_df, statement, {"name": "O'Air"})) == [
        ("O'Air",)
    ]
    assert (
        rows_of(cleaning.query_posts(posts_df, statement, {"name": "x' OR 'a' = 'a"}))
        == []
    )

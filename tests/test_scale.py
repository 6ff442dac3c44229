"""Tests for query plans and for code paths specific to large or skewed inputs. All data is synthetic."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    lit,
    spark_partition_id,
    when,
)

from tests.compare import assert_same_rows, rows_of
from tests.samples import (
    EXAMPLES,
    add_parquet_file,
    create_df,
    generate_random_posts,
    write_lines,
)
from tonegauge.operators import (
    adaptation,
    joins,
    scoring,
    terms,
    topics,
    trends,
    validation,
)
from tonegauge.operators.cleaning import clean_posts, timed_posts, with_tokens
from tonegauge.operators.naive_bayes import EXAMPLE_SLOT, Settings, fit_from_counts
from tonegauge.operators.ordering import top_k_per_group, with_running_total
from tonegauge.operators.slot_weights import SlotWeights
from tonegauge.schemas import POSTS
from tonegauge.sources.csv_files import read_csv

EXAMPLE_COLUMNS = "post_id bigint, posted_at timestamp, label int, tokens array<string>"


@pytest.fixture
def posts(spark, tmp_path):
    add_parquet_file(tmp_path / "posts", generate_random_posts(60, seed=3), POSTS)
    return clean_posts(spark.read.parquet(str(tmp_path / "posts")))


@pytest.fixture
def plan_of(capsys, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "10000")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_scoring_avoids_shuffle_and_pushes_down_filters(posts, model, plan_of):
    plan = plan_of(scoring.score_posts_with_confidence(posts, model))
    assert "Exchange" not in plan and "BatchEvalPython" not in plan
    assert "In(airline_sentiment, [negative,neutral,positive])" in plan


def test_filters_on_derived_columns_do_not_duplicate_expressions(posts, model, plan_of):
    scored_df = scoring.with_tokens_and_polarity(timed_posts(posts), model).where(
        F.size("tokens") > 1
    )
    plan = plan_of(trends.negative_spike_hours(scored_df))
    assert (
        plan.count("regexp_extract_all")
        == plan.count("ArrowEvalPython")
        == plan.count("make_timestamp")
        == 1
    )


def test_downstream_filter_is_pushed_below_scoring_udf(posts, model, plan_of):
    plan = plan_of(
        scoring.score_posts(posts, model).where(
            "airline = 'North' AND sentiment_computed = 1"
        )
    )
    assert "EqualTo(airline,North)" in plan.partition("PushedFilters")[2]
    assert plan.count("ArrowEvalPython") == 1


def test_cleaning_csv_input_scans_files_once(spark, tmp_path, plan_of):
    raw_df = read_csv(spark, write_lines(tmp_path / "f.csv", "header"), POSTS)
    assert plan_of(clean_posts(raw_df)).count("FileScan") == 1


def test_model_with_rare_labels_scores_without_shuffle(spark, posts, plan_of):
    label_slots_df = spark.range(1_200_030).select(
        when(col("id") < 1_200_000, col("id") % 2 * 4)
        .otherwise(col("id"))
        .cast("int")
        .alias("label"),
        explode(array((col("id") / 2).cast("int"), lit(EXAMPLE_SLOT))).alias("slot"),
    )
    model = fit_from_counts(
        label_slots_df.groupBy("label", "slot").agg(count("*").alias("tf")), Settings()
    )
    assert len(model.classes) == 32 and "Exchange" not in plan_of(
        scoring.score_posts(posts, model)
    )


def test_backtest_over_broadcast_limit_runs_in_batches_without_shuffling_tokens(
    spark, set_conf, monkeypatch
):
    rows = [
        (n, datetime(2024, 1, 1) + timedelta(days=n), *EXAMPLES[n % 5])
        for n in range(98)
    ]
    examples_df = create_df(spark, rows, EXAMPLE_COLUMNS)
    expected = rows_of(validation.backtest_by_week(examples_df, Settings()))
    set_conf(joins.BROADCAST_LIMIT_SETTING, "2500")
    monkeypatch.delattr(SlotWeights, "_join")
    assert len(expected) == 13
    assert_same_rows(validation.backtest_by_week(examples_df, Settings()), expected)


def test_topic_mix_collected_rows_do_not_grow_with_vocabulary(spark, monkeypatch):
    df_class = type(spark.range(0))
    original_to_arrow = df_class.toArrow
    row_counts = []

    def spy_to_arrow(df):
        table = original_to_arrow(df)
        row_counts.append(table.num_rows)
        return table

    def count_collected_rows(n_posts):
        row_counts.clear()
        unique_tokens_expr = "transform(sequence(1, 10), place -> concat('word', id * 10 + place)) AS tokens"
        mix_df = topics.topic_mix(
            spark.range(n_posts).selectExpr("'North' AS airline", unique_tokens_expr),
            "airline",
            10,
            2,
        )
        assert sum(row.n_posts for row in mix_df.collect()) == n_posts
        return sum(row_counts)

    monkeypatch.setattr(df_class, "toArrow", spy_to_arrow)
    assert count_collected_rows(9_000) <= count_collected_rows(3_000)


def test_top_k_applies_partial_limit_before_shuffle(posts, plan_of):
    assert (
        "Partial"
        in plan_of(top_k_per_group(posts, "airline", ["text"], 3)).split("Exchange")[1]
    )


def test_running_total_handles_skewed_keys(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    keys = [-(2**63), *range(500), *(3**power for power in range(6, 40)), 2**63 - 1]
    df = create_df(spark, [(key,) for key in reversed(keys)], "key bigint")
    assert_same_rows(
        with_running_total(df, "key", lit(1), "rank"),
        zip(keys, range(1, len(keys) + 1)),
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = spark.range(9_000).withColumn(
        "key", greatest(col("id") - 8_997, lit(0))
    )
    lookup_df = create_df(
        spark, [(0, "hot"), (1, "cold"), (9, "unused")], "key bigint, name string"
    )
    joined_df = joins.salted_join(skewed_df, lookup_df, ["key"], spread_by="id")
    assert_same_rows(
        joined_df.groupBy("name").count(), [("hot", 8_998), ("cold", 1), (None, 1)]
    )
    partition_sizes_df = (
        joined_df.select(spark_partition_id().alias("task"), "name")
        .groupBy("task")
        .agg(count("name"))
    )
    assert max(size for _, size in rows_of(partition_sizes_df)) < 5_400


def test_results_match_with_broadcast_disabled(spark, posts, model, set_conf):
    rows = [(n, datetime(2024, 1, 1 + n), *EXAMPLES[n % 4]) for n in range(25)]
    examples_df = create_df(spark, rows, EXAMPLE_COLUMNS)

    def run_queries():
        yield terms.distinctive_terms(with_tokens(posts, []))
        yield adaptation.estimate_class_shares(posts, model, "airline", n_iterations=3)
        yield validation.backtest_by_week(examples_df, Settings())

    expected = list(map(rows_of, run_queries()))
    set_conf(joins.BROADCAST_LIMIT_SETTING, "0")
    for result_df, expected_rows in zip(run_queries(), expected):
        assert expected_rows
        assert_same_rows(result_df, expected_rows)


def test_validation_handles_empty_train_or_test_sets(spark):
    holdout_df = create_df(
        spark, [(5, datetime(2024, 1, 1), 4, ["great"])], EXAMPLE_COLUMNS
    )
    expected_folds = [(0, 0, 1, 0, None)] + [
        (fold, 1, 0, 0, None) for fold in range(1, 5)
    ]
    assert_same_rows(validation.cross_validate(holdout_df, Settings()), expected_folds)
    assert rows_of(validation.backtest_by_week(holdout_df, Settings())) == []
    tuning_df = validation.tune(holdout_df, smoothings=[0.1, 1.0], slot_counts=[8])
    assert_same_rows(
        tuning_df, [(0.1, 8, 1, 0, None, False), (1.0, 8, 1, 0, None, True)]
    )

    empty_df = create_df(spark, [], EXAMPLE_COLUMNS)
    assert_same_rows(
        validation.cross_validate(empty_df, Settings()),
        [(n, 0, 0, 0, None) for n in range(5)],
    )
    assert rows_of(validation.backtest_by_week(empty_df, Settings())) == []

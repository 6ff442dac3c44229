"""Tests that streaming jobs match their batch equivalents across micro-batches, late data, crashes and restarts.

All posts and submissions are synthetic.
"""

import logging
import shutil
from collections import Counter
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, window

from tests.compare import assert_same_rows, rows_of
from tests.samples import (
    EXAMPLE_COLUMNS,
    EXAMPLES,
    POST_HEADER,
    add_parquet_file,
    create_df,
    generate_random_posts,
    write_lines,
)
from tonegauge.operators import bursts, evaluation, summary
from tonegauge.operators.cleaning import clean_posts, timed_posts, with_event_time
from tonegauge.operators.joins import BROADCAST_LIMIT_SETTING, DEFAULT_BROADCAST_LIMIT
from tonegauge.operators.scoring import score_posts
from tonegauge.schemas import POSTS, SUBMISSIONS, TRAINING_POSTS
from tonegauge.sources.committed_table import CommittedTable
from tonegauge.sources.csv_files import CsvLayout
from tonegauge.sources.model_store import ModelStore, load_model, save_model
from tonegauge.sources.post_store import PostStore
from tonegauge.sources.request_log import RequestLog
from tonegauge.sources.summary_files import read_summary
from tonegauge.sources.summary_store import SummaryStore
from tonegauge.streaming import csv_folder, hashtags, posts, submissions, training
from tonegauge.streaming.runner import StreamRun

POST_BATCHES = [
    generate_random_posts(40, seed=1),
    generate_random_posts(40, seed=2),
    generate_random_posts(40, seed=1)[:20],
]
NINE = datetime(2024, 3, 13, 9, 59)
TEN = datetime(2024, 3, 13, 10, 0)
REQUEST_BATCHES = [
    [
        (2, TEN, "bad, delay"),
        (1, NINE, "great"),
        (2, TEN, "bad, delay"),
        (3, NINE, None),
    ],
    [(1, NINE, "great"), (3, NINE, None)],
    [(10**15, TEN, ""), (10**15 + 1, TEN, "great"), (2, TEN, "bad, delay")],
]


class Stream:
    """Test harness that runs a streaming job with its own input folder and checkpoint."""

    def __init__(self, spark, base_dir, job, *args):
        self.input = base_dir / "input"
        self._checkpoint = base_dir / "checkpoint"
        run_config = StreamRun(str(self._checkpoint), files_per_batch=1)
        self._start = lambda: job(spark, str(self.input), *args, run_config)

    def catch_up(self):
        self._start().awaitTermination()

    def forget_last_batch(self):
        """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
        latest_commit = max(
            self._checkpoint.glob("commits/[0-9]*"), key=lambda path: int(path.name)
        )
        latest_commit.unlink()
        latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)

    def run_with_a_crash(self, batches, schema):
        for rows in batches[:-1]:
            add_parquet_file(self.input, rows, schema)
        self.catch_up()
        self.forget_last_batch()
        add_parquet_file(self.input, batches[-1], schema)
        self.catch_up()


@pytest.fixture
def scored(spark, model):
    return score_posts(
        clean_posts(create_df(spark, sum(POST_BATCHES, []), POSTS)), model
    )


@pytest.fixture
def stream_posts(spark, model_path, tmp_path):
    def run(job, batches=POST_BATCHES):
        output_path = str(tmp_path / "output")
        Stream(spark, tmp_path, job, None, model_path, output_path).run_with_a_crash(
            batches, POSTS
        )
        return output_path

    return run


@pytest.fixture(params=[DEFAULT_BROADCAST_LIMIT, 0], ids=["broadcast", "joined"])
def any_model_size(request, set_conf):
    set_conf(BROADCAST_LIMIT_SETTING, str(request.param))


def test_scores_match_batch(spark, stream_posts, scored, any_model_size):
    assert_same_rows(
        posts.scores_table(spark, stream_posts(posts.stream_scores)).read(), scored
    )


def test_hourly_summary_cleans_up_intermediate_results(
    spark, stream_posts, scored, any_model_size, shared_folder
):
    paths_before = set(shared_folder.rglob("*"))
    summary_df = read_summary(spark, stream_posts(posts.stream_summary))
    assert set(shared_folder.rglob("*")) <= paths_before
    assert_same_rows(summary_df, summary.hourly_summary(scored))


def test_running_accuracy_matches_batch(spark, stream_posts, scored, any_model_size):
    agg_exprs = count("*").alias("n_posts"), F.sum("is_equal").alias("n_correct")
    expected_df = evaluation.running_accuracy(
        with_event_time(scored).groupBy("date").agg(*agg_exprs)
    )
    assert_same_rows(
        posts.accuracy_table(spark, stream_posts(posts.stream_accuracy)).read(),
        expected_df,
    )


def test_sliding_windows_match_batch(spark, stream_posts, scored, any_model_size):
    agg_exprs = (
        count("*"),
        count_if(col("sentiment_computed") == -1),
        avg("sentiment_computed"),
    )
    windows = timed_posts(scored).groupBy(
        "airline", window("tweet_timestamp", "1 hour", "15 minutes")["start"]
    )
    assert_same_rows(
        posts.read_windows(spark, stream_posts(posts.stream_windows)),
        windows.agg(*agg_exprs),
    )


def test_bursts_match_batch(spark, stream_posts, scored):
    expected_df = bursts.find_bursts(
        bursts.merge_spans(bursts.build_hashtag_spans(timed_posts(scored)))
    )
    assert_same_rows(
        hashtags.read_bursts(spark, stream_posts(hashtags.stream_bursts)), expected_df
    )


def test_late_post_merges_bursts_at_thirty_minute_gap_boundary(spark, stream_posts):
    def make_posts(*times):
        return [
            (1, "negative", "-1", "A", "bad #late", f"3/1/24 {time}") for time in times
        ]

    output_path = stream_posts(
        hashtags.stream_bursts,
        [make_posts("8:50", "9:00", "10:00", "10:31"), make_posts("9:30"), []],
    )
    merged_burst = (
        "#late",
        datetime(2024, 3, 1, 8, 50),
        datetime(2024, 3, 1, 10),
        4,
        -1.0,
    )
    assert rows_of(hashtags.read_bursts(spark, output_path)) == [merged_burst]


def test_training_saves_a_version_for_each_batch_with_examples(
    spark, model, stop_words_path, tmp_path
):
    rows = [
        (1, str(label), NINE, "author", " ".join(tokens)) for label, tokens in EXAMPLES
    ]
    invalid_rows = [(1, "positive", NINE, "author", "great")]
    output_path = str(tmp_path / "model")
    stream = Stream(
        spark, tmp_path, training.stream_training, stop_words_path, output_path
    )
    stream.run_with_a_crash(
        [invalid_rows, rows[:2], rows[2:], invalid_rows], TRAINING_POSTS
    )
    assert_same_rows(load_model(spark, output_path).table(), model.table())
    assert ModelStore(spark, output_path).head().number == 2


def test_watch_folder_stores_or_rejects_rows_exactly_once(spark, model_path, tmp_path):
    output_path = str(tmp_path / "output")
    stream = Stream(
        spark, tmp_path, csv_folder.watch_folder, None, model_path, output_path
    )
    valid_line = "1,positive,1,A,great,3/1/24 9:00"
    write_lines(
        stream.input / "file_id=1/a.csv",
        POST_HEADER,
        valid_line,
        valid_line,
        "",
        "2,positive",
    )
    stream.catch_up()
    stream.forget_last_batch()
    write_lines(stream.input / "file_id=2/a.csv", POST_HEADER, "junk", "\t")
    write_lines(stream.input / "file_id=3/a.csv", POST_HEADER)
    stream.catch_up()
    assert rows_of(csv_folder.counts_by_file(spark, output_path)) == [
        (1, 2, 1, 2),
        (2, 0, 2, 0),
    ]
    reasons_df = (
        csv_folder.rejected_table(spark, output_path).read().select("file_id", "reason")
    )
    assert rows_of(reasons_df) == [(1, "incomplete"), *[(2, "unknown_label")] * 2]


def test_watch_folder_maps_columns_by_header(spark, model_path, tmp_path):
    output_path = str(tmp_path / "output")
    layout = CsvLayout(by_header=True, windows_line_ends=True)
    stream = Stream(
        spark,
        tmp_path,
        partial(csv_folder.watch_folder, layout=layout),
        None,
        model_path,
        output_path,
    )
    header = "text,tweet_id,airline,sentiment,tweet_created,airline_sentiment\r"
    write_lines(
        stream.input / "file_id=1/a [1].csv",
        header,
        "great,1,A,1,3/1/24 9:00,positive\r",
        "\r",
    )
    write_lines(stream.input / "file_id=2/empty.csv", header)
    stream.catch_up()
    write_lines(stream.input / "file_id=3/lacking.csv", "text", "great")
    with pytest.raises(StreamingQueryException, match="lacks tweet_id"):
        stream.catch_up()
    assert rows_of(csv_folder.counts_by_file(spark, output_path)) == [(1, 1, 0, 1)]


def test_running_stream_ingests_new_files_before_and_after_checkpoint_reset(
    spark, model_path, tmp_path
):
    output_path = str(tmp_path / "output")
    line = "1,positive,1,A,great,3/1/24 9:00"
    for run_number in (1, 2):
        input_dir = tmp_path / f"input-{run_number}"
        run_config = StreamRun(str(tmp_path / "checkpoint"), "100 milliseconds")
        input_dir.mkdir()
        query = csv_folder.watch_folder(
            spark, str(input_dir), None, model_path, output_path, run_config
        )
        try:
            Path(write_lines(tmp_path / "upload.csv", POST_HEADER, line)).rename(
                input_dir / "posts.csv"
            )
            query.processAllAvailable()
        finally:
            query.stop()
        assert csv_folder.scored_table(spark, output_path).read().count() == run_number
        shutil.rmtree(run_config.checkpoint_path)


def test_requests_are_counted_exactly_once(spark, model_path, tmp_path):
    requests_path = str(tmp_path / "requests")
    output_path = str(tmp_path / "output")
    stream = Stream(
        spark,
        tmp_path,
        submissions.count_requests,
        None,
        model_path,
        requests_path,
        output_path,
    )
    stream.run_with_a_crash(REQUEST_BATCHES, SUBMISSIONS)
    assert_same_rows(
        submissions.counts_table(spark, output_path).read(),
        [(datetime(2024, 3, 13, 9), 2, 1, 0, 0, 1), (TEN, 3, 0, 2, 0, 1)],
    )


def test_ingestion_is_independent_of_batch_boundaries(spark, model_path, tmp_path):
    def ingest(name, batches):
        requests_path = str(tmp_path / name / "requests")
        posts_path = str(tmp_path / name / "posts")
        (tmp_path / name).mkdir()
        stream = Stream(
            spark,
            tmp_path / name,
            submissions.ingest,
            None,
            model_path,
            requests_path,
            posts_path,
        )
        stream.run_with_a_crash(batches, SUBMISSIONS)
        return (
            PostStore(spark, posts_path).read(),
            RequestLog(spark, requests_path).read(),
        )

    posts_df, request_log_df = ingest("apart", REQUEST_BATCHES)
    assert_same_rows(
        posts_df.select(
            "seq", "airline_sentiment", "sentiment", "airline", "text", "tweet_created"
        ),
        [
            (1, "positive", "1", "American", "great", "1/1/00 00:02"),
            (2, "negative", "-1", "American", "bad. delay", "1/1/00 00:04"),
            (10**15, "negative", "-1", "American", "", "1/1/00 00:06"),
            (10**15 + 1, "positive", "1", "American", "great", "1/1/00 00:08"),
        ],
    )
    assert dict(rows_of(request_log_df.where("seq < 9").select("seq", "polarity"))) == {
        1: 1,
        2: -1,
        3: None,
    }
    assert_same_rows(ingest("together", [sum(REQUEST_BATCHES, []), []])[0], posts_df)


def test_live_summary_recovers_from_commit_failure_in_each_table(
    spark, model, model_path, tmp_path, monkeypatch, caplog
):
    paths = [str(tmp_path / name) for name in ("requests", "posts", "summary")]
    post_store = PostStore(spark, paths[1])
    post_store.append(
        create_df(
            spark,
            [*POST_BATCHES[0], (None, None, None, None, None, "3/4/24 23:57")],
            POSTS,
        )
    )
    stream = Stream(spark, tmp_path, submissions.live_summary, None, model_path, *paths)
    for rows in REQUEST_BATCHES:
        add_parquet_file(stream.input, rows, SUBMISSIONS)

    original_commit = CommittedTable._commit
    attempts = Counter()

    def fail_first_commit(table, *args):
        attempts[type(table)] += 1
        if attempts[type(table)] == 1:
            raise OSError("disk lost")
        original_commit(table, *args)

    monkeypatch.setattr(CommittedTable, "_commit", fail_first_commit)
    with caplog.at_level(logging.INFO, "tonegauge"):
        for _ in paths:
            with pytest.raises((StreamingQueryException, OSError), match="disk lost"):
                stream.catch_up()
        stream.catch_up()

    timestamps_df = post_store.read().where("seq IS NOT NULL").select("tweet_created")
    assert rows_of(timestamps_df) == [
        ("3/4/24 23:59",),
        ("3/5/24 00:01",),
        ("3/5/24 00:03",),
        ("3/5/24 00:05",),
    ]
    scored_df = score_posts(clean_posts(post_store.read()), model)
    assert_same_rows(
        read_summary(spark, f"{paths[2]}/published"), summary.hourly_summary(scored_df)
    )
    assert (
        "Batch 0 failed" in caplog.text
        and f"{scored_df.count()} posts, accuracy" in caplog.text
    )


def test_summary_is_rebuilt_when_the_model_changes(spark, model, tmp_path):
    post_store = PostStore(spark, str(tmp_path / "posts"))
    summary_store = SummaryStore(spark, str(tmp_path / "summary"))
    post_store.append(
        create_df(spark, [(1, "positive", "1", "A", "great", "3/1/24 9:00")], POSTS)
    )
    for current_model, expected in (
        (model, 1.0),
        (model.with_stop_words(["great"]), -1.0),
    ):
        submissions.refresh_summary(post_store, current_model, summary_store)
        summary_df = read_summary(spark, summary_store.csv_path).select(
            "count", "average_sentiment_computed"
        )
        assert rows_of(summary_df) == [(1, expected)]


def test_running_stream_reloads_newly_saved_model(spark, model, tmp_path):
    live_model_path, requests_path, posts_path, summary_path = (
        str(tmp_path / name) for name in ("model", "requests", "posts", "summary")
    )
    save_model(model, live_model_path)
    add_parquet_file(
        tmp_path / "input", [(1, NINE, "great"), (2, NINE, "bad")], SUBMISSIONS
    )
    add_parquet_file(
        tmp_path / "upload", [(1, NINE, "great"), (3, TEN, "great")], SUBMISSIONS
    )
    run_config = StreamRun(str(tmp_path / "checkpoint"), "100 milliseconds")
    query = submissions.live_summary(
        spark,
        str(tmp_path / "input"),
        None,
        live_model_path,
        requests_path,
        posts_path,
        summary_path,
        run_config,
        True,
    )
    try:
        query.processAllAvailable()
        ModelStore(spark, live_model_path).save(
            model.extended(create_df(spark, [(0, ["great"] * 9)], EXAMPLE_COLUMNS))
        )
        (tmp_path / "upload/0000.parquet").rename(tmp_path / "input/later.parquet")
        while RequestLog(spark, requests_path).head().number < 2:
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    labelled_df = (
        PostStore(spark, posts_path)
        .read()
        .select("seq", "sentiment", "model_version", "tweet_created")
    )
    assert rows_of(labelled_df) == [
        (1, "1", 1, "1/1/00 00:02"),
        (2, "-1", 1, "1/1/00 00:04"),
        (3, "-1", 2, "1/1/00 00:06"),
    ]
    label_ages_df = submissions.summary_with_label_ages(
        spark, posts_path, None, live_model_path, summary_path
    )
    assert rows_of(label_ages_df) == [
        ("2000-01-01", 0, 3, -0.33, -1.0, 0.67, 0.45, 2, 1, 1)
    ]

"""End-to-end tests for the batch jobs. All posts are synthetic."""

import gzip
import json
import logging
from pathlib import Path

import pytest

from tests.compare import assert_same_rows, rows_of
from tests.samples import POST_HEADER, TRAINING_HEADER, add_parquet_file, write_lines
from tonegauge import cli, schemas
from tonegauge.jobs import labelling, loading, reports, training
from tonegauge.operators.naive_bayes import NoExamplesError
from tonegauge.sources.csv_files import CsvLayout, read_csv
from tonegauge.sources.model_store import ModelStore, load_model, save_model
from tonegauge.sources.post_store import PostStore
from tonegauge.sources.summary_files import read_summary

INITIAL_TRAINING_LINES = [
    '1,4,t,a,"love, the great \nflight"',
    "2, 4,t,a,great crew",
    "3,4.0,t,a,bad",
    "4,0,t,,bad",
]
INCREMENTAL_TRAINING_LINES = [
    "5,0,t,a,hate delay delay",
    "5,0,t,a,bad flight",
    "x,0,t,a,lost my bag",
    "7,0,t,a,the",
]
POST_LINES = [
    "1,positive,1,A,great crew,3/1/24 10:05",
    "2,negative,-1,A,bad delay,3/1/24 9:10",
    "3,neutral,0,A,lost bag,3/1/24 9:20",
    "4,negative,n/a,A,bad,junk",
    '5,other,1.5,"A, B"," so \\"great\\" \ncrew ",3/1/24 9:30',
    "6,negative,-1,,bad,3/1/24 9:40",
]
SUMMARY_LINES = [
    ",".join(schemas.HOURLY_SUMMARY.names),
    ",,1,,-1.0,,",
    "2024-03-01,9,2,-0.5,-1.0,0.5,0.25",
    "2024-03-01,10,1,1.0,1.0,0.0,0.0",
]


@pytest.fixture
def inputs(tmp_path, stop_words_path, model_path):
    """Write sample posts and return the posts, stop-word and model paths that the scoring jobs take."""
    write_lines(tmp_path / "posts/first.csv", POST_HEADER, *POST_LINES)
    return str(tmp_path / "posts"), stop_words_path, model_path


def read_single_file(directory: Path) -> str:
    [path] = directory.glob("[!.]*")
    return path.read_text()


def test_incremental_training_processes_each_file_once(
    spark, model, stop_words_path, tmp_path
):
    input_dir = str(tmp_path / "in")
    model_dir = str(tmp_path / "model")
    write_lines(tmp_path / "in/first.csv", TRAINING_HEADER, *INITIAL_TRAINING_LINES)
    training.train(spark, input_dir, stop_words_path, model_dir)
    with pytest.raises(FileExistsError):
        training.train(spark, input_dir, stop_words_path, model_dir)

    write_lines(tmp_path / "in/later.csv", TRAINING_HEADER, *INCREMENTAL_TRAINING_LINES)
    training.update_model(spark, input_dir, model_dir)
    training.update_model(spark, input_dir, model_dir)
    assert_same_rows(load_model(spark, model_dir).table(), model.table())
    assert ModelStore(spark, model_dir).head().number == 2


def test_trains_and_labels_with_custom_layout_and_default_stop_words(spark, tmp_path):
    examples_path = write_lines(
        tmp_path / "in.csv", "text,sentiment", "very nice,4", "awful,0", "they were,0"
    )
    training.train(
        spark,
        examples_path,
        None,
        str(tmp_path / "model"),
        layout=CsvLayout("text, sentiment"),
    )
    assert [
        stats.n_tokens for stats in load_model(spark, str(tmp_path / "model")).classes
    ] == [1, 1]
    texts_path = write_lines(tmp_path / "texts.csv", "text", "nice")
    labelling.label_files(
        spark,
        texts_path,
        None,
        str(tmp_path / "model"),
        str(tmp_path / "out"),
        CsvLayout("text"),
    )
    [part_file] = (tmp_path / "out").glob("part-*")
    assert part_file.read_text() == '"text","sentiment"\n"nice","1"\n'


def test_training_without_examples_saves_nothing(spark, stop_words_path, tmp_path):
    path = write_lines(tmp_path / "in.csv", TRAINING_HEADER, "7,0,t,a,the")
    with pytest.raises(NoExamplesError):
        training.train(spark, path, stop_words_path, str(tmp_path / "model"))
    assert not (tmp_path / "model").exists()


def test_report_overwrites_summary_with_single_sorted_file(spark, inputs, tmp_path):
    for _ in range(2):
        assert reports.hourly_report(spark, *inputs, str(tmp_path / "summary")) == 0.5
        assert read_single_file(tmp_path / "summary").splitlines() == SUMMARY_LINES


def test_report_overwrites_externally_written_summary(spark, inputs, tmp_path):
    write_lines(
        tmp_path / "summary/part-00000-other.csv",
        SUMMARY_LINES[0],
        "2020-01-01,1,1,1.0,1.0,0.0,0.0",
    )
    reports.hourly_report(spark, *inputs, str(tmp_path / "summary"))
    assert read_single_file(tmp_path / "summary").splitlines() == SUMMARY_LINES


def test_report_by_header_matches_report_by_position(spark, inputs, tmp_path):
    records = [line.split(",") for line in (POST_HEADER.upper(), *POST_LINES[:4])]
    reordered_path = write_lines(
        tmp_path / "swapped.csv",
        *(",".join(reversed(fields)) + "\r" for fields in records),
    )
    layout = CsvLayout(by_header=True, windows_line_ends=True)
    assert (
        reports.hourly_report(
            spark, reordered_path, *inputs[1:], str(tmp_path / "summary"), layout
        )
        == 0.5
    )
    assert read_single_file(tmp_path / "summary").splitlines() == SUMMARY_LINES


@pytest.mark.parametrize(
    "job",
    [
        reports.hourly_report,
        reports.profile_json,
        reports.merge_delivery,
        labelling.label_files,
        labelling.validate,
    ],
)
def test_missing_header_column_fails_job_before_writing(spark, inputs, tmp_path, job):
    write_lines(
        tmp_path / "posts/second.csv",
        POST_HEADER.replace(",text,", ",body,"),
        POST_LINES[0],
    )
    with pytest.raises(ValueError, match="second.csv lacks text"):
        job(spark, *inputs, str(tmp_path / "output"), CsvLayout(by_header=True))
    with pytest.raises(ValueError, match="second.csv lacks text"):
        loading.load_by_header(spark, inputs[0], str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


def test_report_rejects_output_dir_with_unrelated_data_before_scoring(
    spark, inputs, tmp_path, monkeypatch
):
    monkeypatch.delattr(reports, "score_posts")
    with pytest.raises(FileExistsError):
        reports.hourly_report(spark, *inputs, inputs[0])
    assert (tmp_path / "posts/first.csv").exists()


def test_profile_is_single_json_array_sorted_by_hour(spark, inputs, tmp_path):
    reports.profile_json(spark, *inputs, str(tmp_path / "json"))
    profile = json.loads(read_single_file(tmp_path / "json"))
    assert profile[0] == {"average_sentiment_computed": -1.0}
    assert [entry.get("hour") for entry in profile] == [None, 9, 10]


def test_summary_json_reads_only_the_stored_summary(spark, tmp_path):
    summary_dir = str(tmp_path / "summary")
    output_dir = str(tmp_path / "json")
    with pytest.raises(FileNotFoundError):
        reports.summary_json(spark, summary_dir, output_dir)
    write_lines(
        tmp_path / "summary/part-0.csv",
        SUMMARY_LINES[0],
        SUMMARY_LINES[2],
        SUMMARY_LINES[1],
    )
    reports.summary_json(spark, summary_dir, output_dir)
    assert read_single_file(tmp_path / "json") == (
        '[{"count":1,"average_sentiment_computed":-1.0},'
        '{"date":"2024-03-01","hour":9,"count":2,"average_sentiment":-0.5,"average_sentiment_computed":-1.0,'
        '"abs_difference":0.5,"squared_difference":0.25}]\n'
    )


def test_merge_processes_only_new_files(spark, inputs, tmp_path):
    def run_merge():
        merged_df = reports.merge_delivery(spark, *inputs, str(tmp_path / "store"))
        return merged_df.select(
            "hour", "count", "average_sentiment", "n_added", "outcome"
        )

    run_merge()
    late_lines = ["7,negative,-1,A,bad,3/1/24 9:59", "8,positive,1,A,great,1/1/20 3:00"]
    write_lines(tmp_path / "posts/late.csv", POST_HEADER, *late_lines)
    expected = [
        (None, 1, None, 0, "unchanged"),
        (3, 1, 1.0, 1, "inserted"),
        (9, 3, -0.67, 1, "updated"),
        (10, 1, 1.0, 0, "unchanged"),
    ]
    assert_same_rows(run_merge(), expected)
    published = read_single_file(tmp_path / "store/published")
    assert_same_rows(run_merge(), [(*row[:3], 0, "unchanged") for row in expected])
    assert read_single_file(tmp_path / "store/published") == published


def test_labelling_changes_only_the_sentiment_column(spark, inputs, tmp_path):
    output_dir = str(tmp_path / "labelled")
    labelling.label_files(spark, *inputs, output_dir)
    with pytest.raises(FileExistsError):
        labelling.label_files(spark, *inputs, output_dir)
    rows = rows_of(read_csv(spark, output_dir, schemas.POSTS, multiline=True))
    assert [row[2] for row in rows] == ["1", "-1", "-1", "-1", "1"]
    assert rows[4] == (5, "other", "1", "A, B", ' so "great" \ncrew ', "3/1/24 9:30")


def test_validation_appends_output_and_returns_only_current_run(
    spark, inputs, tmp_path
):
    for _ in range(2):
        result_df, accuracy_pct = labelling.validate(
            spark, *inputs, str(tmp_path / "evaluation")
        )
        assert (result_df.count(), accuracy_pct) == (5, 40.0)
    contents = [
        gzip.decompress(path.read_bytes()).decode()
        for path in (tmp_path / "evaluation").glob("*.gz")
    ]
    assert [content.splitlines()[0] for content in contents] == [
        "Actual\tPredicted\tText"
    ] * 2
    assert all("1.0\t1.0\tgreat crew" in content for content in contents)


def test_submissions_with_null_text_are_rejected_and_logged(
    spark, model_path, tmp_path, caplog
):
    requests = [(1, None, "I love Spark!"), (2, None, None), (3, None, "")]
    add_parquet_file(tmp_path / "in", requests * 2, schemas.SUBMISSIONS)
    with caplog.at_level(logging.INFO, "tonegauge"):
        scored_df = labelling.score_submissions(
            spark, str(tmp_path / "in"), None, model_path, str(tmp_path / "rejected")
        )
    assert rows_of(spark.read.parquet(str(tmp_path / "rejected"))) == [(2, None)]
    assert rows_of(scored_df) == [(1, 1, "positive"), (3, -1, "negative")]
    assert "Rejected 1 requests" in caplog.text


def test_rescoring_updates_predictions_table_and_summary(
    spark, model_path, stop_words_path, tmp_path
):
    posts = [
        (1, "positive", "1", "A", text, "3/1/24 9:00")
        for text in ("great", "delay", "delay")
    ]
    add_parquet_file(tmp_path / "in", posts, schemas.POSTS)
    scored_dir = str(tmp_path / "scored")
    positive_model_dir = str(tmp_path / "cheerful")
    labelling.score_table(spark, str(tmp_path / "in"), None, model_path, scored_dir)
    examples_path = write_lines(
        tmp_path / "examples.csv", TRAINING_HEADER, *INITIAL_TRAINING_LINES
    )
    training.train(spark, examples_path, stop_words_path, positive_model_dir)

    changed_df = labelling.rescore(
        spark, scored_dir, None, positive_model_dir, str(tmp_path / "store")
    )
    assert rows_of(changed_df) == [(1, "delay", "3/1/24 9:00", 1, -1, 1, 1)] * 2
    assert (
        rows_of(
            labelling.get_predictions_table(spark, scored_dir).read().select("is_equal")
        )
        == [(1,)] * 3
    )
    summary = read_summary(spark, str(tmp_path / "store/published"))
    assert rows_of(summary) == [("2024-03-01", 9, 3, 1.0, 1.0, 0.0, 0.0)]


def test_candidate_is_promoted_only_if_more_accurate(
    spark, model, stop_words_path, tmp_path
):
    live_dir = str(tmp_path / "live")
    candidate_dir = str(tmp_path / "cheerful")
    save_model(model, live_dir, files=["seen by the old model"])
    examples_path = write_lines(
        tmp_path / "examples.csv", TRAINING_HEADER, *INITIAL_TRAINING_LINES
    )
    training.train(spark, examples_path, stop_words_path, candidate_dir)

    def add_posts_and_run_promotion(*labels):
        posts = [(1, "neutral", label, "A", "delay", "3/1/24 9:00") for label in labels]
        add_parquet_file(tmp_path / "posts", posts, schemas.POSTS)
        return rows_of(
            training.promote_model(
                spark, str(tmp_path / "posts"), live_dir, candidate_dir
            )
        )

    assert add_posts_and_run_promotion("1", "-1", "n/a") == [(3, 1, 1, 1, 1, False)]
    assert load_model(spark, live_dir).version == 1
    assert add_posts_and_run_promotion("1") == [(4, 1, 2, 2, 1, True)]
    assert_same_rows(
        load_model(spark, live_dir).table(), load_model(spark, candidate_dir).table()
    )
    assert rows_of(ModelStore(spark, live_dir).loaded_files()) == rows_of(
        ModelStore(spark, candidate_dir).loaded_files()
    )
    with pytest.raises(FileNotFoundError):
        training.promote_model(
            spark, str(tmp_path / "posts"), live_dir, str(tmp_path / "absent")
        )


def test_registering_external_table_is_idempotent_and_copies_no_data(
    spark, inputs, tmp_path
):
    store_dir = tmp_path / "store"
    add_parquet_file(
        tmp_path / "table", [(-1, "", None, "A", "old", "")], schemas.POSTS
    )
    for _ in range(2):
        loading.adopt_posts(spark, str(tmp_path / "table"), str(store_dir))
    assert not list(store_dir.rglob("*.parquet"))
    loading.append_posts(spark, inputs[0], str(store_dir))
    assert [row[0] for row in rows_of(PostStore(spark, str(store_dir)).read())] == [
        -1,
        1,
        2,
        3,
        4,
        5,
        6,
    ]


def test_each_input_file_is_appended_once(spark, inputs, tmp_path):
    store_dir = str(tmp_path / "store")
    loading.append_posts(spark, inputs[0], store_dir)
    write_lines(tmp_path / "posts/second.csv", POST_HEADER, POST_LINES[0])
    loading.append_posts(spark, inputs[0], store_dir)
    loading.append_posts(spark, inputs[0], store_dir)
    assert [row[0] for row in rows_of(PostStore(spark, store_dir).read())] == [
        1,
        1,
        2,
        3,
        4,
        5,
        6,
    ]


def test_audit_quarantines_dropped_rows_unchanged(spark, tmp_path):
    posts = [
        (1, None, "", "A", "a", "x"),
        (2, "neutral", "0", "A", "", "x"),
        (3, "neutral", "0", "A", "a", "x"),
    ]
    add_parquet_file(tmp_path / "in", posts, schemas.POSTS)
    counts = loading.audit_posts(spark, str(tmp_path / "in"), str(tmp_path / "dropped"))
    assert [row[1] for row in rows_of(counts)] == [
        "incomplete",
        "kept_no_time",
        "unknown_label",
    ]
    dropped_df = spark.read.parquet(str(tmp_path / "dropped"))
    assert rows_of(dropped_df) == [
        (*posts[0], "unknown_label"),
        (*posts[1], "incomplete"),
    ]


def test_cli_runs_jobs_streams_and_queries(spark, inputs, data_root, tmp_path, capsys):
    input_dir, _, model_path = inputs
    scoring_args = ["--input", input_dir, "--model", model_path, "--output"]
    assert (
        cli.main(
            ["hourly-report", *scoring_args, str(tmp_path / "summary"), "--by-header"]
        )
        == 0
    )
    assert read_single_file(tmp_path / "summary").splitlines() == SUMMARY_LINES
    assert cli.main(["label-files", *scoring_args, input_dir]) == 1
    assert (
        cli.main(
            [
                "watch-folder",
                *scoring_args,
                str(tmp_path / "out"),
                "--checkpoint",
                str(tmp_path / "c"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out/scored")).count() == 4
    assert cli.main(["query", "valid_timestamp", "--data", f"{data_root}/sf0.001"]) == 0
    assert "is_valid" in capsys.readouterr().out

"""Tests for committed tables and the shared workspace."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tests.compare import assert_same_rows, rows_of
from tests.samples import create_df
from tonegauge import workspace
from tonegauge.schemas import HOURLY_SUMMARY, INT, schema
from tonegauge.sources import committed_table
from tonegauge.sources.committed_table import CommittedTable, KeyedTable, InputOffset
from tonegauge.sources.summary_files import read_summary, write_summary

KEY_VALUE_SCHEMA = schema(key=INT, value=INT)


def test_failed_append_leaves_table_unchanged(spark, tmp_path):
    table = CommittedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert rows_of(table.read()) == []
    table.append(
        create_df(spark, [(1, 1)], KEY_VALUE_SCHEMA),
        InputOffset("stream", 0),
        files=["a"],
    )
    failing_df = spark.range(4).select(
        when(col("id") == 3, raise_error("lost")).alias("key")
    )
    with pytest.raises(Exception, match="lost"):
        table.append(failing_df, InputOffset("stream", 1), files=["b"])
    assert rows_of(table.read()) == [(1, 1)]
    assert table.contains(InputOffset("stream", 0)) and not table.contains(
        InputOffset("stream", 1)
    )
    assert table.new_files(["a", "b"]) == ["b"]


def test_replace_preserves_input_history_and_earlier_snapshots(spark, tmp_path):
    table = CommittedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.append(
        create_df(spark, [(1, 1)], KEY_VALUE_SCHEMA),
        InputOffset("stream", 4),
        files=["a"],
        colour="red",
    )
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", lit(2)), files=["b"])
    assert (rows_of(snapshot_df), rows_of(table.read())) == ([(1, 1)], [(1, 2)])
    assert table.new_files(["a", "b", "c"]) == ["c"]
    assert table.contains(InputOffset("stream", 4)) and table.head().properties == {
        "colour": "red"
    }


def test_start_over_resets_input_history(spark, tmp_path):
    table = CommittedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.append(
        create_df(spark, [(1, 1)], KEY_VALUE_SCHEMA),
        InputOffset("stream", 4),
        files=["a"],
        colour="red",
    )
    table.start_over(create_df(spark, [(2, 2)], KEY_VALUE_SCHEMA))
    assert rows_of(table.read()) == [(2, 2)]
    assert table.new_files(["a"]) == ["a"]
    assert (
        not table.contains(InputOffset("stream", 4)) and table.head().properties == {}
    )


def test_downstream_table_processes_each_append_exactly_once(spark, tmp_path):
    upstream, downstream = (
        CommittedTable(spark, str(tmp_path / name), KEY_VALUE_SCHEMA)
        for name in ("up", "down")
    )
    assert downstream.pending_from(upstream) is None
    for key in (1, 2):
        upstream.append(create_df(spark, [(key, 0)], KEY_VALUE_SCHEMA))
        downstream.append(*downstream.pending_from(upstream))
    assert downstream.pending_from(upstream) is None
    assert rows_of(downstream.read()) == [(1, 0), (2, 0)]


def test_small_commits_are_compacted_into_segments(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(committed_table, "_MERGE_COUNT", 3)
    for version in range(1, 14):
        CommittedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).append(
            create_df(spark, [(version, 0)], KEY_VALUE_SCHEMA),
            files=[f"file {version}"],
        )
    table = CommittedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for segments in (table.head().segments, table.head().ledger):
        assert [segment[:2] for segment in segments] == [(1, 9), (10, 12), (13, 13)]
    assert_same_rows(
        table.read(with_commit=True),
        [(version, 0, version) for version in range(1, 14)],
    )
    assert_same_rows(
        table.read(after=7, through=11), [(version, 0) for version in range(8, 12)]
    )
    assert table.new_files(["file 1", "file 11", "file 13", "file 14"]) == ["file 14"]
    assert spark.read.parquet(str(tmp_path)).count() == 13


def test_keyed_table_is_the_same_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_every=2)
    expected = {}
    for changes in [{1: 1, 2: 2}, {2: None, 3: 3}, {1: 5, 3: None}, {2: 7}, {}]:
        table.upsert(
            create_df(spark, changes.items(), KEY_VALUE_SCHEMA).withColumn(
                "removed", col("value").isNull()
            )
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert rows_of(table.read()) == sorted(expected.items())
    assert table.changes.head().first_live_commit == 5


def test_failed_refresh_preserves_previous_summary(spark, tmp_path):
    rows = [("2024-03-01", 9, 1, 1.0, 1.0, 0.0, 0.0)]
    write_summary(create_df(spark, [], HOURLY_SUMMARY), str(tmp_path))
    assert rows_of(read_summary(spark, str(tmp_path))) == []
    write_summary(create_df(spark, rows, HOURLY_SUMMARY), str(tmp_path))
    failing_df = read_summary(spark, str(tmp_path)).withColumn(
        "count", raise_error("lost").cast("bigint")
    )
    with pytest.raises(Exception, match="lost"):
        write_summary(failing_df, str(tmp_path))
    assert rows_of(read_summary(spark, str(tmp_path))) == rows
    assert [path.name for path in tmp_path.glob("[!.]*")] == ["summary.csv"]


def test_intermediate_results_are_written_to_configured_folder(spark, shared_folder):
    for materialize, pattern in (
        (workspace.checkpoint, "*/rdd-*"),
        (workspace.spill, "*/scratch-*/rows"),
    ):
        paths_before = set(shared_folder.glob(pattern))
        materialized_df = materialize(spark.range(3))
        assert len(set(shared_folder.glob(pattern)) - paths_before) == 1
        assert materialized_df.count() == 3


def test_scratch_scope_cleans_up_only_its_own_intermediate_results(
    spark, shared_folder
):
    unscoped_df = workspace.spill(spark.range(3))
    paths_before = set(shared_folder.rglob("*"))
    with workspace.scratch_scope(spark):
        assert workspace.checkpoint(workspace.spill(unscoped_df)).count() == 3
    assert set(shared_folder.rglob("*")) <= paths_before and unscoped_df.count() == 3


def test_cluster_does_not_fall_back_to_local_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.get_shared_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )

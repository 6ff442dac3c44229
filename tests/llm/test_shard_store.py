from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, raise_error

from tests.llm.corpus import create_df
from tonegauge.llm.shard_store import append_shards, read_shards, write_shards
from tonegauge.llm.sharding import shard_for_key

COLUMNS = "doc_id long, text string"
ROWS = [
    *((i, f"text {i}") for i in range(600)),
    *[(7, "repeated")] * 300,
    (None, "no id"),
    (None, None),
]


def snapshot_parquet_files(directory):
    return {file: file.read_bytes() for file in directory.rglob("*.parquet")}


def test_append_shards_matches_full_reshard_and_writes_only_moved_rows(spark, tmp_path):
    df = create_df(spark, ROWS, COLUMNS).withColumns(
        {name: lit("mine") for name in ("row", "key", "a.b", "SHARD")}
    )
    table_dir = tmp_path / "table"
    write_shards(df, str(table_dir), 3)
    initial_files = snapshot_parquet_files(table_dir)
    for n_shards in (3, 4, 4, 7):
        append_shards(spark, str(table_dir), n_shards)
        expected_df = df.withColumn("shard", shard_for_key("doc_id", n_shards))
        assert Counter(read_shards(spark, str(table_dir)).collect()) == Counter(
            expected_df.collect()
        )

    assert initial_files.items() <= snapshot_parquet_files(table_dir).items()
    n_written = spark.read.parquet(
        *map(str, snapshot_parquet_files(table_dir).keys() - initial_files.keys())
    ).count()
    assert (
        n_written
        == df.where(shard_for_key("doc_id", 4) >= 3).count()
        + df.where(shard_for_key("doc_id", 7) >= 4).count()
    )


def test_shard_filter_prunes_other_partitions(spark, tmp_path):
    df = create_df(spark, ROWS, COLUMNS)
    table_dir = tmp_path / "table"
    write_shards(df, str(table_dir), 2, key="text")
    append_shards(spark, str(table_dir), 3)
    # Corrupt the other shards so the query fails if it reads them.
    for file in table_dir.glob("*/shard=[02]/*.parquet"):
        file.write_bytes(b"not a table")
    assert (
        read_shards(spark, str(table_dir)).where("shard = 1").count()
        == df.where(shard_for_key("text", 3) == 1).count()
    )


def test_empty_table_preserves_columns_and_rejects_shrink_and_overwrite(
    spark, tmp_path
):
    path = str(tmp_path / "table")
    write_shards(create_df(spark, [], COLUMNS), path, 2)
    append_shards(spark, path, 3)
    stored_df = read_shards(spark, path)
    assert (
        stored_df.columns == ["doc_id", "text", "shard"] and stored_df.collect() == []
    )
    with pytest.raises(ValueError, match="Cannot go back"):
        append_shards(spark, path, 2)
    with pytest.raises(FileExistsError):
        write_shards(stored_df, path, 4)


def test_failed_write_does_not_create_table(spark, tmp_path):
    failing_df = spark.range(9).select(
        col("id").alias("doc_id"), raise_error("lost").cast("string").alias("text")
    )
    with pytest.raises(Exception, match="lost"):
        write_shards(failing_df, str(tmp_path / "table"), 2)
    with pytest.raises(FileNotFoundError):
        read_shards(spark, str(tmp_path / "table"))

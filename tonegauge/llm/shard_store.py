"""Sharded table storage with one directory per shard. Adding shards copies only the rows reassigned to them.

    corpus/of-0000000016/shard=0 ... shard=15     all rows from the initial write
    corpus/of-0000000020/shard=16 ... shard=19    the 20% of rows reassigned when four shards were appended

Each layer is committed with a single rename and is immutable, so failed jobs can be retried and concurrent readers
are unaffected. A reassigned row leaves a stale copy in its old file, which readers filter out: the shard count alone
determines which shard a key belongs to.
"""

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tonegauge.filesystem import Location
from tonegauge.llm.sharding import shard_for_key, sort_by_shard

_LAYER_PREFIX = "of-"
_LAYOUT_FILE = "_layout.json"


def write_shards(df: DataFrame, path: str, n_shards: int, key: str = "doc_id") -> None:
    """Write `df` as a new sharded table. A large shard is split across multiple tasks and files.

    Duplicate rows are preserved, null keys go to the same shard, and an existing `shard` column is replaced.
    """
    if key.lower() == "shard":
        raise ValueError("The key cannot be named shard")
    table_dir = Location(df.sparkSession, path)
    table_dir.require_absent("Sharded table")
    with table_dir.staged() as staging_dir:
        schema = _write_layer(df, _get_layer_path(staging_dir, n_shards), n_shards, key)
        (staging_dir / _LAYOUT_FILE).create_text(
            json.dumps({"key": key, "schema": schema.jsonValue()})
        )


def append_shards(spark: SparkSession, path: str, n_shards: int) -> None:
    """Increase a table's shard count to `n_shards`, shuffling and writing only the reassigned rows. Idempotent."""
    table_dir = Location(spark, path)
    key, _, shard_counts = _layout(table_dir)
    if n_shards < shard_counts[-1]:
        raise ValueError(f"Cannot go back from {shard_counts[-1]} to {n_shards} shards")
    if n_shards > shard_counts[-1]:
        reassigned_df = read_shards(spark, path).where(
            shard_for_key(key, n_shards) != col("shard")
        )
        with _get_layer_path(table_dir, n_shards).staged() as staging_dir:
            _write_layer(reassigned_df, staging_dir, n_shards, key)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the table's rows with their current `shard`. Filters on `shard` use partition pruning."""
    table_dir = Location(spark, path)
    key, schema, shard_counts = _layout(table_dir)
    *older_dfs, latest_df = (
        spark.read.schema(schema).parquet(_get_layer_path(table_dir, count).uri)
        for count in shard_counts
    )
    is_current = col("shard") == shard_for_key(key, shard_counts[-1])
    return reduce(
        DataFrame.union,
        (layer_df.where(is_current) for layer_df in older_dfs),
        latest_df,
    )


def _write_layer(
    df: DataFrame, layer_dir: Location, n_shards: int, key: str
) -> StructType:
    sharded_df = sort_by_shard(df.drop("shard"), n_shards, key).select("row.*", "shard")
    sharded_df.write.parquet(layer_dir.uri, partitionBy="shard")
    return sharded_df.schema


def _get_layer_path(table_dir: Location, n_shards: int) -> Location:
    return table_dir / f"{_LAYER_PREFIX}{n_shards:010}"


def _layout(table_dir: Location) -> tuple[str, StructType, list[int]]:
    """Return the table's shard key, its schema, and the shard count of each layer in ascending order."""
    (table_dir / _LAYOUT_FILE).require("Sharded table")
    metadata = json.loads((table_dir / _LAYOUT_FILE).read_text())
    shard_counts = sorted(
        int(name.removeprefix(_LAYER_PREFIX))
        for name in table_dir.names()
        if name.startswith(_LAYER_PREFIX)
    )
    return metadata["key"], StructType.fromJson(metadata["schema"]), shard_counts

"""Skew-aware joins that broadcast tables based on their measured size and otherwise salt hot keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tonegauge.operators.joins import fits_broadcast
from tonegauge.workspace import spill

# During a broadcast, the table is held in memory as collected rows, a hash table and serialised blocks.
_BROADCAST_OVERHEAD = 6
_ROWS_PER_SALT = 500
_MAX_SALTED_KEYS = 50_000


def can_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether `n_bytes` of raw data, plus overhead, fits within the session's broadcast limit."""
    return fits_broadcast(spark, _BROADCAST_OVERHEAD * n_bytes)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialised DataFrame if its measured size is within the limit."""
    return broadcast(df) if is_broadcastable(df) else df


def salted_join_with_counts(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join to a materialised table with one row per key and that key's `left` row count in `n_rows`.

    Falls back to a shuffle join if `right` is too large to broadcast. Hot keys are then salted by `spread_by`, so
    no task receives more rows of one key than an even share or 1/50,000 of all rows.
    """
    if is_broadcastable(right):
        return left.join(broadcast(right), keys, how)
    return _join_with_salts(left, right, right, keys, spread_by, how)


def salted_join(
    left: DataFrame, right: DataFrame, keys: list[str], spread_by: str
) -> DataFrame:
    """Inner join to a large table that may have multiple rows per key and has no precomputed counts.

    `left` is materialised and counted by key, and its hot keys are salted as in `salted_join_with_counts`.
    """
    left = spill(left)
    key_counts = left.groupBy(*keys).agg(count("*").alias("n_rows"))
    return _join_with_salts(left, right, key_counts, keys, spread_by, "inner")


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a DataFrame is small enough to broadcast. Triggers a Spark job to measure its size."""
    n_bytes = df.agg(F.sum(_estimate_size_bytes(struct("*"), df.schema))).first()[0]
    return can_broadcast(df.sparkSession, n_bytes or 0)


def _join_with_salts(
    left: DataFrame,
    right: DataFrame,
    key_counts: DataFrame,
    keys: list[str],
    spread_by: str,
    how: str,
) -> DataFrame:
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts_per_hot_key = least(
        ceil(col("n_rows") / _ROWS_PER_SALT), lit(4 * n_partitions)
    )
    hot_keys = (
        key_counts.where(col("n_rows") > _ROWS_PER_SALT)
        .orderBy(desc("n_rows"))
        .limit(_MAX_SALTED_KEYS)
    )
    salt_counts = broadcast(
        spill(hot_keys.select(*keys, salts_per_hot_key.alias("_n_salts")))
    )
    n_salts = coalesce("_n_salts", lit(1))
    salted_left = left.join(salt_counts, keys, "left").withColumn(
        "_salt", pmod(xxhash64(spread_by), n_salts)
    )
    replicated_right = right.join(salt_counts, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted_left.drop("_n_salts")
        .join(replicated_right.drop("_n_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    slot_bytes = lit(8).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            2 * slot_bytes,
        )
    if isinstance(data_type, ArrayType):
        return coalesce(
            aggregate(
                value,
                2 * slot_bytes,
                lambda acc, item: acc
                + _estimate_size_bytes(item, data_type.elementType),
            ),
            slot_bytes,
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return 2 * slot_bytes + zeroifnull(octet_length(value))
    return slot_bytes

"""Sharding by jump consistent hashing (Lamping and Veach, 2014). Uses only built-in Spark functions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tonegauge.llm.joins import broadcast_if_small
from tonegauge.workspace import spill

# The multiplier of the published algorithm's linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757
_UINT32_MODULUS = 1 << 32
# A key needs about ln(n_shards) jumps; the probability of exceeding this limit is below 1e-50.
_MAX_JUMPS = 128


def jump_hash(key: Column, n_shards: int) -> Column:
    """Return the shard for a 64-bit key, or null for a null key. Matches other implementations of the algorithm.

    Going from `n` to `n + 1` shards reassigns `1 / (n + 1)` of the keys, all to the new shard.
    """
    if not 0 < n_shards < 1 << 31:
        raise ValueError(f"Cannot make {n_shards} shards")

    def make_state(
        high: Column, low: Column, shard: Column, next_shard: Column
    ) -> Column:
        return struct(
            high.alias("high"),
            low.alias("low"),
            shard.alias("shard"),
            next_shard.alias("following"),
        )

    def jump(acc: Column, _: Column) -> Column:
        high, low = _next_lcg_state(acc["high"], acc["low"])
        next_shard = floor(
            (acc["following"] + 1) * (float(1 << 31) / (shiftright(high, 1) + 1))
        )
        return when(
            acc["following"] < n_shards,
            make_state(high, low, acc["following"], next_shard),
        ).otherwise(acc)

    key = key.cast("long")
    zero = lit(0).cast("long")
    initial_state = make_state(
        shiftrightunsigned(key, 32), _low_32_bits(key), zero, zero
    )
    jumps = sequence(lit(1), lit(min(n_shards, _MAX_JUMPS)))
    return when(
        key.isNotNull(),
        aggregate(jumps, initial_state, jump, lambda acc: acc["shard"].cast("int")),
    )


def shard_for_key(key: Column | str, n_shards: int) -> Column:
    """Return the shard for a key of any type by hashing its string form. All null keys map to the same shard."""
    key = col(key) if isinstance(key, str) else key
    return jump_hash(xxhash64(key.cast("string")), n_shards)


def assign_shards(df: DataFrame, n_shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's `shard` and its `slot`, a contiguous zero-based index within the shard, ordered by key.

    Rows with equal keys, including null, get the same shard and consecutive slots in arbitrary order.
    Neither a shard nor a hot key is forced into a single task: rows are numbered within evenly sized range
    partitions, and only the per-partition counts are summed to compute offsets.
    """
    position_cols = {
        "range": spark_partition_id(),
        "number": monotonically_increasing_id(),
    }
    indexed_df = spill(sort_by_shard(df, n_shards, key).withColumns(position_cols))
    preceding_window = (
        Window.partitionBy("shard")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = spill(
        indexed_df.groupBy("shard", "range")
        .agg(count("*").alias("n_rows"), F.min("number").alias("first"))
        .select(
            "shard",
            "range",
            (zeroifnull(F.sum("n_rows").over(preceding_window)) - col("first")).alias(
                "shift"
            ),
        )
    )
    data_cols = (
        col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    )
    slot = col("number") + col("shift")
    return indexed_df.join(broadcast_if_small(offsets_df), ["shard", "range"]).select(
        *data_cols, "shard", slot.alias("slot")
    )


def sort_by_shard(df: DataFrame, n_shards: int, key: str) -> DataFrame:
    """Return each row as a `row` struct with its `shard`, sorted by shard and key.

    Partitions are balanced and may split a hot key.
    """
    sharded_df = df.select(
        struct("*").alias("row"),
        shard_for_key(key, n_shards).alias("shard"),
        col(key).alias("key"),
        spark_partition_id().alias("origin"),
    )
    partitioned_df = sharded_df.repartitionByRange("shard", "key", "origin")
    return partitioned_df.sortWithinPartitions("shard", "key").select("row", "shard")


def find_rows_to_move(
    df: DataFrame, n_shards: int, new_n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows reassigned by a change in shard count, with `shard` and `new_shard`. Requires no shuffle."""
    shard_cols = {
        "shard": shard_for_key(key, n_shards),
        "new_shard": shard_for_key(key, new_n_shards),
    }
    return df.withColumns(shard_cols).where(col("shard") != col("new_shard"))


def _next_lcg_state(high: Column, low: Column) -> tuple[Column, Column]:
    """Compute `state * multiplier + 1` modulo 2^64, using 32-bit halves because ANSI mode raises on overflow.

    The multiplier's low half is represented as a negative number, which keeps every product within 63 bits.
    """
    high_factor = _LCG_MULTIPLIER // _UINT32_MODULUS + 1
    low_factor = _LCG_MULTIPLIER % _UINT32_MODULUS - _UINT32_MODULUS
    low_product = low * low_factor + 1
    high_sum = (
        _low_32_bits(high * low_factor)
        + _low_32_bits(low * high_factor)
        + shiftright(low_product, 32)
    )
    return _low_32_bits(high_sum), _low_32_bits(low_product)


def _low_32_bits(value: Column) -> Column:
    return value.bitwiseAND(_UINT32_MODULUS - 1)

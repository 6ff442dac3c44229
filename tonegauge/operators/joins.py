"""Broadcast and salted lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

BROADCAST_LIMIT_SETTING = "spark.tonegauge.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 256 << 20

_BYTES_PER_FIELD = 16


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether `n_bytes` is within the configured broadcast limit."""
    return n_bytes <= int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate an upper bound on the in-memory size of a DataFrame of numbers and strings. Triggers a Spark job."""
    string_lengths = [
        zeroifnull(octet_length(name)) for name, dtype in df.dtypes if dtype == "string"
    ]
    row_bytes = sum(string_lengths, lit(_BYTES_PER_FIELD * (len(df.columns) + 1)))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left join with a salt hashed from `spread_by`, distributing each key's rows across many tasks.

    Each `lookup_df` row is replicated only for the salts that occur with its key, so rare keys add no
    overhead. `df` is read twice and should be materialised.
    """
    spark = df.sparkSession
    parallelism = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    salted_df = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(4 * parallelism)))
    salted_lookup_df = (
        salted_df.select(*join_keys, "_salt")
        .distinct()
        .join(lookup_df, list(join_keys))
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "_salt"], "left").drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    lookup_bytes: int,
) -> DataFrame:
    """Left join by broadcast if `lookup_bytes` is within the limit, otherwise fall back to `salted_join`."""
    if fits_broadcast(df.sparkSession, lookup_bytes):
        return df.join(broadcast(lookup_df), list(join_keys), "left")
    return salted_join(df, lookup_df, join_keys, spread_by)

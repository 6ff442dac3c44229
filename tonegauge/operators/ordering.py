"""Top-k selection and running totals that avoid sorting a whole DataFrame in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from tonegauge.workspace import checkpoint


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top `k` rows with `position` as the first column. Each task emits only its local top `k`."""
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(position.alias("position"), "*")


def top_k_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group with their `position`.

    For `k` up to 1,000, Spark also applies the limit before the shuffle, which keeps skewed groups small.
    """
    position = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("position", position).where(col("position") <= k)


def with_running_total(
    df: DataFrame, sort_key: str, amount: Column, output_col: str
) -> DataFrame:
    """Add the inclusive cumulative sum of `amount`, ordered by `sort_key`, which must be unique.

    Range partitioning gives partitions of similar size even when keys are unevenly distributed. Only the
    partition totals (one row per shuffle partition) are processed in a single task and broadcast.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(sort_key).withColumn("_range", spark_partition_id())
    )
    offset_window = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = (
        partitioned_df.groupBy("_range")
        .agg(F.sum(amount).alias("_total"))
        .select(
            "_range", zeroifnull(F.sum("_total").over(offset_window)).alias("_offset")
        )
    )
    partition_window = (
        Window.partitionBy("_range")
        .orderBy(sort_key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.join(broadcast(offsets_df), "_range")
        .withColumn(output_col, col("_offset") + F.sum(amount).over(partition_window))
        .drop("_range", "_offset")
    )

"""Incrementally updated hourly summary, stored as exact totals and published as a CSV file."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tonegauge.operators.summary import (
    HOUR_KEYS,
    TOTAL_COLUMNS,
    hourly_totals,
    summary_from_totals,
    sum_aggs,
)
from tonegauge.schemas import BIGINT, INT, STRING, schema
from tonegauge.sources.committed_table import CommittedTable, InputOffset
from tonegauge.sources.summary_files import write_summary

_STORED_TOTAL_COLUMNS = (*TOTAL_COLUMNS, "n_added")


class SummaryStore(CommittedTable):
    """A directory with the `totals` table and the `published` CSV. `n_added` counts the posts in the last update."""

    def __init__(self, spark: SparkSession, path: str):
        totals_schema = schema(
            date=STRING, hour=INT, **dict.fromkeys(_STORED_TOTAL_COLUMNS, BIGINT)
        )
        super().__init__(spark, f"{path}/totals", totals_schema)
        self.csv_path = f"{path}/published"

    def rebuild(
        self, scored: DataFrame, offset: InputOffset | None = None, **properties: Any
    ) -> None:
        """Recompute the totals from the given scored posts, discarding the existing totals."""
        self.start_over(_compute_incremental_totals(scored), offset, **properties)

    def merge(
        self,
        scored: DataFrame,
        offset: InputOffset | None = None,
        files: Sequence[str] = (),
    ) -> None:
        """Merge scored posts into the totals, including late-arriving posts of any age."""
        combined = (
            self.read()
            .withColumn("n_added", lit(0))
            .unionByName(_compute_incremental_totals(scored))
        )
        self.replace(
            combined.groupBy(*HOUR_KEYS).agg(*sum_aggs(_STORED_TOTAL_COLUMNS)),
            offset,
            files,
        )

    def publish(self) -> None:
        """Replace the CSV file with the summary of the current totals."""
        write_summary(summary_from_totals(self.read()), self.csv_path)


def _compute_incremental_totals(scored: DataFrame) -> DataFrame:
    return hourly_totals(scored).withColumn("n_added", col("count"))

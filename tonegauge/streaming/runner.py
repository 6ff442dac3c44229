"""Shared trigger configuration, rate limiting and micro-batch handling for streaming jobs."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tonegauge.sources.committed_table import InputOffset
from tonegauge.sources.tables import repartition_small_input, stream_parquet
from tonegauge.workspace import scratch_scope

log = logging.getLogger(__name__)

# Set by Spark while a batch runs. The query ID is stored in the checkpoint, so it is stable across restarts.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"

BatchHandler = Callable[[DataFrame, InputOffset], None]


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for a streaming job.

    Attributes:
        checkpoint_path: checkpoint location; restarting with the same path resumes the job.
        interval: trigger interval, e.g. `10 seconds`; if unset, the job processes all available input and stops.
        files_per_batch: maximum input files per micro-batch; if unset, a batch reads all available files.
    """

    checkpoint_path: str
    interval: str | None = None
    files_per_batch: int | None = None

    def read_parquet(
        self, spark: SparkSession, path: str, schema: StructType
    ) -> DataFrame:
        """Read the Parquet files arriving at `path` as a streaming DataFrame."""
        stream_df = stream_parquet(spark, path, schema, self.files_per_batch)
        return stream_df if self.interval else repartition_small_input(stream_df, path)

    def for_each_batch(
        self, stream_df: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Start or resume a query that calls `handler` per micro-batch. Scratch data is deleted after each batch.

        A failure is logged and stops the query. On restart, the failed batch is replayed with the same
        offset, so `handler` must be idempotent.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(
            partial(self._handle_batch, handler)
        )
        return (
            writer.option("checkpointLocation", self.checkpoint_path)
            .trigger(**trigger)
            .start()
        )

    def _handle_batch(
        self, handler: BatchHandler, batch_df: DataFrame, batch_id: int
    ) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            _QUERY_ID_PROPERTY
        )
        try:
            with scratch_scope(batch_df.sparkSession):
                handler(
                    batch_df, InputOffset(query_id or self.checkpoint_path, batch_id)
                )
        except Exception:
            log.exception(
                "Batch %d failed and will be repeated when the job is started again",
                batch_id,
            )
            raise

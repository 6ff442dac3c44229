"""Append-only table of posts from both file ingestion and live submissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest, lit

from tonegauge.operators.submissions import get_latest_post_time
from tonegauge.schemas import BIGINT, POSTS, schema
from tonegauge.sources.committed_table import CommittedTable, InputOffset


class PostStore(CommittedTable):
    """Raw posts with their `file_id`, or with their submission's `seq` and the `model_version` that labelled it."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, schema(POSTS, file_id=BIGINT, seq=BIGINT, model_version=BIGINT)
        )

    def latest_time(self) -> int | None:
        """Return the latest parseable post timestamp, in epoch seconds.

        Only posts appended since the last `append_latest` are scanned.
        """
        head = self.head()
        cached_time, cached_version = head.properties.get("latest_time", (None, 0))
        if cached_version == head.number:
            return cached_time
        latest_time_df = get_latest_post_time(self.read(after=cached_version))
        return latest_time_df.select(greatest("latest_time", lit(cached_time))).first()[
            0
        ]

    def append_latest(
        self, posts: DataFrame, offset: InputOffset, latest_time: int | None
    ) -> None:
        """Append posts and cache `latest_time`, which must be the table's latest timestamp after the append."""
        self.append(posts, offset, latest_time=(latest_time, self.head().number + 1))

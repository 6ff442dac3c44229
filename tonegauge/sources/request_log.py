"""Log of live scoring requests and their predictions, with one row per `seq`."""

from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit

from tonegauge.operators.joins import fits_broadcast
from tonegauge.operators.naive_bayes import Model
from tonegauge.operators.submissions import score_requests, deduplicate_submissions
from tonegauge.schemas import BIGINT, INT, SUBMISSIONS, schema
from tonegauge.sources.committed_table import CommittedTable, InputOffset
from tonegauge.workspace import checkpoint

_BYTES_PER_SEQ = 32


class RequestLog(CommittedTable):
    """Requests with the `polarity` predicted by `model_version`, or null if rejected for having no text.

    The log also deduplicates redelivered requests, however late they arrive, so streams avoid unbounded state.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, schema(SUBMISSIONS, polarity=INT, model_version=BIGINT)
        )

    def record(self, submissions: DataFrame, model: Model, offset: InputOffset) -> None:
        """Score and log a batch of requests, skipping duplicates and those already logged."""
        if self.contains(offset):
            return
        requests = checkpoint(deduplicate_submissions(submissions))
        min_seq, max_seq, n_requests = requests.agg(
            F.min("seq"), F.max("seq"), count("*")
        ).first()
        if n_requests == 0:
            return
        max_logged_seq = self.head().properties.get("highest_seq")
        if max_logged_seq is not None and max_logged_seq >= min_seq:
            requests = self._not_logged(requests, min_seq, n_requests)
            max_seq = max(max_seq, max_logged_seq)
        scored = score_requests(requests, model).withColumn(
            "model_version", lit(model.version)
        )
        self.append(scored, offset, highest_seq=max_seq)

    def _not_logged(
        self, requests: DataFrame, min_seq: int, n_requests: int
    ) -> DataFrame:
        """Drop requests already logged, scanning from the first commit whose high-water mark is at least `min_seq`."""
        versions = range(1, self.head().number + 1)
        n_skipped_commits = bisect_left(
            versions,
            min_seq,
            key=lambda version: self.note(version).properties["highest_seq"],
        )
        request_keys = requests.select("seq")
        if fits_broadcast(self.spark, n_requests * _BYTES_PER_SEQ):
            request_keys = broadcast(request_keys)
        duplicate_keys = (
            self.read(after=n_skipped_commits)
            .select("seq")
            .join(request_keys, "seq", "left_semi")
        )
        return requests.join(duplicate_keys, "seq", "left_anti")

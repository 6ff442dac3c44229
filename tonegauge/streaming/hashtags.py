"""Streaming detection of bursts of posts that share a hashtag.

Spark's session windows either require a watermark, which drops late posts, or re-emit every session in every
micro-batch. Instead, bursts are stored in a table and each batch upserts only those affected by its posts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from tonegauge.operators import bursts
from tonegauge.operators.cleaning import clean_posts, timed_posts
from tonegauge.operators.scoring import with_polarity
from tonegauge.schemas import BIGINT, POSTS, STRING, TIMESTAMP, schema
from tonegauge.sources.committed_table import KeyedTable, InputOffset
from tonegauge.sources.model_store import load_model
from tonegauge.streaming.runner import StreamRun
from tonegauge.workspace import checkpoint

_SPANS_SCHEMA = schema(
    hashtag=STRING,
    first_at=TIMESTAMP,
    last_at=TIMESTAMP,
    n_posts=BIGINT,
    sum_computed=BIGINT,
)
_SPAN_KEYS = ["hashtag", "first_at", "last_at"]


def stream_bursts(
    spark: SparkSession,
    input_path: str,
    stop_words_path: str | None,
    model_path: str,
    output_path: str,
    run: StreamRun,
    gap_seconds: int = bursts.DEFAULT_GAP_SECONDS,
) -> StreamingQuery:
    """Update a table of hashtag bursts as posts arrive. A late post can merge two existing bursts."""
    model = load_model(spark, model_path, stop_words_path)
    table = KeyedTable(spark, output_path, _SPANS_SCHEMA, _SPAN_KEYS)

    def upsert_spans(posts: DataFrame, offset: InputOffset) -> None:
        if table.changes.contains(offset):
            return
        hashtag_posts = timed_posts(clean_posts(posts).where(col("text").contains("#")))
        new_spans = bursts.build_hashtag_spans(with_polarity(hashtag_posts, model))
        if table.changes.head().number == 0:
            table.upsert(bursts.merge_spans(new_spans, gap_seconds), offset)
        else:
            table.upsert(
                _compute_span_changes(table.read(), checkpoint(new_spans), gap_seconds),
                offset,
            )

    return run.for_each_batch(run.read_parquet(spark, input_path, POSTS), upsert_spans)


def read_bursts(spark: SparkSession, path: str, min_posts: int = 2) -> DataFrame:
    """Read bursts with at least `min_posts` posts. Smaller bursts are also stored because they may still grow."""
    return bursts.find_bursts(
        KeyedTable(spark, path, _SPANS_SCHEMA, _SPAN_KEYS).read(), min_posts
    )


def _compute_span_changes(
    stored_spans: DataFrame, new_spans: DataFrame, gap_seconds: int
) -> DataFrame:
    """Merge in `new_spans` and return the inserted or updated spans, plus superseded spans flagged as `removed`."""
    lower_bound, upper_bound = new_spans.agg(
        unix_seconds(F.min("first_at")) - gap_seconds,
        unix_seconds(F.max("last_at")) + gap_seconds,
    ).first()
    candidate_spans = checkpoint(
        stored_spans.where(
            col("last_at") >= timestamp_seconds(lit(lower_bound).cast("bigint"))
        )
        .where(col("first_at") <= timestamp_seconds(lit(upper_bound).cast("bigint")))
        .join(new_spans.select("hashtag").distinct(), "hashtag", "left_semi")
    )
    previous_counts = candidate_spans.select(
        *_SPAN_KEYS, col("n_posts").alias("n_before")
    )
    return (
        bursts.merge_spans(candidate_spans.unionByName(new_spans), gap_seconds)
        .join(previous_counts, _SPAN_KEYS, "full")
        .where(~col("n_posts").eqNullSafe(col("n_before")))
        .withColumn("removed", col("n_posts").isNull())
    )

"""Live ingestion pipeline: score submitted texts, store them as posts and update the summary.

Data flows from the request log to the posts table to the summary. Each table records its upstream offset, so a run
interrupted between stages is completed by the next run, and no request is lost or counted twice.

With `follow_model`, each batch is scored with the latest saved model version instead of the version loaded at
startup. Existing responses and labels are not updated.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tonegauge.jobs.reports import report_accuracy
from tonegauge.operators import submissions
from tonegauge.operators.cleaning import clean_posts
from tonegauge.operators.naive_bayes import Model
from tonegauge.operators.scoring import score_posts
from tonegauge.operators.summary import HOUR_KEYS, sum_aggs
from tonegauge.schemas import BIGINT, SUBMISSIONS, TIMESTAMP, schema
from tonegauge.sources.committed_table import CommittedTable, InputOffset
from tonegauge.sources.model_store import load_model, create_model_provider
from tonegauge.sources.post_store import PostStore
from tonegauge.sources.request_log import RequestLog
from tonegauge.sources.summary_files import read_summary
from tonegauge.sources.summary_store import SummaryStore
from tonegauge.streaming.runner import StreamRun

log = logging.getLogger(__name__)

_REQUEST_COUNT_COLUMNS = (
    "n_requests",
    "n_rejected",
    "n_negative",
    "n_neutral",
    "n_positive",
)


def ingest(
    spark: SparkSession,
    input_path: str,
    stop_words_path: str | None,
    model_path: str,
    requests_path: str,
    posts_path: str,
    run: StreamRun,
    follow_model: bool = False,
) -> StreamingQuery:
    """Score texts as they arrive and append each to the stored posts, labelled with its prediction.

    Each response can be looked up by `seq` in the request log. Requests without text are logged as rejected
    and do not create a post. With `follow_model`, a newly saved model takes effect from the next batch.
    """
    get_model = create_model_provider(spark, model_path, stop_words_path, follow_model)
    request_log = RequestLog(spark, requests_path)
    post_store = PostStore(spark, posts_path)
    return _start_request_query(
        input_path,
        get_model,
        request_log,
        run,
        lambda: _append_posts(request_log, post_store),
    )


def live_summary(
    spark: SparkSession,
    input_path: str,
    stop_words_path: str | None,
    model_path: str,
    requests_path: str,
    posts_path: str,
    summary_path: str,
    run: StreamRun,
    follow_model: bool = False,
) -> StreamingQuery:
    """Ingest texts as they arrive and refresh the summary of the stored posts after each batch.

    Refreshes never overlap: one runs before the stream starts, the rest inside its batches. Each scores only
    posts added since the previous refresh, unless the model has changed, and reports post count and accuracy.
    With `follow_model`, a newly saved model takes effect from the next batch and triggers a full summary rebuild.
    """
    get_model = create_model_provider(spark, model_path, stop_words_path, follow_model)
    request_log = RequestLog(spark, requests_path)
    post_store = PostStore(spark, posts_path)
    summary_store = SummaryStore(spark, summary_path)

    def append_and_refresh() -> None:
        _append_posts(request_log, post_store)
        refresh_summary(post_store, get_model(), summary_store)

    refresh_summary(post_store, get_model(), summary_store)
    return _start_request_query(
        input_path, get_model, request_log, run, append_and_refresh
    )


def summary_with_label_ages(
    spark: SparkSession,
    posts_path: str,
    stop_words_path: str | None,
    model_path: str,
    summary_path: str,
) -> DataFrame:
    """Return the live summary with hourly ingested post counts, split by whether the current model labelled them."""
    summary = read_summary(spark, SummaryStore(spark, summary_path).csv_path)
    ages = submissions.label_ages(
        PostStore(spark, posts_path).read(),
        load_model(spark, model_path, stop_words_path),
    )
    count_columns = (
        zeroifnull(name).alias(name) for name in ages.columns if name not in HOUR_KEYS
    )
    join_condition = [summary[key].eqNullSafe(ages[key]) for key in HOUR_KEYS]
    return summary.join(ages, join_condition, "left").select(
        summary["*"], *count_columns
    )


def counts_table(spark: SparkSession, path: str) -> CommittedTable:
    """Return the output table of `count_requests`."""
    return CommittedTable(
        spark,
        path,
        schema(hour_start=TIMESTAMP, **dict.fromkeys(_REQUEST_COUNT_COLUMNS, BIGINT)),
    )


def count_requests(
    spark: SparkSession,
    input_path: str,
    stop_words_path: str | None,
    model_path: str,
    requests_path: str,
    output_path: str,
    run: StreamRun,
    follow_model: bool = False,
) -> StreamingQuery:
    """Count requests by arrival hour and response, ignoring duplicate deliveries."""
    get_model = create_model_provider(spark, model_path, stop_words_path, follow_model)
    request_log = RequestLog(spark, requests_path)
    table = counts_table(spark, output_path)

    def update_counts() -> None:
        if pending := table.pending_from(request_log):
            combined = table.read().unionByName(
                submissions.hourly_answer_counts(pending.rows)
            )
            table.replace(
                combined.groupBy("hour_start").agg(*sum_aggs(_REQUEST_COUNT_COLUMNS)),
                pending.position,
            )

    return _start_request_query(input_path, get_model, request_log, run, update_counts)


def refresh_summary(
    post_store: PostStore, model: Model, summary_store: SummaryStore
) -> None:
    """Update the summary to cover all stored posts as scored by `model`, publish it and report accuracy."""
    if summary_store.head().properties.get("model") != model.fingerprint:
        offset = post_store.position()
        scored_posts = score_posts(
            clean_posts(post_store.read(through=offset.number)), model
        )
        summary_store.rebuild(scored_posts, offset, model=model.fingerprint)
    elif pending := summary_store.pending_from(post_store):
        summary_store.merge(
            score_posts(clean_posts(pending.rows), model), pending.position
        )
    summary_store.publish()
    report_accuracy(summary_store.read())


def _start_request_query(
    input_path: str,
    get_model: Callable[[], Model],
    request_log: RequestLog,
    run: StreamRun,
    on_batch_recorded: Callable[[], None],
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, offset: InputOffset) -> None:
        request_log.record(batch_df, get_model(), offset)
        on_batch_recorded()

    return run.for_each_batch(
        run.read_parquet(request_log.spark, input_path, SUBMISSIONS), process_batch
    )


def _append_posts(request_log: RequestLog, post_store: PostStore) -> None:
    pending = post_store.pending_from(request_log)
    if not pending:
        return
    n_requests, n_accepted = pending.rows.agg(count("*"), count("text")).first()
    latest_seconds = post_store.latest_time()
    start_seconds = (
        submissions.DEFAULT_START_SECONDS if latest_seconds is None else latest_seconds
    )
    end_seconds = start_seconds + n_accepted * submissions.SECONDS_BETWEEN_POSTS
    new_posts = submissions.answers_to_posts(pending.rows, lit(start_seconds))
    post_store.append_latest(
        new_posts, pending.position, end_seconds if n_accepted else latest_seconds
    )
    log.info(
        "Appended %d posts, rejected %d requests without text",
        n_accepted,
        n_requests - n_accepted,
    )

"""Read WARC web archives and write pages to them with payload deduplication."""

from collections.abc import Mapping
from datetime import datetime, timezone
from string import ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    format_string,
    inline,
    length,
    lit,
    lpad,
    md5,
    regexp_replace,
    sha1,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
)

from tonegauge.functions.arrays import bind
from tonegauge.llm.joins import broadcast_if_small, salted_join_with_counts
from tonegauge.llm.tasks import ship_package
from tonegauge.llm.warc_source import MAX_INFLATED_BYTES, WarcDataSource
from tonegauge.workspace import spill

PAGE_HEADERS = {"page_id": "Page-ID"}

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def register_warc(spark: SparkSession) -> None:
    """Register the `warc` data source with a session and enable the filter pushdown it requires.

    Load the source separately for each predicate, or use `read_warc` (see its docstring for the reason).
    """
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    if (
        not spark._jsparkSession.sessionState()
        .dataSourceManager()
        .dataSourceExists(WarcDataSource.name())
    ):
        spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    *,
    payloads: bool = True,
    texts: bool = False,
    max_inflated_bytes: int = MAX_INFLATED_BYTES,
    report_damage: bool = False,
    header_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the records matching `where` from a WARC file or folder, using the `WarcDataSource` schema.

    Predicates on header columns in `where` are evaluated before a record's block is read. Later filters are not
    pushed down: Spark 4.1 caches one set of pushed filters per loaded source, so two queries with different filters
    would both get the rows of one. If `texts` is set, matching records are decoded with `decode_payload`.

    An empty folder returns no rows, and a missing path raises an error. A corrupt archive also raises, unless
    `report_damage` is set: the affected byte range then returns the records before the corruption, and one row with
    only `file` and `damage` set in place of the rest. `where` applies to that row too.
    """
    register_warc(spark)
    options = {
        "payloads": payloads,
        "texts": texts,
        "max_inflated_bytes": max_inflated_bytes,
        "report_damage": report_damage,
        "header_columns": _format_header_option(header_columns or {}),
        "partition_bytes": spark._jsparkSession.sessionState()
        .conf()
        .filesMaxPartitionBytes(),
    }
    return (
        spark.read.load(path, "warc", **options)
        .where(where)
        .select(inline(array(struct("*"))))
    )


def archive_pages(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> None:
    """Append one WARC record per `(page_id, url, html)` row to the archives in a folder.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the row with the lowest id becomes a response
    record, and the others become revisit records that refer to it. Rows with a null id or tied for the lowest id are
    all responses. Null html becomes an empty payload, and a null url or id omits that header. Other columns are
    ignored.
    """
    spark = pages.sparkSession
    page_id = col("page_id")
    payload = coalesce(col("html"), lit("")).cast("binary")
    # Deduplicate on SHA-256, because files with colliding SHA-1 hashes do exist on the web.
    hashed = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    duplicates = spill(
        hashed.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("first_id"), count("*").alias("n_rows"))
        .where(col("n_rows") > 1)
    )
    is_revisit = coalesce(page_id > col("first_id"), lit(False))
    timestamp = (date or datetime.now(timezone.utc)).astimezone(timezone.utc)
    records = salted_join_with_counts(
        hashed, duplicates, ["content"], "page_id", "left"
    ).select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(page_id).alias("record_id"),
        lit(f"{timestamp:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        col("url").alias("target_uri"),
        concat(lit("sha1:"), base32_sha1(col("payload"))).alias("payload_digest"),
        when(is_revisit, _record_id(col("first_id"))).alias("refers_to"),
        when(is_revisit, _REVISIT_PROFILE).alias("profile"),
        lit("application/http; msgtype=response").alias("content_type"),
        page_id.cast("string"),
        format_string(_HTTP_HEAD, length("payload")).alias("http_head"),
        when(~is_revisit, col("payload")).alias("payload"),
    )
    register_warc(spark)
    records.write.save(
        path, "warc", "append", header_columns=_format_header_option(PAGE_HEADERS)
    )


def read_page_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per record written by `archive_pages`, with size and digest computed from the stored payload.

    A revisit inherits both from its response, whose page id is in `refers_to`. `digest_matches` indicates whether the
    digest matches the record's header. If the response is missing, it is false and the size is null.
    """

    def read_records(record_type: str, payloads: bool) -> DataFrame:
        type_filter = col("record_type") == record_type
        records = read_warc(
            spark, path, type_filter, payloads=payloads, header_columns=PAGE_HEADERS
        )
        typed = records.withColumn("page_id", col("page_id").cast("long"))
        return typed.withColumnsRenamed(
            {"payload_digest": "stated", "refers_to": "response_id"}
        )

    cols = ["page_id", "record_type", "target_uri", "stated"]
    metrics = length("payload").cast("long").alias("payload_bytes"), base32_sha1(
        col("payload")
    ).alias("digest")
    responses = spill(
        read_records("response", True).select(
            *cols, col("record_id").alias("response_id"), *metrics
        )
    )
    revisits = spill(read_records("revisit", False).select(*cols, "response_id"))
    revisit_counts = spill(
        revisits.groupBy("response_id").agg(count("*").alias("n_rows"))
    )
    referenced_responses = spill(
        responses.join(broadcast_if_small(revisit_counts), "response_id")
        .select(
            "response_id",
            "n_rows",
            "payload_bytes",
            "digest",
            col("page_id").alias("refers_to"),
        )
        .distinct()
    )
    resolved = salted_join_with_counts(
        revisits, referenced_responses, ["response_id"], "page_id", "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        col("digest").alias("payload_digest"),
        "record_type",
        "refers_to",
        col("target_uri").alias("url"),
        col("stated")
        .eqNullSafe(concat(lit("sha1:"), "digest"))
        .alias("digest_matches"),
    )


def base32_sha1(content: Column) -> Column:
    """Return the Base32-encoded SHA-1 digest used in WARC headers. Every 10 hex digits map to 8 Base32 digits."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = (
            lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in range(1, 41, 10)
        )
        return translate(
            concat(*groups), (digits + ascii_uppercase)[:32], ascii_uppercase + "234567"
        )

    return bind(sha1(content), hex_to_base32)


def _record_id(page_id: Column) -> Column:
    """Build a deterministic, name-based UUID so that a revisit record can derive the id of its response."""
    digest = md5(concat_ws(":", page_id, F.hex("content")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_header_option(header_columns: Mapping[str, str]) -> str:
    return ",".join(f"{column}={header}" for column, header in header_columns.items())

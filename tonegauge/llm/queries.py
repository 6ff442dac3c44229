"""Predefined reports, each applying a corpus operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
    zeroifnull,
)

from tonegauge.functions.arrays import prevent_inlining
from tonegauge.llm.decontamination import flag_contaminated
from tonegauge.llm.documents import count_words, split_on_whitespace
from tonegauge.llm.language_id import identify_language, train_language_model
from tonegauge.llm.line_frequency import apply_quality_rules
from tonegauge.llm.mixing import cycling_weights, replicate_rows, plan_mix
from tonegauge.llm.near_dedup import near_duplicate_classes
from tonegauge.llm.secret_scan import PATTERN_KINDS, find_secrets
from tonegauge.llm.sharding import assign_shards, shard_for_key
from tonegauge.llm.substring_dedup import remove_repeated_spans
from tonegauge.llm.surrogates import replace_personal_data
from tonegauge.llm.warc import archive_pages, read_page_inventory
from tonegauge.sources.tables import table_path
from tonegauge.workspace import new_scratch_path, spill

SOURCE_WEIGHTS = cycling_weights([1, 2, 3])
N_SHARDS = 16
SURROGATE_KEY_SETTING = "spark.tonegauge.surrogateSecret"

_DEMO_SURROGATE_KEY = "for trials only"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, with duplicate payloads as revisit records, and return the inventory."""
    archive_dir = new_scratch_path(spark, "archives")
    archive_pages(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return read_page_inventory(spark, archive_dir)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed boilerplate counts, and whether it passes the filter."""
    return apply_quality_rules(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its personal data replaced by surrogates.

    The key is read from `spark.tonegauge.surrogateSecret`. If that is unset, a public demo key is used, which lets
    anyone verify guesses of the original values.
    """
    secret_key = spark.conf.get(SURROGATE_KEY_SETTING, _DEMO_SURROGATE_KEY).encode()
    pseudonymised_df = replace_personal_data(
        read_corpus_table(spark, data_dir, "documents"), secret_key
    )
    return pseudonymised_df.select("doc_id", "text", "n_replaced")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a corpus-sized mix, with source weights cycling 1, 2, 3."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sizes_df = spill(docs.select("doc_id", "source", count_words("text").alias("size")))
    plan_df = plan_mix(sizes_df, SOURCE_WEIGHTS, size=col("size"))
    sampled_df = (
        replicate_rows(plan_df).groupBy("doc_id").agg(F.sum("size").alias("taken"))
    )
    return plan_df.join(sampled_df, "doc_id", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        zeroifnull("taken").alias("taken"),
        "source",
        "rate",
        "n_copies",
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard after one more shard is added."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(docs.withColumn("law", lit("key")), N_SHARDS).withColumn(
        "grown_shard", shard_for_key("doc_id", N_SHARDS + 1)
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows and return each document's word counts and a digest of its remaining words."""
    deduped_df = remove_repeated_spans(read_corpus_table(spark, data_dir, "documents"))
    return deduped_df.select(
        "doc_id",
        "n_removed",
        prevent_inlining(split_on_whitespace("text")).alias("kept"),
    ).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates."""
    clustered_df = near_duplicate_classes(
        read_corpus_table(spark, data_dir, "documents")
    )
    return clustered_df.select("doc_id", "class_id", "is_duplicate")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a digest of the pattern-based matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with a quarter of the documents held out."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    model = train_language_model(docs.where(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, even with some words substituted."""
    docs, benchmark_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark_df).select(
        "doc_id", "contaminated", "n_items", "n_matched_tokens"
    )

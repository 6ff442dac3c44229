"""Shared helpers for tokenising text, keying rows and joining operator results back to documents."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from tonegauge.llm.joins import broadcast_if_small
from tonegauge.workspace import spill

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_TYPE = "struct<doc_id: bigint, content: bigint>"


def split_on_whitespace(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def count_words(text: Column | str) -> Column:
    return size(split_on_whitespace(text)).cast("long")


def row_key(*extra_columns: str) -> Column:
    """Build a non-null join key that uses a content hash to distinguish rows with null or duplicate ids."""
    content_hash = xxhash64("text", *extra_columns)
    return struct(
        col("doc_id").cast("long").alias("doc_id"), content_hash.alias("content")
    )


def hash_to_unit_interval(hash_value: Column) -> Column:
    """Map a 64-bit hash to a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(hash_value, 11) / float(1 << 53)


def make_temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    join_key: Column,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join `findings` on `join_key` and add the columns returned by `build_columns`.

    `build_columns` receives the matching row of `findings` as a struct, or null if there is no match.

    `findings` must have a unique `key` column. It is materialised and its size measured, so document text is
    shuffled only if `findings` is too large to broadcast and the text is used downstream.
    """
    key_col = make_temp_column_name()
    finding_col = make_temp_column_name()
    finding_structs = broadcast_if_small(spill(findings)).select(
        struct("*").alias(finding_col)
    )
    joined = docs.withColumn(key_col, join_key).join(
        finding_structs, col(key_col) == col(finding_col)["key"], "left"
    )
    return joined.withColumns(build_columns(col(finding_col))).drop(
        key_col, finding_col
    )

"""Data quality checks for input CSV files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
)

from tonegauge.functions.numbers import FRACTION_PATTERN, INTEGER_PATTERN
from tonegauge.operators.cleaning import is_usable_post
from tonegauge.operators.summary import sum_aggs

_WIDEST_TYPE_FIRST = ("string", "double", "bigint", "int")


def _narrowest_type(column: str) -> Column:
    """Infer the narrowest type for each value in a string column. Null values yield null."""
    decimal_expr = f"try_cast({column} AS DECIMAL(20, 0))"
    return expr(rf"""CASE
            WHEN {column} NOT RLIKE r'\A{INTEGER_PATTERN}{FRACTION_PATTERN}\z' THEN 'string'
            WHEN contains({column}, '.') THEN 'double'
            WHEN {decimal_expr} BETWEEN {-(2**31)} AND {2**31 - 1} THEN 'int'
            WHEN {decimal_expr} BETWEEN {-(2**63)} AND {2**63 - 1} THEN 'bigint'
            WHEN {column} IS NOT NULL THEN 'double'
        END""")


def infer_column_types(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Infer the narrowest type that fits every value of each column, per `file_id`, in a single pass.

    `records` must come directly from the reader, as strings and including header rows: the first record of each
    `source_file` supplies the column names and is subtracted from the counts.
    """
    type_cols = {
        f"type_{i}": _narrowest_type(f"`{name}`") for i, name in enumerate(columns)
    }
    type_counts = [
        struct(
            *(
                expr(f"count_if({column} = '{name}')").alias(name)
                for name in _WIDEST_TYPE_FIRST
            )
        )
        for column in type_cols
    ]
    with_headers = (
        records.withColumns({"read_order": monotonically_increasing_id(), **type_cols})
        .groupBy("file_id", "source_file")
        .agg(
            min_by(array(*columns), "read_order").alias("headers"),
            array(*type_counts).alias("tallies"),
        )
        .select("file_id", "headers", posexplode("tallies").alias("place", "tally"))
        .withColumn("header", get("headers", "place"))
    )
    header_type = _narrowest_type("header")
    without_headers = with_headers.withColumns(
        {
            name: col("tally")[name] - header_type.eqNullSafe(name).cast("int")
            for name in _WIDEST_TYPE_FIRST
        }
    )
    widest_type = coalesce(
        *(when(col(name) > 0, name) for name in _WIDEST_TYPE_FIRST), lit("string")
    )
    return (
        without_headers.groupBy("file_id", (col("place") + 1).alias("position"))
        .agg(F.min("header").alias("column_name"), *sum_aggs(_WIDEST_TYPE_FIRST))
        .select(
            "file_id",
            "position",
            "column_name",
            widest_type.alias("inferred_type"),
            sum(map(col, _WIDEST_TYPE_FIRST)).alias("n_values"),
            col("string").alias("n_non_numeric"),
        )
    )


def compute_reader_loss(
    lines: DataFrame, line_records: DataFrame, records: DataFrame
) -> DataFrame:
    """Count the usable posts lost per `file_id` by parsing line by line instead of as multiline records."""

    def count_posts(posts: DataFrame, total_col: str, usable_col: str) -> DataFrame:
        n_usable = count_if(is_usable_post(posts))
        return posts.groupBy("file_id").agg(
            count("*").alias(total_col), n_usable.alias(usable_col)
        )

    return (
        lines.groupBy("file_id")
        .agg(count("*").alias("n_lines"))
        .join(
            count_posts(line_records, "n_line_records", "n_line_clean"),
            "file_id",
            "left",
        )
        .join(count_posts(records, "n_records", "n_clean"), "file_id", "left")
        .fillna(0)
        .select(
            "file_id",
            "n_lines",
            "n_line_records",
            "n_records",
            "n_line_clean",
            "n_clean",
        )
        .withColumn("n_lost", col("n_clean") - col("n_line_clean"))
    )

"""Quality rules: remove the lines that a host repeats across documents, and reject what they deplete.

Built-in functions only. Lines are counted as hashes; texts are never shuffled to count them.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_join,
    array_size,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tonegauge.functions.arrays import bind, prevent_inlining
from tonegauge.llm.documents import (
    WORD_PATTERN,
    row_key,
    make_temp_column_name,
    join_findings,
    split_on_whitespace,
)
from tonegauge.llm.joins import salted_join_with_counts
from tonegauge.llm.text_measures import split_lines, compute_text_metrics
from tonegauge.workspace import spill

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityThresholds:
    """A line is boilerplate in more than `max_line_documents` and more than `max_line_share` of a host's documents.

    A document needs `min_words` before and after boilerplate is removed, must keep `min_kept_percent` of its
    words, and may have at most `max_repeat_percent` of them in repeated windows.
    """

    max_line_documents: int = 5
    max_line_share: float = 0.001
    min_words: int = 10
    min_kept_percent: int = 30
    max_repeat_percent: int = 20


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove boilerplate lines from `text` and judge every row.

    Adds the counts of `measure_text` for the original text, `n_removed_lines`, `n_removed_words`, and the flags
    `base_failed` (too short or repetitive as it came), `depleted` (too little is left) and `kept` (neither).

    Lines are compared ignoring case, spacing and the values of digits; blank lines always stay. Documents with
    equal texts count as one, so copies and repeated rows are left for deduplication instead of wiping each other
    out. Null hosts form one host. A null text stays null and, like an empty one, fails. Ids may be null or reused.
    """
    measured_name = make_temp_column_name()
    measured = col(measured_name)

    def verdict(removed: Column) -> dict[str, Column]:
        n_words = measured["n_words"]
        n_removed = zeroifnull(removed["n_words"])
        n_left = n_words - n_removed
        repetitive = (
            100 * measured["n_repeat_words"] > limits.max_repeat_percent * n_words
        )
        base_failed = (n_words < limits.min_words) | repetitive
        depleted = (n_removed > 0) & (
            (n_left < limits.min_words)
            | (100 * n_left < limits.min_kept_percent * n_words)
        )
        return {
            "text": when(
                removed.isNotNull(), _remove_lines(removed["line_numbers"])
            ).otherwise(col("text")),
            **{name: measured[name] for name in _METRIC_COLUMNS},
            "n_removed_lines": zeroifnull(array_size(removed["line_numbers"])).cast(
                "long"
            ),
            "n_removed_words": n_removed,
            "base_failed": base_failed,
            "depleted": depleted,
            "kept": ~base_failed & ~depleted,
        }

    lines = spill(_hash_lines(docs, host))
    removals = (
        salted_join_with_counts(
            lines, spill(_find_frequent_lines(lines, limits)), ["host", "line"], "key"
        )
        .groupBy("key")
        .agg(collect_set(struct("line_no", "n_words")).alias("lines"))
        .select(
            "key",
            col("lines.line_no").alias("line_numbers"),
            aggregate(
                "lines.n_words", lit(0).cast("long"), lambda total, n: total + n
            ).alias("n_words"),
        )
    )
    with_measures = docs.withColumn(
        measured_name, prevent_inlining(compute_text_metrics(col("text")))
    )
    return join_findings(with_measures, removals, row_key(host), verdict).drop(
        measured_name
    )


def _hash_lines(docs: DataFrame, host: str) -> DataFrame:
    """One narrow row per line that has a word."""
    identified = docs.select(
        row_key(host).alias("key"),
        xxhash64(host).alias("host"),
        xxhash64("text").alias("document"),
        "text",
    )
    lines = identified.select(
        "key",
        "host",
        "document",
        posexplode(split_lines("text")).alias("line_no", "line"),
    )
    words = split_on_whitespace(regexp_replace(lower("line"), "[1-9]", "0"))
    return (
        lines.where(col("line").rlike(WORD_PATTERN))
        .withColumn("words", words)
        .withColumns({"line": xxhash64("words"), "n_words": size("words")})
        .drop("words")
    )


def _find_frequent_lines(lines: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Distinct counts are first grouped with the document, which spreads a hot line or host over all tasks."""
    repeated = spill(
        lines.groupBy("host", "line")
        .agg(
            count_distinct("document").alias("n_documents"), count("*").alias("n_lines")
        )
        .where(col("n_documents") > limits.max_line_documents)
    )
    hosts = spill(
        lines.groupBy("host")
        .agg(count_distinct("document").alias("host_documents"))
        .join(repeated.groupBy("host").agg(count("*").alias("n_rows")), "host")
    )
    return (
        salted_join_with_counts(repeated, hosts, ["host"], "line")
        .where(col("n_documents") > limits.max_line_share * col("host_documents"))
        .select("host", "line", col("n_lines").alias("n_rows"))
    )


def _remove_lines(line_numbers: Column) -> Column:
    def rest(lines: Column) -> Column:
        left = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(transform(left, lambda number: lines[number]), "\n")

    return bind(split_lines("text"), rest)

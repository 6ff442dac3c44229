"""Measures of a single text that expose stubs, symbol noise and repetition. Built-in functions only."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tonegauge.functions.arrays import bind
from tonegauge.llm.documents import WORD_PATTERN, split_on_whitespace

REPEAT_WINDOW = 5
SYMBOL = r"[#*$%&|<>]"


def split_lines(text: Column | str) -> Column:
    """The pieces between line feeds. A null text has one empty line."""
    return split(coalesce(text, lit("")), "\n")


def compute_text_metrics(text: Column) -> Column:
    """A struct of five counts, all 0 for a null or empty text.

    `n_words`; `word_chars`, the code points in words; `n_symbols`; `n_dup_lines`, the lines with a word that
    equal an earlier line; and `n_repeat_words`, the words in five-word windows that occur twice or more.
    """

    def measures(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": zeroifnull(regexp_count(text, lit(SYMBOL))),
            "n_dup_lines": bind(
                F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN)),
                _count_duplicates,
            ),
            "n_repeat_words": bind(
                _window_hashes(words), _count_words_in_repeated_windows
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return bind(split_on_whitespace(text), measures)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _window_hashes(words: Column) -> Column:
    starts = when(
        size(words) >= REPEAT_WINDOW, sequence(lit(0), size(words) - REPEAT_WINDOW)
    )
    return transform(
        starts,
        lambda start: xxhash64(*(words[start + k] for k in range(REPEAT_WINDOW))),
    )


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Sorting brings equal windows together, in O(n log n). Texts without any repeat skip it."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, i: Column) -> Column:
            return (window["hash"] == get(ordered, i - 1)["hash"]) | (
                window["hash"] == get(ordered, i + 1)["hash"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def n_covered(starts: Column) -> Column:
        gains = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(gains, lit(0), lambda total, gain: total + gain)

    placed = transform(
        windows, lambda window, i: struct(window.alias("hash"), i.alias("start"))
    )
    return when(
        _count_duplicates(windows) > 0,
        bind(bind(sort_array(placed), repeated_starts), n_covered),
    ).otherwise(0)

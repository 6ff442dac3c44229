"""Tests for tokenization and feature hashing. All texts are synthetic."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.samples import apply_column_function, write_lines
from tonegauge.functions import text
from tonegauge.functions.arrays import value_counts
from tonegauge.sources.stop_words import english_stop_words, read_stop_words

FRAGMENTS = [
    *"@#/:.-_1 \n\t\x0bé?",
    "a",
    "Bc",
    "rt",
    "RT ",
    "htt",
    "http",
    "https",
    "://",
    "//",
    "http://x",
    "İ",
]


def test_tokenize_handles_typical_posts_and_edge_cases(spark):
    expected = {
        "I love Spark!": ["love", "spark"],
        "RT @bob: great flight #win http://t.example/ab1": ["great", "flight"],
        "airport was closed": ["airpowas", "closed"],
        "#support team": [],
        "bad\nservice": ["badservice"],
        "not good": ["good"],
        "don't like gate b12": ["like", "gate"],
        "snake_case ok": ["ok"],
        "café great": ["caf", "great"],
        "see http://x.example/a?q=delay": ["see", "q", "delay"],
        "go http//x.example/a now please": ["go", "please"],
        "http://x.example @bob.swallowed kept": ["kept"],
        "late late late": ["late", "late", "late"],
        "@desk #fail": [],
        "": [],
        None: None,
    }
    stop_words = english_stop_words()
    assert apply_column_function(
        spark, lambda col: text.tokenize(col, stop_words), expected
    ) == list(expected.values())


@settings(max_examples=10, deadline=None, database=None)
@given(st.randoms(use_true_random=True))
def test_optimized_tokenizer_matches_reference_implementation(spark, rng):
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(2000)]
    assert apply_column_function(spark, text.words, texts) == [
        brute_force.tokens(raw_text) for raw_text in texts
    ]


def test_remove_words_matches_stop_words_verbatim(spark):
    stop_words = ["Good", "bad ", "", "it's') OR ('", "late", "late"]
    tokens = [["good", "bad", "late", "good"]]
    assert apply_column_function(
        spark, lambda col: text.remove_words(col, stop_words), tokens, "array<string>"
    ) == [["good", "bad", "good"]]
    assert (
        apply_column_function(
            spark, lambda col: text.remove_words(col, []), tokens, "array<string>"
        )
        == tokens
    )


def test_slots_match_jvm_hashing_tf(spark):
    words = [
        "a",
        "ab",
        "bad",
        "love",
        "spark",
        "flight",
        "airline",
        "terrible",
        "not good",
    ]
    hashing_tf = spark._jvm.org.apache.spark.mllib.feature.HashingTF()
    slots = apply_column_function(spark, text.slot_of, words)
    assert (
        slots
        == [hashing_tf.indexOf(word) for word in words]
        == [brute_force.slot(word) for word in words]
    )
    assert slots[:4] == [489554, 464251, 620926, 972912]


def test_word_pairs_returns_bigrams(spark):
    tokens = [[], ["one"], ["not", "so", "good"]]
    assert apply_column_function(spark, text.word_pairs, tokens, "array<string>") == [
        [],
        [],
        ["not so", "so good"],
    ]


def test_value_counts(spark):
    arrays = [[], [3], [2, 1, 2, 2, -5, 1], list(range(50)) * 100]
    counts = [
        list(map(tuple, entries))
        for entries in apply_column_function(spark, value_counts, arrays, "array<int>")
    ]
    assert counts == [sorted(Counter(values).items()) for values in arrays]


def test_built_in_stop_words(spark):
    words = english_stop_words()
    assert len(set(words)) == 153
    assert {"no", "nor", "not", "wouldn"} <= set(words)


def test_stop_word_file_is_read_line_by_line(spark, tmp_path):
    assert read_stop_words(
        spark, write_lines(tmp_path / "words", "the", " A", "and")
    ) == ["the", " A", "and"]


def test_missing_stop_word_file_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Stop-word file"):
        read_stop_words(spark, str(tmp_path / "absent.txt"))

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_words,
    create_df,
    generate_text,
)
from tonegauge.llm.substring_dedup import remove_repeated_spans
from tonegauge.llm.suffix_automaton import SuffixAutomaton
from tonegauge.operators.joins import BROADCAST_LIMIT_SETTING

SEQUENCES = st.text("abc", max_size=14)


def assert_equals_brute_force(spark, texts, width, **options):
    result = collect_by_id(
        remove_repeated_spans(documents(spark, texts), width, **options),
        "text",
        "n_removed",
    )
    expected = brute_force.unrepeated_words(texts, width)
    assert [brute_force.words_of(text) for text, _ in result] == expected
    assert [n for _, n in result] == [
        len(brute_force.words_of(text)) - len(words)
        for text, words in zip(texts, expected)
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.tuples(SEQUENCES, st.integers(1, 2)), max_size=4),
    st.text("abcd", max_size=14),
    st.integers(1, 3),
)
def test_matching_statistics_equal_brute_force(passages, query, min_count):
    def count_occurrences(substring):
        return sum(
            n * passage.startswith(substring, i)
            for passage, n in passages
            for i in range(len(passage))
        )

    ends = range(1, len(query) + 1)
    match_lengths = (
        [
            n
            for n in range(1, end + 1)
            if count_occurrences(query[end - n : end]) >= min_count
        ]
        for end in ends
    )
    expected = [max(lengths, default=0) for lengths in match_lengths]
    assert (
        list(SuffixAutomaton(passages, min_count).matching_statistics(query))
        == expected
    )


@pytest.mark.parametrize("broadcast_limit", [0, 300_000, 1 << 28])
def test_dedup_matches_brute_force_across_broadcast_limits(
    spark, set_conf, broadcast_limit
):
    set_conf(BROADCAST_LIMIT_SETTING, str(broadcast_limit))
    base_text = generate_text("base", 300)
    long_text = generate_text("long", 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text((n, i), 20)} {generate_text(n, n)} {generate_text((i, n), 5)}"
            for n in (34, 35, 36)
            for i in range(2)
        ),
        *(replace_words(base_text, [i * 37 % 300], i) for i in range(6)),
        *(
            f"{generate_text(i, i % 40)}\n{generate_text('common', 50)} {generate_text(-i, i % 7)}"
            for i in range(200)
        ),
        f"{generate_text('own', 40)} between {generate_text('own', 40)}",
        "la " * 35,
        "lo " * 36,
        "tick tock " * 400,
        long_text,
        " ".join(long_text.split()[59_000:59_100]),
    ]
    assert_equals_brute_force(spark, texts, 35, shard_words=200)


@pytest.mark.parametrize("width", [1, 4, 13])
def test_dedup_matches_brute_force_on_small_vocabulary(spark, width):
    rng = random.Random(width)
    vocabulary = {
        1: [f"w{i}" for i in range(3000)],
        4: list("abcdefg"),
        13: list("ab"),
    }[width]
    texts = [" ".join(rng.choices(vocabulary, k=n)) for n in range(80)]
    assert_equals_brute_force(spark, texts, width, shard_words=300)


def test_dedup_preserves_remaining_whitespace_and_counts_duplicate_rows_as_repeats(
    spark,
):
    rows = [
        (1, " x\ty a b\nc  z\n"),
        (2, "a  b c"),
        (3, "p q r"),
        (3, "p q r"),
        (3, "p q"),
        (4, None),
    ]
    result_df = remove_repeated_spans(
        create_df(spark, rows, "doc_id long, text string"), 3
    )
    assert sorted(collect_by_id(result_df, "doc_id", "text", "removed_spans")) == [
        (1, " x\ty z\n", [(2, 5)]),
        (2, "", [(0, 3)]),
        (3, "", [(0, 3)]),
        (3, "", [(0, 3)]),
        (3, "p q", []),
        (4, None, []),
    ]

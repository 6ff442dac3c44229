# All keys, tokens and passwords in this file are synthetic test data.

import math
import random

import pytest
from pyspark.sql.functions import lit

from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, create_df
from tonegauge.llm.randomness import (
    ALPHABETS,
    chi_squared_tail,
    normal_tail,
    with_randomness_stats,
)
from tonegauge.llm.secret_scan import find_secrets, filter_not_rejected, redact_secrets

ORDINARY_TOKENS = [
    "internationalisation",
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "maximum_number_of_open_connections",
    "COUNTERREVOLUTIONARIES",
    "usr/local/share/applications/settings",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "A1z9A1z9A1z9A1z9A1z9A1z9A1z9",
    "-" * 60,
]


def test_pattern_spans_match_brute_force(spark, either_plan):
    rng = random.Random(1)
    fragments = [
        "token",
        "Api_Key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "AKIA",
        "ZX81",
        "deadbeef",
        "0123456",
        ".",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=secret: abcdefghijklmnop",
        "password=12345678901 passwd='123456789012",
        f"AKIA{'Z' * 13} AKIA{'Z' * 14} {'a' * 15} {'a' * 16}",
        "é 0123456789abcdef" * 5000,
        *("".join(rng.choices(fragments, k=150)) for _ in range(200)),
    ]
    spans_per_doc = collect_by_id(find_secrets(documents(spark, texts)), "secrets")
    pattern_spans = [
        [tuple(span) for span in spans if span.kind != "random"]
        for spans in spans_per_doc
    ]
    assert pattern_spans == [
        brute_force.find_secrets_by_pattern(text) for text in texts
    ]


def test_flags_random_tokens_but_not_ordinary_tokens(spark):
    rng = random.Random(2)
    encodings = ("upper_hex", "base32", "base36", "base62", "base64", "base64url")
    keys = [
        "".join(rng.choices(ALPHABETS[name], k=n))
        for name in encodings
        for n in (24, 32, 40, 64) * 20
    ]
    tokens = [*ORDINARY_TOKENS, *keys]
    spans_per_doc = collect_by_id(
        find_secrets(documents(spark, [f"😀 {token}." for token in tokens])), "secrets"
    )
    flagged = [
        ("random", 2, 2 + len(token)) in spans
        for token, spans in zip(tokens, spans_per_doc)
    ]
    assert not any(flagged[: len(ORDINARY_TOKENS)])
    assert sum(flagged) >= 0.99 * len(keys)


def test_redaction_masks_secrets_and_preserves_other_text(spark):
    cases = {
        **{text: text for text in EDGE_CASE_TEXTS},
        "0123456789abcdef": "#",
        "😀 token=xx0123456789abcdefxx, é": "😀 #, é",
        f"\ufeffAKIA{'Z' * 16}\ufeff\n{'a' * 16} ": "\ufeff#\ufeff\n# ",
        "é 0123456789abcdef" * 50_000: "é #" * 50_000,
    }
    assert collect_by_id(
        redact_secrets(find_secrets(documents(spark, list(cases))), "#"), "text"
    ) == list(cases.values())


def test_each_randomness_test_detects_its_target_pattern(spark):
    non_random_tokens = {
        "p_symbols": "a11aa1a111aaa1a11aa1aa11",
        "p_classes": "qwzkhjvbxmnprtsgdlyuio",
        "p_runs": "08192a3b4c5d6e7f7869",
        "p_serial": "00112233445566778899aabbccddeeff",
    }
    rows = with_randomness_stats(
        create_df(spark, non_random_tokens.items(), "test string, token string")
    ).collect()
    assert [row.encoding for row in rows] == ["hex", "base62", "hex", "hex"]
    assert all(row[row.test] < 0.001 for row in rows)


def test_tail_probabilities_match_reference_values(spark):
    z_scores = (-2.0, 0.0, 1.0, 3.5)
    tail_probs = spark.range(1).select(*(normal_tail(lit(z)) for z in z_scores)).first()
    assert list(tail_probs) == pytest.approx(
        [math.erfc(z / math.sqrt(2)) / 2 for z in z_scores], abs=1e-7
    )
    assert spark.range(1).select(chi_squared_tail(lit(30.578), lit(15))).first()[
        0
    ] == pytest.approx(0.01, rel=0.03)


def test_fdr_control_applies_step_up_procedure_per_token_length(spark):
    # The Benjamini-Hochberg thresholds for four tokens are 0.025, 0.05, 0.075 and 0.1.
    # The third short token's p-value is below its threshold, so the first two are rejected as well.
    rows = [("s" * 16, p) for p in (0.03, 0.06, 0.065, 0.5)] + [
        ("l" * 64, p) for p in (1e-99, 0.06, 0.3, 0.9)
    ]
    not_rejected = filter_not_rejected(
        create_df(spark, rows, "token string, p_value double"), 0.1
    ).collect()
    assert sorted((len(row.token), row.p_value) for row in not_rejected) == [
        (16, 0.5),
        (64, 0.06),
        (64, 0.3),
        (64, 0.9),
    ]

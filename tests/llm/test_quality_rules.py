import random

from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, create_df, generate_text
from tonegauge.llm.line_frequency import QualityThresholds, apply_quality_rules

COLUMNS = "doc_id long, text string, source string"
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
STRICT_THRESHOLDS = QualityThresholds(max_line_documents=2)


def run_quality_rules(spark, texts_and_hosts, thresholds=STRICT_THRESHOLDS):
    docs = create_df(
        spark, ((i, *row) for i, row in enumerate(texts_and_hosts)), COLUMNS
    )
    return apply_quality_rules(docs, limits=thresholds)


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a b ", "\n", "#", "\r", "é😀 ", "\t"]
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 50_000,
        *("".join(rng.choices(fragments, k=n)) for n in range(120)),
    ]
    result = run_quality_rules(spark, [(text, "host") for text in texts])
    assert collect_by_id(result, *METRIC_COLUMNS) == [
        brute_force.compute_text_metrics(text) for text in texts
    ]


def test_base_rules_at_threshold_boundaries(spark):
    repeat_template = "a b c d e {} a b c d e"
    texts = [
        generate_text(1, 9),
        generate_text(2, 10),
        repeat_template.format(generate_text(3, 40)),
        repeat_template.format(generate_text(4, 39)),
        None,
    ]
    result = run_quality_rules(spark, [(text, "host") for text in texts])
    assert collect_by_id(result, "base_failed", "kept") == [
        (failed, not failed) for failed in (True, False, False, True, True)
    ]


def test_removes_boilerplate_lines_per_host(spark, either_plan):
    footers = ["Page 1 of 7", "page 2 of 9 ", "PAGE  3 OF 4\r"]
    hosts = ["a", "a", "a", "b", "b", None, None, None]
    bodies = [
        f"{generate_text(i, 12)}\n\n{generate_text(-i - 1, 3)}"
        for i in range(len(hosts))
    ]
    texts = [f"{footers[i % 3]}\n{body}\n{footers[0]}" for i, body in enumerate(bodies)]
    result = collect_by_id(
        run_quality_rules(spark, zip(texts, hosts)),
        "text",
        "n_removed_lines",
        "n_removed_words",
        "kept",
    )
    assert result == [
        (text, 0, 0, True) if host == "b" else (body, 2, 8, True)
        for text, body, host in zip(texts, bodies, hosts)
    ]


def test_rejects_mostly_boilerplate_documents(spark):
    texts = [
        f"{generate_text('menu', 70)}\n{generate_text(n, n)}" for n in (30, 29, 200)
    ]
    texts += [f"{generate_text('note', 3)}\n{generate_text(n, n)}" for n in (9, 10, 11)]
    result = collect_by_id(
        run_quality_rules(spark, [(text, "host") for text in texts]), "depleted", "kept"
    )
    assert result == [
        (depleted, not depleted)
        for depleted in (False, True, False, True, False, False)
    ]


def test_exact_duplicates_are_not_treated_as_boilerplate(spark):
    assert (
        collect_by_id(
            run_quality_rules(spark, [(generate_text(1, 20), "host")] * 10),
            "kept",
            "n_removed_lines",
        )
        == [(True, 0)] * 10
    )


def test_line_removal_also_requires_exceeding_max_line_share(spark):
    rows = [
        (f"{'rare' if i < 4 else 'usual'}\n{generate_text(i, 20)}", "host")
        for i in range(20)
    ]
    result = run_quality_rules(
        spark, rows, QualityThresholds(max_line_documents=2, max_line_share=0.2)
    )
    assert collect_by_id(result, "n_removed_lines") == [0] * 4 + [1] * 16

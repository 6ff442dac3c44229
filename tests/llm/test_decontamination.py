import random
from itertools import combinations

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_words,
    create_df,
    generate_text,
)
from tonegauge.llm.decontamination import (
    SPACED_SEED_MASKS,
    MIN_MATCHES,
    WINDOW_SIZE,
    find_overlaps,
    flag_contaminated,
)


def benchmark(spark, items):
    return create_df(spark, enumerate(items), "item_id long, text string")


def test_spaced_seeds_cover_all_allowed_substitution_patterns():
    shifted_masks = [
        int(mask, 2) << shift
        for mask in SPACED_SEED_MASKS
        for shift in range(WINDOW_SIZE - len(mask) + 1)
    ]
    for substitutions in combinations(range(WINDOW_SIZE), WINDOW_SIZE - MIN_MATCHES):
        assert any(
            seed & sum(1 << position for position in substitutions) == 0
            for seed in shifted_masks
        )


def test_overlaps_match_brute_force(spark, either_plan):
    rng = random.Random(1)
    items = [generate_text(("item", n), n) for n in (7, 8, 12, 13, 14, 16, 25, 40)]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text('long', 60_000)} {items[-1]}",
        generate_text(("item", 16), 9),
        " ".join(items[5].split()[9:]),
    ]
    for i in range(160):
        item = items[i % len(items)]
        perturbed = replace_words(
            item, [k for k in range(len(item.split())) if rng.random() < i / 500], i
        )
        texts.append(
            f"{generate_text(i, i % 3 * 9)} {perturbed} {generate_text(-i, i % 5)}"
        )
    expected = {
        (doc_id, item_id, min(positions), max(positions) + 1, len(positions))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (positions := brute_force.find_contaminated_positions(text, item))
    }
    actual = find_overlaps(
        documents(spark, texts), benchmark(spark, [*items, *EDGE_CASE_TEXTS])
    ).collect()
    assert 40 < len(expected) < 140 and sorted(map(tuple, actual)) == sorted(expected)


def test_detects_contamination_with_case_punctuation_or_every_sixth_word_changed(spark):
    item = generate_text("item", 30)
    texts = [
        item.upper().replace(" ", ",\n"),
        replace_words(item, range(5, 30, 6)),
        replace_words(item, range(0, 30, 3)),
        None,
    ]
    flagged_df = flag_contaminated(
        documents(spark, texts), benchmark(spark, [item, item])
    )
    expected = [(True, 2, 30), (True, 2, 25), (False, 0, 0), (False, 0, 0)]
    assert (
        collect_by_id(flagged_df, "contaminated", "n_items", "n_matched_tokens")
        == expected
    )


def test_empty_benchmark_flags_no_documents(spark):
    assert collect_by_id(
        flag_contaminated(
            documents(spark, [generate_text(1, 30)]), benchmark(spark, [])
        ),
        "contaminated",
    ) == [False]


def test_duplicate_items_with_null_ids_are_counted_once(spark):
    items_df = create_df(
        spark, [(None, generate_text(1, 30))] * 2, "item_id string, text string"
    )
    assert collect_by_id(
        flag_contaminated(documents(spark, [generate_text(1, 30)]), items_df), "n_items"
    ) == [1]

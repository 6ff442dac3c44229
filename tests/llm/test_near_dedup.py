import random
from itertools import pairwise

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_words,
    create_df,
    generate_text,
)
from tonegauge.llm import near_dedup
from tonegauge.llm.components import connected_components
from tonegauge.llm.darts import NO_DART, compute_dart_signatures
from tonegauge.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)


@pytest.mark.parametrize("n_elements", [1, 20, 3000])
def test_signature_match_rate_estimates_weighted_jaccard(n_elements):
    rng = np.random.default_rng(n_elements)
    elements = rng.integers(0, 2**64, n_elements, np.uint64)
    weights_a, weights_b = rng.uniform(0.2, 4, (2, n_elements))
    set_ids = np.repeat([0, 2], n_elements)
    signatures = compute_dart_signatures(
        set_ids, np.tile(elements, 2), np.concatenate([weights_a, weights_b]), 3, 2048
    )
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert (signatures[0] == signatures[2]).mean() == pytest.approx(
        similarity, abs=0.04
    )
    assert (signatures[1] == NO_DART).all() and (signatures[0] != NO_DART).all()
    assert (
        compute_dart_signatures(set_ids[:n_elements], elements, weights_a, 1, 2048)[0]
        == signatures[0]
    ).all()


@pytest.mark.parametrize("scale", [1e-12, 1e-3, 30, 1e12])
def test_signature_match_rate_is_scale_invariant(scale):
    rng = np.random.default_rng(1)
    elements = rng.integers(0, 2**64, 200, np.uint64)
    weights_a = scale * rng.lognormal(0, 1.5, 200)
    weights_b = weights_a * rng.uniform(0.4, 2.5, 200)
    signatures = compute_dart_signatures(
        np.repeat([0, 1], 200),
        np.tile(elements, 2),
        np.concatenate([weights_a, weights_b]),
        2,
        4096,
    )
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        similarity, abs=0.03
    )


def test_ignores_elements_with_non_positive_weights():
    elements = np.array([7, 7, 8, 9, 8], np.uint64)
    baseline, padded, empty = compute_dart_signatures(
        np.array([0, 1, 1, 1, 2]), elements, np.array([2, 2, 0, -1, 0]), 3, 64
    )
    assert (baseline == padded).all() and (empty == NO_DART).all()


def test_clusters_match_brute_force(spark, either_plan):
    long_text = generate_text("long", 50_000)
    edit_chain = [generate_text("chain", 120)]
    for step in range(8):
        edit_chain.append(
            replace_words(edit_chain[-1], [10 + 12 * step, 16 + 12 * step])
        )
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *edit_chain[::-1],
        *(
            replace_words(
                generate_text(i // 2, 100), range(7, 7 + i % 2 * (i // 2 % 5) * 9, 9)
            )
            for i in range(40)
        ),
        long_text,
        replace_words(long_text, range(0, 50_000, 100)),
        "la " * 100,
        "la " * 90,
        "la " * 30,
    ]
    result = near_duplicate_classes(documents(spark, texts))
    assert collect_by_id(
        result, "class_id"
    ) == brute_force.find_near_duplicate_clusters(texts)


def test_similarity_threshold_is_inclusive_lower_bound(spark):
    texts = [
        generate_text("a", 104),
        generate_text("a", 84),
        generate_text("b", 104),
        generate_text("b", 83),
    ]
    assert collect_by_id(
        near_duplicate_classes(documents(spark, texts)), "class_id"
    ) == [0, 0, 2, 3]


def test_finds_duplicates_across_blocks_of_large_candidate_group(spark, either_plan):
    rng = random.Random(3)
    base = generate_text("base", 150)
    template = generate_text("template", 200)
    variants = [
        replace_words(template, rng.sample(range(5, 195, 5), 5), i) for i in range(20)
    ]
    texts = [
        template,
        *(
            replace_words(base, rng.sample(range(150), rng.randint(1, 4)), i)
            for i in range(60)
        ),
        *variants,
        *(replace_words(text, [0], "twin") for text in variants),
        *(f"{generate_text('shared', 80)} {generate_text(i, 30)}" for i in range(30)),
    ]
    result = near_duplicate_classes(
        documents(spark, texts), SimilarityConfig(block_documents=4)
    )
    assert collect_by_id(
        result, "class_id"
    ) == brute_force.find_near_duplicate_clusters(texts)


def test_skips_cross_block_comparison_for_documents_sharing_only_a_template(
    spark, monkeypatch
):
    original_fn = near_dedup._seats_across_blocks
    member_counts = []

    def record_member_count(members, similarity):
        member_counts.append(members.count())
        return original_fn(members, similarity)

    monkeypatch.setattr(near_dedup, "_seats_across_blocks", record_member_count)
    texts = [
        f"{generate_text('template', 89)} {generate_text(i, 15)}" for i in range(40)
    ]
    result = near_duplicate_classes(
        documents(spark, texts), SimilarityConfig(block_documents=4)
    )
    assert collect_by_id(result, "class_id") == list(range(40)) and member_counts == [0]


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (5, text),
        *[(3, replace_words(text, [50]))] * 2,
        (9, other_text),
        (None, other_text),
        (7, None),
        (8, None),
    ]
    deduped_df = drop_near_duplicates(
        create_df(spark, rows, "doc_id long, text string")
    )
    assert collect_by_id(deduped_df, "doc_id") == [3, 7, 8, 9, None]


def test_connected_components_on_long_path_and_large_star_graphs(spark):
    path = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *(sorted(pair, reverse=True) for pair in pairwise(path)),
        *((2000, leaf) for leaf in range(100, 1500)),
    ]
    actual = dict(
        connected_components(
            create_df(spark, edges, "node long, parent long")
        ).collect()
    )
    assert actual == dict.fromkeys(range(-19, 20), -20) | dict.fromkeys(
        [*range(101, 1500), 2000], 100
    )

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.llm import brute_force
from tests.llm.corpus import collect_by_id, create_df
from tonegauge.llm.mixing import (
    cycling_weights,
    replicate_rows,
    named_weights,
    plan_mix,
)

COLUMNS = "doc_id long, text string, source string"
N_DOCUMENTS = {
    "big": 4000,
    "Zed": 600,
    "a": 30,
    "é": 250,
    "￿": 900,
    "😀": 5,
    None: 700,
    "": 400,
}
SOURCES = [source for source, n in N_DOCUMENTS.items() for _ in range(n)]
ROWS = [(i, "w " * (i % 20) or None, source) for i, source in enumerate(SOURCES)] + [
    (-1, None, "void")
]


def test_mix_meets_capped_and_redistributed_targets(spark, either_plan):
    source_sizes = Counter()
    for _, text, source in ROWS:
        source_sizes[source] += len(brute_force.words_of(text))
    targets = brute_force.compute_mix_targets(source_sizes)
    plan_df = plan_mix(create_df(spark, ROWS, COLUMNS), cycling_weights([1, 2, 3]))
    rows = plan_df.collect()

    assert len(rows) == len(ROWS)
    assert {row.source: row.source_size for row in rows} == source_sizes
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert all(
        math.floor(row.rate) <= row.n_copies <= math.ceil(row.rate) <= 3 for row in rows
    )
    sampled_sizes = dict(
        replicate_rows(plan_df).groupBy("source").sum("size").collect()
    )
    for source, n in N_DOCUMENTS.items():
        assert abs(sampled_sizes[source] - targets[source]) <= 4 * math.sqrt(n)


def test_extra_copy_probability_equals_fractional_part_of_rate(spark):
    docs = spark.range(40_000).select(
        col("id").alias("doc_id"), lit("a").alias("source")
    )
    plan_df = plan_mix(
        docs, named_weights({"a": 1}), size=lit(1), budget_share=2.3, seeds=[0]
    )
    assert dict(plan_df.groupBy("n_copies").count().collect()) == pytest.approx(
        {2: 28_000, 3: 12_000}, abs=300
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = create_df(spark, ROWS, COLUMNS)
    weights = named_weights({}, default=1)
    baseline = collect_by_id(plan_mix(docs, weights), "n_copies")
    assert collect_by_id(plan_mix(docs.repartition(7), weights), "n_copies") == baseline
    assert collect_by_id(plan_mix(docs, weights, seeds=[99]), "n_copies") != baseline


def test_oversized_budget_is_capped_by_max_repeats(spark):
    docs = create_df(
        spark,
        [(1, 4, "a"), (2, 6, None), (3, 5, "unlisted")],
        "doc_id long, n_tokens int, source string",
    )
    plan_df = plan_mix(
        docs,
        named_weights({"a": 1, None: 9}),
        size=col("n_tokens"),
        budget_share=9,
        max_repeats=2,
    )
    assert sorted(collect_by_id(replicate_rows(plan_df), "doc_id", "copy")) == [
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 1),
    ]


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        named_weights({"a": -1})

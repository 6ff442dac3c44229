"""Tests for scoring when only the weights of the most frequent slots are broadcast. All data is synthetic."""

import random

import numpy as np
import pytest

from tests.compare import assert_same_rows, rows_of
from tests.samples import create_df
from tonegauge.operators import joins, split_rows, topics
from tonegauge.operators.slot_weights import SlotWeights, WeightCount

SLOTS = [[1, 2], [1, 2, 3], [1, 2, 3], [4, 4, 1, 5], [6], [2, 9], [], None]


@pytest.mark.parametrize("broadcast_limit", [joins.DEFAULT_BROADCAST_LIMIT, 0])
def test_scores_include_common_and_rare_slots(
    spark, monkeypatch, set_conf, broadcast_limit
):
    monkeypatch.setattr(split_rows, "MAX_BROADCAST_WEIGHTS", 4)
    set_conf(joins.BROADCAST_LIMIT_SETTING, str(broadcast_limit))
    weight_map = {
        (slot, output): 10.0**slot + output
        for slot in range(1, 7)
        for output in range(1 + slot % 2)
    }
    weight_rows = [(0, *key, weight) for key, weight in weight_map.items()]
    weights = SlotWeights(
        create_df(
            spark, weight_rows, "variant int, slot int, output int, weight double"
        ),
        WeightCount(6, len(weight_rows)),
        intercept=np.array([[0.0, 1.0]]),
        per_token=np.array([[0.25, 0.25]]),
    )
    rows = [(str(slots), slots) for slots in SLOTS]
    expected = [
        (
            name,
            *(
                output
                + sum(
                    (0.25 + weight_map.get((slot, output), 0) for slot in slots or []),
                    0.0,
                )
                for output in (0, 1)
            ),
        )
        for name, slots in rows
    ]

    split = split_rows.SplitRows.of(
        create_df(spark, rows, "name string, slots array<int>"), n_outputs=2
    )
    assert rows_of(split.common) == [(1,), (2,)]
    with split.scored(weights, "scores") as scored_df:
        assert scored_df.columns == ["name", "slots", "scores"]
        assert_same_rows(
            scored_df.selectExpr("name", "scores[0]", "scores[1]"), expected
        )


def test_topic_mix_is_independent_of_broadcast_weight_limit(spark, monkeypatch):
    rng = random.Random(2)
    posts = [
        (
            rng.choice(["North", "South", None]),
            [f"word{n % 3}x{int(rng.paretovariate(0.7))}" for _ in range(n % 7)],
        )
        for n in range(300)
    ]
    df = create_df(
        spark,
        [*posts, *posts[:40], ("North", None)],
        "airline string, tokens array<string>",
    )
    expected = rows_of(topics.topic_mix(df, "airline", n_topics=3, max_iterations=3))
    monkeypatch.setattr(split_rows, "MAX_BROADCAST_WEIGHTS", 9)
    assert_same_rows(
        topics.topic_mix(df, "airline", n_topics=3, max_iterations=3), expected
    )

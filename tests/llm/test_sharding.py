import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from tests.llm import brute_force
from tests.llm.corpus import create_df
from tonegauge.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_move,
    shard_for_key,
)


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(1)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        2**32 - 1,
        *(rng.getrandbits(64) - 2**63 for _ in range(500)),
    ]
    shard_counts = [1, 2, 16, 17, 1000, 2**31 - 1]
    rows = (
        create_df(spark, zip(keys), "key long")
        .select("key", *(jump_hash(col("key"), n) for n in shard_counts))
        .collect()
    )
    assert [list(row[1:]) for row in rows] == [
        [brute_force.jump_hash(row.key, n) for n in shard_counts] for row in rows
    ]


def test_shards_are_balanced_and_rows_move_only_to_new_shard(spark):
    df = spark.range(34_000).toDF("doc_id")
    shard_sizes = dict(df.groupBy(shard_for_key("doc_id", 17)).count().collect())
    assert sorted(shard_sizes) == list(range(17)) and all(
        1820 < size < 2180 for size in shard_sizes.values()
    )
    assert dict(
        find_rows_to_move(df, 16, 17).groupBy("new_shard").count().collect()
    ) == {16: shard_sizes[16]}


def test_slots_are_contiguous_and_ordered_by_key_under_skew(spark, either_plan):
    keys = [*range(600), *[7] * 900, None, None]
    slots_by_shard = defaultdict(dict)
    for row in assign_shards(
        create_df(spark, zip(keys), "doc_id long").repartition(8), 5
    ).collect():
        slots_by_shard[row.shard][row.slot] = -1 if row.doc_id is None else row.doc_id
    assert sum(map(len, slots_by_shard.values())) == len(keys)
    assert sum(
        len(set(key_by_slot.values())) for key_by_slot in slots_by_shard.values()
    ) == len(set(keys))
    for key_by_slot in slots_by_shard.values():
        assert [key_by_slot[slot] for slot in range(len(key_by_slot))] == sorted(
            key_by_slot.values()
        )


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError):
        shard_for_key("doc_id", 0)

"""Tests for physical plans and the join strategies used only on large or skewed inputs."""

import pytest
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from tests.llm.corpus import documents, create_df
from tonegauge.llm.documents import row_key, join_findings
from tonegauge.llm.joins import salted_join_with_counts, salted_join
from tonegauge.operators.joins import BROADCAST_LIMIT_SETTING
from tonegauge.workspace import spill


@pytest.fixture(autouse=True)
def nothing_is_small(set_conf):
    set_conf(BROADCAST_LIMIT_SETTING, "0")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.enabled", "false")


def test_salted_join_with_counts_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(9_000).withColumn(
        "key", greatest(col("id") - 8_997, lit(0))
    )
    lookup_df = create_df(
        spark,
        [(0, 8_998, "hot"), (1, 1, "cold")],
        "key bigint, n_rows bigint, name string",
    )
    joined = (
        salted_join_with_counts(skewed_df, lookup_df, ["key"], "id", "left")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted((row.id, row.name) for row in joined) == list(
        enumerate(["hot"] * 8_998 + ["cold", None])
    )
    assert (
        max(
            sum(row.task == partition_id for row in joined) for partition_id in range(4)
        )
        < 4_500
    )


def test_many_to_many_salted_join_distributes_hot_key_without_duplicates(spark):
    skewed_df = spark.range(9_000).withColumn(
        "key", greatest(col("id") - 8_997, lit(0))
    )
    lookup_df = create_df(
        spark,
        [(0, "a"), (0, "b"), (1, "c"), (5, "unused"), (None, "no key")],
        "key bigint, name string",
    )
    joined = (
        salted_join(skewed_df, lookup_df, ["key"], "id")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    expected = [(i, name) for i in range(8_998) for name in "ab"] + [(8_998, "c")]
    assert sorted((row.id, row.name) for row in joined) == expected
    assert (
        max(
            sum(row.task == partition_id for row in joined) for partition_id in range(4)
        )
        < 9_000
    )


def test_join_findings_prunes_unused_text_column_before_shuffle(spark, capsys):
    docs = spill(documents(spark, ["a", None]))
    joined_df = join_findings(
        docs,
        docs.select(row_key().alias("key")),
        row_key(),
        lambda found: {"found": found},
    )
    joined_df.select("doc_id", "found").explain("formatted")
    exchanges = [
        node for node in capsys.readouterr().out.split("\n\n") if ") Exchange\n" in node
    ]
    assert exchanges and not any("text#" in node for node in exchanges)

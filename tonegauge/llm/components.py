"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, count_if, explode, when

from tonegauge.llm.joins import salted_join_with_counts
from tonegauge.workspace import spill


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its component, given edges `(node, parent)` with `node > parent`.

    The minimum node itself has no row. A node's neighbours are only aggregated or salted, never collected. Each
    step is materialised, so losing an executor recomputes at most one step.
    """
    edges = spill(edges.select("node", "parent").distinct())
    while not _is_star_forest(edges):
        edges = spill(_small_star(spill(_large_star(edges))))
    return edges


def _compute_node_stats(edges: DataFrame) -> DataFrame:
    """Compute each node's child count, parent count and the minimum of itself and its neighbours."""
    endpoints = edges.select(explode(array("node", "parent")).alias("end"), "parent")
    is_parent = col("end") == col("parent")
    return endpoints.groupBy("end").agg(
        count_if(is_parent).alias("n_children"),
        count_if(~is_parent).alias("n_parents"),
        F.min("parent").alias("least"),
    )


def _is_star_forest(edges: DataFrame) -> bool:
    return (
        _compute_node_stats(edges)
        .where((col("n_parents") > 0) & (col("n_parents") + col("n_children") > 1))
        .count()
        == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's children to its minimum parent."""
    internal_nodes = _compute_node_stats(edges).where(
        (col("n_parents") > 0) & (col("n_children") > 0)
    )
    min_parents = spill(
        internal_nodes.select(
            col("end").alias("parent"), "least", col("n_children").alias("n_rows")
        )
    )
    joined = salted_join_with_counts(edges, min_parents, ["parent"], "node", "left")
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its minimum parent."""
    min_parents = spill(
        edges.groupBy("node").agg(
            F.min("parent").alias("least"), count("*").alias("n_rows")
        )
    )
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    joined = salted_join_with_counts(edges, min_parents, ["node"], "parent")
    return joined.select(child.alias("node"), col("least").alias("parent")).distinct()

"""Near-duplicate detection using LSH banding of DartMinHash signatures, with exact verification of every edge.

1. Exact duplicates are handled separately. Each distinct text is assigned to one bucket per signature band.
2. Buckets with the same minimum document id (the pivot) form a candidate group. Every candidate pair shares a group.
3. Each group is verified exactly within a task, which emits at most one edge per member rather than all pairs.
   Large groups are split into bounded blocks that each include the pivot and one random member, so a cluster of
   near duplicates of any size is connected in linear time.
4. Members of large groups that remain outside the largest cluster, and share enough shingles to possibly match,
   are compared against all other blocks. This ensures that no candidate is dropped.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    sha2,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tonegauge.llm.components import connected_components
from tonegauge.llm.darts import compute_dart_signatures
from tonegauge.llm.documents import WORD_PATTERN, join_findings
from tonegauge.llm.joins import (
    broadcast_if_small,
    is_broadcastable,
    salted_join_with_counts,
    salted_join,
)
from tonegauge.llm.shingles import compute_shingles, cluster_similar_texts
from tonegauge.llm.tasks import map_texts
from tonegauge.llm.tokens import combine_hashes
from tonegauge.workspace import spill


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts match if the weighted Jaccard similarity of their shingle counts is at least `threshold`.
    With the default bands, the false negative rate for a pair at exactly 0.8 is about 1 in 20 million.
    The mean block size bounds memory use per task.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_width: int = 4
    block_documents: int = 256
    block_shingles: int = 300_000


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `class_id`, the minimum `doc_id` in the row's cluster, and `is_duplicate`, true if the two ids differ.

    Words are compared without normalisation. Texts shorter than one shingle match only texts with the same words.
    Null and blank texts never match. Rows that share an id are treated as one document with all of their edges.
    Rows with a null id are excluded from matching, get a null `class_id` and are never flagged as duplicates.
    """
    eligible_docs = docs.select(col("doc_id").cast("long"), "text").where(
        col("doc_id").isNotNull() & col("text").rlike(WORD_PATTERN)
    )
    signatures = spill(_compute_signatures(eligible_docs, similarity))
    digest_groups = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("original"), count("*").alias("n_rows")
    )
    signatures = salted_join_with_counts(
        signatures,
        spill(digest_groups.where(col("n_rows") > 1)),
        ["digest"],
        "doc_id",
        "left",
    )
    is_exact_duplicate = coalesce(col("doc_id") != col("original"), lit(False))

    members = spill(_build_candidate_groups(signatures.where(~is_exact_duplicate)))
    texts = spill(_get_candidate_texts(members, eligible_docs).distinct())
    exact_duplicate_edges = signatures.where(is_exact_duplicate).select(
        col("doc_id").alias("node"), col("original").alias("parent")
    )
    classes = _cluster_candidates(members, texts, exact_duplicate_edges, similarity)

    def build_cluster_columns(match: Column) -> dict[str, Column]:
        return {
            "class_id": coalesce(match["parent"], "doc_id"),
            "is_duplicate": match.isNotNull(),
        }

    return join_findings(
        docs,
        classes.withColumnRenamed("node", "key"),
        col("doc_id"),
        build_cluster_columns,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id document in each cluster, deduplicated on id and text, and all rows with a null id."""
    clustered = near_duplicate_classes(docs.select("doc_id", "text"), similarity).where(
        col("doc_id").isNotNull()
    )
    id_counts = clustered.groupBy("doc_id", "is_duplicate").count()
    affected_ids = spill(id_counts.where(col("is_duplicate") | (col("count") > 1)))
    unaffected_docs = docs.join(
        broadcast_if_small(affected_ids),
        docs["doc_id"] == affected_ids["doc_id"],
        "left_anti",
    )
    repeated_ids = affected_ids.where(~col("is_duplicate"))
    if repeated_ids.isEmpty():
        return unaffected_docs
    repeated_docs = docs.join(
        broadcast_if_small(repeated_ids),
        docs["doc_id"] == repeated_ids["doc_id"],
        "left_semi",
    )
    return unaffected_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_batch_signatures(batch: pa.RecordBatch) -> Iterator[list]:
        n_docs = batch.num_rows
        n_bands = similarity.n_bands
        shingles = compute_shingles(batch["text"].to_pylist(), similarity.shingle_words)
        signatures = compute_dart_signatures(
            *shingles, n_docs, n_bands * similarity.band_width
        )
        buckets = combine_hashes(*signatures.reshape(-1, similarity.band_width).T).view(
            np.int64
        )
        bands = pa.ListArray.from_arrays(np.arange(n_docs + 1) * n_bands, buckets)
        sizes = np.bincount(shingles.owners, shingles.counts, n_docs).astype(np.int64)
        yield [batch["doc_id"], batch["digest"], sizes, bands]

    with_digest = docs.withColumn("digest", unhex(sha2("text", 224)))
    return map_texts(
        with_digest,
        compute_batch_signatures,
        "doc_id long, digest binary, size long, buckets array<long>",
    )


def _build_candidate_groups(signatures: DataFrame) -> DataFrame:
    doc_buckets = signatures.select(
        "doc_id", "size", explode("buckets").alias("bucket")
    )
    buckets = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("n_rows")
    )
    shared_buckets = spill(buckets.where(col("n_rows") > 1))
    return (
        salted_join_with_counts(doc_buckets, shared_buckets, ["bucket"], "doc_id")
        .select("pivot", "doc_id", "size")
        .distinct()
    )


def _get_candidate_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    return texts.join(
        broadcast_if_small(members.select("doc_id")), "doc_id", "left_semi"
    )


def _cluster_candidates(
    members: DataFrame,
    texts: DataFrame,
    known_edges: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    large_groups = spill(
        members.groupBy("pivot")
        .agg(
            count("*").alias("n_rows"),
            _count_blocks(col("size"), similarity).alias("n_blocks"),
            min_by("doc_id", xxhash64("doc_id", "pivot")).alias("witness"),
        )
        .where(col("n_blocks") > 1)
    )
    with_block_counts = salted_join_with_counts(
        members, large_groups, ["pivot"], "doc_id", "left"
    )
    n_blocks = coalesce("n_blocks", lit(1))
    in_all_blocks = (col("doc_id") == col("pivot")) | (col("doc_id") == col("witness"))
    blocks = when(in_all_blocks, sequence(lit(0), n_blocks - 1)).otherwise(
        array(_assign_block(n_blocks))
    )
    tile_assignments = with_block_counts.select(
        "pivot", explode(blocks).alias("tile"), "doc_id"
    )
    classes = connected_components(
        _verify_candidate_pairs(tile_assignments, texts, similarity).unionByName(
            known_edges
        )
    )
    if large_groups.isEmpty():
        return classes

    unresolved = spill(
        _find_unresolved_candidates(
            with_block_counts.where(col("n_blocks").isNotNull()).select(
                *members.columns
            ),
            classes,
        )
    )
    if unresolved.isEmpty():
        return classes
    viable_candidates = spill(_prune_candidates(unresolved, texts, similarity))
    cross_block_edges = _verify_candidate_pairs(
        _seats_across_blocks(viable_candidates, similarity), texts, similarity
    )
    return connected_components(classes.unionByName(cross_block_edges))


def _find_unresolved_candidates(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Return members of groups that still span multiple clusters. `is_outsider` flags those outside the largest."""
    clustered = spill(
        members.join(
            broadcast_if_small(classes), col("doc_id") == col("node"), "left"
        ).select(*members.columns, coalesce("parent", "doc_id").alias("class_id"))
    )
    multi_cluster_groups = spill(
        clustered.groupBy("pivot", "class_id")
        .count()
        .groupBy("pivot")
        .agg(
            F.max(struct("count", "class_id")).alias("largest"),
            F.sum("count").alias("n_rows"),
        )
        .where(col("largest.count") < col("n_rows"))
    )
    outside_largest_cluster = col("class_id") != col("largest.class_id")
    unresolved = salted_join_with_counts(
        clustered, multi_cluster_groups, ["pivot"], "doc_id"
    )
    return unresolved.select(
        *members.columns, outside_largest_cluster.alias("is_outsider")
    )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop candidates with too many unique shingles to reach the similarity threshold with any other member.

    The intersection of two texts contains only non-unique shingles, while their union includes the unique shingles
    of both, which gives an upper bound on similarity. This eliminates buckets caused by a passage or template shared
    by otherwise unrelated documents.
    """

    def explode_shingles(batch: pa.RecordBatch) -> Iterator[list]:
        doc_indices, shingle_hashes = compute_shingles(
            batch["text"].to_pylist(), similarity.shingle_words
        ).occurrences()
        yield [
            batch["doc_id"].take(doc_indices),
            np.bincount(doc_indices)[doc_indices],
            shingle_hashes.view(np.int64),
        ]

    unique_shingle_counts = (
        map_texts(
            _get_candidate_texts(members, texts),
            explode_shingles,
            "doc_id long, size long, shingle long",
        )
        .groupBy("shingle")
        .agg(
            count("*").alias("n_texts"),
            F.min("doc_id").alias("doc_id"),
            F.min("size").alias("size"),
        )
        .where(col("n_texts") == 1)
        .groupBy("doc_id", "size")
        .count()
    )
    with_unique_counts = spill(
        members.join(unique_shingle_counts, ["doc_id", "size"], "left").withColumn(
            "n_own", zeroifnull("count")
        )
    )
    group_stats = spill(
        with_unique_counts.groupBy("pivot").agg(
            F.min("n_own").alias("least_own"), count("*").alias("n_rows")
        )
    )
    max_similarity = (col("size") - col("n_own")) / (col("size") + col("least_own"))
    viable_candidates = salted_join_with_counts(
        with_unique_counts, group_stats, ["pivot"], "doc_id"
    ).where(max_similarity >= similarity.threshold)
    return viable_candidates.select(*members.columns)


def _seats_across_blocks(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign members to one tile per block pair, skipping pairs that lie entirely within the largest cluster."""
    outside_largest_cluster = col("is_outsider")
    size = col("size")
    block_counts = spill(
        members.groupBy("pivot")
        .agg(
            count("*").alias("n_rows"),
            _count_blocks(when(outside_largest_cluster, size), similarity).alias(
                "n_outer"
            ),
            _count_blocks(when(~outside_largest_cluster, size), similarity).alias(
                "n_inner"
            ),
        )
        .where(col("n_outer") > 0)
    )
    n_outer = col("n_outer")
    n_blocks = col("n_outer") + col("n_inner")
    block = when(outside_largest_cluster, _assign_block(n_outer)).otherwise(
        n_outer + _assign_block(col("n_inner"))
    )
    paired_blocks = sequence(
        lit(0), when(outside_largest_cluster, n_blocks).otherwise(n_outer) - 1
    )
    tiles = transform(
        paired_blocks,
        lambda other: least(block, other) * n_blocks + greatest(block, other),
    )
    return salted_join_with_counts(members, block_counts, ["pivot"], "doc_id").select(
        "pivot", explode(tiles).alias("tile"), "doc_id"
    )


def _verify_candidate_pairs(
    tile_assignments: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def find_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        ids = tile["doc_id"].to_numpy()
        parents = ids[
            cluster_similar_texts(
                tile["text"].to_pylist(), similarity.shingle_words, similarity.threshold
            )
        ]
        return pa.table({"node": ids[parents < ids], "parent": parents[parents < ids]})

    if is_broadcastable(tile_assignments):
        tile_texts = texts.join(broadcast(tile_assignments), "doc_id")
    else:
        # A pivot is assigned to every block, so salt the join to avoid replicating its text in a single task.
        tile_texts = salted_join(tile_assignments, texts, ["doc_id"], "tile")
    return tile_texts.groupBy("pivot", "tile").applyInArrow(
        find_edges, "node long, parent long"
    )


def _count_blocks(size: Column, similarity: SimilarityConfig) -> Column:
    """Return the number of blocks needed for a group, ignoring rows with a null `size`."""
    return ceil(
        greatest(
            count(size) / similarity.block_documents,
            F.sum(size) / similarity.block_shingles,
        )
    )


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_blocks)

"""Word shingle multisets, and exact Jaccard similarity within a bounded block of texts."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tonegauge.llm.tokens import (
    combine_hashes,
    concat_ranges,
    tokenize,
    verbatim_alphabet,
    window_hashes,
)

_MATRIX_CELLS = 1 << 21


class Shingles(NamedTuple):
    """Sparse shingle counts: the shingle with hash `elements[i]` occurs `counts[i]` times in text `owners[i]`."""

    owners: np.ndarray
    elements: np.ndarray
    counts: np.ndarray

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a text index and a hash for each shingle occurrence.

        Each hash includes the occurrence number, so set Jaccard similarity equals weighted Jaccard similarity.
        """
        occurrence_hashes = combine_hashes(
            np.repeat(self.elements, self.counts), concat_ranges(self.counts)
        )
        return np.repeat(self.owners, self.counts), occurrence_hashes


def compute_shingles(texts: Sequence[str | None], shingle_size: int) -> Shingles:
    """Count the shingles of `shingle_size` words in one or more texts.

    A shorter text yields a single shingle, or none if it has no words.
    """
    tokens = tokenize(texts, verbatim_alphabet())
    shingle_hashes = window_hashes(tokens.hashes, shingle_size)

    def get_text_shingles(start: int, end: int) -> np.ndarray:
        is_short = end - start < shingle_size
        return (
            window_hashes(tokens.hashes[start:end], end - start)
            if is_short
            else shingle_hashes[start : end - shingle_size + 1]
        )

    histograms = (
        np.unique(get_text_shingles(*bounds), return_counts=True)
        for bounds in pairwise(tokens.bounds.tolist())
    )
    elements, counts = zip(*histograms)
    text_indices = np.repeat(
        np.arange(len(texts)), [len(hashes) for hashes in elements]
    )
    return Shingles(text_indices, np.concatenate(elements), np.concatenate(counts))


def cluster_similar_texts(
    texts: Sequence[str | None], shingle_size: int, threshold: float
) -> np.ndarray:
    """Label each text with the lowest text index in its connected component.

    Two texts share an edge if their weighted Jaccard similarity is at least `threshold`.
    """
    text_indices, elements = compute_shingles(texts, shingle_size).occurrences()
    sizes = np.bincount(text_indices, minlength=len(texts))
    intersections = _count_pairwise_intersections(text_indices, elements, len(texts))
    adjacency = (
        intersections / np.maximum(sizes[:, None] + sizes - intersections, 1)
        >= threshold
    )
    labels = np.arange(len(texts))
    while True:
        min_labels = (
            np.where(adjacency, labels, labels[:, None])
            .min(axis=1, initial=len(texts))
            .clip(max=labels)
        )
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]


def _count_pairwise_intersections(
    set_indices: np.ndarray, elements: np.ndarray, n_sets: int
) -> np.ndarray:
    """Compute pairwise intersection sizes as a matrix product, using only elements that occur in multiple sets."""
    order = np.argsort(elements)
    equals_previous = np.diff(elements[order]) == 0
    is_shared = np.zeros(len(order), bool)
    is_shared[1:] |= equals_previous
    is_shared[:-1] |= equals_previous
    rows = set_indices[order[is_shared]]
    values = elements[order[is_shared]]
    columns = np.cumsum(np.diff(values, prepend=values[:1]) != 0)
    n_columns = columns.max(initial=-1) + 1
    block_size = _MATRIX_CELLS // n_sets
    intersections = np.zeros((n_sets, n_sets))
    for block_start in range(0, n_columns, block_size):
        block = slice(
            *np.searchsorted(columns, [block_start, block_start + block_size])
        )
        incidence = np.zeros(
            (n_sets, min(block_size, n_columns - block_start)), np.float32
        )
        incidence[rows[block], columns[block] - block_start] = 1
        intersections += incidence @ incidence.T
    return intersections

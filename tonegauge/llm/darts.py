"""DartMinHash (Christiani, 2020): MinHash signatures for sparse weighted sets.

Each element seeds pseudorandom points (darts) in a weight-rank plane, identical for all sets. A dart hits a set if it
lies below the set's weight for that element. Each dart maps to one signature coordinate, which stores the
minimum-rank hit. Two sets then match in a coordinate with probability equal to their weighted Jaccard similarity.

Both axes are split at 1, 3, 7, 15 and so on: weight into strips, and rank into bands. The intersection of strip `s` and
band `b` has 2^b columns by 2^s rows of unit-area regions, each with Poisson(1) darts. Only regions below a set's
weights are sampled, in ascending rank order, until every coordinate is hit. So `n` elements cost about n + k log k
regions instead of `k` hashes each, and very small or large weights add only a logarithmic factor.
"""

import math
from typing import NamedTuple

import numpy as np

from tonegauge.llm.tokens import combine_hashes, concat_ranges, mix_hashes

NO_DART = np.iinfo(np.uint64).max

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)])
_DARTS_BY_16_BITS = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)


class _Strips(NamedTuple):
    """Parallel arrays: set `owners[i]` covers fraction `covered[i]` of strip `hashes[i]`, of width `widths[i]`."""

    owners: np.ndarray
    hashes: np.ndarray
    widths: np.ndarray
    covered: np.ndarray


def compute_dart_signatures(
    set_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray, n_sets: int, k: int
) -> np.ndarray:
    """Return the minimum dart rank in each of `k` coordinates (at most 4,096), with one row per set.

    Set `set_ids[i]` contains the 64-bit hash `elements[i]` with finite weight `weights[i]`. Non-positive weights are
    ignored, and empty sets get `NO_DART` in every coordinate.
    """
    signatures = np.full((n_sets, k), NO_DART)
    strips = _build_strips(set_ids, elements, weights)
    total_weights = np.bincount(strips.owners, strips.widths * strips.covered, n_sets)
    # Start high-weight sets with just enough of the first band to fill every coordinate with 95% probability.
    levels = -np.log2(np.maximum(total_weights / (k * (math.log(k) + 3)), 1)).astype(
        np.int64
    )
    while len(strips.owners):
        _fill_signatures(signatures, strips, levels[strips.owners])
        is_incomplete = (signatures == NO_DART).any(axis=1)[strips.owners]
        strips = _Strips(*(field[is_incomplete] for field in strips))
        levels += 1
    return signatures


def _build_strips(
    set_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray
) -> _Strips:
    n_strips = np.frexp(np.ceil(np.maximum(weights, 0.0)))[1].astype(np.int64)
    element_idx = np.repeat(np.arange(len(elements)), n_strips)
    strip_numbers = concat_ranges(n_strips)
    widths = np.exp2(strip_numbers)
    coverage = np.minimum((weights[element_idx] - (widths - 1)) / widths, 1)
    return _Strips(
        set_ids[element_idx],
        combine_hashes(elements[element_idx], strip_numbers),
        widths,
        coverage,
    )


def _fill_signatures(
    signatures: np.ndarray, strips: _Strips, levels: np.ndarray
) -> None:
    """Fill empty coordinates in place with hits from band `level`, or the first 2^level of band 0 if it is negative.

    Ranks are encoded as the band index plus the dart's relative offset within the band, which preserves their order.
    """
    bands = np.maximum(levels, 0)
    rank_limits = np.exp2(np.minimum(levels, 0))
    weight_limits = strips.covered * np.exp2(bands)
    n_columns = np.ceil(weight_limits).astype(np.int64)
    n_regions = n_columns * np.ceil(strips.widths * rank_limits).astype(np.int64)
    strip_idx = np.repeat(np.arange(len(levels)), n_regions)
    rows, columns = np.divmod(concat_ranges(n_regions), n_columns[strip_idx])
    region_hashes = combine_hashes(
        combine_hashes(strips.hashes, bands)[strip_idx], rows, columns
    )

    n_darts = _DARTS_BY_16_BITS[_extract_bits(region_hashes, 48, 16)].astype(np.int64)
    region_idx = np.repeat(np.arange(len(region_hashes)), n_darts)
    darts = combine_hashes(region_hashes[region_idx], concat_ranges(n_darts))
    min_ranks = signatures.reshape(-1)
    k = signatures.shape[1]
    flat_idx = (strips.owners * k)[strip_idx[region_idx]] + (
        _extract_bits(darts, 0, 16) * k >> 16
    )

    # Skip coordinates filled at a lower level, since they already hold their minimum rank.
    candidates = np.flatnonzero(min_ranks[flat_idx] == NO_DART)
    darts = darts[candidates]
    flat_idx = flat_idx[candidates]
    region_idx = region_idx[candidates]
    strip_idx = strip_idx[region_idx]
    rank_offsets = (rows[region_idx] + _hash_to_unit_interval(darts)) / strips.widths[
        strip_idx
    ]
    is_hit = (rank_offsets < rank_limits[strip_idx]) & (
        columns[region_idx] + _hash_to_unit_interval(mix_hashes(darts))
        < weight_limits[strip_idx]
    )
    # Positive floats keep their sort order when reinterpreted as unsigned integers.
    np.minimum.at(
        min_ranks,
        flat_idx,
        np.where(is_hit, (bands[strip_idx] + rank_offsets).view(np.uint64), NO_DART),
    )


def _hash_to_unit_interval(hashes: np.ndarray) -> np.ndarray:
    return _extract_bits(hashes, 24, 40) / (1 << 40)


def _extract_bits(hashes: np.ndarray, offset: int, n_bits: int) -> np.ndarray:
    return hashes.view(np.int64) >> offset & (1 << n_bits) - 1

"""Vectorized tokenization and hashing for batches of text."""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

_TOKENS_PER_STEP = 1 << 13
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Multipliers from the SplitMix64 finalizer.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Tokens(NamedTuple):
    """64-bit token hashes for a batch of texts. The tokens of text `i` are `hashes[bounds[i] : bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each token position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Combine an array of hashes element-wise with other arrays of hashes or counters."""
    combined = first
    for other in others:
        combined = combined * _ODD_MULTIPLIER
        combined += other.astype(np.uint64, copy=False)
    return mix_hashes(combined)


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(n)` for each `n` in `lengths`."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of `width` values, in about log2(width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_width += step
    return hashes


@cache
def verbatim_alphabet() -> np.ndarray:
    """Return a lookup table mapping ASCII whitespace to 0 and every other code point to a unique nonzero code."""
    codes = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    codes[[0x20, *range(0x09, 0x0E)]] = 0
    return codes


@cache
def folded_alphabet(categories: str) -> np.ndarray:
    """Return a lookup table that case-folds code points in the given major Unicode categories and maps others to 0."""

    def encode_char(char: str) -> int:
        return (
            ord(char.casefold()[0])
            if unicodedata.category(char)[0] in categories
            else 0
        )

    return np.fromiter(map(encode_char, map(chr, range(sys.maxunicode + 1))), np.uint32)


def encode(
    texts: Sequence[str | None], alphabet: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts into one array, with a 0 separator before each text and after the last.

    Return the codes and the separator offsets.
    """
    strings = [text or "" for text in texts]
    code_points = np.frombuffer(
        " ".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
    )
    return alphabet[code_points], np.cumsum([0, *(len(text) + 1 for text in strings)])


def tokenize(texts: Sequence[str | None], alphabet: np.ndarray) -> Tokens:
    """Split texts into tokens and hash them. A token is a run of characters with nonzero codes in `alphabet`."""
    codes, text_bounds = encode(texts, alphabet)
    in_token = codes != 0
    boundaries = np.flatnonzero(in_token[1:] != in_token[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _TOKENS_PER_STEP):
        token_slice = slice(batch_start, batch_start + _TOKENS_PER_STEP)
        lengths = ends[token_slice] - starts[token_slice]
        char_slice = slice(starts[batch_start], ends[token_slice][-1])
        positional_codes = concat_ranges(lengths).view(np.uint64) << np.uint64(21)
        positional_codes |= codes[char_slice][in_token[char_slice]]
        hashes[token_slice] = np.add.reduceat(
            mix_hashes(positional_codes), np.cumsum(lengths) - lengths
        )
    return Tokens(mix_hashes(hashes), np.searchsorted(starts, text_bounds))

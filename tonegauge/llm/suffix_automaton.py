"""A suffix automaton for one reference shard, stored in flat arrays that are cheap to broadcast."""

from array import array
from bisect import bisect_left
from collections.abc import Hashable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np

_SEPARATOR = -1


class SuffixAutomaton:
    """Matches word sequences that occur at least `min_count` times in a set of passages."""

    def __init__(
        self, passages: Iterable[tuple[Sequence[Hashable], int]], min_count: int
    ):
        """Build the automaton from `passages`, given as `(words, occurrence count)` pairs."""
        self._vocabulary: dict[Hashable, int] = {}
        symbols, weights = [], []
        for words, n_copies in passages:
            symbols += [
                self._vocabulary.setdefault(word, len(self._vocabulary))
                for word in words
            ]
            symbols.append(_SEPARATOR)
            weights += [n_copies] * len(words) + [0]
        edges, links, lengths, counts = _build_automaton(symbols, weights)

        # Every substring of a frequent sequence is frequent, so pruning infrequent states leaves a valid automaton.
        is_frequent = np.array(counts) >= min_count
        is_frequent[0] = True
        state_ids = np.cumsum(is_frequent) - 1
        sources = np.repeat(
            np.arange(len(edges)), np.fromiter(map(len, edges), np.int64)
        )
        labels = np.fromiter(chain.from_iterable(edges), np.int64)
        targets = np.fromiter(chain.from_iterable(map(dict.values, edges)), np.int64)
        edge_ids = np.flatnonzero(
            is_frequent[sources] & is_frequent[targets] & (labels != _SEPARATOR)
        )
        edge_ids = edge_ids[
            np.argsort(sources[edge_ids] << 32 | labels[edge_ids], kind="stable")
        ]
        self._first_edges = _to_int_array(
            np.searchsorted(state_ids[sources[edge_ids]], np.arange(state_ids[-1] + 2))
        )
        self._labels = _to_int_array(labels[edge_ids])
        self._targets = _to_int_array(state_ids[targets[edge_ids]])
        self._links = _to_int_array(state_ids[np.array(links)[is_frequent]])
        self._lengths = _to_int_array(np.array(lengths)[is_frequent])

    def matching_statistics(self, words: Iterable[Hashable]) -> Iterator[int]:
        """Yield the length of the longest match ending at each word."""
        first_edges = self._first_edges
        labels = self._labels
        targets = self._targets
        state = length = 0
        for word in words:
            symbol = self._vocabulary.get(word, _SEPARATOR)
            while True:
                end = first_edges[state + 1]
                edge = bisect_left(labels, symbol, first_edges[state], end)
                if edge < end and labels[edge] == symbol:
                    state, length = targets[edge], length + 1
                    break
                if state == 0:
                    break
                state = self._links[state]
                length = self._lengths[state]
            yield length

    def maximal_spans(
        self, words: Iterable[Hashable], min_length: int
    ) -> list[tuple[int, int]]:
        """Return the merged, end-exclusive word ranges covered by matches of at least `min_length` words."""
        spans: list[tuple[int, int]] = []
        for end, length in enumerate(self.matching_statistics(words), 1):
            if length >= min_length:
                start = (
                    spans.pop()[0]
                    if spans and end - length <= spans[-1][1]
                    else end - length
                )
                spans.append((start, end))
        return spans


def _build_automaton(
    symbols: list[int], weights: list[int]
) -> tuple[list[dict[int, int]], list[int], list[int], list[int]]:
    """Build a suffix automaton with the online algorithm of Blumer et al. (1985).

    Return each state's edges, suffix link, length and occurrence count.
    """
    edges: list[dict[int, int]] = [{}]
    links, lengths, counts = [-1], [0], [0]
    last = 0
    for symbol, weight in zip(symbols, weights):
        state, last = last, len(edges)
        edges.append({})
        links.append(0)
        lengths.append(lengths[state] + 1)
        counts.append(weight)
        while state >= 0 and (target := edges[state].setdefault(symbol, last)) == last:
            state = links[state]
        if state < 0:
            continue
        if lengths[target] == lengths[state] + 1:
            links[last] = target
            continue
        clone = len(edges)
        edges.append(edges[target].copy())
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        counts.append(0)
        links[target] = links[last] = clone
        while state >= 0 and edges[state][symbol] == target:
            edges[state][symbol] = clone
            state = links[state]
    for state in np.argsort(lengths)[:0:-1].tolist():
        counts[links[state]] += counts[state]
    return edges, links, lengths, counts


def _to_int_array(values: np.ndarray) -> array:
    return array("i", values.astype(np.int32).tobytes())

"""Brute-force reference implementations of the corpus operators in pure Python."""

import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import combinations

import regex


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(words: Sequence[str], width: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def covered(words: Sequence[str], width: int, counts: Counter) -> set[int]:
    return {
        i + k
        for i, ngram in enumerate(windows(words, width))
        if counts[ngram] > 1
        for k in range(width)
    }


def compute_text_metrics(text: str | None) -> tuple[int, ...]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    n_repeated = len(covered(words, 5, Counter(windows(words, 5))))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
    )


def unrepeated_words(texts: Sequence[str | None], width: int) -> list[list[str]]:
    tokenized = [words_of(text) for text in texts]
    counts = Counter(ngram for words in tokenized for ngram in windows(words, width))
    repeated = [covered(words, width, counts) for words in tokenized]
    return [
        [word for i, word in enumerate(words) if i not in indices]
        for words, indices in zip(tokenized, repeated)
    ]


def find_near_duplicate_clusters(
    texts: Sequence[str | None], threshold: float = 0.8
) -> list[int]:
    multisets = [
        Counter(windows(words, min(5, len(words))) if words else [])
        for words in map(words_of, texts)
    ]
    inverted_index = defaultdict(list)
    for i, multiset in enumerate(multisets):
        for shingle in multiset:
            inverted_index[shingle].append(i)
    labels = list(range(len(texts)))
    for i, j in {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }:
        if (
            labels[i] != labels[j]
            and (multisets[i] & multisets[j]).total()
            / (multisets[i] | multisets[j]).total()
            >= threshold
        ):
            min_label, max_label = sorted([labels[i], labels[j]])
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def find_contaminated_positions(text: str | None, item: str | None) -> set[int]:
    """Return token positions that match the benchmark item, checking every alignment and every 16-token window."""
    tokens, item_tokens = (
        regex.findall(r"[\p{L}\p{M}\p{N}]+", (value or "").lower())
        for value in (text, item)
    )
    alignments = defaultdict(list)
    for j, item_token in enumerate(item_tokens if len(item_tokens) >= 8 else []):
        for i, token in enumerate(tokens):
            if token == item_token:
                alignments[i - j].append(i)
    window_matches = (
        [i for i in matches if start <= i < start + 16]
        for matches in alignments.values()
        for start in matches
    )
    return {
        i
        for window in window_matches
        if len(window) >= min(13, len(item_tokens))
        for i in window
    }


def find_secrets_by_pattern(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII)
        if len(m[2]) >= 12
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def jump_hash(key: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def compute_mix_targets(sizes: Mapping[str | None, int]) -> dict[str | None, float]:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + rank % 3 for rank, source in enumerate(sources)}
    capped = {}
    while True:
        uncapped = [source for source in sources if source not in capped]
        scale = Fraction(
            sum(sizes.values()) - sum(capped.values()),
            sum(weights[source] for source in uncapped) or 1,
        )
        over_cap = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * weights[source] > 3 * sizes[source]
        }
        if not over_cap:
            return {
                source: float(capped.get(source, scale * weights[source]))
                for source in sources
            }
        capped |= over_cap

"""Brute-force reference implementations in pure Python, used to verify the library on small inputs."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone

_SCHEME = "(https|http|htt)"
_URL_BODY = r"[\w/%.-]+"
# Patterns removed during text cleaning, applied in order.
_REMOVAL_PATTERNS = [
    r"\n",
    r"rt\s+",
    r"\s+@\w+",
    r"@\w+",
    r"\s+#\w+",
    r"#\w+",
    rf"{_SCHEME}://{_URL_BODY}",
    rf"{_SCHEME}://{_URL_BODY}\s+",
    rf"{_SCHEME}//{_URL_BODY}\s+",
    rf"{_SCHEME}//{_URL_BODY}",
]


def tokens(text: str, stop_words: Iterable[str] = ()) -> list[str]:
    text = text.lower()
    for pattern in _REMOVAL_PATTERNS:
        text = re.sub(pattern, "", text, flags=re.ASCII)
    raw_tokens = re.findall(r"\w+", text, flags=re.ASCII)
    return [
        token for token in raw_tokens if token.isalpha() and token not in stop_words
    ]


def slot(token: str, n_slots: int = 1 << 20) -> int:
    """Hash a token to a slot using Murmur3 with seed 42, treating each trailing byte as a separate block."""
    mask = 0xFFFFFFFF

    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | value >> 32 - bits) & mask

    data = token.encode()
    aligned_len = len(data) - len(data) % 4
    state = 42
    for block in [
        int.from_bytes(data[i : i + 4], "little") for i in range(0, aligned_len, 4)
    ] + list(data[aligned_len:]):
        mixed = rotate_left(block * 0xCC9E2D51 & mask, 15) * 0x1B873593 & mask
        state = rotate_left(state ^ mixed, 13) * 5 + 0xE6546B64 & mask
    state ^= len(data)
    state = (state ^ state >> 16) * 0x85EBCA6B & mask
    state = (state ^ state >> 13) * 0xC2B2AE35 & mask
    state ^= state >> 16
    return (state - (state >> 31 << 32)) % n_slots


def post_time(raw: str | None) -> datetime | None:
    match = re.match(
        r" *(\d{1,2})/(\d{1,2})/(\d{4}|\d{2}) (\d{1,2}):(\d{1,2})(?!\d)",
        raw or "",
        re.ASCII,
    )
    if not match:
        return None
    month, day, year, hour, minute = map(int, match.groups())
    if len(match[3]) == 2:
        year += 1900 if year >= 69 else 2000
    try:
        return (
            datetime(year, month, day, hour, minute, tzinfo=timezone.utc)
            if year >= 1900
            else None
        )
    except ValueError:
        return None


class MalformedRecordError(Exception):
    """Raised when a closing quote is followed by a character other than a separator."""


def parse_csv_records(content: str) -> list[list[str]]:
    """Parse CSV text into records and fields, one character at a time. Blank lines are skipped."""
    records: list[list[str]] = []
    pos = 0
    while pos < len(content):
        blank_line = re.compile(r" *(\n|\Z)").match(content, pos)
        if blank_line:
            pos = blank_line.end()
            continue
        fields: list[str] = []
        separator = ","
        while separator == ",":
            field, pos = _parse_csv_field(content, pos)
            fields.append(field)
            separator = content[pos : pos + 1]
            pos += 1
        if separator not in ("\n", ""):
            raise MalformedRecordError
        records.append(fields)
    return records


def _parse_csv_field(content: str, pos: int) -> tuple[str, int]:
    if content[pos : pos + 1] != '"':
        unquoted = re.compile(r"[^,\n]*").match(content, pos)
        return unquoted[0], unquoted.end()
    field = ""
    pos += 1
    while pos < len(content) and content[pos] != '"':
        pos += content[pos : pos + 2] in ('\\"', "\\\\")
        field += content[pos]
        pos += 1
    return field, pos + 1


class NaiveBayes:
    def __init__(
        self,
        examples: Iterable[tuple[int, Sequence[str]]],
        n_slots: int = 1 << 20,
        smoothing: float = 1.0,
    ):
        self.n_slots, self.smoothing = n_slots, smoothing
        self.n_docs: Counter[int] = Counter()
        self.tf: dict[int, Counter[int]] = defaultdict(Counter)
        for label, features in examples:
            self.n_docs[label] += 1
            self.tf[label].update(slot(feature, n_slots) for feature in features)
        self.n_tokens = {label: counts.total() for label, counts in self.tf.items()}

    def log_prior(self, label: int) -> float:
        smoothed_total = self.n_docs.total() + len(self.n_docs) * self.smoothing
        return math.log((self.n_docs[label] + self.smoothing) / smoothed_total)

    def log_prob(self, label: int, feature: str) -> float:
        term_count = self.tf[label][slot(feature, self.n_slots)]
        return math.log(
            (term_count + self.smoothing)
            / (self.n_tokens[label] + self.n_slots * self.smoothing)
        )

    def scores(self, features: Sequence[str]) -> dict[int, float]:
        return {
            label: self.log_prior(label)
            + math.fsum(self.log_prob(label, feature) for feature in features)
            for label in self.n_docs
        }

    def winner(self, features: Sequence[str]) -> int | None:
        scores = self.scores(features)
        top_labels = (
            label
            for label, score in scores.items()
            if score >= max(scores.values()) - 1e-9
        )
        return min(top_labels, default=None)

    def polarity(self, features: Sequence[str]) -> int:
        return {0: -1, 4: 1}.get(self.winner(features), 0)

    def confidence(self, features: Sequence[str]) -> float:
        scores = self.scores(features).values()
        return 1 / sum(math.exp(score - max(scores)) for score in scores)

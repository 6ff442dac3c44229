"""A fastText-style text classifier (Joulin et al., 2017): averaged hashed subword embeddings and a softmax."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

from tonegauge.llm.tokens import encode, folded_alphabet

_MAX_SUBWORD_LENGTH = 4
_CODES_PER_STEP = 1 << 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MIN_SNIPPET_LENGTH = 8
_CALIBRATION_SNIPPETS = 4000


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    The sample is limited to `max_rows` excerpts of up to `max_chars` characters, with 20% held out for calibration.
    """

    max_rows: int = 8000
    max_chars: int = 1000
    bucket_bits: int = 17
    dimensions: int = 16
    n_steps: int = 20_000
    learning_rate: float = 0.2
    target_precision: float = 0.99
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    """A linear classifier with logits `mean(embeddings) @ weights`, scaled by `sharpness * n_subwords ** growth`.

    `embeddings` has one column per hash bucket plus a zero padding column. Scores below `min_score` are rejected.
    """

    labels: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    min_score: float = 0.0

    def logits(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Return the raw logits and subword count of each text. Long texts are accumulated in chunks."""
        codes, bounds = encode(texts, folded_alphabet("LM"))
        n_buckets = self.embeddings.shape[1] - 1
        sums = np.zeros((len(self.embeddings), len(texts)))
        counts = np.zeros(len(texts))
        for start in range(0, bounds[-1], _CODES_PER_STEP):
            end = min(start + _CODES_PER_STEP, bounds[-1])
            text_slice = slice(
                np.searchsorted(bounds, start, side="right") - 1,
                np.searchsorted(bounds, end),
            )
            offsets = np.maximum(bounds[text_slice] - start, 0)
            for buckets in _subword_buckets(
                codes[start : end + _MAX_SUBWORD_LENGTH], n_buckets
            ):
                buckets = buckets[: end - start]
                counts[text_slice] += np.add.reduceat(
                    buckets != n_buckets, offsets, dtype=np.int32
                )
                for total, dimension in zip(sums, self.embeddings):
                    total[text_slice] += np.add.reduceat(
                        dimension.take(buckets), offsets
                    )
        return (sums / np.maximum(counts, 1)).T @ self.weights, counts

    def probabilities(self, logits: np.ndarray, n_subwords: np.ndarray) -> np.ndarray:
        return _softmax(logits * (self.sharpness * n_subwords**self.growth)[:, None])


def fit_subword_model(
    texts: Sequence[str], labels: Sequence[str], config: TrainingConfig
) -> SubwordModel:
    """Train with stochastic gradient descent on variable-length snippets, then calibrate on held-out texts."""
    rng = np.random.default_rng(config.seed)
    classes = tuple(sorted(set(labels)))
    texts_by_label = [
        [text for text, label in zip(texts, labels) if label == name]
        for name in classes
    ]
    train_texts = [
        [text for i, text in enumerate(group) if i % 5 != 4] for group in texts_by_label
    ]
    holdout_texts = [group[4::5] or group for group in texts_by_label]

    n_buckets = 1 << config.bucket_bits
    n_dims = config.dimensions
    embeddings = np.zeros((n_buckets + 1, n_dims), np.float32)
    weights = rng.normal(0, n_dims**-0.5, (n_dims, len(classes))).astype(np.float32)
    for step, (label, snippet) in enumerate(
        _sample_snippets(train_texts, config.n_steps if classes else 0, rng)
    ):
        all_buckets = np.concatenate(
            list(
                _subword_buckets(encode([snippet], folded_alphabet("LM"))[0], n_buckets)
            )
        )
        buckets, counts = np.unique(
            all_buckets[all_buckets != n_buckets], return_counts=True
        )
        frequencies = (counts / max(counts.sum(), 1)).astype(np.float32)
        hidden = frequencies @ embeddings[buckets]
        error = _softmax(hidden @ weights)
        error[label] -= 1
        error *= config.learning_rate * (1 - step / config.n_steps)
        # Averaging shrinks each embedding's gradient; the square-root factor compensates for this on long snippets.
        embeddings[buckets] -= np.outer(
            frequencies * len(buckets) ** 0.5, weights @ error
        )
        weights -= np.outer(hidden, error)

    if len(classes) < n_dims:
        # Both layers are linear, so with few classes, multiplying them up front gives a smaller table to average.
        embeddings = embeddings @ weights
        weights = np.eye(len(classes), dtype=np.float32)
    model = SubwordModel(classes, np.ascontiguousarray(embeddings.T), weights)
    return (
        _calibrate_model(model, holdout_texts, config.target_precision, rng)
        if classes
        else model
    )


def _calibrate_model(
    model: SubwordModel,
    texts_by_label: list[list[str]],
    target_precision: float,
    rng: np.random.Generator,
) -> SubwordModel:
    """Fit a length-dependent temperature and choose the lowest score threshold that meets the target precision."""
    labels, snippets = zip(
        *_sample_snippets(texts_by_label, _CALIBRATION_SNIPPETS, rng)
    )
    logits_and_counts = model.logits(snippets)

    def log_loss(candidate: SubwordModel) -> float:
        return -np.log(
            candidate.probabilities(*logits_and_counts)[np.arange(len(labels)), labels]
            + 1e-9
        ).mean()

    grid = product(np.geomspace(0.005, 5, 31), np.linspace(0, 0.75, 7))
    model = min(
        (
            replace(model, sharpness=sharpness, growth=growth)
            for sharpness, growth in grid
        ),
        key=log_loss,
    )
    probabilities = model.probabilities(*logits_and_counts)
    scores = probabilities.max(axis=1)
    order = np.argsort(-scores, kind="stable")
    precision = np.cumsum((probabilities.argmax(axis=1) == labels)[order]) / np.arange(
        1, len(order) + 1
    )
    return replace(
        model,
        min_score=float(
            scores[order][precision >= target_precision].min(initial=target_precision)
        ),
    )


def _sample_snippets(
    texts_by_label: list[list[str]], n: int, rng: np.random.Generator
) -> Iterator[tuple[int, str]]:
    """Yield `n` random `(label, snippet)` pairs, round-robin over labels, with log-uniform snippet lengths."""
    for step, (text_draw, length_draw, offset_draw) in enumerate(rng.random((n, 3))):
        label = step % len(texts_by_label)
        text = texts_by_label[label][int(text_draw * len(texts_by_label[label]))]
        n_chars = min(
            len(text),
            round(
                _MIN_SNIPPET_LENGTH * (len(text) / _MIN_SNIPPET_LENGTH) ** length_draw
            ),
        )
        start = int(offset_draw * (len(text) - n_chars + 1))
        yield label, text[start : start + n_chars]


def _subword_buckets(codes: np.ndarray, n_buckets: int) -> Iterator[np.ndarray]:
    """For each subword length, yield the hash bucket at every position, or `n_buckets` where no subword starts.

    A subword never spans multiple words, but may include the word boundary on either side.
    """
    n = len(codes)
    shift = np.uint32(33 - n_buckets.bit_length())
    padded = np.append(codes, np.zeros(_MAX_SUBWORD_LENGTH, np.uint32))
    is_letter = [padded[k : k + n] != 0 for k in range(_MAX_SUBWORD_LENGTH)]
    hashes = np.zeros(n, np.uint32)
    for last in range(_MAX_SUBWORD_LENGTH):
        hashes = (
            (hashes ^ hashes >> np.uint32(15)) + padded[last : last + n] + np.uint32(1)
        ) * _HASH_MULTIPLIER
        is_valid = (
            np.logical_and.reduce(is_letter[1:last])
            if last > 1
            else is_letter[0] | is_letter[last]
        )
        yield np.maximum(hashes >> shift, ~is_valid * np.uint32(n_buckets)).astype(
            np.intp
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)

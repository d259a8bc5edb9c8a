"""A convolutional text classifier in NumPy, after Kim (2014), with hashed word embeddings.

A word's embedding is the sum of three rows of one table: two indexed by hashes of the word, so that
a single collision doesn't conflate two words, and one by its prefix, which inflected forms share.
Filters of several widths are convolved over the whole text and max-pooled into a logistic output.
A short passage therefore contributes equally regardless of the text's length.
"""

from __future__ import annotations

import itertools
import re
import struct
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from tillstone.llm.tasks import BoundedCache

_WORD_SLOTS = 1 << 20
_STEM_SLOTS = 1 << 18
_SLOTS_PER_WORD = 3
_STEM_LETTERS = 5
_CHANNELS = 4
_WIDTHS = (1, 2, 3)
_FILTERS_PER_WIDTH = 4
_MAX_FILTER_WIDTH = max(_WIDTHS)
# Number of negative and positive examples per training batch.
_BATCH = (24, 8)
_RATE, _EMBEDDING_RATE = 0.03, 0.1
# Negative-class pseudocounts for the weakly and strongly smoothed estimates.
_DOUBTS = (2, 10)
_WORD = re.compile(r"[^\W_]+")


class WordHasher:
    """Maps the words of a text to embedding indices, ignoring case and punctuation."""

    def __init__(self) -> None:
        self._memo = BoundedCache(_packed_slots)

    def __call__(self, text: str | None) -> np.ndarray:
        packed = b"".join(map(self._memo.__getitem__, (text or "").lower().split()))
        return np.frombuffer(packed, "<i4").reshape(-1, _SLOTS_PER_WORD)


def _packed_slots(chunk: str) -> bytes:
    packed = []
    for word in _WORD.findall(chunk):
        word_hash = xxh3_64_intdigest(word)
        stem_hash = xxh3_64_intdigest(word[:_STEM_LETTERS], 1)
        slots = (
            word_hash % _WORD_SLOTS,
            (word_hash >> 32) % _WORD_SLOTS,
            _WORD_SLOTS + stem_hash % _STEM_SLOTS,
        )
        packed.append(struct.pack("<3i", *slots))
    return b"".join(packed)


class TextCnn(NamedTuple):
    """Model parameters. `filters` has one row per filter, zero-padded to the maximum width."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probability(self, slots: np.ndarray) -> float:
        """Return the positive-class probability of a text, or 0 if it has no words."""
        if not len(slots):
            return 0.0
        return self._output(
            (self.filters @ _embedding_windows(slots, self.embeddings).T).max(axis=1)
        )[0]

    def gradients(
        self, slots: np.ndarray, label: int, initial_embeddings: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list]:
        """Compute the log loss gradients, with `initial_embeddings` added to the embeddings.

        Returns the affected embedding indices, their gradients, and the dense parameter gradients.
        """
        windows = _embedding_windows(slots, self.embeddings, initial_embeddings)
        feature_maps = self.filters @ windows.T
        max_indices = feature_maps.argmax(axis=1)
        probability, pooled = self._output(feature_maps.max(axis=1))
        error = probability - label
        pool_grads = error * self.output * (pooled > 0)
        positions = max_indices[:, None] + np.arange(_MAX_FILTER_WIDTH)
        in_bounds = positions < len(slots)
        word_grads = (pool_grads[:, None] * self.filters).reshape(*positions.shape, -1)[
            in_bounds
        ]
        dense_grads = [
            pool_grads[:, None] * windows[max_indices] * _filter_mask(),
            pool_grads,
            error * pooled,
            error,
        ]
        return (
            slots[positions[in_bounds]].ravel(),
            np.repeat(word_grads, _SLOTS_PER_WORD, axis=0),
            dense_grads,
        )

    def _output(self, max_values: np.ndarray) -> tuple[float, np.ndarray]:
        pooled = np.maximum(max_values + self.filter_bias, 0)
        log_odds = float(pooled @ self.output + self.output_bias[0])
        return float(np.exp(-np.logaddexp(0, -log_odds))), pooled


def train(
    texts: Sequence[np.ndarray], labels: np.ndarray, steps: int, seed: int = 0
) -> TextCnn:
    """Fit all parameters by backpropagation on non-empty hashed texts.

    With fewer than two classes, the model predicts the only label present, or negative if none is.
    """
    rng = np.random.default_rng(seed)
    num_filters = len(_filter_mask())
    filters = (
        rng.uniform(0, 2, _filter_mask().shape)
        * _filter_mask()
        / _filter_mask().sum(axis=1, keepdims=True)
    )
    dense_params = [
        filters,
        np.zeros(num_filters),
        np.full(num_filters, 2 / num_filters),
        np.array([-4.0]),
    ]
    embeddings = np.zeros((_WORD_SLOTS + _STEM_SLOTS, _CHANNELS), np.float32)
    model = TextCnn(embeddings, *(param.astype(np.float32) for param in dense_params))
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        return model._replace(output_bias=np.array([4.0 if labels.any() else -4.0]))

    doc_freqs = np.zeros((2, len(embeddings)), np.float32)
    for slots, label in zip(texts, labels):
        doc_freqs[label, slots.ravel()] += 1
    # Use leave-one-out initial embeddings, so that each training text is treated like unseen text.
    leave_one_out = (
        np.maximum(doc_freqs - one_hot[:, None], 0)
        for one_hot in np.eye(2, dtype=doc_freqs.dtype)
    )
    initial_by_label = list(map(_initial_embeddings, leave_one_out))

    mean_squares = [np.zeros_like(param) for param in model[1:]]
    for step in range(steps):
        batch = np.concatenate(
            [rng.choice(*args) for args in zip(class_indices, _BATCH)]
        )
        embedding_indices, embedding_grads, dense_grads = zip(
            *(
                model.gradients(texts[i], int(labels[i]), initial_by_label[labels[i]])
                for i in batch
            )
        )
        decay = 1 - step / steps
        embedding_lr = (
            _EMBEDDING_RATE * decay * min(1, len(texts) / (steps * sum(_BATCH)))
        )
        np.subtract.at(
            embeddings,
            np.concatenate(embedding_indices),
            embedding_lr * np.concatenate(embedding_grads),
        )
        for param, mean_square, param_grads in zip(
            model[1:], mean_squares, zip(*dense_grads)
        ):
            gradient = np.mean(param_grads, axis=0)
            mean_square += (gradient**2 - mean_square) / min(step + 1, 100)
            param -= _RATE * decay * gradient / (np.sqrt(mean_square) + 1e-3)
    return model._replace(embeddings=embeddings + _initial_embeddings(doc_freqs))


def _embedding_windows(slots: np.ndarray, *tables: np.ndarray) -> np.ndarray:
    """Return a sliding window of embeddings starting at each word, zero-padded at the end."""
    embedded = np.zeros(
        (len(slots) + _MAX_FILTER_WIDTH - 1, _CHANNELS), tables[0].dtype
    )
    for table, indices in itertools.product(tables, slots.T):
        embedded[: len(slots)] += table.take(indices, axis=0)
    return np.hstack(
        [embedded[shift : shift + len(slots)] for shift in range(_MAX_FILTER_WIDTH)]
    )


def _filter_mask() -> np.ndarray:
    """Return a mask of each filter's receptive field within the widest window."""
    widths = np.repeat(_WIDTHS, _FILTERS_PER_WIDTH)
    return np.arange(_MAX_FILTER_WIDTH * _CHANNELS) < widths[:, None] * _CHANNELS


def _initial_embeddings(seen: np.ndarray) -> np.ndarray:
    """Initialize embeddings to positive-class scores from the per-class document counts in `seen`.

    Max pooling passes gradients to only a few words per text, so zero initialization would take
    many epochs to find the predictive ones, and would overfit to rare words meanwhile. Words and
    stems each get a weakly and a strongly smoothed estimate, in separate channels.
    """
    embeddings = np.zeros((seen.shape[1], _CHANNELS), np.float32)
    for channel, pseudocount in enumerate(_DOUBTS):
        positive_score = 4 * (seen[1] / (seen.sum(axis=0) + pseudocount)) ** 2
        embeddings[:_WORD_SLOTS, channel] = positive_score[:_WORD_SLOTS] / 2
        embeddings[_WORD_SLOTS:, len(_DOUBTS) + channel] = positive_score[_WORD_SLOTS:]
    return embeddings

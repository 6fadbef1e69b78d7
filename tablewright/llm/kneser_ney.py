"""Interpolated Kneser-Ney character models, stored as sorted arrays of n-gram hashes."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tablewright.llm import arrays

# Whitespace and digits carry little language signal. NUL is reserved for left-padding texts.
_NORMALIZATION_TABLE = bytes.maketrans(b"\0\t\n\v\f\r123456789", b"      000000000")
_CODE_POINTS = 0x110000
_CHARACTERS_PER_CHUNK = 1 << 20

# Losses are summed as fixed-point integers at this scale, so the total is independent of order.
_UNITS_PER_BIT = 1 << 20


class HashArray(NamedTuple):
    """Lookup table of values indexed by sorted 64-bit keys."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        """Look up each key by binary search, returning ``default`` for missing keys."""
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


class NgramLevel(NamedTuple):
    """Discounted probabilities and backoff weights for one n-gram order.

    P(c | context) = shares[context c] + backoffs[context] * P(c | context[1:]).
    """

    shares: HashArray
    backoffs: HashArray


def normalize(text: bytes) -> str:
    """Decode and lowercase a text, mapping ASCII whitespace and NUL to spaces and digits to 0."""
    return text.translate(_NORMALIZATION_TABLE).decode(errors="replace").lower()


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    keys = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        keys = arrays.mix64(keys + column + arrays.GOLDEN_RATIO_64)
    return keys


def iter_distinct_ngrams(
    texts: Sequence[str], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Extract the n-gram ending at each character, in chunks of up to a million characters.

    For each chunk, yields the distinct n-grams as rows of code points, the row index of each
    character's n-gram, and the offsets of all texts within the chunk.
    """
    padding = "\0" * (order - 1)
    code_points = np.frombuffer(
        (padding + padding.join(texts)).encode("utf-32-le"), np.uint32
    )
    offsets = arrays.lengths_to_offsets(np.fromiter(map(len, texts), np.int64))
    for start in range(0, len(code_points) - order + 1, _CHARACTERS_PER_CHUNK):
        chunk = code_points[start : start + _CHARACTERS_PER_CHUNK + order - 1]
        positions = np.flatnonzero(chunk[order - 1 :])
        hashes = arrays.window_hashes(chunk.astype(np.uint64), order)[positions]
        encoded = pa.array(hashes).dictionary_encode()
        ngram_indices = encoded.indices.to_numpy()
        distinct_positions = np.empty(len(encoded.dictionary), np.int64)
        distinct_positions[ngram_indices] = positions
        yield sliding_window_view(chunk, order)[
            distinct_positions
        ], ngram_indices, np.clip(offsets, 0, len(ngram_indices))
        offsets = offsets - len(ngram_indices)


def fit(ngrams: np.ndarray, counts: np.ndarray) -> list[NgramLevel]:
    """Fit a model from counts of distinct highest-order n-grams. Return levels lowest order first.

    Lower orders use continuation counts: the number of distinct characters preceding an n-gram.
    Each order's discount is estimated from the number of n-grams seen exactly once and twice.
    """
    levels = []
    while ngrams.shape[1]:
        n1 = np.sum(counts == 1) + 1
        n2 = np.sum(counts == 2) + 1
        discount = n1 / (n1 + 2 * n2)
        contexts, context_indices, successor_counts = np.unique(
            _hash_ngrams(ngrams[:, :-1]), return_inverse=True, return_counts=True
        )
        context_totals = np.bincount(context_indices, counts)
        keys = _hash_ngrams(ngrams)
        sort_indices = np.argsort(keys)
        discounted_probs = HashArray(
            keys[sort_indices],
            ((counts - discount) / context_totals[context_indices])[sort_indices],
        )
        levels.append(
            NgramLevel(
                discounted_probs,
                HashArray(contexts, discount * successor_counts / context_totals),
            )
        )
        _, first_indices, counts = np.unique(
            _hash_ngrams(ngrams[:, 1:]), return_index=True, return_counts=True
        )
        ngrams = ngrams[first_indices, 1:]
    return levels[::-1]


def ngram_probabilities(
    models: Sequence[list[NgramLevel]], ngrams: np.ndarray
) -> np.ndarray:
    """Return P(last character | preceding characters) for each model and n-gram."""
    probs = np.full((len(models), len(ngrams)), 1 / _CODE_POINTS)
    for order, levels in enumerate(zip(*models, strict=True), start=1):
        keys, key_indices = np.unique(
            _hash_ngrams(ngrams[:, -order:]), return_inverse=True
        )
        contexts, context_indices = np.unique(
            _hash_ngrams(ngrams[:, -order:-1]), return_inverse=True
        )
        for model_probs, level in zip(probs, levels, strict=True):
            model_probs *= level.backoffs.get(contexts, 1.0)[context_indices]
            model_probs += level.shares.get(keys, 0.0)[key_indices]
    return probs


def cross_entropies(
    models: Sequence[list[NgramLevel]], texts: Sequence[str]
) -> np.ndarray:
    """Return cross-entropy in bits per character for each model and normalized text (0 if empty)."""
    losses = np.zeros((len(models), len(texts)), np.int64)
    for ngrams, ngram_indices, offsets in iter_distinct_ngrams(texts, len(models[0])):
        scaled_losses = np.rint(
            -np.log2(ngram_probabilities(models, ngrams)) * _UNITS_PER_BIT
        ).astype(np.int64)
        ngram_indices = ngram_indices.astype(np.int64)
        for text_losses, ngram_losses in zip(losses, scaled_losses, strict=True):
            text_losses += arrays.segment_sums(ngram_losses[ngram_indices], offsets)
    return losses / (
        _UNITS_PER_BIT * np.maximum(np.fromiter(map(len, texts), np.int64), 1)
    )

"""Weighted word shingles, their ProbMinHash signatures, and the probability Jaccard similarity they estimate.

Implements the breadth-first variant from Ertl, "ProbMinHash: a class of locality-sensitive hash algorithms
for the (probability) Jaccard similarity", IEEE TKDE 2022.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tierhouse.llm.vectorized import (
    lengths_to_offsets,
    find_run_offsets,
    scrambled,
    split_words,
)

# The SplitMix64 increment. Used to advance each shingle's random number stream and to combine word hashes.
_STRIDE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Shingles:
    """Distinct shingle hashes for a batch of texts, sorted within each text and weighted by occurrence count."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def of(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.offsets[text_index], self.offsets[text_index + 1])
        return self.hashes[span], self.weights[span]


def compute_weighted_shingles(texts: pa.Array, width: int) -> Shingles:
    """Hash and count shingles of `width` words. A shorter text, even an empty one, yields a single shingle."""
    words = split_words(texts)
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_pylist()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Concatenate the texts with `width` zeros of padding after each, so that no shingle spans two texts.
    padded = np.zeros(len(words.ids) + width * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words.ids)) + width * words.owners] = word_hashes[words.ids]
    ngram_hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        ngram_hashes = (
            ngram_hashes * np.uint64(_STRIDE)
            + padded[offset : offset + len(ngram_hashes)]
        )
    ngram_hashes = scrambled(ngram_hashes)

    starts = lengths_to_offsets(words.per_text + width)[:-1]
    counts = np.maximum(words.per_text - width + 1, 1)
    hashes = np.concatenate(
        [
            np.sort(ngram_hashes[start : start + count])
            for start, count in zip(starts, counts)
        ]
    )
    bounds = find_run_offsets(np.repeat(np.arange(len(texts)), counts), hashes)
    return Shingles(
        hashes[bounds[:-1]],
        np.diff(bounds).astype(float),
        np.searchsorted(bounds, lengths_to_offsets(counts)),
    )


def compute_signatures(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Return each text's signature: per register, the hash of the shingle with the earliest arrival time.

    Each shingle generates a Poisson process whose rate is its weight, and every arrival is assigned to a
    pseudorandom register. A shingle is pruned once it can no longer lower the minimum time of any register.
    """
    num_texts = len(shingles.offsets) - 1
    min_times = np.full((num_texts, num_registers), np.inf)
    signatures = np.zeros(num_texts * num_registers, np.uint64)
    text_indices = np.repeat(np.arange(num_texts), np.diff(shingles.offsets))
    hashes = shingles.hashes
    weights = shingles.weights
    last_times = np.zeros(len(text_indices))
    stop_limits = np.full(num_texts, np.inf)
    num_arrivals = 0
    while len(text_indices):
        # Short texts have few shingles that each need many arrivals, so draw the arrivals in batches.
        steps = np.arange(
            num_arrivals + 1,
            num_arrivals + 1 + min(128, 1 + 20_000 // len(text_indices)),
            dtype=np.uint64,
        )
        random_bits = scrambled(hashes + steps[:, None] * np.uint64(_STRIDE))
        times = (
            last_times
            + np.cumsum(-np.log(((random_bits >> 24) + 0.5) / 2**40), axis=0) / weights
        )
        flat_indices = text_indices * num_registers + (
            (random_bits & 0xFFFFFF) * num_registers >> 24
        ).astype(np.int64)
        np.minimum.at(min_times.ravel(), flat_indices.ravel(), times.ravel())
        is_earliest = min_times.ravel()[flat_indices] == times
        signatures[flat_indices[is_earliest]] = np.broadcast_to(
            hashes, flat_indices.shape
        )[is_earliest]

        active_texts = text_indices[find_run_offsets(text_indices)[:-1]]
        stop_limits[active_texts] = min_times[active_texts].max(axis=1)
        pending = np.flatnonzero(times[-1] < stop_limits[text_indices])
        text_indices = text_indices[pending]
        hashes = hashes[pending]
        weights = weights[pending]
        last_times = times[-1][pending]
        num_arrivals += len(steps)
    return signatures.reshape(num_texts, num_registers)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH bucket key per text and band, hashed from the band's index and register values."""
    banded = signatures.reshape(len(signatures), num_bands, -1)
    keys = np.arange(num_bands, dtype=np.uint64) * np.uint64(_STRIDE)
    for register in range(banded.shape[2]):
        keys = scrambled(keys + banded[:, :, register])
    return keys.view(np.int64)


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Return the sum over shared shingles i of 1 / sum over all j of max(x[j] / x[i], y[j] / y[i]).

    This equals the Jaccard similarity if no shingle repeats. Sorting the shared shingles by x / y determines
    which side of each maximum is larger, so two cumulative sums give all the inner sums.
    """
    _, left_indices, right_indices = np.intersect1d(
        left[0], right[0], assume_unique=True, return_indices=True
    )
    order = np.argsort(left[1][left_indices] / right[1][right_indices])
    x = left[1][left_indices][order]
    y = right[1][right_indices][order]
    x_larger_sum = left[1].sum() - np.cumsum(x)
    y_larger_sum = right[1].sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_larger_sum / x + y_larger_sum / y)))


def can_meet_threshold(x, y, threshold: float):
    """Return whether two texts that share fractions `x` and `y` of their weights can reach `threshold`.

    Their similarity is at most xy / (x + y - xy). `x` and `y` can be arrays or columns.
    """
    return (x > 0) & (x * y >= threshold * (x + y - x * y))

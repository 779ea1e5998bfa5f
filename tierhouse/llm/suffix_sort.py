"""Sort and deduplicate suffixes, comparing them by prefix hashes.

Polynomial prefix hashes give the hash of any substring in constant time. A binary search over them finds the
longest common prefix (LCP) of two suffixes, so each comparison takes logarithmic time. The merge sort runs
level by level over all suffixes together. Hash-based results are verified against the bytes, and after a
collision the sort is retried with another base.
"""

from collections.abc import Iterable

import numpy as np

from tierhouse.llm.vectorized import find_run_offsets

# Hashes are taken modulo 2**64, where strings of 1,024 bytes can collide under every base.
MAX_DEPTH = 1_000
HASH_BASES = (
    0x9E3779B97F4A7C15,
    0xC2B2AE3D27D4EB4B,
    0xD6E8FEB86659FD93,
    0xFF51AFD7ED558CCD,
)

# Suffixes are first bucketed by this many leading bytes, which determines most of the order.
_LEADING_BYTES = 5


class HashCollision(ArithmeticError):
    """Raised when different strings have the same hash."""


class PrefixHashes:
    """Polynomial prefix hashes: `_sums[i]` is the sum of `data[j] * base ** (j + 1)` over all j < i."""

    def __init__(self, data: np.ndarray, base: int):
        self.data = data
        self._powers = np.cumprod(np.full(len(data) + 1, base, np.uint64))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[:-1], out=self._sums[1:])

    def common_extension(
        self, left: np.ndarray, right: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return the longest common prefix length of each pair of suffixes, capped at `depth` bytes."""
        left_sum = self._sums[left]
        right_sum = self._sums[right]
        left_scale = self._powers[right]
        right_scale = self._powers[left]

        def hashes_match(
            pairs: np.ndarray | slice, length: np.ndarray | int
        ) -> np.ndarray:
            left_hash = (
                self._sums[left[pairs] + length] - left_sum[pairs]
            ) * left_scale[pairs]
            return (
                left_hash
                == (self._sums[right[pairs] + length] - right_sum[pairs])
                * right_scale[pairs]
            )

        lcp_lengths = np.full(len(left), depth)
        mismatched = np.flatnonzero(~hashes_match(slice(None), depth))
        matched_lengths = np.zeros(len(mismatched), np.int64)
        for bit in reversed(range(depth.bit_length())):
            candidate_lengths = np.minimum(matched_lengths + (1 << bit), depth)
            matched_lengths = np.where(
                hashes_match(mismatched, candidate_lengths),
                candidate_lengths,
                matched_lengths,
            )
        lcp_lengths[mismatched] = matched_lengths
        return lcp_lengths

    def compare(self, left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
        """Compare the first `depth` bytes of each pair: negative if `left` sorts first, zero if equal, else positive."""
        mismatch_offsets = np.minimum(
            self.common_extension(left, right, depth), depth - 1
        )
        return (
            self.data[left + mismatch_offsets].astype(np.int16)
            - self.data[right + mismatch_offsets]
        )


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    group_ids: np.ndarray,
    depth: int,
    bases: Iterable[int] = HASH_BASES,
) -> np.ndarray:
    """Build each group's suffix array on the first `depth` bytes, keeping only the first of any equal suffixes.

    `starts` must be ascending, each with at least `depth` bytes remaining. `group_ids` must be ascending and
    below 2**24. Returns start offsets ordered by group, then lexicographically by bytes.
    """
    keys = group_ids.astype(np.int64)
    for offset in range(min(_LEADING_BYTES, depth)):
        keys = (keys << 8) | data[starts + offset]
    order = np.argsort(keys, kind="stable")
    bucket_bounds = find_run_offsets(keys[order])
    for base in bases:
        try:
            return _merge_buckets(
                PrefixHashes(data, base), starts[order], bucket_bounds, depth
            )
        except HashCollision:
            continue
    raise HashCollision("suffixes collided under every base")


def _merge_buckets(
    hashes: PrefixHashes, suffixes: np.ndarray, bucket_bounds: np.ndarray, depth: int
) -> np.ndarray:
    """Run a bottom-up merge sort within each bucket. Merging drops duplicates, so runs stay short on repetitive input."""
    windows = np.ndarray(
        len(hashes.data) - depth + 1, f"S{depth}", hashes.data, strides=(1,)
    )
    sizes = np.diff(bucket_bounds)
    buckets = np.repeat(bucket_bounds[:-1], sizes)
    run_ids = np.arange(len(suffixes)) - buckets
    last_run_ids = np.repeat(sizes - 1, sizes)
    result = np.full(len(suffixes), -1)
    while len(suffixes):
        is_merged = last_run_ids == 0
        _store_sorted(result, suffixes[is_merged], buckets[is_merged], windows)
        suffixes, buckets, run_ids, last_run_ids = (
            values[~is_merged] for values in (suffixes, buckets, run_ids, last_run_ids)
        )
        order = _compute_merge_order(
            hashes,
            windows,
            suffixes,
            find_run_offsets(buckets, run_ids),
            run_ids,
            depth,
        )
        suffixes, buckets, run_ids, last_run_ids = (
            suffixes[order],
            buckets[order],
            run_ids[order] >> 1,
            last_run_ids[order] >> 1,
        )
    return result[result >= 0]


def _compute_merge_order(
    hashes: PrefixHashes,
    windows: np.ndarray,
    suffixes: np.ndarray,
    run_bounds: np.ndarray,
    run_ids: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Return indices that merge each odd-numbered run into the previous run by binary search, dropping duplicates."""
    right_indices = np.flatnonzero(run_ids & 1)
    right_runs = np.repeat(np.arange(len(run_bounds) - 1), np.diff(run_bounds))[
        right_indices
    ]
    low = run_bounds[right_runs - 1]
    high = run_bounds[right_runs]
    keep_mask = np.ones(len(suffixes), bool)
    active = np.arange(len(right_indices))
    while len(active):
        mid = (low[active] + high[active]) >> 1
        targets = suffixes[right_indices[active]]
        pivots = suffixes[mid]
        comparison = hashes.compare(targets, pivots, depth)
        is_equal = comparison == 0
        if (windows[targets[is_equal]] != windows[pivots[is_equal]]).any():
            raise HashCollision
        keep_mask[right_indices[active[is_equal]]] = False
        low[active] = np.where(comparison > 0, mid + 1, low[active])
        high[active] = np.where(comparison < 0, mid, high[active])
        active = active[~is_equal & (low[active] < high[active])]

    sort_keys = 2 * np.arange(len(suffixes)) + 1
    sort_keys[right_indices] = 2 * low
    retained_indices = np.flatnonzero(keep_mask)
    return retained_indices[np.argsort(sort_keys[retained_indices], kind="stable")]


def _store_sorted(
    result: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray, windows: np.ndarray
) -> None:
    """Verify that merged buckets are in strictly ascending byte order, then write each to its offset in `result`."""
    pair_starts = np.flatnonzero(buckets[1:] == buckets[:-1])
    if (windows[suffixes[pair_starts]] >= windows[suffixes[pair_starts + 1]]).any():
        raise HashCollision
    bounds = find_run_offsets(buckets)
    result[
        buckets + np.arange(len(buckets)) - np.repeat(bounds[:-1], np.diff(bounds))
    ] = suffixes

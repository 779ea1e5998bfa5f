"""Find all runs (maximal repetitions) in a symbol sequence using string synchronising sets.

Based on Kempa and Kociumaka, "String synchronizing sets: sublinear-time BWT construction and optimal LCE data
structure", STOC 2019. At scale s, every window of s symbols is hashed, and a position is selected if the
minimum hash of the s + 1 windows starting there is the first or the last. Selection depends only on the next
2s symbols (the context), so a run has a selected position at the same offset in every period. The distance
between two selected positions with equal contexts is therefore a candidate period, and each scale covers one
power-of-two range of distances. Highly periodic windows are excluded because they would tie and all be
selected. Their runs have already been found at a lower scale or, for the shortest periods, by direct comparison.

Hashes only generate candidates, which are verified against the symbols, so collisions cause neither false
positives nor false negatives.
"""

import numpy as np

from tierhouse.llm.vectorized import (
    lengths_to_offsets,
    concat_ranges,
    scrambled,
    find_true_runs,
)

_FIRST_SCALE = 4
_EXCLUDED_HASH = np.uint32(2**32 - 1)


def find_runs(symbols: np.ndarray, lengths: np.ndarray, min_repeats: int) -> np.ndarray:
    """Return (text, start, length, smallest period) for each maximal run of at least `min_repeats` periods.

    `symbols` holds the concatenated texts as non-negative integers, and `lengths` the length of each text.
    Rows are sorted by text, start and period. `min_repeats` must be at least 3.
    """
    # Sort longest first so texts too short for a scale can be sliced off. Each text ends in a unique sentinel.
    order = np.argsort(-lengths, kind="stable")
    offsets = lengths_to_offsets(lengths[order] + 1)
    sequence = -1 - np.arange(offsets[-1])
    sequence[concat_ranges(offsets[:-1], lengths[order])] = symbols[
        concat_ranges(lengths_to_offsets(lengths)[order], lengths[order])
    ]

    # A run must be long enough to contain two periods plus a context.
    periods_per_scale = 1 if min_repeats >= 4 else 2
    runs = _find_short_period_runs(
        sequence, _FIRST_SCALE * periods_per_scale, min_repeats
    )
    window_hashes = scrambled(sequence.view(np.uint64))
    scale = 1
    while num_eligible := np.count_nonzero(
        lengths >= min_repeats * periods_per_scale * scale
    ):
        window_hashes = window_hashes[: offsets[num_eligible] - scale + 1]
        context_hashes = scrambled(
            window_hashes[:-scale] * np.uint64(3) + window_hashes[scale:]
        )
        if scale >= _FIRST_SCALE:
            sync_positions = build_synchronising_set(
                window_hashes, scale, runs[runs[:, 2] * min_repeats <= scale]
            )
            positions, periods = _find_equal_context_pairs(
                sync_positions, context_hashes, scale * periods_per_scale
            )
            found = _verify_candidate_runs(
                sequence, positions, periods, 2 * scale, min_repeats
            )
            runs = np.concatenate([runs, found[~_is_within_runs(found, runs)]])
        window_hashes, scale = context_hashes, 2 * scale

    starts, ends, periods = runs.T
    text_ranks = np.searchsorted(offsets, starts, side="right") - 1
    rows = np.column_stack(
        [order[text_ranks], starts - offsets[text_ranks], ends - starts, periods]
    )
    return rows[np.lexsort((periods, starts, order[text_ranks]))]


def build_synchronising_set(
    windows: np.ndarray, scale: int, excluded_runs: np.ndarray
) -> np.ndarray:
    """Select synchronising positions from the hashes in `windows`, skipping `excluded_runs` (start, end, period)."""
    ranks = (windows >> 33).astype(np.uint32)
    starts = excluded_runs[:, 0]
    ends = np.minimum(excluded_runs[:, 1] - scale + 1, len(ranks))
    ranks[concat_ranges(starts, np.maximum(ends - starts, 0))] = _EXCLUDED_HASH
    sliding_min, width = ranks, 1
    while width < scale:
        sliding_min = np.minimum(sliding_min[:-width], sliding_min[width:])
        width = 2 * width
    endpoint_min = np.minimum(ranks[:-scale], ranks[scale:])
    return np.flatnonzero(
        (endpoint_min <= sliding_min[:-1]) & (endpoint_min != _EXCLUDED_HASH)
    )


def _find_short_period_runs(
    symbols: np.ndarray, period_limit: int, min_repeats: int
) -> np.ndarray:
    """Return runs as (start, end, period) for periods below `period_limit`, which no scale covers."""
    runs = np.zeros((0, 3), np.int64)
    for period in range(1, period_limit):
        starts, ends = find_true_runs(symbols[:-period] == symbols[period:])
        found = np.column_stack([starts, ends + period, np.full(len(starts), period)])
        found = found[ends + period - starts >= min_repeats * period]
        runs = np.concatenate([runs, found[~_is_within_runs(found, runs)]])
    return runs


def _find_equal_context_pairs(
    sync_positions: np.ndarray, context_hashes: np.ndarray, min_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left position and distance of equal-context pairs [min_distance, 2 * min_distance) apart."""
    sync_hashes = context_hashes[sync_positions]
    positions = [sync_positions[:0]]
    distances = [sync_positions[:0]]
    left_indices = np.arange(len(sync_positions) - 1)
    step = 1
    while len(left_indices):
        gaps = sync_positions[left_indices + step] - sync_positions[left_indices]
        left_indices = left_indices[gaps < 2 * min_distance]
        gaps = gaps[gaps < 2 * min_distance]
        is_pair = (gaps >= min_distance) & (
            sync_hashes[left_indices] == sync_hashes[left_indices + step]
        )
        positions.append(sync_positions[left_indices[is_pair]])
        distances.append(gaps[is_pair])
        step += 1
        left_indices = left_indices[left_indices + step < len(sync_positions)]
    return np.concatenate(positions), np.concatenate(distances)


def _verify_candidate_runs(
    symbols: np.ndarray,
    positions: np.ndarray,
    periods: np.ndarray,
    context_length: int,
    min_repeats: int,
) -> np.ndarray:
    """Verify candidate periods and return (start, end, period) for runs of at least `min_repeats` periods.

    A run yields one candidate per period, so the intervals around its candidates cover the entire run.
    Overlapping intervals are merged first, so each symbol is compared once regardless of the candidate count.
    """
    if not len(positions):
        return np.zeros((0, 3), np.int64)
    order = np.lexsort((positions, periods))
    positions = positions[order]
    periods = periods[order]
    lower_bounds = np.maximum(positions - periods, 0)
    upper_bounds = np.minimum(
        positions + periods + context_length, len(symbols) - periods
    )
    is_interval_start = np.append(
        True, (periods[1:] != periods[:-1]) | (lower_bounds[1:] > upper_bounds[:-1])
    )
    sizes = (
        upper_bounds[np.roll(is_interval_start, -1)] - lower_bounds[is_interval_start]
    )
    indices = concat_ranges(lower_bounds[is_interval_start], sizes)
    shifts = np.repeat(periods[is_interval_start], sizes)
    is_match = symbols[indices] == symbols[indices + shifts]
    is_match[np.cumsum(sizes) - 1] = False
    starts, ends = find_true_runs(is_match)
    found = np.column_stack(
        [indices[starts], indices[ends] + shifts[starts], shifts[starts]]
    )
    return found[found[:, 1] - found[:, 0] >= min_repeats * found[:, 2]]


def _is_within_runs(found: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Return a mask of the `found` runs that are contained in one of the known `runs`.

    Inside a run with a smaller period, any period found is a multiple of that one (Fine and Wilf's theorem).
    """
    runs = runs[np.argsort(runs[:, 0])]
    max_ends = np.append(0, np.maximum.accumulate(runs[:, 1]))
    return (
        max_ends[np.searchsorted(runs[:, 0], found[:, 0], side="right")] >= found[:, 1]
    )

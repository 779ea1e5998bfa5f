"""Plan sequence packing for items of given lengths by solving the cutting-stock problem.

Based on Gilmore and Gomory, "A linear programming approach to the cutting-stock problem", 1961. The linear
program (LP) has one row per length and one column per pattern, a combination of lengths that fits in one
sequence. Its size depends only on the sequence length, not on the number of items.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

Pattern = tuple[int, ...]

_TOLERANCE = 1e-7
_MIN_PIVOT = 1e-6
_MAX_DEFERRED_PIVOTS = 32

# In pricing rounds: the early-stopping window, and the interval for reinverting the basis to clear rounding errors.
_PATIENCE, _PRICINGS_PER_INVERSION = 12, 50


def plan_patterns(
    histogram: Mapping[int, int],
    capacity: int,
    gap: float = 1e-5,
    max_pricings: int | None = None,
) -> dict[Pattern, int]:
    """Return the number of sequences per packing pattern, placing every item in `histogram` exactly once.

    Column generation stops when the LP is within `gap` of its lower bound, or pricing rounds save less than
    one sequence each on average. `max_pricings` caps the rounds, trading more padding for a shorter runtime.
    The solution is rounded down, and the few remaining items are packed using best-fit decreasing.
    """
    lengths = np.array(sorted(histogram), dtype=np.int64)
    demand = np.array([histogram[length] for length in lengths], dtype=np.int64)
    plan: Counter[Pattern] = Counter()
    if len(lengths):
        basis = _solve(lengths, demand, capacity, gap, max_pricings)
        for pattern, usage in zip(basis.patterns, basis.uses):
            rows, counts = np.unique(pattern, return_counts=True)
            # Cap at the remaining demand so rounding errors cannot over-allocate items.
            num_sequences = min(
                int(usage + _TOLERANCE), int((demand[rows] // counts).min())
            )
            if num_sequences > 0:
                plan[
                    tuple(sorted(lengths[pattern].tolist(), reverse=True))
                ] += num_sequences
                demand[rows] -= num_sequences * counts
    plan.update(
        _best_fit_decreasing(np.repeat(lengths, demand)[::-1].tolist(), capacity)
    )
    return dict(plan)


class _Basis:
    """A simplex basis: one pattern per row, each pattern's usage, and each row's dual price.

    Row r of `_inverse` is column r of the basis inverse. Pivot updates are deferred as factors and applied
    in batches, because one matrix product is far cheaper than the equivalent outer products.
    """

    def __init__(self, patterns: list[list[int]], demand: np.ndarray):
        self.patterns = patterns
        self._inverse = _invert_matrix(
            np.array(
                [np.bincount(pattern, minlength=len(demand)) for pattern in patterns]
            )
        )
        self.uses, self.prices = np.maximum(
            demand @ self._inverse, 0
        ), self._inverse.sum(axis=1)
        self._pivot_rows, self._directions = np.zeros(
            (2, _MAX_DEFERRED_PIVOTS, len(demand))
        )
        self._held = 0

    def admit(self, pattern: list[int]) -> None:
        """Pivot `pattern` into the basis with one revised simplex step, if its reduced cost is still negative."""
        gain = self.prices[pattern].sum() - 1
        if gain <= _TOLERANCE:
            return
        pivot_rows = self._pivot_rows[: self._held]
        directions = self._directions[: self._held]
        direction = (
            self._inverse[pattern].sum(axis=0)
            - pivot_rows[:, pattern].sum(axis=1) @ directions
        )
        candidate_rows = np.flatnonzero(direction > _MIN_PIVOT)
        leaving = candidate_rows[
            np.argmin(
                (self.uses[candidate_rows] + _TOLERANCE) / direction[candidate_rows]
            )
        ]
        pivot_row = (
            self._inverse[:, leaving] - directions[:, leaving] @ pivot_rows
        ) / direction[leaving]
        step = self.uses[leaving] / direction[leaving]

        direction[leaving] -= 1
        self.uses, self.prices = (
            np.maximum(self.uses - step * direction, 0),
            self.prices - gain * pivot_row,
        )
        self.patterns[leaving] = pattern
        self._pivot_rows[self._held], self._directions[self._held] = (
            pivot_row,
            direction,
        )
        self._held = (self._held + 1) % _MAX_DEFERRED_PIVOTS
        if not self._held:
            self._inverse -= self._pivot_rows.T @ self._directions


def _invert_matrix(matrix: np.ndarray) -> np.ndarray:
    """Invert a matrix by Gauss-Jordan elimination with partial pivoting, skipping zeros since a basis is sparse.

    Avoids `np.linalg.inv` because its threads can deadlock in a process that has forked, as PySpark does at startup.
    """
    size = len(matrix)
    augmented = np.hstack([matrix, np.eye(size)])
    for step in range(size):
        pivot = step + np.abs(augmented[step:, step]).argmax()
        augmented[[step, pivot]] = augmented[[pivot, step]]
        augmented[step] /= augmented[step, step]
        target_rows = np.flatnonzero(augmented[:, step])
        target_rows = target_rows[target_rows != step]
        nonzero_cols = np.flatnonzero(augmented[step])
        augmented[np.ix_(target_rows, nonzero_cols)] -= np.outer(
            augmented[target_rows, step], augmented[step, nonzero_cols]
        )
    return augmented[:, size:].copy()


def _solve(
    lengths: np.ndarray,
    demand: np.ndarray,
    capacity: int,
    gap: float,
    max_pricings: int | None,
) -> _Basis:
    basis = _Basis(_build_initial_patterns(lengths, demand, capacity), demand)
    lower_bound = float(lengths.astype(float) @ demand) / capacity
    objective_history: list[float] = []
    while len(objective_history) != max_pricings:
        objective_history.append(basis.uses.sum())
        if (
            len(objective_history) > _PATIENCE
            and objective_history[-1 - _PATIENCE] - objective_history[-1] < _PATIENCE
        ):
            break
        if len(objective_history) % _PRICINGS_PER_INVERSION == 0:
            basis = _Basis(basis.patterns, demand)
        candidates = list(_find_improving_patterns(lengths, basis.prices, capacity))
        if candidates:
            lower_bound = max(
                lower_bound, basis.prices @ demand / basis.prices[candidates[0]].sum()
            )
        if not candidates or basis.uses.sum() <= lower_bound * (1 + gap):
            break
        for pattern in candidates:
            basis.admit(pattern)
    return basis


def _build_initial_patterns(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> list[list[int]]:
    """Build a triangular basis by packing longest first and using each pattern until one length's demand is met."""
    remaining_demand = demand.astype(float)
    active_rows = list(range(len(lengths)))
    patterns = []
    while active_rows:
        pattern, free_space = [], capacity
        while num_feasible := bisect_right(
            active_rows, free_space, key=lengths.__getitem__
        ):
            pattern.append(active_rows[num_feasible - 1])
            free_space -= lengths[pattern[-1]]
        rows, counts = np.unique(pattern, return_counts=True)
        max_uses = remaining_demand[rows] / counts
        remaining_demand[rows] -= max_uses.min() * counts
        active_rows.remove(rows[max_uses.argmin()])
        patterns.append(pattern)
    return patterns


def _find_improving_patterns(
    lengths: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> Iterator[list[int]]:
    """Yield the best pattern containing each length if its reduced cost is negative, most negative first.

    A single dynamic programming table for the unbounded knapsack problem covers all lengths.
    """
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for free_space, num_feasible in enumerate(
        np.searchsorted(lengths, np.arange(capacity + 1), side="right").tolist()
    ):
        if num_feasible:
            candidate_values = (
                best_value[free_space - lengths[:num_feasible]]
                + dual_prices[:num_feasible]
            )
            best_item = candidate_values.argmax()
            if candidate_values[best_item] > 0:
                best_value[free_space], last_item[free_space] = (
                    candidate_values[best_item],
                    best_item,
                )

    values = dual_prices + best_value[capacity - lengths]
    for row in np.argsort(-values, kind="stable")[
        : np.count_nonzero(values > 1 + _TOLERANCE)
    ].tolist():
        pattern = [row]
        free_space = capacity - lengths[row]
        while last_item[free_space] >= 0:
            pattern.append(int(last_item[free_space]))
            free_space -= lengths[pattern[-1]]
        yield pattern


def _best_fit_decreasing(lengths: list[int], capacity: int) -> Iterator[Pattern]:
    sequences: list[list[int]] = []
    free_space = np.full(len(lengths), capacity)
    for length in lengths:
        slack = free_space[: len(sequences) + 1] - length
        best_index = int(np.where(slack >= 0, slack, capacity).argmin())
        if best_index == len(sequences):
            sequences.append([])
        sequences[best_index].append(length)
        free_space[best_index] -= length
    return map(tuple, sequences)

"""Learn a probabilistic automaton from example strings.

Implements ALERGIA (Carrasco and Oncina, ICGI 1994): build a prefix tree from the examples, then merge
states whose suffix frequencies show no statistically significant difference.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

END_SYMBOL = ""

# Pseudocount that each state reserves for unseen symbols, and the number of symbols assumed to share it.
_SMOOTHING = 0.5
_UNSEEN_SYMBOLS = 16


@dataclass(eq=False)
class _State:
    counts: Counter = field(default_factory=Counter)
    following: dict[str, _State] = field(default_factory=dict)


@dataclass(frozen=True)
class Automaton:
    """Per-state transitions, symbol -> (log2 probability, next state), and log2 probabilities for unseen symbols."""

    transitions: tuple[dict[str, tuple[float, int]], ...]
    unseen: tuple[float, ...]

    @classmethod
    def learn(
        cls, examples: Iterable[Sequence[str]], significance: float = 0.01
    ) -> Automaton:
        """Fit an automaton by visiting states breadth-first and merging each into the first compatible retained one."""
        retained = [_build_prefix_tree(examples)]
        state_ids = {retained[0]: 0}
        hoeffding_factor = math.sqrt(math.log(2 / significance) / 2)
        while frontier := [
            (parent, symbol)
            for parent in retained
            for symbol, child in parent.following.items()
            if child not in state_ids
        ]:
            parent, symbol = frontier[0]
            state = parent.following[symbol]
            merge_target = next(
                (
                    other
                    for other in retained
                    if _compatible(other, state, hoeffding_factor)
                ),
                None,
            )
            if merge_target is None:
                state_ids[state] = len(retained)
                retained.append(state)
            else:
                parent.following[symbol] = merge_target
                _merge_states(merge_target, state)

        totals = [state.counts.total() + _SMOOTHING for state in retained]
        transitions = tuple(
            {
                symbol: (
                    math.log2(count / total),
                    state_ids.get(state.following.get(symbol), 0),
                )
                for symbol, count in state.counts.items()
            }
            for state, total in zip(retained, totals)
        )
        return cls(
            transitions,
            tuple(math.log2(_SMOOTHING / _UNSEEN_SYMBOLS / total) for total in totals),
        )

    def step(self, state: int, symbol: str) -> tuple[float, int]:
        """Return (log2 probability, next state). Unseen symbols get a low probability and leave the state unchanged."""
        return self.transitions[state].get(symbol) or (self.unseen[state], state)

    def read(self, symbols: Iterable[str]) -> tuple[float, int]:
        """Return the log2 probability of the prefix `symbols` and the resulting state."""
        total_log_prob, state = 0.0, 0
        for symbol in symbols:
            log_prob, state = self.step(state, symbol)
            total_log_prob += log_prob
        return total_log_prob, state

    def log_probability(self, symbols: Sequence[str]) -> float:
        """Return the log2 probability of the complete string."""
        return self.read((*symbols, END_SYMBOL))[0]


def _build_prefix_tree(examples: Iterable[Sequence[str]]) -> _State:
    root = _State()
    for example in sorted(map(tuple, examples)):
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            state = state.following.get(symbol) or state.following.setdefault(
                symbol, _State()
            )
        state.counts[END_SYMBOL] += 1
    return root


def _compatible(target: _State, candidate: _State, hoeffding_factor: float) -> bool:
    """Apply Hoeffding's test to two states and their successors. Terminates because the candidate is still a tree."""
    pairs = [(target, candidate)]
    while pairs:
        left, right = pairs.pop()
        left_total, right_total = left.counts.total(), right.counts.total()
        bound = hoeffding_factor * (left_total**-0.5 + right_total**-0.5)
        if bound >= 1:
            continue
        if any(
            abs(left.counts[symbol] / left_total - right.counts[symbol] / right_total)
            > bound
            for symbol in left.counts | right.counts
        ):
            return False
        pairs += [
            (left.following[symbol], child)
            for symbol, child in right.following.items()
            if symbol in left.following
        ]
    return True


def _merge_states(target_root: _State, source_root: _State) -> None:
    pairs = [(target_root, source_root)]
    while pairs:
        target, source = pairs.pop()
        target.counts.update(source.counts)
        for symbol, child in source.following.items():
            if symbol in target.following:
                pairs.append((target.following[symbol], child))
            else:
                target.following[symbol] = child

"""Model credential formats and find the spans of a token most likely to be credentials.

A credential is represented by its shape, the sequence of its character classes. The shape starts with a
literal prefix (head) such as `AKIA` if many credentials of the same kind share that prefix.
"""

import math
import re
import string
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

from tierhouse.llm.automata import END_SYMBOL, Automaton

# Character classes used in shapes. Any other character maps to itself.
_CHAR_CLASSES = {
    "9": string.digits,
    "f": "abcdef",
    "z": "ghijklmnopqrstuvwxyz",
    "Z": string.ascii_uppercase,
}
CLASS_CHARS = "".join(_CHAR_CLASSES.values())
CLASS_SYMBOLS = "".join(symbol * len(chars) for symbol, chars in _CHAR_CLASSES.items())
SHAPE_TRANSLATION_TABLE = str.maketrans(CLASS_CHARS, CLASS_SYMBOLS)
BOUNDARY_SYMBOL = " "

# A run of at least this many letters, digits and these punctuation characters is always a token.
# Learned formats can add punctuation and lower the minimum length.
_TOKEN_PUNCTUATION = "+/_-"
_TOKEN_CHARS = 16

MIN_EXAMPLES = 5
_MIN_HEAD_SHARE = 0.02

# Background model: log2 transition probabilities between symbols in ordinary tokens, including `BOUNDARY_SYMBOL`.
Transitions = Mapping[tuple[str, str], float]

# (score, start, end), where the score is the log-likelihood ratio of credential to background, in bits.
ScoredSpan = tuple[float, int, int]


@dataclass(frozen=True)
class Format:
    """A learned credential format: its automaton, literal prefixes, minimum length and observed symbols."""

    automaton: Automaton
    heads: frozenset[str]
    least: int
    marks: frozenset[str]
    first_marks: frozenset[str]
    last_marks: frozenset[str]

    @classmethod
    def learn(cls, examples: Sequence[tuple[str, str]]) -> "Format":
        """Learn a format from (prefix, shape) pairs. Shapes must be non-empty."""
        min_count = max(MIN_EXAMPLES, _MIN_HEAD_SHARE * len(examples))
        shapes = [shape for _, shape in examples]
        prefixes = frozenset(
            prefix
            for prefix, count in Counter(prefix for prefix, _ in examples).items()
            if count >= min_count
        )
        automaton = Automaton.learn(
            _to_symbols(prefix if prefix in prefixes else "", shape)
            for prefix, shape in examples
        )
        symbol_groups = (
            "".join(shapes),
            (shape[0] for shape in shapes),
            (shape[-1] for shape in shapes),
        )
        return cls(
            automaton, prefixes, min(map(len, shapes)), *map(frozenset, symbol_groups)
        )


class TokenSpec:
    """Defines candidate tokens for a set of formats by minimum length (`least`) and extra punctuation (`signs`)."""

    def __init__(self, formats: Sequence[Format]):
        self._formats = formats
        self.least = min([_TOKEN_CHARS, *(fmt.least for fmt in formats)])
        self.signs = "".join(
            sorted(
                set().union(*(fmt.marks for fmt in formats))
                - {*_CHAR_CLASSES, *_TOKEN_PUNCTUATION}
            )
        )
        self.marks = [*_CHAR_CLASSES, *_TOKEN_PUNCTUATION, *self.signs]
        self.heads = frozenset().union(*(fmt.heads for fmt in formats))
        self.pattern = (
            f"[A-Za-z0-9{re.escape(_TOKEN_PUNCTUATION + self.signs)}]{{{self.least},}}"
        )

    def starts(self, token: str) -> list[int]:
        """Return the offsets at which a secret may start.

        Extra punctuation can belong to a secret or to the surrounding text, so a secret may start after any of it.
        """
        return (
            [0, *(index + 1 for index, char in enumerate(token) if char in self.signs)]
            if self.signs
            else [0]
        )

    def likeliest(
        self,
        shape: str,
        prefixes: Mapping[int, str],
        background: Transitions,
        min_bits: float,
    ) -> list[ScoredSpan]:
        """Return the token's spans scoring at least `min_bits`, resolving overlaps by highest score."""
        scored_spans = (
            span
            for fmt in self._formats
            for span in self._best_by_end(fmt, shape, prefixes, background)
        )
        selected: list[ScoredSpan] = []
        for bits, start, end in sorted(
            (span for span in scored_spans if span[0] >= min_bits), reverse=True
        ):
            index = bisect_left(selected, end, key=lambda span: span[1])
            if not index or selected[index - 1][2] <= start:
                selected.insert(index, (bits, start, end))
        return selected

    def _best_by_end(
        self,
        fmt: Format,
        shape: str,
        prefixes: Mapping[int, str],
        background: Transitions,
    ) -> Iterator[ScoredSpan]:
        """Yield the highest-scoring span for each valid end position, in one left-to-right Viterbi pass.

        Spans in the same state gain the same score from then on, so only the best per state is kept. A span enters
        the search once it is long enough. It may start or end with extra punctuation only if a training example did.
        """
        step = fmt.automaton.step
        punctuation = self.signs
        pending_starts = defaultdict(list)
        for start in self.starts(shape):
            if start + self.least <= len(shape) and (
                shape[start] not in punctuation or shape[start] in fmt.first_marks
            ):
                prefix = prefixes[start] if prefixes.get(start) in fmt.heads else ""
                pending_starts[start + max(self.least, len(prefix))].append(
                    (start, prefix)
                )

        @cache
        def score_initial_span(prefix: str, symbols: str) -> tuple[float, int]:
            # A literal prefix predicts the exact characters as well as their classes.
            prefix_bits = sum(
                math.log2(len(_CHAR_CLASSES.get(symbol, symbol)))
                for symbol in symbols[: len(prefix)]
            )
            bits, state = fmt.automaton.read(_to_symbols(prefix, symbols))
            return (
                bits
                + prefix_bits
                - sum(
                    background[bigram] for bigram in pairwise(BOUNDARY_SYMBOL + symbols)
                ),
                state,
            )

        best_by_state: dict[int, tuple[float, int]] = {}
        for end in range(min(pending_starts, default=len(shape) + 1), len(shape) + 1):
            symbol, candidates = shape[end - 1], []
            for state, (bits, start) in best_by_state.items():
                log_prob, next_state = step(state, symbol)
                candidates.append(
                    (
                        bits + log_prob - background[shape[end - 2], symbol],
                        next_state,
                        start,
                    )
                )
            candidates += [
                (*score_initial_span(prefix, shape[start:end]), start)
                for start, prefix in pending_starts.pop(end, ())
            ]
            best_by_state = {
                state: (bits, start) for bits, state, start in sorted(candidates)
            }
            if (end == len(shape) or shape[end] in punctuation) and (
                symbol not in punctuation or symbol in fmt.last_marks
            ):
                bits, start = max(
                    (bits + step(state, END_SYMBOL)[0], start)
                    for state, (bits, start) in best_by_state.items()
                )
                yield bits - background[symbol, BOUNDARY_SYMBOL], start, end


def _to_symbols(prefix: str, shape: str) -> Sequence[str]:
    return (f"<{prefix}>", *shape[len(prefix) :]) if prefix else shape

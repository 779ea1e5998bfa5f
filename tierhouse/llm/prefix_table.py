"""Byte-pair encoding in a single left-to-right pass, without applying merges to the text.

BPE merges the highest-scoring adjacent pair, leftmost first, until no merge applies. A sequence of pieces is the
BPE encoding if and only if every adjacent pair is compatible: encoding the pair's characters yields the same two
pieces (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023; van Antwerpen and Neubeck, "So
many tokens, so little time", 2024). Exactly one of the pieces ending at a position is therefore compatible with
the last piece of the preceding prefix. A table of these is filled left to right and read by backtracking from the end.
"""

import math
from collections.abc import Callable, Mapping
from functools import cache, lru_cache
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

from tierhouse.llm.vectorized import (
    to_binary_array,
    flatten_binary,
    lengths_to_offsets,
    concat_ranges,
)

# Pieces are numbered from 1. This sentinel marks a byte that belongs to no piece and uses byte fallback.
NO_PIECE = 0

_NO_MERGE = -math.inf

# Min and max words per vectorized batch, which advances one byte per step. Below the minimum, a plain loop is faster.
_LEAST_SIDE_BY_SIDE = 24
_MOST_SIDE_BY_SIDE = 2**16

_PAIR_SLOT_BITS = 21


class PrefixTable:
    """Tokenizes UTF-8 text into the pieces in `scores`, which must include their characters. Higher scores merge first."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores, self._pieces = scores, ["", *scores]
        piece_bytes = [piece.encode() for piece in self._pieces]
        self._lengths = np.maximum(list(map(len, piece_bytes)), 1)
        self._next_state, self._longest_match, self._shorter_match = (
            _build_aho_corasick(piece_bytes)
        )
        self._within_a_piece = np.zeros((256, 256), bool)
        self._within_a_piece[
            tuple(zip(*{pair for piece in piece_bytes for pair in pairwise(piece)}))
        ] = True
        self._history = cache(self._merge_history)
        self._compatible = lru_cache(2**16)(self._are_compatible)
        self._all_compatible = _PairCache(self._are_compatible)

    def split(
        self, texts: pa.Array, ids: np.ndarray, byte_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets, using `ids` for pieces and `byte_ids` for unmatched bytes.

        Texts are split into words at byte pairs that occur in no piece, and each distinct word is encoded once.
        """
        data, offsets = flatten_binary(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._within_a_piece.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()

        word_bytes, word_offsets = flatten_binary(words.dictionary)
        last = np.full(len(word_bytes), NO_PIECE, np.int32)
        for batch_start in range(0, len(word_offsets) - 1, _MOST_SIDE_BY_SIDE):
            self._fill(
                last,
                word_bytes,
                word_offsets[batch_start : batch_start + _MOST_SIDE_BY_SIDE + 1],
            )
        ends = self._piece_ends(last, word_offsets)
        token_ids = np.where(
            last[ends] == NO_PIECE, byte_ids[word_bytes[ends]], ids[last[ends]]
        )

        token_offsets = np.searchsorted(ends, word_offsets)
        word_indices = words.indices.to_numpy()
        token_counts = np.diff(token_offsets)[word_indices]
        return (
            token_ids[concat_ranges(token_offsets[word_indices], token_counts)],
            lengths_to_offsets(token_counts)[np.searchsorted(boundaries, offsets)],
        )

    def _fill(
        self, last: np.ndarray, data: np.ndarray, word_offsets: np.ndarray
    ) -> None:
        """Set `last[i]` to the last piece of the word prefix ending at byte `i`."""
        starts, ends = word_offsets[:-1], word_offsets[1:]
        positions = starts
        states = np.zeros(len(starts), np.int64)
        while len(positions) >= _LEAST_SIDE_BY_SIDE:
            states = self._next_state[states, data[positions]]
            candidates = self._longest_match[states]
            match_ends = positions
            word_starts = starts
            while len(pending := np.flatnonzero(candidates)):
                candidates = candidates[pending]
                match_ends = match_ends[pending]
                word_starts = word_starts[pending]
                prev_ends = match_ends - self._lengths[candidates]
                is_compatible = self._all_compatible(
                    last[prev_ends] * (prev_ends >= word_starts), candidates
                )
                last[match_ends] = candidates * is_compatible
                candidates = self._shorter_match[candidates] * ~is_compatible
            active = np.flatnonzero(positions + 1 < ends)
            positions = positions[active] + 1
            states = states[active]
            starts = starts[active]
            ends = ends[active]
        for word_args in zip(
            states.tolist(), starts.tolist(), positions.tolist(), ends.tolist()
        ):
            self._fill_alone(last, data, *word_args)

    def _fill_alone(
        self,
        last: np.ndarray,
        data: np.ndarray,
        state: int,
        start: int,
        position: int,
        end: int,
    ) -> None:
        for match_end, byte in enumerate(data[position:end].tobytes(), position):
            state = self._next_state.item(state, byte)
            candidate = self._longest_match.item(state)
            while candidate:
                prev_end = match_end - self._lengths.item(candidate)
                if self._compatible(
                    last.item(prev_end) if prev_end >= start else NO_PIECE, candidate
                ):
                    break
                candidate = self._shorter_match.item(candidate)
            last[match_end] = candidate

    def _piece_ends(self, last: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Return the index of each piece's last byte by backtracking from the end of each word."""
        is_end = np.zeros(len(last), bool)
        starts = word_offsets[:-1]
        positions = word_offsets[1:] - 1
        while len(positions):
            is_end[positions] = True
            positions = positions - self._lengths[last[positions]]
            positions, starts = (
                positions[positions >= starts],
                starts[positions >= starts],
            )
        return np.flatnonzero(is_end)

    def _are_compatible(self, left: int, right: int) -> bool:
        """Return whether BPE produces both adjacent pieces without any merge crossing their boundary."""
        right_history = self._history(right)
        if left == NO_PIECE or not right_history:
            return bool(right_history)
        left_history = self._history(left)
        left_step = 0
        right_step = 0
        while True:
            _, left_suffix, left_score = left_history[left_step]
            right_prefix, _, right_score = right_history[right_step]
            boundary_score = self._scores.get(left_suffix + right_prefix, _NO_MERGE)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == _NO_MERGE:
                return True
            if left_score >= right_score:
                left_step += 1
            else:
                right_step += 1

    def _merge_history(self, piece: int) -> list[tuple[str, str, float]]:
        """Return (first part, last part, next merge score) for each step of merging the piece's characters.

        The list is empty if the piece is unreachable by merging.
        """
        parts, history = list(self._pieces[piece]), []
        while True:
            merge_scores = [
                self._scores.get(left + right, _NO_MERGE)
                for left, right in pairwise(parts)
            ]
            best_score = max(merge_scores, default=_NO_MERGE)
            history.append((parts[0], parts[-1], best_score))
            if best_score == _NO_MERGE:
                return history if len(parts) == 1 else []
            index = merge_scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]


class _PairCache:
    """Memoizes `predicate` for batches of pairs in a fixed-size hash table that is cleared when over half full."""

    def __init__(self, predicate: Callable[[int, int], bool]):
        self._test, self._used = predicate, 0
        self._keys = np.zeros(2**_PAIR_SLOT_BITS, np.int64)
        self._answers = np.zeros(2**_PAIR_SLOT_BITS, bool)

    def __call__(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        if 2 * self._used > len(self._keys):
            self._keys[:], self._used = 0, 0
        keys = left_ids.astype(np.int64) << 32 | right_ids
        slots = (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> (64 - _PAIR_SLOT_BITS)
        ).view(np.int64)
        missing = np.flatnonzero(self._keys[slots] != keys)
        while len(missing):
            to_insert = missing[self._keys[slots[missing]] == 0]
            self._keys[slots[to_insert]] = keys[to_insert]
            new_slots = list(set(slots[to_insert].tolist()))
            self._answers[new_slots] = [
                self._test(*divmod(key, 2**32))
                for key in self._keys[new_slots].tolist()
            ]
            self._used += len(new_slots)
            missing = missing[self._keys[slots[missing]] != keys[missing]]
            slots[missing] = (slots[missing] + 1) % len(self._keys)
        return self._answers[slots]


def _build_aho_corasick(
    pieces: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build an Aho-Corasick automaton with one state per piece prefix.

    Returns the transition table indexed by state and byte, the longest piece that ends in each state, and
    for each piece the longest piece that is a proper suffix of it.
    """
    prefixes = sorted(
        {piece[:length] for piece in pieces for length in range(len(piece) + 1)},
        key=len,
    )
    state_by_prefix = {prefix: state for state, prefix in enumerate(prefixes)}
    piece_states = [state_by_prefix[piece] for piece in pieces]
    next_state = np.zeros((len(prefixes), 256), np.min_scalar_type(len(prefixes)))
    failure_links, longest_match = np.zeros((2, len(prefixes)), np.int64)
    longest_match[piece_states] = np.arange(len(pieces))
    for _, level in groupby(prefixes[1:], len):
        states, parents, bytes_ = np.array(
            [
                (state_by_prefix[prefix], state_by_prefix[prefix[:-1]], prefix[-1])
                for prefix in level
            ]
        ).T
        failure_links[states] = next_state[parents, bytes_]
        next_state[parents, bytes_] = states
        next_state[states] = next_state[failure_links[states]]
        longest_match[states] = np.where(
            longest_match[states],
            longest_match[states],
            longest_match[failure_links[states]],
        )
    return next_state, longest_match, longest_match[failure_links[piece_states]]

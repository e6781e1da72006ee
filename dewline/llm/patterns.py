"""Build a sequence packing plan (length patterns and repeat counts) from a length histogram.

Runtime depends only on the sequence capacity, not on the number of documents. Based on
Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# The solver stops when no pattern can reduce the error by more than this fraction of a piece.
TOLERANCE = 0.01
MAX_STEPS_PER_LENGTH = 8


class PackingPattern(NamedTuple):
    """A combination of piece ``lengths``, in descending order, used by ``repeats`` sequences."""

    lengths: tuple[int, ...]
    repeats: int


def plan_packing(histogram: np.ndarray) -> list[PackingPattern]:
    """Return patterns with exactly one slot per piece, given ``histogram[n]`` pieces of length n.

    The histogram's last index is the capacity. Repeat counts for patterns that exactly fill a
    sequence are fitted to the histogram, rounded down and capped by the available pieces. The
    remaining pieces are packed with best-fit decreasing.
    """
    candidates = _enumerate_full_patterns(histogram)
    fitted_repeats = fit_repeats(candidates, histogram)
    remaining, plan = histogram.astype(np.int64), []
    for idx in np.flatnonzero(fitted_repeats):
        lengths = candidates[idx][candidates[idx] > 0]
        unique_lengths, counts = np.unique(lengths, return_counts=True)
        repeats = min(
            int(fitted_repeats[idx] + TOLERANCE),
            int((remaining[unique_lengths] // counts).min()),
        )
        if repeats:
            remaining[unique_lengths] -= repeats * counts
            plan.append(PackingPattern(tuple(lengths.tolist()), repeats))
    return [*plan, *pack_best_fit_decreasing(remaining)]


def _enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all zero-padded combinations of up to three observed lengths that sum to capacity."""
    capacity = len(histogram) - 1
    is_available = np.append(True, histogram[1:] > 0)
    second, third = np.ogrid[: capacity // 2 + 1, : capacity // 3 + 1]
    first = capacity - second - third
    is_descending = (first >= second) & (second >= third)
    is_valid = (
        is_descending & is_available[first] & is_available[second] & is_available[third]
    )
    second, third = np.nonzero(is_valid)
    patterns = np.column_stack([capacity - second - third, second, third])
    return patterns[np.argsort(-patterns[:, 0], kind="stable")]


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram with non-negative least squares (NNLS).

    Uses the Lawson-Hanson active-set method. It selects at most one pattern per length, so rounding
    error is small. The inverse Gram matrix of the active patterns is updated incrementally.
    """
    num_bins = len(histogram)
    target = np.append(0.0, histogram[1:])
    slot_lengths = np.ascontiguousarray(patterns.T)
    active, repeats, gram_inverse = (
        np.empty(0, np.int64),
        np.empty(0),
        _GramInverse(num_bins),
    )

    def build_histogram(indices: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.append(
            0.0, np.bincount(patterns[indices].ravel(), counts.repeat(3), num_bins)[1:]
        )

    def compute_step() -> np.ndarray:
        return gram_inverse.times(
            (target - build_histogram(active, repeats))[patterns[active]].sum(axis=1)
        )

    for _ in range(MAX_STEPS_PER_LENGTH * num_bins):
        gains = (
            (target - build_histogram(active, repeats)).take(slot_lengths).sum(axis=0)
        )
        if gains.max(initial=0) <= TOLERANCE:
            break
        best_idx = gains.argmax(keepdims=True)
        column = build_histogram(best_idx, np.ones(1))
        if not gram_inverse.add(column[patterns[active]].sum(axis=1), column @ column):
            break
        active, repeats = np.append(active, best_idx), np.append(repeats, 0.0)
        step = compute_step()
        while (infeasible := np.flatnonzero(repeats + step < 0)).size:
            step_sizes = repeats[infeasible] / -step[infeasible]
            repeats = np.maximum(repeats + step_sizes.min() * step, 0)
            keep_indices = gram_inverse.remove(infeasible[step_sizes.argmin()])
            active, repeats = active[keep_indices], repeats[keep_indices]
            step = compute_step()
        repeats = repeats + step
    return np.bincount(active, repeats, len(patterns))


class _GramInverse:
    """Maintains the inverse of ``A.T @ A`` as columns are added to and removed from ``A``.

    Each change is a rank-one update. Updates are buffered and applied in batches.
    """

    HELD_BACK = 32

    def __init__(self, max_columns: int) -> None:
        self._matrix = np.zeros((max_columns, max_columns))
        self._vectors = np.zeros((self.HELD_BACK, max_columns))
        self._scales = np.zeros(self.HELD_BACK)
        self._size = self._waiting = 0

    def times(self, vector: np.ndarray) -> np.ndarray:
        size = self._size
        pending = self._vectors[:, :size]
        return (
            self._matrix[:size, :size] @ vector
            + (self._scales * (pending @ vector)) @ pending
        )

    def add(self, inner_products: np.ndarray, squared_norm: float) -> bool:
        """Append a column, or return False if it is linearly dependent or the matrix is full."""
        projection = self.times(inner_products)
        schur_complement = squared_norm - inner_products @ projection
        if schur_complement < 1e-9 or self._size == len(self._matrix):
            return False
        self._size += 1
        self._update(np.append(projection, -1), 1 / schur_complement)
        return True

    def remove(self, idx: int) -> np.ndarray:
        """Replace column ``idx`` with the last one and return the remaining columns' old indices."""
        last = self._size - 1
        row = self.times(np.eye(1, self._size, idx)[0])
        self._update(row, -1 / row[idx])
        for rows in (self._matrix, self._matrix.T, self._vectors.T):
            rows[idx] = rows[last]
            rows[last] = 0
        self._size = last
        return np.where(np.arange(last) == idx, last, np.arange(last))

    def _update(self, vector: np.ndarray, scale: float) -> None:
        size = self._size
        if self._waiting == self.HELD_BACK:
            pending = self._vectors[:, :size]
            self._matrix[:size, :size] += (pending.T * self._scales) @ pending
            self._vectors[:], self._waiting = 0, 0
        self._vectors[self._waiting, :size], self._scales[self._waiting] = vector, scale
        self._waiting += 1


def pack_best_fit_decreasing(histogram: np.ndarray) -> Iterator[PackingPattern]:
    """Pack pieces, longest first, into the tightest-fitting sequence, batching equal lengths."""
    capacity = len(histogram) - 1
    bins = [(capacity, PackingPattern((), int(histogram.sum())))]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space, (lengths, repeats) = bins.pop(bisect_left(bins, (length,)))
            per_sequence = min(free_space // length, remaining)
            num_sequences = min(repeats, remaining // per_sequence)
            remaining -= num_sequences * per_sequence
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    PackingPattern(lengths + (length,) * per_sequence, num_sequences),
                ),
            )
            if num_sequences < repeats:
                insort(
                    bins, (free_space, PackingPattern(lengths, repeats - num_sequences))
                )
    return (pattern for _, pattern in bins if pattern.lengths)

"""Plan sequence packing from a length histogram alone, with a runtime that does not grow with the counts.

Implements the histogram packing of Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021):
enumerate the patterns of up to three lengths that fill a sequence exactly, fit their repeat counts with non-negative
least squares, round the counts, and pack the remaining pieces with best-fit decreasing.
"""

import bisect
from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np

# The fit stops when a round reduces the squared error by less than this fraction, or the residual is below one piece.
_TOLERANCE = 0.01
_STEPS_PER_ROUND = 150


class Layout(NamedTuple):
    """A layout shared by `sequences` sequences. Each (length, copies) in `slots` is that many pieces of that length."""

    slots: tuple[tuple[int, int], ...]
    sequences: int


def plan_layouts(histogram: np.ndarray) -> list[Layout]:
    """Plan layouts with exactly one position per piece. `histogram[n]` counts length n, from 0 up to the capacity."""
    remaining = histogram.astype(np.int64)
    patterns = find_exact_patterns(histogram)
    repeats = fit_repeats(patterns, histogram)
    layouts = []
    for pattern_idx in np.argsort(-repeats, kind="stable")[
        : np.count_nonzero(repeats >= 1)
    ]:
        slots = tuple(Counter(filter(None, patterns[pattern_idx].tolist())).items())
        # Round down, since the leftover pieces still pack together. Also cap the count, as the fit may overshoot.
        sequence_count = int(
            min(
                repeats[pattern_idx],
                *(remaining[length] // copies for length, copies in slots)
            )
        )
        if sequence_count:
            layouts.append(Layout(slots, sequence_count))
            for length, copies in slots:
                remaining[length] -= copies * sequence_count
    return layouts + best_fit_decreasing(remaining)


def find_exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all descending triples of observed lengths that sum to the capacity. Length 0 marks an unused slot."""
    capacity = len(histogram) - 1
    is_present = np.append(True, histogram[1:] > 0)
    lengths = np.flatnonzero(is_present).astype(np.int32)
    patterns = []
    for first in lengths:
        candidates = lengths[
            (lengths <= min(first, capacity - first))
            & (2 * lengths >= capacity - first)
        ]
        candidates = candidates[is_present[capacity - first - candidates]]
        patterns.append(
            np.column_stack(
                [
                    np.full_like(candidates, first),
                    candidates,
                    capacity - first - candidates,
                ]
            )
        )
    return np.concatenate(patterns)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative pattern repeat counts that minimize the squared error against the histogram.

    A working-set method keeps the solution sparse, so little is lost to rounding. Each round adds the steepest pattern
    for each length, runs accelerated projected gradient descent on the set, and drops patterns that reach zero.
    """

    def compute_residual(columns: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        residual = histogram - np.bincount(
            columns.ravel(), np.tile(repeats, 3), len(histogram)
        )
        residual[0] = 0
        return residual

    repeats, error = np.zeros(len(patterns)), np.inf
    residual = compute_residual(patterns.T, repeats)
    while len(patterns) and 1 <= residual @ residual < (1 - _TOLERANCE) * error:
        error = residual @ residual
        gains = residual[patterns].sum(axis=1)
        candidates = np.flatnonzero(gains > 0)
        ranked_candidates = candidates[np.argsort(-gains[candidates], kind="stable")]
        best_rank_by_length = np.full(len(histogram), len(candidates))
        np.minimum.at(
            best_rank_by_length,
            patterns[ranked_candidates].ravel(),
            np.arange(len(candidates)).repeat(3),
        )
        entering = ranked_candidates[
            best_rank_by_length[best_rank_by_length < len(candidates)]
        ]
        working_set = np.union1d(np.flatnonzero(repeats), entering)

        columns = np.ascontiguousarray(patterns[working_set].T, np.int64)
        length_counts = np.bincount(columns.ravel(), minlength=1)
        length_counts[0] = 0
        step_sizes = 1 / length_counts[columns].sum(axis=0)
        current = lookahead = repeats[working_set]
        for step in range(_STEPS_PER_ROUND):
            updated = np.maximum(
                lookahead
                + step_sizes
                * compute_residual(columns, lookahead)[columns].sum(axis=0),
                0,
            )
            current, lookahead = updated, updated + step / (step + 3) * (
                updated - current
            )
        repeats[working_set], residual = current, compute_residual(columns, current)
    return repeats


def best_fit_decreasing(histogram: np.ndarray) -> list[Layout]:
    """Assign each piece, longest first, to the fullest sequence it fits in. Equal lengths are assigned in batches."""
    capacity = len(histogram) - 1
    layouts_by_free_space: dict[int, list[Layout]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_layout(free_space: int, layout: Layout) -> None:
        if not layouts_by_free_space[free_space]:
            bisect.insort(free_spaces, free_space)
        layouts_by_free_space[free_space].append(layout)

    add_layout(capacity, Layout((), int(histogram.sum())))
    for length in range(capacity, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            index = bisect.bisect_left(free_spaces, length)
            free_space = free_spaces[index]
            slots, sequence_count = layouts_by_free_space[free_space].pop()
            if not layouts_by_free_space[free_space]:
                del free_spaces[index]
            copies = min(free_space // length, remaining)
            filled_count = min(sequence_count, remaining // copies)
            add_layout(
                free_space - copies * length,
                Layout((*slots, (length, copies)), filled_count),
            )
            if filled_count < sequence_count:
                add_layout(free_space, Layout(slots, sequence_count - filled_count))
            remaining -= copies * filled_count
    return [
        layout
        for layouts in layouts_by_free_space.values()
        for layout in layouts
        if layout.slots
    ]

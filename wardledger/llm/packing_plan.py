"""Plan sequence packing from a histogram of chunk lengths (Krell, Kosec, Perez and Fitzgibbon, 2021).

The plan's size and cost depend only on the context window, not on the number of documents.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

# The solver stops when the steepest descent rate of any combination falls to this fraction of its initial value.
SOLVER_TOLERANCE = 1e-5
SOLVER_STEPS_PER_CLASS = 8


class SequenceLayout(NamedTuple):
    """A layout shared by ``repeats`` sequences. ``runs`` lists each sequence's chunks as ``(length, count)`` pairs."""

    runs: tuple[tuple[int, int], ...]
    repeats: int

    @property
    def tokens(self) -> int:
        """The number of tokens per sequence."""
        return sum(length * count for length, count in self.runs)


def plan_sequences(
    histogram: Counter[int], window: int, max_depth: int, num_classes: int
) -> list[SequenceLayout]:
    """Return layouts that pack every chunk in the histogram exactly once."""
    layouts, residual = solve_layouts(histogram, window, max_depth, num_classes)
    return _best_fit_decreasing(layouts, residual, window)


def solve_layouts(
    histogram: Counter[int], window: int, max_depth: int, num_classes: int
) -> tuple[list[SequenceLayout], Counter[int]]:
    """Return the layouts selected by least squares and a histogram of the remaining chunks.

    Lengths are rounded up into at most ``num_classes`` size classes. Every combination of up to ``max_depth`` sizes
    that fills a window is a candidate, and the repeat counts that best fit the histogram are rounded to integers.
    """
    class_width = math.ceil(window / num_classes)
    capacity = window // class_width
    class_lengths = [[]] + [
        range(size * class_width, (size - 1) * class_width, -1)
        for size in range(1, capacity + 1)
    ]
    demand = np.array(
        [sum(histogram[length] for length in lengths) for lengths in class_lengths],
        float,
    )
    candidates = enumerate_size_combinations(capacity, max_depth)
    candidates = candidates[((candidates == 0) | (demand[candidates] > 0)).all(axis=1)]
    repeats = np.rint(solve_repeat_counts(candidates, demand)).astype(np.int64)
    remaining, layouts = histogram.copy(), []
    for i in np.flatnonzero(repeats):
        layouts += _allocate_chunks(
            [class_lengths[size] for size in candidates[i] if size],
            int(repeats[i]),
            remaining,
        )
    return layouts, +remaining


def enumerate_size_combinations(capacity: int, max_depth: int) -> np.ndarray:
    """List the integer partitions of ``capacity`` into at most ``max_depth`` sizes, as descending, zero-padded rows."""
    sizes = np.zeros((1, 0), np.intp)
    remaining = np.array([capacity])
    max_size = np.array([capacity])
    for slots_left in range(max_depth, 0, -1):
        min_size = -(-remaining // slots_left)
        num_options = np.minimum(remaining, max_size) - min_size + 1
        parent = np.repeat(np.arange(len(remaining)), num_options)
        max_size = (
            min_size[parent]
            + np.arange(len(parent))
            - (np.cumsum(num_options) - num_options)[parent]
        )
        sizes = np.column_stack([sizes[parent], max_size])
        remaining = remaining[parent] - max_size
    return sizes


def solve_repeat_counts(combinations: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Fit repeat counts to ``demand`` by non-negative least squares, using the Lawson-Hanson active set method.

    Each size's squared residual is weighted by the size, because short leftover chunks are the easiest to pack later.
    At most one combination per size gets a positive count, so the rounding error is small.
    """
    weights = np.sqrt(np.arange(len(demand)))
    slot_sizes = np.ascontiguousarray(combinations.T)
    target, tolerance = weights * demand, None
    active, counts = np.zeros(0, np.intp), np.zeros(0)
    columns = np.zeros((0, len(demand)))
    gram = np.zeros((0, 0))
    for _ in range(SOLVER_STEPS_PER_CLASS * len(demand) if len(combinations) else 0):
        neg_gradient = (
            (weights * (target - counts @ columns)).take(slot_sizes).sum(axis=0)
        )
        best = neg_gradient.argmax()
        tolerance = tolerance or SOLVER_TOLERANCE * neg_gradient[best]
        if neg_gradient[best] <= tolerance:
            break
        columns = np.vstack(
            [columns, weights * np.bincount(combinations[best], minlength=len(demand))]
        )
        active = np.append(active, best)
        counts = np.append(counts, 0.0)
        gram = np.pad(gram, (0, 1))
        gram[-1] = gram[:, -1] = columns @ columns[-1]
        while (solution := np.linalg.solve(gram, columns @ target)).min() < 0:
            step_limits = np.divide(
                counts,
                counts - solution,
                out=np.full(len(solution), np.inf),
                where=solution < 0,
            )
            keep_mask = np.arange(len(solution)) != step_limits.argmin()
            counts = np.maximum(counts + step_limits.min() * (solution - counts), 0)[
                keep_mask
            ]
            active = active[keep_mask]
            columns = columns[keep_mask]
            gram = gram[keep_mask][:, keep_mask]
        counts = solution
    return np.bincount(active, counts, minlength=len(combinations))


def _allocate_chunks(
    slots: list[range], repeats: int, remaining: Counter[int]
) -> list[SequenceLayout]:
    """Fill each slot with the longest ``remaining`` chunk in its range, ``repeats`` times or until a slot has none."""
    layouts = []
    while repeats:
        selected: Counter[int] = Counter()
        for lengths in slots:
            selected.update(
                [length for length in lengths if remaining[length] > selected[length]][
                    :1
                ]
            )
        if selected.total() < len(slots):
            break
        layout_repeats = min(
            repeats, *(remaining[length] // count for length, count in selected.items())
        )
        remaining.subtract(
            {length: count * layout_repeats for length, count in selected.items()}
        )
        layouts.append(SequenceLayout(tuple(selected.items()), layout_repeats))
        repeats -= layout_repeats
    return layouts


def _best_fit_decreasing(
    layouts: list[SequenceLayout], residual: Counter[int], window: int
) -> list[SequenceLayout]:
    """Pack the residual chunks, longest first, into the smallest gap that fits, or into new sequences if none does."""
    gaps = sorted((window - layout.tokens, layout) for layout in layouts)
    for length, count in sorted(residual.items(), reverse=True):
        while count:
            best_fit = bisect_left(gaps, (length,))
            gap, layout = (
                gaps.pop(best_fit)
                if best_fit < len(gaps)
                else (window, SequenceLayout((), count))
            )
            chunks_per_seq = min(gap // length, count)
            filled = min(layout.repeats, count // chunks_per_seq)
            insort(
                gaps,
                (
                    gap - chunks_per_seq * length,
                    SequenceLayout((*layout.runs, (length, chunks_per_seq)), filled),
                ),
            )
            if layout.runs and filled < layout.repeats:
                insort(
                    gaps, (gap, SequenceLayout(layout.runs, layout.repeats - filled))
                )
            count -= chunks_per_seq * filled
    return [layout for _, layout in gaps]

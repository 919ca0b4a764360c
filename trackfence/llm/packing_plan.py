"""Bin packing on a length histogram: Martello-Toth reduction followed by best-fit decreasing.

Items of equal length are interchangeable, so a plan is a list of *patterns* with a bin count for each. Plan size
and planning time depend only on the capacity, not on the number of items.
"""

from __future__ import annotations

import bisect
import itertools
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class BinPattern(NamedTuple):
    """A group of ``n_bins`` identical bins, each holding items of the given ``lengths``."""

    lengths: tuple[int, ...]
    n_bins: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Return bin patterns that hold exactly the items in ``histogram``, a mapping of length to item count."""
    fixed_patterns, remaining = fix_dominant_bins(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remaining, capacity)


def fix_dominant_bins(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], Counter]:
    """Return bins that are provably part of an optimal packing, and a histogram of the remaining items.

    Among the feasible bins for an item, A *dominates* B if B's items can be partitioned so that each subset is no
    longer than a distinct item of A. Swapping them never makes a packing worse, so a bin that dominates all others
    can be fixed (Martello and Toth, 1990). Fixing a bin only removes alternatives, so the same pattern can be
    repeated until its items run out, and other bins may become dominant as a result.
    """
    remaining = +Counter(histogram)
    fixed_patterns = []
    while True:
        n_fixed = len(fixed_patterns)
        for length in sorted(remaining, reverse=True):
            while (
                remaining[length]
                and (
                    dominant_items := _find_dominant_items(
                        remaining, length, capacity - length
                    )
                )
                is not None
            ):
                items_per_bin = Counter((length, *dominant_items))
                n_bins = min(remaining[item] // n for item, n in items_per_bin.items())
                fixed_patterns.append(
                    BinPattern(
                        tuple(sorted(items_per_bin.elements(), reverse=True)), n_bins
                    )
                )
                remaining.subtract(
                    {item: n * n_bins for item, n in items_per_bin.items()}
                )
        if len(fixed_patterns) == n_fixed:
            return fixed_patterns, +remaining


def _find_dominant_items(
    remaining: Counter, length: int, free_space: int
) -> tuple[int, ...] | None:
    """Return up to two items that form a dominant bin with an item of ``length``, or ``None`` if none is found."""
    if remaining[free_space] > (free_space == length):
        return (free_space,)
    # The checks below need at most three items of each length.
    candidates = sorted(
        item
        for item, n in remaining.items()
        if item <= free_space
        for _ in range(min(3, n - (item == length)))
    )
    if len(candidates) < 2 or sum(candidates[:2]) > free_space:
        return tuple(candidates[-1:])
    if len(candidates) > 2 and sum(candidates[:3]) <= free_space:
        return None

    # Two items fit, but never three. The longest item dominates on its own if no feasible pair is longer.
    longest = candidates[-1]
    partner_indices = (
        min(i, bisect.bisect_right(candidates, free_space - item)) - 1
        for i, item in enumerate(candidates)
    )
    pairs = [
        (item, candidates[j]) for item, j in zip(candidates, partner_indices) if j >= 0
    ]
    if max(map(sum, pairs)) <= longest:
        return (longest,)
    # The longest item and its best partner dominate if no two items longer than that partner fit together.
    first, partner = pairs[-1]
    longer_items = candidates[bisect.bisect_right(candidates, partner) :]
    return (
        (first, partner)
        if first == longest
        and (len(longer_items) < 2 or sum(longer_items[:2]) > free_space)
        else None
    )


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Place each item, longest first, in the fullest bin that fits it, processing identical bins as a batch."""
    bins_by_free_space: list[tuple[int, BinPattern]] = []
    for length, n_items in sorted(histogram.items(), reverse=True):
        while n_items:
            index = bisect.bisect_left(bins_by_free_space, (length,))
            free_space, (lengths, n_bins) = (
                bins_by_free_space.pop(index)
                if index < len(bins_by_free_space)
                else (capacity, BinPattern((), n_items))
            )
            # A bin remains the best fit until it has no space for another item of this length.
            per_bin = min(free_space // length, n_items)
            n_filled = min(n_bins, n_items // per_bin)
            n_items -= per_bin * n_filled
            bisect.insort(
                bins_by_free_space,
                (
                    free_space - per_bin * length,
                    BinPattern(lengths + (length,) * per_bin, n_filled),
                ),
            )
            if lengths and n_filled < n_bins:
                bisect.insort(
                    bins_by_free_space,
                    (free_space, BinPattern(lengths, n_bins - n_filled)),
                )
    return [pattern for _, pattern in bins_by_free_space]


class BinAssignment(NamedTuple):
    """Maps items in ``[first_item, end_item)`` to bins starting at ``first_bin``, ``per_bin`` adjacent items each."""

    length: int
    first_item: int
    end_item: int
    first_bin: int
    per_bin: int
    first_offset: int


def plan_bin_assignments(
    histogram: Mapping[int, int], capacity: int
) -> list[BinAssignment]:
    """Return bin assignments covering all items, which are numbered from 0 in ascending order of length."""
    lengths = sorted(histogram)
    next_item = dict(
        zip(
            lengths,
            itertools.accumulate((histogram[length] for length in lengths), initial=0),
        )
    )
    assignments, first_bin = [], 0
    for pattern in plan_bins(histogram, capacity):
        offset = 0
        for length, per_bin in Counter(pattern.lengths).items():
            end_item = next_item[length] + per_bin * pattern.n_bins
            assignments.append(
                BinAssignment(
                    length, next_item[length], end_item, first_bin, per_bin, offset
                )
            )
            next_item[length], offset = end_item, offset + per_bin * length
        first_bin += pattern.n_bins
    return assignments

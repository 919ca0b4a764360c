"""Helpers for ragged arrays: variable-length rows stored as one flat array plus row offsets."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def item_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each item."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for all rows."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row's values, or 0 for an empty row."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first item and every item that differs from its predecessor in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal items, followed by the total length."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def iter_blocks(lengths: np.ndarray, max_items: int) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling at most ``max_items`` items. A longer row gets its own block."""
    offsets, start = lengths_to_offsets(lengths), 0
    while start < len(lengths):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_items, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


class SpanHasher:
    """Constant-time polynomial hash of any span in a sequence of 64-bit hashes. Equal spans get equal hashes."""

    def __init__(self, items: np.ndarray):
        self._sums = np.zeros(len(items) + 1, np.uint64)
        np.cumsum(
            items * np.full(len(items), _BASE, np.uint64).cumprod(), out=self._sums[1:]
        )
        self._unshift = np.full(len(items), _INVERSE_BASE, np.uint64).cumprod()

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._unshift[starts]
        )


def distinct_shingles(
    items: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each row's distinct ``width``-item shingles. A shorter row is one shingle."""
    widths = np.minimum(np.diff(offsets), width)
    counts = np.where(widths > 0, np.diff(offsets) - widths + 1, 0)
    row_indices = item_row_indices(counts)
    hashes = SpanHasher(items)(
        concat_ranges(offsets[:-1], counts), np.repeat(widths, counts)
    )
    for start, end in itertools.pairwise(lengths_to_offsets(counts).tolist()):
        hashes[start:end].sort()
    is_first = run_start_mask(row_indices, hashes)
    return row_indices[is_first], hashes[is_first]

"""Helpers for ragged arrays, stored as a flat array of values plus list offsets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from topicloom.runtime.batches import lengths_to_offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def list_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(len(offsets) - 1, dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices, each totalling at most ``budget`` plus the size of its last item."""
    if len(sizes):
        split_points = (
            np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // budget)) + 1
        )
        yield from (
            slice(*bounds)
            for bounds in pairwise([0, *split_points.tolist(), len(sizes)])
        )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct integers in ascending order. Sorting is faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def positions_in_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run of equal values. Input must be sorted."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)

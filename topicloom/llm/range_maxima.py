"""Constant-time range maximum queries, vectorised over many lists."""

from __future__ import annotations

import numpy as np

from topicloom.llm.ragged import concat_ranges
from topicloom.runtime.batches import lengths_to_offsets


class RangeMaxima:
    """A sparse table (Bender and Farach-Colton, 2000) for each list delimited by ``offsets``.

    Level ``j`` holds the maximum of the ``2 ** j`` values starting at each index. Lists are stored
    longest first, so each level only covers the lists that are long enough to need it.
    """

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        self._starts = np.empty(len(lengths), np.int64)
        self._starts[longest_first] = lengths_to_offsets(lengths[longest_first])[:-1]
        spans = 1 << np.arange(int(lengths.max(initial=1)).bit_length())
        self._levels = lengths_to_offsets(
            [lengths[lengths >= span].sum() - span + 1 for span in spans]
        )
        # The last element is a zero sentinel, returned for empty ranges.
        self._table = np.zeros(self._levels[-1] + 1, values.dtype)
        self._table[: len(values)] = values[
            concat_ranges(offsets[longest_first], lengths[longest_first])
        ]
        for level, span in enumerate(spans[:-1]):
            prev_start, start, stop = self._levels[level : level + 3]
            prev_level = self._table[prev_start:start]
            np.maximum(
                prev_level[: stop - start],
                prev_level[span:][: stop - start],
                self._table[start:stop],
            )

    def between(
        self, list_idx: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> np.ndarray:
        """Return the maximum over ``[start, stop)`` in each given list, or 0 for an empty range."""
        non_empty = stop > start
        level = np.frexp((stop - start) | 1)[1].astype(np.int64) - 1
        base = self._levels[level] + self._starts[list_idx]
        left_idx = np.where(non_empty, base + start, -1)
        right_idx = np.where(non_empty, base + stop - (1 << level), -1)
        return np.maximum(self._table[left_idx], self._table[right_idx])

"""Positional postings for one batch of texts, with vectorised term lookups."""

from __future__ import annotations

import numpy as np

from topicloom.llm.ragged import concat_ranges

_POSITION_BITS = 40
NO_POSITION = (1 << _POSITION_BITS) - 1


class Postings:
    """Posting lists for term ids 0 to ``n_terms - 1``; ``counts`` holds each term's frequency."""

    def __init__(self, terms: np.ndarray, positions: np.ndarray, n_terms: int):
        keys = np.sort(terms.astype(np.int64) << _POSITION_BITS | positions)
        self._keys = np.append(keys, n_terms << _POSITION_BITS)
        self._starts = np.searchsorted(keys, np.arange(n_terms + 1) << _POSITION_BITS)
        self.counts = np.diff(self._starts)

    def positions(self, terms: np.ndarray | int) -> np.ndarray:
        """Return each term's sorted positions, concatenated in the order of ``terms``."""
        terms = np.atleast_1d(terms)
        return (
            self._keys[concat_ranges(self._starts[terms], self.counts[terms])]
            & NO_POSITION
        )

    def first_from(self, terms: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or ``NO_POSITION``."""
        base = np.asarray(terms, np.int64) << _POSITION_BITS
        next_keys = self._keys[
            np.searchsorted(self._keys, base | positions.clip(0, NO_POSITION))
        ]
        return np.minimum(next_keys - base, NO_POSITION)

    def between(
        self, terms: np.ndarray | int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return whether each term occurs between ``low`` and ``high``, inclusive."""
        return self.first_from(terms, low) <= high

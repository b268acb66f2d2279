"""Top-k retrieval over one index segment, using interval pruning to skip most documents.

The sum of the range maxima of a query's posting lists is an upper bound on every score in a
document interval. The interval with the highest bound is split at a pivot, the document with the
largest single impact. The pivot is scored and bounds are computed for both subintervals. Intervals
whose bound is below the query's top-k threshold are pruned. Each step is vectorized across queries.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from topicloom.llm.ragged import (
    parent_indices,
    positions_in_runs,
    concat_ranges,
    slice_by_budget,
)
from topicloom.llm.range_maxima import RangeMaxima
from topicloom.runtime.batches import lengths_to_offsets

DOCUMENT_BITS = 16

_MAX_DOCUMENT_INDEX = (1 << DOCUMENT_BITS) - 1
# Break impact ties by a hash of the document index. With the raw index, a run of duplicates
# would be split one document at a time.
_HASH_MULTIPLIER = 40503
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << DOCUMENT_BITS)
_QUERIES_PER_BATCH = 256
_TERMS_PER_BATCH = 1 << 15
_INTERVAL_DTYPE = np.dtype(
    [(name, np.int64) for name in ("query", "first", "stop", "bound", "pivot")]
)
_SCORED_DTYPE = np.dtype([(name, np.int64) for name in ("query", "document", "score")])


class QueryBatch(NamedTuple):
    """Query ``i`` has ``terms[offsets[i] : offsets[i + 1]]``, with frequencies in ``repeats``."""

    offsets: np.ndarray
    terms: np.ndarray
    repeats: np.ndarray


class ImpactLists:
    """Per-term posting lists of ascending ``documents`` and their impacts (score contributions)."""

    def __init__(self, offsets: np.ndarray, documents: np.ndarray, impacts: np.ndarray):
        self._offsets = offsets
        self._impacts = np.append(impacts, 0)
        keys = parent_indices(np.diff(offsets)) << DOCUMENT_BITS | documents
        self._keys = np.append(keys, len(offsets) << DOCUMENT_BITS)
        packed = (
            impacts << DOCUMENT_BITS
            | documents * _HASH_MULTIPLIER & _MAX_DOCUMENT_INDEX
        )
        self.maxima = RangeMaxima(packed, offsets)

    def places(self, terms: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """Return the number of postings that precede each document in its term's posting list."""
        indices = np.searchsorted(self._keys, (terms << DOCUMENT_BITS) + documents)
        return indices - self._offsets[terms]

    def at(
        self, terms: np.ndarray, positions: np.ndarray, documents: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each posting at ``positions`` matches its document, and its impact or 0."""
        indices = self._offsets[terms] + positions
        is_match = self._keys[indices] == (terms << DOCUMENT_BITS) + documents
        return is_match, self._impacts[indices] * is_match


class IntervalSearch:
    """Top-k search that carries each query's ``count`` highest scores across segments."""

    def __init__(self, queries: QueryBatch, count: int):
        self.documents_scored = 0
        self._queries = queries
        self._sizes = np.diff(queries.offsets)
        # Scores must be positive, so the threshold starts at 1. Each row is sorted ascending.
        self._best = np.ones((len(self._sizes), count), np.int64)

    def search(self, postings: ImpactLists, n_documents: int) -> np.ndarray:
        """Return ``(query, document, score)`` records at or above the running top-k threshold."""
        query_ids = np.flatnonzero(self._sizes)
        batches = np.array_split(query_ids, 1 + len(query_ids) // _QUERIES_PER_BATCH)
        hits = [
            self._search_together(postings, n_documents, ids)
            for ids in batches
            if len(ids)
        ]
        return np.concatenate([np.empty(0, _SCORED_DTYPE), *hits])

    def _search_together(
        self, postings: ImpactLists, n_documents: int, query_ids: np.ndarray
    ) -> np.ndarray:
        entries = _QueryTermEntries(self._queries, query_ids)
        ends = postings.places(entries.terms, n_documents)
        pending = entries.intervals(postings, 0, n_documents, np.zeros_like(ends), ends)
        scored = [np.empty(0, _SCORED_DTYPE)]
        max_splits = 1
        while len(
            pending := pending[pending["bound"] >= self._best[pending["query"], 0]]
        ):
            pending = pending[np.lexsort((-pending["bound"], pending["query"]))]
            is_selected = positions_in_runs(pending["query"]) < max_splits
            selected = pending[is_selected]
            remaining = [pending[~is_selected]]
            for chunk in slice_by_budget(
                self._sizes[selected["query"]], _TERMS_PER_BATCH
            ):
                pivots, *subintervals = self._split(postings, selected[chunk])
                scored.append(self._admit(pivots))
                remaining += subintervals
            # Split more of each query's top intervals per iteration as the search progresses.
            pending = np.concatenate(remaining)
            max_splits = max_splits + 1 + max_splits // 4
        hits = np.concatenate(scored)
        return hits[hits["score"] >= self._best[hits["query"], 0]]

    def _split(
        self, postings: ImpactLists, intervals: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split intervals and return the scored pivots with the left and right subintervals."""
        entries = _QueryTermEntries(self._queries, intervals["query"])
        pivot = intervals["pivot"]
        low, middle, high = (
            postings.places(entries.terms, intervals[name][entries.owner])
            for name in ("first", "pivot", "stop")
        )
        is_match, impacts = postings.at(entries.terms, middle, pivot[entries.owner])
        return (
            _to_structured_array(
                _SCORED_DTYPE, intervals["query"], pivot, entries.weighted_sums(impacts)
            ),
            entries.intervals(postings, intervals["first"], pivot, low, middle),
            entries.intervals(
                postings, pivot + 1, intervals["stop"], middle + is_match, high
            ),
        )

    def _admit(self, scored: np.ndarray) -> np.ndarray:
        """Return the documents that meet their query's threshold and update the top-k scores."""
        self.documents_scored += len(scored)
        hits = scored[scored["score"] >= self._best[scored["query"], 0]]
        count = self._best.shape[1]
        hits = hits[np.lexsort((-hits["score"], hits["query"]))]
        ranks = positions_in_runs(hits["query"])
        top_k = hits[ranks < count]
        ranks = ranks[ranks < count]
        query_ids = top_k["query"][ranks == 0]
        merged = np.pad(self._best[query_ids], [(0, 0), (count, 0)])
        merged[np.cumsum(ranks == 0) - 1, ranks] = top_k["score"]
        self._best[query_ids] = np.sort(merged)[:, count:]
        return hits


class _QueryTermEntries:
    """Flattened (query, term) pairs. Query ids may repeat, but each query must be non-empty."""

    def __init__(self, every: QueryBatch, query_ids: np.ndarray):
        sizes = every.offsets[query_ids + 1] - every.offsets[query_ids]
        indices = concat_ranges(every.offsets[query_ids], sizes)
        self.owner = parent_indices(sizes)
        self.terms = every.terms[indices]
        self._queries = query_ids
        self._repeats = every.repeats[indices]
        self._starts = lengths_to_offsets(sizes)[:-1]

    def weighted_sums(self, impacts: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self._repeats * impacts, self._starts)

    def intervals(
        self,
        postings: ImpactLists,
        start: np.ndarray | int,
        stop: np.ndarray | int,
        low: np.ndarray,
        high: np.ndarray,
    ) -> np.ndarray:
        """Compute bounds and pivots for documents ``[start, stop)``, postings ``[low, high)``."""
        maxima = postings.maxima.between(self.terms, low, high)
        upper_bound = self.weighted_sums(maxima >> DOCUMENT_BITS)
        pivot_hash = np.maximum.reduceat(maxima, self._starts) & _MAX_DOCUMENT_INDEX
        pivot = pivot_hash * _HASH_MULTIPLIER_INVERSE & _MAX_DOCUMENT_INDEX
        return _to_structured_array(
            _INTERVAL_DTYPE, self._queries, start, stop, upper_bound, pivot
        )


def _to_structured_array(dtype: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    return np.stack(np.broadcast_arrays(*columns), axis=1).view(dtype)[:, 0]

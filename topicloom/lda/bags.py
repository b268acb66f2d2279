"""Task-local bag-of-words batches, holding term counts and per-topic term weights.

Every LDA update distributes a term's count across topics in proportion to the term weight times
the document weight. Batching documents of similar length turns this into a matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from topicloom.runtime.batches import list_lengths, list_values, lengths_to_offsets

# Converts rows of term-topic masses to rows of term weights.
WeightFn = Callable[[np.ndarray], np.ndarray]

EPSILON = 1e-200
TAIL_ROWS = "_tail_rows"

_MIN_POSITIVE_FLOAT = np.finfo(float).smallest_subnormal
# A padded batch is scanned many times, so it should fit in the CPU cache.
_PADDED_BATCH_CELLS = 1 << 17


class PaddedBatch(NamedTuple):
    """Non-empty documents, padded to the same length with zero-count entries.

    Attributes:
        documents: document indices in the source batch.
        entries: each document's entry indices in the source batch; padding repeats the first.
        counts: term count of each entry.
        weights: per-topic term weights of each entry.
    """

    documents: np.ndarray
    entries: np.ndarray
    counts: np.ndarray
    weights: np.ndarray

    @property
    def filled(self) -> np.ndarray:
        """Boolean mask of the non-padding entries."""
        return np.diff(self.entries, prepend=-1) > 0

    def norms(self, doc_weights: np.ndarray) -> np.ndarray:
        """Return each entry's normaliser: the dot product of its term and document weights."""
        return np.maximum(
            (self.weights @ doc_weights[:, :, None])[:, :, 0], _MIN_POSITIVE_FLOAT
        )

    def topic_counts(
        self, doc_weights: np.ndarray, norms: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute the expected topic counts of each document.

        If the fast path overflows, recompute the same sums from normalised responsibilities.
        """
        norms = self.norms(doc_weights) if norms is None else norms
        with np.errstate(over="ignore", invalid="ignore"):
            expected_counts = (
                doc_weights
                * ((self.counts / norms)[:, None, :] @ self.weights)[:, 0, :]
            )
        if np.isfinite(expected_counts).all():
            return expected_counts
        responsibilities = self.weights * doc_weights[:, None, :] / norms[:, :, None]
        return (self.counts[:, None, :] @ responsibilities)[:, 0, :]


class Bags(NamedTuple):
    """A batch of documents as a compressed sparse row (CSR) matrix.

    Attributes:
        offsets: start offset of each document's entries, followed by the final end offset.
        slots: each entry's row index in the concatenation of ``head`` and ``tail``.
        counts: term count of each entry.
        head: term weights that are broadcast to every task.
        tail_ids: IDs of the batch's non-broadcast terms, if any, in ascending order.
        tail: term weights for ``tail_ids``.
    """

    offsets: np.ndarray
    slots: np.ndarray
    counts: np.ndarray
    head: np.ndarray
    tail_ids: np.ndarray = np.empty(0, int)
    tail: np.ndarray | None = None

    @property
    def term_ids(self) -> np.ndarray:
        """The term ID of each entry."""
        return np.append(np.arange(len(self.head)), self.tail_ids)[self.slots]

    def columns(self, topic_slice: slice) -> Bags:
        """Return the same documents with weights restricted to a contiguous range of topics."""
        tail = None if self.tail is None else self.tail[:, topic_slice]
        return self._replace(
            head=np.ascontiguousarray(self.head[:, topic_slice]), tail=tail
        )

    def stacks(self) -> Iterator[PaddedBatch]:
        """Yield non-empty documents bucketed by length, or one empty batch if there are none."""
        lengths = np.diff(self.offsets)
        remaining = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
        if not len(remaining):
            yield self._stack(remaining, lengths[remaining])
        while len(remaining):
            max_length = lengths[remaining[0]] * 4 // 3 + 8
            candidates = remaining[
                : max(1, _PADDED_BATCH_CELLS // (max_length * self.head.shape[1]))
            ]
            doc_indices = candidates[lengths[candidates] <= max_length]
            yield self._stack(doc_indices, lengths[doc_indices])
            remaining = remaining[len(doc_indices) :]

    def per_document(
        self, batch_fn: Callable[[PaddedBatch], Mapping[str, np.ndarray]]
    ) -> dict[str, np.ndarray]:
        """Return ``batch_fn``'s named results in document order, with zeros for empty documents."""
        results = {}
        for batch in self.stacks():
            for name, values in batch_fn(batch).items():
                if name not in results:
                    results[name] = np.zeros((len(self.offsets) - 1, *values.shape[1:]))
                results[name][batch.documents] = values
        return results

    def _stack(self, doc_indices: np.ndarray, lengths: np.ndarray) -> PaddedBatch:
        positions = np.arange(lengths.max(initial=1))
        valid_mask = positions < lengths[:, None]
        entry_indices = self.offsets[doc_indices, None] + positions * valid_mask
        slots = self.slots.take(entry_indices)
        if self.tail is None:
            weights = self.head.take(slots, axis=0)
        else:
            tail_mask = slots >= len(self.head)
            weights = (self.head if len(self.head) else self.tail).take(
                slots, axis=0, mode="clip"
            )
            weights[tail_mask] = self.tail[slots[tail_mask] - len(self.head)]
        return PaddedBatch(
            doc_indices,
            entry_indices,
            self.counts.take(entry_indices) * valid_mask,
            weights,
        )


class BagReader(NamedTuple):
    """Builds ``Bags`` in a task from broadcast head weights and a weight function for the tail."""

    head: Broadcast
    weigh: WeightFn

    def read(
        self, vectors: pa.RecordBatch, block: pa.RecordBatch | None = None
    ) -> Bags:
        """Convert vectors to ``Bags``. Tail rows come from ``block`` if given, else ``vectors``."""
        head = self.head.value
        term_ids = list_values(vectors["indices"]).astype(np.intp)
        has_counts = "counts" in vectors.schema.names
        counts = (
            list_values(vectors["counts"]).astype(float)
            if has_counts
            else np.ones(len(term_ids))
        )
        bags = Bags(
            lengths_to_offsets(list_lengths(vectors["indices"])), term_ids, counts, head
        )
        tail_positions = np.flatnonzero(term_ids >= len(head))
        if not len(tail_positions):
            return bags
        row_ids, row_masses = (block or vectors)[TAIL_ROWS].flatten().flatten()
        tail_ids, first_indices = np.unique(row_ids, return_index=True)
        bags.slots[tail_positions] = len(head) + np.searchsorted(
            tail_ids, term_ids[tail_positions]
        )
        masses = list_values(row_masses).reshape(len(row_ids), -1)[first_indices]
        return bags._replace(tail_ids=tail_ids, tail=self.weigh(masses))

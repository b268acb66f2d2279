"""An expectation-maximisation step on bags that are sorted once and reused across iterations.

Documents are sorted by ascending length and terms by ascending document frequency, so consecutive
lists of equal length already form a dense matrix. The per-document and per-term sums are therefore
matrix products, which cover all fits at once without padding or scatter operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from topicloom.lda.bags import Bags
from topicloom.lda.em import EmUpdateRule
from topicloom.lda.sums import TermSums
from topicloom.runtime.batches import lengths_to_offsets

# Gathered rows are read twice, so a chunk should fit in the CPU cache.
_CHUNK_CELLS = 1 << 16


def reindex_slots_by_frequency(
    terms: np.ndarray, slots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct terms sorted by ascending frequency, and each entry's new index."""
    order = np.argsort(np.bincount(slots), kind="stable")
    return terms[order], np.argsort(order).astype(np.min_scalar_type(len(terms)))[slots]


def update_sorted(
    rule: EmUpdateRule, bags: Bags, topic_counts: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the results of :meth:`EmUpdateRule.update` and the new masses of the bags' terms."""
    with np.errstate(all="ignore"):
        results = _compute_em_statistics(
            rule, bags, rule.document_weights(topic_counts, totals)
        )
    if all(np.isfinite(result).all() for result in results):
        return results
    # A huge count over a tiny probability overflows unless the posteriors are normalised first.
    sums = TermSums(bags.head)
    upcast_bags = bags._replace(slots=bags.slots.astype(np.intp))
    return *rule.update(upcast_bags, topic_counts, totals, sums), sums.finish()


def _compute_em_statistics(
    rule: EmUpdateRule, bags: Bags, doc_weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    (n_docs, width), n_fits, lengths = (
        doc_weights.shape,
        len(rule.topics),
        np.diff(bags.offsets),
    )
    topic_to_fit = np.repeat(
        np.arange(n_fits), [span.stop - span.start for span in rule.topics]
    )
    # The product pairs every fit with every topic, so mask out topics that belong to other fits.
    fit_mask = topic_to_fit[:, None] == np.arange(n_fits)
    mask_indices = np.flatnonzero(fit_mask.T)

    def weighted_sums(ratios: np.ndarray, rows: np.ndarray) -> np.ndarray:
        by_fit = ratios.reshape(*rows.shape[:2], n_fits).transpose(0, 2, 1)
        return (by_fit @ rows).reshape(len(rows), -1).take(mask_indices, axis=1)

    ratios = np.empty((len(bags.slots), n_fits))
    log_likelihoods = np.zeros(n_fits)
    doc_sums = np.zeros(doc_weights.shape)
    term_sums = np.zeros(bags.head.shape)
    for documents, entries, length in _iter_equal_length_chunks(lengths, width):
        rows = bags.head.take(bags.slots[entries], axis=0).reshape(-1, length, width)
        norms = (rows @ (doc_weights[documents, :, None] * fit_mask)).reshape(
            -1, n_fits
        )
        counts = bags.counts[entries]
        log_likelihoods += counts @ np.log(norms)
        np.divide(
            counts.repeat(n_fits).reshape(norms.shape), norms, out=ratios[entries]
        )
        doc_sums[documents] = weighted_sums(ratios[entries], rows)

    order = _argsort_by_term(bags.slots)
    doc_idx = np.repeat(
        np.arange(n_docs, dtype=np.min_scalar_type(n_docs)), lengths
    ).take(order)
    for terms, entries, length in _iter_equal_length_chunks(
        np.bincount(bags.slots), width
    ):
        rows = doc_weights.take(doc_idx[entries], axis=0).reshape(-1, length, width)
        term_sums[terms] = weighted_sums(ratios.take(order[entries], axis=0), rows)
    return doc_sums * doc_weights, log_likelihoods, term_sums * bags.head


def _argsort_by_term(slots: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort``. NumPy's is only fast for integers of up to 16 bits."""
    if slots.itemsize <= 2:
        return np.argsort(slots, kind="stable")
    return np.sort(slots.astype(np.int64) << 32 | np.arange(len(slots))) & 0xFFFFFFFF


def _iter_equal_length_chunks(
    lengths: np.ndarray, width: int
) -> Iterator[tuple[slice, slice, int]]:
    """Yield ``(list slice, entry slice, length)`` for chunks of equal-length, non-empty lists."""
    starts = np.flatnonzero(np.diff(lengths, prepend=-1))
    columns = (
        starts,
        np.append(starts[1:], len(lengths)),
        lengths_to_offsets(lengths)[starts],
    )
    for start, end, offset, length in np.column_stack(
        [*columns, lengths[starts]]
    ).tolist():
        while length and start < end:
            count = min(end - start, max(1, _CHUNK_CELLS // (length * width)))
            yield slice(start, start + count), slice(
                offset, offset + count * length
            ), length
            start = start + count
            offset = offset + count * length

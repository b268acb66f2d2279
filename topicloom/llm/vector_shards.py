"""Task-local vector index shards: hash table lookups and exact distance ranking of candidates."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

from topicloom.llm.ragged import distinct, concat_ranges
from topicloom.runtime.batches import list_lengths, list_values, lengths_to_offsets

SHARD_BYTES = 32 << 20

# Machine epsilon and smallest normal value for float32.
_EPSILON, _TINY = 2.0**-23, 2.0**-126
_CENTRE_SAMPLE_ROWS = 64


def as_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return list_values(list_array).reshape(len(list_array), -1)


def group_by_dimension(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[pa.Table | pa.RecordBatch]:
    """Group rows by the dimension of their ``embedding``."""
    dims = list_lengths(rows["embedding"])
    return (rows.filter(dims == dim) for dim in distinct(dims))


class Shard:
    """Index rows ``(vec_id, embedding, keys)`` with the same dimension, sorted by ascending id."""

    def __init__(self, rows: pa.Table, key_bits: int):
        rows = rows.sort_by("vec_id")
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = as_matrix(rows["embedding"])
        self.keys = as_matrix(rows["keys"])
        self._key_bits = key_bits

    def members(self, buckets: np.ndarray) -> np.ndarray:
        """Return the indices of rows in any of the given buckets, in ascending order."""
        rows, offsets = self._tables
        is_member = np.zeros(len(self.ids), np.bool_)
        is_member[
            rows[
                concat_ranges(offsets[buckets], offsets[buckets + 1] - offsets[buckets])
            ]
        ] = True
        return np.flatnonzero(is_member)

    def nearest(
        self, query: np.ndarray, rows: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``count`` nearest of the candidate ``rows`` and their Euclidean distances.

        ``rows`` must be in ascending order; ties are broken by row index.
        """
        if len(rows) > count:
            rows = self._contenders(query, rows, count)
        differences = self.vectors[rows] - query.astype(np.float64)
        with np.errstate(over="ignore"):
            distances = np.sqrt(np.square(differences, differences).sum(axis=1))
        if len(rows) > count:
            within_cutoff = distances <= np.partition(distances, count - 1)[count - 1]
            rows = rows[within_cutoff]
            distances = distances[within_cutoff]
        top_k = np.argsort(distances, kind="stable")[:count]
        return rows[top_k], distances[top_k]

    def _contenders(
        self, query: np.ndarray, rows: np.ndarray, count: int
    ) -> np.ndarray:
        """Prune candidates with one float32 matrix-vector product, retaining possible ties.

        ``|x|^2 - 2 x.q`` ranks rows in the same order as their distances. ``error_bound`` covers
        all rounding error, so a row is pruned only if ``count`` others are guaranteed to be nearer.
        Overflow invalidates the bound, in which case all rows are retained.
        """
        with np.errstate(over="ignore", invalid="ignore"):
            centre, vectors, sq_norms = self._centred
            query_vec, sq_norms = (query - centre).astype(np.float32), sq_norms.take(
                rows
            )
            approx_scores = sq_norms - 2 * (vectors.take(rows, axis=0) @ query_vec)
            error_bound = (
                2
                * (len(query_vec) + 8)
                * (_EPSILON * (sq_norms + query_vec @ query_vec) + _TINY)
            )
            upper_bounds = approx_scores + error_bound
            if not np.isfinite(upper_bounds).all():
                return rows
            return rows[
                approx_scores - error_bound
                <= np.partition(upper_bounds, count - 1)[count - 1]
            ]

    @cached_property
    def _centred(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The centre (a sample median), the centred float32 vectors, and their squared norms."""
        sample = self.vectors[:: max(1, len(self.ids) // _CENTRE_SAMPLE_ROWS)]
        centre = np.median(sample.astype(np.float64), axis=0)
        centred = np.subtract(
            self.vectors, centre, np.empty(self.vectors.shape, np.float32)
        )
        return centre, centred, np.einsum("ij,ij->i", centred, centred)

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray]:
        """The hash tables in CSR layout: row indices by table and bucket, and bucket offsets."""
        keys = self.keys.T.astype(np.uint16, order="C")
        bucket_sizes = [
            np.bincount(table_keys, minlength=1 << self._key_bits)
            for table_keys in keys
        ]
        rows = np.argsort(keys, kind="stable").astype(np.int32)
        return rows.ravel(), lengths_to_offsets(np.concatenate(bucket_sizes))


def iter_shards(batches: Iterable[pa.RecordBatch], key_bits: int) -> Iterator[Shard]:
    """Group a partition's rows into shards of approximately ``SHARD_BYTES``."""
    return (
        Shard(rows, key_bits)
        for table in _coalesce_batches(batches)
        for rows in group_by_dimension(table)
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= SHARD_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)

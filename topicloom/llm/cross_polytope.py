"""Cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, NIPS 2015).

Each hash rotates a unit vector and returns the nearest signed axis. The rotation is three rounds
of random sign flips and a fast Hadamard transform. A table's key concatenates a few such hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

MAX_KEY_BITS = 16

_ROUNDS = 3
_MIN_WIDTH = 32
_CELLS_PER_BATCH = 1 << 16
# Clip coordinates to this magnitude before hashing so that squaring them cannot overflow.
_MAX_MAGNITUDE = 1e100
_RADIX = 16
_BUTTERFLY = np.array(
    [[(-1) ** (i & j).bit_count() for j in range(_RADIX)] for i in range(_RADIX)]
)


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Hadamard transform to each column, whose length must be a power of two.

    Each pass combines up to 16 rows, replacing four radix-2 passes.
    """
    (width, n_columns), n_blocks = columns.shape, 1
    while n_blocks < width:
        radix = min(_RADIX, width // n_blocks)
        butterfly = (_BUTTERFLY[:radix, :radix] * radix**-0.5).astype(columns.dtype)
        columns = butterfly @ columns.reshape(
            n_blocks, radix, width // (n_blocks * radix) * n_columns
        )
        n_blocks *= radix
    return columns.reshape(width, n_columns)


@dataclass(frozen=True, eq=False)
class CrossPolytopeLsh:
    """Hash functions for ``n_tables`` LSH tables with keys of ``key_bits`` bits.

    Vectors are mapped to the unit sphere by inverse stereographic projection about ``centre``, with
    distance ``radius`` mapped to the equator. Unlike L2 normalisation, this separates vectors that
    differ only in magnitude, so proximity on the sphere reflects Euclidean distance.
    """

    centre: np.ndarray
    radius: float
    n_tables: int
    key_bits: int
    seed: int = 0

    @classmethod
    def around(
        cls, sample: np.ndarray, n_tables: int, key_bits: int, seed: int
    ) -> CrossPolytopeLsh:
        clipped = sample.astype(np.float64).clip(-_MAX_MAGNITUDE, _MAX_MAGNITUDE)
        centre = np.median(clipped, axis=0)
        distances = np.linalg.norm(clipped - centre, axis=1)
        radius = float(np.median(distances[distances > 0])) if distances.any() else 1.0
        return cls(centre, radius, n_tables, key_bits, seed)

    @property
    def width(self) -> int:
        return max(_MIN_WIDTH, 1 << len(self.centre).bit_length())

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys, with one row per vector and one column per table."""
        keys = np.zeros((len(vectors), self.n_tables), np.uint16)
        batch_size = max(1, _CELLS_PER_BATCH // self.width)
        signs = self._signs()
        for start in range(0, len(vectors), batch_size):
            points = self._on_sphere(vectors[start : start + batch_size])
            for table in range(self.n_tables):
                key = 0
                for projections in self._closeness(points, signs[table]):
                    key = key * len(projections) + _column_argmax(projections)
                keys[start : start + batch_size, table] = key
        return keys

    def affinities(self, vectors: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return each vector's affinity to the buckets in its row of ``keys``, one per table.

        Affinity is the sum of the vector's projections onto the bucket's signed axes. It is highest
        for the vector's own bucket, and higher values make a bucket likelier to hold a neighbour.
        """
        points = self._on_sphere(vectors)
        scores = np.zeros(keys.shape, np.float32)
        shape = [2 * n_axes for n_axes in self._axis_counts()]
        indices = np.arange(len(vectors))
        for table, signs in enumerate(self._signs()):
            axes = np.unravel_index(keys[:, table], shape)
            for projections, axis in zip(self._closeness(points, signs), axes):
                scores[:, table] += projections[axis, indices]
        return scores

    def probes(
        self, vectors: np.ndarray, min_affinity: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's probe count and the buckets to probe as ``table << key_bits | key``.

        The top quartile of a vector's own buckets is always probed, regardless of ``min_affinity``.
        """
        points, tables = self._on_sphere(vectors), []
        for signs in self._signs():
            scores = np.zeros((len(vectors), 1), np.float32)
            for projections in self._closeness(points, signs):
                scores = (scores[:, :, None] + projections.T[:, None, :]).reshape(
                    len(vectors), -1
                )
            tables.append(scores)
        cutoff = np.quantile(
            [table.max(axis=1) for table in tables], 0.75, axis=0, method="lower"
        )
        mask = np.hstack(
            [table >= np.minimum(cutoff, min_affinity)[:, None] for table in tables]
        )
        query_indices, buckets = np.divmod(np.flatnonzero(mask), mask.shape[1])
        return np.bincount(query_indices, minlength=len(vectors)), buckets

    def _axis_counts(self) -> list[int]:
        """Return the number of axes for each hash in a key. The last uses the remaining bits."""
        n_full_hashes, remaining_bits = divmod(self.key_bits, self.width.bit_length())
        return [self.width] * n_full_hashes + (
            [1 << (remaining_bits - 1)] if remaining_bits else []
        )

    def _signs(self) -> np.ndarray:
        """Draw sign flips from an RNG that is stable across NumPy versions, for stored indexes."""
        shape = (self.n_tables, len(self._axis_counts()), _ROUNDS, self.width, 1)
        return np.random.RandomState(self.seed).choice(np.float32([-1, 1]), shape)

    def _closeness(self, points: np.ndarray, signs: np.ndarray) -> Iterator[np.ndarray]:
        """For each hash in a table, yield the rotated points' projections onto the signed axes."""
        for n_axes, rounds in zip(self._axis_counts(), signs):
            rotated = points
            for flips in rounds:
                rotated = hadamard_transform(rotated * flips)
            yield np.vstack([rotated[:n_axes], -rotated[:n_axes]])

    def _on_sphere(self, vectors: np.ndarray) -> np.ndarray:
        """Project vectors to unit columns, padding or summing chunks to the centre's dimension."""
        dim = len(self.centre)
        clipped = vectors.astype(np.float64).clip(-_MAX_MAGNITUDE, _MAX_MAGNITUDE)
        padded = np.pad(clipped, [(0, 0), (0, -vectors.shape[1] % dim)])
        centred = padded.reshape(len(vectors), -1, dim).sum(axis=1) - self.centre
        squared_norms = np.square(centred).sum(axis=1)
        points = np.zeros((self.width, len(vectors)), np.float32)
        points[:dim] = 2 * self.radius * centred.T / (squared_norms + self.radius**2)
        points[dim] = (squared_norms - self.radius**2) / (
            squared_norms + self.radius**2
        )
        return points


def _column_argmax(columns: np.ndarray) -> np.ndarray:
    """Compute ``argmax(axis=0)`` without the transposed copy that NumPy would make."""
    weights = np.arange(len(columns), 0, -1, dtype=np.min_scalar_type(len(columns)))
    weighted_mask = (columns == columns.max(axis=0)) * weights[:, None]
    return len(columns) - weighted_mask.max(axis=0, initial=1).astype(np.intp)

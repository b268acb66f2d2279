"""Dense clusters of near-duplicate vectors that can be linked without pairwise comparison.

Two vectors within half the threshold angle of an axis are within the full angle of each other.
A cone of ``n`` vectors therefore needs ``n`` dot products with its axis, not ``n²`` comparisons.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from topicloom.llm.binary_codes import l2_normalise_rows

_MIN_CONE_SAMPLES = 8
_ROWS_PER_BATCH = 256
# Well above the rounding error of a double-precision cosine.
_MARGIN = 1e-9


@dataclass(frozen=True)
class Cones:
    """Cones defined by unit ``axes`` and the minimum ``cosine`` between a member and its axis."""

    axes: np.ndarray
    cosine: float

    def of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the 1-based index of the first cone containing each vector, or 0 if none does."""
        return np.pad(
            unit_vectors @ self.axes.T >= self.cosine, [(0, 0), (1, 0)]
        ).argmax(axis=1)


def find_cones(sample: np.ndarray, threshold: float) -> Cones:
    """Fit cones to the dense clusters in a sample of unit vectors, at most one per eight rows.

    The sample only determines which comparisons can be skipped. Clusters that it misses go through
    the regular search.
    """
    min_cosine = math.cos(math.acos(threshold) / 2) + _MARGIN
    batches = np.array_split(sample, 1 + len(sample) // _ROWS_PER_BATCH)
    density = np.concatenate(
        [(batch @ sample.T >= threshold).sum(axis=1) for batch in batches]
    )
    axes, eligible = [], density >= _MIN_CONE_SAMPLES
    for seed in np.argsort(-density, kind="stable"):
        if (
            eligible[seed]
            and (cluster := eligible & (sample @ sample[seed] >= threshold)).any()
        ):
            (axis,) = l2_normalise_rows(sample[cluster].sum(axis=0, keepdims=True))
            if (
                np.count_nonzero(sample[cluster] @ axis >= min_cosine)
                >= _MIN_CONE_SAMPLES
            ):
                axes.append(axis)
            eligible &= ~cluster
    return Cones(np.reshape(axes, (-1, sample.shape[1])), min_cosine)

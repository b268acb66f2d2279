"""A term matrix that applies mini-batch decay lazily to avoid rewriting its rare terms.

An update scales and shifts all masses, but adds deltas only for terms in the batch. The tail is
therefore a weighted sum of materialized tables: an update rescales the weights and appends a table.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from topicloom.functions.arrays import array_from_template
from topicloom.lda.matrix import TermMatrix
from topicloom.operators.joins import broadcast_if_small, union_all
from topicloom.runtime.storage import materialize

# Every batch reads all delta tables, so compact them into the stored tail at this threshold.
_MAX_ADDITIONS = 10


@dataclass(frozen=True, eq=False)
class DecayingMatrix:
    """A matrix with head ``stored.head`` and tail ``scale * stored.tail + shift + additions``.

    Each addition is a weight and a materialized ``(term_id, mass)`` delta table. ``totals`` holds
    each topic's current mass over all terms.
    """

    stored: TermMatrix
    totals: np.ndarray
    scale: float = 1.0
    shift: float = 0.0
    additions: tuple[tuple[float, DataFrame], ...] = ()

    @classmethod
    def of(cls, matrix: TermMatrix) -> DecayingMatrix:
        return cls(matrix, matrix.totals)

    def blend(
        self, decay: float, other: TermMatrix, gain: float, offset: float
    ) -> DecayingMatrix:
        """Return ``decay * self + gain * other + offset``. The tail of ``other`` may omit terms."""
        stored = replace(
            self.stored, head=decay * self.stored.head + gain * other.head + offset
        )
        if stored.tail is None:
            return DecayingMatrix.of(stored)
        totals = decay * self.totals + gain * other.totals + offset * stored.size
        decayed_additions = (
            (decay * weight, delta_df) for weight, delta_df in self.additions
        )
        additions = (*decayed_additions, (gain, other.tail))
        shift = decay * self.shift + offset
        blended = DecayingMatrix(stored, totals, decay * self.scale, shift, additions)
        if len(additions) < _MAX_ADDITIONS:
            return blended
        return DecayingMatrix(blended.whole(), totals)

    def for_documents(self, vectors: DataFrame) -> TermMatrix:
        """Return the current matrix with its tail filtered to the terms in ``vectors``."""
        if self.stored.tail is None:
            return self.stored
        term_ids = vectors.select(explode("indices").alias("term_id"))
        tail_ids = materialize(
            term_ids.filter(col("term_id") >= len(self.stored.head)).distinct()
        )
        return self._summed(
            self._parts().join(broadcast_if_small(tail_ids), "term_id", "semi")
        )

    def whole(self) -> TermMatrix:
        """Return the full matrix with all pending updates applied."""
        return self._summed(self._parts()) if self.additions else self.stored

    def _parts(self) -> DataFrame:
        weighted_tables = [(self.scale, self.stored.tail), *self.additions]
        return union_all(
            df.withColumn("weight", lit(weight)) for weight, df in weighted_tables
        )

    def _summed(self, weighted_df: DataFrame) -> TermMatrix:
        sum_template = f"sum(weight * mass[{{}}]) + {float(self.shift)!r}D"
        mass = array_from_template(sum_template, range(self.stored.width)).alias("mass")
        return replace(
            self.stored, tail=materialize(weighted_df.groupBy("term_id").agg(mass))
        )

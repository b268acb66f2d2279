"""A term-by-topic matrix that scales to any vocabulary size.

The head holds the rows with the lowest term ids, up to the broadcast limit, and is broadcast to
every task. The remaining rows, the tail, stay in a DataFrame and are joined to the documents. Term
ids are assigned by descending frequency, so the head covers most entries and all hot keys, and the
join only handles rare terms. If there is no tail, documents are not shuffled.

The head is collected to the driver. For a matrix fitted on the executors, it is therefore limited
to the rows that cover nearly all the mass, even if more rare terms would fit the broadcast limit.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    struct,
)

from topicloom.functions.arrays import array_from_template, array_sum
from topicloom.lda.bags import TAIL_ROWS, BagReader, WeightFn
from topicloom.operators.joins import salted_join
from topicloom.runtime.batches import Columns, derive_columns, list_values
from topicloom.runtime.limits import broadcast_bytes
from topicloom.runtime.storage import materialize

_ROWS_PER_BATCH = 2048
_CELLS_PER_BATCH = 1 << 22
# A joined row is about 20 times the size of a vector entry, so at this coverage the tail join
# shuffles about as many bytes as the vectors themselves.
_COMMON_TERM_COVERAGE = 0.95
# Up to this many rows, collecting is cheaper than joining.
_SMALL_VOCABULARY_SIZE = 1 << 15
_ID_RANGES = 4096


@dataclass(frozen=True, eq=False)
class TermMatrix:
    """``size`` terms by ``width`` topics: ``head`` as an array, ``tail`` as ``(term_id, mass)``."""

    spark: SparkSession
    size: int
    head: np.ndarray
    tail: DataFrame | None = None

    @classmethod
    def from_table(
        cls, df: DataFrame, size: int, width: int, max_head_size: int | None = None
    ) -> TermMatrix:
        """Build from one ``(term_id, mass)`` row per term; ``max_head_size`` caps the head."""
        spark = df.sparkSession
        df = df.select("term_id", "mass")
        tail = None
        head_size = min(
            size if max_head_size is None else max_head_size,
            broadcast_bytes(spark) // (8 * width),
        )
        if head_size < size:
            df = materialize(df)
            tail = df.filter(col("term_id") >= head_size)
        head = masses_by_id(df.filter(f"term_id < {head_size}").toArrow(), width)
        return cls(spark, size, head, tail)

    @classmethod
    def headless(cls, df: DataFrame, size: int, width: int) -> TermMatrix:
        """Like :meth:`from_table`, but keep all rows in the tail, triggering no Spark action."""
        return cls(
            df.sparkSession, size, np.zeros((0, width)), df.select("term_id", "mass")
        )

    def with_head(self) -> TermMatrix:
        """Return the matrix with its common terms collected into the head, if the head is empty."""
        if len(self.head) or broadcast_bytes(self.spark) < 8 * self.width:
            return self
        n_common = self.size
        if n_common > _SMALL_VOCABULARY_SIZE:
            cutoffs, prefix_sums = compute_prefix_sums(
                self.tail, self.size, array_sum(col("mass"))
            )
            n_common = max(
                _SMALL_VOCABULARY_SIZE,
                cutoffs[
                    np.searchsorted(
                        prefix_sums, _COMMON_TERM_COVERAGE * prefix_sums[-1]
                    )
                ],
            )
        return TermMatrix.from_table(self.tail, self.size, self.width, n_common)

    @property
    def width(self) -> int:
        return self.head.shape[1]

    @property
    def entries_at_a_time(self) -> int:
        """The number of document-term pairs that a task should process per batch."""
        return max(_CELLS_PER_BATCH // self.width, 1)

    @cached_property
    def totals(self) -> np.ndarray:
        """Each topic's mass, summed over all terms."""
        totals = self.head.sum(axis=0)
        if self.tail is not None:
            sums = array_from_template("coalesce(sum(mass[{}]), 0)", range(self.width))
            totals += self.tail.agg(sums).first()[0]
        return totals

    def stored(self) -> TermMatrix:
        """Return the matrix with its tail materialized to shared storage."""
        return self if self.tail is None else replace(self, tail=materialize(self.tail))

    def sum_over_cells(self, cell_fn: Callable[[np.ndarray], np.ndarray]) -> float:
        """Sum ``cell_fn`` over the matrix. It must map rows of masses to one value per cell."""
        total = sum(float(cell_fn(chunk).sum()) for chunk in self._head_pieces())
        width = self.width
        if self.tail is None:
            return total

        def compute_row_sums(batch: pa.RecordBatch) -> Columns:
            return {
                "part": cell_fn(list_values(batch["mass"]).reshape(-1, width)).sum(
                    axis=1
                )
            }

        row_sums = derive_columns(
            self.tail.select("mass"),
            compute_row_sums,
            "part double",
            dropped=["mass"],
            sized_by="mass",
            budget=_CELLS_PER_BATCH,
        )
        return total + (row_sums.agg(F.sum("part")).first()[0] or 0)

    def attach(self, vectors: DataFrame, key: Sequence[str]) -> DataFrame:
        """Join tail rows to documents or blocks on their ``indices``, for :meth:`reader`."""
        if self.tail is None:
            return vectors
        # Wrap the join key in a struct to make the join null-safe.
        keyed = vectors.withColumn("_owner", struct(*key))
        entries = keyed.select("_owner", explode("indices").alias("term_id"))
        tail_entries = entries.filter(col("term_id") >= len(self.head))
        tail_rows = (
            salted_join(tail_entries, self.tail, "term_id", spread_by=["_owner"])
            .groupBy("_owner")
            .agg(collect_list(struct("term_id", "mass")).alias(TAIL_ROWS))
        )
        return keyed.join(tail_rows.hint("merge"), "_owner", "left").drop("_owner")

    def reader(self, weigh: WeightFn) -> BagReader:
        """Broadcast the head's weights and return a reader for the output of :meth:`attach`."""
        weights = np.concatenate([weigh(chunk) for chunk in self._head_pieces()])
        return BagReader(self.spark.sparkContext.broadcast(weights), weigh)

    def columns(self, topics: slice) -> TermMatrix:
        """Return the submatrix for a contiguous range of topics."""
        if topics == slice(0, self.width):
            return self
        mass = F.slice("mass", topics.start + 1, topics.stop - topics.start)
        tail = None if self.tail is None else self.tail.withColumn("mass", mass)
        return TermMatrix(self.spark, self.size, self.head[:, topics].copy(), tail)

    def with_mass(self, vocabulary: DataFrame) -> DataFrame:
        """Add a ``mass`` column to a DataFrame with one row per ``term_id``."""
        broadcast_head = self.spark.sparkContext.broadcast(self.head)
        in_head = col("term_id") < len(self.head)
        head_terms = derive_columns(
            vocabulary.filter(in_head),
            lambda batch: {"mass": broadcast_head.value[batch["term_id"].to_numpy()]},
            "mass array<double>",
            dropped=[],
            sized_by="term",
            budget=self.entries_at_a_time,
        )
        if self.tail is None:
            return head_terms
        tail_terms = vocabulary.filter(~in_head).join(
            self.tail.hint("merge"), "term_id", "left"
        )
        return head_terms.unionByName(
            tail_terms.withColumn("mass", coalesce("mass", self._zeros()))
        )

    def _head_pieces(self) -> list[np.ndarray]:
        return np.array_split(self.head, 1 + len(self.head) // _ROWS_PER_BATCH)

    def _zeros(self) -> Column:
        return array_repeat(lit(0.0), self.width)


def compute_prefix_sums(
    terms: DataFrame, size: int, value: Column
) -> tuple[list[int], np.ndarray]:
    """Return term id cutoffs from 0 to ``size``, and the cumulative sum of ``value`` below each."""
    step = 1 + size // _ID_RANGES
    bucket_sums = (
        terms.groupBy(expr(f"term_id div {step} + 1")).agg(F.sum(value)).toArrow()
    )
    cutoffs = [*range(0, size, step), size]
    return (
        cutoffs,
        np.bincount(*map(np.asarray, bucket_sums.columns), len(cutoffs)).cumsum(),
    )


def masses_by_id(table: pa.Table, width: int) -> np.ndarray:
    return list_values(table.sort_by("term_id")["mass"]).reshape(-1, width)

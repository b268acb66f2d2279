"""Aggregation of term-topic sufficient statistics, first within each task and then across tasks."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicloom.functions.arrays import array_from_template
from topicloom.lda.bags import Bags, PaddedBatch
from topicloom.lda.matrix import TermMatrix
from topicloom.runtime.batches import Columns, to_record_batch
from topicloom.runtime.limits import broadcast_bytes, driver_bytes
from topicloom.runtime.storage import truncate_plan

# Per-task partial sums. Head terms are packed into one row per slab (a range of consecutive term
# ids); tail terms have one row each.
_SLAB_SCHEMA = "slab int, packed_sums binary"
PARTIAL_SUMS_SCHEMA = f"{_SLAB_SCHEMA}, term_id int, mass array<double>"

_SLAB_TERMS = 4096
_FAN_IN = 256


class TermSums:
    """Map-side aggregation buffer, so that each task emits a frequent term only once.

    A term's weights are a common factor of all its contributions, so they are applied at the end.
    """

    def __init__(self, head_weights: np.ndarray):
        self._weights = head_weights
        # One row per topic, because scatter-add is fastest on contiguous memory.
        self._factors = np.zeros(head_weights.shape[::-1])

    def add(
        self,
        bags: Bags,
        batch: PaddedBatch,
        doc_weights: np.ndarray,
        norms: np.ndarray,
        offset: int = 0,
    ) -> None:
        """Distribute a batch's term counts across the topics starting at column ``offset``."""
        n_missing = len(bags.head) + len(bags.tail_ids) - self._factors.shape[1]
        if n_missing > 0:
            self._factors = np.pad(
                self._factors, [(0, 0), (0, n_missing + len(bags.tail_ids))]
            )
        slots = bags.slots.take(batch.entries).ravel()
        with np.errstate(over="ignore"):
            ratios = batch.counts / norms
        is_finite = np.isfinite(ratios).all()
        for sums, weight in zip(self._factors[offset:], doc_weights.T[:, :, None]):
            # Normalising first avoids overflow when a huge count is divided by a tiny norm.
            factors = weight * ratios if is_finite else weight / norms * batch.counts
            # NumPy's fast path requires its canonical dtype object, which unpickled arrays lack.
            np.add.at(sums, slots, factors.ravel().view(float))

    def take_tail(self, bags: Bags) -> Columns:
        """Return a completed batch's tail-term sums and reset their slots for the next batch."""
        factors = self._factors.T[len(bags.head) :][: len(bags.tail_ids)]
        sums = factors.copy() if bags.tail is None else factors * bags.tail
        factors[:] = 0
        return {"term_id": bags.tail_ids, "mass": sums}

    def finish(self) -> np.ndarray:
        """Finalise and return the head-term sums. Do not call :meth:`add` afterwards."""
        sums = self._factors.T[: len(self._weights)]
        sums *= self._weights
        return sums


def pack_sums(head_sums: np.ndarray) -> Columns:
    """Serialise the non-zero rows into one binary value per slab."""
    slabs = {}
    for start in range(0, len(head_sums), _SLAB_TERMS):
        rows = head_sums[start : start + _SLAB_TERMS]
        nonzero = np.flatnonzero(rows @ np.ones(rows.shape[1]))
        if len(nonzero):
            records = np.empty(len(nonzero), _record_dtype(head_sums))
            records["term_id"], records["mass"] = start + nonzero, rows[nonzero]
            slabs[start // _SLAB_TERMS] = records.tobytes()
    return {
        "slab": np.array(list(slabs)),
        "packed_sums": pa.array(slabs.values(), pa.binary()),
    }


def add_up(
    partial_sums: DataFrame, n_tasks: int, template: TermMatrix, n_passes: int = 1
) -> TermMatrix:
    """Aggregate the partial sums of ``n_tasks`` tasks into a matrix shaped like ``template``.

    If collecting every task's slabs in each of ``n_passes`` passes would exceed the driver's
    budget, they are first tree-aggregated on the cluster. If the matrix has a tail,
    ``partial_sums`` is read twice and the new tail is not materialised.
    """
    slabs = partial_sums
    n_copies = n_tasks
    head = np.zeros(template.head.shape)
    max_bytes = min(
        broadcast_bytes(template.spark), driver_bytes(template.spark) // n_passes
    )
    while n_copies > 1 and n_copies * head.nbytes > max_bytes:
        n_copies = math.ceil(n_copies / _FAN_IN)
        slabs = _preaggregate_slabs(slabs, n_copies, head.shape)
    _add_slabs(head, slabs.selectExpr("packed_sums").toArrow()["packed_sums"])
    if template.tail is None:
        return TermMatrix(template.spark, template.size, head)
    mass = array_from_template("sum(mass[{}])", range(template.width)).alias("mass")
    tail = partial_sums.where("term_id IS NOT NULL").groupBy("term_id").agg(mass)
    return TermMatrix(template.spark, template.size, head, truncate_plan(tail))


def _preaggregate_slabs(
    slabs: DataFrame, max_copies: int, head_shape: tuple[int, int]
) -> DataFrame:
    """Shuffle and merge partial sums into at most ``max_copies`` rows per slab."""
    schema = StructType.fromDDL(_SLAB_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def reduce_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = np.zeros(head_shape)
        for batch in batches:
            _add_slabs(head, batch["packed_sums"])
        yield to_record_batch(pack_sums(head), arrow_schema)

    parallelism = slabs.sparkSession.sparkContext.defaultParallelism
    n_reducers = min(parallelism, max_copies * math.ceil(head_shape[0] / _SLAB_TERMS))
    return (
        slabs.where("slab IS NOT NULL")
        .selectExpr(
            "slab", f"spark_partition_id() % {max_copies} AS copy", "packed_sums"
        )
        .repartition(n_reducers, "slab", "copy")
        .mapInArrow(reduce_partition, schema)
    )


def _add_slabs(head: np.ndarray, slabs: pa.Array | pa.ChunkedArray) -> None:
    for slab in slabs:
        if slab.is_valid:
            records = np.frombuffer(slab.as_buffer(), _record_dtype(head))
            head[records["term_id"]] += records["mass"]


def _record_dtype(head: np.ndarray) -> np.dtype:
    return np.dtype([("term_id", "<i8"), ("mass", "<f8", head.shape[1:])])

"""Passes over a corpus with a sparse term-topic matrix stored as ``(term_id, topic, mass)`` rows.

The most frequent terms (the head) are broadcast, up to the broadcast limit. Their pairs are
recounted on each pass, so more terms fit as the matrix gets sparser. The pairs of the remaining
terms (the tail) are joined to the corpus partitions. A term's pairs are replicated to every
partition that contains it, so partitions are few and large: about one per core. A task loads only
its own partition's tail pairs, then streams the documents in and the results out.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    expr,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicloom.lda.bags import Bags, WeightFn
from topicloom.lda.corpus import Corpus
from topicloom.runtime.batches import (
    Columns,
    bounded_batches,
    list_lengths,
    list_values,
    lengths_to_offsets,
    to_record_batch,
    spread,
)
from topicloom.runtime.limits import broadcast_bytes, driver_bytes

# A task's documents in small batches, each with its bags. All the bags share the same head.
Chunks = Iterable[tuple[pa.RecordBatch, Bags]]
ChunkVisitor = Callable[[Chunks], Iterable[Columns]]

_PAIR_BYTES = 16
_CELLS_PER_BATCH = 1 << 22
_ENTRIES_PER_BATCH = 1 << 17
_DENSE_CELLS = 1 << 23
_ROWS_PER_BATCH = 1024
_PARTITION_ENTRIES = 1 << 24
_HEAD_STEPS = 4096


class TermTopicPairs(NamedTuple):
    """A subset of the sparse matrix in coordinate format, sorted by term ID."""

    term_ids: np.ndarray
    topics: np.ndarray
    masses: np.ndarray

    @classmethod
    def of(cls, *columns: pa.Array | pa.ChunkedArray) -> TermTopicPairs:
        order = np.argsort(np.asarray(columns[0]), kind="stable")
        return cls(*(np.asarray(column)[order] for column in columns))

    @classmethod
    def of_lists(cls, terms: pa.RecordBatch) -> TermTopicPairs:
        """Build from rows sorted by ``term_id``, without copying ``topics`` or ``masses``."""
        term_ids = np.repeat(terms["term_id"].to_numpy(), list_lengths(terms["topics"]))
        return cls(term_ids, list_values(terms["topics"]), list_values(terms["masses"]))

    def fill(self, rows: np.ndarray, ids: np.ndarray) -> None:
        """Write the masses for term ``ids``, which must be sorted, into their dense ``rows``."""
        if (
            not len(self.term_ids)
            or ids[-1] < self.term_ids[0]
            or ids[0] > self.term_ids[-1]
        ):
            return
        # Searching with a wider dtype would first copy the whole term_ids array.
        ids = ids.astype(self.term_ids.dtype)
        starts = np.searchsorted(self.term_ids, ids)
        lengths = np.searchsorted(self.term_ids, ids, "right") - starts
        row_idx = np.repeat(np.arange(len(ids)), lengths)
        pair_idx = (
            np.arange(len(row_idx))
            + (starts - lengths_to_offsets(lengths)[:-1])[row_idx]
        )
        rows[row_idx, self.topics[pair_idx]] = self.masses[pair_idx]


class SparsePasses:
    """A corpus cached for repeated passes with ``k`` topics, at most ``topics_per_entry`` per word.

    The larger ``n_passes`` is, the fewer pairs each pass may send through the driver. Use it as a
    context manager so that cached data is unpersisted on exit.
    """

    def __init__(
        self, corpus: Corpus, k: int, topics_per_entry: int, n_passes: int = 1
    ):
        self._spark = corpus.vectors.sparkSession
        self._k = k
        self._width = corpus.width
        max_bytes = min(
            broadcast_bytes(self._spark), driver_bytes(self._spark) // n_passes
        )
        self._capacity = max_bytes // _PAIR_BYTES
        self._certain_head = self._always_fitting(corpus.vocabulary, topics_per_entry)
        cols = [
            name
            for name in ("doc_id", "indices", "counts")
            if name in corpus.vectors.columns
        ]
        self._vectors = corpus.vectors.select(*cols)
        self._routes = None
        self._head = None
        if self._certain_head < corpus.width:
            self._deal_into_parts(corpus.n_entries)
        else:
            self._vectors = spread(self._vectors, "doc_id").persist()

    def __enter__(self) -> SparsePasses:
        return self

    def __exit__(self, *_: object) -> None:
        if self._routes is not None:
            self._routes.unpersist()
        self._vectors.unpersist()

    def sweep(
        self,
        pairs: DataFrame,
        weigh: Callable[..., np.ndarray],
        visitor: ChunkVisitor,
        columns: str,
    ) -> DataFrame:
        """Apply ``visitor`` to all documents using the materialised ``pairs``.

        ``weigh`` converts dense rows of masses and the topic ``totals`` into the bags' weights.
        ``columns`` is the output schema as a DDL string.
        """
        pairs, head_size = pairs.select("term_id", "topic", "mass"), self.head_size(
            pairs
        )
        head = TermTopicPairs.of(
            *pairs.where(col("term_id") < head_size).toArrow().columns
        )
        tail = pairs.where(col("term_id") >= head_size)
        totals = np.bincount(head.topics, head.masses, self._k)
        if head_size < self._width:
            sums = tail.groupBy("topic").sum("mass").toArrow()
            totals = totals + np.bincount(*map(np.asarray, sums.columns), self._k)
        if self._head is not None:
            self._head.unpersist()
        # Broadcast a plain tuple: pickle references classes by module, which executors may lack.
        head_broadcast = self._head = self._spark.sparkContext.broadcast(tuple(head))
        schema = StructType.fromDDL(columns)
        arrow_schema = to_arrow_schema(schema)
        read_chunks = partial(
            _iter_chunks,
            weigh=partial(weigh, totals=totals),
            width=self._width,
            k=self._k,
        )

        def process_batches(
            batches: Iterable[pa.RecordBatch], *tail_pairs: TermTopicPairs
        ) -> Iterator[pa.RecordBatch]:
            for result in visitor(
                read_chunks(
                    batches, [TermTopicPairs(*head_broadcast.value), *tail_pairs]
                )
            ):
                yield to_record_batch(result, arrow_schema)

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tail_pairs, documents = _split_pairs_and_documents(iter(batches))
            yield from process_batches(documents, *tail_pairs)

        if head_size == self._width:
            return self._vectors.mapInArrow(process_batches, schema)
        terms = self.routed(tail).withColumnRenamed("holder", "part")
        combined = terms.unionByName(self._vectors, allowMissingColumns=True)
        partitioned = combined.repartitionById(self._parts, "part")
        terms_first = partitioned.sortWithinPartitions(asc_nulls_last("term_id"))
        return terms_first.mapInArrow(process_partition, schema)

    def routed(self, pairs: DataFrame) -> DataFrame:
        """Return ``(term_id, holder, topics, masses)`` per term and partition containing it."""
        cells = collect_list(struct("topic", "mass")).alias("cells")
        grouped = pairs.repartition("term_id").groupBy("term_id").agg(cells)
        terms = grouped.selectExpr(
            "term_id", "cells.topic AS topics", "cells.mass AS masses"
        )
        # Avoid a broadcast join: row counts are a poor size estimate for these array columns.
        return self._routes.join(terms.hint("merge"), "term_id")

    def head_size(self, pairs: DataFrame) -> int:
        """Return the number of leading terms whose ``pairs`` fit within the broadcast limit."""
        if self._routes is None:
            return self._width
        step = max(1, self._capacity // _HEAD_STEPS)
        candidates = pairs.where(col("term_id") < step * _HEAD_STEPS)
        bucket_counts = (
            candidates.groupBy(expr(f"term_id div {step}")).count().toArrow()
        )
        sizes = np.bincount(*map(np.asarray, bucket_counts.columns), _HEAD_STEPS)
        n_terms = step * int(np.searchsorted(sizes.cumsum(), self._capacity, "right"))
        return min(max(n_terms, self._certain_head), self._width)

    def _always_fitting(self, vocabulary: DataFrame, topics_per_entry: int) -> int:
        """Return how many terms can be broadcast even if each has its maximum number of topics."""
        max_pairs = least(ceil(col("n") * topics_per_entry), lit(self._k))
        size, remaining = 0, self._capacity
        for n_pairs, n_terms in sorted(
            vocabulary.groupBy(max_pairs).count().collect(), reverse=True
        ):
            if n_pairs * n_terms > remaining:
                return size + remaining // n_pairs
            size = size + n_terms
            remaining = remaining - n_pairs * n_terms
        return size

    def _deal_into_parts(self, n_entries: int) -> None:
        """Cache the documents partitioned by ``part``, and a tail-term-to-partition mapping."""
        cores = self._spark.sparkContext.defaultParallelism
        self._parts = cores * max(
            1, math.ceil(n_entries / (cores * _PARTITION_ENTRIES))
        )
        partition_id = pmod(xxhash64("doc_id"), self._parts).cast("int")
        partitioned = self._vectors.withColumn("part", partition_id).repartitionById(
            self._parts, "part"
        )
        self._vectors = partitioned.persist()
        partition_terms = self._vectors.selectExpr(
            "part AS holder", "explode(indices) AS term_id"
        )
        routes = partition_terms.where(col("term_id") >= self._certain_head).distinct()
        self._routes = (
            routes.repartition("term_id").sortWithinPartitions("term_id").persist()
        )
        # The planner only uses a cache's partitioning once the cache is materialised.
        for cached in (self._vectors, self._routes):
            cached.count()


def _split_pairs_and_documents(
    batches: Iterator[pa.RecordBatch],
) -> tuple[list[TermTopicPairs], Iterable[pa.RecordBatch]]:
    """Read a partition's leading term rows, leaving the document rows that follow unconsumed."""
    pairs = []
    for batch in batches:
        n_terms = len(batch) - batch["term_id"].null_count
        pairs.append(TermTopicPairs.of_lists(batch.slice(0, n_terms)))
        if n_terms < len(batch):
            return pairs, chain([batch.slice(n_terms)], batches)
    return pairs, []


def _iter_chunks(
    batches: Iterable[pa.RecordBatch],
    sources: Sequence[TermTopicPairs],
    weigh: WeightFn,
    width: int,
    k: int,
) -> Chunks:
    """Yield chunks, building dense rows once for frequent terms and per chunk for the rest."""
    head = _weights(np.arange(min(width, max(1, _DENSE_CELLS // k))), sources, weigh, k)
    for batch in bounded_batches(batches, "indices", _ENTRIES_PER_BATCH):
        tail_offsets = lengths_to_offsets(list_values(batch["indices"]) >= len(head))
        n_rare = np.diff(
            tail_offsets[lengths_to_offsets(list_lengths(batch["indices"]))]
        )
        with_n_rare = batch.append_column("n_rare", pa.array(n_rare))
        for vectors in bounded_batches(
            [with_n_rare], "n_rare", max(1, _CELLS_PER_BATCH // k)
        ):
            slots = list_values(vectors["indices"]).astype(np.intp)
            is_tail = slots >= len(head)
            has_counts = "counts" in vectors.schema.names
            tail_ids, inverse = np.unique(slots[is_tail], return_inverse=True)
            slots[is_tail] = len(head) + inverse
            tail = _weights(tail_ids, sources, weigh, k) if len(tail_ids) else None
            counts = (
                list_values(vectors["counts"]) if has_counts else np.ones(len(slots))
            )
            offsets = lengths_to_offsets(list_lengths(vectors["indices"]))
            yield vectors, Bags(
                offsets, slots, counts.astype(float), head, tail_ids, tail
            )


def _weights(
    term_ids: np.ndarray, sources: Sequence[TermTopicPairs], weigh: WeightFn, k: int
) -> np.ndarray:
    weights = np.empty((len(term_ids), weigh(np.zeros((0, k))).shape[1]))
    for offset in range(0, len(term_ids), _ROWS_PER_BATCH):
        batch_term_ids = term_ids[offset : offset + _ROWS_PER_BATCH]
        masses = np.zeros((len(batch_term_ids), k))
        for pairs in sources:
            pairs.fill(masses, batch_term_ids)
        weights[offset : offset + len(batch_term_ids)] = weigh(masses)
    return weights

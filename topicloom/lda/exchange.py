"""Shuffle-based expectation-maximisation that keeps the term matrix on the executors.

Documents are split into partitions, about one per core, and cached with their topic counts. A
partition needs masses only for the terms it contains. Terms exclusive to it stay local; partial
sums for shared terms are shuffled to reducers, which aggregate and return them. Each iteration
therefore shuffles one row per shared term and partition, and the driver collects only topic totals.

The loop uses pair RDDs because, unlike DataFrames, they can preserve partitioning through a Python
function. This co-locates documents, topic counts and masses while shuffling only the masses.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    array_repeat,
    coalesce,
    col,
    expr,
    from_json,
    get,
    lit,
    size,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicloom.functions.arrays import bind_once
from topicloom.functions.seeding import uniform_sql
from topicloom.lda.bags import Bags
from topicloom.lda.blocks import documents_from_bytes, documents_to_bytes, pack_blocks
from topicloom.lda.em import GROUP_COLUMN, EmUpdateRule, EmRun
from topicloom.lda.matrix import TermMatrix
from topicloom.lda.settings import LdaSettings
from topicloom.lda.sorted_bags import reindex_slots_by_frequency, update_sorted
from topicloom.runtime.batches import (
    batch_to_columns,
    list_lengths,
    list_values,
    build_list_array,
    lengths_to_offsets,
    to_record_batch,
)
from topicloom.runtime.limits import driver_bytes
from topicloom.runtime.storage import get_shared_folder

# Records are plain ``(partition id, (kind, *values))`` tuples, so executors need no custom class:
#   _BLOCK    block id, distinct terms, each entry's index into those terms, offsets, other columns
#   _COUNTS   block id, per-document topic counts
#   _OWN      terms exclusive to this partition, their masses
#   _SHARED   terms shared with other partitions, their masses
#   _SUMS     shared terms, this partition's partial sums of their next masses
#   _SUMMARY  log-likelihoods, the partition's groups, their topic totals within the partition
Record = tuple[int, tuple]
_BLOCK, _COUNTS, _OWN, _SHARED, _SUMS, _SUMMARY = range(6)

# Sentinel source partition for the initial masses. Reducers send nothing back to it.
_NO_PARTITION = -1
_PARTITION_BYTES = 256 << 20
_BLOCK_ENTRIES = 1 << 20
_SAMPLES_PER_PARTITION = 1000


def select_run_class(
    fits: Sequence[LdaSettings], n_terms: int, vectors: DataFrame
) -> type[EmRun]:
    """Return :class:`EmRun` if the run fits the driver's budget, else :class:`ShuffleEmRun`.

    The size estimate covers the partial sums of all tasks across all iterations.
    """
    total_tasks = fits[0].iterations * vectors.rdd.getNumPartitions()
    n_bytes = total_tasks * n_terms * 8 * sum(fit.k for fit in fits)
    return EmRun if n_bytes <= driver_bytes(vectors.sparkSession) else ShuffleEmRun


class ShuffleEmRun(EmRun):
    """An equivalent :class:`EmRun` that avoids the broadcast but adds two stages per iteration."""

    starting_matrix = TermMatrix.headless

    _documents: RDD | None = None
    _state: RDD | None = None

    @property
    def matrix(self) -> TermMatrix:
        """The current term matrix, backed by a lazily evaluated DataFrame."""
        if self._matrix is None:
            self._matrix = TermMatrix.headless(self._term_rows(), *self._shape)
        return self._matrix

    @matrix.setter
    def matrix(self, matrix: TermMatrix) -> None:
        self._matrix, self._shape = matrix, (matrix.size, matrix.width)

    def step(self) -> None:
        """Run one iteration. A lost partition is recomputed from the last checkpoint."""
        reduced_masses = self._answers()
        new_state = self._swept(reduced_masses).persist(StorageLevel.MEMORY_AND_DISK)
        if (self.iteration + 1) % self.fits[0].checkpoint_interval == 0:
            new_state.checkpoint()
        try:
            self._likelihoods, self._totals = self._summed_up(new_state)
        finally:
            self._state.unpersist()
            self._state = new_state
        if new_state.isCheckpointed():
            reduced_masses.cleanShuffleDependencies()
        self._starting_masses = self._matrix = None
        self.iteration += 1

    def checkpoint(self) -> None:
        if not self._state.isCheckpointed():
            old_state, self._state = self._state, _persist_records(
                self._state.mapValues(tuple)
            )
            old_state.unpersist()
        self.matrix = self.matrix.stored()

    def continue_from(self, snapshot_df: DataFrame) -> None:
        if self._state is not None:
            self.matrix = self.matrix.stored()
        self._release()
        get_shared_folder(snapshot_df.sparkSession)
        self._document_schema = snapshot_df.schema.toNullable()
        partitioned = _persist_records(self._dealt(snapshot_df))
        matrix = self.matrix
        self._tasks = partitioned.getNumPartitions()
        self._documents = _filter_by_kind(partitioned, _BLOCK).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        self._state = partitioned.mapPartitions(
            partial(_init_partition_state, width=matrix.width), True
        )
        masses_df = (
            matrix.with_mass(self.vocabulary) if len(matrix.head) else matrix.tail
        )
        self._starting_masses = _to_sum_records(masses_df, matrix.width)
        self._totals = self._smoothed_totals(snapshot_df)

    def log_likelihoods(self) -> list[float]:
        return self._summed_up(self._swept(self._answers()))[0]

    def log_likelihoods_before_step(self) -> list[float]:
        return self._likelihoods

    def _dealt(self, vectors: DataFrame) -> RDD[Record]:
        """Pack documents into blocks across partitions of bounded size.

        Blocks are streamed, so they do not compete with the masses for memory.
        """
        (n_terms, width), n_cores = (
            self._shape,
            vectors.sparkSession.sparkContext.defaultParallelism,
        )
        n_docs, n_entries = vectors.selectExpr(
            "count(*)", "nvl(sum(size(indices)), 0)"
        ).first()
        n_bytes = max(4 * n_entries, 8 * width * (n_docs + 3 * n_terms))
        n_partitions = n_cores * math.ceil(n_bytes / (n_cores * _PARTITION_BYTES))
        group_cols = [] if self._group_widths is None else [GROUP_COLUMN]
        partitioned = _partition_by_similarity(
            vectors, group_cols, n_partitions, n_entries
        )
        blocks = pack_blocks(partitioned, _BLOCK_ENTRIES, n_terms).select(
            "documents", "topic_counts"
        )
        return blocks.rdd.mapPartitionsWithIndex(_blocks_to_records).partitionBy(
            n_partitions, int
        )

    def _answers(self) -> RDD[Record]:
        """Reduce partial sums by term and route the masses back to the contributing partitions."""
        sums = (
            self._state.union(self._starting_masses)
            if self._starting_masses
            else self._state
        )
        return (
            self._by_term(sums, _SUMS)
            .mapPartitions(_route_masses_to_partitions)
            .partitionBy(self._tasks, int)
        )

    def _by_term(self, records: RDD[Record], *kinds: int) -> RDD[tuple]:
        """Repartition the given record kinds by term, as ``(source partition, terms, masses)``."""
        n_reducers = self._tasks

        def split_by_reducer(record: Record) -> Iterator[tuple[int, tuple]]:
            part, (_, terms, masses) = record
            reducer_ids = terms % n_reducers
            bounds = lengths_to_offsets(np.bincount(reducer_ids))[1:-1]
            for reducer_id, rows in enumerate(
                np.split(np.argsort(reducer_ids, kind="stable"), bounds)
            ):
                if len(rows):
                    yield reducer_id, (part, terms[rows], masses[rows])

        return (
            _filter_by_kind(records, *kinds)
            .flatMap(split_by_reducer)
            .partitionBy(n_reducers, int)
            .values()
        )

    def _swept(self, reduced_masses: RDD[Record]) -> RDD[Record]:
        # A union of co-partitioned RDDs concatenates matching partitions without a shuffle.
        records = reduced_masses.context.union(
            [reduced_masses, self._state, self._documents]
        )
        return records.mapPartitions(
            partial(_sweep, rule=self._rule, totals=self._totals), True
        )

    def _summed_up(self, state: RDD[Record]) -> tuple[list[float], np.ndarray]:
        """Aggregate a pass's log-likelihoods and the smoothed topic totals for the next pass."""
        likelihoods = np.zeros(len(self.fits))
        totals = np.zeros(self._totals.shape)
        for _, (_, partial_likelihoods, groups, partial_totals) in _filter_by_kind(
            state, _SUMMARY
        ).collect():
            likelihoods += partial_likelihoods
            totals[groups] += partial_totals
        n_terms = (
            self._shape[0]
            if self._group_widths is None
            else self._group_widths[:, None]
        )
        return likelihoods.tolist(), self._rule.smoothed(totals, n_terms)

    def _term_rows(self) -> DataFrame:
        """Return ``(term_id, mass)`` for every term, with zeros for terms in no document."""
        (n_terms, width), spark = self._shape, self.vocabulary.sparkSession
        schema = StructType.fromDDL("term_id int, mass array<double>")
        arrow_schema = to_arrow_schema(schema)

        def merge_and_serialize(sums: Iterable[tuple]) -> Iterator[tuple[bytes, bytes]]:
            terms, masses, _ = _merge_term_sums(sums)
            yield terms.astype(np.int32).tobytes(), masses.tobytes()

        def deserialize_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for terms, masses in chain.from_iterable(
                zip(*batch.columns) for batch in batches
            ):
                term_ids = np.frombuffer(terms.as_py(), np.int32)
                mass = np.frombuffer(masses.as_py()).reshape(-1, width)
                yield to_record_batch({"term_id": term_ids, "mass": mass}, arrow_schema)

        serialized_rdd = self._by_term(self._state, _OWN, _SUMS).mapPartitions(
            merge_and_serialize
        )
        serialized_df = spark.createDataFrame(
            serialized_rdd, "terms binary, masses binary"
        )
        all_terms = spark.range(n_terms).selectExpr("int(id) AS term_id")
        masses_df = all_terms.join(
            serialized_df.mapInArrow(deserialize_batches, schema).hint("merge"),
            "term_id",
            "left",
        )
        return masses_df.withColumn(
            "mass", coalesce("mass", array_repeat(lit(0.0), width))
        )

    def _whole_blocks(self) -> DataFrame:
        blocks = self._state.union(self._documents).mapPartitions(_records_to_blocks)
        schema = "documents binary, topic_counts binary"
        return self.vocabulary.sparkSession.createDataFrame(blocks, schema)

    def _release(self) -> None:
        for rdd in (self._documents, self._state):
            if rdd is not None:
                rdd.unpersist()


def _partition_by_similarity(
    vectors: DataFrame, group_cols: list[str], n_partitions: int, n_entries: int
) -> DataFrame:
    """Range-partition documents to balance entry counts and keep each term in few partitions.

    The sort key is the group, the most frequent term (which tends to separate languages) and a
    MinHash of the terms (which near-duplicates share). Bounds come from a sample weighted by
    document length, because standard range partitioning would balance rows rather than entries.
    """
    min_hash = array_min(transform("indices", lambda term: xxhash64(term)))
    sort_key = array_compact(
        array(*group_cols, get("indices", 0), min_hash, xxhash64("doc_id"))
    )
    sample_rate = _SAMPLES_PER_PARTITION * n_partitions / max(n_entries, 1)
    sample_count = expr(
        f"int(size(indices) * {sample_rate!r}D + {uniform_sql('doc_id', n_partitions)})"
    )
    sampled_rows = (
        vectors.where(sample_count > 0).select(sort_key, sample_count).collect()
    )
    sample = sorted(key for key, count in sampled_rows for _ in range(count)) or [[0]]
    boundary_keys = [
        sample[len(sample) * part // n_partitions] for part in range(1, n_partitions)
    ]
    bounds = from_json(lit(json.dumps(boundary_keys)), "array<array<bigint>>")
    part = bind_once(
        sort_key, lambda key: size(F.filter(bounds, lambda bound: bound <= key))
    )
    return (
        vectors.withColumn("_part", part)
        .repartitionById(n_partitions, "_part")
        .drop("_part")
    )


def _filter_by_kind(records: RDD[Record], *kinds: int) -> RDD[Record]:
    return records.filter(lambda record: record[1][0] in kinds)


def _persist_records(records: RDD[Record]) -> RDD[Record]:
    records.checkpoint()
    records.count()
    return records


def _to_sum_records(masses_df: DataFrame, width: int) -> RDD[Record]:
    """Convert a ``(term_id, mass)`` table to ``_SUMS`` records keyed by ``_NO_PARTITION``."""

    def serialize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = batch["term_id"].to_numpy()
            masses = list_values(batch["mass"])
            yield pa.record_batch(
                {"terms": [terms.tobytes()], "masses": [masses.tobytes()]}
            )

    def to_record(row: Row) -> Record:
        masses = np.frombuffer(row.masses).reshape(-1, width)
        return _NO_PARTITION, (_SUMS, np.frombuffer(row.terms, np.int32), masses)

    typed_df = masses_df.select(
        col("term_id").cast("int"), col("mass").cast("array<double>")
    )
    return typed_df.mapInArrow(
        serialize_batches, "terms binary, masses binary"
    ).rdd.map(to_record)


def _blocks_to_records(part: int, blocks: Iterable[Row]) -> Iterator[Record]:
    for block_id, (serialized_docs, topic_counts) in enumerate(blocks):
        documents = documents_from_bytes(serialized_docs)
        length_order = np.argsort(list_lengths(documents["indices"]), kind="stable")
        documents = documents.take(length_order)
        encoded = documents["indices"].flatten().dictionary_encode()
        terms, slots = reindex_slots_by_frequency(
            encoded.dictionary.to_numpy(), encoded.indices.to_numpy()
        )
        offsets = lengths_to_offsets(list_lengths(documents["indices"]))
        other_columns = documents_to_bytes(documents.drop_columns("indices"))
        yield part, (_BLOCK, block_id, terms, slots, offsets, other_columns)
        counts = np.frombuffer(topic_counts).reshape(len(documents), -1)
        yield part, (_COUNTS, block_id, counts[length_order])


def _records_to_blocks(records: Iterable[Record]) -> Iterator[tuple[bytes, bytes]]:
    counts_by_block = {}
    for _, (kind, block_id, *values) in records:
        if kind == _COUNTS:
            (counts_by_block[block_id],) = values
        elif kind == _BLOCK:
            terms, slots, offsets, other_columns = values
            indices = build_list_array(offsets, terms[slots])
            documents = documents_from_bytes(other_columns).append_column(
                "indices", indices
            )
            yield documents_to_bytes(documents), counts_by_block.pop(block_id).tobytes()


def _init_partition_state(records: Iterable[Record], width: int) -> Iterator[Record]:
    """Yield a partition's topic counts, plus zero-valued sums that request its terms' masses."""
    terms = np.empty(0, np.int32)
    for part, (kind, *values) in records:
        if kind == _BLOCK:
            terms = np.union1d(terms, values[1])
        else:
            yield part, (kind, *values)
    if len(terms):
        yield part, (_SUMS, terms, np.zeros((len(terms), width), np.int8))


def _merge_term_sums(
    sums: Iterable[tuple],
) -> tuple[np.ndarray, np.ndarray, dict[int, np.ndarray]]:
    """Merge partial sums into distinct terms, total masses and row indices per source partition."""
    sums = sorted(sums, key=lambda partial_sum: partial_sum[0])
    if not sums:
        return np.empty(0, np.int32), np.empty(0), {}
    terms = np.unique(
        np.concatenate([partition_terms for _, partition_terms, _ in sums])
    )
    masses = np.zeros((len(terms), sums[0][2].shape[1]))
    rows_by_partition = {}
    for part, partition_terms, partial_masses in sums:
        rows_by_partition[part] = np.searchsorted(terms, partition_terms)
        masses[rows_by_partition[part]] += partial_masses
    rows_by_partition.pop(_NO_PARTITION, None)
    return terms, masses, rows_by_partition


def _route_masses_to_partitions(sums: Iterable[tuple]) -> Iterator[Record]:
    terms, masses, rows_by_partition = _merge_term_sums(sums)
    partition_counts = np.zeros(len(terms), int)
    for rows in rows_by_partition.values():
        partition_counts[rows] += 1
    for part, rows in rows_by_partition.items():
        for kind, selected in (
            (_OWN, rows[partition_counts[rows] == 1]),
            (_SHARED, rows[partition_counts[rows] > 1]),
        ):
            if len(selected):
                yield part, (kind, terms[selected], masses[selected])


def _sweep(
    records: Iterator[Record], rule: EmUpdateRule, totals: np.ndarray
) -> Iterator[Record]:
    """Yield a partition's next state. Masses and topic counts must precede the streamed blocks."""
    counts_by_block, mass_chunks = {}, []
    for part, first_block in records:
        kind, *values = first_block
        if kind == _BLOCK:
            break
        if kind == _COUNTS:
            counts_by_block[values[0]] = values[1]
        elif kind in (_OWN, _SHARED):
            mass_chunks.append((*values, np.full(len(values[0]), kind == _OWN)))
    if not mass_chunks:
        return
    terms, masses, is_exclusive = map(np.concatenate, zip(*mass_chunks))
    mass_chunks.clear()
    order = np.argsort(terms)
    sorted_terms = terms[order]
    new_masses = np.zeros(masses.shape)
    likelihoods = np.zeros(len(rule.topics))
    new_totals = np.zeros(totals.shape)
    for _, (_, block_id, block_terms, slots, offsets, other_columns) in chain(
        [(part, first_block)], records
    ):
        rows = order[np.searchsorted(sorted_terms, block_terms)]
        old_counts = counts_by_block.pop(block_id)
        columns = batch_to_columns(documents_from_bytes(other_columns))
        term_counts = (
            list_values(columns["counts"])
            if "counts" in columns
            else np.ones(len(slots))
        )
        groups = np.asarray(columns.get(GROUP_COLUMN, np.zeros(len(old_counts), int)))
        weights = rule.smoothed(masses[rows])
        bags = Bags(offsets, slots, term_counts.astype(float, copy=False), weights)
        new_counts, block_likelihoods, sums = update_sorted(
            rule, bags, old_counts, totals[groups]
        )
        likelihoods += block_likelihoods
        new_masses[rows] += sums
        np.add.at(new_totals, groups, new_counts)
        yield part, (_COUNTS, block_id, new_counts)
    yield part, (_OWN, terms[is_exclusive], new_masses[is_exclusive])
    yield part, (_SUMS, terms[~is_exclusive], new_masses[~is_exclusive])
    groups = np.flatnonzero(new_totals.any(axis=1))
    yield part, (_SUMMARY, likelihoods, groups, new_totals[groups])

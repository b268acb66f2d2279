"""Approximate nearest neighbour search by Euclidean distance, using multiprobe cross-polytope LSH.

The index is a table of vectors and their hash keys. It is partitioned by row rather than by bucket,
so vectors are neither shuffled nor duplicated per hash table, and skewed buckets are distributed
across all tasks. Queries are broadcast in blocks along with the buckets they probe. Each task ranks
the candidates in those buckets by exact distance and emits only its local top-k per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from topicloom.llm.additions import addition, read_full_table
from topicloom.llm.blocks import BroadcastFn, search_in_blocks
from topicloom.llm.cross_polytope import MAX_KEY_BITS, CrossPolytopeLsh
from topicloom.llm.vector_shards import (
    SHARD_BYTES,
    Shard,
    as_matrix,
    group_by_dimension,
    iter_shards,
)
from topicloom.operators.ordering import top_per_group
from topicloom.runtime.batches import (
    Columns,
    bounded_batches,
    batch_to_columns,
    list_lengths,
    build_list_array,
    lengths_to_offsets,
    output_schema,
    to_record_batch,
    spread,
)
from topicloom.runtime.limits import broadcast_bytes
from topicloom.runtime.storage import materialize
from topicloom.runtime.versions import VersionedFolder

_ROWS_PER_BUCKET = 4
_MIN_KEY_BITS = 8
_BUCKETS_PER_BATCH = 1 << 23
_VALUES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class TuningConfig:
    """Tuning parameters for a vector index.

    Attributes:
        recall: target fraction of the ``neighbours`` nearest vectors that a search should find. A
            value of 1 probes every bucket, making the search exact.
        neighbours: typical number of neighbours requested per query.
        n_tables: number of hash tables. More tables increase hashing cost but need fewer candidates
            for the same recall.
        sample: maximum number of vectors collected to centre the hashes. Their exact neighbours in
            the full index are then used to calibrate the probe threshold.
        seed: random seed for sampling and rotations.
    """

    recall: float = 0.98
    neighbours: int = 10
    n_tables: int = 32
    sample: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.recall <= 1
            or min(self.neighbours, self.n_tables, self.sample) < 1
        ):
            raise ValueError(
                "recall must be above 0 and at most 1, and all counts positive"
            )


@dataclass(frozen=True)
class VectorIndex:
    """A persisted LSH index over ``rows(vec_id, embedding, keys)``.

    Searches probe buckets with an affinity of at least ``least_affinity``.
    """

    rows: DataFrame
    hashes: CrossPolytopeLsh
    least_affinity: float

    @classmethod
    def build(
        cls, vectors: DataFrame, path: str, tuning: TuningConfig = TuningConfig()
    ) -> VectorIndex:
        """Build an index from ``vectors(vec_id, embedding)`` and publish it at ``path``.

        Rows are skipped if the id is null, or if the vector is null, empty, all zeros or contains a
        null or non-finite value. Duplicate rows are retained. Vectors may differ in dimension,
        other columns are ignored, and empty input produces an index that returns no results.
        """
        valid_df = filter_valid_vectors(vectors)
        sample_df = _sample_vectors(valid_df, tuning)
        lsh = _fit_lsh(sample_df.toArrow(), valid_df.count(), tuning)
        with VersionedFolder(vectors.sparkSession, path).publish() as version:
            version.write_table(_with_keys(valid_df, lsh))
            index = cls(version.table(), lsh, -math.inf)
            if tuning.recall < 1:
                index = replace(
                    index, least_affinity=index._affinity_needed(sample_df, tuning)
                )
            version.info["hashes"] = {**asdict(lsh), "centre": lsh.centre.tolist()}
            version.info["least_affinity"] = repr(index.least_affinity)
        return index

    @classmethod
    def extend(
        cls, vectors: DataFrame, path: str, tuning: TuningConfig = TuningConfig()
    ) -> VectorIndex:
        """Append vectors to the index at ``path``, reusing its hash functions.

        Column types must match the index, and existing rows are unchanged. A sample of the new
        vectors is queried against the full index. If it needs a lower probe threshold to reach
        ``tuning.recall``, that threshold applies to all searches. Rows are filtered as in
        :meth:`build`; a row with an existing id is appended, not upserted.
        """
        spark = vectors.sparkSession
        valid_df = filter_valid_vectors(vectors)
        folder = VersionedFolder(spark, path)
        index = cls.load(spark, path)
        if valid_df.dtypes != (index_dtypes := index.rows.drop("keys").dtypes):
            raise ValueError(f"the index holds {index_dtypes}, not {valid_df.dtypes}")
        sample_df = _sample_vectors(valid_df, tuning)
        min_affinity = -math.inf
        if sample_df.isEmpty():
            return index
        with addition(folder) as version:
            version.write_table(_with_keys(valid_df, index.hashes))
            index = replace(index, rows=read_full_table(folder, version))
            if tuning.recall < 1:
                min_affinity = min(
                    index.least_affinity, index._affinity_needed(sample_df, tuning)
                )
            version.info["least_affinity"] = repr(min_affinity)
        return replace(index, least_affinity=min_affinity)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VectorIndex:
        folder = VersionedFolder(spark, path)
        version = folder.current()
        lsh_params = version.info["hashes"]
        lsh = CrossPolytopeLsh(
            **{**lsh_params, "centre": np.array(lsh_params["centre"])}
        )
        return cls(
            read_full_table(folder, version), lsh, float(version.info["least_affinity"])
        )

    def search(self, queries: DataFrame, count: int = 10) -> DataFrame:
        """Find the approximate nearest neighbours of ``queries(vec_id, embedding)``.

        Returns ``(query_id, rank, vec_id, score)``, where ``score`` is the double-precision
        Euclidean distance and ties are broken by ascending id. Each query is compared with vectors
        of the same dimension, excluding its own id. If its buckets contain fewer than ``count``
        candidates, it falls back to a full scan. Invalid queries (see :meth:`build`) return no
        rows, and identical queries are deduplicated.
        """
        if count < 1:
            raise ValueError("count must be at least 1")
        query_df = _assign_query_ids(queries)
        result_df = self._nearest(query_df, count, self.least_affinity)
        fallback_df = materialize(
            query_df.join(result_df.where(col("rank") == count), "query", "anti")
        )
        if self.least_affinity > -math.inf and not fallback_df.isEmpty():
            result_df = result_df.join(fallback_df, "query", "anti").unionByName(
                self._nearest(fallback_df, count)
            )
        return result_df.select("query_id", "rank", "vec_id", "score")

    def recall(self, queries: DataFrame, count: int = 10) -> float:
        """Compute search recall for the queries against brute-force ground truth."""
        ground_truth_df = self._nearest(_assign_query_ids(queries), count).select(
            "query_id", "vec_id"
        )
        missed_df = ground_truth_df.exceptAll(
            self.search(queries, count).select(*ground_truth_df.columns)
        )
        return 1 - missed_df.count() / max(ground_truth_df.count(), 1)

    def _affinity_needed(self, sample_df: DataFrame, tuning: TuningConfig) -> float:
        """Return the affinity threshold that achieves the target recall on the sample."""
        query_df = _assign_query_ids(sample_df)
        ground_truth_df = self._nearest(
            query_df, tuning.neighbours, also=["keys"]
        ).select("query", "keys")
        pairs = ground_truth_df.join(query_df, "query").toArrow()
        max_affinities = [np.empty(0)]
        for rows in group_by_dimension(pairs):
            vectors = as_matrix(rows["embedding"])
            keys = as_matrix(rows["keys"])
            max_affinities.append(self.hashes.affinities(vectors, keys).max(axis=1))
        affinities = np.sort(np.concatenate(max_affinities))
        return (
            float(affinities[int((1 - tuning.recall) * len(affinities))])
            if len(pairs)
            else -math.inf
        )

    def _nearest(
        self,
        query_df: DataFrame,
        count: int,
        min_affinity: float = -math.inf,
        also: Sequence[str] = (),
    ) -> DataFrame:
        """Return ranked neighbours per ``query`` id, including the index columns in ``also``."""
        if min_affinity > -math.inf:
            query_df = _with_probes(spread(query_df), self.hashes, min_affinity)
        search_fn = partial(self._search_block, count=count, also=also)
        return search_in_blocks(
            query_df, broadcast_bytes(query_df.sparkSession) // 2, search_fn
        )

    def _search_block(
        self, queries: pa.Table, broadcast: BroadcastFn, count: int, also: Sequence[str]
    ) -> DataFrame:
        broadcast_queries = broadcast(queries)
        key_bits = self.hashes.key_bits
        projected_df = self.rows.selectExpr("vec_id AS query_id", "vec_id", *also)
        schema = output_schema(projected_df, "query bigint, score double")
        arrow_schema = to_arrow_schema(schema)

        def search_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            dims = list_lengths(broadcast_queries.value["embedding"])
            for shard in iter_shards(batches, key_bits):
                for query_batch in broadcast_queries.value.filter(
                    dims == shard.vectors.shape[1]
                ).to_batches():
                    yield to_record_batch(
                        _nearest_in_shard(shard, query_batch, count), arrow_schema
                    )

        candidates_df = self.rows.mapInArrow(search_partition, schema)
        return top_per_group(candidates_df, ["query"], ["score", "vec_id"], count)


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``(vec_id, embedding)`` for rows with a non-null id and a finite, non-zero vector."""
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
    return vectors.select("vec_id", "embedding").where(is_valid)


def _sample_vectors(valid_df: DataFrame, tuning: TuningConfig) -> DataFrame:
    sample_df = valid_df.orderBy(xxhash64("vec_id", lit(tuning.seed))).limit(
        tuning.sample
    )
    return materialize(sample_df.distinct())


def _assign_query_ids(queries: DataFrame) -> DataFrame:
    distinct_df = filter_valid_vectors(queries).distinct()
    return materialize(distinct_df.withColumn("query", monotonically_increasing_id()))


def _fit_lsh(sample: pa.Table, n_rows: int, tuning: TuningConfig) -> CrossPolytopeLsh:
    """Fit LSH to the sample's most common dimension, targeting a few rows per bucket per shard."""
    largest_group = max(group_by_dimension(sample), key=len, default=None)
    vectors = (
        np.zeros((1, 1))
        if largest_group is None
        else as_matrix(largest_group["embedding"])
    )
    rows_per_shard = min(n_rows, SHARD_BYTES // vectors[0].nbytes)
    target_bits = (rows_per_shard // _ROWS_PER_BUCKET).bit_length()
    key_bits = min(max(target_bits, _MIN_KEY_BITS), MAX_KEY_BITS)
    # Deduplicate so that repeated vectors do not bias the centre.
    return CrossPolytopeLsh.around(
        np.unique(vectors, axis=0), tuning.n_tables, key_bits, tuning.seed
    )


def _with_keys(vectors: DataFrame, lsh: CrossPolytopeLsh) -> DataFrame:
    schema = output_schema(vectors, "keys array<int>")
    arrow_schema = to_arrow_schema(schema)

    def add_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "embedding", _VALUES_PER_BATCH):
            for rows in group_by_dimension(batch):
                keys = lsh.keys(as_matrix(rows["embedding"]))
                yield to_record_batch(
                    {**batch_to_columns(rows), "keys": keys}, arrow_schema
                )

    return vectors.mapInArrow(add_keys, schema)


def _with_probes(
    queries: DataFrame, lsh: CrossPolytopeLsh, min_affinity: float
) -> DataFrame:
    schema = output_schema(queries, "probes array<int>")
    arrow_schema = to_arrow_schema(schema)
    chunk_size = max(1, _BUCKETS_PER_BATCH // (lsh.n_tables << lsh.key_bits))

    def add_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), chunk_size):
                for rows in group_by_dimension(batch.slice(offset, chunk_size)):
                    counts, buckets = lsh.probes(
                        as_matrix(rows["embedding"]), min_affinity
                    )
                    probes = build_list_array(lengths_to_offsets(counts), buckets)
                    yield to_record_batch(
                        {**batch_to_columns(rows), "probes": probes}, arrow_schema
                    )

    return queries.mapInArrow(add_probes, schema)


def _nearest_in_shard(shard: Shard, queries: pa.RecordBatch, count: int) -> Columns:
    """Return each query's nearest neighbours in the shard. Without ``probes``, scan all rows."""
    probes = batch_to_columns(queries).get("probes")
    all_rows = np.arange(len(shard.ids))
    query_ids = queries["vec_id"].to_pylist()
    results = []
    for i, vector in enumerate(as_matrix(queries["embedding"])):
        rows = (
            all_rows if probes is None else shard.members(probes[i].values.to_numpy())
        )
        results.append(
            shard.nearest(vector, rows[shard.ids[rows] != query_ids[i]], count)
        )
    query_indices = np.repeat(
        np.arange(len(results)), [len(rows) for rows, _ in results]
    )
    rows, distances = map(np.concatenate, zip(*results))
    return {
        "query": queries["query"].take(query_indices),
        "query_id": queries["vec_id"].take(query_indices),
        "vec_id": shard.ids[rows],
        "keys": shard.keys[rows],
        "score": distances,
    }

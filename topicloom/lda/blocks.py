"""Serialization of documents into blocks for caching between iterations.

A block is one row holding on the order of a thousand documents as Arrow IPC bytes. Spark copies
each block as a whole to and from a task's NumPy code, instead of converting every vector entry.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicloom.lda.bags import TAIL_ROWS
from topicloom.runtime.batches import (
    bounded_batches,
    batch_to_columns,
    list_values,
    to_record_batch,
)

# A block is keyed by its first document's ID; ``indices`` lists its term IDs in the matrix's tail.
# ``documents`` is immutable, and ``topic_counts`` is stored separately as a serialized matrix.
BLOCK_SCHEMA = "block bigint, indices array<int>, documents binary, topic_counts binary"


def pack_blocks(vectors: DataFrame, block_size: int, head_size: int) -> DataFrame:
    """Pack vectors into blocks of about ``block_size`` entries, without a shuffle.

    Term IDs at or above ``head_size`` are recorded as the block's tail terms.
    """
    schema = StructType.fromDDL(BLOCK_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "indices", block_size):
            term_ids = list_values(batch["indices"])
            documents = documents_to_bytes(batch.drop_columns("topic_counts"))
            block = {
                "block": batch["doc_id"][:1],
                "indices": np.unique(term_ids[term_ids >= head_size])[None, :],
                "documents": pa.array([documents], pa.binary()),
                "topic_counts": counts_to_bytes(list_values(batch["topic_counts"])),
            }
            yield to_record_batch(block, arrow_schema)

    return vectors.mapInArrow(pack_batches, schema)


def unpack_blocks(blocks: DataFrame, schema: StructType) -> DataFrame:
    """Deserialize blocks into one row per document, with the columns in ``schema``."""
    arrow_schema = to_arrow_schema(schema)

    def unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, documents, topic_counts in iter_blocks(batches):
            columns = {**batch_to_columns(documents), "topic_counts": topic_counts}
            yield to_record_batch(columns, arrow_schema)

    return blocks.selectExpr("documents", "topic_counts").mapInArrow(
        unpack_batches, schema
    )


def iter_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch, np.ndarray]]:
    """Yield each block's row, documents and topic counts, skipping rows with null ``documents``."""
    for batch in batches:
        for row_index, payload in enumerate(batch["documents"]):
            if payload.is_valid:
                documents = documents_from_bytes(payload.as_buffer())
                topic_counts = np.frombuffer(
                    batch["topic_counts"][row_index].as_buffer()
                )
                yield batch.slice(row_index, 1), documents, topic_counts.reshape(
                    len(documents), -1
                )


class PinnedBlocks:
    """Document blocks cached in fixed partitions, for a term matrix with a non-broadcast tail.

    The mapping of blocks to tail terms is also cached, partitioned by term. Each iteration then
    shuffles only masses and topic counts; the documents are never shuffled or persisted again.
    """

    def __init__(self, blocks: DataFrame, num_partitions: int):
        # Spark would not treat a single partition as hash-partitioned by block.
        self._tasks = max(2, num_partitions)
        partitioned_blocks = blocks.select("block", "documents").repartition(
            self._tasks, "block"
        )
        block_terms = blocks.selectExpr(
            "block", "explode(indices) AS term_id"
        ).repartition("term_id")
        self.documents = partitioned_blocks.sortWithinPartitions("block").persist()
        self._routes = block_terms.sortWithinPartitions("term_id").persist()
        # The planner only uses a cached DataFrame's partitioning once it is materialized.
        for cached_df in (self.documents, self._routes):
            cached_df.count()

    def with_counts(self, topic_counts: DataFrame) -> DataFrame:
        return self.documents.join(
            topic_counts.select("block", "topic_counts"), "block", "left"
        )

    def tail_rows(self, tail: DataFrame) -> DataFrame:
        """Group tail rows by block. A term appears at most once per block, avoiding join skew."""
        rows_agg = collect_list(struct("term_id", "mass")).alias(TAIL_ROWS)
        joined_df = self._routes.join(tail, "term_id").repartition(self._tasks, "block")
        return joined_df.groupBy("block").agg(rows_agg)

    def release(self) -> None:
        for cached_df in (self.documents, self._routes):
            cached_df.unpersist()


def counts_to_bytes(topic_counts: np.ndarray) -> pa.Array:
    return pa.array(
        [topic_counts.astype(np.float64, copy=False).tobytes()], pa.binary()
    )


def documents_to_bytes(documents: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, documents.schema) as writer:
        writer.write_batch(documents)
    return sink.getvalue().to_pybytes()


def documents_from_bytes(payload: bytes | pa.Buffer) -> pa.RecordBatch:
    return pa.ipc.open_stream(payload).read_next_batch()

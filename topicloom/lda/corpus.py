"""Document vectors and their vocabulary, materialized for iterative training."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    posexplode,
    size,
    spark_partition_id,
    transform,
    when,
)

from topicloom.operators.analysis import Analyzer
from topicloom.operators.vocabulary import (
    TOP_TERMS_DROPPED,
    build_vocabulary,
    vectorize,
)
from topicloom.runtime.storage import materialize

# In each pass, every task reads the topic matrix and emits partial sums of the same size. Use few
# tasks per core, each with enough document-term pairs to amortize that but few enough to cache.
_TASKS_PER_CORE = 2
_MIN_TASK_ENTRIES = 200_000
_MAX_TASK_ENTRIES = 200_000_000


@dataclass(frozen=True)
class Corpus:
    """A vectorized training corpus.

    Attributes:
        vectors: ``doc_id``, ascending ``indices`` and, unless every count is 1, ``counts``.
        vocabulary: ``(term_id, term, n)``, where ``n`` is the term's count over the corpus.
        width: the vocabulary size.
        n_entries: the number of stored vector entries, including zeros for a dense matrix.
        analyzer: the analyzer used for tokenization, if the corpus was built from raw text.
    """

    vectors: DataFrame
    vocabulary: DataFrame
    width: int
    n_entries: int
    analyzer: Analyzer | None = None

    @classmethod
    def from_tokens(
        cls,
        documents: DataFrame,
        drop_top: int = TOP_TERMS_DROPPED,
        max_terms: int | None = None,
        binary: bool = True,
    ) -> Corpus:
        """Build a vocabulary and vectorize ``(doc_id, tokens)`` rows. Scans the input twice."""
        vocabulary = build_vocabulary(documents, drop_top, max_terms, binary)
        vocab_size = require_nonempty_vocabulary(vocabulary)
        vectors, n_entries = store_vectors(vectorize(documents, vocabulary, binary))
        return cls(vectors, vocabulary, vocab_size, n_entries)

    @classmethod
    def from_dense(cls, dense_df: DataFrame) -> Corpus:
        """Build a corpus from equal-length ``(doc_id, counts)`` rows, using indices as terms."""
        cells = dense_df.select(posexplode("counts").alias("term_id", "count"))
        term_stats = materialize(
            cells.groupBy("term_id").agg(
                F.sum("count").alias("n"), F.count("*").alias("cells")
            )
        )
        vocab_size, n_cells, max_count = term_stats.agg(
            F.count("*"), F.sum("cells"), F.max("n")
        ).first()
        if not max_count:
            raise ValueError("the corpus is empty: the matrix holds no positive count")
        positions = transform(
            "counts", lambda count, position: when(count > 0, position)
        )
        sparse_df = dense_df.withColumns(
            {
                "indices": array_compact(positions),
                "counts": F.filter("counts", lambda count: count > 0),
            }
        )
        vocabulary = term_stats.select(
            "term_id", col("term_id").cast("string").alias("term"), "n"
        )
        return cls(store_vectors(sparse_df)[0], vocabulary, vocab_size, n_cells)


def require_nonempty_vocabulary(vocabulary: DataFrame) -> int:
    """Return the vocabulary size, raising ``ValueError`` if it is empty."""
    vocab_size = vocabulary.count()
    if not vocab_size:
        raise ValueError("the corpus is empty: no term is left for the vocabulary")
    return vocab_size


def store_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and partition the vectors for training, and return them with the entry count."""
    materialized = materialize(vectors)
    partition_sizes = materialized.groupBy(spark_partition_id()).agg(
        F.sum(size("indices")).alias("n")
    )
    n_entries, max_size = partition_sizes.selectExpr(
        "coalesce(sum(n), 0)", "coalesce(max(n), 0)"
    ).first()
    balanced_size = n_entries / (
        _TASKS_PER_CORE * vectors.sparkSession.sparkContext.defaultParallelism
    )
    target_size = min(max(balanced_size, _MIN_TASK_ENTRIES), _MAX_TASK_ENTRIES)
    n_partitions = max(1, math.ceil(n_entries / target_size))
    if max_size > 2 * _TASKS_PER_CORE * target_size:
        return materialize(materialized.repartition(n_partitions, "doc_id")), n_entries
    return materialized.coalesce(n_partitions), n_entries

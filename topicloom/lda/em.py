"""Expectation-maximisation as a sequence of passes over cached document vectors.

The state is the term matrix and a ``topic_counts`` array per document. Each pass updates both:
documents are rewritten within their partitions, and each task emits partial sums by term. Unlike
Spark's built-in LDA estimator, this supports warm starts, can be stopped and resumed, and exposes
per-document topic counts.

The matrix goes through the driver in every pass, which is fastest for small fits. Larger fits apply
the same update rule through :mod:`topicloom.lda.exchange`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, concat, size
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicloom.functions.arrays import array_from_template, array_sum
from topicloom.functions.seeding import uniform_sql
from topicloom.lda.bags import BagReader, Bags
from topicloom.lda.blocks import (
    BLOCK_SCHEMA,
    PinnedBlocks,
    counts_to_bytes,
    iter_blocks,
    pack_blocks,
    unpack_blocks,
)
from topicloom.lda.corpus import Corpus
from topicloom.lda.matrix import TermMatrix
from topicloom.lda.model import TopicModel
from topicloom.lda.settings import EM, LdaSettings
from topicloom.lda.sums import PARTIAL_SUMS_SCHEMA, TermSums, add_up, pack_sums
from topicloom.lda.updates import normalize_rows
from topicloom.operators.analysis import Analyzer
from topicloom.runtime.batches import (
    batch_to_columns,
    list_values,
    lengths_to_offsets,
    to_record_batch,
)
from topicloom.runtime.storage import truncate_plan, materialize

GROUP_COLUMN = "_group"

_LIKELIHOODS_SCHEMA = "log_likelihoods array<double>"


class EmUpdateRule:
    """The EM update for a batch of documents, with all fits' topics concatenated column-wise."""

    def __init__(self, fits: Sequence[LdaSettings]):
        offsets = lengths_to_offsets([fit.k for fit in fits]).tolist()
        self.topics = [slice(start, stop) for start, stop in zip(offsets, offsets[1:])]
        self._doc_smoothing = np.concatenate([fit.alpha for fit in fits]) - 1
        self._term_smoothing = np.concatenate([[fit.beta] * fit.k for fit in fits]) - 1

    def smoothed(self, mass: np.ndarray, n_terms: np.ndarray | int = 1) -> np.ndarray:
        """Add the prior's pseudo-counts to per-term masses, or to totals over ``n_terms`` terms."""
        return mass + n_terms * self._term_smoothing

    def document_weights(
        self, topic_counts: np.ndarray, totals: np.ndarray
    ) -> np.ndarray:
        """Return each fit's document-topic probabilities divided by the smoothed ``totals``."""
        counts = topic_counts + self._doc_smoothing
        return (
            np.hstack([normalize_rows(counts[:, topics]) for topics in self.topics])
            / totals
        )

    def update(
        self, bags: Bags, topic_counts: np.ndarray, totals: np.ndarray, sums: TermSums
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return new topic counts and per-fit log-likelihoods; accumulate new masses in ``sums``.

        ``bags`` holds smoothed masses. ``totals`` holds smoothed topic totals, a row per document.
        """
        new_counts = np.zeros(topic_counts.shape)
        likelihoods = np.zeros(len(self.topics))
        weights = self.document_weights(topic_counts, totals)
        for fit_index, topics in enumerate(self.topics):
            for stack in bags.columns(topics).stacks():
                doc_weights = weights[stack.documents, topics]
                probabilities = stack.norms(doc_weights)
                likelihoods[fit_index] += (stack.counts * np.log(probabilities)).sum()
                new_counts[stack.documents, topics] = stack.topic_counts(
                    doc_weights, probabilities
                )
                sums.add(bags, stack, doc_weights, probabilities, topics.start)
        return new_counts, likelihoods


class EmRun:
    """An EM training run for one or more fits on the same documents.

    Fits are concatenated along the columns of the matrix and the topic counts, so they share each
    pass over the corpus. If ``group_widths`` is given, the ``_group`` column indexes separate
    corpora with disjoint vocabularies of those sizes, and each corpus gets its own model.

    Use as a context manager to unpersist the cached state on exit.
    """

    starting_matrix = TermMatrix.from_table

    def __init__(
        self,
        fits: Sequence[LdaSettings],
        vocabulary: DataFrame,
        matrix: TermMatrix,
        vectors: DataFrame,
        iteration: int = 0,
        group_widths: np.ndarray | None = None,
        analyzer: Analyzer | None = None,
    ):
        for fit in fits:
            fit.require(EM, "expectation-maximisation")
        if "topic_counts" not in vectors.columns:
            vectors = _init_uniform_topic_counts(vectors, fits)
        self.fits = tuple(fits)
        self.vocabulary = vocabulary
        self.matrix = matrix
        self.iteration = iteration
        self.analyzer = analyzer
        self._rule = EmUpdateRule(fits)
        self._group_widths = group_widths
        self._swept_schema = StructType.fromDDL(
            f"{BLOCK_SCHEMA}, {_LIKELIHOODS_SCHEMA}, {PARTIAL_SUMS_SCHEMA}"
        )
        self._cached: DataFrame | None = None
        self._pinned: PinnedBlocks | None = None
        self.continue_from(vectors)

    @classmethod
    def from_random(cls, corpus: Corpus, fits: Sequence[LdaSettings]) -> EmRun:
        """Initialize a run by randomly distributing each term's count across topics.

        Sampling per term breaks topic symmetry at any corpus size, whereas per-document or
        per-entry samples would average out.
        """
        mass_exprs = [
            f"-n / {fit.k} * ln({uniform_sql('term_id', fit.seed, topic)})"
            for fit in fits
            for topic in range(fit.k)
        ]
        initial_masses = corpus.vocabulary.withColumn(
            "mass", array_from_template("{}", mass_exprs)
        )
        matrix = cls.starting_matrix(initial_masses, corpus.width, len(mass_exprs))
        return cls(
            fits, corpus.vocabulary, matrix, corpus.vectors, analyzer=corpus.analyzer
        )

    def __enter__(self) -> EmRun:
        return self

    def __exit__(self, *_: object) -> None:
        self._release()

    @property
    def checkpoint_due(self) -> bool:
        return self.iteration % self.fits[0].checkpoint_interval == 0

    def documents(self, *columns: str) -> DataFrame:
        """Return non-empty documents with current ``topic_counts``, or only the given columns."""
        fields = [
            field
            for field in self._document_schema
            if not columns or field.name in columns
        ]
        return unpack_blocks(self._whole_blocks(), StructType(fields))

    def step(self) -> None:
        """Run one iteration.

        A lost partition is recomputed from the last checkpoint using the matrices broadcast since.
        If the matrix has a tail, a checkpoint contains only the topic counts and the tail masses.
        """
        if self.checkpoint_due:
            self.checkpoint()
        reader = self.matrix.reader(self._rule.smoothed)
        sweep_df = self._sweep(reader).persist()
        try:
            self.matrix = add_up(sweep_df, self._tasks, self.matrix)
        finally:
            self._cache_only(sweep_df)
            reader.head.unpersist()
        self._blocks = sweep_df.selectExpr("block", "documents", "topic_counts")
        if self._pinned:
            self._blocks = truncate_plan(self._blocks.where("block IS NOT NULL"))
        self.iteration += 1

    def checkpoint(self) -> None:
        """Write the cached state to the shared folder and unpersist it."""
        if self._cached is not None:
            self._blocks = materialize(self._blocks.where("block IS NOT NULL"))
            self.matrix = self.matrix.stored()
            self._cache_only(None)

    def continue_from(self, snapshot_df: DataFrame) -> None:
        """Replace the cached state with a materialized snapshot of :meth:`documents`."""
        self._document_schema = snapshot_df.schema.toNullable()
        self._tasks = snapshot_df.rdd.getNumPartitions()
        if self._cached is not None:
            self.matrix = self.matrix.stored()
        self._release()
        self._blocks = pack_blocks(
            snapshot_df, self.matrix.entries_at_a_time, len(self.matrix.head)
        )
        if self.matrix.tail is not None:
            self._blocks = materialize(self._blocks)
            self._pinned = PinnedBlocks(self._blocks, self._tasks)

    def log_likelihoods(self) -> list[float]:
        """Compute each fit's current log-likelihood. This requires an extra pass."""
        return self._summed_likelihoods(
            self._sweep(self.matrix.reader(self._rule.smoothed))
        )

    def log_likelihoods_before_step(self) -> list[float]:
        """Return the log-likelihoods that the last step computed for its input state."""
        return self._summed_likelihoods(self._cached)

    def models(self) -> list[TopicModel]:
        """Build a full model for each fit from the current state."""
        models = []
        for fit, topics in zip(self.fits, self._rule.topics):
            matrix = self.matrix.columns(topics).with_head()
            fit_counts = F.slice("topic_counts", topics.start + 1, fit.k)
            documents = self.documents().withColumn("topic_counts", fit_counts)
            model = TopicModel(
                fit, matrix.with_mass(self.vocabulary), matrix, self.iteration
            )
            models.append(replace(model, documents=documents, analyzer=self.analyzer))
        return models

    def _sweep(self, reader: BagReader) -> DataFrame:
        """Return blocks with updated topic counts and log-likelihoods, plus partial-sum rows."""
        schema = to_arrow_schema(self._swept_schema)
        rule, totals = self._rule, self._smoothed_totals()
        passthrough_cols = ["block"] if self._pinned else ["block", "documents"]

        def update_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = TermSums(reader.head.value)
            for block, documents, old_counts in iter_blocks(batches):
                bags = reader.read(documents, block)
                groups = np.asarray(
                    batch_to_columns(documents).get(
                        GROUP_COLUMN, np.zeros(len(old_counts), int)
                    )
                )
                new_counts, likelihoods = rule.update(
                    bags, old_counts, totals[groups], sums
                )
                updates = {
                    "topic_counts": counts_to_bytes(new_counts),
                    "log_likelihoods": likelihoods[None],
                }
                yield to_record_batch(
                    {**batch_to_columns(block.select(passthrough_cols)), **updates},
                    schema,
                )
                yield to_record_batch(sums.take_tail(bags), schema)
            yield to_record_batch(pack_sums(sums.finish()), schema)

        blocks = self._whole_blocks()
        if self._pinned:
            blocks = blocks.join(
                self._pinned.tail_rows(self.matrix.tail), "block", "left"
            )
        return blocks.mapInArrow(update_partition, self._swept_schema)

    def _whole_blocks(self) -> DataFrame:
        return self._pinned.with_counts(self._blocks) if self._pinned else self._blocks

    def _smoothed_totals(self, documents: DataFrame | None = None) -> np.ndarray:
        """Return smoothed topic masses summed over each group's terms, one row per group."""
        if self._group_widths is None:
            return self._rule.smoothed(self.matrix.totals[None, :], self.matrix.size)
        sums = array_from_template(
            "sum(topic_counts[{}])", range(self.matrix.width)
        ).alias("totals")
        if documents is None:
            documents = self.documents(GROUP_COLUMN, "topic_counts")
        group_totals = (
            documents.groupBy(GROUP_COLUMN).agg(sums).toArrow().sort_by(GROUP_COLUMN)
        )
        totals = list_values(group_totals["totals"]).reshape(-1, self.matrix.width)
        return self._rule.smoothed(totals, self._group_widths[:, None])

    def _summed_likelihoods(self, sweep_df: DataFrame) -> list[float]:
        sums = array_from_template(
            "coalesce(sum(log_likelihoods[{}]), 0)", range(len(self.fits))
        )
        return sweep_df.agg(sums).first()[0]

    def _cache_only(self, sweep_df: DataFrame | None) -> None:
        if self._cached is not None:
            self._cached.unpersist()
        self._cached = sweep_df

    def _release(self) -> None:
        self._cache_only(None)
        if self._pinned:
            self._pinned.release()


def _init_uniform_topic_counts(
    vectors: DataFrame, fits: Sequence[LdaSettings]
) -> DataFrame:
    """Drop empty documents and split each document's length evenly across each fit's topics."""
    doc_length = (
        array_sum(col("counts")) if "counts" in vectors.columns else size("indices")
    )
    uniform_counts = concat(*(array_repeat(doc_length / fit.k, fit.k) for fit in fits))
    return vectors.where("size(indices) > 0").withColumn("topic_counts", uniform_counts)

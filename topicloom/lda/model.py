"""The fitted topic model and the document pass shared by all scoring functions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, desc, lit, try_divide

from topicloom.functions.arrays import array_from_template
from topicloom.lda.bags import TAIL_ROWS, Bags, PaddedBatch, WeightFn
from topicloom.lda.matrix import TermMatrix, masses_by_id
from topicloom.lda.settings import LdaSettings
from topicloom.operators.analysis import Analyzer
from topicloom.operators.lookup import find_terms
from topicloom.operators.ordering import top_per_group
from topicloom.operators.terms import DOC_KEY
from topicloom.operators.topics import term_masses
from topicloom.operators.vocabulary import vectorize
from topicloom.runtime.batches import Columns, derive_columns, build_list_array
from topicloom.runtime.limits import broadcast_bytes, collect_if_small
from topicloom.runtime.storage import materialize


class ModelError(ValueError):
    """Raised when a model is missing, incomplete or inconsistent."""


@dataclass(frozen=True, eq=False)
class TopicModel:
    """An immutable fitted model. Training and updates return new instances.

    Attributes:
        settings: the training settings.
        terms: ``(term_id, term, mass)``, with each term's unnormalised weight by topic.
        matrix: the same masses, laid out for use in executor tasks.
        iterations_run: the number of iterations or mini-batch updates applied.
        notes: metadata saved with the model, such as its training likelihood.
        documents: for a full model, the training vectors with their ``topic_counts``.
        words: the terms sorted by id, if they were collected along with the matrix.
        analyzer: for a model trained on raw text, the analyzer used to tokenize it.
    """

    settings: LdaSettings
    terms: DataFrame
    matrix: TermMatrix
    iterations_run: int
    notes: Mapping[str, Any] = field(default_factory=dict)
    documents: DataFrame | None = None
    words: pa.ChunkedArray | None = None
    analyzer: Analyzer | None = None

    @classmethod
    def from_terms(cls, settings: LdaSettings, terms: DataFrame) -> TopicModel:
        """Build a model from ``(term_id, term, mass)`` rows, validated against the settings."""
        size, n_bytes = _validate_and_measure_terms(terms, settings.k)
        if n_bytes <= broadcast_bytes(terms.sparkSession):
            collected = (
                terms.selectExpr("term_id", "term", "mass").toArrow().sort_by("term_id")
            )
            n_distinct = [
                len(collected[column].unique()) for column in ("term_id", "term")
            ]
            matrix = TermMatrix(
                terms.sparkSession, size, masses_by_id(collected, settings.k)
            )
            words = collected["term"]
        else:
            n_distinct = terms.agg(
                count_distinct("term_id"), count_distinct("term")
            ).first()
            matrix = TermMatrix.headless(terms, size, settings.k).with_head()
            words = None
        if min(n_distinct) < size:
            raise ModelError("unusable model: a term or a term id is repeated")
        return cls(settings, terms, matrix, settings.iterations, words=words)

    @property
    def vocabulary(self) -> DataFrame:
        return self.terms.select("term_id", "term")

    def cells(self) -> DataFrame:
        """Return one row per term and ``topic``, with ``mass``, ``weight`` and model settings."""
        settings, topic = self.settings, col("topic")
        topic_mass = array_from_template("{!r}D", self.matrix.totals.tolist())[topic]
        return term_masses(self.terms).withColumns(
            {
                "weight": try_divide("mass", topic_mass),
                "optimizer": lit(settings.optimizer),
                "k": lit(settings.k),
                "alpha": array_from_template("{!r}D", settings.alpha)[topic],
                "beta": lit(settings.beta),
            }
        )

    def top_terms(self, count: int) -> DataFrame:
        """Return ``(topic, rank, term, weight)`` for each topic's top terms, in a single scan."""
        ranked_terms = top_per_group(
            self.cells(), ["topic"], [desc("mass"), "term_id"], count
        )
        return ranked_terms.select("topic", "rank", "term", "weight")

    def score(
        self,
        documents: DataFrame,
        weigh: WeightFn,
        score_fn: Callable[[PaddedBatch], Columns],
        score_schema: str,
        key: Sequence[str] = DOC_KEY,
    ) -> DataFrame:
        """Replace each document's terms with ``n_known`` and the columns from ``score_fn``.

        ``score_schema`` is the DDL schema of those columns. Documents contain either ``tokens``,
        where each distinct known token counts once, or a vector over the model's vocabulary.
        ``key`` must be unique. Other columns pass through. No shuffle is needed if the model fits
        within the broadcast limit.
        """
        return self.score_bags(
            documents,
            weigh,
            lambda bags: bags.per_document(score_fn),
            score_schema,
            key,
        )

    def score_bags(
        self,
        documents: DataFrame,
        weigh: WeightFn,
        score_fn: Callable[[Bags], Columns],
        score_schema: str,
        key: Sequence[str] = DOC_KEY,
    ) -> DataFrame:
        """Like :meth:`score`, but ``score_fn`` receives each whole batch as :class:`Bags`."""
        input_col = "indices" if "indices" in documents.columns else "tokens"
        broadcast_words = self._shared_words if input_col == "tokens" else None
        if input_col == "tokens" and broadcast_words is None:
            return self._score_by_joins(documents, weigh, score_fn, score_schema, key)
        reader = self.matrix.reader(weigh)

        def score_batch(batch: pa.RecordBatch) -> Columns:
            if broadcast_words is not None:
                offsets, term_ids, _ = find_terms(
                    batch["tokens"], broadcast_words.value
                )
                batch = pa.record_batch(
                    {"indices": build_list_array(offsets, term_ids)}
                )
            bags = reader.read(batch)
            return {"n_known": np.diff(bags.offsets), **score_fn(bags)}

        return derive_columns(
            self.matrix.attach(documents, key),
            score_batch,
            f"n_known int, {score_schema}",
            dropped=[input_col, "counts", TAIL_ROWS],
            sized_by=input_col,
            budget=max(self.matrix.entries_at_a_time, 2 * len(self.matrix.head)),
        )

    def _score_by_joins(
        self,
        documents: DataFrame,
        weigh: WeightFn,
        score_fn: Callable[[Bags], Columns],
        score_schema: str,
        key: Sequence[str],
    ) -> DataFrame:
        """Score with a model too large to broadcast. Only keys and tokens are joined to it."""
        if len(documents.columns) > len(key) + 1:
            materialized = materialize(documents)
            scored = self._score_by_joins(
                materialized.select(*key, "tokens"), weigh, score_fn, score_schema, key
            )
            return materialized.drop("tokens").join(scored, list(key))
        vectors = materialize(vectorize(documents, self.vocabulary))
        return self.score_bags(vectors, weigh, score_fn, score_schema, key)

    @cached_property
    def _shared_words(self) -> Broadcast[pa.ChunkedArray] | None:
        """A broadcast of the terms sorted by id, or None if they or the matrix exceed the limit."""
        words = self.words
        if words is None and self.matrix.tail is None:
            collected = collect_if_small(self.vocabulary)
            words = None if collected is None else collected.sort_by("term_id")["term"]
        return (
            None if words is None else self.matrix.spark.sparkContext.broadcast(words)
        )


def _validate_and_measure_terms(terms: DataFrame, k: int) -> tuple[int, int]:
    """Validate every row of ``terms`` and return the row count and size in bytes."""
    stats = terms.selectExpr(
        "count(*) AS size",
        f"sum(octet_length(term) + {8 * k + 12}) AS n_bytes",
        "min(term_id) = 0 AND max(term_id) + 1 = count(*) AS numbered",
        "count(term_id, term) = count(*) AS named",
        f"every(size(mass) <=> {k}) AS shaped",
        "every(array_min(mass) >= 0 AND array_max(mass) < double('inf')"
        " AND size(array_compact(mass)) = size(mass)) AS finite",
    ).first()
    for is_valid, message in (
        (stats.size, "it has no terms"),
        (stats.numbered, "its term ids do not run from 0 without gaps"),
        (stats.named, "a term or a term id is missing"),
        (stats.shaped, f"its matrix does not have {k} masses for every term"),
        (stats.finite, "a mass is negative or not a finite number"),
    ):
        if not is_valid:
            raise ModelError(f"unusable model: {message}")
    return stats.size, stats.n_bytes

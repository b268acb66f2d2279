"""Streaming job that trains an online LDA model on incoming articles."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from topicloom.lda.likelihood import document_bounds
from topicloom.lda.model import TopicModel
from topicloom.lda.online import partial_fit
from topicloom.lda.persistence import (
    load_model_or_default,
    model_versions,
    publish_model,
)
from topicloom.lda.settings import ONLINE
from topicloom.operators.analysis import Analyzer
from topicloom.operators.topics import top_term_lists
from topicloom.operators.vocabulary import vectorize
from topicloom.runtime.storage import materialize
from topicloom.sources.upserts import KeyedTable, UpsertStore
from topicloom.streaming.feed import FeedJob, deduplicate_puts

# Retain several versions so the next batch does not delete a model that a reader is still loading.
_RETAINED_MODEL_VERSIONS = 3
_HISTORY_TABLE = KeyedTable(
    "version int, topic int, topic_mass double, top_terms array<string>,"
    " n_docs bigint, log_perplexity double",
    ["version", "topic"],
    lambda df: df.dropDuplicates(["version", "topic"]),
)


class OnlineTraining(FeedJob):
    """Train on each batch of new put events as one mini-batch, then publish a model version.

    Each term counts once per article. Updates are scaled to the cumulative corpus size, including
    the initial corpus, so a small batch does not shrink the topic masses. The model is evaluated on
    each batch before training on it, so the recorded perplexity is a held-out metric.
    ``load_model(spark, folder)`` returns the latest version. Expired versions keep only a summary.
    """

    def __init__(
        self, spark: SparkSession, folder: str, model: TopicModel, analyzer: Analyzer
    ):
        super().__init__(folder)
        model.settings.require(ONLINE, "training on a stream")
        self._spark = spark
        self._analyzer = replace(analyzer, distinct=True)
        self._initial = model
        self._model = load_model_or_default(model, spark, folder)
        self._versions = model_versions(spark, folder)
        self._history = UpsertStore(
            spark, f"{folder}/history", {"topics": _HISTORY_TABLE}, buckets=1
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return deduplicate_puts(feed, "text").withColumnRenamed("event_id", "doc_id")

    def last_batch(self) -> int:
        return -1 if self._model is self._initial else self._model.notes["batch_id"]

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        model = self._model
        tokens = self._analyzer.analyze(batch)
        vectors = materialize(vectorize(tokens, model.vocabulary)).filter(
            "size(indices) > 0"
        )
        bounds = document_bounds(vectors, model)
        totals = bounds.selectExpr("count(*)", "sum(n_known)", "sum(bound)")
        n_docs, n_entries, bound = totals.first()
        if not n_docs:
            return
        corpus_size = _training_corpus_size(model) + n_entries
        updated = partial_fit(
            model,
            vectors,
            corpus_size / n_entries,
            batch_id=batch_id,
            corpus_size=corpus_size,
            n_docs=n_docs,
            log_perplexity=-bound / n_entries,
        )
        # Write the summary first. If the job stops before publishing, the replay replaces it.
        metrics = {
            name: lit(updated.notes[name]) for name in ("n_docs", "log_perplexity")
        }
        self._history.upsert({"topics": self._summary(updated).withColumns(metrics)})
        self._model = publish_model(updated, self._versions, keep_earlier=True)
        latest_version = self._versions.current().number
        self._versions.keep_only(
            range(latest_version + 1 - _RETAINED_MODEL_VERSIONS, latest_version + 1)
        )

    def result(self) -> DataFrame:
        """Return one row per ``version`` and topic, with its ``top_terms`` and ``topic_mass``.

        Version 0 is the initial model. Later versions also include their batch's ``n_docs`` and
        its ``log_perplexity`` under the previous version.
        """
        history = self._history.read("topics")
        return self._summary(self._initial).unionByName(
            history, allowMissingColumns=True
        )

    def _summary(self, model: TopicModel) -> DataFrame:
        version = lit(model.iterations_run - self._initial.iterations_run).alias(
            "version"
        )
        return top_term_lists(model.terms, 10).select(version, "*")


def _training_corpus_size(model: TopicModel) -> float:
    """Return the recorded training corpus size, falling back to total mass minus prior mass."""
    prior_mass = model.settings.beta * model.matrix.size * model.settings.k
    return model.notes.get(
        "corpus_size", max(0.0, float(model.matrix.totals.sum()) - prior_mass)
    )

"""Sparse models for hundreds of topics, in which each term stores only its non-zero topics.

Training uses expectation-maximisation with sparse posteriors (Hughes and Sudderth, 2016): each
document keeps only its top few topics, and a word's count is split only among those that score
close to its most likely one. Counts are preserved, so a term's masses still sum to its count. The
term-topic pairs are the only state; no per-document state is carried between iterations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    desc,
    expr,
    inline,
    sort_array,
    struct,
)

from topicloom.functions.mixtures import RANKING_DECIMALS
from topicloom.functions.seeding import uniform_sql
from topicloom.lda.bags import Bags, PaddedBatch
from topicloom.lda.corpus import Corpus, require_nonempty_vocabulary, store_vectors
from topicloom.lda.model import ModelError
from topicloom.lda.persistence import model_versions
from topicloom.lda.sparse_passes import Chunks, SparsePasses
from topicloom.lda.updates import normalize_rows
from topicloom.operators.ordering import add_global_row_number, top_per_group
from topicloom.operators.vocabulary import vectorize
from topicloom.runtime.batches import Columns
from topicloom.runtime.storage import materialize

_TOPIC_SELECTION_STEPS = 3
_POSTERIOR_STEPS = 10
_PAIRS_AT_A_TIME = 1 << 17


@dataclass(frozen=True)
class SparseSettings:
    """Settings for a sparse model.

    Attributes:
        k: the number of topics; some may end up unused.
        iterations: the number of passes over the corpus.
        alpha: the pseudo-count of each topic in a document.
        background: how strongly topics are smoothed towards the corpus, in average documents.
        topics_per_document: the number of topics retained per document.
        least_share: a word's topics are pruned below this fraction of its largest posterior.
        seed: determines which documents are sampled to initialise the topics.
        checkpoint_interval: the number of iterations between checkpoints.
    """

    k: int = 500
    iterations: int = 10
    alpha: float = 0.01
    background: float = 5.0
    topics_per_document: int = 4
    least_share: float = 0.1
    seed: int = 0
    checkpoint_interval: int = 10

    def __post_init__(self) -> None:
        for name, value in asdict(self).items():
            if name not in ("least_share", "seed") and not value > 0:
                raise ValueError(f"{name} must be positive")
        if not 0 <= self.least_share <= 1:
            raise ValueError("least_share must lie between 0 and 1")


@dataclass(frozen=True, eq=False)
class SparseModel:
    """``terms`` is ``(term_id, term, n, topics, masses)``, with topics in ascending order."""

    settings: SparseSettings
    terms: DataFrame
    iterations_run: int

    @property
    def pairs(self) -> DataFrame:
        """One ``(term_id, term, topic, mass)`` row per stored term-topic pair."""
        cells = arrays_zip(col("topics").alias("topic"), col("masses").alias("mass"))
        return self.terms.select("term_id", "term", inline(cells))

    def top_terms(self, count: int) -> DataFrame:
        """Return ``(topic, rank, term, weight)`` for the top ``count`` terms of each used topic."""
        top_pairs = top_per_group(
            self.pairs, ["topic"], [desc("mass"), "term_id"], count
        )
        totals = self.pairs.groupBy("topic").agg(F.sum("mass").alias("total"))
        with_totals = top_pairs.join(totals, "topic")
        return with_totals.selectExpr("topic", "rank", "term", "mass / total AS weight")

    def save(self, path: str) -> SparseModel:
        """Publish the model under ``<path>/model`` and return it backed by the saved table."""
        info = {
            "sparse_settings": asdict(self.settings),
            "iterations_run": self.iterations_run,
        }
        with model_versions(self.terms.sparkSession, path).publish(**info) as version:
            version.write_table(self.terms, "terms")
            version.info["vocabulary_size"] = version.table("terms").count()
        return replace(self, terms=version.table("terms"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SparseModel:
        version = model_versions(spark, path).latest()
        if version is None or "sparse_settings" not in version.info:
            raise ModelError(f"{path} holds no complete sparse model")
        terms, info = version.table("terms"), version.info
        if terms.count() != info["vocabulary_size"]:
            raise ModelError(f"{version.path} lacks some of the model's terms")
        return cls(
            SparseSettings(**info["sparse_settings"]), terms, info["iterations_run"]
        )


def train_sparse(
    corpus: Corpus,
    settings: SparseSettings = SparseSettings(),
    checkpoint_dir: str | None = None,
    start: SparseModel | None = None,
) -> SparseModel:
    """Train on a tokenised corpus, seeding each topic from a document or resuming from ``start``.

    If ``checkpoint_dir`` is set, the model is saved there at every checkpoint interval. Passing a
    checkpoint as ``start`` with the same corpus gives the same result as an uninterrupted run.
    """
    if (
        start
        and not corpus.vocabulary.exceptAll(
            start.terms.drop("topics", "masses")
        ).isEmpty()
    ):
        raise ModelError("the model to start from was trained on another corpus")
    documents = corpus.vectors.filter("size(indices) > 0")
    n_docs = documents.count()
    n_words = corpus.vocabulary.agg(F.sum("n")).first()[0]
    weight_fn = partial(
        _smoothed_probabilities, settings=settings, n_docs=n_docs, n_words=n_words
    )
    e_step = partial(_emit_expected_counts, settings=settings)
    topics_per_entry = settings.topics_per_document + 1
    pairs = (
        start.pairs
        if start
        else _sample_seed_pairs(corpus, documents, n_docs, settings)
    )
    iteration = start.iterations_run if start else 0
    # An extra column holds each term's residual count after seeding; no document is assigned to it.
    with SparsePasses(
        corpus, settings.k + 1, topics_per_entry, settings.iterations
    ) as passes:
        while iteration < settings.iterations:
            counts = passes.sweep(
                pairs, weight_fn, e_step, "term_id int, topic int, mass double"
            )
            summed = counts.groupBy("term_id", "topic").agg(F.sum("mass").alias("mass"))
            pairs, iteration = materialize(summed), iteration + 1
            if checkpoint_dir and iteration % settings.checkpoint_interval == 0:
                SparseModel(
                    settings, _build_terms_table(corpus, pairs), iteration
                ).save(checkpoint_dir)
    return SparseModel(settings, _build_terms_table(corpus, pairs), iteration)


def tag_documents(corpus: Corpus, model: SparseModel) -> DataFrame:
    """Return ``(doc_id, topic, share)`` for each non-empty document in the training corpus.

    The tag is the topic with the largest share of the document's distinct terms, where each term
    is split across topics in proportion to its masses. Ties go to the lowest topic index.
    """
    return _compute_tags(corpus, model).filter("n_known > 0").drop("n_known")


def tag_new_documents(documents: DataFrame, model: SparseModel) -> DataFrame:
    """Map ``(doc_id, tokens)`` to ``(doc_id, n_known, topic, share)`` without updating the model.

    Each document is tagged as in :func:`tag_documents`, using its ``n_known`` distinct terms in the
    vocabulary. If there are none, topic and share are null. Returns one row per input row.
    """
    vocabulary = model.terms.select("term_id", "term", "n")
    vectors, n_entries = store_vectors(
        vectorize(documents.select("doc_id", "tokens"), vocabulary)
    )
    return _compute_tags(
        Corpus(vectors, vocabulary, require_nonempty_vocabulary(vocabulary), n_entries),
        model,
    )


def _compute_tags(corpus: Corpus, model: SparseModel) -> DataFrame:
    schema = "doc_id bigint, n_known int, topic int, share double"
    with SparsePasses(
        corpus, model.settings.k, model.settings.topics_per_document
    ) as passes:
        tags = passes.sweep(
            model.pairs,
            lambda masses, totals: normalize_rows(masses),
            _tag_chunks,
            schema,
        )
        return materialize(tags)


def _sample_seed_pairs(
    corpus: Corpus, documents: DataFrame, n_docs: int, settings: SparseSettings
) -> DataFrame:
    """Build initial pairs by sampling one document per topic, down-weighting short documents."""
    weight = f"least(size(indices), {corpus.n_entries / n_docs!r}D)"
    draw = expr(f"-ln({uniform_sql('doc_id', settings.seed)}) / {weight}").alias("draw")
    sample = (
        documents.select("doc_id", "indices", draw)
        .orderBy("draw", "doc_id")
        .limit(settings.k)
    )
    seed_pairs = add_global_row_number(sample, ["draw", "doc_id"], "topic").selectExpr(
        "explode(indices) AS term_id", "int(topic)", "1D AS mass"
    )
    seed_counts = corpus.vocabulary.join(
        seed_pairs.groupBy("term_id").count(), "term_id", "left"
    )
    residuals = seed_counts.selectExpr(
        "term_id", str(settings.k), "n - coalesce(count, 0)"
    )
    return materialize(seed_pairs.union(residuals))


def _build_terms_table(corpus: Corpus, pairs: DataFrame) -> DataFrame:
    cells = sort_array(collect_list(struct("topic", "mass"))).alias("cells")
    terms = corpus.vocabulary.join(pairs.groupBy("term_id").agg(cells), "term_id")
    return terms.selectExpr(
        "term_id", "term", "n", "cells.topic topics", "cells.mass masses"
    )


def _smoothed_probabilities(
    masses: np.ndarray,
    totals: np.ndarray,
    settings: SparseSettings,
    n_docs: int,
    n_words: float,
) -> np.ndarray:
    """Return the terms' per-topic probabilities, smoothed with the corpus distribution."""
    k = settings.k
    smoothing = settings.background / n_docs
    smoothed = masses[:, :k] + smoothing * masses.sum(axis=1, keepdims=True)
    return smoothed / (totals[:k] + smoothing * n_words)


def _emit_expected_counts(
    pieces: Chunks, settings: SparseSettings
) -> Iterator[Columns]:
    """Yield expected term-topic counts. Frequent terms are aggregated and emitted once per task."""
    k, head_sums = settings.k, np.zeros(0)
    for _, bags in pieces:
        if not len(head_sums):
            head_sums = np.zeros(len(bags.head) * k)
        keys, masses = _compute_posteriors(bags, settings)
        is_head = keys < len(head_sums)
        np.add.at(head_sums, keys[is_head], masses[is_head])
        pair_keys, inverse = np.unique(keys[~is_head], return_inverse=True)
        tail_sums = np.bincount(inverse, masses[~is_head])
        yield {"term_id": pair_keys // k, "topic": pair_keys % k, "mass": tail_sums}
    for offset in range(0, len(head_sums), _PAIRS_AT_A_TIME):
        pair_keys = offset + np.flatnonzero(
            head_sums[offset : offset + _PAIRS_AT_A_TIME]
        )
        yield {
            "term_id": pair_keys // k,
            "topic": pair_keys % k,
            "mass": head_sums[pair_keys],
        }


def _compute_posteriors(
    bags: Bags, settings: SparseSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Split each entry's count across its document's topics, keyed by ``term_id * k + topic``."""
    topics, initial_counts, pruned_bags = _prune_topics(bags, settings)
    term_ids, keys, masses = bags.term_ids, [], []
    for batch in pruned_bags.stacks():
        counts = initial_counts[batch.documents]
        for _ in range(_POSTERIOR_STEPS):
            counts = batch.topic_counts(counts + settings.alpha)
        posteriors = batch.weights * (counts + settings.alpha)[:, None, :]
        posteriors = np.ascontiguousarray(posteriors.transpose(2, 0, 1))
        posteriors[posteriors < settings.least_share * posteriors.max(axis=0)] = 0
        posteriors = posteriors / posteriors.sum(axis=0) * batch.counts
        pair_keys = (
            term_ids[batch.entries] * settings.k + topics[batch.documents].T[:, :, None]
        )
        nonzero = np.flatnonzero(posteriors)
        keys.append(pair_keys.take(nonzero))
        masses.append(posteriors.take(nonzero))
    return np.concatenate(keys), np.concatenate(masses)


def _prune_topics(
    bags: Bags, settings: SparseSettings
) -> tuple[np.ndarray, np.ndarray, Bags]:
    """Return each document's top topics, their counts, and bags restricted to those topics."""

    def select_top_topics(batch: PaddedBatch) -> Columns:
        counts = np.ones((len(batch.documents), settings.k))
        for _ in range(_TOPIC_SELECTION_STEPS):
            counts = batch.topic_counts(counts)
        scores = counts.round(RANKING_DECIMALS)
        rows = np.arange(len(counts))
        topics = np.empty(
            (len(counts), min(settings.k, settings.topics_per_document)), int
        )
        for selected in topics.T:
            selected[:] = scores.argmax(axis=1)
            scores[rows, selected] = -1
        return {"topics": topics, "counts": counts[rows[:, None], topics]}

    selection = bags.per_document(select_top_topics)
    topics = selection["topics"].astype(int)
    slots = bags.slots[:, None]
    entry_topics = np.repeat(topics, np.diff(bags.offsets), axis=0)
    weights = bags.head[np.minimum(slots, len(bags.head) - 1), entry_topics]
    if bags.tail is not None:
        is_tail = bags.slots >= len(bags.head)
        weights[is_tail] = bags.tail[
            slots[is_tail] - len(bags.head), entry_topics[is_tail]
        ]
    return (
        topics,
        selection["counts"],
        Bags(bags.offsets, np.arange(len(weights)), bags.counts, weights),
    )


def _tag_chunks(pieces: Chunks) -> Iterator[Columns]:
    def find_dominant_topic(batch: PaddedBatch) -> Columns:
        scores = (batch.filled[:, None, :] @ batch.weights)[:, 0, :]
        topics = scores.round(RANKING_DECIMALS).argmax(axis=1)
        return {"topic": topics, "share": scores.max(axis=1) / batch.filled.sum(axis=1)}

    for documents, bags in pieces:
        tags, n_known = bags.per_document(find_dominant_topic), np.diff(bags.offsets)
        tag_columns = {
            name: pa.array(values, mask=n_known == 0) for name, values in tags.items()
        }
        yield {"doc_id": documents["doc_id"], "n_known": n_known, **tag_columns}

"""Topic inference for documents under a fitted model.

Two kinds of topic weights are available. :func:`infer_mixtures` returns the posterior mean, which
includes the prior and works with any model. :func:`fold_in` returns the unsmoothed topic counts
that expectation-maximisation maintains for its training documents; these are much more
concentrated, and reports use them to rank documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, inline

from topicloom.functions.mixtures import RANKING_DECIMALS
from topicloom.lda.bags import Bags, PaddedBatch, WeightFn
from topicloom.lda.model import TopicModel
from topicloom.lda.settings import EM
from topicloom.lda.updates import (
    expected_weights,
    fold_in_counts,
    normalize_rows,
    solve_mixtures,
)
from topicloom.operators.terms import DOC_KEY
from topicloom.operators.vocabulary import vectorize_with_terms
from topicloom.runtime.batches import Columns, build_list_array

FOLD_IN_STEPS = 20
SCORING_TOLERANCE = 1e-11


def infer_mixtures(
    documents: DataFrame, model: TopicModel, key: Sequence[str] = DOC_KEY
) -> DataFrame:
    """Infer topic ``weights`` per document. They sum to 1, or are all 0 if no term is known."""
    alpha = np.array(model.settings.alpha)

    def score_batch(batch: PaddedBatch) -> Columns:
        return {"weights": solve_mixtures(batch, alpha, SCORING_TOLERANCE)}

    weight_fn = partial(expected_weights, totals=model.matrix.totals)
    return model.score(documents, weight_fn, score_batch, "weights array<double>", key)


def fold_in(
    documents: DataFrame,
    model: TopicModel,
    key: Sequence[str] = DOC_KEY,
    steps: int = FOLD_IN_STEPS,
) -> DataFrame:
    """Compute per-document ``topic_counts`` and normalised ``weights`` (summing to 1, or all 0)."""
    alpha = np.array(model.settings.alpha)

    def score_batch(batch: PaddedBatch) -> Columns:
        topic_counts = fold_in_counts(batch, alpha, steps)
        return {"topic_counts": topic_counts, "weights": normalize_rows(topic_counts)}

    score_schema = "topic_counts array<double>, weights array<double>"
    return model.score(
        documents, make_term_probability_fn(model), score_batch, score_schema, key
    )


def assign_terms(
    documents: DataFrame, model: TopicModel, key: Sequence[str] = DOC_KEY
) -> DataFrame:
    """Return the most likely ``topic`` and its ``probability`` for each document and known term."""
    alpha = np.array(model.settings.alpha)

    def assign_topics(bags: Bags) -> Columns:
        topics = np.zeros(len(bags.slots), int)
        probabilities = np.zeros(len(bags.slots))
        for batch in bags.stacks():
            theta = topic_probabilities(batch, alpha)
            posterior = (
                batch.weights * theta[:, None, :] / batch.norms(theta)[:, :, None]
            )
            top_topic = posterior.round(RANKING_DECIMALS).argmax(axis=2, keepdims=True)
            topics[batch.entries] = top_topic[:, :, 0]
            probabilities[batch.entries] = np.take_along_axis(
                posterior, top_topic, axis=2
            )[:, :, 0]
        return {
            "topic": build_list_array(bags.offsets, topics),
            "probability": build_list_array(bags.offsets, probabilities),
        }

    vectors = vectorize_with_terms(documents.select(*key, "tokens"), model.vocabulary)
    score_schema = "topic array<int>, probability array<double>"
    scored = model.score_bags(
        vectors, make_term_probability_fn(model), assign_topics, score_schema, key
    )
    assignments = arrays_zip(col("terms").alias("term"), "topic", "probability")
    return scored.select(*key, inline(assignments))


def make_term_probability_fn(model: TopicModel) -> WeightFn:
    """Return a function mapping an ``em`` model's masses to per-topic term probabilities."""
    model.settings.require(EM, "folding documents in")
    smoothing = model.settings.beta - 1
    totals = model.matrix.totals + model.matrix.size * smoothing
    return lambda mass: (mass + smoothing) / totals


def topic_probabilities(batch: PaddedBatch, alpha: np.ndarray) -> np.ndarray:
    """Fold in a batch of documents and return their topic probabilities."""
    return normalize_rows(fold_in_counts(batch, alpha, FOLD_IN_STEPS) + (alpha - 1))

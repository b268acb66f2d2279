"""Model evaluation metrics: log-likelihood, log prior, variational bound and perplexity."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count,
    lit,
    log,
    try_divide,
    zip_with,
)

from topicloom.functions.arrays import array_sum
from topicloom.lda.bags import EPSILON, PaddedBatch
from topicloom.lda.inference import (
    SCORING_TOLERANCE,
    make_term_probability_fn,
    topic_probabilities,
)
from topicloom.lda.model import TopicModel
from topicloom.lda.special import log_gamma
from topicloom.lda.updates import expected_log_mixtures, expected_logs, solve_gamma
from topicloom.operators.terms import DOC_KEY
from topicloom.runtime.batches import Columns
from topicloom.runtime.storage import materialize


def document_likelihoods(
    documents: DataFrame,
    model: TopicModel,
    key: Sequence[str] = DOC_KEY,
    held_back: bool = False,
) -> DataFrame:
    """Compute the ``log_likelihood`` of each document's known terms under an ``em`` model.

    If ``held_back`` is set, score the held-out terms (stored in the vector with a count of 0)
    instead, conditioned on the document's other terms.
    """
    alpha = np.array(model.settings.alpha)

    def score_batch(batch: PaddedBatch) -> Columns:
        probabilities = batch.norms(topic_probabilities(batch, alpha))
        counts = batch.filled & (batch.counts == 0) if held_back else batch.counts
        return {"log_likelihood": (counts * np.log(probabilities)).sum(axis=1)}

    return model.score(
        documents,
        make_term_probability_fn(model),
        score_batch,
        "log_likelihood double",
        key,
    )


def log_likelihood(documents: DataFrame, model: TopicModel) -> DataFrame:
    """Return one row with the total and per-entry corpus log-likelihood under an ``em`` model."""
    return document_likelihoods(documents, model).selectExpr(
        "coalesce(sum(n_known), 0) AS n_entries",
        "coalesce(sum(log_likelihood), 0) AS log_likelihood",
        "try_divide(sum(log_likelihood), sum(n_known)) AS avg_log_likelihood",
    )


def log_prior(fitted_documents: DataFrame, model: TopicModel) -> DataFrame:
    """Return one row with the unnormalised log prior of an ``em`` model and ``topic_counts``."""
    smoothing = model.settings.beta - 1
    phi = make_term_probability_fn(model)
    log_phi = model.matrix.sum_over_cells(lambda mass: np.log(phi(mass)))

    pseudo_counts = [alpha - 1 for alpha in model.settings.alpha]
    weighted_logs = zip_with(
        "topic_counts", lit(pseudo_counts), lambda n, c: c * log(n + c)
    )
    log_length = log(array_sum(col("topic_counts")) + sum(pseudo_counts))
    doc_part = coalesce(
        F.sum(array_sum(weighted_logs) - sum(pseudo_counts) * log_length), lit(0.0)
    )
    return (
        fitted_documents.filter(array_max("topic_counts") > 0)
        .agg(
            count("*").alias("n_docs"),
            lit(smoothing * log_phi).alias("term_part"),
            doc_part.alias("doc_part"),
        )
        .withColumn("log_prior", col("term_part") + col("doc_part"))
    )


def document_bounds(
    documents: DataFrame, model: TopicModel, key: Sequence[str] = DOC_KEY
) -> DataFrame:
    """Compute ``bound``, each document's contribution to the variational lower bound (ELBO)."""
    alpha = np.array(model.settings.alpha)
    totals = model.matrix.totals

    def compute_weights_and_max_log(mass: np.ndarray) -> np.ndarray:
        log_weights = expected_logs(mass, totals)
        max_logs = log_weights.max(axis=1, keepdims=True)
        return np.hstack([np.exp(log_weights - max_logs), max_logs])

    def score_batch(packed: PaddedBatch) -> Columns:
        batch = packed._replace(weights=packed.weights[:, :, :-1])
        max_logs = packed.weights[:, :, -1]
        gamma = solve_gamma(batch, alpha, SCORING_TOLERANCE)
        log_theta = expected_log_mixtures(gamma)
        term_bounds = batch.counts * (np.log(batch.norms(np.exp(log_theta))) + max_logs)
        divergence = (
            _log_beta(alpha)
            - _log_beta(gamma)
            + ((gamma - alpha) * log_theta).sum(axis=1)
        )
        return {"bound": term_bounds.sum(axis=1) - divergence}

    return model.score(
        documents, compute_weights_and_max_log, score_batch, "bound double", key
    )


def topic_bound(model: TopicModel) -> float:
    """Return the topics' contribution to the ELBO: their negative KL divergence from the prior."""
    beta = model.settings.beta
    totals = model.matrix.totals
    vocab_size = model.matrix.size

    def compute_cell_contributions(mass: np.ndarray) -> np.ndarray:
        log_gammas = log_gamma(np.maximum(mass, EPSILON)) - log_gamma(beta)
        return log_gammas + (beta - mass) * expected_logs(mass, totals)

    normalizers = float((log_gamma(vocab_size * beta) - log_gamma(totals)).sum())
    return model.matrix.sum_over_cells(compute_cell_contributions) + normalizers


def likelihood_bound(documents: DataFrame, model: TopicModel) -> DataFrame:
    """Return one row with the corpus's variational lower bound (ELBO) and its components."""
    return (
        document_bounds(documents, model)
        .selectExpr(
            "coalesce(sum(n_known), 0) AS n_entries",
            "coalesce(sum(bound), 0) AS doc_part",
        )
        .withColumn("topic_part", lit(topic_bound(model)))
        .withColumn("bound", col("doc_part") + col("topic_part"))
        .withColumn("avg_bound", try_divide("bound", "n_entries"))
    )


def log_perplexity_by_period(documents: DataFrame, model: TopicModel) -> DataFrame:
    """Compute log perplexity per ``period``, plus an overall row with the period ``all``.

    ``doc_log_perplexity`` excludes the topics' contribution, so that periods of different sizes
    are comparable.
    """
    period_totals = materialize(
        document_bounds(documents, model)
        .groupBy("period")
        .agg(F.sum("n_known").alias("n_entries"), F.sum("bound").alias("doc_part"))
    )
    grand_total = period_totals.selectExpr(
        "'all' AS period",
        "coalesce(sum(n_entries), 0) AS n_entries",
        "sum(doc_part) AS doc_part",
    )
    bound = col("doc_part") + topic_bound(model)
    return period_totals.unionByName(grand_total).select(
        "period",
        "n_entries",
        try_divide(-bound, "n_entries").alias("log_perplexity"),
        try_divide(-col("doc_part"), "n_entries").alias("doc_log_perplexity"),
    )


def _log_beta(parameters: np.ndarray) -> np.ndarray:
    return log_gamma(parameters).sum(axis=-1) - log_gamma(parameters.sum(axis=-1))

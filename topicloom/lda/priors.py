"""Learning an asymmetric document-topic prior (Minka, "Estimating a Dirichlet distribution").

The sufficient statistic is the mean of ``E[log theta]`` over all documents, one value per topic.
Spark aggregates it, and Newton's method finds the corresponding maximum-likelihood prior.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from topicloom.functions.arrays import array_from_template
from topicloom.lda.bags import PaddedBatch
from topicloom.lda.model import TopicModel
from topicloom.lda.special import log_gamma, trigamma
from topicloom.lda.updates import expected_log_mixtures, expected_weights, solve_gamma
from topicloom.runtime.batches import Columns

# A document count and the sum of ``E[log theta]`` over those documents.
MIXTURE_SUMS_SCHEMA = "n_docs bigint, log_mixture array<double>"

_MAX_PASSES = 5
_CONVERGENCE_TOLERANCE = 0.01
_DOCUMENT_TOLERANCE = 1e-7
_NEWTON_STEPS = 200
_MAX_STEP_HALVINGS = 60


def mean_log_mixture(sums: DataFrame, k: int) -> np.ndarray:
    """Return the mean ``E[log theta]`` over all documents from ``MIXTURE_SUMS_SCHEMA`` rows."""
    means = array_from_template("sum(log_mixture[{}]) / sum(n_docs)", range(k))
    return np.array(sums.agg(means).first()[0])


def apply_newton_step(
    alpha: np.ndarray, mean_logs: np.ndarray, rate: float = 1.0
) -> np.ndarray:
    """Apply a Newton step scaled by ``rate``, backtracking if alpha gets worse or non-positive.

    The Hessian is a diagonal matrix plus a constant, so no matrix inversion is needed.
    """
    if len(alpha) == 1:
        return alpha
    gradient = mean_logs - expected_log_mixtures(alpha)
    curvature = trigamma(alpha)
    shift = (gradient / curvature).sum() / (
        (1 / curvature).sum() - 1 / trigamma(alpha.sum())
    )
    step = rate * (gradient - shift) / curvature
    for _ in range(_MAX_STEP_HALVINGS):
        if (alpha + step > 0).all() and _prior_objective(
            alpha + step, mean_logs
        ) >= _prior_objective(alpha, mean_logs):
            return alpha + step
        step /= 2
    return alpha


def optimize_prior(alpha: np.ndarray, mean_logs: np.ndarray) -> np.ndarray:
    """Solve for the prior whose ``E[log theta]`` equals ``mean_logs``, starting from ``alpha``."""
    for _ in range(_NEWTON_STEPS):
        prev_alpha = alpha
        alpha = apply_newton_step(alpha, mean_logs)
        if np.allclose(alpha, prev_alpha, rtol=1e-10, atol=0):
            break
    return alpha


def refit_prior(model: TopicModel, vectors: DataFrame) -> TopicModel:
    """Refit alpha to the trained topics in a few passes over all documents.

    Mini-batches update alpha as slowly as they update the topics, so it lags behind them. Each pass
    increases the document term of the likelihood bound while the masses stay fixed.
    """
    alpha = np.array(model.settings.alpha)
    weight_fn = partial(expected_weights, totals=model.matrix.totals)
    for _ in range(_MAX_PASSES):
        solve_fn = partial(_log_mixtures, alpha=alpha)
        scored = model.score(vectors, weight_fn, solve_fn, "log_mixture array<double>")
        sums = scored.filter("n_known > 0").withColumn("n_docs", lit(1))
        prev_alpha = alpha
        alpha = optimize_prior(alpha, mean_log_mixture(sums, len(alpha)))
        if np.allclose(alpha, prev_alpha, rtol=_CONVERGENCE_TOLERANCE, atol=0):
            break
    return replace(model, settings=replace(model.settings, alpha=alpha))


def _log_mixtures(stack: PaddedBatch, alpha: np.ndarray) -> Columns:
    return {
        "log_mixture": expected_log_mixtures(
            solve_gamma(stack, alpha, _DOCUMENT_TOLERANCE)
        )
    }


def _prior_objective(alpha: np.ndarray, mean_logs: np.ndarray) -> float:
    return float(log_gamma(alpha.sum()) - log_gamma(alpha).sum() + alpha @ mean_logs)

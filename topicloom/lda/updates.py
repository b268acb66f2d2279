"""LDA update rules for a batch of documents.

Expectation-maximisation follows the MAP updates of Asuncion et al. (UAI 2009), and variational
inference follows Hoffman, Blei and Bach (NIPS 2010).
"""

from __future__ import annotations

from itertools import count

import numpy as np

from topicloom.lda.bags import EPSILON, PaddedBatch
from topicloom.lda.special import digamma

_EXTRAPOLATED_CYCLES = 2_000
# Scaling keeps sums of counts from overflowing in the solver. A power of two loses no precision.
_GAMMA_SCALE = 2.0**64


def normalize_rows(rows: np.ndarray) -> np.ndarray:
    """Scale each row to sum to 1, leaving all-zero rows unchanged."""
    sums = rows.sum(axis=1, keepdims=True)
    return rows / np.where(sums > 0, sums, 1)


def fold_in_counts(batch: PaddedBatch, alpha: np.ndarray, n_steps: int) -> np.ndarray:
    """Return topic counts after ``n_steps`` updates from a uniform start, with topics fixed."""
    topic_counts = np.outer(
        batch.counts.sum(axis=1), np.full(len(alpha), 1 / len(alpha))
    )
    for _ in range(n_steps):
        topic_counts = batch.topic_counts(topic_counts + (alpha - 1))
    return topic_counts


def expected_logs(mass: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return ``E[log p(term | topic)]`` under Dirichlet distributions with parameters ``mass``."""
    return digamma(np.maximum(mass, EPSILON)) - digamma(
        np.maximum(totals, EPSILON**0.5)
    )


def expected_log_mixtures(gamma: np.ndarray) -> np.ndarray:
    """Return ``E[log p(topic | document)]`` under each row's Dirichlet distribution."""
    return digamma(gamma) - digamma(gamma.sum(axis=-1, keepdims=True))


def expected_weights(mass: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Exponentiate :func:`expected_logs`, scaling by each term's maximum to avoid all-zero rows."""
    log_weights = expected_logs(mass, totals)
    return np.exp(log_weights - log_weights.max(axis=1, keepdims=True))


def solve_gamma(batch: PaddedBatch, alpha: np.ndarray, tolerance: float) -> np.ndarray:
    """Solve for each document's variational Dirichlet parameters."""
    return _solve_scaled_gamma(batch, alpha, tolerance) * _GAMMA_SCALE


def solve_mixtures(
    batch: PaddedBatch, alpha: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return each document's gamma normalised to sum to 1, even if its raw sum would overflow."""
    return normalize_rows(_solve_scaled_gamma(batch, alpha, tolerance))


def _solve_scaled_gamma(
    batch: PaddedBatch, alpha: np.ndarray, tolerance: float
) -> np.ndarray:
    """Solve for the Dirichlet parameters in units of ``_GAMMA_SCALE``.

    The fixed-point iteration uses SQUAREM extrapolation (Varadhan and Roland, Scand. J. Stat.
    2008). A document converges when its own parameters change by less than ``tolerance`` times
    their sum, so its result is independent of the rest of the batch. Documents that do not
    converge with extrapolation fall back to plain updates, which always converge.
    """

    def update(gamma: np.ndarray) -> np.ndarray:
        # For x >= _GAMMA_SCALE, exp(digamma(x)) equals x to machine precision.
        x = np.minimum(gamma, 1) * _GAMMA_SCALE
        return alpha + active.topic_counts(gamma * (np.exp(digamma(x)) / x))

    alpha = alpha / _GAMMA_SCALE
    active = batch._replace(
        documents=np.arange(len(batch.documents)), counts=batch.counts / _GAMMA_SCALE
    )
    gamma = alpha + active.counts.sum(axis=1, keepdims=True) / len(alpha)
    result = np.empty_like(gamma)
    for cycle in count():
        gamma1 = update(gamma)
        gamma2 = update(gamma1)
        result[active.documents] = gamma2
        unconverged = np.abs(gamma2 - gamma1).max(axis=1) > tolerance * gamma2.sum(
            axis=1
        )
        if not unconverged.any():
            return result
        max_step = 1 + cycle if cycle < _EXTRAPOLATED_CYCLES else 1
        gamma = np.maximum(_extrapolate(gamma, gamma1, gamma2, max_step), alpha)
        if not unconverged.all():
            gamma, active = gamma[unconverged], PaddedBatch(
                *(field[unconverged] for field in active)
            )
        gamma = update(gamma)


def _extrapolate(
    gamma0: np.ndarray, gamma1: np.ndarray, gamma2: np.ndarray, max_step: float
) -> np.ndarray:
    delta = gamma1 - gamma0
    curvature = gamma2 - gamma1 - delta
    # Scale by each document's parameter sum so the squared norms stay finite.
    scale = gamma2.sum(axis=1, keepdims=True)
    step = np.sqrt(
        ((delta / scale) ** 2).sum(axis=1)
        / (((curvature / scale) ** 2).sum(axis=1) + EPSILON)
    )
    step = np.clip(step, 1, max_step)[:, None]
    return gamma0 + 2 * step * delta + step**2 * curvature

"""Marginal document likelihood, with the topic mixture integrated out, for either optimizer.

A Dirichlet-distributed topic mixture is a vector of independent gamma variables divided by their
sum, and a document's likelihood is homogeneous in that vector. The integral can therefore be taken
over the gamma variables, where the posterior approximately factorises by topic: each factor is a
gamma mixture with one component per number of words that the topic may have generated. Adaptive
importance sampling uses such mixtures as proposals and updates their weights between batches
(Cappé et al., Statistics and Computing, 2008).
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from topicloom.lda.bags import EPSILON, Bags, PaddedBatch
from topicloom.lda.model import TopicModel
from topicloom.lda.special import log_gamma
from topicloom.lda.updates import fold_in_counts, normalize_rows
from topicloom.operators.terms import DOC_KEY
from topicloom.runtime.batches import Columns

# Pseudo-counts of a topic's proposal components, in standard deviations from the expected count,
# and their initial weights. The first component has a count of zero, so it equals the prior.
_PSEUDO_COUNT_LEVELS = np.array([-np.inf, -2, -1, 0, 1, 2.5])
_LEVEL_WEIGHTS = np.array([0.05, 0.1, 0.2, 0.3, 0.25, 0.1])
_INIT_STEPS = 50
_DRAWS_PER_BATCH = 256
# Effective sample size assigned to the current weights during adaptation.
_ADAPTATION_DAMPING = 10
# Fraction of the initial weights retained during adaptation, so every component can be sampled.
_DEFENSIVE_MIXTURE_WEIGHT = 0.1
# Products of exponentials within this bound are never subnormal, which would make them slow.
_SAFE_EXPONENT = 300.0
# Below this alpha, draws span many orders of magnitude and long adaptation amplifies rounding error.
_DENSE_PRIOR_THRESHOLD = 0.5


@dataclass(frozen=True)
class Sampling:
    """Per-document sampling stops at the target ``standard_error`` or after ``most_draws``."""

    standard_error: float = 0.05
    most_draws: int = 65_536
    seed: int = 0

    def __post_init__(self) -> None:
        if self.standard_error <= 0 or self.most_draws < 1 or self.seed < 0:
            raise ValueError(
                "the error and the draws must be positive, and the seed not negative"
            )


def marginal_likelihoods(
    documents: DataFrame,
    model: TopicModel,
    sampling: Sampling = Sampling(),
    key: Sequence[str] = DOC_KEY,
) -> DataFrame:
    """Estimate the ``log_likelihood`` of each document's known terms, with its ``standard_error``.

    A term's probability under a topic is its fraction of the topic's mass. Both outputs are 0 for
    documents with no known terms. Sampling depends only on the seed and the document's terms, so
    duplicate documents get identical values and results are reproducible across runs.
    """
    alpha = np.array(model.settings.alpha)
    totals = np.maximum(model.matrix.totals, EPSILON)
    proposal_cls = (
        _DenseProposal if alpha.min() >= _DENSE_PRIOR_THRESHOLD else _Proposal
    )

    def score_bags(bags: Bags) -> Columns:
        term_ids = bags.term_ids

        def score_batch(batch: PaddedBatch) -> Columns:
            expected = fold_in_counts(batch, alpha + 1, _INIT_STEPS)
            results = np.zeros((2, len(expected)))
            for i, (mask, components) in enumerate(
                zip(batch.filled, _iter_proposal_components(alpha, expected))
            ):
                terms_hash = zlib.crc32(term_ids[batch.entries[i, mask]].astype("<i8"))
                proposal = proposal_cls(alpha, components, [sampling.seed, terms_hash])
                weights_and_counts = batch.weights[i, mask], batch.counts[i, mask]
                results[:, i] = _estimate_log_likelihood(
                    *weights_and_counts, proposal, sampling
                )
            return dict(zip(["log_likelihood", "standard_error"], results))

        return bags.per_document(score_batch)

    score_schema = "log_likelihood double, standard_error double"
    return model.score_bags(
        documents, lambda mass: mass / totals, score_bags, score_schema, key
    )


def _iter_proposal_components(
    alpha: np.ndarray, expected: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each document's pseudo-counts, log normalisers and initial mixture weights.

    Each array is indexed by topic and mixture component.
    """
    expected, k = expected[:, :, None], len(alpha)
    central_counts = np.maximum(
        expected + np.sqrt(expected + 1) * _PSEUDO_COUNT_LEVELS, 0
    )
    # Under a sparse prior, a topic may also absorb a similar topic's words, or the whole document.
    extreme_counts = np.dstack(
        np.broadcast_arrays(2 * expected + 5, expected.sum(axis=1, keepdims=True))
    )
    pseudo_counts = np.dstack([central_counts, extreme_counts])
    log_normalizers = log_gamma(alpha)[:, None] - log_gamma(
        alpha[:, None] + pseudo_counts
    )
    # Down-weight high counts for topics expected near zero, which rarely generate any word.
    discount = np.where(_PSEUDO_COUNT_LEVELS > 0, np.clip(2 * expected, 1 / k, 1), 1)
    weights = np.dstack(
        [
            _LEVEL_WEIGHTS * discount,
            np.full(extreme_counts.shape, _DEFENSIVE_MIXTURE_WEIGHT / k),
        ]
    )
    return zip(
        pseudo_counts, log_normalizers, weights / weights.sum(axis=2, keepdims=True)
    )


class _Proposal:
    """Per-topic gamma mixture proposal whose components add pseudo-counts to the prior's shape."""

    def __init__(
        self, alpha: np.ndarray, components: tuple[np.ndarray, ...], seed: Sequence[int]
    ):
        self._added, self._log_scales, self._first = components
        self.alpha, self._weights = alpha, self._first
        self._random = np.random.default_rng(seed)
        self._shapes = alpha[:, None] + self._added
        self._first_rungs = self._added.shape[1] * np.arange(len(alpha))[:, None]

    def draw(self) -> tuple[np.ndarray, np.ndarray]:
        """Return log draws (one row per topic) and their log proposal-to-prior density ratios."""
        size = (_DRAWS_PER_BATCH, len(self.alpha))
        uniforms = self._random.random(size).T.copy()
        cdf = self._weights.cumsum(axis=1)
        component_ids = (
            (uniforms > cdf.T[:-1, :, None]).view(np.uint8).sum(axis=0, dtype=np.uint8)
        )
        shapes = self._shapes.take((component_ids + self._first_rungs).T)
        # Sample in log space, because gamma variables with a small shape parameter underflow.
        log_draws = np.log(self._random.standard_gamma(shapes + 1))
        log_draws -= self._random.standard_exponential(size) / shapes
        return self._with_densities(log_draws, self._log_scales + np.log(self._weights))

    def adapt(self, log_weights: np.ndarray) -> None:
        """Update the mixture weights from the last batch, weighted by its effective sample size."""
        importance_weights = _softmax(log_weights)
        ess = 1 / (importance_weights @ importance_weights)
        adapted = normalize_rows(
            _ADAPTATION_DAMPING * self._weights
            + ess * self._by_rung(importance_weights)
        )
        self._weights = adapted + _DEFENSIVE_MIXTURE_WEIGHT * (self._first - adapted)

    def _with_densities(
        self, log_draws: np.ndarray, intercepts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        densities = self._parts = self._added.T[:, None, :] * log_draws
        densities += intercepts.T[:, None, :]
        max_logs = densities.max(axis=0)
        densities -= max_logs
        sums = np.exp(densities, out=densities).sum(axis=0)
        densities /= sums
        return log_draws.T, (max_logs + np.log(sums)).sum(axis=1)

    def _by_rung(self, importance_weights: np.ndarray) -> np.ndarray:
        """Sum the last batch's importance-weighted responsibilities by topic and component."""
        return (importance_weights @ self._parts).T


class _DenseProposal(_Proposal):
    """Faster variant of the proposal for dense priors, whose draws rarely need rescaling."""

    def _with_densities(
        self, log_draws: np.ndarray, intercepts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        # Component log densities are linear in the log draw, so one matrix product computes all.
        coefs = np.empty((*intercepts.shape, 2))
        design = np.ones((len(intercepts), 2, len(log_draws)))
        coefs[:, :, 0], coefs[:, :, 1], design[:, 0] = (
            self._added,
            intercepts,
            log_draws.T,
        )
        densities, log_offsets = coefs @ design, 0
        # The prior component keeps the sum from underflowing, so only large values need rescaling.
        if densities.max() > _SAFE_EXPONENT:
            max_logs = densities.max(axis=1, keepdims=True)
            densities -= max_logs
            log_offsets = max_logs.sum(axis=(0, 1))
        if densities.min() < -_SAFE_EXPONENT:
            densities.clip(-_SAFE_EXPONENT, _SAFE_EXPONENT, out=densities)
        self._parts, self._sums = densities, np.ones(densities.shape[1]) @ np.exp(
            densities, out=densities
        )
        return design[:, 0], np.log(self._sums).sum(axis=0) + log_offsets

    def _by_rung(self, importance_weights: np.ndarray) -> np.ndarray:
        return (self._parts @ (importance_weights / self._sums)[:, :, None])[:, :, 0]


def _estimate_log_likelihood(
    probabilities: np.ndarray,
    counts: np.ndarray,
    proposal: _Proposal,
    sampling: Sampling,
) -> tuple[float, float]:
    """Estimate one document's log-likelihood and its standard error.

    The first batch of draws is a warm-up, used only to adapt the proposal.
    """

    def sample_log_weights() -> np.ndarray:
        log_draws, log_densities = proposal.draw()
        max_logs = log_draws.max(axis=0)
        likelihoods = probabilities @ np.exp(log_draws - max_logs)
        if may_underflow:
            np.maximum(likelihoods, EPSILON, out=likelihoods)
        return (
            counts @ np.log(likelihoods, out=likelihoods)
            + doc_length * max_logs
            - log_densities
        )

    doc_length = counts.sum()
    alpha_sum = proposal.alpha.sum()
    may_underflow = probabilities.min() < EPSILON
    batch_log_weights = sample_log_weights()
    log_weights = np.empty(0)
    error = math.inf
    while error > sampling.standard_error and len(log_weights) < sampling.most_draws:
        proposal.adapt(batch_log_weights)
        batch_log_weights = sample_log_weights()
        log_weights = np.concatenate([log_weights, batch_log_weights])
        weights = _softmax(log_weights)
        error = math.sqrt(max(weights @ weights - 1 / len(weights), 0))
    log_mean = log_weights.max() - math.log(weights.max() * len(weights))
    return (
        log_mean + math.lgamma(alpha_sum) - math.lgamma(alpha_sum + doc_length),
        error,
    )


def _softmax(log_weights: np.ndarray) -> np.ndarray:
    weights = np.exp(log_weights - log_weights.max())
    return weights / weights.sum()

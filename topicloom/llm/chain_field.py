"""A linear-chain conditional random field (CRF) with binary labels (Lafferty et al., 2001).

Sequences are concatenated into one array; ``offsets`` marks where each starts.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from topicloom.llm.learning import minimise

_MAX_LOG_ODDS = 100


class Marginals(NamedTuple):
    """Per-position probability of label 1, expected transition counts and the log normaliser."""

    marginals: np.ndarray
    pairs: np.ndarray
    log_normaliser: float


@dataclass(frozen=True)
class LinearChainCrf:
    """A CRF with emission weights for label 1 and transition scores for adjacent labels.

    The columns of ``weights`` apply to the features of the previous, current and next position,
    respectively.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, n_steps: int
    ) -> LinearChainCrf:
        """Fit by MAP estimation with a standard normal prior on all parameters."""
        same_chain = _same_chain_mask(offsets)
        pair_counts = np.bincount(
            (2 * labels[:-1] + labels[1:])[same_chain], minlength=4
        ).reshape(2, 2)

        def build_crf(parameters: np.ndarray) -> LinearChainCrf:
            return cls(parameters[4:].reshape(-1, 3), parameters[:4].reshape(2, 2))

        def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            crf = build_crf(parameters)
            posterior = crf.beliefs(features, offsets)
            score = (
                crf.log_odds(features, offsets) @ labels
                + (crf.transitions * pair_counts).sum()
            )
            errors = np.zeros((len(labels), 3))
            errors[:, 1] = posterior.marginals - labels
            errors[:-1, 0], errors[1:, 2] = (
                errors[1:, 1] * same_chain,
                errors[:-1, 1] * same_chain,
            )
            gradient = (
                np.append(posterior.pairs - pair_counts, features.T @ errors)
                + parameters
            )
            return (
                posterior.log_normaliser - score + parameters @ parameters / 2,
                gradient,
            )

        return build_crf(
            minimise(loss_and_gradient, np.zeros(4 + 3 * features.shape[1]), n_steps)
        )

    def log_odds(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Score label 1 from each position's and its neighbours' features, ignoring transitions."""
        same_chain = _same_chain_mask(offsets)
        prev_scores, scores, next_scores = (features @ self.weights).T
        scores[1:] += prev_scores[:-1] * same_chain
        scores[:-1] += next_scores[1:] * same_chain
        return scores.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)

    def beliefs(self, features: np.ndarray, offsets: np.ndarray) -> Marginals:
        """Compute marginals with the forward-backward algorithm."""
        same_chain = _same_chain_mask(offsets)
        max_length = np.diff(offsets).max(initial=0)
        potentials = np.ones((2, 2, len(features)))
        potentials[:, :, 1:] = np.where(
            same_chain, np.exp(self.transitions)[:, :, None], 1
        )
        potentials[:, 1] *= np.exp(self.log_odds(features, offsets))
        forward = _prefix_products(potentials, max_length).sum(axis=0)
        backward = np.ones_like(forward)
        suffix_products = _prefix_products(
            potentials[:, :, :0:-1].swapaxes(0, 1), max_length
        )
        backward[:, :-1] = suffix_products.sum(axis=0)[:, ::-1]
        unary = forward * backward
        pairwise = forward[:, None, :-1] * potentials[:, :, 1:] * backward[None, :, 1:]
        scale_factors = (np.roll(forward, 1, axis=1) * potentials.sum(axis=1)).sum(
            axis=0
        )
        return Marginals(
            unary[1] / unary.sum(axis=0),
            pairwise @ (same_chain / pairwise.sum(axis=(0, 1))),
            np.log(scale_factors).sum(),
        )


def _same_chain_mask(offsets: np.ndarray) -> np.ndarray:
    """Return whether each position after the first is in the same chain as its predecessor."""
    same_chain = np.ones(offsets[-1] + 1, np.bool_)
    same_chain[offsets] = False
    return same_chain[1:-1]


def _prefix_products(matrices: np.ndarray, reach: int) -> np.ndarray:
    """Return each position's normalised product of at least the last ``reach`` 2 x 2 matrices.

    The scan doubles its window on every pass, so a million positions take twenty passes. A chain's
    first matrix has identical rows, which cancels the effect of any preceding chains.
    """
    products = np.ascontiguousarray(matrices / matrices.sum(axis=(0, 1)))
    span = 1
    while span < reach:
        left = products[:, :, :-span]
        right = products[:, :, span:]
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, :, span:] = combined / combined.sum(axis=(0, 1))
        span *= 2
    return products

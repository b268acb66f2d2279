"""Topic model settings."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

EM, ONLINE = "em", "online"
AUTOMATIC = -1.0


@dataclass(frozen=True)
class LdaSettings:
    """Validated LDA settings, with automatic priors resolved.

    Attributes:
        k: the number of topics.
        optimizer: ``em`` (expectation-maximisation) or ``online`` (variational Bayes),
            case-insensitive.
        iterations: passes over the corpus for ``em``, mini-batches for ``online``.
        alpha: the document-topic prior, a scalar or one value per topic. -1 selects ``50 / k + 1``
            for ``em`` and ``1 / k`` for ``online``. Stored as a tuple of ``k`` values.
        beta: the topic-term prior. -1 selects 1.1 for ``em`` and ``1 / k`` for ``online``.
        seed: determines the initialisation and mini-batches, regardless of input partitioning.
        checkpoint_interval: the number of iterations between checkpoints.
        learn_alpha: let ``online`` training learn one alpha per topic, starting from ``alpha``.
    """

    k: int = 10
    optimizer: str = EM
    iterations: int = 20
    alpha: float | Sequence[float] = AUTOMATIC
    beta: float = AUTOMATIC
    seed: int = 0
    checkpoint_interval: int = 10
    learn_alpha: bool = False

    def __post_init__(self) -> None:
        optimizer = self.optimizer.lower()
        if optimizer not in (EM, ONLINE):
            raise ValueError(
                f"the optimizer must be {EM} or {ONLINE}, not {self.optimizer!r}"
            )
        if self.learn_alpha and optimizer != ONLINE:
            raise ValueError(f"only {ONLINE} training can learn alpha")
        for name in ("k", "iterations", "checkpoint_interval"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")

        alpha = np.atleast_1d(self.alpha).astype(float).tolist()
        if alpha == [AUTOMATIC]:
            alpha = [50 / self.k + 1 if optimizer == EM else 1 / self.k]
        if len(alpha) == 1:
            alpha *= self.k
        if len(alpha) != self.k:
            raise ValueError(f"alpha has {len(alpha)} values for {self.k} topics")
        beta = float(self.beta)
        if beta == AUTOMATIC:
            beta = 1.1 if optimizer == EM else 1 / self.k

        lower_bound = 1 if optimizer == EM else 0
        if not all(lower_bound < prior < math.inf for prior in (*alpha, beta)):
            raise ValueError(f"{optimizer} needs alpha and beta above {lower_bound}")
        for name, value in (
            ("optimizer", optimizer),
            ("alpha", tuple(alpha)),
            ("beta", beta),
        ):
            object.__setattr__(self, name, value)

    def require(self, optimizer: str, operation: str) -> None:
        if self.optimizer != optimizer:
            raise ValueError(
                f"{operation} needs an {optimizer} model, not an {self.optimizer} one"
            )

"""Shared classifier training utilities: bounded sampling of labelled texts, and optimizers."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    when,
    xxhash64,
)

from topicloom.operators.joins import union_all
from topicloom.runtime.storage import materialize

# A single text may use at most 1 / MIN_TEXTS of the sample's byte budget.
MIN_TEXTS = 64

_MOMENTUM, _SCALE_MEMORY = 0.9, 0.99
_LBFGS_HISTORY_SIZE = 30


@dataclass(frozen=True)
class SampleLimits:
    """Caps on a training sample's negatives (label 0), positives (label 1) and total text bytes."""

    negatives: int
    positives: int
    text_bytes: int = 24 << 20


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits
) -> tuple[pa.Array, np.ndarray]:
    """Sample full texts with their ``labels(doc_id, label)``, in deterministic shuffled order.

    Rows with a null id or a label other than 0 or 1 are ignored. Each id yields one example per
    distinct label, using its lexicographically smallest text. Texts larger than 1/64 of the byte
    budget are dropped rather than truncated.
    """
    max_counts = {0: limits.negatives, 1: limits.positives}
    valid_labels = (
        labels.filter(col("label").isin(0, 1))
        .select("doc_id", col("label").cast("int"), xxhash64("doc_id").alias("draw"))
        .distinct()
        .join(documents.select("doc_id").distinct(), "doc_id", "semi")
    )
    sampled_labels = union_all(
        valid_labels.filter(col("label") == label).orderBy("draw").limit(count)
        for label, count in max_counts.items()
    )
    examples = materialize(
        documents.select("doc_id", coalesce("text", lit("")).alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .filter(octet_length("text") <= limits.text_bytes // MIN_TEXTS)
        .groupBy("draw", "label")
        .agg(F.min("text").alias("text"))
    )
    byte_budgets = {
        label: limits.text_bytes * n / sum(max_counts.values())
        for label, n in max_counts.items()
    }
    cutoffs = {}
    for id_hash, label, size in sorted(
        examples.withColumn("text", octet_length("text")).collect()
    ):
        byte_budgets[label] -= size
        if byte_budgets[label] >= 0:
            cutoffs[label] = id_hash
    cutoff = when(col("label") == 0, cutoffs.get(0)).otherwise(cutoffs.get(1))
    sample = examples.filter(col("draw") <= cutoff).toArrow()
    sample = sample.sort_by([("draw", "ascending"), ("label", "ascending")])
    return sample["text"].combine_chunks(), sample["label"].to_numpy()


def descend(
    parameters: Sequence[np.ndarray],
    grad_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    learning_rates: Sequence[float | np.ndarray],
) -> None:
    """Update ``parameters`` in place with Adam (Kingma and Ba, 2015), decaying the rates to zero."""
    first_moments = [np.zeros_like(param) for param in parameters]
    second_moments = [np.zeros_like(param) for param in parameters]
    for step in range(1, steps + 1):
        lr_scale = min(1, 2 * (steps + 1 - step) / steps) / (1 - _MOMENTUM**step)
        grads = grad_fn()
        for param, grad, m, v, lr in zip(
            parameters, grads, first_moments, second_moments, learning_rates
        ):
            m += (1 - _MOMENTUM) * (grad - m)
            v += (1 - _SCALE_MEMORY) * (grad**2 - v)
            param -= (
                lr_scale * lr * m / (np.sqrt(v / (1 - _SCALE_MEMORY**step)) + 1e-12)
            )


def minimise(
    loss_and_grad: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise a strictly convex loss with at most ``max_iter`` L-BFGS steps (Nocedal, 1980)."""
    (loss, grad), history = loss_and_grad(x), deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(grad, list(history))
        while not (trial := loss_and_grad(x + step))[0] <= loss + 1e-4 * grad @ step:
            step /= 2
        if loss - trial[0] <= 1e-7 * abs(loss):
            break
        history.append((step, trial[1] - grad))
        x, (loss, grad) = x + step, trial
    return x


def _apply_inverse_hessian(
    grad: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return grad / max(1, np.linalg.norm(grad))
    result, alphas = grad.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    last_step, last_grad_diff = history[-1]
    result *= last_step @ last_grad_diff / (last_grad_diff @ last_grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += step * (alpha - grad_diff @ result / (step @ grad_diff))
    return result

"""Brute-force reference implementations that process one document at a time."""

import math
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import regex

from tests.comparing import read_table_rows

log_gamma = np.vectorize(math.lgamma)


def digamma(x):
    """Compute digamma from its series definition, approximating the tail with an integral."""
    x, num_terms = np.asarray(x, float), 200
    tail = np.log(x + num_terms - 0.5) + 1 / (24 * (x + num_terms - 0.5) ** 2)
    return tail - (1 / (x[..., None] + np.arange(num_terms))).sum(axis=-1)


def segment_longest_match(text, words):
    normalized = regex.sub(
        "[０-９Ａ-Ｚａ-ｚ]", lambda m: chr(ord(m[0]) - 0xFEE0), text or ""
    ).lower()
    tokens = []
    for han, latin in regex.findall(
        r"(\p{Script=Han}+)|([\p{Script=Latin}0-9]+)", normalized
    ):
        tokens += [latin] if latin else []
        while han:
            tokens.append(
                max(
                    [han[0], *(word for word in words if han.startswith(word))], key=len
                )
            )
            han = han[len(tokens[-1]) :]
    return tokens


def dirichlet_kl_divergence(p, q):
    normalizers = (
        math.lgamma(p.sum())
        - math.lgamma(q.sum())
        - (log_gamma(p) - log_gamma(q)).sum()
    )
    return normalizers + ((p - q) * (digamma(p) - digamma(p.sum()))).sum()


def purity(pairs):
    """Return the fraction of ``(group, label)`` pairs that have their group's most common label."""
    groups = defaultdict(Counter)
    for group, label in pairs:
        groups[group][label] += 1
    return sum(max(c.values()) for c in groups.values()) / sum(
        c.total() for c in groups.values()
    )


@dataclass
class ReferenceModel:
    terms: list
    mass: np.ndarray
    alpha: np.ndarray
    beta: float
    iterations: int = 0

    @classmethod
    def saved(cls, data_dir, name):
        (row,) = [
            r
            for r in read_table_rows(data_dir, "saved_models")
            if r["model_name"] == name
        ]
        terms = [
            r
            for r in read_table_rows(data_dir, "model_terms")
            if r["model_name"] == name
        ]
        terms.sort(key=lambda term: term["term_index"])
        mass = np.array([term["mass"] for term in terms])
        alpha = np.array(row["alpha"])
        return cls(
            [t["term"] for t in terms], mass, alpha, row["beta"], row["max_iterations"]
        )

    def known(self, tokens):
        tokens = set(tokens or [])
        return [index for index, term in enumerate(self.terms) if term in tokens]

    def expected_logs(self, term_ids):
        return digamma(self.mass[term_ids]) - digamma(self.mass.sum(axis=0))

    def solve(self, term_ids, counts=1.0):
        """Infer a document's variational gamma and its per-term topic responsibilities."""
        expected_logs = self.expected_logs(term_ids)
        gamma = self.alpha + len(term_ids) / len(self.alpha)
        while True:
            scores = expected_logs + digamma(gamma)
            responsibilities = np.exp(scores - scores.max(axis=1, keepdims=True))
            responsibilities *= (counts / responsibilities.sum(axis=1))[:, None]
            prev_gamma = gamma
            gamma = self.alpha + responsibilities.sum(axis=0)
            if np.abs(gamma - prev_gamma).max() < 1e-12 * gamma.sum():
                return gamma, responsibilities

    def mixture(self, tokens):
        term_ids = self.known(tokens)
        if not term_ids:
            return np.zeros(len(self.alpha))
        gamma, _ = self.solve(term_ids)
        return gamma / gamma.sum()

    def document_bound(self, term_ids):
        gamma, _ = self.solve(term_ids)
        scores = self.expected_logs(term_ids) + digamma(gamma) - digamma(gamma.sum())
        return np.logaddexp.reduce(scores, axis=1).sum() - dirichlet_kl_divergence(
            gamma, self.alpha
        )

    def topic_bound(self):
        prior = np.full(len(self.terms), self.beta)
        return -sum(dirichlet_kl_divergence(topic, prior) for topic in self.mass.T)

    def phi(self):
        smoothed = self.mass + self.beta - 1
        return smoothed / smoothed.sum(axis=0)

    def theta(self, term_phi):
        counts = np.full(len(self.alpha), len(term_phi) / len(self.alpha))
        for _ in range(20):
            responsibilities = term_phi * (counts + self.alpha - 1)
            counts = (
                responsibilities / responsibilities.sum(axis=1, keepdims=True)
            ).sum(axis=0)
        return (counts + self.alpha - 1) / (counts + self.alpha - 1).sum()

"""Retrain a deployed model while keeping its topic IDs stable."""

from __future__ import annotations

from dataclasses import replace

import numpy as np

from topicloom.functions.arrays import array_from_template
from topicloom.lda.corpus import Corpus
from topicloom.lda.matrix import TermMatrix
from topicloom.lda.model import TopicModel
from topicloom.lda.persistence import load_model, save_model
from topicloom.lda.settings import LdaSettings
from topicloom.lda.training import train
from topicloom.operators.joins import union_named
from topicloom.operators.topic_matching import align_topics


def retrain_keeping_numbers(
    earlier: TopicModel,
    corpus: Corpus,
    output: str,
    iterations: int = LdaSettings.iterations,
    checkpoint_folder: str | None = None,
) -> TopicModel:
    """Retrain from scratch with an earlier model's settings, reusing the IDs of its matching topics.

    Topics are matched one-to-one to maximize the total similarity from :func:`align_topics`. The
    model is saved to ``output``, with each topic's ``similarity`` to its match recorded in its
    notes, then reloaded and returned.
    """
    settings = replace(earlier.settings, iterations=iterations)
    retrained = train(corpus, settings, checkpoint_folder)
    old_terms, new_terms = (
        model.terms.select("term", "mass") for model in (earlier, retrained)
    )
    terms_by_model = {"earlier": old_terms, "new": new_terms}
    pairs = (
        align_topics(union_named(terms_by_model, "model_name"))
        .filter("model_a = 'earlier'")
        .toArrow()
    )
    similarity = np.zeros((settings.k, settings.k))
    similarity[pairs["topic_a"].to_numpy(), pairs["topic_b"].to_numpy()] = pairs[
        "similarity"
    ]

    topic_order = solve_max_assignment(similarity).tolist()
    terms = retrained.terms.withColumn(
        "mass", array_from_template("mass[{}]", topic_order)
    )
    aligned_model = TopicModel(
        replace(
            settings, alpha=[retrained.settings.alpha[topic] for topic in topic_order]
        ),
        terms,
        TermMatrix.headless(terms, retrained.matrix.size, settings.k),
        retrained.iterations_run,
        {
            **retrained.notes,
            "similarity": similarity[range(settings.k), topic_order].tolist(),
        },
        analyzer=retrained.analyzer,
    )
    save_model(aligned_model, output)
    return load_model(earlier.matrix.spark, output)


def solve_max_assignment(weights: np.ndarray) -> np.ndarray:
    """Return each row's column in the maximum-weight assignment of a square matrix.

    Uses the Hungarian algorithm: each row is added along the shortest augmenting path to an
    unassigned column. Column potentials keep reduced costs non-negative, as Dijkstra's algorithm
    requires.
    """
    size = len(weights)
    potentials = np.zeros(size)
    col_to_row = np.full(size, -1)
    row_to_col = np.full(size, -1)
    for new_row in range(size):
        costs = potentials - weights[new_row]
        predecessors = np.full(size, new_row)
        visited = np.zeros(size, bool)
        while (
            row := col_to_row[col := np.where(visited, np.inf, costs).argmin()]
        ) >= 0:
            visited[col] = True
            edge_costs = potentials - weights[row]
            candidate_costs = costs[col] + edge_costs - edge_costs[col]
            improved = ~visited & (candidate_costs < costs)
            costs[improved], predecessors[improved] = candidate_costs[improved], row
        potentials[visited] += costs[col] - costs[visited]
        while col >= 0:
            row = col_to_row[col] = predecessors[col]
            col, row_to_col[row] = row_to_col[row], col
    return row_to_col

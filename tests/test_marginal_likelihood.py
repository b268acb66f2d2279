import math
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pytest

from tests import brute_force
from tests.building import TERMS_SCHEMA, collect_column, make_documents_df, make_model
from tests.comparing import read_table_rows
from topicloom.lda import marginal
from topicloom.lda.bags import Bags
from topicloom.lda.marginal import Sampling, marginal_likelihoods
from topicloom.lda.model import TopicModel
from topicloom.lda.settings import ONLINE, LdaSettings
from topicloom.plans.model_comparison import compare_models
from topicloom.queries import evaluation
from topicloom.runtime.batches import create_local_dataframe


def exact_log_likelihood(probabilities, alpha):
    """Compute the exact log-likelihood by summing over all word-topic assignments."""
    states = {(0,) * len(alpha): 1.0}
    for n_seen, word_probs in enumerate(probabilities):
        next_states = defaultdict(float)
        for counts, state_prob in states.items():
            for topic, count in enumerate(counts):
                next_counts = (*counts[:topic], count + 1, *counts[topic + 1 :])
                topic_prob = (alpha[topic] + count) / (sum(alpha) + n_seen)
                next_states[next_counts] += state_prob * topic_prob * word_probs[topic]
        states = next_states
    return math.log(sum(states.values()))


def importance_sampled_log_likelihood(probabilities, alpha, n_samples=10_000, dof=6):
    """Estimate a longer document's log-likelihood with a Student's t proposal at the log-odds mode."""
    theta = alpha / alpha.sum()
    n_dims = len(alpha) - 1
    for _ in range(100):
        responsibilities = probabilities * theta / (probabilities @ theta)[:, None]
        counts = alpha + responsibilities.sum(axis=0)
        theta = counts / counts.sum()
    precision = (
        np.diag(alpha) + responsibilities.T @ responsibilities - np.outer(counts, theta)
    )
    cholesky = np.linalg.cholesky(np.linalg.inv(precision[1:, 1:]))
    rng = np.random.default_rng(0)
    samples = rng.normal(size=(n_samples, n_dims)) / np.sqrt(
        rng.chisquare(dof, (n_samples, 1))
    )
    log_theta = np.log(theta) + np.pad(
        math.sqrt(dof) * samples @ cholesky.T, [(0, 0), (1, 0)]
    )
    log_theta -= np.logaddexp.reduce(log_theta, axis=1, keepdims=True)
    log_prior = (
        log_theta @ alpha
        + math.lgamma(alpha.sum())
        - brute_force.log_gamma(alpha).sum()
    )
    log_norm = math.lgamma((dof + n_dims) / 2) - math.lgamma(dof / 2)
    log_norm -= n_dims / 2 * math.log(dof * math.pi) + np.log(np.diag(cholesky)).sum()
    log_proposal = log_norm - (dof + n_dims) / 2 * np.log1p((samples**2).sum(axis=1))
    log_weights = (
        np.log(np.exp(log_theta) @ probabilities.T).sum(axis=1)
        + log_prior
        - log_proposal
    )
    return np.logaddexp.reduce(log_weights) - math.log(n_samples)


@pytest.mark.parametrize(
    "alpha", [[6] * 4, [0.05, 0.1, 0.5, 2], [0.001] * 4, [0.5]], ids=str
)
def test_estimates_match_exact_enumeration(spark, alpha):
    rng = np.random.default_rng(1)
    mass = rng.gamma(0.3, size=(40, len(alpha))) + 1e-9
    documents = [rng.choice(40, 1 + i % 14, replace=False) for i in range(56)]
    model = make_model(spark, mass, LdaSettings(len(alpha), ONLINE, alpha=alpha))
    tokens_df = make_documents_df(
        spark, [[f"w{term}" for term in terms] for terms in documents]
    )
    actual = collect_column(
        marginal_likelihoods(tokens_df, model, Sampling(0.01)), "log_likelihood"
    )
    exact = [
        exact_log_likelihood((mass / mass.sum(axis=0))[terms], alpha)
        for terms in documents
    ]
    np.testing.assert_allclose(actual, exact, atol=0.05)


def test_long_document_with_disjoint_topics_matches_closed_form(spark):
    sizes = np.array([3_000, 900, 1, 0])
    alpha = np.array([0.1, 0.2, 0.3, 0.4])
    model = make_model(
        spark, np.eye(4).repeat(3_000, axis=0), LdaSettings(4, ONLINE, alpha=alpha)
    )
    tokens = [
        f"w{3_000 * topic + i}" for topic, size in enumerate(sizes) for i in range(size)
    ]
    log_gamma_ratio = (
        brute_force.log_gamma(alpha + sizes) - brute_force.log_gamma(alpha)
    ).sum()
    exact = (
        log_gamma_ratio - math.lgamma(1 + sizes.sum()) - sizes.sum() * math.log(3_000)
    )
    actual = marginal_likelihoods(make_documents_df(spark, [tokens]), model).first()
    assert (
        actual.log_likelihood == pytest.approx(exact, abs=0.2)
        and actual.standard_error <= 0.05
    )


def test_estimate_depends_only_on_document_terms_and_seed(spark, request):
    mass = np.random.default_rng(2).random((30, 3))
    settings = LdaSettings(3)
    token_lists = [
        ["w1", "w29", "w7"],
        ["w7", None, "w1", "W2", "w29", "w1"],
        None,
        [],
        ["other"],
    ]
    documents = make_documents_df(spark, token_lists)

    def compute_scores(seed=0):
        model = make_model(spark, mass, settings)
        scores_df = marginal_likelihoods(documents, model, Sampling(seed=seed))
        return collect_column(scores_df, "log_likelihood")

    first, *others = compute_scores()
    assert others == [first, 0, 0, 0] and compute_scores(seed=1)[0] != first
    request.getfixturevalue("tiny_broadcasts")
    assert compute_scores() == pytest.approx([first, *others])


def test_models_are_compared_on_shared_vocabulary(spark, tmp_path):
    models = {
        "small": make_model(spark, [[1], [3]], LdaSettings(1)),
        "large": make_model(spark, [[1], [1], [98]], LdaSettings(1, ONLINE)),
    }
    documents = make_documents_df(spark, [["w0", "w1", "w2"], ["w1"], None])
    totals = compare_models(
        models, documents, str(tmp_path), Sampling(0.002)
    ).totals.collect()
    expected = {"small": math.log(1 / 4 * 9 / 16) / 3, "large": math.log(1 / 2)}
    averages = {row.model_name: row.avg_log_likelihood for row in totals}
    assert averages == pytest.approx(expected, abs=0.005)
    disjoint_model = TopicModel.from_terms(
        LdaSettings(1), create_local_dataframe(spark, [(0, "x", [1.0])], TERMS_SCHEMA)
    )
    scores_df = compare_models(
        {**models, "apart": disjoint_model}, documents, str(tmp_path)
    ).documents
    assert [row[2:] for row in scores_df.collect()] == [(0, 0, 0)] * 9


def test_saved_model_estimates_match_importance_sampling_reference(spark, sample_dir):
    rows = evaluation.doc_marginal_likelihood(spark, sample_dir).collect()
    models = {
        name: brute_force.ReferenceModel.saved(sample_dir, name)
        for name in {row[0] for row in rows}
    }
    shared_terms = set.intersection(*(set(model.terms) for model in models.values()))
    documents = {
        row["doc_id"]: row["tokens"]
        for row in read_table_rows(sample_dir, "segmented_docs")
    }
    assert len(rows) == 3 * len(documents)
    for name, model in models.items():
        probabilities = model.mass / model.mass[model.known(shared_terms)].sum(axis=0)
        errors = []
        for _, doc_id, n_terms, estimate in (
            row for row in rows if row.model_name == name
        ):
            term_ids = model.known(shared_terms.intersection(documents[doc_id] or []))
            errors.append(
                abs(
                    estimate
                    - importance_sampled_log_likelihood(
                        probabilities[term_ids], model.alpha
                    )
                )
            )
            assert n_terms == len(term_ids) and errors[-1] <= 2 - 0.002 * estimate
        assert np.quantile(errors, 0.95) <= 0.25


def test_proposals_are_initialized_per_batch_and_adapted_only_between_draws(
    monkeypatch,
):
    mass = np.random.default_rng(2).random((30, 3))
    calls = Counter()
    bags = Bags(
        np.arange(0, 31, 3), np.arange(30), np.ones(30), mass / mass.sum(axis=0)
    )
    model = SimpleNamespace(
        settings=LdaSettings(3),
        matrix=SimpleNamespace(totals=mass.sum(axis=0)),
        score_bags=lambda documents, weight_fn, solve_fn, *_: solve_fn(bags),
    )

    def count_calls(target, name):
        original = getattr(target, name)
        monkeypatch.setattr(
            target, name, lambda *args: calls.update([name]) or original(*args)
        )

    count_calls(marginal, "log_gamma")
    count_calls(marginal._Proposal, "draw")
    count_calls(marginal._Proposal, "adapt")
    actual = marginal_likelihoods(None, model)["log_likelihood"]
    exact = [
        exact_log_likelihood(word_probs, model.settings.alpha)
        for word_probs in bags.head.reshape(10, 3, 3)
    ]
    np.testing.assert_allclose(actual, exact, atol=0.15)
    assert calls["log_gamma"] == 2 and calls["adapt"] == calls["draw"] - 10

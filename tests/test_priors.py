from dataclasses import replace

import numpy as np
import pytest

from tests import brute_force
from tests.building import make_documents_df, collect_term_masses, make_model
from tests.comparing import read_table_rows
from topicloom.lda.corpus import Corpus
from topicloom.lda.online import fit_online
from topicloom.lda.priors import optimize_prior, apply_newton_step, refit_prior
from topicloom.lda.settings import ONLINE, LdaSettings
from topicloom.lda.special import trigamma
from topicloom.lda.training import resume
from topicloom.operators.vocabulary import vectorize
from topicloom.queries import training

TRUE_ALPHA = np.array([0.1, 0.3, 0.9])


def make_synthetic_documents(spark, count):
    """Generate documents from the ``TRUE_ALPHA`` prior, using disjoint topics of ten terms each."""
    rng = np.random.default_rng(0)
    mixtures = rng.dirichlet(TRUE_ALPHA, count).repeat(10, axis=1) / 10
    token_lists = [
        [f"w{term}" for term in rng.choice(30, 80, p=mixture)] for mixture in mixtures
    ]
    return make_documents_df(spark, [*token_lists, [], None])


def test_trigamma_matches_series_expansion():
    x = np.array([1e-6, 0.3, 1, 17.5, 1e6])
    series = (1 / (x[:, None] + np.arange(10_000)) ** 2).sum(axis=1) + 1 / (x + 9_999.5)
    np.testing.assert_allclose(trigamma(x), series, rtol=1e-10)


@pytest.mark.parametrize("start", [1e-3, 1.0, 50.0])
def test_newton_method_recovers_prior_from_exact_statistics(start):
    alpha = np.array([0.02, 0.4, 3.0, 11.0])
    mean_log_theta = brute_force.digamma(alpha) - brute_force.digamma(alpha.sum())
    np.testing.assert_allclose(
        optimize_prior(np.full(4, start), mean_log_theta), alpha, rtol=1e-5
    )


def test_newton_step_matches_full_hessian_and_is_noop_for_single_topic():
    alpha = np.array([0.5, 0.6, 0.7])
    mean_log_theta = np.array([-2.5, -2.0, -1.0])
    gradient = (
        mean_log_theta - brute_force.digamma(alpha) + brute_force.digamma(alpha.sum())
    )
    step = np.linalg.solve(np.diag(trigamma(alpha)) - trigamma(alpha.sum()), gradient)
    np.testing.assert_allclose(
        apply_newton_step(alpha, mean_log_theta, 0.1), alpha + 0.1 * step
    )
    assert apply_newton_step(np.ones(1), np.zeros(1)) == 1


def test_refit_prior_recovers_true_alpha_from_true_topics(spark):
    mass = 1e-2 + 1e4 * np.eye(3).repeat(10, axis=0)
    model = make_model(spark, mass, LdaSettings(3, ONLINE))
    vectors = vectorize(
        make_synthetic_documents(spark, 3_000), model.vocabulary, binary=False
    )
    learned_alpha = refit_prior(model, vectors).settings.alpha
    np.testing.assert_allclose(learned_alpha, TRUE_ALPHA, rtol=0.25)


def test_alpha_learning_is_opt_in_resumable_and_recovers_true_ranking(
    spark, tmp_path, configured
):
    corpus = Corpus.from_tokens(
        make_synthetic_documents(spark, 1_000), drop_top=0, binary=False
    )
    settings = LdaSettings(3, ONLINE, iterations=12, learn_alpha=True)
    model = fit_online(corpus, settings, str(tmp_path))
    terms, mass = collect_term_masses(model)
    true_topics = [
        int(terms[top_term_idx][1:]) // 10 for top_term_idx in mass.argmax(axis=0)
    ]
    assert np.argsort(model.settings.alpha).tolist() == np.argsort(true_topics).tolist()
    # Topics have not converged after twelve mini-batches, so only the ranking matches TRUE_ALPHA.
    assert max(model.settings.alpha) > 2 * min(model.settings.alpha)
    with configured({"spark.topicloom.broadcastBytes": "480"}):
        assert resume(spark, str(tmp_path)).settings.alpha == pytest.approx(
            model.settings.alpha
        )
    fixed_alpha_settings = replace(settings, iterations=2, learn_alpha=False)
    assert fit_online(corpus, fixed_alpha_settings).settings == fixed_alpha_settings
    with pytest.raises(ValueError, match="learn alpha"):
        LdaSettings(learn_alpha=True)


def test_learned_prior_outperforms_symmetric_priors_and_is_reused_in_refit(
    spark, corpus_dir
):
    result_pdf = (
        training.learn_priors_and_refit(spark, corpus_dir)
        .orderBy("term", "topic")
        .toPandas()
    )
    learned, refit = (
        result_pdf[result_pdf.stage == stage] for stage in ("learned", "refit")
    )
    alpha = learned.alpha.to_numpy()[:10]
    assert (
        alpha.max() >= 1.2 * alpha.min() and refit.alpha.tolist()[:10] == alpha.tolist()
    )
    assert set(result_pdf.beta) == {0.1} and len(refit) > len(learned)
    for stage in (refit, learned):
        mass = stage.mass.to_numpy().reshape(-1, 10)
        weights = mass / mass.sum(axis=0)
        assert np.corrcoef(mass.sum(axis=1), stage.n[::10])[0, 1] >= 0.8
        assert (
            np.abs(weights[:, :, None] - weights[:, None, :]).sum(axis=0).max() >= 0.2
        )

    model = brute_force.ReferenceModel(learned.term[::10].tolist(), mass, alpha, 0.1)
    train_term_ids = (
        model.known(row["tokens"])
        for row in read_table_rows(corpus_dir, "segmented_docs")
        if not row["published_at"]
        or row["published_at"].date() < training.HELD_OUT_FROM
    )
    documents = list(filter(None, train_term_ids))
    learned_bound, *symmetric_bounds = (
        sum(map(replace(model, alpha=prior).document_bound, documents))
        for prior in (alpha, np.full(10, 0.1), np.full(10, alpha.mean()))
    )
    assert learned_bound > max(symmetric_bounds)

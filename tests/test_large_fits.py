"""Fits that exceed the driver memory limit keep the matrix on executors and yield the same models."""

from dataclasses import replace

import numpy as np
import pytest
from pytest import approx

from tests.building import collect_column, make_documents_df, make_synthetic_token_lists
from tests.test_training import (
    SHORT_RUN_SETTINGS,
    assert_same_masses,
    simulate_executor_loss,
)
from topicloom.lda import training
from topicloom.lda.corpus import Corpus
from topicloom.lda.em import EmRun
from topicloom.lda.exchange import ShuffleEmRun, select_run_class
from topicloom.lda.grouped import train_per_group
from topicloom.lda.settings import LdaSettings
from topicloom.lda.training import finish, resume, train, train_until_converged
from topicloom.plans.retraining import retrain_keeping_numbers
from topicloom.runtime.batches import create_local_dataframe
from topicloom.runtime.limits import DRIVER_BYTES, GROUP_ENTRIES

TOKEN_LISTS = [
    [*tokens, f"name{n}"] for n, tokens in enumerate(make_synthetic_token_lists(60))
]


@pytest.fixture(scope="module")
def corpus(spark):
    return Corpus.from_tokens(
        make_documents_df(spark, [*TOKEN_LISTS, None, []]), drop_top=0, binary=False
    )


@pytest.fixture(scope="module")
def short_fit(corpus):
    return train(corpus, SHORT_RUN_SETTINGS)


@pytest.fixture
def on_executors(configured, monkeypatch):
    """Calls a function so that it fails if any pass sends its sums to the driver."""

    def fail_on_driver_aggregation(*_):
        raise AssertionError("a pass sent its sums to the driver")

    def run_on_executors(func, *args):
        with configured({DRIVER_BYTES: "0"}), monkeypatch.context() as patch:
            patch.setattr("topicloom.lda.em.add_up", fail_on_driver_aggregation)
            return func(*args)

    return run_on_executors


def test_driver_limit_is_cumulative_across_iterations(corpus):
    assert (
        select_run_class([LdaSettings(iterations=1)], 100_000, corpus.vectors) is EmRun
    )
    assert (
        select_run_class([LdaSettings(iterations=50)], 100_000, corpus.vectors)
        is ShuffleEmRun
    )


def test_large_fit_matches_driver_fit(corpus, short_fit, on_executors):
    model = on_executors(train, corpus, SHORT_RUN_SETTINGS)
    assert_same_masses(model, short_fit)
    assert model.notes == approx(short_fit.notes)
    for name in ("indices", "counts"):
        assert collect_column(model.documents, name) == collect_column(
            short_fit.documents, name
        )
    counts, expected = (
        collect_column(fit.documents, "topic_counts") for fit in (model, short_fit)
    )
    np.testing.assert_allclose(counts, expected)


def test_large_group_models_match_single_task_models(spark, configured, on_executors):
    rows = [
        (n, ["a", "b", None][n % 3], tokens) for n, tokens in enumerate(TOKEN_LISTS)
    ]
    documents = create_local_dataframe(
        spark, rows, "doc_id bigint, source string, tokens array<string>"
    )

    def train_and_collect_masses():
        fitted = train_per_group(documents, "source", LdaSettings(k=2, iterations=3))
        return [row.mass for row in fitted.orderBy("source", "term").collect()]

    expected = train_and_collect_masses()
    with configured({GROUP_ENTRIES: "1"}):
        np.testing.assert_allclose(on_executors(train_and_collect_masses), expected)


def test_large_fit_recovers_from_executor_loss_and_releases_cache(
    spark, corpus, short_fit
):
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    initial_rdd_ids = set(get_cached_rdds())
    with ShuffleEmRun.from_random(corpus, [SHORT_RUN_SETTINGS]) as run:
        for _ in range(3):
            run.step()
        for rdd_id in set(get_cached_rdds()) - initial_rdd_ids:
            get_cached_rdds()[rdd_id].unpersist(True)
        simulate_executor_loss(spark)
        (model,) = finish(run)
    assert_same_masses(model, short_fit)
    assert set(get_cached_rdds()) <= initial_rdd_ids


def test_resumed_large_fit_matches_uninterrupted_fit(
    spark, corpus, short_fit, on_executors, tmp_path
):
    with ShuffleEmRun.from_random(
        corpus, [replace(SHORT_RUN_SETTINGS, checkpoint_interval=3)]
    ) as run:
        (uninterrupted,) = finish(run, str(tmp_path))
    assert_same_masses(uninterrupted, short_fit)
    assert_same_masses(on_executors(resume, spark, str(tmp_path)), short_fit)


def test_large_model_adapts_to_documents_missing_most_terms(
    spark, short_fit, on_executors
):
    documents = make_documents_df(spark, TOKEN_LISTS[:2])
    expected, expected_curve = train_until_converged(short_fit, documents, 0, 1)
    model, curve = on_executors(train_until_converged, short_fit, documents, 0, 1)
    assert_same_masses(model, expected)
    assert [point[1] for point in curve] == approx(
        [point[1] for point in expected_curve]
    )


def assert_joint_fits_match_individual(corpus, on_executors, *overrides):
    configs = [
        replace(SHORT_RUN_SETTINGS, iterations=2, **override) for override in overrides
    ]
    for model, config in zip(
        on_executors(training.train_together, corpus, configs), configs, strict=True
    ):
        assert_same_masses(model, training.train_together(corpus, [config])[0])


def test_large_fits_with_different_topic_counts_train_jointly(corpus, on_executors):
    assert_joint_fits_match_individual(
        corpus, on_executors, {"k": 2, "alpha": 2.0}, {"k": 4, "alpha": 2.0}
    )


def test_large_group_trains_on_executors_alongside_small_groups(
    spark, configured, on_executors
):
    rows = [
        (n, "large" if n > 1 else "small", tokens)
        for n, tokens in enumerate(TOKEN_LISTS)
    ]
    documents = create_local_dataframe(
        spark, rows, "doc_id bigint, source string, tokens array<string>"
    )
    with configured({GROUP_ENTRIES: "100"}):
        fitted = on_executors(
            train_per_group, documents, "source", LdaSettings(2, iterations=1)
        )
    actual = {(row.source, row.term): sum(row.mass) for row in fitted.collect()}
    source_terms = [
        (source, term) for _, source, tokens in rows for term in set(tokens)
    ]
    assert actual == approx({pair: source_terms.count(pair) for pair in source_terms})


def test_large_matrix_over_broadcast_limit_is_not_joined_to_blocks(
    corpus, configured, on_executors, monkeypatch
):
    configs = [replace(SHORT_RUN_SETTINGS, iterations=1, seed=seed) for seed in (0, 1)]
    expected_models = training.train_together(corpus, configs)
    monkeypatch.delattr("topicloom.lda.em.PinnedBlocks")
    with configured({"spark.topicloom.broadcastBytes": "500"}):
        for model, expected in zip(
            on_executors(training.train_together, corpus, configs), expected_models
        ):
            assert 0 < model.matrix.head.nbytes <= 500
            assert_same_masses(model, expected)


def test_large_fits_with_different_priors_train_jointly(corpus, on_executors):
    assert_joint_fits_match_individual(
        corpus, on_executors, {"alpha": 1.5, "beta": 1.01}, {"alpha": 6.0}
    )


def test_large_fit_preserves_corpus_analyzer(corpus, on_executors):
    analyzed = replace(corpus, analyzer=object())
    configs = [replace(SHORT_RUN_SETTINGS, iterations=1)]
    assert (
        on_executors(training.train_together, analyzed, configs)[0].analyzer
        is analyzed.analyzer
    )


def test_driver_limit_counts_one_matrix_copy_per_task(spark):
    configs = [LdaSettings(iterations=50)]
    n_terms = 20_000
    assert select_run_class(configs, n_terms, spark.range(24, numPartitions=1)) is EmRun
    assert (
        select_run_class(configs, n_terms, spark.range(24, numPartitions=24))
        is ShuffleEmRun
    )


def test_retraining_large_model_preserves_topic_ids(
    corpus, short_fit, on_executors, tmp_path
):
    expected = retrain_keeping_numbers(short_fit, corpus, f"{tmp_path}/small", 2)
    model = on_executors(
        retrain_keeping_numbers, short_fit, corpus, f"{tmp_path}/large", 2
    )
    assert_same_masses(model, expected)


def test_partition_local_terms_are_not_reshuffled(corpus):
    local_term_ids = {
        row.term_id for row in corpus.vocabulary.filter("term LIKE 'name%'").collect()
    }
    with ShuffleEmRun.from_random(corpus, [SHORT_RUN_SETTINGS]) as run:
        run.step()
        shuffled = [
            (partition, term)
            for partition, (_, terms, _) in run._answers().collect()
            for term in terms
        ]
    assert shuffled and len(set(shuffled)) == len(shuffled)
    assert local_term_ids and not local_term_ids & {term for _, term in shuffled}


def test_large_refit_runs_on_executors(corpus, short_fit, on_executors):
    models = on_executors(
        training.refit,
        corpus,
        {"old": SHORT_RUN_SETTINGS},
        SHORT_RUN_SETTINGS.iterations,
    )
    assert_same_masses(models["old"], short_fit)


def test_same_language_documents_are_colocated_to_reduce_shuffle(spark):
    languages = "abcdefghijkl"
    token_lists = [
        [tokens[0][0], *tokens] for tokens in make_synthetic_token_lists(360, languages)
    ]
    corpus = Corpus.from_tokens(make_documents_df(spark, token_lists), drop_top=0)
    with ShuffleEmRun.from_random(corpus, [SHORT_RUN_SETTINGS]) as run:
        run.step()
        shuffled_terms = {
            term for _, (_, terms, _) in run._answers().collect() for term in terms
        }
    assert len(shuffled_terms) <= corpus.width / len(languages) * (run._tasks - 1)


def test_partitions_are_balanced_despite_duplicate_and_long_documents(spark):
    token_lists = [[f"w{n}" for n in range(100)]] * 90 + [
        [f"name{n}"] for n in range(900)
    ]
    corpus = Corpus.from_tokens(make_documents_df(spark, token_lists), drop_top=0)
    with ShuffleEmRun.from_random(corpus, [SHORT_RUN_SETTINGS]) as run:
        block_sizes = [
            (partition, len(block[3])) for partition, block in run._documents.collect()
        ]
    assert np.bincount(*zip(*block_sizes)) == approx(
        [9900 / run._tasks] * run._tasks, rel=0.1
    )

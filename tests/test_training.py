from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors
from pytest import approx

from tests.building import (
    get_top_term_blocks,
    collect_column,
    make_documents_df,
    collect_term_masses,
    make_synthetic_token_lists,
)
from tests.comparing import get_shuffled_columns
from topicloom.lda import spark_ml
from topicloom.lda.corpus import Corpus
from topicloom.lda.em import EmRun
from topicloom.lda.grouped import load_group_model, save_group_models, train_per_group
from topicloom.lda.inference import infer_mixtures
from topicloom.lda.likelihood import likelihood_bound
from topicloom.lda.model import ModelError
from topicloom.lda.online import fit_online
from topicloom.lda.persistence import load_model, save_model
from topicloom.lda.settings import LdaSettings
from topicloom.lda.training import (
    finish,
    refit,
    resume,
    train,
    train_together,
    train_until_converged,
)
from topicloom.runtime.batches import create_local_dataframe
from topicloom.runtime.limits import BROADCAST_BYTES, GROUP_ENTRIES
from topicloom.runtime.storage import materialize

SHORT_RUN_SETTINGS = LdaSettings(k=3, iterations=5, alpha=1.1, checkpoint_interval=2)


@pytest.fixture(scope="module")
def corpus(spark):
    documents_df = make_documents_df(
        spark, [*make_synthetic_token_lists(300), None, [], [None]]
    )
    return Corpus.from_tokens(documents_df, drop_top=0, binary=False)


@pytest.fixture(scope="module")
def short_fit(corpus):
    return train(corpus, SHORT_RUN_SETTINGS)


def assert_same_masses(actual, expected):
    np.testing.assert_allclose(
        collect_term_masses(actual)[1], collect_term_masses(expected)[1], rtol=1e-7
    )


def simulate_executor_loss(spark):
    """Drop all cached partitions and shuffle output, as if every executor had been replaced."""
    spark.catalog.clearCache()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def test_automatic_priors():
    assert (LdaSettings().alpha, LdaSettings().beta) == ((6.0,) * 10, 1.1)
    online = LdaSettings(k=4, optimizer="OnLine", alpha=-1, beta=-1)
    assert (online.optimizer, online.alpha, online.beta) == (
        "online",
        (0.25,) * 4,
        0.25,
    )


@pytest.mark.parametrize(
    "wrong",
    [
        {"k": 0},
        {"iterations": 0},
        {"optimizer": "gibbs"},
        {"alpha": 1.0},
        {"alpha": [2.0, 2.0]},
        {"beta": float("nan")},
        {"optimizer": "online", "beta": 0},
    ],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        LdaSettings(**wrong)


@pytest.mark.parametrize("token_lists", [[], [None, []], [list("abcde")]])
def test_empty_corpus_is_rejected(spark, token_lists):
    with pytest.raises(ValueError, match="empty"):
        Corpus.from_tokens(make_documents_df(spark, token_lists))


@pytest.mark.parametrize("rows", [[], [(0, [0.0, 0.0])]])
def test_matrix_without_counts_is_rejected(spark, rows):
    with pytest.raises(ValueError, match="empty"):
        Corpus.from_dense(
            create_local_dataframe(spark, rows, "doc_id bigint, counts array<double>")
        )


@pytest.mark.parametrize(
    "settings",
    [LdaSettings(k=3, alpha=1.1), LdaSettings(k=3, optimizer="online", iterations=40)],
)
def test_recovers_synthetic_topics(corpus, settings):
    assert get_top_term_blocks(*collect_term_masses(train(corpus, settings))) == [
        "a",
        "b",
        "c",
    ]


def test_single_topic_masses_equal_term_counts(corpus):
    model = train(corpus, LdaSettings(k=1, iterations=1))
    assert all(row.mass == approx([row.n]) for row in model.terms.collect())


def test_recorded_likelihood_and_prior(corpus, short_fit):
    _, mass = collect_term_masses(short_fit)
    phi = (mass + 0.1) / (mass + 0.1).sum(axis=0)
    log_likelihood = 0
    log_prior = 0.1 * np.log(phi).sum()
    for document in short_fit.documents.collect():
        theta = (np.array(document.topic_counts) + 0.1) / (sum(document.counts) + 0.3)
        log_likelihood += np.log(phi[document.indices] @ theta) @ document.counts
        log_prior += 0.1 * np.log(theta).sum()
    assert short_fit.notes["log_likelihood"] == approx(log_likelihood)
    assert short_fit.notes["avg_log_likelihood"] == approx(
        log_likelihood / corpus.n_entries
    )
    assert short_fit.notes["log_prior"] == approx(log_prior)


def test_fit_is_independent_of_partitioning(corpus, short_fit):
    repartitioned = replace(corpus, vectors=corpus.vectors.repartition(5).checkpoint())
    assert_same_masses(train(repartitioned, SHORT_RUN_SETTINGS), short_fit)


def test_train_together_matches_separate_training(corpus, short_fit):
    other_settings = LdaSettings(k=2, iterations=5, beta=1.5, seed=9)
    first_model, second_model = train_together(
        corpus, [other_settings, SHORT_RUN_SETTINGS]
    )
    assert_same_masses(first_model, train(corpus, other_settings))
    assert_same_masses(second_model, short_fit)


@pytest.mark.parametrize("optimizer", ["em", "online"])
@pytest.mark.parametrize(
    "limit", ["0", "500", "1500"], ids=["no head", "a tail", "shuffled sums"]
)
def test_fit_is_unchanged_above_broadcast_limit(corpus, configured, optimizer, limit):
    settings = LdaSettings(k=3, optimizer=optimizer, iterations=2)
    expected = train(corpus, settings)
    with configured({BROADCAST_BYTES: limit}):
        model = train(
            replace(corpus, vectors=corpus.vectors.repartition(3).checkpoint()),
            settings,
        )
        assert model.matrix.head.nbytes <= int(limit)
        assert_same_masses(model, expected)
        assert model.notes == approx(expected.notes)


def test_fit_is_unchanged_with_multilevel_tree_aggregation(
    corpus, configured, monkeypatch
):
    settings = replace(SHORT_RUN_SETTINGS, iterations=1)
    expected = train(corpus, settings)
    monkeypatch.setattr("topicloom.lda.sums._FAN_IN", 2)
    with configured({BROADCAST_BYTES: "1500"}):
        model = train(
            replace(corpus, vectors=corpus.vectors.repartition(5).checkpoint()),
            settings,
        )
    assert_same_masses(model, expected)


def test_fit_is_unchanged_with_precomputed_mini_batches(corpus, monkeypatch):
    settings = LdaSettings(k=3, optimizer="online", iterations=3)
    expected = train(corpus, settings)
    monkeypatch.setattr("topicloom.lda.online._MAX_REREAD_ENTRIES", 0)
    assert_same_masses(train(corpus, settings), expected)


def test_training_recovers_from_cache_loss_and_leaves_nothing_cached(
    spark, corpus, short_fit
):
    with EmRun.from_random(
        corpus, [replace(SHORT_RUN_SETTINGS, checkpoint_interval=10)]
    ) as run:
        for _ in range(3):
            run.step()
        spark.catalog.clearCache()
        (model,) = finish(run)
    assert_same_masses(model, short_fit)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_resume_ignores_incomplete_checkpoint(spark, corpus, short_fit, tmp_path):
    with EmRun.from_random(corpus, [SHORT_RUN_SETTINGS]) as run:
        finish(run, str(tmp_path), stop_after=3)
    # Simulate a job that crashed while writing its next checkpoint.
    partial_checkpoint_dir = tmp_path / "model" / "v000002" / "terms"
    partial_checkpoint_dir.mkdir(parents=True)
    (partial_checkpoint_dir / "part-0.parquet").write_bytes(b"PAR1")

    assert load_model(spark, str(tmp_path)).iterations_run == 2
    resumed = resume(spark, str(tmp_path))
    assert resumed.iterations_run == 5
    assert_same_masses(resumed, short_fit)


def test_resumed_online_fit_matches_uninterrupted_fit(spark, corpus, tmp_path):
    settings = LdaSettings(k=3, optimizer="online", iterations=15)
    checkpoint_dir = str(tmp_path / "stopped")
    (uninterrupted,) = refit(corpus, {"whole": settings}, 15, str(tmp_path)).values()
    assert load_model(spark, str(tmp_path / "whole")).notes["draws_done"] == 10
    assert uninterrupted.notes["bound"] == approx(
        likelihood_bound(corpus.vectors, uninterrupted).first().bound, 1e-12
    )
    fit_online(corpus, settings, checkpoint_dir, stop_after=13)
    assert_same_masses(resume(spark, checkpoint_dir), uninterrupted)
    fit_online(corpus, settings, checkpoint_dir, stop_after=0)
    with pytest.raises(ModelError, match="its own vectors"):
        resume(spark, checkpoint_dir)


def test_documents_are_materialized_once_and_not_shuffled_above_broadcast_limit(
    spark, corpus, short_fit, configured, monkeypatch
):
    document_row_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        document_row_counts.append(
            materialized_df.filter("documents IS NOT NULL").count()
        )
        return materialized_df

    monkeypatch.setattr("topicloom.lda.em.materialize", materialize_spy)
    with configured(
        {BROADCAST_BYTES: "500", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        with EmRun.from_random(corpus, [SHORT_RUN_SETTINGS]) as run:
            (model,) = finish(run)
            shuffled_columns = get_shuffled_columns(
                run._sweep(run.matrix.reader(np.asarray))
            )
        assert_same_masses(model, short_fit)
    assert "topic_counts" in shuffled_columns and "documents" not in shuffled_columns
    assert document_row_counts[0] and not any(document_row_counts[1:])
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
    counts, expected = (
        collect_column(fit.documents, "topic_counts") for fit in (model, short_fit)
    )
    np.testing.assert_allclose(counts, expected)


def test_state_is_checkpointed_periodically_and_recomputed_on_loss_above_broadcast_limit(
    spark, corpus, configured, monkeypatch
):
    settings = replace(SHORT_RUN_SETTINGS, iterations=11, checkpoint_interval=10)
    checkpoint_calls = []
    expected = train(corpus, settings)
    original_checkpoint = type(corpus.vectors).checkpoint

    def checkpoint_spy(df):
        checkpoint_calls.append((run.iteration, df.columns[-1]))
        return original_checkpoint(df)

    with configured(
        {BROADCAST_BYTES: "500", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        with EmRun.from_random(corpus, [settings]) as run:
            monkeypatch.setattr(type(corpus.vectors), "checkpoint", checkpoint_spy)
            for _ in range(3):
                run.step()
            simulate_executor_loss(spark)
            (model,) = finish(run)
        assert checkpoint_calls == [
            (n, state) for n in (10, 11) for state in ("topic_counts", "mass")
        ]
        assert_same_masses(model, expected)


def test_resumed_and_adapted_models_are_unchanged_above_broadcast_limit(
    spark, corpus, short_fit, configured, tmp_path
):
    documents_df = make_documents_df(spark, make_synthetic_token_lists(20))
    adapted, _ = train_until_converged(short_fit, documents_df, 0, max_iterations=1)
    with configured({BROADCAST_BYTES: "500"}):
        with EmRun.from_random(corpus, [SHORT_RUN_SETTINGS]) as run:
            finish(run, str(tmp_path), stop_after=3)
        assert_same_masses(resume(spark, str(tmp_path)), short_fit)
        assert_same_masses(
            train_until_converged(short_fit, documents_df, 0, 1)[0], adapted
        )


def test_inference_converges_without_extrapolation(corpus, short_fit, monkeypatch):
    expected = collect_column(infer_mixtures(corpus.vectors, short_fit), "weights")
    monkeypatch.setattr("topicloom.lda.updates._EXTRAPOLATED_CYCLES", 1)
    actual = collect_column(infer_mixtures(corpus.vectors, short_fit), "weights")
    np.testing.assert_allclose(actual, expected, atol=1e-8)


def test_compact_model_cannot_be_resumed(spark, short_fit, tmp_path):
    save_model(short_fit, str(tmp_path))
    with pytest.raises(ModelError, match="compact"):
        resume(spark, str(tmp_path))


def test_refit_checkpoints_each_model_when_given_a_directory(
    spark, corpus, short_fit, tmp_path
):
    (model,) = refit(
        corpus, {"old": replace(SHORT_RUN_SETTINGS, iterations=99)}, 5, str(tmp_path)
    ).values()
    assert_same_masses(model, short_fit)
    assert load_model(spark, str(tmp_path / "old")).iterations_run == 4


def test_train_until_converged_stops_at_max_iterations(spark, short_fit):
    documents_df = make_documents_df(spark, make_synthetic_token_lists(20))
    model, history = train_until_converged(
        short_fit, documents_df, threshold=0, max_iterations=2
    )
    assert [(p.iteration, p.converged) for p in history] == [
        (0, False),
        (1, False),
        (2, False),
    ]
    assert model.iterations_run == 2
    with pytest.raises(ValueError, match="no document"):
        train_until_converged(short_fit, make_documents_df(spark, [["unheard of"]]))


@pytest.mark.parametrize(
    "limit", ["100000", "700"], ids=["all in tasks", "two in passes"]
)
def test_trains_separate_topics_per_group(spark, configured, tmp_path, limit):
    groups = {None: (60, "ab"), "hot": (90, "bc"), "small": (30, "ac")}
    rows = [
        (group, tokens)
        for group, spec in groups.items()
        for tokens in make_synthetic_token_lists(*spec)
    ]
    rows += [("no terms", [None]), ("one term", ["x:y"])]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    documents_df = create_local_dataframe(
        spark, rows_with_ids, "doc_id bigint, source string, tokens array<string>"
    )
    settings = LdaSettings(k=2, iterations=12, alpha=1.1)
    with configured({GROUP_ENTRIES: limit}):
        models_df = train_per_group(documents_df, "source", settings)
        saved_rows = save_group_models(
            models_df, "source", settings, str(tmp_path)
        ).collect()

    assert {row.source for row in saved_rows} == {*groups, "one term"}
    for row in saved_rows:
        assert row.n == sum(
            group == row.source and row.term in tokens for group, tokens in rows
        )
        assert sum(row.mass) == approx(row.n)
    for group, (_, blocks) in groups.items():
        assert get_top_term_blocks(
            *collect_term_masses(load_group_model(spark, str(tmp_path), group))
        ) == list(blocks)


def test_group_model_is_independent_of_size_threshold_and_other_groups(
    spark, configured
):
    rows = [
        (n, "ab"[n % 2], tokens)
        for n, tokens in enumerate(make_synthetic_token_lists(60))
    ]
    documents_df = create_local_dataframe(
        spark, rows, "doc_id bigint, source string, tokens array<string>"
    )

    def fit_group_masses(input_df, limit):
        with configured({GROUP_ENTRIES: limit}):
            models_df = train_per_group(
                input_df, "source", LdaSettings(k=2, iterations=3, seed=4)
            )
            return [
                row.mass for row in sorted(models_df.filter("source = 'a'").collect())
            ]

    single_task_masses = fit_group_masses(documents_df, "100000")
    np.testing.assert_allclose(
        fit_group_masses(documents_df.filter("source = 'a'"), "1"), single_task_masses
    )
    np.testing.assert_allclose(fit_group_masses(documents_df, "1"), single_task_masses)


def test_ml_vectors_round_trip(spark):
    features = [
        Vectors.dense([0, 2.5, 0, 1]),
        Vectors.sparse(4, {2: 3.0}),
        Vectors.sparse(4, {}),
    ]
    features_df = spark.createDataFrame(enumerate(features), ["doc_id", "features"])
    vectors_df = spark_ml.from_ml_vectors(features_df)
    assert collect_column(vectors_df, "indices") == [[1, 3], [2], []]
    assert collect_column(spark_ml.to_ml_vectors(vectors_df, 4), "features") == features


def test_mixtures_and_likelihood_bound_match_spark_ml(corpus):
    settings = LdaSettings(k=3, optimizer="online", alpha=0.9)
    features_df = spark_ml.to_ml_vectors(corpus.vectors, corpus.width)
    ml_model = LDA(
        k=3, docConcentration=[0.9], optimizeDocConcentration=False, seed=1
    ).fit(features_df)
    model = spark_ml.from_ml_model(ml_model, corpus.vocabulary, settings)

    expected = [
        v.toArray()
        for v in collect_column(ml_model.transform(features_df), "topicDistribution")
    ]
    weights = collect_column(infer_mixtures(corpus.vectors, model), "weights")
    np.testing.assert_allclose(weights, expected, atol=5e-3)
    bound = likelihood_bound(corpus.vectors, model).first().bound
    assert bound == approx(ml_model.logLikelihood(features_df), rel=1e-5)


def test_em_topics_match_spark_ml(corpus):
    settings = LdaSettings(k=3, alpha=1.1, iterations=40)
    priors = {"docConcentration": [1.1], "topicConcentration": settings.beta}
    estimator = LDA(k=3, optimizer="em", maxIter=40, seed=0, **priors)
    ml_model = estimator.fit(spark_ml.to_ml_vectors(corpus.vectors, corpus.width))
    _, expected_mass = collect_term_masses(
        spark_ml.from_ml_model(ml_model, corpus.vocabulary, settings)
    )
    _, actual_mass = collect_term_masses(train(corpus, settings))
    np.testing.assert_allclose(np.sort(actual_mass), np.sort(expected_mass), atol=0.01)

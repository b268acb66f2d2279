"""Check that data collected to the driver does not grow with the number of rare terms."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.classic.dataframe import DataFrame
from pytest import approx

from tests.building import (
    collect_column,
    make_documents_df,
    collect_term_masses,
    make_model,
)
from tests.test_training import assert_same_masses
from topicloom.lda.corpus import Corpus
from topicloom.lda.grouped import train_per_group
from topicloom.lda.inference import infer_mixtures
from topicloom.lda.persistence import load_model, save_model
from topicloom.lda.settings import ONLINE, LdaSettings
from topicloom.lda.training import refit, train_together
from topicloom.plans.model_selection import compare_on_later_documents
from topicloom.plans.retraining import retrain_keeping_numbers
from topicloom.runtime.limits import BROADCAST_BYTES, DRIVER_BYTES, GROUP_ENTRIES

FIT_SETTINGS = LdaSettings(k=2, iterations=2)
N_TERMS = 36_301


@pytest.fixture(scope="module")
def documents(spark):
    """Return documents that each contain 200 of 301 common terms and 10 unique terms."""
    common = "sequence(-1 - id % 102, -200 - id % 102)"
    rare = "sequence(10 * id, 10 * id + 9)"
    return spark.range(3600).selectExpr(
        "id AS doc_id",
        "make_date(2025, 1 + id div 3500, 1) AS published_at",
        f"cast(concat({common}, {rare}) AS array<string>) AS tokens",
    )


@pytest.fixture(scope="module")
def corpus(documents):
    return Corpus.from_tokens(documents.drop("published_at"), drop_top=0)


@pytest.fixture
def fetching(configured, monkeypatch):
    """Return a runner that applies config overrides and counts ``toArrow`` bytes per column."""

    def run_and_measure(settings, func, *args):
        collected_bytes, to_arrow = {}, DataFrame.toArrow

        def instrumented_to_arrow(df):
            table = to_arrow(df)
            for name, column in zip(table.column_names, table.columns):
                collected_bytes[name] = collected_bytes.get(name, 0) + column.nbytes
            return table

        with configured(settings), monkeypatch.context() as patch:
            patch.setattr(DataFrame, "toArrow", instrumented_to_arrow)
            return func(*args), collected_bytes

    return run_and_measure


def test_large_group_term_ids_are_assigned_on_executors(
    documents, fetching, monkeypatch
):
    sample_df = documents.filter("doc_id < 30").selectExpr(
        "*", "nullif(doc_id % 3, 0) AS source"
    )
    monkeypatch.setattr("topicloom.lda.grouped._PIECE_ENTRIES", 500, raising=False)
    fitted_df, collected_bytes = fetching(
        {GROUP_ENTRIES: "1"}, train_per_group, sample_df, "source", FIT_SETTINGS
    )
    actual, expected = (
        terms_df.orderBy("source", "term").collect()
        for terms_df in (fitted_df, train_per_group(sample_df, "source", FIT_SETTINGS))
    )
    assert "term" not in collected_bytes
    assert [tuple(row) for row in actual] == [
        (*row[:3], approx(row.mass)) for row in expected
    ]


def test_evaluation_collects_only_terms_in_held_out_documents(
    documents, fetching, tmp_path
):
    args = (
        documents.filter("doc_id >= 3000"),
        [FIT_SETTINGS],
        date(2025, 2, 1),
        str(tmp_path),
    )
    (trial,), collected_bytes = fetching({}, compare_on_later_documents, *args)
    assert (trial.vocabulary_size, trial.n_scored) == (5000 + 301 - 5, 100 * (195 // 2))
    assert collected_bytes["spelling"] < 301 * 10


def test_model_over_broadcast_limit_loads_partial_matrix(
    spark, corpus, fetching, tmp_path
):
    saved = save_model(train_together(corpus, [FIT_SETTINGS])[0], str(tmp_path))
    model, _ = fetching({BROADCAST_BYTES: "1000000"}, load_model, spark, str(tmp_path))
    assert 301 <= len(model.matrix.head) < N_TERMS
    input_df = make_documents_df(
        spark, [["-1", "9999", "9998"], ["9997"], ["unseen"], None]
    )
    actual, expected = (
        collect_column(infer_mixtures(input_df, fitted), "weights")
        for fitted in (model, saved)
    )
    np.testing.assert_allclose(actual, expected)


def test_large_group_masses_are_not_collected_to_driver(documents, fetching):
    sample_df = documents.filter("doc_id % 100 = 0")
    limits = {GROUP_ENTRIES: "1", DRIVER_BYTES: "0"}
    fitted_df, collected_bytes = fetching(
        limits, train_per_group, sample_df, "published_at", FIT_SETTINGS
    )
    rows = fitted_df.collect()
    assert "mass" not in collected_bytes and "packed_sums" not in collected_bytes
    assert sum(row.n for row in rows) == 36 * 210
    assert [sum(row.mass) for row in rows] == approx([row.n for row in rows])


def test_renumbering_topics_collects_no_extra_matrix_copy(
    spark, fetching, monkeypatch, tmp_path
):
    mass = np.eye(3).repeat(20, axis=0) + 0.1
    settings = LdaSettings(3)
    previous, retrained = (
        make_model(spark, matrix, settings) for matrix in (mass, mass[:, [1, 2, 0]])
    )
    monkeypatch.setattr("topicloom.plans.retraining.train", lambda *_: retrained)
    model, retrain_bytes = fetching(
        {}, retrain_keeping_numbers, previous, None, str(tmp_path)
    )
    _, load_bytes = fetching({}, load_model, spark, str(tmp_path))
    assert retrain_bytes["mass"] == load_bytes["mass"]
    np.testing.assert_array_equal(collect_term_masses(model)[1], mass)


def test_online_refit_applies_driver_limit_across_all_batches(corpus, fetching):
    saved_settings = {"old": LdaSettings(k=8, optimizer=ONLINE)}
    models, collected_bytes = fetching(
        {DRIVER_BYTES: "100000"}, refit, corpus, saved_settings, 2
    )
    # Allow for the id stored with each row of 8 masses and for variation in sample size.
    assert 0 < collected_bytes["packed_sums"] < 150_000
    assert_same_masses(models["old"], refit(corpus, saved_settings, 2)["old"])

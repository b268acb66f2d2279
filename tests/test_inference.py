"""Test variational inference against a per-document reference loop, as SQL cannot express it."""

import math
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pytest import approx

from tests import brute_force
from tests.building import collect_column, make_documents_df, collect_term_masses
from tests.comparing import collect_rows, run_duckdb_query, read_table_rows
from topicloom.lda.inference import fold_in, infer_mixtures
from topicloom.lda.model import TopicModel
from topicloom.lda.settings import LdaSettings
from topicloom.lda.special import digamma, log_gamma
from topicloom.operators.vocabulary import vectorize
from topicloom.plans.model_updates import update_by_month
from topicloom.queries import evaluation, outputs, scoring, text_sql, training
from topicloom.runtime.batches import create_local_dataframe
from topicloom.sources.tables import CURRENT_MODEL, ONLINE_MODEL, Tables


def mixtures(data_dir, model_name, documents=None):
    model = brute_force.ReferenceModel.saved(data_dir, model_name)
    documents = documents or read_table_rows(data_dir, "segmented_docs")
    return {
        document["doc_id"]: model.mixture(document["tokens"]) for document in documents
    }


def assert_weights(rows, expected):
    expected_weights = {
        (doc, t): weight for doc in expected for t, weight in enumerate(expected[doc])
    }
    assert len(rows) == len(expected_weights)
    assert {(r["doc_id"], r["topic"]): r["weight"] for r in rows} == approx(
        expected_weights, abs=1e-8
    )


def assert_ranked(rows, rank_column, sort_sign):
    ranks_by_doc = defaultdict(list)
    for row in sorted(rows, key=lambda row: (sort_sign * row["weight"], row["topic"])):
        ranks_by_doc[row["doc_id"]].append(row[rank_column])
    assert all(
        ranks == list(range(1, len(ranks) + 1)) for ranks in ranks_by_doc.values()
    )


def test_special_functions():
    x = np.geomspace(1e-8, 1e12, 200)
    assert log_gamma(x) == approx(
        [math.lgamma(value) for value in x], rel=1e-12, abs=1e-12
    )
    assert digamma(x) == approx(brute_force.digamma(x), rel=1e-10, abs=1e-10)
    assert digamma(np.array([1.0])) == approx([-np.euler_gamma], abs=1e-12)


def test_doc_topics(spark, data_dir):
    assert_weights(
        collect_rows(scoring.doc_topics(spark, data_dir)),
        mixtures(data_dir, CURRENT_MODEL),
    )


def test_indexed_doc_topics(spark, odd_dir):
    documents = collect_rows(scoring.indexed_doc_topics(spark, odd_dir))
    assert all(
        [pair["topic"] for pair in row["topics"]] == [0, 1, 2, 3] for row in documents
    )
    rows = [
        {"doc_id": row["doc_id"], **pair} for row in documents for pair in row["topics"]
    ]
    assert_weights(rows, mixtures(odd_dir, CURRENT_MODEL))


def test_sorted_doc_topics(spark, data_dir):
    rows = collect_rows(scoring.sorted_doc_topics(spark, data_dir))
    assert_weights(rows, mixtures(data_dir, ONLINE_MODEL))
    assert_ranked(rows, "rank_desc", -1)
    assert_ranked(rows, "rank_asc", 1)


def test_predict_articles(spark, data_dir):
    articles = run_duckdb_query(text_sql.ANALYZED_TEXTS, data_dir).to_pylist()
    model = brute_force.ReferenceModel.saved(data_dir, CURRENT_MODEL)
    rows = collect_rows(scoring.predict_articles(spark, data_dir))
    assert_weights(rows, mixtures(data_dir, CURRENT_MODEL, articles))
    assert_ranked(rows, "rank", -1)
    assert {(row["doc_id"], row["n_known"]) for row in rows} == {
        (article["doc_id"], len(model.known(article["tokens"]))) for article in articles
    }
    top_terms = [model.terms[index] for index in model.mass.argmax(axis=0)]
    assert {(row["topic"], row["lead_term"]) for row in rows} == set(
        enumerate(top_terms)
    )


def test_loaded_model_scores_match_originals(spark, odd_dir):
    rows = collect_rows(outputs.load_model(spark, odd_dir))
    for saved in read_table_rows(odd_dir, "saved_models"):
        name = saved["model_name"]
        nonzero_mixtures = [
            weights for weights in mixtures(odd_dir, name).values() if weights.any()
        ]
        model_rows = sorted(
            (row for row in rows if row["model_name"] == name), key=lambda r: r["topic"]
        )
        assert [row["mean_weight"] for row in model_rows] == approx(
            np.mean(nonzero_mixtures, axis=0)
        )
        vocabulary_size = len(brute_force.ReferenceModel.saved(odd_dir, name).terms)
        assert {
            (r["optimizer"], r["k"], r["vocabulary_size"], r["n_docs"])
            for r in model_rows
        } == {(saved["optimizer"], saved["k"], vocabulary_size, len(nonzero_mixtures))}


def test_log_likelihood_bound_and_perplexity(spark, data_dir):
    model = brute_force.ReferenceModel.saved(data_dir, ONLINE_MODEL)
    period_totals = defaultdict(lambda: np.zeros(2))
    for document in read_table_rows(data_dir, "segmented_docs"):
        term_ids = model.known(document["tokens"])
        published_at = document["published_at"]
        contribution = (
            len(term_ids),
            model.document_bound(term_ids) if term_ids else 0,
        )
        period_totals["all"] += contribution
        period_totals[
            f"{published_at:%Y-%m}" if published_at else "undated"
        ] += contribution
    (n, document_bound), topic_bound = period_totals["all"], model.topic_bound()

    (row,) = evaluation.log_likelihood_bound(spark, data_dir).collect()
    total_bound = document_bound + topic_bound
    assert row.model_name == ONLINE_MODEL
    assert row[1:] == approx(
        (n, document_bound, topic_bound, total_bound, total_bound / n), rel=1e-8
    )

    rows = evaluation.log_perplexity(spark, data_dir).collect()
    assert sorted(row.period for row in rows) == sorted(period_totals)
    for period, *values in rows:
        n, contribution = period_totals[period]
        assert values == approx(
            [n, -(contribution + topic_bound) / n, -contribution / n]
            if n
            else [0, None, None]
        )


def compute_monthly_masses(data_dir):
    model = brute_force.ReferenceModel.saved(data_dir, ONLINE_MODEL)
    docs_by_month = defaultdict(list)
    for document in read_table_rows(data_dir, "segmented_docs"):
        if document["published_at"] and (term_ids := model.known(document["tokens"])):
            docs_by_month[f"{document['published_at']:%Y-%m}"].append(term_ids)
    n_docs = sum(map(len, docs_by_month.values()))
    for i, (_, batch) in enumerate(sorted(docs_by_month.items()), start=1):
        sufficient_stats = np.zeros_like(model.mass)
        for term_ids in batch:
            sufficient_stats[term_ids] += model.solve(term_ids)[1]
        learning_rate = (1024 + model.iterations + i) ** -0.51
        model.mass = (1 - learning_rate) * model.mass + learning_rate * (
            model.beta + sufficient_stats * n_docs / len(batch)
        )
    return model


def test_update_online_model(spark, sample_dir):
    expected = compute_monthly_masses(sample_dir)
    actual = (
        training.update_online_model(spark, sample_dir)
        .orderBy("term_index", "topic")
        .toArrow()
    )
    assert actual["term"].to_pylist()[:: len(expected.alpha)] == expected.terms
    np.testing.assert_allclose(actual["mass"], expected.mass.ravel(), rtol=1e-7)


def test_monthly_update_resumes_after_partial_run(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    output_dir = str(tmp_path)
    model = tables.model(ONLINE_MODEL)
    documents_df = tables.token_lists("published_at")
    partial_model = update_by_month(
        model, documents_df, output_dir, until=date(2025, 2, 1)
    )
    assert partial_model.notes["last_month"] == "2025-02-01"
    for _ in range(2):
        _, mass = collect_term_masses(update_by_month(model, documents_df, output_dir))
        np.testing.assert_allclose(
            mass, compute_monthly_masses(odd_dir).mass, rtol=1e-7
        )


def test_monthly_update_is_noop_without_dated_documents(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    model = tables.model(ONLINE_MODEL)
    undated_df = tables.token_lists("published_at").filter("published_at IS NULL")
    assert update_by_month(model, undated_df, str(tmp_path)) is model


def test_inference_uses_term_frequencies_from_count_vectors(spark, odd_dir):
    model = Tables(spark, odd_dir).model()
    reference = brute_force.ReferenceModel.saved(odd_dir, CURRENT_MODEL)
    tokens = ["分析"] * 5 + ["市场"] * 2
    vectors_df = vectorize(
        make_documents_df(spark, [tokens]), model.vocabulary, binary=False
    )
    gamma, _ = reference.solve(reference.known(tokens), np.array([5.0, 2.0]))
    assert collect_column(infer_mixtures(vectors_df, model), "weights")[0] == approx(
        gamma / gamma.sum()
    )


def test_weights_sum_to_one_with_zero_mass_terms_and_topics(spark):
    rows = [(0, "used", [4.0, 1.0, 0.0]), (1, "unused", [0.0, 0.0, 0.0])]
    terms_df = create_local_dataframe(
        spark, rows, "term_id int, term string, mass array<double>"
    )
    model = TopicModel.from_terms(LdaSettings(k=3), terms_df)
    documents_df = make_documents_df(spark, [["used", "unused"], ["unused"]])
    for score in (infer_mixtures, fold_in):
        assert list(
            map(sum, collect_column(score(documents_df, model), "weights"))
        ) == approx([1, 1])


def test_fold_in_rejects_online_model(spark, odd_dir):
    with pytest.raises(ValueError, match="needs an em model"):
        fold_in(
            make_documents_df(spark, []), Tables(spark, odd_dir).model(ONLINE_MODEL)
        )

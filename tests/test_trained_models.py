"""Test invariants and topic quality for queries that train from a random initialization."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pytest
from pytest import approx

from tests import brute_force
from tests.building import collect_term_masses, make_synthetic_token_lists
from tests.comparing import collect_rows, run_duckdb_query, read_table_rows
from topicloom.functions.tokens import STOP_WORDS
from topicloom.lda.persistence import load_model
from topicloom.lda.settings import LdaSettings
from topicloom.operators.topic_matching import topic_lineage
from topicloom.plans.classification import (
    classify_sections,
    load_classifier,
    predict_sections,
)
from topicloom.plans.lineage import quarterly_lineage
from topicloom.plans.model_selection import compare_on_later_documents
from topicloom.queries import corpus_sql, terms_sql, text_sql, training
from topicloom.runtime.batches import create_local_dataframe


def rows_to_matrix(rows, value_column, index_column="term_id"):
    matrix = np.full(
        (max(r[index_column] for r in rows) + 1, max(r["topic"] for r in rows) + 1),
        np.nan,
    )
    for row in rows:
        matrix[row[index_column], row["topic"]] = row[value_column]
    assert (
        matrix.size == len(rows) and np.isfinite(matrix).all() and (matrix >= 0).all()
    )
    return matrix


def query_pruned_vocabulary(data_dir):
    return run_duckdb_query(terms_sql.PRUNED_VOCABULARY, data_dir).sort_by("term_id")


def good_lines(data_dir):
    lines = (
        run_duckdb_query(corpus_sql.PARSED_MATRIX_LINES, data_dir)
        .drop_null()
        .sort_by("doc_id")
    )
    return lines, np.array(lines["counts"].to_pylist())


def likelihood_gain_per_count(counts, groups):
    """Return the log-likelihood gain per count of per-group over corpus-wide term frequencies."""

    def log_likelihood(totals):
        return totals[totals > 0] @ np.log(totals[totals > 0] / totals.sum())

    grouped_log_likelihood = sum(
        log_likelihood(counts[groups == group].sum(axis=0)) for group in set(groups)
    )
    return (grouped_log_likelihood - log_likelihood(counts.sum(axis=0))) / counts.sum()


def test_train_em_topics_align_with_sections(spark, corpus_dir):
    rows = collect_rows(training.train_em(spark, corpus_dir))
    vocabulary = query_pruned_vocabulary(corpus_dir)
    mass = rows_to_matrix(rows, "mass")
    weight = rows_to_matrix(rows, "weight")
    expected = {tuple(entry.values()) for entry in vocabulary.to_pylist()}
    assert {(row["term_id"], row["term"], row["n"]) for row in rows} == expected
    np.testing.assert_allclose(mass.sum(axis=1), vocabulary["n"])
    np.testing.assert_allclose(weight, mass / mass.sum(axis=0))

    sections = {
        row["doc_id"]: row["section"]
        for row in read_table_rows(corpus_dir, "segmented_docs")
    }
    topic_section_pairs = [
        (
            np.log(weight[vector["indices"]]).sum(axis=0).argmax(),
            sections[vector["doc_id"]],
        )
        for vector in run_duckdb_query(
            terms_sql.TRAINING_VECTORS, corpus_dir
        ).to_pylist()
        if vector["indices"] and sections[vector["doc_id"]]
    ]
    assert brute_force.purity(topic_section_pairs) >= 0.4


def assert_follows_counts_with_distinct_topics(mass, counts):
    weight = mass / mass.sum(axis=0)
    assert mass.min() > 0
    assert np.corrcoef(mass.sum(axis=1), counts)[0, 1] >= 0.8
    assert max(np.abs(a - b).sum() for a, b in combinations(weight.T, 2)) >= 0.2


def test_train_online_masses_correlate_with_counts_and_topics_differ(spark, corpus_dir):
    rows = collect_rows(training.train_online(spark, corpus_dir))
    mass = rows_to_matrix(rows, "mass")
    np.testing.assert_allclose(rows_to_matrix(rows, "weight"), mass / mass.sum(axis=0))
    assert_follows_counts_with_distinct_topics(
        mass, query_pruned_vocabulary(corpus_dir)["n"]
    )


def test_refitted_models_fit_new_documents(spark, corpus_dir):
    vocabulary = query_pruned_vocabulary(corpus_dir)
    term_topics = training.refit_saved_model(spark, corpus_dir)
    term_topics = term_topics.toArrow().sort_by(
        [("n", "descending"), ("term", "ascending"), ("topic", "ascending")]
    )
    vectors = run_duckdb_query(terms_sql.TRAINING_VECTORS, corpus_dir)[
        "indices"
    ].to_pylist()
    for saved_model in read_table_rows(corpus_dir, "saved_models"):
        model_mask = term_topics["model_name"].to_numpy() == saved_model["model_name"]
        mass = term_topics["mass"].to_numpy()[model_mask].reshape(-1, saved_model["k"])
        if saved_model["optimizer"] == "online":
            assert_follows_counts_with_distinct_topics(mass, vocabulary["n"])
            continue
        log_likelihoods = []
        for masses in (
            mass,
            np.outer(vocabulary["n"], np.full(saved_model["k"], 1 / saved_model["k"])),
        ):
            model = brute_force.ReferenceModel(
                [], masses, np.array(saved_model["alpha"]), saved_model["beta"]
            )
            phis = map(model.phi().__getitem__, filter(None, vectors))
            log_likelihoods.append(
                sum(np.log(phi @ model.theta(phi)).sum() for phi in phis)
            )
        assert log_likelihoods[0] > log_likelihoods[1]


def test_refit_preserves_model_settings(spark, odd_dir):
    rows = collect_rows(training.refit_saved_model(spark, odd_dir))
    counts = {
        entry["term"]: entry["n"]
        for entry in query_pruned_vocabulary(odd_dir).to_pylist()
    }
    for saved_model in read_table_rows(odd_dir, "saved_models"):
        model_rows = [r for r in rows if r["model_name"] == saved_model["model_name"]]
        mass_by_term = Counter()
        assert len(model_rows) == saved_model["k"] * len(counts)
        for row in model_rows:
            expected = (
                saved_model["optimizer"],
                saved_model["alpha"][row["topic"]],
                saved_model["beta"],
            )
            assert (row["optimizer"], row["alpha"], row["beta"]) == expected
            assert row["mass"] > 0 and row["n"] == counts[row["term"]]
            mass_by_term[row["term"]] += row["mass"]
        assert saved_model["optimizer"] == "online" or dict(mass_by_term) == approx(
            counts
        )


def test_end_to_end_topic_mixtures_align_with_sections(spark, corpus_dir):
    analyzed_rows = run_duckdb_query(text_sql.ANALYZED_TEXTS, corpus_dir).to_pylist()
    tokens = {row["doc_id"]: frozenset(row["tokens"]) for row in analyzed_rows}
    weights = {doc_id: np.full(10, np.nan) for doc_id in tokens}
    for row in collect_rows(training.corpus_to_topic_report(spark, corpus_dir)):
        weights[row["doc_id"]][row["topic"]] = row["weight"]
        assert row["n_terms"] == len(tokens[row["doc_id"]])

    mixture_by_tokens = {tokens[doc_id]: mixture for doc_id, mixture in weights.items()}
    for doc_id, mixture in weights.items():
        assert mixture.sum() == approx(1 if tokens[doc_id] else 0)
        assert np.abs(mixture - mixture_by_tokens[tokens[doc_id]]).max() < 1e-8
    topic_section_pairs = [
        (weights[article["doc_id"]].argmax(), article["section"])
        for article in read_table_rows(corpus_dir, "articles")
        if article["section"] and tokens[article["doc_id"]]
    ]
    assert brute_force.purity(topic_section_pairs) >= 0.5


def test_latin_corpus_topics(spark, data_dir):
    counts = Counter()
    for document in read_table_rows(data_dir, "documents"):
        counts.update(
            set(brute_force.segment_longest_match(document["text"], []))
            - set(STOP_WORDS)
        )
    rows = sorted(training.latin_corpus_topics(spark, data_dir).collect())
    ranks = range(1, min(10, len(counts)) + 1)
    assert [row[:2] for row in rows] == [
        (topic, rank) for topic in range(10) for rank in ranks
    ]
    assert sum(row.topic_mass for row in rows if row.rank == 1) == approx(
        counts.total()
    )
    for previous_row, row in zip(rows, rows[1:]):
        assert 0 < row.mass <= row.n == counts[row.term]
        assert row.weight == approx(row.mass / row.topic_mass)
        assert row.rank == 1 or row.mass <= previous_row.mass
    top_term_sets = {
        frozenset(row.term for row in rows if row.topic == topic) for topic in range(10)
    }
    assert len(top_term_sets) > 1 or len(counts) <= 10


def test_count_matrix_topics_separate_documents(spark, corpus_dir):
    _, counts = good_lines(corpus_dir)
    rows = collect_rows(training.train_from_count_matrix(spark, corpus_dir))
    mass = rows_to_matrix(rows, "mass", "column_index")
    np.testing.assert_allclose(mass.sum(axis=1), counts.sum(axis=0))
    totals = rows_to_matrix(rows, "column_total", "column_index")
    np.testing.assert_allclose(totals[:, 0], counts.sum(axis=0))
    ((size, log_likelihood, log_prior),) = {tuple(row.values())[4:] for row in rows}
    assert (
        size == counts.size
        and -math.inf < log_likelihood < 0
        and -math.inf < log_prior < 0
    )
    dominant_topics = (counts @ np.log(mass / mass.sum(axis=0) + 1e-300)).argmax(axis=1)
    assert likelihood_gain_per_count(counts, dominant_topics) >= 0.15


def test_online_tags_separate_documents(spark, corpus_dir):
    lines, counts = good_lines(corpus_dir)
    tags_df = training.count_matrix_online_topics(spark, corpus_dir)
    tags = tags_df.orderBy("doc_id", "rank").toArrow()
    key_columns = ["doc_id", "file_name", "line_no"]
    has_counts = counts.any(axis=1)
    assert (
        tags.select(key_columns).to_pylist()[::3]
        == lines.filter(has_counts).select(key_columns).to_pylist()
    )
    weights = tags["weight"].to_numpy().reshape(-1, 3)
    assert (np.diff(weights) <= 0).all() and (
        abs(weights.sum(axis=1) - 0.8) <= 0.2
    ).all()
    assert (
        likelihood_gain_per_count(counts[has_counts], tags["topic"].to_numpy()[::3])
        >= 0.08
    )


def test_held_out_perplexity_matches_saved_best_model(spark, odd_dir, tmp_path):
    candidates = [LdaSettings(1, iterations=8), LdaSettings(3, iterations=8, alpha=1.5)]
    documents_df = spark.read.parquet(f"{odd_dir}/segmented_docs.parquet")
    trials = compare_on_later_documents(
        documents_df, candidates, date(2025, 10, 1), str(tmp_path)
    )
    (best,) = [trial for trial in trials if trial.is_best]
    saved_model = load_model(spark, str(tmp_path))
    assert (
        best.perplexity == min(t.perplexity for t in trials)
        and saved_model.settings == best.settings
    )

    model = brute_force.ReferenceModel(
        *collect_term_masses(saved_model),
        np.array(best.settings.alpha),
        best.settings.beta,
    )
    counts = np.zeros(len(model.terms))
    log_probs = []
    held_out_ids = []
    for document in read_table_rows(odd_dir, "segmented_docs"):
        term_ids = sorted(model.known(document["tokens"]), key=model.terms.__getitem__)
        if document["published_at"] and document["published_at"].date() >= date(
            2025, 10, 1
        ):
            log_probs.extend(
                np.log(
                    model.phi()[term_ids[1::2]]
                    @ model.theta(model.phi()[term_ids[::2]])
                )
            )
            held_out_ids += term_ids[1::2]
        else:
            counts[term_ids] += 1
    np.testing.assert_allclose(model.mass.sum(axis=1), counts)
    baseline = math.exp(-np.log(counts[held_out_ids] / counts.sum()).mean())
    assert best[1:5] == approx(
        (len(counts), len(held_out_ids), baseline, math.exp(-np.mean(log_probs)))
    )


def test_first_candidate_is_selected_without_held_out_documents(
    spark, odd_dir, tmp_path
):
    candidates = [LdaSettings(k, iterations=1) for k in (2, 3)]
    documents_df = spark.read.parquet(f"{odd_dir}/segmented_docs.parquet")
    trials = compare_on_later_documents(
        documents_df, candidates, date(2030, 1, 1), str(tmp_path)
    )
    assert [trial[2:] for trial in trials] == [
        (0, None, None, True),
        (0, None, None, False),
    ]


def test_best_topic_count_beats_unigram_baseline(spark, corpus_dir):
    rows = training.choose_topic_count(spark, corpus_dir).collect()
    (best,) = [row for row in rows if row.is_best]
    assert [row.k for row in rows] == [
        5,
        10,
        20,
    ] and best.perplexity < 0.9 * best.baseline


def test_all_priors_beat_unigram_baseline(spark, corpus_dir):
    rows = training.tune_priors(spark, corpus_dir).collect()
    (best,) = [row for row in rows if row.is_best]
    assert [row[:3] for row in rows] == [
        (1, 1.5, 1.01),
        (2, 1.5, 1.1),
        (3, 6, 1.01),
        (4, 6, 1.1),
    ]
    assert all(row.perplexity < row.baseline for row in rows)
    assert best.perplexity < 0.8 * best.baseline


def test_topics_are_stable_across_seeds(spark, corpus_dir):
    rows = training.topic_stability(spark, corpus_dir).collect()
    top_term_sets = {(row.seed, row.topic): set(row.top_terms) for row in rows}
    assert len(rows) == len(top_term_sets) == 30
    for row in rows:
        top_terms, next_seed_sets = set(row.top_terms), [
            top_term_sets[(row.seed + 1) % 3, t] for t in range(10)
        ]
        jaccard_scores = [
            len(top_terms & other) / len(top_terms | other) for other in next_seed_sets
        ]
        assert len(top_terms) == 20 and len(set.union(*next_seed_sets)) >= 40
        assert row[3:] == (
            (row.seed + 1) % 3,
            np.argmax(jaccard_scores),
            max(jaccard_scores),
        )
    assert np.mean([row.jaccard for row in rows]) >= 0.3


@pytest.mark.parametrize("data_dir", ["odd_dir", "corpus_dir"], indirect=True)
def test_topics_per_source(spark, data_dir):
    term_counts = defaultdict(Counter)
    doc_counts = Counter()
    for document in read_table_rows(data_dir, "segmented_docs"):
        terms = set(document["tokens"] or []) - {None, *STOP_WORDS}
        term_counts[document["source"]].update(terms)
        doc_counts[document["source"]] += bool(terms)
    rows = training.topics_per_source(spark, data_dir).collect()
    for source, terms in term_counts.items():
        source_rows = [row for row in rows if row.source == source]
        assert len(source_rows) == 5 * min(10, len(terms))
        assert sum(row.topic_mass for row in source_rows if row.rank == 1) == approx(
            terms.total()
        )
        assert all(
            (row.n, row.n_entries) == (terms[row.term], terms.total())
            for row in source_rows
        )
        assert doc_counts[source] < 50 or len({row.term for row in source_rows}) >= 20


def test_lineage_labels_all_event_types(spark):
    periods = {
        1: ["a", "bc", "d", "e", "f"],
        2: ["a", "b", "c", "de", "g"],
        4: list("abcde"),
    }
    rows = [
        (period, term, [float(term in topic) for topic in topics])
        for period, topics in periods.items()
        for term in "".join(topics)
    ]
    terms_df = create_local_dataframe(
        spark, rows, "period int, term string, mass array<double>"
    )
    lineage = sorted(topic_lineage(terms_df, 5).collect())
    assert [(row.fate, row.children) for row in lineage[:5]] == [
        ("continued", [0]),
        ("split", [1, 2]),
        ("merged", [3]),
        ("merged", [3]),
        ("died", []),
    ]
    assert [(row.origin, row.parents) for row in lineage[5:10]] == [
        ("continued", [0]),
        ("split", [1]),
        ("split", [1]),
        ("merged", [2, 3]),
        ("born", []),
    ]
    assert {row.origin for row in lineage[:5] + lineage[10:]} == {None}
    assert {row.fate for row in lineage[5:]} == {None}


def test_lineage_tracks_synthetic_topics_across_year_boundary(spark, tmp_path):
    quarters = {date(2024, 12, 31): "ab", date(2025, 1, 1): "bc", None: "xy"}
    rows = [
        (day, t)
        for day, blocks in quarters.items()
        for t in make_synthetic_token_lists(40, blocks)
    ]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    schema = "doc_id bigint, published_at date, tokens array<string>"
    documents_df = create_local_dataframe(spark, rows_with_ids, schema)
    lineage = quarterly_lineage(
        documents_df, str(tmp_path), LdaSettings(2, alpha=1.1)
    ).collect()
    assert sorted(
        (str(r.quarter), r.top_terms[0][0], r.origin, r.fate) for r in lineage
    ) == [
        ("2024-10-01", "a", None, "died"),
        ("2024-10-01", "b", None, "continued"),
        ("2025-01-01", "b", "continued", None),
        ("2025-01-01", "c", "born", None),
    ]


def test_corpus_lineage_has_consistent_parent_and_child_links(spark, corpus_dir):
    rows = training.topic_lineage_by_quarter(spark, corpus_dir).collect()
    quarters = sorted({row.quarter for row in rows})
    assert len(rows) == 10 * len(quarters) and sum(r.share for r in rows) == approx(
        len(quarters)
    )
    child_links = {
        (quarters.index(r.quarter), r.topic, c) for r in rows for c in r.children or []
    }
    parent_links = {
        (quarters.index(r.quarter) - 1, p, r.topic)
        for r in rows
        for p in r.parents or []
    }
    assert child_links == parent_links
    assert sum(row.fate == "continued" for row in rows) >= 3 * (len(quarters) - 1)


def test_sections_are_predicted_for_held_out_articles(spark, corpus_dir):
    rows = training.classify_sections(spark, corpus_dir).collect()
    assert len(rows) == len(read_table_rows(corpus_dir, "articles"))
    assert all((row.predicted is None) == (row.role == "empty") for row in rows)
    assert (
        np.mean([row.predicted == row.section for row in rows if row.role == "test"])
        >= 0.6
    )


def test_classifier_roles_and_saved_accuracy(spark, tmp_path):
    train_date = date(2025, 9, 30)
    cutoff_date = date(2025, 10, 1)
    rows = [
        (0, train_date, "", 1, [1.0, 0.0]),
        (1, train_date, "b", 1, [0.0, 1.0]),
        (2, cutoff_date, "b", 1, [0.1, 0.9]),
        (3, cutoff_date, "unseen", 1, [0.9, 0.1]),
        (4, train_date, None, 1, [0.2, 0.8]),
        (5, train_date, "b", 0, [0.0, 0.0]),
    ]
    schema = "doc_id bigint, modified_at date, section string, n_known int, weights array<double>"
    articles_df = create_local_dataframe(spark, rows, schema)
    predictions = sorted(
        classify_sections(articles_df, cutoff_date, str(tmp_path)).collect()
    )
    assert [
        row.role for row in predictions
    ] == "train train test test unlabelled empty".split()
    assert [row.predicted for row in predictions] == ["", "b", "b", "", "b", None]

    classifier, accuracy = load_classifier(spark, str(tmp_path))
    reloaded_predictions = sorted(predict_sections(articles_df, classifier).collect())
    assert accuracy == 0.5 and [r.predicted for r in reloaded_predictions] == [
        r.predicted for r in predictions
    ]

    for min_doc_id, expected_labels in ((1, {"b", None}), (2, {None})):
        subset_df = classify_sections(
            articles_df.filter(f"doc_id >= {min_doc_id}"), cutoff_date, str(tmp_path)
        )
        assert {row.predicted for row in subset_df.collect()} == expected_labels

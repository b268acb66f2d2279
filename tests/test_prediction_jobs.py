"""Tests for jobs that predict with or retrain a saved model."""

from collections import Counter
from dataclasses import replace
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from tests import brute_force
from tests.comparing import run_duckdb_query, read_table_rows
from topicloom.lda.persistence import save_model
from topicloom.lda.training import resume, train
from topicloom.operators.analysis import Analyzer
from topicloom.plans.prediction import predict_with_saved_analysis
from topicloom.plans.retraining import solve_max_assignment
from topicloom.queries import corpus_sql, training
from topicloom.queries.shared_sql import WORDS_CTE, analysis_ctes
from topicloom.runtime.batches import create_local_dataframe
from topicloom.sources.tables import CURRENT_MODEL, SCHEMAS


def test_articles_and_put_events_are_scored_with_saved_model(spark, corpus_dir):
    articles = read_table_rows(corpus_dir, "articles")
    feed = read_table_rows(corpus_dir, "article_feed")
    texts = {("train", row["doc_id"]): row["text"] for row in articles}
    texts |= {
        ("new", row["event_id"]): row["text"] for row in feed if row["op"] == "put"
    }
    rows = training.predict_with_saved_analyzer(spark, corpus_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(texts)
    vocabulary = {term for row in rows if row.role == "train" for term in row.tokens}
    tokens_by_text = {texts[row[:2]]: row.tokens for row in rows}
    for row in rows:
        assert (
            row.tokens
            == tokens_by_text[texts[row[:2]]]
            == list(dict.fromkeys(row.tokens))
        )
        assert row.n_known == len(vocabulary.intersection(row.tokens))
        assert (
            sum(row.weights) == approx(min(row.n_known, 1)) and len(row.weights) == 10
        )
    topics = {
        r.id: np.argmax(r.weights) for r in rows if r.role == "train" and r.n_known
    }
    labelled = [row for row in articles if row["section"] and row["doc_id"] in topics]
    assert (
        brute_force.purity(
            [(topics[row["doc_id"]], row["section"]) for row in labelled]
        )
        >= 0.5
    )


def test_new_matrix_lines_are_validated_against_model_width(spark, tmp_path):
    archive_cases = {"4 1 0": "ok", "0 5 0": "ok", "0 0 0": "ok", "1": "bad_width"}
    new_cases = {
        "0.5 2 9": "ok",
        "0 0 7": "ok",
        "1e308 1e308 0": "ok",
        "x": "bad_cell",
        None: "blank",
    }
    new_cases |= {f"1 2 3 {n}": "bad_width" for n in range(20)}
    files = {"B": archive_cases, "a": archive_cases, "b": new_cases}
    lines = [
        (name, n, line)
        for name, cases in files.items()
        for n, line in enumerate(cases, 1)
    ]
    lines_df = create_local_dataframe(spark, lines, SCHEMAS["matrix_lines"])
    lines_df.write.parquet(f"{tmp_path}/matrix_lines.parquet")
    rows = (
        training.predict_count_matrix(spark, str(tmp_path)).orderBy(1, 2, 3).collect()
    )

    model = brute_force.ReferenceModel(
        [], np.array([row.amounts for row in rows[:3]]), np.full(10, 6.0), 1.1
    )
    assert model.mass.sum(axis=1) == approx([8, 12, 0])
    for row, (name, line_no, line) in zip(rows[3:], lines, strict=True):
        assert row[:4] == ("line", name, line_no, files[name][line])
        if row.status != "ok":
            assert row.amounts is None
        elif line.startswith(("0 0", "1e")):
            assert sum(row.amounts) == approx(int(line[0]))
        else:
            gamma, _ = model.solve([0, 1], np.array(line.split()[:2], float))
            assert row.amounts == approx(gamma / gamma.sum())


@given(st.integers(1, 6), st.integers(0, 10_000), st.booleans())
@settings(deadline=None, database=None, max_examples=200)
def test_max_assignment_matches_brute_force(size, seed, with_ties):
    gains = (
        np.random.default_rng(seed).random((size, size)).round(1 if with_ties else 15)
    )
    columns = solve_max_assignment(gains)
    rows = range(size)
    assert sorted(columns) == list(rows)
    assert gains[rows, columns].sum() == approx(
        max(gains[rows, p].sum() for p in permutations(rows))
    )


def test_retraining_preserves_topic_ids(spark, odd_dir):
    sql = f"WITH {WORDS_CTE}, {analysis_ctes('cut', corpus_sql.MERGED_CORPUS)} SELECT term FROM cut"
    counts = Counter(run_duckdb_query(sql, odd_dir)["term"].to_pylist())
    terms = sorted(sorted(counts, key=lambda term: (-counts[term], term))[5:])
    old_model = brute_force.ReferenceModel.saved(odd_dir, CURRENT_MODEL)
    topics = range(len(old_model.alpha))
    rows = sorted(training.retrain_keeping_topic_numbers(spark, odd_dir).collect())
    assert [row[:3] for row in rows] == [
        (term, t, counts[term]) for term in terms for t in topics
    ]

    mass = np.reshape([row.mass for row in rows], (len(terms), -1))
    assert mass.sum(axis=1) == approx([counts[term] for term in terms])
    old_probs = dict(zip(old_model.terms, old_model.mass / old_model.mass.sum(axis=0)))
    new_probs = dict(zip(terms, mass / mass.sum(axis=0)))
    similarity = sum(
        np.sqrt(np.outer(old_probs[term], new_probs[term]))
        for term in old_probs.keys() & new_probs.keys()
    )
    assert [row.similarity for row in rows[: len(topics)]] == approx(
        similarity.diagonal()
    )
    assert similarity.trace() == approx(
        max(similarity[topics, p].sum() for p in permutations(topics))
    )

import math
from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_random_text,
    read_parquet_rows,
    assert_same_rows,
    table,
    make_df_with_conflicting_columns,
    split_words,
)
from topicloom.llm import queries, queries_sql
from topicloom.llm.interval_search import ImpactLists, IntervalSearch, QueryBatch
from topicloom.llm.lexical_index import Bm25, LexicalIndex
from topicloom.llm.range_maxima import RangeMaxima
from topicloom.runtime.batches import lengths_to_offsets
from topicloom.runtime.limits import BROADCAST_BYTES

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_bm25_ranking(documents, items, count=10, k1=8, b=75):
    doc_term_counts = [
        (doc_id, Counter(split_words(text)))
        for doc_id, text in documents
        if split_words(text)
    ]
    n_docs = len(doc_term_counts)
    total_length = sum(term_counts.total() for _, term_counts in doc_term_counts)
    doc_freqs = Counter(
        term for _, term_counts in doc_term_counts for term in term_counts
    )
    norms = [
        100 - b + b * term_counts.total() * n_docs // total_length
        for _, term_counts in doc_term_counts
    ]

    def score_term(term, term_freq, norm):
        idf = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
        return idf * (10**9 * term_freq // (1000 * term_freq + k1 * norm))

    rows = []
    for item_id, text in set(items):
        terms = split_words(text)
        scores = [
            (
                sum(
                    score_term(term, term_counts[term], norm)
                    for term in terms
                    if term in term_counts
                ),
                doc_id,
            )
            for (doc_id, term_counts), norm in zip(doc_term_counts, norms)
        ]
        scores.sort(key=lambda pair: (-pair[0], pair[1] is not None, pair[1] or 0))
        ranked = enumerate(scores[:count], 1)
        rows += [
            (item_id, rank, doc_id, score)
            for rank, (score, doc_id) in ranked
            if score > 0
        ]
    return rows


def search_matrix(impacts, query_freqs, count):
    """Search a term-document impact matrix using each row of a query-term matrix as a query."""
    impact_lists = ImpactLists(
        lengths_to_offsets((impacts > 0).sum(axis=1)),
        np.nonzero(impacts)[1],
        impacts[impacts > 0],
    )
    query_csr = (
        lengths_to_offsets((query_freqs > 0).sum(axis=1)),
        np.nonzero(query_freqs)[1],
        query_freqs[query_freqs > 0],
    )
    searcher = IntervalSearch(QueryBatch(*query_csr), count)
    return searcher.search(impact_lists, impacts.shape[1]), searcher.documents_scored


@given(st.lists(st.lists(st.integers(0, 99), max_size=20), max_size=5))
def test_range_maxima_match_linear_scan(lists):
    values = np.array([value for values in lists for value in values], np.int64)
    maxima = RangeMaxima(values, lengths_to_offsets([len(values) for values in lists]))
    spans = [
        (list_index, start, stop)
        for list_index, values in enumerate(lists)
        for stop in range(len(values) + 1)
        for start in range(stop + 1)
    ]
    actual = maxima.between(*np.array(spans, np.int64).reshape(-1, 3).T)
    assert actual.tolist() == [
        max(lists[i][start:stop], default=0) for i, start, stop in spans
    ]


@pytest.mark.parametrize("greatest", [2, 1000])
def test_interval_search_returns_top_k_including_ties(greatest):
    rng = np.random.default_rng(greatest)
    impacts = rng.integers(1, greatest + 1, (30, 500)) * (rng.random((30, 500)) < 0.1)
    query_freqs = rng.integers(1, 3, (300, 30)) * (rng.random((300, 30)) < 0.1)
    scores = query_freqs @ impacts
    is_top_k = scores >= np.sort(scores)[:, [-5]].clip(1)
    results, _ = search_matrix(impacts, query_freqs, 5)
    assert sorted(results.tolist()) == [
        (*pair, scores[*pair]) for pair in np.argwhere(is_top_k)
    ]


def test_score_bounds_prune_most_documents_in_full_segment():
    rng = np.random.default_rng(0)
    impacts = rng.integers(1, 100, (3, 1 << 16))
    impacts[0] = 10_000 * (rng.random(1 << 16) < 0.001)
    results, n_scored = search_matrix(impacts, np.ones((1, 3), np.int64), 10)
    assert sorted(results["score"])[-10:] == sorted(impacts.sum(axis=0))[-10:]
    assert n_scored < 100


def test_search_across_segments_and_blocks_matches_brute_force(
    spark, tmp_path, configured
):
    documents = [
        (i * 37 % 601, make_random_text(i, 1 + i % 40, 60)) for i in range(400)
    ]
    documents += [(1000 - i, "w1 w2 w3 rare") for i in range(200)]
    items = [(i, make_random_text(-i, 1 + i, 70)) for i in range(12)] + [
        (20, "RARE rare w2"),
        (21, "absent"),
    ]
    LexicalIndex.build(
        table(spark, documents).repartition(3), str(tmp_path), segment_bytes=900
    )
    index = LexicalIndex.load(spark, str(tmp_path))
    queries_df = table(spark, items, ITEMS_SCHEMA)
    assert index.segments.count() > 20
    with configured({BROADCAST_BYTES: "4000"}):
        assert_same_rows(
            index.search(queries_df).collect(), reference_bm25_ranking(documents, items)
        )
    custom_bm25_df = index.search(queries_df, 3, Bm25(k1_tenths=12, b_hundredths=100))
    assert_same_rows(
        custom_bm25_df.collect(), reference_bm25_ranking(documents, items, 3, 12, 100)
    )


def test_edge_case_rows_match_reference_ranking(spark, tmp_path):
    long_text = f"{make_random_text(0, 300_000)} needle"
    documents = [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        (None, "one"),
        (3, "one"),
        (-4, "ONE"),
    ]
    items = [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        (None, "needle"),
        (3, "one"),
        (3, "école"),
    ]
    docs_df = make_df_with_conflicting_columns(spark, documents).withColumn(
        "terms", lit(1)
    )
    index = LexicalIndex.build(docs_df, str(tmp_path))
    result_df = index.search(
        make_df_with_conflicting_columns(spark, items, ITEMS_SCHEMA).withColumn(
            "query", lit(1)
        )
    )
    assert_same_rows(result_df.collect(), reference_bm25_ranking(documents, items))


@pytest.mark.parametrize(
    ("documents", "items"),
    [
        ([], [(1, "a")]),
        ([(1, "a")], []),
        ([(1, None), (2, "?")], [(1, "a"), (2, None)]),
    ],
)
def test_empty_index_or_queries_return_no_results(spark, tmp_path, documents, items):
    index = LexicalIndex.build(table(spark, documents), str(tmp_path))
    assert not index.search(table(spark, items, ITEMS_SCHEMA)).collect()


def test_term_in_every_document_scores_zero(spark, tmp_path):
    index = LexicalIndex.build(
        table(spark, [(i, "all") for i in range(600)]), str(tmp_path)
    )
    assert not index.search(
        table(spark, [("a", "all")], "item_id string, text string")
    ).collect()


def test_sample_corpus_ranking_matches_reference_and_duckdb(spark, corpus_dir):
    documents = read_parquet_rows(corpus_dir, "documents", "doc_id", "text")
    expected = reference_bm25_ranking(
        documents, read_parquet_rows(corpus_dir, "benchmark", "item_id", "text")
    )
    result_df = queries.ranked_search(spark, corpus_dir)
    assert result_df.dtypes[1:] == [
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(result_df.collect(), expected)
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        assert_same_rows(
            result_df.collect(), connection.sql(queries_sql.BEST_DOCUMENTS).fetchall()
        )


def test_extended_index_matches_full_corpus_ranking(spark, tmp_path):
    documents = [(i, make_random_text(i, 5 + i % 30, 70)) for i in range(120)]
    path = str(tmp_path)
    items = [(i, make_random_text(-i, 1 + i, 70)) for i in range(6)]
    LexicalIndex.build(table(spark, documents[:40]), path)
    original_files = {file: file.read_bytes() for file in tmp_path.rglob("*.parquet")}
    # Simulate orphaned files from an append that failed before writing its manifest.
    table(spark, documents).write.parquet(f"{path}/v000002")
    for batch in (documents[40:], [], documents[:1]):
        LexicalIndex.extend(table(spark, batch, "doc_id int, text string"), path)
    result_df = LexicalIndex.load(spark, path).search(table(spark, items, ITEMS_SCHEMA))
    assert_same_rows(
        result_df.collect(), reference_bm25_ranking(documents + documents[:1], items)
    )
    assert original_files and all(
        file.read_bytes() == content for file, content in original_files.items()
    )

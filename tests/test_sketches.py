from collections import Counter, defaultdict

import numpy as np

from tests.comparing import read_table_rows
from topicloom.functions.tokens import STOP_WORDS
from topicloom.operators import sketches
from topicloom.queries import terms
from topicloom.runtime.batches import create_local_dataframe


def token_lists_by_scope(data_dir):
    scopes = defaultdict(list)
    for document in read_table_rows(data_dir, "segmented_docs"):
        tokens = [token for token in document["tokens"] or [] if token is not None]
        scopes["all", None].append(tokens)
        scopes["source", document["source"]].append(tokens)
    return scopes


def test_vocabulary_size_is_within_five_percent(spark, data_dir):
    scopes = token_lists_by_scope(data_dir)
    rows = terms.approx_vocabulary_size(spark, data_dir).collect()
    assert len(rows) == len(scopes)
    for row in rows:
        token_lists = scopes[row.scope, row.source]
        n_distinct = len(set().union(*token_lists))
        assert (row.n_docs, row.n_tokens) == (
            len(token_lists),
            sum(map(len, token_lists)),
        )
        assert abs(row.approx_terms - n_distinct) <= 0.05 * n_distinct


def test_length_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    scopes = token_lists_by_scope(data_dir)
    rows = terms.approx_doc_length_quantiles(spark, data_dir).collect()
    assert len(rows) == len(scopes)
    for row in rows:
        lengths = np.array(
            [len(set(tokens)) for tokens in scopes[row.scope, row.source]]
        )
        assert (row.n_docs, row.max_length) == (len(lengths), lengths.max())
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in lengths
            assert (lengths < estimate).mean() <= quantile + 0.005
            assert (lengths <= estimate).mean() >= quantile - 0.005


def test_frequent_terms_are_exact_for_small_corpus(spark, data_dir):
    token_lists = token_lists_by_scope(data_dir)["all", None]
    counts = Counter(
        token for tokens in token_lists for token in tokens if token not in STOP_WORDS
    )
    total = counts.total()
    expected = sorted(
        (term, n, total) for term, n in counts.items() if 1000 * n >= total
    )
    assert sorted(terms.approx_frequent_terms(spark, data_dir).collect()) == expected


def test_frequent_terms_stay_within_bounds_when_counters_overflow(spark):
    token_expr = "CASE WHEN id % 1000 = 0 THEN 'edge' WHEN id % 1300 = 1 THEN 'rare' ELSE string(id) END"
    documents = spark.range(1_000_000, numPartitions=4).selectExpr(
        f"array({token_expr}) AS tokens"
    )
    (row,) = sketches.approx_frequent_terms(documents).collect()
    assert row.term == "edge" and 1000 <= row.approx_n <= 1100


def test_empty_corpus_returns_only_grand_total_row(spark):
    empty_df = create_local_dataframe(spark, [], "source string, tokens array<string>")
    assert sketches.approx_vocabulary_size(empty_df).collect() == [
        ("all", None, 0, 0, 0)
    ]
    assert sketches.approx_length_quantiles(empty_df).collect() == [
        ("all", None, 0, *[None] * 4)
    ]
    assert sketches.approx_frequent_terms(empty_df).collect() == []

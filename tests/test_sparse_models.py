import math
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.building import make_documents_df, make_synthetic_token_lists
from tests.comparing import assert_same_rows, collect_rows, read_table_rows
from topicloom.functions.tokens import STOP_WORDS
from topicloom.lda import sparse_passes
from topicloom.lda.corpus import Corpus
from topicloom.lda.model import ModelError
from topicloom.lda.persistence import load_model
from topicloom.lda.sparse import (
    SparseModel,
    SparseSettings,
    _emit_expected_counts,
    train_sparse,
)
from topicloom.lda.sparse_passes import SparsePasses
from topicloom.plans.catalogue import catalogue_documents, tag_with_saved_catalogue
from topicloom.queries import training
from topicloom.runtime.limits import BROADCAST_BYTES

TOKEN_LISTS = [*make_synthetic_token_lists(), [], None, [None], ["lone"]]
SETTINGS = SparseSettings(
    k=12, iterations=3, topics_per_document=2, checkpoint_interval=2
)


def collect_dense_masses(model):
    """Return the model's terms and dense term-topic mass matrix, ordered by term ID."""
    rows = sorted(model.terms.collect())
    mass = np.zeros((len(rows), model.settings.k))
    for row in rows:
        mass[row.term_id, row.topics] = row.masses
    return [row.term for row in rows], mass


def reference_tag(rows_by_term, terms):
    topic_scores = defaultdict(float)
    for row in map(rows_by_term.get, terms):
        for topic, mass in zip(row.topics, row.masses):
            topic_scores[topic] += mass / row.n
    return min(topic_scores, key=lambda topic: (-round(topic_scores[topic], 9), topic))


@pytest.fixture(scope="module")
def filed(spark, tmp_path_factory):
    catalogue_dir = tmp_path_factory.mktemp("catalogue")
    documents_df = make_documents_df(spark, TOKEN_LISTS)
    return (
        catalogue_documents(
            documents_df, str(catalogue_dir), SETTINGS, f"{catalogue_dir}/checkpoints"
        ),
        catalogue_dir,
    )


def test_iteration_matches_reference_implementation(spark, filed):
    catalogue, catalogue_dir = filed
    checkpoint = SparseModel.load(spark, f"{catalogue_dir}/checkpoints")
    terms, initial_mass = collect_dense_masses(checkpoint)
    documents = [
        [terms.index(term) for term in set(tokens) - {None}]
        for tokens in filter(None, TOKEN_LISTS)
    ]
    documents = list(filter(None, documents))
    smoothed = initial_mass + SETTINGS.background * initial_mass.sum(
        axis=1, keepdims=True
    ) / len(documents)
    phi = smoothed / smoothed.sum(axis=0)
    expected_mass = np.zeros(initial_mass.shape)

    def normalize_rows(weights):
        return weights / weights.sum(axis=1, keepdims=True)

    for term_ids in documents:
        counts = np.ones(12)
        for _ in range(3):
            counts = normalize_rows(phi[term_ids] * counts).sum(axis=0)
        is_top_topic = counts >= np.sort(counts)[-2]
        for _ in range(11):
            posteriors = normalize_rows(
                phi[term_ids] * (counts + SETTINGS.alpha) * is_top_topic
            )
            counts = posteriors.sum(axis=0)
        expected_mass[term_ids] += normalize_rows(
            posteriors * (posteriors >= 0.1 * posteriors.max(axis=1, keepdims=True))
        )
    assert (checkpoint.iterations_run, catalogue.model.iterations_run) == (2, 3)
    np.testing.assert_allclose(collect_dense_masses(catalogue.model)[1], expected_mass)


def test_tags_and_topic_words_match_saved_masses(filed):
    catalogue, _ = filed
    rows_by_term = {row.term: row for row in catalogue.model.terms.collect()}
    terms_by_doc = {
        i: set(tokens) for i, tokens in enumerate(TOKEN_LISTS) if any(tokens or [])
    }
    tags = {row.doc_id: row.topic for row in catalogue.tags.collect()}
    assert tags == {
        doc_id: reference_tag(rows_by_term, terms)
        for doc_id, terms in terms_by_doc.items()
    }
    assert len({(tags[i], i % 3) for i in range(90)}) == len(
        {tags[i] for i in range(90)}
    )
    terms, mass = collect_dense_masses(catalogue.model)
    assert sorted(catalogue.topic_words.collect()) == [
        (topic, rank, terms[i], pytest.approx(column[i] / column.sum()))
        for topic, column in enumerate(mass.T)
        for rank, i in enumerate(np.argsort(-column, kind="stable")[:20], 1)
        if column[i]
    ]


def test_resumed_run_above_broadcast_limit_matches_original(
    spark, filed, configured, tmp_path
):
    catalogue, catalogue_dir = filed
    documents_df = make_documents_df(spark, TOKEN_LISTS).repartition(5)
    checkpoint_dir = f"{catalogue_dir}/checkpoints"
    with configured(
        {BROADCAST_BYTES: "800", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        resumed = catalogue_documents(
            documents_df, str(tmp_path), SETTINGS, checkpoint_dir, resume=True
        )
        with SparsePasses(Corpus.from_tokens(documents_df, 0), 12, 2) as passes:
            head_size = passes.head_size(resumed.model.pairs)
    assert_same_rows(
        collect_rows(resumed.model.terms), collect_rows(catalogue.model.terms)
    )
    assert_same_rows(collect_rows(resumed.tags), collect_rows(catalogue.tags))
    cumulative_pairs = np.count_nonzero(
        collect_dense_masses(resumed.model)[1], axis=1
    ).cumsum()
    assert cumulative_pairs[head_size - 1] <= 800 // 16 < cumulative_pairs[
        head_size
    ] and head_size > 800 // (8 * 12)


@pytest.mark.parametrize("limit", ["800", "1000000"], ids=["joined", "broadcast"])
def test_new_documents_are_tagged_by_their_known_terms(
    spark, filed, configured, tmp_path, limit
):
    catalogue, catalogue_dir = filed
    rows_by_term = {row.term: row for row in catalogue.model.terms.collect()}
    mixed_docs = [
        [*TOKEN_LISTS[i][:5], "unseen", None, *TOKEN_LISTS[i + 1][:3] * 2]
        for i in range(20)
    ]
    token_lists = [*mixed_docs, mixed_docs[0], TOKEN_LISTS[0], ["unseen"], [], None]
    with configured({BROADCAST_BYTES: limit}):
        tags = tag_with_saved_catalogue(
            make_documents_df(spark, token_lists), str(catalogue_dir), str(tmp_path)
        ).collect()
    known_terms = [rows_by_term.keys() & (tokens or []) for tokens in token_lists]
    assert [row[:3] for row in sorted(tags)] == [
        (i, len(terms), reference_tag(rows_by_term, terms) if terms else None)
        for i, terms in enumerate(known_terms)
    ]
    terms, mass = collect_dense_masses(catalogue.model)
    for doc_id, n_known, topic, share in tags:
        term_shares = [
            mass[terms.index(term), topic] / rows_by_term[term].n
            for term in known_terms[doc_id]
        ]
        assert share == (pytest.approx(sum(term_shares) / n_known) if n_known else None)


@pytest.mark.parametrize(
    "lists", [[], [["unseen"], None]], ids=["no rows", "nothing known"]
)
def test_batch_without_known_terms_gets_no_topics(spark, filed, tmp_path, lists):
    tags_df = tag_with_saved_catalogue(
        make_documents_df(spark, lists), str(filed[1]), str(tmp_path)
    )
    assert sorted(tags_df.collect()) == [(i, 0, None, None) for i in range(len(lists))]


def test_new_documents_are_tagged_with_previous_year_vocabulary(spark, sample_dir):
    back_issues = read_table_rows(sample_dir, "back_issues")
    known_terms = {term for row in back_issues for term in row["tokens"] or []} - {
        None,
        *STOP_WORDS,
    }
    tags = sorted(training.tag_new_documents(spark, sample_dir).collect())
    assert [row[:2] for row in tags] == sorted(
        (row["doc_id"], len(known_terms.intersection(row["tokens"] or [])))
        for row in read_table_rows(sample_dir, "segmented_docs")
    )
    assert all((row.topic is None) == (row.n_known == 0) for row in tags)


def test_invalid_input_is_rejected(spark, filed, tmp_path):
    catalogue, catalogue_dir = filed
    with pytest.raises(ValueError, match="empty"):
        catalogue_documents(make_documents_df(spark, [[], None]), str(tmp_path))
    with pytest.raises(ModelError, match="another corpus"):
        train_sparse(
            Corpus.from_tokens(make_documents_df(spark, [["a"]]), 0),
            start=catalogue.model,
        )
    with pytest.raises(ModelError, match="sparse model"):
        load_model(spark, str(catalogue_dir))
    with pytest.raises(ValueError, match="k must be positive"):
        replace(SETTINGS, k=0)


def test_500_topic_model_preserves_counts_below_two_percent_density(spark, corpus_dir):
    rows_by_term = {
        row.term: row
        for row in training.fine_topic_catalogue(spark, corpus_dir).collect()
    }
    documents = [
        (row["section"], set(row["tokens"] or []) - {None, *STOP_WORDS})
        for row in read_table_rows(corpus_dir, "segmented_docs")
    ]
    counts = Counter(term for _, terms in documents for term in terms)
    assert {term: row.n for term, row in rows_by_term.items()} == counts
    for _, n, topics, masses in rows_by_term.values():
        assert (
            topics == sorted(set(topics))
            and min(masses) > 0
            and math.isclose(sum(masses), n)
        )
    terms_per_topic = Counter(
        topic for row in rows_by_term.values() for topic in row.topics
    )
    assert (
        terms_per_topic.total() < 500 * len(rows_by_term) / 50
        and len(terms_per_topic) >= 100
        and max(terms_per_topic) < 500
    )
    tagged = [
        (reference_tag(rows_by_term, terms), section)
        for section, terms in documents
        if section and terms
    ]
    same_tag_and_section_pairs, same_tag_pairs = (
        sum(math.comb(size, 2) for size in Counter(groups).values())
        for groups in (tagged, [tag for tag, _ in tagged])
    )
    assert (
        len(dict(tagged)) >= 15 and same_tag_and_section_pairs >= 0.6 * same_tag_pairs
    )


@pytest.mark.parametrize("n_dense", [30, 10], ids=["all common", "some rare"])
def test_common_term_pairs_are_emitted_once_per_task(monkeypatch, n_dense):
    rng, k = np.random.default_rng(0), SETTINGS.k
    pairs = sparse_passes.TermTopicPairs(
        *np.divmod(np.arange(30 * k), k), rng.random(30 * k)
    )
    vectors = pa.record_batch(
        {"indices": [np.unique(rng.choice(30, 9)) for _ in range(50)]}
    )

    def collect_emitted_counts(batches):
        chunks = sparse_passes._iter_chunks(batches, [pairs], np.asarray, 30, k)
        columns = zip(
            *(batch.values() for batch in _emit_expected_counts(chunks, SETTINGS))
        )
        term_ids, topics, masses = map(np.concatenate, columns)
        return term_ids * k + topics, masses

    expected = np.bincount(*collect_emitted_counts([vectors]))
    monkeypatch.setattr(sparse_passes, "_DENSE_CELLS", n_dense * k)
    keys, masses = collect_emitted_counts([vectors] * 20)
    assert np.bincount(keys)[: n_dense * k].max() == 1
    np.testing.assert_allclose(np.bincount(keys, masses), 20 * expected)


def test_term_pairs_are_replicated_once_per_core_in_separate_rows(spark, configured):
    vectors_df = spark.range(8000).selectExpr(
        "id AS doc_id", "sequence(0, 99) AS indices"
    )
    vocabulary_df = spark.range(100).selectExpr(
        "int(id) AS term_id", "string(id) AS term", "8000 n"
    )
    pairs_df = vocabulary_df.selectExpr(
        "term_id", "explode(sequence(0, 11)) AS topic", "1D AS mass"
    )
    with configured({BROADCAST_BYTES: "0"}):
        with SparsePasses(
            Corpus(vectors_df, vocabulary_df, 100, 800_000), 12, 2
        ) as passes:
            sizes = [len(row.masses) for row in passes.routed(pairs_df).collect()]
    assert sizes == [12] * 100 * spark.sparkContext.defaultParallelism


def test_sweep_streams_results_without_buffering_whole_partition(spark, configured):
    vectors_df = spark.range(600).selectExpr(
        "id AS doc_id", "sequence(0, 9) AS indices"
    )
    vocabulary_df = spark.range(10).selectExpr(
        "int(id) AS term_id", "string(id) AS term", "600 n"
    )
    pairs_df = vocabulary_df.selectExpr(
        "term_id", "term_id % 3 AS topic", "term_id + 1D AS mass"
    )

    def measure_chunks(chunks):
        baseline_bytes = pa.total_allocated_bytes()
        for documents, bags in chunks:
            allocated_bytes = pa.total_allocated_bytes() - baseline_bytes
            row = {
                "held": allocated_bytes,
                "n": len(documents),
                "mass": bags.head.sum(),
                "load": "x" * 10**5,
            }
            yield {name: pa.array([value]) for name, value in row.items()}

    with configured(
        {BROADCAST_BYTES: "0", "spark.sql.execution.arrow.maxRecordsPerBatch": "4"}
    ):
        with SparsePasses(Corpus(vectors_df, vocabulary_df, 10, 6000), 3, 2) as passes:
            schema = "held bigint, n int, mass double, load string"
            result_df = passes.sweep(
                pairs_df, lambda masses, totals: masses, measure_chunks, schema
            )
            allocated_bytes, sizes, masses = zip(*result_df.drop("load").collect())
    assert sum(sizes) == 600 and set(masses) == {55}
    assert max(sizes) <= 4 and max(allocated_bytes) < 10**6


def test_common_term_pairs_are_emitted_in_bounded_batches():
    rng = np.random.default_rng(0)
    n_terms = 200_000
    k = SETTINGS.k
    pairs = sparse_passes.TermTopicPairs(
        *np.divmod(np.arange(n_terms * k), k), rng.random(n_terms * k)
    )
    vectors = pa.record_batch({"indices": list(np.arange(n_terms).reshape(-1, 100))})
    chunks = sparse_passes._iter_chunks([vectors], [pairs], np.asarray, n_terms, k)
    emitted_masses = [
        batch["mass"] for batch in _emit_expected_counts(chunks, SETTINGS)
    ]
    assert np.concatenate(emitted_masses).sum() == pytest.approx(n_terms)
    assert max(map(len, emitted_masses)) <= 1 << 17

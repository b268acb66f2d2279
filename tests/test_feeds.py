"""Test stores and streaming jobs with late, duplicate and out-of-order events and restarts."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error
from pytest import approx

from tests import brute_force
from tests.building import collect_term_masses
from tests.comparing import (
    assert_matches_sql,
    count_scanned_rows,
    run_duckdb_query,
    read_table_rows,
)
from topicloom.lda.persistence import load_model
from topicloom.plans.term_index import StoredVocabulary
from topicloom.queries import corpus_sql
from topicloom.queries.shared_sql import WORDS_CTE, analysis_ctes
from topicloom.runtime.batches import create_local_dataframe
from topicloom.runtime.limits import STORE_BUCKETS
from topicloom.sources import upserts
from topicloom.sources.corpus_store import CorpusStore, split_by_arrival
from topicloom.sources.tables import CURRENT_MODEL, ONLINE_MODEL, Tables
from topicloom.sources.upserts import UpsertStore, counter_table
from topicloom.streaming.feed import read_feed
from topicloom.streaming.scoring import ArticleScores, DailyTopicVolume
from topicloom.streaming.terms import LiveTermCounts, UnknownTermWatch
from topicloom.streaming.training import OnlineTraining


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    return Tables(spark, odd_dir)


@pytest.fixture(scope="module")
def events(odd_dir):
    """Return deduplicated events with their tokens, keyed by event id."""
    texts_sql = "SELECT DISTINCT event_id AS doc_id, text FROM article_feed"
    sql = f"WITH {WORDS_CTE}, {analysis_ctes('cut', texts_sql)} SELECT doc_id, list(term) FROM cut GROUP BY 1"
    tokens = dict(row.values() for row in run_duckdb_query(sql, odd_dir).to_pylist())
    rows = read_table_rows(odd_dir, "article_feed")
    return {
        row["event_id"]: {**row, "tokens": tokens.get(row["event_id"], [])}
        for row in rows
    }


@pytest.fixture(scope="module")
def puts(events):
    return [event for event in events.values() if event["op"] == "put"]


@pytest.fixture(scope="module")
def deliveries(odd_dir):
    """Shuffle the feed and split it into overlapping batches to simulate redelivery."""
    rows = read_table_rows(odd_dir, "article_feed")
    random.Random(3).shuffle(rows)
    return [rows[:20], rows[15:40], rows[40:], rows[:3]]


@pytest.fixture
def run_stream(spark, tables, odd_dir, deliveries, tmp_path):
    """Return a runner that starts a new job instance for each delivery.

    One run simulates a crash after writing its output but before the checkpoint commit.
    """

    def run(job_class, *job_args):
        input_dir = tmp_path / "inbox"
        job_dir = tmp_path / "job"
        input_dir.mkdir()
        schema = pq.read_schema(f"{odd_dir}/article_feed.parquet")
        for batch_id, rows in enumerate(deliveries):
            pq.write_table(
                pa.Table.from_pylist(rows, schema), input_dir / f"{batch_id}.parquet"
            )
            job = job_class(spark, str(job_dir), *job_args, tables.analyzer)
            job.start(read_feed(spark, str(input_dir))).awaitTermination()
            if batch_id == 1:
                for commit in (job_dir / "checkpoint" / "commits").glob("*1*"):
                    commit.unlink()
        return job.result().collect()

    return run


def test_corpus_merge_is_idempotent_and_order_independent(
    spark, tables, odd_dir, tmp_path
):
    store = CorpusStore(spark, str(tmp_path))
    early_df, middle_df, late_df = split_by_arrival(tables.read("article_feed"), 3)
    store.apply_feed(late_df)
    store.add_articles(tables.read("articles"))
    before = sorted(store.articles().collect())
    with pytest.raises(Exception, match="stopped halfway"):
        store.apply_feed(
            middle_df.withColumn("text", raise_error("stopped halfway").cast("string"))
        )
    assert sorted(store.articles().collect()) == before
    for batch_df in (middle_df, early_df, late_df):
        store.apply_feed(batch_df)
    assert_matches_sql(
        store.articles().drop("modified_at"), corpus_sql.MERGED_CORPUS, odd_dir
    )


def test_vocabulary_refresh_is_idempotent(spark, tables, odd_dir, tmp_path):
    vocabulary = StoredVocabulary(spark, str(tmp_path), tables.analyzer)
    vocabulary.create(tables.read("articles"))
    for _ in range(2):
        vocabulary.refresh(tables.read("article_feed"))
    assert_matches_sql(vocabulary.read(), corpus_sql.REFRESHED_VOCABULARY, odd_dir)
    with pytest.raises(FileExistsError):
        vocabulary.create(tables.read("articles"))


def test_compaction_preserves_rows_and_limits_versions(spark, configured, tmp_path):
    table = counter_table("term string", "n")
    store = UpsertStore(spark, str(tmp_path), {"counts": table}, compact_after=2)
    assert store.read("counts").collect() == []
    with configured({STORE_BUCKETS: "1"}):
        for batch_id in range(5):
            store.upsert(
                {
                    "counts": create_local_dataframe(
                        spark, [("all", 1), (str(batch_id), 2)], table.schema
                    )
                }
            )
    assert dict(store.read("counts").collect()) == {
        "all": 5,
        **dict.fromkeys("01234", 2),
    }
    assert sorted(entry.name for entry in tmp_path.iterdir()) == ["v000005"]


def test_small_upsert_reads_and_rewrites_only_affected_bucket(spark, tmp_path):
    table = counter_table("key bigint", "n")
    store = UpsertStore(spark, str(tmp_path), {"counts": table}, compact_after=2)
    store.upsert({"counts": spark.range(500).selectExpr("id AS key", "1 AS n")})
    update_df = create_local_dataframe(spark, [(7, 1)], "key int, n int")
    for _ in range(4):
        store.upsert({"counts": update_df})
    result_df = store.lookup("counts", update_df)
    (bucket,) = {path.split("/")[-2] for path in result_df.inputFiles()}
    assert result_df.collect() == [(7, 5)] and len(result_df.inputFiles()) <= 2
    assert {
        bucket_dir.name for bucket_dir in tmp_path.glob("v00000[2-9]/counts/bucket=*")
    } == {bucket}
    assert sorted(store.read("counts").collect()) == [
        (key, 1 + 4 * (key == 7)) for key in range(500)
    ]


@pytest.mark.parametrize("size", [100_000, 1_000_000])
def test_lookup_scans_one_page_per_key_regardless_of_store_size(spark, tmp_path, size):
    table = counter_table("term string, part bigint", "n")
    store = UpsertStore(spark, str(tmp_path), {"counts": table})
    columns = [
        "concat('w', id div 3) AS term",
        "id % 3 AS part",
        "xxhash64(id) div 9 AS n",
    ]
    store.upsert({"counts": spark.range(size).selectExpr(*columns)})
    keys_df = spark.range(0, size, size // 100).selectExpr(*columns)
    result_df = store.lookup("counts", keys_df)
    assert sorted(result_df.collect()) == sorted(keys_df.collect())
    assert 100 <= count_scanned_rows(result_df) <= 100 * 2 * 128


def test_compaction_merges_only_small_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "_SMALL_PART_BYTES", 4_000)
    table = counter_table("key bigint", "n")
    store = UpsertStore(
        spark, str(tmp_path), {"counts": table}, compact_after=2, buckets=1
    )
    for size in (20_000, 1, 2, 3, 4, 5):
        store.upsert({"counts": spark.range(size).selectExpr("id AS key", "1 AS n")})
    assert sorted(entry.name for entry in tmp_path.iterdir()) == ["v000001", "v000006"]
    assert sorted(store.read("counts").collect()) == [
        (k, max(6 - k, 1)) for k in range(20_000)
    ]


def test_each_put_is_scored_exactly_once(run_stream, tables, odd_dir, puts, tmp_path):
    model = brute_force.ReferenceModel.saved(odd_dir, CURRENT_MODEL)
    rows = sorted(run_stream(ArticleScores, tables.model()))
    for row, put in zip(rows, puts, strict=True):
        assert row[:3] == (
            put["event_id"],
            put["doc_id"],
            len(model.known(put["tokens"])),
        )
        assert row.weights == approx(model.mixture(put["tokens"]))
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "job/checkpoint/offsets/0").read_text()
    )


def test_scores_skip_failed_batch_using_only_latest_manifest(spark, tables, tmp_path):
    job = ArticleScores(spark, str(tmp_path), tables.model(), tables.analyzer)
    assert job.result().collect() == []
    for batch_id in range(3):
        batch_df = spark.sql(
            f"SELECT {batch_id}L AS event_id, 7L AS doc_id, '' AS text"
        )
        if batch_id == 1:
            batch_df.write.parquet(f"{tmp_path}/scores/v000002")
        job.apply(batch_df, batch_id)
    # Deliberately corrupt an older manifest so that the test fails if it is read.
    (tmp_path / "scores/v000001/_manifest.json").write_text("{")
    assert sorted(row.event_id for row in job.result().collect()) == [0, 1, 2]


def test_daily_volume_counts_late_rows_by_event_date(run_stream, tables, odd_dir, puts):
    model = brute_force.ReferenceModel.saved(odd_dir, CURRENT_MODEL)
    expected = defaultdict(list)
    for put in puts:
        term_ids = model.known(put["tokens"])
        topic = model.theta(model.phi()[term_ids]).round(9).argmax() if term_ids else -1
        is_late = put["arrived_at"] - put["modified_at"] > timedelta(hours=24)
        expected[put["modified_at"].date(), topic].append(is_late)
    assert sorted(run_stream(DailyTopicVolume, tables.model())) == sorted(
        (*key, len(late_flags), sum(late_flags)) for key, late_flags in expected.items()
    )


def test_term_counts_reflect_latest_article_versions(run_stream, events):
    sorted_events = sorted(
        events.values(), key=lambda event: (event["modified_at"], event["event_id"])
    )
    latest_tokens = {event["doc_id"]: event["tokens"] for event in sorted_events}
    expected = Counter(term for tokens in latest_tokens.values() for term in tokens)
    assert sorted(run_stream(LiveTermCounts)) == sorted(expected.items())


def test_unknown_term_monitor_counts_distinct_articles(
    run_stream, tables, odd_dir, puts
):
    vocabulary = brute_force.ReferenceModel.saved(odd_dir, CURRENT_MODEL).terms
    expected = []
    for term in {term for put in puts for term in put["tokens"]} - set(vocabulary):
        matching_puts = [put for put in puts if term in put["tokens"]]
        arrivals = sorted((put["arrived_at"], put["event_id"]) for put in matching_puts)
        n_docs = len({put["doc_id"] for put in matching_puts})
        if n_docs >= 3:
            expected.append((term, n_docs, arrivals[0][1], arrivals[-1][0].date()))
    assert expected
    assert sorted(run_stream(UnknownTermWatch, tables.vocabulary())) == sorted(expected)


def test_online_training_processes_each_put_exactly_once(
    spark, run_stream, tables, odd_dir, events, deliveries, tmp_path
):
    model = brute_force.ReferenceModel.saved(odd_dir, ONLINE_MODEL)
    seen_ids = set()
    batch_metrics = []
    corpus_size = (model.mass - model.beta).sum()
    for delivery in deliveries:
        new_ids = {row["event_id"] for row in delivery} - seen_ids
        seen_ids |= new_ids
        batch = [
            term_ids
            for event_id in new_ids
            if (term_ids := model.known(events[event_id]["tokens"]))
        ]
        if batch:
            sufficient_stats = np.zeros_like(model.mass)
            n_entries = sum(map(len, batch))
            for term_ids in batch:
                sufficient_stats[term_ids] += model.solve(term_ids)[1]
            batch_metrics.append(
                (len(batch), approx(-sum(map(model.document_bound, batch)) / n_entries))
            )
            corpus_size += n_entries
            learning_rate = (1024 + model.iterations + len(batch_metrics)) ** -0.51
            model.mass += learning_rate * (
                model.beta + sufficient_stats * corpus_size / n_entries - model.mass
            )

    rows = sorted(run_stream(OnlineTraining, tables.model(ONLINE_MODEL)))
    assert [(row.n_docs, row.log_perplexity) for row in rows[::3]] == [
        (None, None),
        *batch_metrics,
    ]
    _, published_mass = collect_term_masses(load_model(spark, str(tmp_path / "job")))
    np.testing.assert_allclose(published_mass, model.mass, rtol=1e-7)

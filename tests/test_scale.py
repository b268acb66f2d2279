"""Scalability tests for partition balance, broadcast size limits and shuffle counts."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tests.building import make_documents_df, make_synthetic_token_lists
from topicloom.lda.decay import DecayingMatrix
from topicloom.lda.inference import infer_mixtures
from topicloom.lda.matrix import TermMatrix, masses_by_id
from topicloom.operators.joins import lookup_join
from topicloom.operators.lexicon_tuning import user_dictionary_impact
from topicloom.operators.ordering import add_global_row_number, top_per_group
from topicloom.operators.terms import doc_term_counts, term_counts
from topicloom.operators.topics import top_terms
from topicloom.operators.vocabulary import build_vocabulary, vectorize
from topicloom.runtime.batches import create_local_dataframe, spread
from topicloom.runtime.limits import BROADCAST_BYTES, collect_if_small
from topicloom.runtime.storage import get_shared_folder
from topicloom.sources.tables import Tables

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_fraction(df):
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS key"
    return spark.range(60_000).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_reduces_skew(
    spark, configured, tiny_broadcasts, skewed, how
):
    lookup_df = spark.range(400).selectExpr("id AS key", "id * 2 AS value")
    with configured(NO_COALESCE_CONF):
        salted_df = lookup_join(skewed, lookup_df, "key", how, spread_by=["id"])
        plain_df = skewed.join(lookup_df, "key", how).select(*salted_df.columns)
        assert (
            salted_df.toArrow().sort_by("id").equals(plain_df.toArrow().sort_by("id"))
        )
        assert (
            largest_partition_fraction(salted_df)
            < 0.25
            < largest_partition_fraction(plain_df)
        )


def test_global_row_numbers_are_contiguous_and_evenly_partitioned(configured, skewed):
    with configured(NO_COALESCE_CONF):
        numbered_df = add_global_row_number(
            skewed, [desc("key"), "id"], "number", start=1
        )
    expected = skewed.orderBy(desc("key"), "id").toArrow()["id"].to_pylist()
    assert sorted(numbered_df.select("number", "id").collect()) == list(
        enumerate(expected, 1)
    )
    assert largest_partition_fraction(numbered_df) < 0.25


@pytest.mark.parametrize("count", [3, 1500])
def test_top_per_group_prunes_hot_keys_before_shuffle(skewed, count):
    top_df = top_per_group(skewed, ["key"], ["id"], count)
    assert "Partial" in get_executed_plan(
        top_df
    ) or "SPARK_PARTITION_ID" in get_executed_plan(top_df)
    null_key_df = top_df.filter("key IS NULL").select("rank", "id")
    assert sorted(null_key_df.collect()) == list(enumerate(range(2, 3 * count, 3), 1))


def test_spread_repartitions_single_row_group_file_with_many_splits(
    spark, configured, tmp_path
):
    spark.range(100_000, numPartitions=1).write.parquet(f"{tmp_path}/table")
    with configured({"spark.sql.files.maxPartitionBytes": "100k"}):
        df = spark.read.parquet(f"{tmp_path}/table")
        assert df.rdd.getNumPartitions() > 2 and largest_partition_fraction(df) == 1
        assert largest_partition_fraction(spread(df, "id")) < 0.5


def test_broadcast_size_check_counts_bytes_not_rows(spark, configured):
    with configured({BROADCAST_BYTES: "1000"}):
        assert collect_if_small(spark.range(100)).num_rows == 100
        assert (
            collect_if_small(spark.sql("SELECT array(struct(repeat('x', 1000))) AS a"))
            is None
        )


def test_text_analysis_and_scoring_do_not_shuffle(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    tokens = tables.analyzer.analyze(tables.read("articles", "doc_id", "text"))
    plan = get_executed_plan(infer_mixtures(tokens, tables.model()))
    assert "Exchange" not in plan and "BatchEvalPython" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_model_top_terms_uses_single_file_scan(spark, odd_dir):
    model = Tables(spark, odd_dir).model()
    top_terms_df = model.top_terms(5)
    assert get_executed_plan(top_terms_df).count("FileScan") == 1
    assert sorted(top_terms_df.collect()) == [
        (row.topic, row.rank, row.term, pytest.approx(row.weight))
        for row in top_terms(model.terms, 5).orderBy("topic", "rank").collect()
    ]


def test_mini_batch_materializes_only_its_own_tail_terms(spark):
    def make_term_matrix(values, tail_ids):
        rows = [(term_id, values[term_id].tolist()) for term_id in tail_ids]
        tail_df = create_local_dataframe(spark, rows, "term_id int, mass array<double>")
        return TermMatrix(spark, len(values), values[:2], tail_df)

    rng = np.random.default_rng(0)
    expected = rng.random((30, 3))
    initial_matrix = make_term_matrix(expected, range(2, 30))
    masses = DecayingMatrix.of(initial_matrix)
    for step in range(1, 13):
        sums, tail_ids = np.zeros((30, 3)), [2, 2 + step]
        sums[[0, *tail_ids]] = rng.random((3, 3))
        masses = masses.blend(0.9, make_term_matrix(sums, tail_ids), 2.0, 0.01)
        expected = 0.9 * expected + 2.0 * sums + 0.01
        assert (masses.stored.tail is initial_matrix.tail) == (step < 10)
    batch_matrix = masses.for_documents(
        create_local_dataframe(spark, [([0, 2, 14, 29],)], "indices array<int>")
    )
    full_matrix = masses.whole()
    np.testing.assert_allclose(
        masses_by_id(batch_matrix.tail.toArrow(), 3), expected[[2, 14, 29]]
    )
    np.testing.assert_allclose(
        [*full_matrix.head, *masses_by_id(full_matrix.tail.toArrow(), 3)], expected
    )
    np.testing.assert_allclose(masses.totals, expected.sum(axis=0))


def test_term_counts_shuffle_at_most_once(spark, odd_dir):
    documents = Tables(spark, odd_dir).read("segmented_docs", "doc_id", "tokens")
    assert "Exchange" not in get_executed_plan(doc_term_counts(documents))
    assert get_executed_plan(term_counts(documents)).count("Exchange") == 1


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("binary", [True, False])
def test_vectors_are_unchanged_when_only_frequent_terms_are_broadcast(
    spark, configured, binary
):
    documents = make_documents_df(
        spark, [*make_synthetic_token_lists(9), None, [None, "unknown"]]
    )
    vocabulary = build_vocabulary(documents.limit(9))
    expected = sorted(vectorize(documents, vocabulary, binary).collect())
    for limit in ("0", "500"):
        with configured({BROADCAST_BYTES: limit}):
            assert (
                sorted(vectorize(documents, vocabulary, binary).collect()) == expected
            )


def test_user_dictionary_impact_uses_one_python_worker_per_task(spark, odd_dir):
    def count_chained_arrow_maps(node):
        child_counts = [
            count_chained_arrow_maps(node.children().apply(i))
            for i in range(node.children().size())
        ]
        return (node.nodeName() == "MapInArrow") + max(child_counts, default=0)

    tables = Tables(spark, odd_dir)
    impact_df = user_dictionary_impact(tables.texts(), tables.lexicon)
    assert (
        count_chained_arrow_maps(impact_df._jdf.queryExecution().optimizedPlan()) == 1
    )

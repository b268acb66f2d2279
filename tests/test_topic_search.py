import numpy as np
import pytest
from pyspark.errors import PySparkException

from topicloom.operators import topic_search
from topicloom.operators.topic_search import TopicArchive
from topicloom.runtime.batches import create_local_dataframe


def make_weights_df(spark, weights, id_column="doc_id"):
    rows = [(-i, row) for i, row in enumerate(weights)]
    return create_local_dataframe(
        spark, rows, f"{id_column} bigint, weights array<double>"
    )


def assert_matches_brute_force(index, weights, mixtures, count):
    requests_df = make_weights_df(index.postings.sparkSession, mixtures, "request_id")
    expected = []
    for request_idx, scores in enumerate(mixtures @ weights.T):
        ranked = sorted(
            np.flatnonzero(weights.any(1)), key=lambda i: (-round(scores[i], 9), -i)
        )
        top_matches = enumerate(ranked[: count * mixtures[request_idx].any()], 1)
        expected += [
            (-request_idx, rank, -i, pytest.approx(scores[i]))
            for rank, i in top_matches
        ]
    assert sorted(index.search(requests_df, count).collect()) == sorted(expected)


def test_search_matches_brute_force_for_arbitrary_mixtures(
    spark, tmp_path, monkeypatch
):
    for name, value in {
        "_TILE_DOCUMENTS": 40,
        "_TILE_REQUESTS": 9,
        "_REACH_GROWTH": 20,
    }.items():
        monkeypatch.setattr(topic_search, name, value)
    rng = np.random.default_rng(0)
    weights = np.pad(rng.dirichlet([0.3] * 4, 1_500), [(0, 0), (0, 1)])
    weights[::3], weights[1], weights[2] = [1, 0, 0, 0, 0], 0, [0.9, 0.9, 0, 0, 0.2]
    edge_cases = [
        [0] * 5,
        [0.2] * 5,
        [0.5, 0.5, 0, 0, 0],
        [0, 0, 0, 0, 1],
        [2, -1, 0, 0, 0],
    ]
    mixtures = np.vstack([rng.dirichlet([0.5] * 5, 60), np.eye(5), edge_cases])
    TopicArchive.build(make_weights_df(spark, weights), 5, str(tmp_path), first_tier=4)
    assert_matches_brute_force(
        TopicArchive.load(spark, str(tmp_path)), weights, mixtures, 7
    )


def test_concentrated_mixtures_read_only_top_tier_of_dominant_topic(spark, tmp_path):
    weights = np.random.default_rng(1).dirichlet([0.2] * 3, 6_000)
    index = TopicArchive.build(make_weights_df(spark, weights), 3, str(tmp_path))
    mixtures = np.array([[0.1, 0.8, 0.1], [0.3, 0.7, 0]])
    max_scores_by_cell = (
        index.postings.toPandas()
        .groupby("cell")
        .weights.apply(lambda rows: (mixtures @ np.stack(rows).T).max(axis=1))
    )
    assert (
        index.cells.bounds(mixtures) >= np.stack(max_scores_by_cell).T - 1e-12
    ).all()
    pruned_files = set(tmp_path.rglob("tier=*/*.parquet")) - set(
        tmp_path.rglob("topic=1/tier=0/*")
    )
    assert len(pruned_files) >= 5
    for path in pruned_files:
        # Corrupt the file so the search fails if it reads this partition.
        path.write_bytes(b"?" * path.stat().st_size)
    assert_matches_brute_force(index, weights, mixtures, 20)


def test_small_index_returns_all_documents_and_rejects_dimension_mismatch(
    spark, tmp_path
):
    weights = np.ones((3, 1))
    index = TopicArchive.build(
        make_weights_df(spark, [*weights, None]), 1, str(tmp_path)
    )
    assert_matches_brute_force(index, weights, np.ones((1, 1)), 20)
    assert not index.search(make_weights_df(spark, [None], "request_id")).collect()
    with pytest.raises(PySparkException, match="archive's 1 weights"):
        index.search(make_weights_df(spark, [[0.5, 0.5]], "request_id"))

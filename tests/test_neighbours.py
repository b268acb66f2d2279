import numpy as np
import pytest

from topicloom.operators.neighbours import (
    CellNeighbourSearch,
    salt_skewed_cells,
    find_similar_documents,
)
from topicloom.queries import scoring
from topicloom.runtime.batches import create_local_dataframe


def search(spark, weights, **options):
    rows = enumerate(np.asarray(weights).tolist())
    weights_df = create_local_dataframe(
        spark, rows, "doc_id bigint, weights array<double>"
    )
    return sorted(
        find_similar_documents(weights_df, np.shape(weights)[1], **options).collect()
    )


def assert_nearest(rows, ids, weights):
    """Assert that each document's five neighbour distances match a brute-force search."""
    ids, sqrt_weights = np.array(ids)[weights.any(axis=1)], np.sqrt(
        weights[weights.any(axis=1)]
    )
    assert [row[:2] for row in rows] == [
        (doc_id, rank) for doc_id in ids for rank in range(1, 6)
    ]
    for i, query in enumerate(sqrt_weights):
        distances = np.sqrt(((sqrt_weights - query) ** 2).sum(axis=1) / 2)
        distances[i] = np.inf
        actual = [(row.distance, row.neighbour_id) for row in rows[5 * i : 5 * i + 5]]
        assert actual == sorted(set(actual))
        actual_distances, neighbours = zip(*actual)
        np.testing.assert_allclose(
            actual_distances, distances[np.searchsorted(ids, neighbours)], atol=1e-8
        )
        np.testing.assert_allclose(actual_distances, np.sort(distances)[:5], atol=1e-8)


def test_query_matches_brute_force(spark, data_dir):
    weights_table = (
        scoring.fold_in_doc_weights(spark, data_dir)
        .orderBy("doc_id", "topic")
        .toArrow()
    )
    ids = weights_table["doc_id"].unique()
    rows = sorted(scoring.similar_docs_by_topic(spark, data_dir).collect())
    assert_nearest(rows, ids, weights_table["weight"].to_numpy().reshape(len(ids), -1))


@pytest.mark.parametrize(
    "cell_size", [4, 200], ids=["cells too small to answer", "sampled cuts"]
)
def test_search_is_exact_across_cells_with_many_duplicates(spark, cell_size):
    weights = np.random.default_rng(0).dirichlet([0.3] * 4, 900)
    weights[::3] = weights[0]
    weights[1::9] = [
        [0.5, weight, 0.5 - weight, 0] for weight in np.linspace(0, 0.01, 100)
    ]
    weights[2] = 0
    rows = search(spark, weights, cell_size=cell_size)
    assert_nearest(rows, range(900), weights)
    assert [row.neighbour_id for row in rows if row.doc_id == 6] == [0, 3, 9, 12, 15]


def compute_neighbour_recall(rows, weights):
    """Return recall@5, asserting that every document has five neighbours with correct distances."""
    sqrt_weights = np.sqrt(weights)
    distances = np.sqrt(np.maximum(1 - sqrt_weights @ sqrt_weights.T, 0))
    np.fill_diagonal(distances, np.inf)
    ids, ranks, neighbours, actual_distances = map(np.array, zip(*sorted(rows)))
    assert ranks.tolist() == [1, 2, 3, 4, 5] * len(weights)
    assert len(set(zip(ids, neighbours))) == len(rows)
    np.testing.assert_allclose(actual_distances, distances[ids, neighbours], atol=1e-7)
    return np.mean(actual_distances <= np.sort(distances)[ids, 4] + 1e-7)


def test_calibrated_search_radius_meets_recall_and_prunes_most_cell_probes(spark):
    weights = np.random.default_rng(1).dirichlet([0.2] * 10, 3_072)
    rows = enumerate(weights.tolist())
    index = CellNeighbourSearch(
        create_local_dataframe(spark, rows, "doc_id bigint, weights array<double>"),
        10,
        5,
        48,
    )
    radius_factor = index.reach_for(0.95)
    assert (
        0.93
        < compute_neighbour_recall(index.neighbours(radius_factor).collect(), weights)
        < 0.97
    )
    assert index.visits(radius_factor).count() < index.visits(1.0).count() / 2


def test_approximate_search_finds_duplicates_and_returns_full_neighbour_lists(spark):
    weights = np.random.default_rng(2).dirichlet([0.3] * 4, 60)
    weights[::3] = weights[0]
    rows = search(spark, weights, cell_size=4, recall=0.5)
    assert compute_neighbour_recall(rows, weights) >= 0.5
    assert [row.neighbour_id for row in rows if row.doc_id == 6] == [0, 3, 9, 12, 15]
    with pytest.raises(ValueError, match="recall"):
        search(spark, weights, recall=0)


def test_small_corpus_returns_all_other_documents_as_neighbours(spark):
    assert [row[:3] for row in search(spark, [[1.0, 0], [0, 1]])] == [
        (0, 1, 1),
        (1, 1, 0),
    ]
    assert search(spark, [[1.0, 0]]) == search(spark, [[0.0, 0]]) == []


def test_skewed_cell_is_salted(spark):
    probes_df = spark.range(3_000).selectExpr("id AS doc_id", "id div 2950 AS cell")
    members_df = spark.range(9).selectExpr("id AS doc_id", "id % 3 AS cell")
    probe_counts, member_counts = (
        {
            (cell, salt): n
            for cell, salt, n in df.groupBy("cell", "copy").count().collect()
        }
        for df in salt_skewed_cells(probes_df, members_df, 100)
    )
    assert sum(probe_counts.values()) == 3_000 and max(probe_counts.values()) < 140
    assert member_counts == dict.fromkeys(probe_counts, 3)

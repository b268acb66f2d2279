import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.samples import read_parquet_rows, table, make_df_with_conflicting_columns
from topicloom.llm import queries
from topicloom.llm.cross_polytope import CrossPolytopeLsh, hadamard_transform
from topicloom.llm.vector_index import TuningConfig, VectorIndex
from topicloom.llm.vector_shards import Shard
from topicloom.runtime.limits import BROADCAST_BYTES

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(rows, query_rows, count=10):
    results = []
    for query_id, query in query_rows:
        candidates = (
            row for row in rows if row[0] != query_id and len(row[1]) == len(query)
        )
        nearest = sorted(
            (math.dist(query, vector), vec_id) for vec_id, vector in candidates
        )[:count]
        results += [
            (query_id, rank, i, distance)
            for rank, (distance, i) in enumerate(nearest, 1)
        ]
    return results


def assert_exact(result_df, expected):
    approx_rows = [(*row[:3], pytest.approx(row[3])) for row in sorted(expected)]
    assert sorted(result_df.collect()) == approx_rows


def compute_recall(results, rows, query_rows):
    """Validate ranks and distances, then return the fraction of true neighbours found."""
    vectors = dict(rows)
    ground_truth = brute_force_neighbours(rows, query_rows)
    assert sorted(row[:2] for row in results) == sorted(row[:2] for row in ground_truth)
    assert sorted(results) == sorted(
        results, key=lambda row: (row.query_id, row.score, row.vec_id)
    )
    for query_id, _, vec_id, score in results:
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), rel=1e-12
        )
    return len(
        {row[0:3:2] for row in results} & {row[0:3:2] for row in ground_truth}
    ) / len(ground_truth)


@pytest.mark.parametrize("width", [1, 2, 16, 32, 512])
def test_hadamard_transform_matches_matrix_product(width):
    columns = np.random.default_rng(0).normal(size=(width, 5))
    matrix = np.array(
        [[(-1) ** (i & j).bit_count() for j in range(width)] for i in range(width)]
    )
    np.testing.assert_allclose(
        hadamard_transform(columns), matrix @ columns / math.sqrt(width), atol=1e-12
    )


@pytest.mark.parametrize("key_bits", [3, 6, 14])
def test_probes_select_high_affinity_buckets_and_return_their_members(key_bits):
    vectors = np.random.default_rng(1).normal(size=(300, 20))
    lsh = CrossPolytopeLsh.around(vectors, 4, key_bits, seed=0)
    keys = lsh.keys(vectors)
    all_keys = np.arange(1 << key_bits).repeat(4).reshape(-1, 4)
    affinities = lsh.affinities(vectors[:1].repeat(1 << key_bits, axis=0), all_keys).T
    assert affinities.argmax(axis=1).tolist() == keys[0].tolist()
    _, probed_buckets = lsh.probes(vectors[:1], 0.1)
    assert probed_buckets.tolist() == np.flatnonzero(affinities >= 0.1).tolist()
    buckets = np.arange(4) << key_bits | keys
    columns = {
        "vec_id": range(300),
        "embedding": vectors.tolist(),
        "keys": keys.tolist(),
    }
    members = Shard(pa.table(columns), key_bits).members(probed_buckets)
    assert (
        members.tolist()
        == np.flatnonzero(np.isin(buckets, probed_buckets).any(axis=1)).tolist()
    )


@pytest.mark.parametrize("scale", [1e-150, 1e-22, 1e-19, 1, 3e18, 1e19, 1e150])
@pytest.mark.parametrize("spread", [0, 1e-12, 1e-7, 1e-3, 1])
def test_float32_prefilter_preserves_neighbours_and_ties(scale, spread):
    rng = np.random.default_rng(7)
    clusters = np.repeat(rng.normal(size=(6, 12)), 50, axis=0)
    vectors = scale * (100 + clusters + spread * rng.normal(size=clusters.shape))
    columns = {"vec_id": range(300), "embedding": vectors.tolist(), "keys": [[0]] * 300}
    shard = Shard(pa.table(columns), key_bits=1)
    for query in [*vectors[::40], vectors[0] * 100, np.ones(12)]:
        with np.errstate(over="ignore"):
            distances = np.sqrt(np.square(vectors - query).sum(axis=1))
        expected = np.argsort(distances, kind="stable")[:10]
        indices, actual_distances = shard.nearest(query, np.arange(300), 10)
        assert (
            indices.tolist() == expected.tolist()
            and actual_distances.tolist() == distances[expected].tolist()
        )


def test_nearer_vectors_collide_more_often():
    rng = np.random.default_rng(2)
    vectors, noise = rng.normal(size=(2, 500, 64))
    lsh = CrossPolytopeLsh.around(vectors, 8, 8, seed=0)
    keys = lsh.keys(vectors)
    near_rate, far_rate = (
        (lsh.keys(vectors + scale * noise) == keys).mean() for scale in (0.1, 0.7)
    )
    assert near_rate > 0.7 > far_rate > 10 * (lsh.keys(noise) == keys).mean()


def test_uncentred_clusters_with_varying_norms_need_few_candidates(
    spark, tmp_path, configured
):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 24)) * rng.lognormal(size=(60, 1))
    vectors = 50 + np.repeat(centres, 30, axis=0) + 0.1 * rng.normal(size=(1800, 24))
    rows = list(enumerate(vectors.tolist()))
    VectorIndex.build(table(spark, rows, VECTORS_SCHEMA).repartition(3), str(tmp_path))
    index = VectorIndex.load(spark, str(tmp_path))
    queries_df = table(spark, rows[::20], VECTORS_SCHEMA)
    with configured({BROADCAST_BYTES: "50000"}):
        recall = compute_recall(index.search(queries_df).collect(), rows, rows[::20])
    assert recall >= 0.95 and index.recall(queries_df) == pytest.approx(recall)
    shard = Shard(index.rows.toArrow(), index.hashes.key_bits)
    probes = (
        index.hashes.probes(vector[None], index.least_affinity)
        for vector in vectors[::60]
    )
    assert np.mean([len(shard.members(buckets)) for _, buckets in probes]) < 0.2 * len(
        rows
    )


def test_duplicate_vectors_break_ties_by_smallest_id(spark, tmp_path):
    vectors = np.random.default_rng(4).normal(size=(900, 8))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    index = VectorIndex.build(
        table(spark, rows[::-1], VECTORS_SCHEMA).repartition(3), str(tmp_path)
    )
    duplicates = rows[::90]
    assert_exact(
        index.search(table(spark, duplicates, VECTORS_SCHEMA)),
        brute_force_neighbours(rows, duplicates),
    )


def test_full_recall_is_exact_and_sparse_buckets_still_return_top_k(spark, tmp_path):
    rows = list(enumerate(np.random.default_rng(5).normal(size=(200, 16)).tolist()))
    index = VectorIndex.build(
        table(spark, rows, VECTORS_SCHEMA), str(tmp_path), TuningConfig(1, n_tables=1)
    )
    queries_df = table(spark, rows[:5], VECTORS_SCHEMA)
    expected = brute_force_neighbours(rows, rows[:5], 30)
    assert_exact(index.search(queries_df, 30), expected)
    assert_exact(
        replace(index, least_affinity=math.inf).search(queries_df, 30), expected
    )


def test_search_skips_invalid_vectors_and_mismatched_dimensions(spark, tmp_path):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [0.0, 1.0]),
        (3, [0.0, -1.0]),
        (4, [1e120, 1.0]),
        (5, [3.0]),
    ]
    valid_rows += [(6, [1.0] * 5_000), (7, [2.0] * 5_000)]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[1],
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 1.0]),
    ]
    vectors_df = make_df_with_conflicting_columns(
        spark, rows, VECTORS_SCHEMA
    ).withColumns({name: lit("x") for name in ("keys", "query", "probes", "rank")})
    result_df = VectorIndex.build(vectors_df, str(tmp_path)).search(vectors_df)
    assert_exact(
        result_df, brute_force_neighbours([*valid_rows, valid_rows[1]], valid_rows)
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])]])
def test_search_returns_no_results_without_other_vectors(spark, tmp_path, rows):
    index = VectorIndex.build(table(spark, rows, VECTORS_SCHEMA), str(tmp_path))
    for query_rows in ([], [(1, [1.0, 2.0])]):
        assert not index.search(table(spark, query_rows, VECTORS_SCHEMA)).collect()


def test_sample_embeddings_meet_recall_target(spark, corpus_dir):
    rows = read_parquet_rows(corpus_dir, "embeddings", "vec_id", "embedding")
    result_df = queries.nearest_neighbours(spark, corpus_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert (
        compute_recall(
            result_df.collect(), rows, [row for row in rows if row[0] % 100 == 0]
        )
        >= 0.9
    )


def test_extending_with_unclustered_vectors_widens_probes_to_preserve_recall(
    spark, tmp_path
):
    rng = np.random.default_rng(6)
    path = str(tmp_path)
    clustered_vectors = np.repeat(rng.normal(size=(20, 24)), 20, axis=0) + rng.normal(
        0, 0.01, (400, 24)
    )
    rows = list(
        enumerate([*clustered_vectors.tolist(), *rng.normal(size=(600, 24)).tolist()])
    )
    initial_index = VectorIndex.build(table(spark, rows[:400], VECTORS_SCHEMA), path)
    VectorIndex.extend(table(spark, rows[400:], VECTORS_SCHEMA), path)
    VectorIndex.extend(table(spark, [(1, None)], VECTORS_SCHEMA), path)
    with pytest.raises(ValueError, match="index holds"):
        VectorIndex.extend(
            table(spark, [], "vec_id bigint, embedding array<float>"), path
        )
    index = VectorIndex.load(spark, path)
    query_rows = rows[::10]
    assert -math.inf < index.least_affinity < initial_index.least_affinity
    assert (
        compute_recall(
            index.search(table(spark, query_rows, VECTORS_SCHEMA)).collect(),
            rows,
            query_rows,
        )
        >= 0.95
    )

import math
import random

import numpy as np
import pytest
import xxhash

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    find_min_reachable_ids,
    make_random_text,
    read_parquet_rows,
    assert_same_rows,
    table,
    make_df_with_conflicting_columns,
)
from topicloom.llm import binary_codes, embedding_dedup, queries, simhash
from topicloom.llm.binary_codes import (
    learn_quantiser,
    learn_rotation,
    l2_normalise_rows,
)
from topicloom.llm.components import connected_components
from topicloom.llm.cones import find_cones
from topicloom.llm.embedding_dedup import (
    cluster_embeddings,
    measure_link_recall,
    plan_tables,
)
from topicloom.llm.tiles import tile_pairs

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def close_pairs(fingerprints, radius):
    values = np.array([value % (1 << 64) for value in fingerprints], np.uint64)
    return np.argwhere(
        np.triu(np.bitwise_count(values[:, None] ^ values) <= radius, 1)
    ).tolist()


def make_clustered_vectors(seed, width, shift=0.0):
    """Generate singletons, small near-threshold clusters and a cluster with a third of the rows."""
    rng = np.random.default_rng(seed)
    centres = l2_normalise_rows(rng.normal(size=(701, width)) + shift)
    members = np.repeat(centres, [1] * 500 + [3] * 200 + [550], axis=0)
    noise = l2_normalise_rows(rng.normal(size=members.shape)) * rng.uniform(
        0.1, 0.3, (1650, 1)
    )
    return (members + noise) * rng.uniform(0.1, 10, (1650, 1))


def test_connected_components_handles_long_chain_and_star_across_tasks(spark):
    nodes = random.Random(0).sample(range(-(10**15), 10**15), 600)
    edges = (
        [(n, n + 1) for n in range(299)]
        + [(300, n) for n in range(301, 590)] * 2
        + [(595, 595)]
    )
    edges_df = table(
        spark, [(nodes[a], nodes[b]) for a, b in edges], "a bigint, b bigint"
    )
    ids = [1000 - n for n in range(600)]
    result_df = connected_components(
        table(spark, zip(nodes, ids), "node bigint, id bigint"), edges_df, 100
    )
    assert_same_rows(
        result_df.collect(), zip(nodes, ids, find_min_reachable_ids(ids, edges))
    )


def test_tile_pairs_limits_tile_size_and_pairs_nearby_levels_once(spark):
    rows = [(int(n >= 150), n % 3 * 2 if n % 7 else 9, n) for n in range(170)]
    pairs = tile_pairs(
        table(spark, rows, "cell bigint, level int, entry bigint"), 16, 2
    ).collect()
    assert max(len(pair.left) for pair in pairs) <= 16
    actual = [
        sorted([a, b])
        for p in pairs
        for a in p.left
        for b in p.right
        if p.left != p.right or a < b
    ]
    expected = [
        (a, b)
        for c, x, a in rows
        for d, y, b in rows
        if a < b and c == d and abs(x - y) <= 2
    ]
    assert_same_rows(actual, expected)


def test_tile_pairs_skips_pairs_within_negative_level_across_strips(spark):
    levels = [-2] * 1_100 + [-1] * 3 + [0] * 4
    rows = [(0, level, n) for n, level in enumerate(levels)] + [
        (1, -1, 2_000),
        (1, -1, 2_001),
    ]
    pairs = tile_pairs(
        table(spark, rows, "cell bigint, level int, entry bigint"), 2, 2
    ).collect()
    actual = [
        sorted([a, b])
        for p in pairs
        for a in p.left
        for b in p.right
        if p.left != p.right or a < b
    ]
    other_level_ids = range(1_100, len(levels))
    assert_same_rows(
        actual,
        [
            (a, b)
            for b in other_level_ids
            for a in range(b)
            if not levels[a] == levels[b] < 0
        ],
    )


@pytest.mark.parametrize("radius", [2, 5])
def test_fingerprint_link_components_match_brute_force(spark, radius):
    rng, fingerprints = random.Random(radius), [0, -1, 3, -(1 << 63)]
    while len(fingerprints) < 900:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 3, 5, 6, 30]))
        )
        fingerprints.append(
            ((rng.choice(fingerprints) ^ flip_mask) + (1 << 63)) % (1 << 64) - (1 << 63)
        )
    fingerprints = sorted(set(fingerprints))
    links = simhash.fingerprint_links(
        table(spark, zip(fingerprints), "node bigint"), radius, 16
    ).collect()
    edges = [(fingerprints.index(a), fingerprints.index(b)) for a, b in links]
    assert find_min_reachable_ids(fingerprints, edges) == find_min_reachable_ids(
        fingerprints, close_pairs(fingerprints, radius)
    )


def test_simhash_report_matches_brute_force(spark, sample_dir, tmp_path):
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS * 2, 900),
        (None, "one"),
        (None, "alone"),
        (900, make_random_text(0, 70_000)),
    ]
    rows = edge_case_rows + read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    make_df_with_conflicting_columns(spark, rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    ids = [row[0] for row in rows]
    fingerprints = [reference_simhash(row[1]) for row in rows]
    expected = zip(
        ids,
        map("{:016x}".format, fingerprints),
        find_min_reachable_ids(ids, close_pairs(fingerprints, 2)),
    )
    assert_same_rows(
        queries.simhash_duplicates(spark, str(tmp_path)).collect(), expected
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    first, second, third = (make_random_text(seed, 3_000) for seed in range(3))
    expected_rows = [
        (1, first + " more"),
        (5, second),
        (5, third),
        (None, "no id"),
        (7, None),
    ]
    duplicate_rows = [
        (2, first),
        (3, first.upper()),
        (None, first),
        (5, second),
        (None, "no id"),
        (8, " "),
    ]
    result_df = simhash.drop_near_duplicates(
        make_df_with_conflicting_columns(spark, duplicate_rows + expected_rows)
    )
    assert_same_rows(
        result_df.collect(),
        make_df_with_conflicting_columns(spark, expected_rows).collect(),
    )
    assert simhash.drop_near_duplicates(table(spark, [])).collect() == []


def test_learned_rotation_reduces_quantisation_error_and_balances_bits():
    points = l2_normalise_rows(
        np.random.default_rng(0).normal(0.3, np.linspace(0.1, 3, 64), (2_000, 64))
    )
    errors = []
    for iterations in (0, 20):
        rotation = learn_rotation(points, iterations, np.random.default_rng(1))
        np.testing.assert_allclose(rotation @ rotation.T, np.eye(64), atol=1e-9)
        errors.append(
            np.linalg.norm(np.sign(points @ rotation) / 8 - points @ rotation)
        )
    quantiser = learn_quantiser(points, 12, 0.95, 0.99)
    bit_means = np.unpackbits(quantiser.codes(points).view(np.uint8), axis=1).mean(
        axis=0
    )
    assert errors[1] < errors[0] and np.abs(bit_means - 0.5).max() < 0.06


def find_pairs_across_tables(quantiser, left, right):
    table_ids = range(quantiser.n_tables)
    return np.hstack(
        [batch for n in table_ids for batch in quantiser.close_pairs(left, right, n)]
    )


@pytest.mark.parametrize("count", [50_000, 5_000_000, 120_000_000])
def test_plan_tables_meets_recall_within_four_times_vector_size(count):
    rng = np.random.default_rng(5)
    sample, points, directions = (
        l2_normalise_rows(rng.normal(size=(n, 64))) for n in (4_096, 2_000, 2_000)
    )
    directions = l2_normalise_rows(
        directions - points * (points * directions).sum(axis=1, keepdims=True)
    )
    quantiser = plan_tables(
        sample, count, 0.95, 0.995, embedding_dedup._choose_tile_rows(64)
    )
    left, right = map(
        quantiser.codes, (points, 0.95 * points + math.sqrt(1 - 0.95**2) * directions)
    )
    a, b = find_pairs_across_tables(quantiser, left, right)
    assert np.count_nonzero(a == b) >= 0.985 * len(points)
    assert quantiser.n_tables * 40 <= 4 * points[0].astype(np.float32).nbytes


def test_batched_probing_finds_each_pair_with_matching_key_once(monkeypatch):
    monkeypatch.setattr(binary_codes, "_PAIRS_AT_A_TIME", 100)
    unit_vectors = l2_normalise_rows(make_clustered_vectors(3, 64)[800:1200])
    quantiser = learn_quantiser(unit_vectors, 14, 0.95, 0.9, probed_bits=9)
    codes = quantiser.codes(unit_vectors)
    differences = codes[:, None] ^ codes
    key_masks = quantiser.probe_masks.reshape(-1, 3)
    shares_key = np.any(
        [~(differences & mask).any(axis=2) for mask in key_masks], axis=0
    )
    is_close = shares_key & (
        np.bitwise_count(differences).sum(axis=2) <= quantiser.radius
    )
    actual = find_pairs_across_tables(quantiser, codes, codes).T.tolist()
    assert sorted(actual) == np.argwhere(is_close).tolist() and len(actual) > len(codes)
    assert (
        quantiser.probe_masks & quantiser.masks[:, None] == quantiser.masks[:, None]
    ).all()


def test_full_recall_matches_brute_force(spark):
    vectors = make_clustered_vectors(6, 16)
    rows = [*enumerate(vectors.tolist()), (-1, None)]
    clusters_df = cluster_embeddings(
        table(spark, rows, VECTORS_SCHEMA), recall=1, tile_rows=200
    )
    adjacency = l2_normalise_rows(vectors) @ l2_normalise_rows(vectors).T >= 0.95
    ids = range(len(vectors))
    components = find_min_reachable_ids(ids, np.argwhere(adjacency).tolist())
    expected = zip(ids, (adjacency.sum(axis=1) - 1).tolist(), components)
    assert_same_rows(clusters_df.collect(), [*expected, (-1, 0, -1)])


@pytest.mark.parametrize(("width", "key_bits"), [(64, 12), (64, 23), (64, 32), (2, 32)])
def test_longer_keys_preserve_recall_and_code_size(width, key_bits):
    rng = np.random.default_rng(3)
    sample, points, directions = (
        l2_normalise_rows(rng.normal(size=(n, width))) for n in (2_000, 300, 300)
    )
    directions = l2_normalise_rows(
        directions - points * (points * directions).sum(axis=1, keepdims=True)
    )
    quantiser = learn_quantiser(sample, key_bits, 0.95, 0.995)
    left, right = map(
        quantiser.codes, (points, 0.95 * points + math.sqrt(1 - 0.95**2) * directions)
    )
    a, b = find_pairs_across_tables(quantiser, left, right)
    assert left[0].nbytes == 24 and len(set(zip(a, b))) == len(a)
    assert np.count_nonzero(a == b) >= 0.98 * len(points)


def test_hash_tables_with_overlapping_bits_count_each_link_once(spark, monkeypatch):
    rng = np.random.default_rng(4)
    members = np.repeat(l2_normalise_rows(rng.normal(size=(60, 64))), 3, axis=0)
    vectors = members + 0.1 * l2_normalise_rows(rng.normal(size=members.shape))
    monkeypatch.setattr(embedding_dedup, "_key_bits", lambda count, threshold: 23)
    clusters_df = cluster_embeddings(
        table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    )
    assert_same_rows(
        clusters_df.collect(), [(n, 2, n - n % 3) for n in range(len(vectors))]
    )


@pytest.mark.parametrize(("width", "shift"), [(64, 0.0), (200, 0.8)])
def test_embedding_links_have_high_recall_and_no_false_positives(spark, width, shift):
    vectors = make_clustered_vectors(width, width, shift)
    embeddings_df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    clusters_df = cluster_embeddings(
        embeddings_df, sample_rows=800, tile_rows=200
    ).cache()
    _, n_links, components = np.array(sorted(clusters_df.collect())).T
    adjacency = l2_normalise_rows(vectors) @ l2_normalise_rows(vectors).T >= 0.95
    true_n_links = adjacency.sum(axis=1) - 1
    expected = np.array(
        find_min_reachable_ids(range(len(vectors)), np.argwhere(adjacency).tolist())
    )
    assert (n_links <= true_n_links).all() and (expected[components] == expected).all()
    assert (
        n_links[:1100].sum() > 0.98 * true_n_links[:1100].sum()
        and n_links.sum() > 0.97 * true_n_links.sum()
    )
    assert np.mean(components == expected) > 0.99
    recall = measure_link_recall(embeddings_df, clusters_df, block_bytes=80_000)
    assert recall == n_links[::20].sum() / true_n_links[::20].sum()
    clusters_df.unpersist()


@pytest.mark.parametrize("threshold", [0.8, 0.95, 1.0])
def test_all_pairs_in_cone_meet_similarity_threshold(threshold):
    unit_vectors = l2_normalise_rows(make_clustered_vectors(1, 16))
    cone_ids = find_cones(unit_vectors[::2], threshold).of(unit_vectors)
    assert cone_ids.any() == (threshold < 1)
    for members in (
        unit_vectors[cone_ids == cone_id] for cone_id in set(cone_ids) - {0}
    ):
        assert (members @ members.T).min() >= threshold


def test_dense_clusters_have_exact_link_counts_without_all_pairs_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    main_centre, direction, *other_centres = l2_normalise_rows(
        rng.normal(size=(402, 32))
    )
    centres = [
        main_centre,
        main_centre + 0.25 * direction,
        other_centres[0],
        *other_centres,
    ]
    members = np.repeat(centres, [1_500, 4, 600] + [1] * 400, axis=0)
    vectors = members + 0.03 * l2_normalise_rows(rng.normal(size=members.shape))
    vectors = np.concatenate([vectors, vectors[::50]])
    tile_pair_dfs = []

    def spy_tile_pairs(*args):
        tile_pair_dfs.append(tile_pairs(*args))
        return tile_pair_dfs[-1]

    monkeypatch.setattr(embedding_dedup, "tile_pairs", spy_tile_pairs)
    clusters_df = cluster_embeddings(
        table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA), tile_rows=50
    )
    _, n_links, components = np.array(sorted(clusters_df.collect())).T
    adjacency = l2_normalise_rows(vectors) @ l2_normalise_rows(vectors).T >= 0.95
    assert (n_links == adjacency.sum(axis=1) - 1).all() and (
        components == adjacency.argmax(axis=1)
    ).all()
    assert (
        tile_pair_dfs[0].selectExpr("sum(size(left) * size(right))").first()[0]
        < adjacency.sum() / 10
    )


def test_embedding_dedup_handles_edge_case_vectors(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ] * 2
    unit_vectors = [[math.cos(angle), math.sin(angle)] for angle in (0, 0.25, 0.5, 1.0)]
    rows = [
        *enumerate(invalid_vectors, 100),
        *enumerate(unit_vectors, 1),
        (1, unit_vectors[0]),
        (None, [1e300 * value for value in unit_vectors[3]]),
        (9, [1.0, 0.0, 0.0]),
    ]
    make_df_with_conflicting_columns(spark, rows, VECTORS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    expected = [
        *((n, 0, n, True) for n in [9, *range(100, 112)]),
        *[(1, 2, 1, True)] * 2,
        (2, 3, 1, False),
        (3, 1, 1, False),
        (4, 1, 4, True),
        (None, 1, 4, False),
    ]
    assert_same_rows(
        queries.embedding_duplicates(spark, str(tmp_path)).collect(), expected
    )
    assert cluster_embeddings(table(spark, [], VECTORS_SCHEMA)).collect() == []

"""Detect near-duplicate embeddings using binary codes, Hamming tables and exact verification.

Only codes are shuffled into the tables, and vectors are joined back just for candidate entries.
Pairs are never shuffled: each task emits one link count and one edge per vector. Members of a
dense near-duplicate cluster are compared only with vectors outside their cone.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from topicloom.functions.arrays import array_from_template
from topicloom.llm.binary_codes import (
    CODE_WORDS,
    Quantiser,
    learn_quantiser,
    l2_normalise_rows,
)
from topicloom.llm.blocks import iter_query_blocks
from topicloom.llm.components import local_component_roots, connected_components
from topicloom.llm.cones import Cones, find_cones
from topicloom.llm.tiles import tile_pairs
from topicloom.operators.joins import salted_join, union_all
from topicloom.runtime.batches import (
    Columns,
    bounded_batches,
    derive_columns,
    list_lengths,
    list_values,
    build_list_array,
    lengths_to_offsets,
    create_local_dataframe,
)
from topicloom.runtime.limits import collect_listing
from topicloom.runtime.storage import materialize, materialize_columns

_IS_VALID_EMBEDDING = (
    "coalesce(exists(embedding, x -> x != 0)"
    " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf')), false)"
)
_TILE_PAIR_KEY = ["cell", "left_tile", "right_tile"]
_CODE_COLUMNS = [f"word{i}" for i in range(CODE_WORDS)]
_CODE_SCHEMA = ", ".join(f"{word} bigint" for word in _CODE_COLUMNS)
_STAR_SCHEMA = "node bigint, hub bigint, n_links bigint"
_ENTRIES_PER_KEY = 16
# Caps the key length so that a pair at the threshold collides with probability at least 1 / this.
_MAX_INVERSE_COLLISION_RATE = 32
_VALUES_PER_BATCH = 1 << 16
# Larger tiles need fewer tables, but a task may have to hold the vectors of two whole tiles.
_VALUES_PER_TILE = 1 << 21
_SMALL_TILE, _LARGE_TILE = 1 << 10, 1 << 15
_CELL_ID_RANGE = 1 << 48
_PRODUCTS_PER_PAIR = 32

Links = Iterable[tuple[np.ndarray, np.ndarray]]


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.995,
    sample_rows: int = 4096,
    tile_rows: int | None = None,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id)`` for each row of ``embeddings(vec_id, embedding)``.

    Rows are linked only if their double-precision cosine similarity is at least ``threshold``.
    Codes are trained on at most ``sample_rows`` vectors, targeting ``recall`` for pairs exactly at
    the threshold; every row is indexed. ``n_links`` counts directly linked rows and
    ``component_id`` is the minimum id in the connected component. A task searches two tiles of at
    most ``tile_rows`` entries at a time; by default, lower-dimensional vectors get larger tiles.

    A ``recall`` of 1 skips the codes and runs an exact search. Its cost is quadratic in the number
    of distinct vectors, so it suits audits and small tables.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    nor are vectors of different dimensions. Identical valid vectors are always linked. Null and
    duplicate ids get no special treatment. Other columns are ignored, and empty input gives empty
    output. Each distinct dimension needs a separate search, so there should be few of them.
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1):
        raise ValueError("threshold and recall must be above 0 and at most 1")
    hashes = (xxhash64(lit(name), "embedding").alias(name) for name in ("low", "high"))
    digest = when(expr(_IS_VALID_EMBEDDING), struct(*hashes)).alias("digest")
    vectors = _distinct_vectors(embeddings.select("vec_id", "embedding", digest))
    star_dfs = [create_local_dataframe(embeddings.sparkSession, [], _STAR_SCHEMA)]
    width_counts = vectors.groupBy("width").count().filter("count > 1")
    for width, count in collect_listing(width_counts, "lengths of vectors"):
        same_width = vectors.filter(col("width") == width)
        sample = _sample_vectors(same_width, sample_rows, count)
        cones = find_cones(sample, threshold)
        if recall == 1:
            star_dfs.append(
                _exact_stars(same_width, cones, threshold, tile_rows or _SMALL_TILE)
            )
            continue
        tile_size = tile_rows or _choose_tile_rows(width)
        quantiser = plan_tables(sample, count, threshold, recall, tile_size)
        encoded = materialize_columns(_with_codes(same_width, quantiser, cones))
        tiles = tile_pairs(
            _table_entries(encoded, quantiser), tile_size, len(cones.axes)
        )
        candidates = _find_candidates(tiles, quantiser)
        with_vectors = candidates.join(same_width.select("node", "n", "vector"), "node")
        star_dfs.append(_rerank_candidates(with_vectors, quantiser, threshold))
        star_dfs.append(_cone_stars(encoded))
    groups = _assign_components(vectors, materialize(union_all(star_dfs)))

    rows = embeddings.select(
        "vec_id", digest, monotonically_increasing_id().alias("row")
    )
    return salted_join(
        materialize(rows), groups, "digest", "left", spread_by=["row"]
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )


def plan_tables(
    sample: np.ndarray, count: int, threshold: float, recall: float, tile_rows: int
) -> Quantiser:
    """Fit a quantiser on the sample, sized for ``count`` vectors and cells of up to half a tile."""
    key_bits = _key_bits(count, threshold)
    table_bits = min(key_bits, max(0, math.ceil(math.log2(2 * count / tile_rows))))
    return learn_quantiser(sample, key_bits, threshold, recall, key_bits - table_bits)


def measure_link_recall(
    embeddings: DataFrame,
    groups: DataFrame,
    threshold: float = 0.95,
    every: int = 20,
    block_bytes: int = 2 << 20,
) -> float:
    """Return the link recall of ``groups``, measured on the ids divisible by ``every``.

    Ground truth comes from a brute-force comparison of those rows with all rows, one block at a
    time. Recall is 1 if there are no true links.
    """
    valid_df = embeddings.filter(_IS_VALID_EMBEDDING)
    is_query = col("vec_id") % every == 0
    blocks = iter_query_blocks(
        valid_df.filter(is_query).groupBy("embedding").count(), block_bytes
    )
    n_true = sum(_count_true_links(valid_df, block, threshold) for block in blocks)
    return (
        (groups.filter(is_query).agg(F.sum("n_links")).first()[0] or 0) / n_true
        if n_true > 0
        else 1.0
    )


def _distinct_vectors(rows: DataFrame) -> DataFrame:
    """Deduplicate valid vectors into materialized nodes with a minimum ``id`` and count ``n``."""
    by_digest = rows.filter("digest IS NOT NULL").groupBy("digest")
    vectors = by_digest.agg(
        F.min("vec_id").alias("id"),
        F.count("*").alias("n"),
        first("embedding").alias("vector"),
    )
    return materialize_columns(
        vectors.withColumns(
            {"node": monotonically_increasing_id(), "width": size("vector")}
        )
    )


def _assign_components(vectors: DataFrame, stars: DataFrame) -> DataFrame:
    """Return ``(digest, n_links, component_id)``, counting exact duplicates as links too."""
    edges = stars.filter("node != hub").selectExpr("node AS a", "hub AS b")
    degrees = stars.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    return (
        connected_components(vectors.select("node", "id", "digest", "n"), edges)
        .join(degrees, "node", "left")
        .selectExpr("digest", "coalesce(n_links, 0) + n - 1 AS n_links", "component_id")
    )


def _count_true_links(valid_df: DataFrame, queries: pa.Table, threshold: float) -> int:
    queries_bc = valid_df.sparkSession.sparkContext.broadcast(queries)

    def count_matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "embedding", _VALUES_PER_BATCH):
            widths, query_widths = (
                list_lengths(side["embedding"]) for side in (batch, queries_bc.value)
            )
            for width in np.intersect1d(widths, query_widths):
                rows = batch.filter(widths == width)
                block = queries_bc.value.filter(query_widths == width)
                matches = (
                    _to_unit_vectors(rows["embedding"])
                    @ _to_unit_vectors(block["embedding"]).T
                    >= threshold
                )
                yield pa.record_batch(
                    {"n": [matches.sum(axis=0) @ block["count"].to_numpy()]}
                )

    n_pairs = (
        valid_df.select("embedding")
        .mapInArrow(count_matches, "n bigint")
        .agg(F.sum("n"))
        .first()[0]
    )
    return (n_pairs or 0) - int(queries["count"].to_numpy().sum())


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return l2_normalise_rows(list_values(vectors).reshape(len(vectors), -1))


def _sample_vectors(vectors: DataFrame, rows: int, count: int) -> np.ndarray:
    """Sample at most ``rows`` of ``count`` distinct vectors, deterministically by content hash."""
    sampled = vectors.filter(pmod("digest.high", max(1, count // (2 * rows + 64))) == 0)
    return _to_unit_vectors(sampled.orderBy("digest").limit(rows).toArrow()["vector"])


def _key_bits(count: int, threshold: float) -> int:
    """Choose a key length logarithmic in the row count to keep random collisions rare."""
    bit_match_prob = 1 - max(math.acos(threshold), 0.01) / math.pi
    max_bits = math.log(_MAX_INVERSE_COLLISION_RATE) / -math.log(bit_match_prob)
    return max(4, min(round(math.log2(count / _ENTRIES_PER_KEY)), int(max_bits), 32))


def _choose_tile_rows(width: int) -> int:
    return min(max(_VALUES_PER_TILE // width, _SMALL_TILE), _LARGE_TILE)


def _with_codes(vectors: DataFrame, quantiser: Quantiser, cones: Cones) -> DataFrame:
    def encode(batch: pa.RecordBatch) -> Columns:
        unit_vectors = _to_unit_vectors(batch["vector"])
        words = quantiser.codes(unit_vectors).view(np.int64).T
        return {**dict(zip(_CODE_COLUMNS, words)), "cone": cones.of(unit_vectors)}

    return derive_columns(
        vectors.select("node", "n", "vector"),
        encode,
        f"{_CODE_SCHEMA}, cone int",
        dropped=["vector"],
        sized_by="vector",
        budget=_VALUES_PER_BATCH,
    )


def _cone_stars(encoded: DataFrame) -> DataFrame:
    """Represent each cone's clique as one star. The sample size bounds the broadcast of cones."""
    members = encoded.filter("cone > 0")
    cones = members.groupBy("cone").agg(
        F.min("node").alias("hub"), F.sum("n").alias("n_rows")
    )
    return members.join(broadcast(cones), "cone").selectExpr(
        "node", "hub", "n_rows - n AS n_links"
    )


def _table_entries(encoded: DataFrame, quantiser: Quantiser) -> DataFrame:
    """Emit each code once per Hamming table, with ``cell`` set by key and ``level`` by cone."""
    n_tables = quantiser.n_tables
    masks = (
        array_from_template("{}L", word)[col("table")]
        for word in quantiser.masks.view(np.int64).T
    )
    key = (mask.bitwiseAND(col(word)) for mask, word in zip(masks, _CODE_COLUMNS))
    return encoded.withColumn(
        "table", explode(sequence(lit(0), lit(n_tables - 1)))
    ).select(
        (pmod(xxhash64(*key), _CELL_ID_RANGE) * n_tables + col("table")).alias("cell"),
        (-col("cone")).alias("level"),
        struct("node", *_CODE_COLUMNS).alias("entry"),
    )


def _find_candidates(tiles: DataFrame, quantiser: Quantiser) -> DataFrame:
    """Return entries that match a nearby code, along with their tile pair and side."""

    def probe(batch: pa.RecordBatch) -> Columns:
        sides = []
        pair_keys = zip(*(batch[name].to_pylist() for name in _TILE_PAIR_KEY))
        for pair_key, left, right in zip(pair_keys, batch["left"], batch["right"]):
            entries = (
                pa.RecordBatch.from_struct_array(tile.values) for tile in (left, right)
            )
            left_mask = np.zeros(len(left), bool)
            right_mask = np.zeros(len(right), bool)
            target_mask = left_mask if pair_key[1] == pair_key[2] else right_mask
            for a, b in _find_close_code_pairs(*entries, pair_key, quantiser):
                left_mask[a] = target_mask[b] = True
            sides += [left.values.filter(left_mask), right.values.filter(right_mask)]
        sizes = np.array([len(side) for side in sides])
        matches = build_list_array(
            lengths_to_offsets(sizes)[::2], pa.concat_arrays(sides)
        )
        return {"n_left": sizes[::2], "met": matches}

    matches = derive_columns(
        tiles,
        probe,
        f"n_left int, met array<struct<node bigint, {_CODE_SCHEMA}>>",
        dropped=["left", "right"],
        sized_by="left",
        budget=_VALUES_PER_BATCH,
    )
    exploded = matches.select(
        *_TILE_PAIR_KEY, "n_left", posexplode("met").alias("place", "entry")
    )
    return exploded.select(
        *_TILE_PAIR_KEY, "entry.*", expr("place < n_left AS is_left")
    )


def _find_close_code_pairs(
    left: pa.RecordBatch,
    right: pa.RecordBatch,
    pair_key: tuple[int, int, int],
    quantiser: Quantiser,
) -> Links:
    """Yield row index pairs with nearby codes. Each pair is emitted for only one tile pair."""
    cell, left_tile, right_tile = pair_key
    codes = (
        np.column_stack(tile.select(_CODE_COLUMNS).columns).view(np.uint64)
        for tile in (left, right)
    )
    for a, b in quantiser.close_pairs(*codes, table=cell % quantiser.n_tables):
        yield (a[a < b], b[a < b]) if left_tile == right_tile else (a, b)


def _rerank_candidates(
    candidates: DataFrame, quantiser: Quantiser, threshold: float
) -> DataFrame:
    """Verify candidates by exact cosine and return ``(node, hub, n_links)`` per tile pair."""

    def rerank(group: pa.Table) -> pa.Table:
        (rows,) = (
            group.sort_by([("is_left", "descending")]).combine_chunks().to_batches()
        )
        pair_key = tuple(rows[name][0].as_py() for name in _TILE_PAIR_KEY)
        n_left = rows["is_left"].true_count
        right_offset = 0 if n_left == len(rows) else n_left
        code_pairs = _find_close_code_pairs(
            rows[:n_left], rows[right_offset:], pair_key, quantiser
        )
        pairs = ((a, right_offset + b) for a, b in code_pairs)
        return pa.table(
            _links_to_stars(
                rows,
                _filter_similar_pairs(
                    pairs, _to_unit_vectors(rows["vector"]), threshold
                ),
            )
        )

    return candidates.groupBy(*_TILE_PAIR_KEY).applyInArrow(rerank, _STAR_SCHEMA)


def _filter_similar_pairs(
    pairs: Links, unit_vectors: np.ndarray, threshold: float
) -> Links:
    """Yield the row index pairs whose cosine similarity is at least ``threshold``."""
    for a, b in pairs:
        if len(a):
            is_similar = _cosine_similarities(unit_vectors, a, b) >= threshold
            yield a[is_similar], b[is_similar]


def _cosine_similarities(
    unit_vectors: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Compute cosines with one matrix product for dense pairs, or dot products for sparse ones."""
    in_left, in_right = (
        np.bincount(side, minlength=len(unit_vectors)) > 0 for side in (a, b)
    )
    if in_left.sum() * in_right.sum() <= _PRODUCTS_PER_PAIR * len(a):
        return (unit_vectors[in_left] @ unit_vectors[in_right].T)[
            in_left.cumsum()[a] - 1, in_right.cumsum()[b] - 1
        ]
    n_batches = math.ceil(len(a) * unit_vectors.shape[1] / _VALUES_PER_BATCH)
    batches = zip(np.array_split(a, n_batches), np.array_split(b, n_batches))
    return np.concatenate(
        [np.vecdot(unit_vectors[i], unit_vectors[j]) for i, j in batches]
    )


def _links_to_stars(rows: pa.RecordBatch, links: Links) -> pa.RecordBatch:
    """Aggregate links into a hub and link count per linked node. Each link must appear once."""
    nodes = rows["node"].to_numpy()
    weights = rows["n"].to_numpy()
    n_rows = len(rows)
    hubs = np.arange(n_rows)
    n_links = np.zeros(n_rows)
    for a, b in links:
        n_links += np.bincount(a, weights[b], n_rows) + np.bincount(
            b, weights[a], n_rows
        )
        hubs = local_component_roots(hubs[a], hubs[b], n_rows)[hubs]
    stars = {"node": nodes, "hub": nodes[hubs], "n_links": n_links.astype(np.int64)}
    return pa.record_batch(stars).filter(n_links > 0)


def _exact_stars(
    vectors: DataFrame, cones: Cones, threshold: float, tile_rows: int
) -> DataFrame:
    """Find all links by tiled matrix products of the full vectors and return them as stars."""

    def assign_cones(batch: pa.RecordBatch) -> Columns:
        return {"cone": cones.of(_to_unit_vectors(batch["vector"]))}

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_same_tile, left, right in zip(*batch.columns):
                tiles = (
                    [left.values]
                    if is_same_tile.as_py()
                    else [left.values, right.values]
                )
                rows = pa.RecordBatch.from_struct_array(pa.concat_arrays(tiles))
                unit_vectors = _to_unit_vectors(rows["vector"])
                right_offset = len(rows) - len(right)
                a, b = np.nonzero(
                    unit_vectors[: len(left)] @ unit_vectors[right_offset:].T
                    >= threshold
                )
                b = b + right_offset
                yield _links_to_stars(rows, [(a[a < b], b[a < b])])

    nodes = vectors.select("node", "n", "vector")
    batch_options = {"sized_by": "vector", "budget": _VALUES_PER_BATCH}
    with_cones = materialize_columns(
        derive_columns(nodes, assign_cones, "cone int", dropped=[], **batch_options)
    )
    entries = with_cones.selectExpr(
        "0L AS cell", "-cone AS level", "struct(node, n, vector) AS entry"
    )
    tiles = tile_pairs(entries, tile_rows, len(cones.axes))
    pairs = tiles.selectExpr("left_tile = right_tile AS is_alone", "left", "right")
    return pairs.mapInArrow(compare_tiles, _STAR_SCHEMA).unionByName(
        _cone_stars(with_cones)
    )

"""Near-duplicate detection with SimHash (Charikar, 2002) and exact tiled comparison.

Distinct fingerprints are grouped into tiles by popcount. Hamming distances are computed for each
pair of tiles whose popcounts differ by at most the radius. To keep the number of tile pairs from
growing quadratically with the corpus, fingerprints are first hashed into cells on each of
``radius + 1`` bit bands. Fingerprints within the radius share a band, so no match is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_and,
    col,
    count,
    explode,
    expr,
    isnull,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from topicloom.llm.columns import unique_column_name, with_text_columns
from topicloom.llm.components import local_component_roots, connected_components
from topicloom.llm.removal import filter_by_document_keys
from topicloom.llm.texts import Texts
from topicloom.llm.tiles import tile_pairs
from topicloom.operators.joins import salted_join
from topicloom.runtime.batches import Columns
from topicloom.runtime.storage import materialize

_SEED = 42
_SHINGLES_PER_BATCH = 60_000
_TILES_PER_CELL = 8


def cluster_by_simhash(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2, tile_rows: int = 1024
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each row of ``documents(doc_id, text)``.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the
    smallest id in the connected component. See :func:`fingerprint` for short, empty and null texts.
    Rows with null or duplicate ids are clustered normally; a cluster with only null ids has a null
    ``component_id``. Other columns are ignored, and empty input produces no clusters.
    """
    rows = _compute_fingerprints(documents, shingle_words)
    clustered = _with_component_ids(
        rows.withColumn("id", col("doc_id")), radius, tile_rows
    )
    return clustered.select("doc_id", col("node").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2, tile_rows: int = 1024
) -> DataFrame:
    """Keep one row per :func:`cluster_by_simhash` cluster, with all columns unchanged.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by text hash,
    then arbitrarily among rows with the same id and text. ``documents`` is scanned twice, or three
    times if it contains such exact duplicates.
    """
    sort_key = struct(isnull("doc_id").alias("no_id"), "doc_id", "text_hash")
    rows = _compute_fingerprints(documents, shingle_words).withColumn("id", sort_key)
    decisions = materialize(
        _with_component_ids(rows, radius, tile_rows)
        .groupBy("doc_id", "text_hash")
        .agg(
            count("*").alias("n"), bool_and(expr("id <=> component_id")).alias("stays")
        )
        .filter("n > 1 OR NOT stays")
    )
    unique_docs = filter_by_document_keys(documents, decisions, "anti")
    duplicate_keys = decisions.filter("stays")
    if duplicate_keys.isEmpty():
        return unique_docs
    hash_col = unique_column_name(documents, "text_hash")
    duplicates = filter_by_document_keys(documents, duplicate_keys, "semi").withColumn(
        hash_col, xxhash64("text")
    )
    return unique_docs.union(
        duplicates.dropDuplicates(["doc_id", hash_col]).drop(hash_col)
    )


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the signed 64-bit SimHash: the bits set in over half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text shorter than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    digests = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while chunk := b"".join(islice(digests, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def fingerprint_links(nodes: DataFrame, radius: int, tile_rows: int) -> DataFrame:
    """Return enough edges ``(a, b)`` to connect all fingerprints within ``radius`` of each other.

    ``nodes`` must be materialized and hold distinct fingerprints in its ``node`` column.
    """
    if not 0 <= radius < 64:
        raise ValueError("radius must be from 0 to 63")
    n_cells = max(1, math.ceil(nodes.count() / (tile_rows * _TILES_PER_CELL)))
    band_bounds = [64 * band // (radius + 1) for band in range(radius + 2)]
    bands = [
        shiftrightunsigned(shiftleft("node", low), 64 - (high - low))
        for low, high in pairwise(band_bounds)
    ]
    cell_ids = [
        i * n_cells + pmod(xxhash64(band), n_cells) for i, band in enumerate(bands)
    ]
    entries = nodes.select(
        explode(array(*cell_ids)).alias("cell"),
        bit_count("node").alias("level"),
        col("node").alias("entry"),
    )

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sides = (
                (tile.values.to_numpy() for tile in side) for side in batch.columns
            )
            edges = [_tile_links(left, right, radius) for left, right in zip(*sides)]
            yield pa.record_batch(list(np.concatenate(edges, axis=1)), ["a", "b"])

    pairs = tile_pairs(entries, tile_rows, reach=radius).select("left", "right")
    return pairs.mapInArrow(compare_tiles, "a bigint, b bigint")


def _tile_links(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Reduce two tiles' matches to at most one edge per fingerprint, preserving connectivity."""
    is_match = (
        np.bitwise_count(left.view(np.uint64)[:, None] ^ right.view(np.uint64))
        <= radius
    )
    left_idx, right_idx = np.divmod(np.flatnonzero(is_match), len(right))
    nodes = np.concatenate([left, right])
    roots = nodes[local_component_roots(left_idx, len(left) + right_idx, len(nodes))]
    return np.stack([nodes, roots])[:, nodes != roots]


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Materialize ``(doc_id, text_hash, node, row)``, where ``node`` is the fingerprint."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batch(texts: Texts) -> Columns:
        return {
            "node": np.array(
                [fingerprint(text, shingle_words) for text in texts], np.int64
            )
        }

    rows = documents.select("doc_id", xxhash64("text").alias("text_hash"), "text")
    hashed = with_text_columns(rows, fingerprint_batch, "node bigint").drop("text")
    return materialize(hashed.withColumn("row", monotonically_increasing_id()))


def _with_component_ids(rows: DataFrame, radius: int, tile_rows: int) -> DataFrame:
    """Add the minimum ``id`` of each row's component, comparing only distinct fingerprints."""
    nodes = materialize(rows.groupBy("node").agg(F.min("id").alias("id")))
    components = connected_components(
        nodes, fingerprint_links(nodes, radius, tile_rows)
    )
    return salted_join(rows, components.drop("id"), "node", spread_by=["row"])

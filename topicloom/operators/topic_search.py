"""Exact top-N document search for arbitrary topic mixtures.

The index stores one posting list per topic, containing the documents whose dominant topic it is,
sorted by descending weight. Each list is split into tiers that grow by a factor of 8, with one
partition directory per tier. Tiers are split into cells by the documents' second-ranked topic. A
cell's per-topic min/max weights give an upper bound on the scores of its documents. A request scans
cells in descending order of upper bound and stops once the bound falls below its Nth-best score, as
in the threshold algorithm of Fagin, Lotem and Naor (2003).

Requests stay distributed in a DataFrame. They are scored against a cell's documents in tiles of
bounded size, and partitions that no request needs are pruned.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    row_number,
    sequence,
    size,
    when,
)

from topicloom.functions.arrays import array_from_template, array_sum
from topicloom.functions.mixtures import (
    RANKING_DECIMALS,
    round_for_ranking,
    sorted_topics,
)
from topicloom.operators.joins import union_all
from topicloom.operators.ordering import add_global_row_number, top_per_group
from topicloom.operators.topics import filter_scorable
from topicloom.runtime.batches import (
    Columns,
    derive_columns,
    list_lengths,
    list_values,
    build_list_array,
    lengths_to_offsets,
    create_local_dataframe,
)
from topicloom.runtime.storage import materialize
from topicloom.runtime.versions import VersionedFolder

_TIERS = 16
_TIER_GROWTH = 8
# Second-ranked topics are bucketed so each tier has at most max(this, k) cells across all lists.
_CELLS_PER_TIER = 256
_ROWS_PER_CHUNK = 1 << 20
_TILE_DOCUMENTS = 1 << 14
_TILE_REQUESTS = 1 << 12
_MAX_BATCH_ELEMENTS = 1 << 21
_REACH_GROWTH = 512
# Scores within this tolerance may tie after rounding; ties are broken by ascending doc_id.
_TIE_TOLERANCE = 2 * 10.0**-RANKING_DECIMALS
_HITS_SCHEMA = "request bigint, doc_id bigint, score double"


class CellStats(NamedTuple):
    """Per-cell statistics: id, distinct mixture count, min/max weights and maximum weight sum."""

    numbers: np.ndarray
    sizes: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    sums: np.ndarray

    def bounds(self, mixtures: np.ndarray) -> np.ndarray:
        """Compute an upper bound on the score for each mixture and cell.

        Starts from the cell's minimum weights and greedily allocates the remaining weight to the
        mixture's highest-weighted topics.
        """
        order = np.argsort(-mixtures, axis=1)
        capacity = (self.highs - self.lows).T[order].cumsum(axis=1)
        allocated = np.diff(
            np.minimum(capacity, self.sums - self.lows.sum(axis=1)), axis=1, prepend=0
        )
        sorted_weights = np.take_along_axis(mixtures, order, axis=1).clip(0)
        return (
            mixtures @ self.lows.T + (sorted_weights[:, None, :] @ allocated)[:, 0, :]
        )


@dataclass(frozen=True, eq=False)
class TopicArchive:
    """A search index of persisted ``postings`` and their per-cell statistics, ``cells``."""

    postings: DataFrame
    cells: CellStats

    @classmethod
    def build(
        cls, weights_df: DataFrame, k: int, path: str, first_tier: int = 256
    ) -> TopicArchive:
        """Index ``(doc_id, weights)`` over ``k`` topics at ``path``, skipping all-zero weights."""
        postings = _postings(
            _filter_valid_mixtures(weights_df.select("doc_id", "weights"), k),
            k,
            first_tier,
        )
        with VersionedFolder(weights_df.sparkSession, path).publish(k=k) as version:
            version.write_table(postings, "postings", folders=["topic", "tier"])
            cells = (
                version.table("postings")
                .groupBy("cell")
                .agg(
                    greatest(count_if(col("copy") == 0), lit(1)).alias("size"),
                    array_from_template("min(weights[{}])", range(k)).alias("lows"),
                    array_from_template("max(weights[{}])", range(k)).alias("highs"),
                    F.max(array_sum(col("weights"))).alias("sum"),
                )
            )
            version.write_table(cells, "cells")
        return cls.load(weights_df.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TopicArchive:
        """Load an index and collect its cell statistics, whose size is bounded by the topic count."""
        version = VersionedFolder(spark, path).current()
        cell_ids, sizes, *range_cols, sums = (
            version.table("cells").toArrow().sort_by("cell").columns
        )
        lows, highs = (
            list_values(column).reshape(-1, version.info["k"]) for column in range_cols
        )
        cells = CellStats(
            cell_ids.to_numpy(), sizes.to_numpy(), lows, highs, sums.to_numpy()
        )
        return cls(version.table("postings"), cells)

    def search(
        self, mixtures: DataFrame, count: int = 20, key: str = "request_id"
    ) -> DataFrame:
        """Return the top documents per ``(key, weights)`` row as ``(key, rank, doc_id, score)``.

        The score is the dot product of the request and document weights. Scores equal to nine
        decimal places rank by ascending ``doc_id``. Requests with all-zero weights return no rows.
        """
        if count < 1:
            raise ValueError("count must be at least 1")
        spark = mixtures.sparkSession
        k = self.cells.lows.shape[1]
        valid_requests = _filter_valid_mixtures(
            mixtures.select(col(key).alias("key"), "weights"), k
        )
        requests = materialize(
            valid_requests.withColumn("request", monotonically_increasing_id())
        )
        empty_visited_sql = "CAST(array() AS array<int>) AS visited"
        pending = requests.selectExpr(
            "request", "weights", "double('-inf') AS floor", empty_visited_sql
        )
        # Broadcast a plain tuple: pickle references classes by module, which executors may lack.
        broadcast_stats = spark.sparkContext.broadcast(tuple(self.cells))
        hits = [create_local_dataframe(spark, [], _HITS_SCHEMA)]
        scan_budget = count
        while len(self.cells.numbers):
            routed = materialize(_route_requests(pending, broadcast_stats, scan_budget))
            hits.append(materialize(self._visit(routed, count)))
            unfinished = routed.filter("has_more").select(
                "request", "weights", "visited"
            )
            if unfinished.isEmpty():
                break
            partial_hits = _rank_hits(
                union_all(hits).join(unfinished, "request", "semi"), count
            )
            thresholds = partial_hits.filter(col("rank") == count).selectExpr(
                "request", "score AS floor"
            )
            pending = unfinished.join(thresholds, "request", "left").fillna(
                {"floor": -math.inf}
            )
            scan_budget *= _REACH_GROWTH
        top_hits = _rank_hits(union_all(hits), count).join(
            requests.select("request", "key"), "request"
        )
        return top_hits.select(col("key").alias(key), "rank", "doc_id", "score")

    def _visit(self, routed: DataFrame, count: int) -> DataFrame:
        """Scan each request's assigned ``cells`` and return its top hits per tile."""
        request_cells = routed.select(
            "request", "weights", "floor", explode("cells").alias("cell")
        )
        cell_sizes = dict(zip(self.cells.numbers.tolist(), self.cells.sizes.tolist()))
        grid_shapes = [
            (
                cell,
                math.ceil(cell_sizes[cell] / _TILE_DOCUMENTS),
                math.ceil(n_requests / _TILE_REQUESTS),
            )
            for cell, n_requests in request_cells.groupBy("cell").count().collect()
        ]
        tiling = create_local_dataframe(
            routed.sparkSession, grid_shapes, "cell int, row int, column int"
        )
        partition_ids = {cell // _CELLS_PER_TIER for cell, _, _ in grid_shapes}
        # Among documents with identical weights, only the first `count` can appear in any result.
        is_candidate = (col("topic") * _TIERS + col("tier")).isin(partition_ids) & (
            col("copy") < count
        )

        def group_by_tile(
            rows: DataFrame, id_col: str, hash_axis: str, replicate_axis: str
        ) -> GroupedData:
            return (
                rows.join(broadcast(tiling), "cell")
                .withColumn(hash_axis, pmod(F.hash(id_col), hash_axis))
                .withColumn(
                    replicate_axis, explode(sequence(lit(0), col(replicate_axis) - 1))
                )
                .groupBy("cell", "row", "column")
            )

        documents = self.postings.filter(is_candidate).select(
            "cell", "doc_id", "weights"
        )
        tiles = group_by_tile(request_cells, "request", "column", "row").cogroup(
            group_by_tile(documents, "doc_id", "row", "column")
        )
        return tiles.applyInArrow(
            lambda left, right: _top_hits_in_tile(left, right, count), _HITS_SCHEMA
        )


def _filter_valid_mixtures(rows: DataFrame, k: int) -> DataFrame:
    length_error = raise_error(
        lit(f"a mixture does not have the archive's {k} weights")
    )
    validated_weights = when(array_size("weights") != k, length_error).otherwise(
        col("weights")
    )
    return filter_scorable(rows.withColumn("weights", validated_weights))


def _postings(weights_df: DataFrame, k: int, first_tier: int) -> DataFrame:
    """Assign each document a ``topic``, ``tier``, ``cell`` and duplicate index, ``copy``.

    ``copy`` counts preceding documents with identical weights. It restarts in each chunk of the
    sorted lists, so a large duplicate group never lands in a single window partition.
    """
    ranked_topics = sorted_topics(col("weights"))
    second_bucket = coalesce(get(ranked_topics, 1).topic, lit(0)) % max(
        1, _CELLS_PER_TIER // k
    )
    documents = materialize(
        weights_df.select(
            "*", ranked_topics[0].alias("main"), second_bucket.alias("second")
        )
    )
    order = ["topic", desc("weight"), "weights", "doc_id"]
    numbered = add_global_row_number(documents.select("*", "main.*"), order, "place")
    offsets = dict(numbered.groupBy("topic").agg(F.min("place")).collect())
    position = (
        col("place")
        - array_from_template("{}L", (offsets.get(t, 0) for t in range(k)))[
            col("topic")
        ]
    )
    tier_ends = array_from_template(
        "{}L", (first_tier * _TIER_GROWTH**tier for tier in range(_TIERS - 1))
    )
    partition_id = col("topic") * _TIERS + col("tier")
    chunk_sql = f"place div {_ROWS_PER_CHUNK}"
    duplicate_window = Window.partitionBy("topic", "stretch", "weights").orderBy(
        "place"
    )
    return (
        numbered.withColumn(
            "tier", size(F.filter(tier_ends, lambda end: position >= end))
        )
        .withColumn(
            "cell", partition_id * _CELLS_PER_TIER + expr("IF(tier = 0, 0, second)")
        )
        .withColumn("stretch", expr(chunk_sql))
        .repartition("topic", "stretch")
        .withColumn("copy", row_number().over(duplicate_window) - 1)
        .sortWithinPartitions("topic", "tier", "cell", "place")
        .select("doc_id", "weights", "copy", "cell", "topic", "tier")
    )


def _route_requests(
    requests: DataFrame, shared: Broadcast[tuple], reach: int
) -> DataFrame:
    """Assign each request its next ``cells``, highest bound first, to cover ``reach`` documents."""
    route = partial(_select_next_cells, shared=shared, reach=reach)
    added_schema = "cells array<int>, visited array<int>, has_more boolean"
    budget = max(1, _MAX_BATCH_ELEMENTS // len(CellStats(*shared.value).numbers))
    return derive_columns(
        requests, route, added_schema, dropped=[], sized_by="weights", budget=budget
    )


def _select_next_cells(
    requests: pa.RecordBatch, shared: Broadcast[tuple], reach: int
) -> Columns:
    cells = CellStats(*shared.value)
    bounds = cells.bounds(list_values(requests["weights"]).reshape(len(requests), -1))
    visited = np.zeros(bounds.shape, bool)
    request_indices = np.repeat(
        np.arange(len(requests)), list_lengths(requests["visited"])
    )
    visited[
        request_indices,
        np.searchsorted(cells.numbers, list_values(requests["visited"])),
    ] = True
    candidates = ~visited & (
        bounds >= requests["floor"].to_numpy()[:, None] - _TIE_TOLERANCE
    )
    order = np.argsort(-bounds, axis=1)
    sizes = np.take_along_axis(candidates * cells.sizes, order, axis=1)
    selected = np.zeros(bounds.shape, bool)
    np.put_along_axis(
        selected, order, (sizes > 0) & (sizes.cumsum(axis=1) - sizes < reach), axis=1
    )

    def mask_to_cell_ids(mask: np.ndarray) -> pa.ListArray:
        return build_list_array(
            lengths_to_offsets(mask.sum(axis=1)), cells.numbers[np.nonzero(mask)[1]]
        )

    has_more = (candidates & ~selected).any(axis=1)
    return {
        "cells": mask_to_cell_ids(selected),
        "visited": mask_to_cell_ids(visited | selected),
        "has_more": has_more,
    }


def _top_hits_in_tile(requests: pa.Table, documents: pa.Table, count: int) -> pa.Table:
    """Return each request's top ``count`` documents in a tile that meet its ``floor`` threshold."""
    request_indices = [np.empty(0, np.int64)]
    doc_indices = [np.empty(0, np.int64)]
    scores = [np.empty(0)]
    documents, n_docs = documents.sort_by("doc_id"), len(documents)
    if n_docs and len(requests):
        mixtures = list_values(requests["weights"]).reshape(len(requests), -1)
        weights = list_values(documents["weights"]).reshape(n_docs, -1)
        thresholds = requests["floor"].to_numpy() - _TIE_TOLERANCE
        batch_size = max(1, _MAX_BATCH_ELEMENTS // n_docs)
        for start in range(0, len(mixtures), batch_size):
            batch_scores = mixtures[start : start + batch_size] @ weights.T
            rounded = np.rint(batch_scores * 10.0**RANKING_DECIMALS).astype(np.int64)
            sort_keys = np.arange(n_docs) - rounded * n_docs
            top_indices = np.argpartition(sort_keys, min(count, n_docs) - 1)[:, :count]
            top_scores = np.take_along_axis(batch_scores, top_indices, axis=1)
            meets_threshold = top_scores >= thresholds[start : start + batch_size, None]
            request_indices.append(start + np.nonzero(meets_threshold)[0])
            doc_indices.append(top_indices[meets_threshold])
            scores.append(top_scores[meets_threshold])
    return pa.table(
        {
            "request": requests["request"].take(np.concatenate(request_indices)),
            "doc_id": documents["doc_id"]
            .take(np.concatenate(doc_indices))
            .cast(pa.int64()),
            "score": np.concatenate(scores),
        }
    )


def _rank_hits(hits: DataFrame, count: int) -> DataFrame:
    return top_per_group(
        hits, ["request"], [round_for_ranking(col("score")).desc(), "doc_id"], count
    )

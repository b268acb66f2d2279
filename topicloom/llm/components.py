"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by

from topicloom.operators.joins import salted_join
from topicloom.runtime.storage import materialize

# SplitMix64 constants.
_STEP = 0x9E3779B97F4A7C15
_MIXERS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def connected_components(
    nodes: DataFrame, input_edges: DataFrame, edges_per_task: int = 500_000
) -> DataFrame:
    """Add ``component_id``, the minimum ``id`` in each component, to ``nodes(node, id, ...)``.

    ``input_edges(a, b)`` connects nodes, which are unique 64-bit integers. In each iteration, every
    task contracts its edge partition into stars, then every node merges into the neighbour with the
    lowest random priority. Iterations grow with the logarithm of the graph's size, not its diameter.
    """
    edges, parent_maps = materialize(input_edges), []
    while n_edges := edges.count():
        partitioned = edges.repartition(math.ceil(n_edges / edges_per_task))
        stars = materialize(_contract_partitions(partitioned, seed=len(parent_maps)))
        parents = stars.groupBy("node").agg(min_by("hub", "priority").alias("group"))
        hub_edges = (
            stars.join(parents, "node")
            .selectExpr("hub AS node", "group AS a")
            .distinct()
        )
        contracted = hub_edges.join(parents, "node").selectExpr("a", "group AS b")
        edges = materialize(contracted.filter("a != b").distinct())
        parent_maps.append(parents)
    if not parent_maps:
        return nodes.withColumn("component_id", col("id"))

    groups = parent_maps.pop()
    for parents in reversed(parent_maps):
        roots = groups.selectExpr("node AS group", "group AS final")
        resolved = salted_join(parents, roots, "group", "left", spread_by=["node"])
        groups = materialize(
            resolved.selectExpr("node", "coalesce(final, group) AS group")
        )
    min_ids = (
        groups.join(nodes, "node")
        .groupBy("group")
        .agg(F.min("id").alias("component_id"))
    )
    labels = salted_join(groups, min_ids, "group", spread_by=["node"]).drop("group")
    labelled = nodes.join(labels, "node", "left")
    return labelled.withColumn("component_id", coalesce("component_id", "id"))


def local_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to ``n_nodes - 1``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _contract_partitions(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its ``hub``, the lowest-``priority`` node reachable within the partition."""

    def contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if endpoints := [np.stack([batch["a"], batch["b"]]) for batch in batches]:
            nodes = np.concatenate(endpoints, axis=1).ravel()
            priority, index, inverse = np.unique(_hash_nodes(nodes, seed), True, True)
            hubs = local_component_roots(*inverse.reshape(2, -1), len(index))
            nodes = nodes[index]
            yield pa.record_batch(
                {"node": nodes, "hub": nodes[hubs], "priority": priority[hubs]}
            )

    return edges.mapInArrow(contract, "node bigint, hub bigint, priority bigint")


def _hash_nodes(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Return a collision-free pseudorandom hash of each node."""
    hashes = nodes.view(np.uint64) + np.uint64((seed + 1) * _STEP % (1 << 64))
    for shift, multiplier in _MIXERS:
        hashes = (hashes ^ hashes >> shift) * np.uint64(multiplier)
    return hashes.view(np.int64)

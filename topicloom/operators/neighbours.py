"""K-nearest-neighbour search over document topic distributions, without a cross join.

The Hellinger distance between two distributions is the Euclidean distance between the points
``sqrt(weight / 2)``. A k-d tree, stored as one table per level, partitions that space into cells
with equal point counts. Each point first searches its own cell, which gives an upper bound on the
distance to its true neighbours, and then queries only cells whose bounding box is within that
radius. Skewed cells are salted across tasks. Documents with identical distributions share a query.

Most of those boxes barely overlap the search radius and rarely contain a neighbour. Approximate
search therefore uses only a fraction of the radius, the *reach*, which is calibrated by running an
exact search on a sample of points.
"""

from __future__ import annotations

import math
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    inline,
    lit,
    percentile,
    pmod,
    rint,
    sort_array,
    sqrt,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from topicloom.functions.arrays import array_from_template
from topicloom.functions.seeding import uniform_sql
from topicloom.operators.joins import lookup_join
from topicloom.operators.ordering import top_per_group
from topicloom.operators.terms import DOC_KEY
from topicloom.operators.topics import filter_scorable
from topicloom.runtime.batches import (
    batch_to_columns,
    list_values,
    build_list_array,
    lengths_to_offsets,
    output_schema,
    to_record_batch,
)
from topicloom.runtime.storage import materialize

# Round coordinates to nine decimals so identical documents get bitwise-identical points.
_GRID_SCALE = 1e9
_MAX_SLICES = 4
_SAMPLE_PER_CELL = 128
_SEARCHES_PER_BATCH = 128
_QUERIES_PER_MEMBER = 16
# Must be positive so an infinite radius stays infinite when scaled.
_MIN_SEARCH_RADIUS = 1e-9

# Break ties on an axis with jitter below the rounding precision, to keep splits balanced.
_JITTER = 1e-10
_JITTERED_COORDINATE_SQL = f"point[{{}}] + {_JITTER} * {uniform_sql('doc_id', 1)}"


def find_similar_documents(
    doc_topics: DataFrame,
    k: int,
    count: int = 5,
    cell_size: int = 4096,
    recall: float = 1.0,
) -> DataFrame:
    """Return ``(doc_id, rank, neighbour_id, distance)`` for each document's ``count`` neighbours.

    Ties are broken by lowest id. Documents with no in-vocabulary terms are excluded. Each task
    compares points with about ``cell_size`` others at a time. The search is exact unless ``recall``
    is below 1, in which case about that fraction of the rows are true nearest neighbours and the
    rest are the closest candidates found. Distances are always exact.
    """
    if not 0 < recall <= 1:
        raise ValueError("recall must be above 0 and at most 1")
    search = CellNeighbourSearch(doc_topics, k, count, cell_size)
    return search.neighbours(search.reach_for(recall))


class CellNeighbourSearch:
    """Spatial index that partitions documents into cells and precomputes within-cell neighbours."""

    def __init__(self, doc_topics: DataFrame, k: int, count: int, cell_size: int):
        # Fetch count + 1 because a document matches itself. Further duplicates can never qualify.
        self._k = k
        self._wanted = count + 1
        self._cell_size = cell_size
        point = transform(
            "weights", lambda weight: rint(sqrt(weight / 2) * _GRID_SCALE) / _GRID_SCALE
        )
        self._documents = materialize(
            filter_scorable(doc_topics).select("doc_id", point.alias("point"))
        )
        members = top_per_group(self._documents, ["point"], ["doc_id"], self._wanted)
        self._members = materialize(members.withColumn("cell", lit(0).cast("long")))
        self._levels = _compute_quantile_splits(self._members, k, cell_size)
        for splits in self._levels:
            self._members = _assign_child_cells(self._members, splits)
        queries = self._members.where("rank = 1").select("doc_id", "point", "cell")
        default_salt = lit(0).cast("long")
        home_cell_inputs = (
            points.withColumn("copy", default_salt)
            for points in (queries, self._members)
        )
        self._at_home = materialize(
            _find_nearest_in_cell(*home_cell_inputs, self._wanted)
        )

    def reach_for(self, recall: float, sample_size: int = 1024) -> float:
        """Estimate the reach needed for the target ``recall`` from ``sample_size`` points."""
        if recall == 1 or not self._levels:
            return 1.0
        sample_key = expr(uniform_sql("doc_id", 2))
        sample = materialize(
            self._at_home.orderBy(sample_key, "doc_id").limit(sample_size)
        )
        cross_cell_matches = self._visit(self._visits_of(sample, 1.0))
        matches = cross_cell_matches.unionByName(sample.withColumn("reach", lit(0.0)))
        candidates = matches.select("doc_id", "reach", inline("nearest"))
        exact_neighbours = top_per_group(
            candidates, ["doc_id"], ["distance", "reach"], self._wanted
        )
        required_reach = (
            exact_neighbours.where("rank > 1")
            .agg(percentile("reach", recall))
            .first()[0]
        )
        return max(required_reach or 0.0, _MIN_SEARCH_RADIUS)

    def visits(self, reach: float) -> DataFrame:
        """Return one row per distinct point and non-home cell to search at the given ``reach``."""
        return self._visits_of(self._at_home, reach).drop("reach")

    def neighbours(self, reach: float) -> DataFrame:
        """Return each document's nearest neighbours at the given ``reach``; 1 is an exact search."""
        matches = self._at_home
        if self._levels:
            nearest = F.slice(
                sort_array(flatten(collect_list("nearest"))), 1, self._wanted
            )
            by_point = matches.unionByName(self._visit(self.visits(reach))).groupBy(
                "point"
            )
            matches = materialize(by_point.agg(nearest.alias("nearest")))
        neighbour_lists = matches.select("point", "nearest")
        exclude_self_sql = "filter(nearest, other -> other.neighbour_id != doc_id)"
        explode_sql = f"posexplode(slice({exclude_self_sql}, 1, {self._wanted - 1})) AS (place, other)"
        return (
            lookup_join(self._documents, neighbour_lists, "point", spread_by=DOC_KEY)
            .selectExpr("doc_id", explode_sql)
            .selectExpr(
                "doc_id", "place + 1 AS rank", "other.neighbour_id", "other.distance"
            )
        )

    def _visits_of(self, home_matches: DataFrame, reach: float) -> DataFrame:
        """Prune candidate cells by bounding box and add the minimum ``reach`` each one requires."""
        squared_gap_sql = (
            "pow(greatest(box[{0}].low - point[{0}], point[{0}] - box[{0}].high, 0), 2)"
        )
        distance = expr(
            f"sqrt({' + '.join(map(squared_gap_sql.format, range(self._k)))})"
        )
        queries = _find_candidate_cells(
            home_matches, self._levels, self._k, self._wanted, reach
        )
        return (
            lookup_join(queries, self._boxes, "cell", spread_by=DOC_KEY)
            .where(distance <= col("radius") * reach + _JITTER)
            .withColumn("reach", zeroifnull(try_divide(distance, "radius")))
            .drop("box")
        )

    def _visit(self, queries: DataFrame) -> DataFrame:
        max_queries = _QUERIES_PER_MEMBER * self._cell_size
        return _find_nearest_in_cell(
            *salt_skewed_cells(materialize(queries), self._members, max_queries),
            self._wanted,
        )

    @cached_property
    def _boxes(self) -> DataFrame:
        """The minimum bounding ``box`` of each cell's points."""
        box = array_from_template(
            "struct(min(point[{0}]) AS low, max(point[{0}]) AS high)", range(self._k)
        )
        return materialize(self._members.groupBy("cell").agg(box.alias("box")))


def salt_skewed_cells(
    queries: DataFrame, members: DataFrame, max_queries: int
) -> tuple[DataFrame, DataFrame]:
    """Salt queries with ``copy`` and replicate a cell's members once per ``max_queries`` queries."""
    salt_counts = materialize(
        queries.groupBy("cell").agg(ceil(F.count("*") / max_queries).alias("copy"))
    )
    queries_with_counts = lookup_join(queries, salt_counts, "cell", spread_by=DOC_KEY)
    members_with_counts = lookup_join(members, salt_counts, "cell", spread_by=DOC_KEY)
    return (
        queries_with_counts.withColumn("copy", pmod(xxhash64("doc_id"), "copy")),
        members_with_counts.withColumn("copy", explode(expr("sequence(0, copy - 1)"))),
    )


def _compute_quantile_splits(
    members: DataFrame, k: int, cell_size: int
) -> list[DataFrame]:
    """Return one ``(cell, axis, cuts)`` table per tree level.

    Each cell is split at the sample quantiles of its highest-variance axis.
    """
    remaining_cells = members.count() / cell_size
    levels = []
    sample = members.where(
        f"{uniform_sql('doc_id', 0)} < {_SAMPLE_PER_CELL / cell_size}"
    )
    while remaining_cells > 1:
        n_slices = min(_MAX_SLICES, math.ceil(remaining_cells))
        fractions_sql = ", ".join(f"{i / n_slices}D" for i in range(1, n_slices))
        quantiles_sql = f"percentile_approx({_JITTERED_COORDINATE_SQL.format('{0}')}, array({fractions_sql}), 500)"
        axis_stats_sql = (
            f"struct(var_pop(point[{{0}}]), {{0}} AS axis, {quantiles_sql} AS cuts)"
        )
        split_axes = sample.groupBy("cell").agg(
            array_max(array_from_template(axis_stats_sql, range(k))).alias("widest")
        )
        levels.append(
            materialize(split_axes.select("cell", "widest.axis", "widest.cuts"))
        )
        remaining_cells /= n_slices
        if remaining_cells > 1:
            sample = materialize(_assign_child_cells(sample, levels[-1]))
    return levels


def _assign_child_cells(points: DataFrame, splits: DataFrame) -> DataFrame:
    """Assign each point to the child cell that contains it."""
    child_index_sql = (
        f"size(filter(cuts, cut -> cut < {_JITTERED_COORDINATE_SQL.format('axis')}))"
    )
    with_splits = lookup_join(points, splits, "cell", "left", spread_by=DOC_KEY)
    child_cell = expr(f"cell * {_MAX_SLICES} + greatest({child_index_sql}, 0)")
    return with_splits.withColumn("cell", child_cell).drop("axis", "cuts")


def _find_candidate_cells(
    home_matches: DataFrame,
    levels: list[DataFrame],
    k: int,
    n_neighbours: int,
    reach: float,
) -> DataFrame:
    """Return one row per point and non-home cell within ``reach`` times its search ``radius``."""
    candidates = home_matches.selectExpr(
        "doc_id",
        "point",
        "cell AS home",
        f"coalesce(get(nearest, {n_neighbours - 1}).distance, double('inf')) AS radius",
        "0L AS cell",
        f"array_repeat(0D, {k}) AS gaps",
    )
    axis_gap_sql = f"greatest(get(cuts, slice - 1) - point[axis] - {_JITTER}, point[axis] - get(cuts, slice))"
    gaps_sql = (
        f"transform(gaps, (old, i) -> IF(i = axis, greatest(old, {axis_gap_sql}), old))"
    )
    squared_distance = expr("aggregate(gaps, 0D, (total, gap) -> total + gap * gap)")
    for splits in levels:
        candidates = (
            lookup_join(candidates, splits, "cell", "left", spread_by=DOC_KEY)
            .withColumn("slice", expr("explode(sequence(0, greatest(size(cuts), 0)))"))
            .withColumns(
                {"gaps": expr(gaps_sql), "cell": expr(f"cell * {_MAX_SLICES} + slice")}
            )
            .where(squared_distance <= (col("radius") * reach) ** 2)
            .drop("axis", "cuts", "slice")
        )
    return candidates.where("cell != home").select("doc_id", "point", "cell", "radius")


def _find_nearest_in_cell(
    queries: DataFrame, members: DataFrame, n_neighbours: int
) -> DataFrame:
    """Add the ``nearest`` members of each query's cell, limited to its ``radius`` if present."""
    nearest_ddl = "nearest array<struct<distance: double, neighbour_id: bigint>>"
    schema = output_schema(queries.drop("radius", "copy"), nearest_ddl)
    arrow_schema = to_arrow_schema(schema)

    def search_cell(cell_queries: pa.Table, cell_members: pa.Table) -> pa.Table:
        results = []
        if cell_members.num_rows:
            ids = cell_members["id"].to_numpy()
            points = _matrix(cell_members["place"])
            for batch in cell_queries.to_batches(_SEARCHES_PER_BATCH):
                if batch.num_rows:
                    radii = (
                        batch["radius"].to_numpy()
                        if "radius" in batch.schema.names
                        else None
                    )
                    neighbour_lists = _nearest(
                        _matrix(batch["point"]), radii, points, ids, n_neighbours
                    )
                    columns = {**batch_to_columns(batch), "nearest": neighbour_lists}
                    results.append(to_record_batch(columns, arrow_schema))
        return pa.Table.from_batches(results, arrow_schema)

    aliased_members = members.selectExpr(
        "cell AS home", "copy AS own_copy", "doc_id AS id", "point AS place"
    )
    cogrouped = queries.groupBy("cell", "copy").cogroup(
        aliased_members.groupBy("home", "own_copy")
    )
    matches = cogrouped.applyInArrow(search_cell, schema)
    return matches.where("size(nearest) > 0")


def _matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return list_values(points).reshape(len(points), -1)


def _nearest(
    queries: np.ndarray,
    radii: np.ndarray | None,
    points: np.ndarray,
    ids: np.ndarray,
    n_neighbours: int,
) -> pa.ListArray:
    """Prefilter candidates with a matrix product, then select the nearest by exact distance."""
    partial_sq_distances = queries @ (-2 * points.T)
    partial_sq_distances += (points**2).sum(axis=1)
    if radii is None:
        kth = min(n_neighbours, len(points)) - 1
        thresholds = np.partition(partial_sq_distances, kth, axis=1)[:, kth]
    else:
        thresholds = radii**2 - (queries**2).sum(axis=1)
    candidate_idx = np.flatnonzero(partial_sq_distances <= thresholds[:, None] + 1e-14)
    query_idx, point_idx = np.divmod(candidate_idx, len(points))

    distances = np.linalg.norm(queries[query_idx] - points[point_idx], axis=1)
    n_candidates = np.bincount(query_idx, minlength=len(queries))
    top_mask = (
        np.arange(len(query_idx)) - lengths_to_offsets(n_candidates)[query_idx]
        < n_neighbours
    )
    top_idx = np.lexsort((ids[point_idx], distances, query_idx))[top_mask]
    pairs = pa.record_batch(
        {"distance": distances[top_idx], "neighbour_id": ids[point_idx[top_idx]]}
    )
    return build_list_array(
        lengths_to_offsets(np.minimum(n_candidates, n_neighbours)),
        pairs.to_struct_array(),
    )

"""Tiled self-join for pairwise comparison of entries within cells of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    row_number,
    struct,
    when,
)

from topicloom.operators.joins import broadcast_if_small, lookup_join
from topicloom.runtime.storage import materialize

_ENTRY_COLUMNS = ["cell", "level", "entry"]
_TILE_KEY = ["cell", "level", "run"]
# Left tiles are joined in strips of this size, so each strip can run in a different task.
_TILES_PER_STRIP = 256


def tile_pairs(entries: DataFrame, tile_rows: int, reach: int = 0) -> DataFrame:
    """Return the tile pairs to compare as ``(cell, left_tile, right_tile, left, right)``.

    A tile is a list of at most ``tile_rows`` entries with the same cell and level. It is paired
    exactly once with itself and with each tile in its cell whose level differs by at most
    ``reach``; no other pairs are generated. Entries at a negative level need no comparison with
    each other, so their tiles are paired only with other levels. Single-tile cells avoid a further
    shuffle, and the pairs of a skewed cell are distributed across tasks in strips.

    ``entries(cell, level, entry)`` must have distinct rows and is scanned several times.
    """
    tiles = materialize(_build_tiles(entries, tile_rows))
    cell_window = Window.partitionBy("cell")
    tile = row_number().over(cell_window.orderBy("level", "run"))
    cross_level_only = col("level") < 0

    def count_tiles_up_to(level_offset: int) -> Column:
        frame = cell_window.orderBy("level").rangeBetween(
            Window.unboundedPreceding, level_offset
        )
        return count("*").over(frame).cast("int")

    tile_ranges = tiles.select(
        *_TILE_KEY,
        tile.alias("tile"),
        when(cross_level_only, count_tiles_up_to(-1))
        .otherwise(tile - 1)
        .alias("last_left"),
        (when(cross_level_only, count_tiles_up_to(0)).otherwise(tile) + 1).alias(
            "first_right"
        ),
        count_tiles_up_to(reach).alias("last_right"),
    )
    multi_tile_ranges = materialize(tile_ranges.filter("last_right > 1"))
    numbered = tiles.join(
        broadcast_if_small(multi_tile_ranges), _TILE_KEY, "left"
    ).fillna({"tile": 1})

    left = numbered.filter("last_right >= first_right").selectExpr(
        "cell",
        "tile AS left_tile",
        "explode(sequence(first_right, last_right)) AS right_tile",
        f"tile div {_TILES_PER_STRIP} AS strip",
        "entries AS left",
    )
    right = numbered.filter("last_left > 0").selectExpr(
        "cell",
        "tile AS right_tile",
        f"explode(sequence(0, last_left div {_TILES_PER_STRIP})) AS strip",
        "entries AS right",
    )
    self_pairs = numbered.filter(~cross_level_only).selectExpr(
        "cell",
        "tile AS left_tile",
        "tile AS right_tile",
        "entries AS left",
        "entries AS right",
    )
    return self_pairs.unionByName(
        left.join(right, ["cell", "right_tile", "strip"]).drop("strip")
    )


def _build_tiles(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Tile entries by cell and level, range-sorting oversized groups to split them across tasks."""
    keyed = entries.withColumn("place", struct("cell", "level"))
    skewed_keys = materialize(
        keyed.groupBy("place").count().filter(col("count") > tile_rows)
    )
    with_counts = lookup_join(keyed, skewed_keys, "place", "left", spread_by=["entry"])
    single_tile = with_counts.filter("count IS NULL").selectExpr(
        *_ENTRY_COLUMNS, "0L AS run"
    )
    ordered = (
        with_counts.filter("count IS NOT NULL")
        .select(*_ENTRY_COLUMNS)
        .orderBy(*_ENTRY_COLUMNS)
    )
    multi_tile = ordered.withColumn(
        "run", expr(f"monotonically_increasing_id() div {tile_rows}")
    )
    return (
        single_tile.unionByName(multi_tile)
        .groupBy(*_TILE_KEY)
        .agg(collect_list("entry").alias("entries"))
    )

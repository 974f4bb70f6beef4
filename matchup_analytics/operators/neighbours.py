"""Exact k-nearest-neighbour search in low dimensions, without a cross join.

The space is partitioned at quantiles, one axis at a time, into tiles with roughly equal row counts. An initial
search within each row's own tile gives an upper bound on its search radius. The row is then compared only
against tiles within that radius. Neither the tiles nor their boundaries are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    get,
    greatest,
    lit,
    percentile_approx,
    row_number,
    sequence,
    size,
    sqrt,
    xxhash64,
)

from matchup_analytics.runtime import (
    checkpoint,
    register_module_by_value,
    get_shuffle_partitions,
    snapshot,
)

register_module_by_value(__name__)

ROWS_PER_TILE = 512

# Maximum coordinate offset applied during tile assignment, so that duplicate points are distributed across tiles.
_JITTER = 1e-10

_QUERIES_PER_BLOCK = 256
_SEARCH_RADIUS_SCHEMA = "season string, team string, point array<double>, reach double"
_MATCH_SCHEMA = "season string, team string, neighbour_season string, neighbour_team string, distance double"


def find_nearest_neighbours(
    points: DataFrame,
    row_count: int,
    dimensions: int,
    k: int,
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Return the ``k`` nearest neighbours from other teams for each (``season``, ``team``, ``point``) row."""
    target_tile_count = max(2.0, row_count / rows_per_tile)
    num_levels = min(dimensions, math.ceil(math.log(target_tile_count, 4)))
    slabs_per_axis = math.ceil(target_tile_count ** (1 / num_levels))
    tiled_points, boundaries = _partition_into_tiles(points, num_levels, slabs_per_axis)

    def compute_search_radius(tile: pa.Table) -> pa.Table:
        radii = np.full(len(tile), np.inf)
        if len(tile) > k:
            radii = np.concatenate(
                [
                    distances.max(axis=1)
                    for _, distances, _ in _iter_nearest_neighbours(tile, tile, k)
                ]
            )
        return tile.select(["season", "team", "point"]).append_column(
            "reach", pa.array(radii)
        )

    def search_tile(queries: pa.Table, tile: pa.Table) -> pa.Table:
        return _find_matches_within_radius(queries, tile, k)

    def group_by_tile(df: DataFrame) -> GroupedData:
        # Tiles are small but CPU-intensive, so set the partition count explicitly rather than by data size.
        return df.repartition(
            min(slabs_per_axis**num_levels, get_shuffle_partitions(df.sparkSession)),
            "tile",
        ).groupBy("tile")

    tile_queries = _explode_candidate_tiles(
        group_by_tile(tiled_points).applyInArrow(
            compute_search_radius, _SEARCH_RADIUS_SCHEMA
        ),
        boundaries,
        slabs_per_axis,
    )
    matches = (
        group_by_tile(tile_queries)
        .cogroup(group_by_tile(tiled_points))
        .applyInArrow(search_tile, _MATCH_SCHEMA)
    )
    distance_window = Window.partitionBy("season", "team").orderBy(
        "distance", "neighbour_season", "neighbour_team"
    )
    return (
        matches.withColumn("neighbour_no", row_number().over(distance_window))
        .where(col("neighbour_no") <= k)
        .select(
            "season",
            "team",
            "neighbour_no",
            "neighbour_season",
            "neighbour_team",
            "distance",
        )
    )


def _partition_into_tiles(
    points: DataFrame, num_levels: int, slabs_per_axis: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with tile IDs and, for each axis, the quantile boundaries (``cuts``) of each parent tile."""
    tiled_points = points.selectExpr("season", "team", "point", "0L AS tile")
    boundaries = []
    quantiles = [slab / slabs_per_axis for slab in range(1, slabs_per_axis)]
    for axis in range(num_levels):
        coordinate = _jittered_coordinate(axis)
        axis_boundaries = snapshot(
            tiled_points.groupBy("tile").agg(
                percentile_approx(coordinate, quantiles).alias("cuts")
            )
        )
        boundaries.append(axis_boundaries)
        tiled_points = (
            tiled_points.join(axis_boundaries, "tile")
            .withColumn("tile", col("tile") * slabs_per_axis + _slab_index(coordinate))
            .drop("cuts")
        )
    return checkpoint(tiled_points), boundaries


def _explode_candidate_tiles(
    queries: DataFrame, boundaries: list[DataFrame], slabs_per_axis: int
) -> DataFrame:
    """Replicate each query to every tile within its search radius, or only to its own tile if the radius is zero."""
    jitter_margin = 4 * len(boundaries) * _JITTER
    tile_queries = queries.selectExpr(
        "*", "0L AS tile", f"if(reach = 0, 0, reach + {jitter_margin}D) AS slack"
    )
    for axis, axis_boundaries in enumerate(boundaries):
        coordinate = _jittered_coordinate(axis)
        radius = col("slack")
        slab = col("slab")
        slab_distance = greatest(
            lit(0.0), get("cuts", slab - 1) - coordinate, coordinate - get("cuts", slab)
        )
        remaining_radius = sqrt(
            greatest(lit(0.0), radius * radius - slab_distance * slab_distance)
        )
        tile_queries = (
            tile_queries.join(axis_boundaries, "tile")
            .withColumn(
                "slab",
                explode(
                    sequence(
                        _slab_index(coordinate - radius),
                        _slab_index(coordinate + radius),
                    )
                ),
            )
            .withColumns(
                {"tile": col("tile") * slabs_per_axis + slab, "slack": remaining_radius}
            )
            .drop("cuts", "slab")
        )
    return tile_queries.drop("slack")


def _jittered_coordinate(axis: int) -> Column:
    return col("point")[axis] + xxhash64("season", "team", lit(axis)) * (
        _JITTER / 2**63
    )


def _slab_index(coordinate: Column) -> Column:
    return size(F.filter("cuts", lambda boundary: boundary < coordinate))


def _find_matches_within_radius(queries: pa.Table, tile: pa.Table, k: int) -> pa.Table:
    radii = queries["reach"].to_numpy()
    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    if len(tile):
        for block, distances, nearest_indices in _iter_nearest_neighbours(
            queries, tile, k
        ):
            within_radius = np.isfinite(distances) & (
                distances <= radii[block, None] * (1 + _JITTER)
            )
            matches.append(
                (
                    block.start + within_radius.nonzero()[0],
                    nearest_indices[within_radius],
                    distances[within_radius],
                )
            )
    query_indices, neighbour_indices, match_distances = map(
        np.concatenate, zip(*matches)
    )
    return pa.table(
        {
            "season": queries["season"].take(query_indices),
            "team": queries["team"].take(query_indices),
            "neighbour_season": tile["season"].take(neighbour_indices),
            "neighbour_team": tile["team"].take(neighbour_indices),
            "distance": match_distances,
        }
    )


def _iter_nearest_neighbours(
    queries: pa.Table, tile: pa.Table, k: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each query block's slice, with the distances and tile row indices of its nearest neighbours from other teams."""
    candidate_points = pc.list_flatten(tile["point"]).to_numpy().reshape(len(tile), -1)
    query_points = (
        pc.list_flatten(queries["point"])
        .to_numpy()
        .reshape(-1, candidate_points.shape[1])
    )
    teams = pc.unique(tile["team"])
    candidate_team_ids = pc.index_in(tile["team"], teams).to_numpy()
    query_team_ids = pc.index_in(queries["team"], teams).fill_null(-1).to_numpy()
    for start in range(0, len(query_points), _QUERIES_PER_BLOCK):
        block = slice(start, start + _QUERIES_PER_BLOCK)
        squared_distances = sum(
            np.subtract.outer(query_coords, candidate_coords) ** 2
            for query_coords, candidate_coords in zip(
                query_points[block].T, candidate_points.T
            )
        )
        squared_distances[query_team_ids[block, None] == candidate_team_ids] = np.inf
        nearest_indices = np.argpartition(
            squared_distances, min(k, len(tile)) - 1, axis=1
        )[:, :k]
        yield block, np.sqrt(
            np.take_along_axis(squared_distances, nearest_indices, axis=1)
        ), nearest_indices

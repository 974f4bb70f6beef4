"""Skew-tolerant pairwise comparison of nodes that share a key in any of several hash tables.

Nodes in the same ``group`` are already known to be connected and are not compared again. A bucket's largest group,
which causes the skew in buckets of duplicates, is therefore only compared with the rest of the bucket. The remaining
comparisons are split into tiles of bounded size and distributed across tasks. Each pair is compared exactly once,
in the first table where its keys match. Pairs are only materialized as row indices within a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, max_by, posexplode, xxhash64
from pyspark.sql.types import StructType

from matchup_analytics.llm.arrays import RaggedArray, concat_ranges, slice_by_size
from matchup_analytics.runtime import Snapshot, broadcast_if_small

TILE_SIDE = 512

_PAIRS_PER_BATCH = 1 << 15
_BYTES_PER_BATCH = 8 << 20
# A two-chunk tile compares every left row with every right row. A single-chunk tile (side 0) compares all pairs.
_LEFT, _RIGHT = -1, 1

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Comparison:
    """A two-stage comparison: ``screen`` filters pairs before the payload join, and ``verify`` builds the results."""

    screen: Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]
    verify: Callable[[pa.Table, Pairs], pa.Table]
    schema: str
    tile_side: int = TILE_SIDE


def compare_in_tiles(
    nodes: DataFrame,
    payloads: DataFrame,
    comparison: Comparison,
    materialize: Snapshot,
    within: Sequence[str] = (),
) -> DataFrame:
    """Compare nodes that match on the ``within`` columns and at any position of ``keys``, but differ in ``group``.

    The narrow ``nodes`` rows are replicated to every hash table. The wide ``payloads`` are joined on ``node`` and
    shuffled only to tiles where the node has a candidate that passed ``comparison.screen``.
    """

    def iter_screened_pairs(tiles: pa.Table) -> Pairs:
        for left, right in _iter_candidate_pairs(tiles):
            passed = comparison.screen(tiles, left, right)
            yield left[passed], right[passed]

    def filter_candidate_rows(tiles: pa.Table) -> pa.Table:
        has_candidate = np.zeros(len(tiles), bool)
        for left, right in iter_screened_pairs(tiles):
            has_candidate[left] = has_candidate[right] = True
        return tiles.filter(has_candidate)

    members = nodes.select("*", posexplode("keys").alias("table", "key"))
    members = members.withColumn("bucket", xxhash64(*within, "table", "key")).drop(
        "key", *within
    )
    tiled_df = _assign_tiles(members, materialize, comparison.tile_side)
    candidates_df = _map_tiles(tiled_df, filter_candidate_rows, tiled_df.schema).join(
        payloads, "node"
    )
    return _map_tiles(
        candidates_df,
        lambda tiles: comparison.verify(tiles, iter_screened_pairs(tiles)),
        comparison.schema,
    )


def get_key_matrix(tiles: pa.Table) -> np.ndarray:
    """Return ``keys`` as a matrix with one column per hash table."""
    return RaggedArray.of_lists(tiles["keys"]).values.reshape(len(tiles), -1)


def _assign_tiles(
    members: DataFrame, materialize: Snapshot, tile_side: int
) -> DataFrame:
    """Assign one tile per bucket, or one per pair of chunks for oversized buckets.

    An oversized bucket's largest group goes into "settled" chunks, which are not compared with each other, and its
    remaining rows go into "open" chunks.
    """
    group_sizes = members.groupBy("bucket", "group").agg(count("*").alias("size"))
    skewed_buckets = materialize(
        group_sizes.groupBy("bucket")
        .agg(
            F.sum("size").alias("total"),
            F.max("size").alias("most"),
            max_by("group", "size").alias("largest"),
        )
        .where(f"total > {tile_side}")
        .withColumn("settled", expr("if(most > 1, most, 0)"))
        .selectExpr(
            "bucket",
            "if(settled > 0, largest, NULL) AS settled_group",
            f"ceil((total - settled) / {tile_side}) AS open_chunks",
            f"ceil(settled / {tile_side}) AS settled_chunks",
        )
    )
    chunk_expr = """if(group = settled_group, open_chunks + pmod(xxhash64(node), settled_chunks),
                  pmod(xxhash64(node), open_chunks))"""
    partners_expr = (
        "sequence(0, open_chunks + if(chunk < open_chunks, settled_chunks, 0) - 1)"
    )
    return (
        members.join(
            broadcast_if_small(skewed_buckets, skewed_buckets.count()), "bucket", "left"
        )
        .fillna({"open_chunks": 1, "settled_chunks": 0})
        .where("open_chunks > 0")
        .withColumn("chunk", expr(chunk_expr))
        .withColumn("partner", explode(expr(partners_expr)))
        .select(
            expr(
                "xxhash64(bucket, least(chunk, partner), greatest(chunk, partner)) AS tile"
            ),
            expr("int(sign(chunk - partner)) AS side"),
            *members.drop("bucket").columns,
        )
    )


def _map_tiles(
    tiled_df: DataFrame,
    kernel: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in _rebatch_by_tile(batches):
            yield from kernel(tiles).to_batches()

    return (
        tiled_df.repartition("tile")
        .sortWithinPartitions("tile", "side")
        .mapInArrow(apply_kernel, schema)
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted rows into tables aligned to tile boundaries, packing small tiles together."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for rows in slice_by_size(
            np.full(len(batch), batch.nbytes // max(len(batch), 1)), _BYTES_PER_BATCH
        ):
            table = pa.Table.from_batches([*pending, batch[rows]]).combine_chunks()
            tile_ids = table["tile"].to_numpy()
            last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
            pending = table[last_tile_start:].to_batches()
            if last_tile_start:
                yield table[:last_tile_start]
    if pending:
        yield pa.Table.from_batches(pending)


def _iter_candidate_pairs(tiles: pa.Table) -> Pairs:
    tile, side, group, table = (
        tiles[name].to_numpy() for name in ("tile", "side", "group", "table")
    )
    keys = get_key_matrix(tiles)
    rows = np.arange(len(tile))
    tile_end = np.searchsorted(tile, tile, side="right")
    left_cumsum = np.cumsum(side == _LEFT)
    first_candidate = np.where(
        side == _RIGHT, tile_end, rows + 1 + left_cumsum[tile_end - 1] - left_cumsum
    )
    n_pairs = tile_end - first_candidate
    for batch in slice_by_size(n_pairs, _PAIRS_PER_BATCH):
        left = np.repeat(rows[batch], n_pairs[batch])
        right = concat_ranges(first_candidate[batch], n_pairs[batch])
        is_cross_group = group[left] != group[right]
        left = left[is_cross_group]
        right = right[is_cross_group]
        is_first_match = (keys[left] == keys[right]).argmax(axis=1) == table[left]
        yield left[is_first_match], right[is_first_match]

"""Connected components of the graph whose nodes are teams and whose edges are games."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from matchup_analytics.operators.graph import MAX_EDGES_IN_MEMORY, connected_components
from matchup_analytics.runtime import broadcast_if_small, checkpoint

_PAIRINGS_PER_BATCH = 100_000


def label_connected_teams(
    pairings: DataFrame,
    within: Sequence[str] = (),
    links_in_memory: int = MAX_EDGES_IN_MEMORY,
) -> DataFrame:
    """Label every ``team`` and ``opponent`` with ``leader``, the representative team of its connected component.

    Components are computed separately for each combination of the ``within`` columns, such as season.
    """
    edges = pairings.selectExpr(*within, "team AS node", "opponent AS other").distinct()
    return connected_components(edges, within, links_in_memory).withColumnRenamed(
        "node", "team"
    )


def split_by_group_size(
    pairings: DataFrame, within: Sequence[str], limit: int
) -> tuple[DataFrame, int, DataFrame | None]:
    """Split pairings by component size, labelling each with its component's ``leader``.

    Return the pairings in components of up to ``limit`` pairings, their count, and the rest (``None`` if empty).
    """
    keys = [*within, "leader"]
    labelled = checkpoint(
        pairings.join(label_connected_teams(pairings, within), [*within, "team"])
    )
    sizes = labelled.groupBy(*keys).count().withColumn("fits", col("count") <= limit)
    num_pairings, num_oversized = sizes.selectExpr(
        "zeroifnull(sum(if(fits, count, 0)))", "count_if(NOT fits)"
    ).first()
    if not num_oversized:
        return labelled, num_pairings, None
    oversized = broadcast_if_small(
        checkpoint(sizes.where("NOT fits").select(*keys)), num_oversized
    )
    return (
        labelled.join(oversized, keys, "left_anti"),
        num_pairings,
        labelled.join(oversized, keys, "left_semi"),
    )


def batch_groups(
    pairings: DataFrame, within: Sequence[str], num_pairings: int
) -> GroupedData:
    """Hash whole components into batches, so that one vectorised call handles many small components.

    The caller must ensure that every component fits in a single task.
    """
    num_batches = max(
        pairings.sparkSession.sparkContext.defaultParallelism,
        num_pairings // _PAIRINGS_PER_BATCH,
    )
    return pairings.withColumn(
        "batch", pmod(xxhash64(*within, "leader"), lit(num_batches))
    ).groupBy("batch")


def find_competition_groups(games: DataFrame) -> DataFrame:
    """Return each team with its component's id (the smallest team code), team count and game count."""
    members = checkpoint(
        label_connected_teams(
            games.selectExpr("home_team AS team", "away_team AS opponent")
        )
    )
    home_game_counts = games.groupBy(col("home_team").alias("team")).count()
    totals = (
        members.join(home_game_counts, "team", "left")
        .groupBy("leader")
        .agg(
            F.min("team").alias("group_id"),
            count("*").alias("group_teams"),
            F.sum("count").alias("group_games"),
        )
    )
    return members.join(totals, "leader").drop("leader")

"""Join and pivot per-team values into home and away columns for each game."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from matchup_analytics.operators.games import SIDES
from matchup_analytics.operators.hot_keys import HotKeys, find_hot_keys
from matchup_analytics.runtime import (
    get_broadcast_limit,
    create_local_dataframe,
    spread,
    estimate_partition_count,
)

# Salt buckets are hash-partitioned, so several are needed per task to balance the load.
_SALT_BUCKETS_PER_TASK = 4


def side_columns(names: Sequence[str]) -> list[str]:
    """Return all names prefixed with ``home_``, followed by all names prefixed with ``away_``."""
    return [f"{side}_{name}" for side in SIDES for name in names]


def diff_columns(names: Sequence[str]) -> list[str]:
    """Return the names of the home-minus-away difference columns."""
    return [f"{name}_diff" for name in names]


def rename_for_side(
    values: DataFrame, side: str, on: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Prefix the per-team columns with ``side``, so that ``team`` becomes that side's join key."""
    return values.selectExpr(
        *on, *(f"{name} AS {side}_{name}" for name in ("team", *names))
    )


def join_side(
    games: DataFrame,
    values: DataFrame,
    side: str,
    on: Sequence[str],
    names: Sequence[str],
) -> DataFrame:
    """Left join the home or away team's values to each game, leaving nulls where there is no match."""
    return attach_sides(games, values, on, names, sides=[side])


def attach_sides(
    games: DataFrame,
    values: DataFrame,
    on: Sequence[str],
    names: Sequence[str],
    fixtures: DataFrame | None = None,
    sides: Sequence[str] = SIDES,
) -> DataFrame:
    """Left join per-team values to each game on ``team`` and the ``on`` columns.

    ``values`` grows with the number of teams, so it is broadcast only if the copies for all sides fit in one task.
    Otherwise, the games are counted to size the join and sampled to detect hot teams. If ``games`` is expensive
    to compute, pass the underlying ``fixtures`` to be counted and sampled instead.
    """
    spark = games.sparkSession
    value_count = values.count()
    if (
        value_count <= get_broadcast_limit(spark)
        and estimate_partition_count(spark, len(sides) * value_count) <= 1
    ):
        for side in sides:
            games = games.join(
                broadcast(rename_for_side(values, side, on, names)),
                [*on, f"{side}_team"],
                "left",
            )
        return games
    fixtures = games if fixtures is None else fixtures
    total_rows = fixtures.count() + value_count
    for side in sides:
        team_column = f"{side}_team"
        games = _salted_left_join(
            games,
            rename_for_side(values, side, on, names),
            on,
            team_column,
            total_rows,
            find_hot_keys(fixtures, [team_column]),
        )
    return games


def pivot_appearances(
    appearances: DataFrame,
    game_columns: Sequence[str],
    names: Sequence[str],
    log_rows: int | None = None,
) -> DataFrame:
    """Pivot each game's two appearances into one row. Unlike a self-join, this computes the input values only once.

    ``appearances`` is counted unless ``log_rows`` is given.
    """
    aggregations = [
        expr(f"max(if(perspective = '{side}', {name}, NULL)) AS {side}_{name}")
        for side in SIDES
        for name in names
    ]
    partitioned_df = spread(
        appearances, game_columns, appearances.count() if log_rows is None else log_rows
    )
    return partitioned_df.groupBy(*game_columns).agg(*aggregations)


def with_diffs(games: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add a home-minus-away difference column for each name. The difference is null if either side is null."""
    return games.selectExpr(
        "*", *(f"home_{name} - away_{name} AS {name}_diff" for name in names)
    )


def _salted_left_join(
    games: DataFrame,
    values: DataFrame,
    on: Sequence[str],
    team_column: str,
    total_rows: int,
    hot_teams: HotKeys,
) -> DataFrame:
    """Left join ``values`` to ``games``, salting hot teams and sizing the partition count for ``total_rows``.

    AQE does not split skewed partitions in this kind of join, so a hot team's games are hashed into salt buckets
    and the team's values are replicated to each bucket.
    """
    spark = games.sparkSession
    join_keys = [*on, team_column]
    if hot_teams:
        num_salt_buckets = _SALT_BUCKETS_PER_TASK * estimate_partition_count(
            spark, total_rows
        )
        hot_teams_df = broadcast(
            create_local_dataframe(
                spark,
                [(*hot_key, num_salt_buckets) for hot_key in hot_teams],
                "hot_team string, lots bigint",
            )
        )

        def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
            joined_df = df.join(
                hot_teams_df, col(team_column).eqNullSafe(col("hot_team")), "left"
            ).fillna({"lots": 1})
            return joined_df.withColumn("lot", expr(salt_expr)).drop("hot_team", "lots")

        games = add_salt(games, "pmod(xxhash64(game_id), lots)")
        values = add_salt(values, "explode(sequence(0L, lots - 1))")
        join_keys.append("lot")
    return (
        spread(games, join_keys, total_rows)
        .join(spread(values, join_keys, total_rows).hint("merge"), join_keys, "left")
        .drop("lot")
    )

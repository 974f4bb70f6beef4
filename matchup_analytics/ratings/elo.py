"""Per-game Elo ratings.

Each rating depends on all earlier games in the team's connected component, so the work cannot be parallelized
over time. Components are independent and are rated in parallel in one pass. Only a component with too many games
for one task is processed sequentially, in date ranges sized to fit a task. A single date that exceeds the limit
needs no sequential processing, because its games are independent of each other.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, date_from_unix_date, lit

from matchup_analytics.operators.components import batch_groups, split_by_group_size
from matchup_analytics.operators.games import get_valid_matchups
from matchup_analytics.runtime import (
    resolve_output_dir,
    get_shared_dir,
    register_module_by_value,
    create_local_dataframe,
    snapshot,
)
from matchup_analytics.store.files import HadoopDirectory

register_module_by_value(__name__)

# Maximum number of games from one component that a task processes at a time.
GAMES_PER_TASK = 1_000_000

_RATING_COLUMNS = {"team": "home_rating", "opponent": "away_rating"}


@dataclass(frozen=True)
class EloConfig:
    """Elo parameters: initial rating, K-factor (maximum change per game) and home advantage."""

    start: float = 1500.0
    k_factor: float = 20.0
    home_advantage: float = 35.0

    def expected(self, home_rating, away_rating):
        """Return the home win probability. Accepts Spark columns or NumPy arrays."""
        return 1 / (1 + 10 ** ((away_rating - home_rating - self.home_advantage) / 400))


@dataclass
class _DateRange:
    days: list[int]
    games: int = 0
    most_in_a_group: int = 0


def elo_ratings(
    games: DataFrame,
    config: EloConfig = EloConfig(),
    games_per_task: int = GAMES_PER_TASK,
) -> DataFrame:
    """Return each completed game with both teams' start-of-day ratings and the expected result."""
    matchups = get_valid_matchups(games).selectExpr(
        "game_id",
        "unix_date(date) AS day",
        "home_team AS team",
        "away_team AS opponent",
        "home_win",
    )
    small_groups, game_count, large_groups = split_by_group_size(
        matchups, [], games_per_task
    )
    initialized = small_groups.withColumns(
        dict.fromkeys(_RATING_COLUMNS.values(), lit(float(config.start)))
    )
    rated = _rate_in_batches(initialized, game_count, config)
    if large_groups is not None:
        rated = rated.unionByName(
            _rate_by_date_range(large_groups, config, games_per_task)
        )
    return rated.select(
        "game_id",
        date_from_unix_date("day").alias("date"),
        "home_rating",
        "away_rating",
        config.expected(col("home_rating"), col("away_rating")).alias("home_expected"),
    )


def _rate_by_date_range(games: DataFrame, config: EloConfig, limit: int) -> DataFrame:
    """Stage the games once, partitioned by date range, and rate each range using the deltas from earlier ranges."""
    spark = games.sparkSession
    date_ranges = _split_date_ranges(games, limit)
    range_lookup = [
        (day, range_id)
        for range_id, date_range in enumerate(date_ranges)
        for day in date_range.days
    ]
    with_range_id = games.join(
        broadcast(create_local_dataframe(spark, range_lookup, "day int, stretch int")),
        "day",
    )
    deltas = create_local_dataframe(spark, [], "team string, gain double")
    output_dir = resolve_output_dir(spark)
    with HadoopDirectory(spark, get_shared_dir(spark)).scratch() as scratch_dir:
        staged = snapshot(
            with_range_id.hint("rebalance", "stretch"),
            scratch_dir,
            partition_by=["stretch"],
        )
        for range_id, date_range in enumerate(date_ranges):
            df = _with_initial_ratings(
                staged.where(col("stretch") == range_id).drop("stretch"), deltas, config
            )
            rated = snapshot(
                (
                    _rate_in_batches(df, date_range.games, config)
                    if len(date_range.days) > 1
                    else df
                ),
                output_dir,
            )
            deltas = snapshot(
                _accumulate_rating_deltas(deltas, rated, config), scratch_dir
            )
    return spark.read.schema(rated.schema).parquet(output_dir, recursiveFileLookup=True)


def _split_date_ranges(games: DataFrame, limit: int) -> list[_DateRange]:
    """Split dates into ranges with at most ``limit`` games per component; a single-date range may exceed it."""
    daily_counts = (
        games.groupBy("day", "leader")
        .count()
        .groupBy("day")
        .agg(F.sum("count"), F.max("count"))
    )
    date_ranges: list[_DateRange] = []
    for day, total_games, max_group_games in sorted(daily_counts.collect()):
        if not date_ranges or date_ranges[-1].most_in_a_group + max_group_games > limit:
            date_ranges.append(_DateRange([]))
        date_ranges[-1].days.append(day)
        date_ranges[-1].games += total_games
        date_ranges[-1].most_in_a_group += max_group_games
    return date_ranges


def _rate_in_batches(games: DataFrame, game_count: int, config: EloConfig) -> DataFrame:
    return batch_groups(games, [], game_count).applyInPandas(
        lambda batch: _rate_batch(batch, config), games.schema
    )


def _with_initial_ratings(
    games: DataFrame, deltas: DataFrame, config: EloConfig
) -> DataFrame:
    for join_key, rating_column in _RATING_COLUMNS.items():
        ratings = deltas.select(
            col("team").alias(join_key),
            (col("gain") + config.start).alias(rating_column),
        )
        games = games.join(ratings, join_key, "left").fillna(
            {rating_column: config.start}
        )
    return games


def _accumulate_rating_deltas(
    deltas: DataFrame, rated: DataFrame, config: EloConfig
) -> DataFrame:
    """Add the rating changes from the rated games to each team's cumulative delta."""
    residual = col("home_win") - config.expected(col("home_rating"), col("away_rating"))
    game_deltas = rated.withColumn("move", config.k_factor * residual).selectExpr(
        "stack(2, team, move, opponent, -move) AS (team, gain)"
    )
    return deltas.union(game_deltas).groupBy("team").agg(F.sum("gain").alias("gain"))


def _rate_batch(games: pd.DataFrame, config: EloConfig) -> pd.DataFrame:
    """Apply Elo updates one date at a time to a batch of whole components, starting from their initial ratings."""
    games = games.drop(columns="batch").sort_values(["day", "game_id"])
    codes, teams = pd.factorize(pd.concat([games["team"], games["opponent"]]))
    team_indices = codes.reshape(2, -1)
    pregame_ratings = games[["home_rating", "away_rating"]].to_numpy(copy=True).T
    home_win = games["home_win"].to_numpy()
    ratings = np.empty(len(teams))
    ratings[team_indices] = pregame_ratings
    for day_indices in np.split(
        np.arange(len(games)), np.flatnonzero(np.diff(games["day"])) + 1
    ):
        pregame_ratings[:, day_indices] = ratings[team_indices[:, day_indices]]
        with np.errstate(over="ignore"):
            delta = config.k_factor * (
                home_win[day_indices]
                - config.expected(*pregame_ratings[:, day_indices])
            )
        np.add.at(ratings, team_indices[:, day_indices], [delta, -delta])
    return games.assign(home_rating=pregame_ratings[0], away_rating=pregame_ratings[1])

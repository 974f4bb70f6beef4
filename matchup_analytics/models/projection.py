"""Project a season's final standings from the win probability of each remaining game.

Expected points are exact. First-place probabilities come from a Monte Carlo simulation of the remaining games. Each
game's random generator is seeded by its id, so both teams see the same outcomes even when aggregated in different
tasks, and neither a league nor a team has to fit in a single task.

A team's simulation results are far larger than its fixtures, so the fixtures are shuffled and each league is simulated
and ranked after the shuffle. A very large league is split into chunks (the ``lot`` column) that are simulated twice:
once to find the maximum points in each simulation, and once to find which teams reach that maximum.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchup_analytics.operators.games import (
    explode_appearances,
    filter_completed,
    get_unfinished_games,
)
from matchup_analytics.operators.hot_keys import prepare_for_skew_join
from matchup_analytics.operators.standings import (
    POINTS_PER_OVERTIME_LOSS,
    POINTS_PER_WIN,
)
from matchup_analytics.runtime import (
    checkpoint,
    register_module_by_value,
    get_shuffle_partitions,
)
from matchup_analytics.sources.directory import with_league

register_module_by_value(__name__)

# Enough simulations to keep the standard error of an estimated probability at or below 0.005.
PLAYOUTS = 10_000

_GAMES_PER_LOT = 1000
_TEAMS_PER_LOT = 100

_PROJECTION_SCHEMA = """team string, league string, points bigint, games_left bigint,
    expected_points double, first_place_prob double"""

Record = dict[str, Any]


def project_season(
    games: DataFrame,
    forecasts: DataFrame,
    directory: DataFrame,
    season: str,
    num_simulations: int = PLAYOUTS,
) -> DataFrame:
    """Return each team's points, games left, expected final points and probability of finishing first in its league.

    ``forecasts`` provides ``home_win_prob`` by ``game_id``; missing forecasts default to 0.5. Overtime-loss points are
    awarded at the overtime rate of the season's completed games. Teams tied on points share first place equally.
    """
    games = games.where(col("season") == season)
    (ot_rate,) = (
        filter_completed(games)
        .selectExpr("zeroifnull(try_divide(count_if(went_to_ot), count(*)))")
        .first()
    )
    win_probs = forecasts.select("game_id", "home_win_prob")
    sides = checkpoint(
        explode_appearances(
            games.join(win_probs, "game_id", "left").fillna({"home_win_prob": 0.5})
        )
    )

    def compute_points(win, goes_to_overtime):
        return (
            POINTS_PER_WIN * win
            + POINTS_PER_OVERTIME_LOSS * (1 - win) * goes_to_overtime
        )

    earned_points = compute_points(col("team_win"), expr("int(went_to_ot IS TRUE)"))
    expected_points = compute_points(
        expr("if(perspective = 'home', home_win_prob, 1 - home_win_prob)"), ot_rate
    )
    totals = sides.groupBy("team").agg(
        zeroifnull(F.sum(earned_points)).alias("points"),
        expr("count_if(home_win IS NULL) AS games_left"),
        F.sum(coalesce(earned_points, expected_points)).alias("expected_points"),
    )
    teams = checkpoint(with_league(totals, directory))

    def simulate_game(side: Record) -> np.ndarray:
        win_samples, ot_samples = np.random.default_rng(side["seed"] % 2**64).random(
            (2, num_simulations), np.float32
        )
        wins = (win_samples < side["home_win_prob"]) == side["at_home"]
        return compute_points(wins.astype(np.int32), ot_samples < ot_rate)

    def simulate_final_points(team: Record) -> np.ndarray:
        points_gained = (
            _unpack_int32(team["gains"])
            if team["gains"]
            else np.zeros(num_simulations, np.int32)
        )
        return team["points"] + sum(
            map(simulate_game, team["fixtures"] or ()), points_gained
        )

    def simulate_standings(chunk: Record) -> np.ndarray:
        return np.array([simulate_final_points(team) for team in chunk["teams"]])

    def estimate_first_place_probs(chunk: Record) -> Iterator[Record]:
        standings = simulate_standings(chunk)
        max_points, num_leaders = (
            _unpack_int32(chunk["folded"])
            if chunk["is_split"]
            else _summarize_leaders(standings)
        ).reshape(2, -1)
        for team, final_points in zip(chunk["teams"], standings):
            yield {
                **team,
                "first_place_prob": np.mean((final_points == max_points) / num_leaders),
            }

    schema = StructType.fromDDL(_PROJECTION_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def project_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_records(batches):
            yield pa.RecordBatch.from_pylist(
                list(estimate_first_place_probs(chunk)), arrow_schema
            )

    chunks = checkpoint(
        _chunk_leagues(
            _with_remaining_games(teams, get_unfinished_games(sides), simulate_game)
        )
    )
    leader_summaries = _reduce_arrays_by_key(
        chunks.where("is_split"),
        "league",
        lambda chunk: _summarize_leaders(simulate_standings(chunk)),
        _merge_leader_summaries,
    )
    return _dealt(chunks.join(leader_summaries, "league", "left"), "league").mapInArrow(
        project_partition, schema
    )


def _with_remaining_games(
    teams: DataFrame, sides: DataFrame, simulate: Callable[[Record], np.ndarray]
) -> DataFrame:
    """Add each team's ``fixtures`` or, if too many for one row, the points they yield per simulation as ``gains``."""
    fixture_cols = ("seed", "at_home", "home_win_prob")
    remaining = sides.join(teams, "team").selectExpr(
        "team",
        "xxhash64(game_id) AS seed",
        "perspective = 'home' AS at_home",
        "home_win_prob",
        f"ceil(games_left / {_GAMES_PER_LOT}) AS lots",
    )
    fixtures = (
        remaining.where("lots = 1")
        .groupBy("team")
        .agg(collect_list(struct(*fixture_cols)).alias("fixtures"))
    )
    hot_team_games = _dealt(
        remaining.where("lots > 1").withColumn("lot", pmod("seed", "lots")), "team"
    )
    points_gained = _reduce_arrays_by_key(
        hot_team_games, "team", simulate, np.add
    ).withColumnRenamed("folded", "gains")
    return teams.join(fixtures, "team", "left").join(points_gained, "team", "left")


def _chunk_leagues(teams: DataFrame) -> DataFrame:
    """Collect each league's ``teams`` into one row, or into several rows flagged ``is_split`` for a large league."""
    chunk_counts = teams.groupBy("league").agg(
        ceil(count("*") / _TEAMS_PER_LOT).alias("lots")
    )
    salted_teams = teams.join(
        prepare_for_skew_join(chunk_counts, "league"), "league"
    ).withColumn("lot", pmod(xxhash64("team"), "lots"))
    return (
        _dealt(salted_teams, "league")
        .groupBy("league", "lot")
        .agg(
            expr("max(lots) > 1 AS is_split"),
            collect_list(struct(*teams.columns)).alias("teams"),
        )
    )


def _dealt(df: DataFrame, key: str) -> DataFrame:
    """Repartition by key and chunk with an explicit count, so AQE does not coalesce small but CPU-heavy partitions."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), key, "lot")


def _summarize_leaders(standings: np.ndarray) -> np.ndarray:
    """Reduce a teams-by-simulations points matrix to the maximum per simulation, followed by the leader counts."""
    max_points = standings.max(axis=0)
    return np.append(max_points, (standings == max_points).sum(axis=0))


def _merge_leader_summaries(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge two summaries, each holding the maximum points per simulation followed by the leader counts."""
    (max_points, num_leaders), (other_max_points, other_num_leaders) = one.reshape(
        2, -1
    ), other.reshape(2, -1)
    merged_max = np.maximum(max_points, other_max_points)
    return np.append(
        merged_max,
        num_leaders * (max_points == merged_max)
        + other_num_leaders * (other_max_points == merged_max),
    )


def _reduce_arrays_by_key(
    df: DataFrame, key: str, map_fn: Callable[[Record], np.ndarray], reduce_fn: Callable
) -> DataFrame:
    """Map rows to arrays and reduce them to one ``folded`` array per key, first within partitions, then across them."""

    def reduce_batches(
        batches: Iterator[pa.RecordBatch], to_array: Callable[[Record], np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        for key_value, group in groupby(_iter_records(batches), itemgetter(key)):
            reduced = reduce(reduce_fn, map(to_array, group))
            yield pa.record_batch(
                {key: [key_value], "folded": [reduced.astype(np.int32).tobytes()]}
            )

    def reduce_partitions(
        input_df: DataFrame, to_array: Callable[[Record], np.ndarray]
    ) -> DataFrame:
        schema = f"{key} string, folded binary"
        return input_df.sortWithinPartitions(key).mapInArrow(
            partial(reduce_batches, to_array=to_array), schema
        )

    return reduce_partitions(
        reduce_partitions(df, map_fn).repartition(key),
        lambda row: _unpack_int32(row["folded"]),
    )


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
    """Yield one row at a time, because a whole batch of chunks would use a lot of memory as Python objects."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield from batch.slice(i, 1).to_pylist()


def _unpack_int32(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.int32)

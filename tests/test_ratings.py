"""Compare ratings with reference implementations on the single-task and distributed code paths."""

from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest

from matchup_analytics.operators.components import label_connected_teams
from matchup_analytics.ratings.elo import elo_ratings
from matchup_analytics.ratings.solver import solve
from matchup_analytics.ratings.strengths import margin_ratings, win_strengths
from matchup_analytics.runtime import BROADCAST_ROWS_SETTING, create_local_dataframe
from matchup_analytics.sources.inputs import read_input
from tests.builders import frame, game
from tests.compare import assert_rows

# Two connected components: three teams with multiple games on the same date, and an isolated pair.
TWO_GROUPS = [
    game("1", 0, "A", "B", 4, 1),
    game("2", 0, "A", "C", 2, 1),
    game("3", 0, "C", "B", 0, 3),
    game("4", 1, "B", "A", 5, 0),
    game("5", 2, "A", "B", 3, 2),
    game("6", 1, "X", "Y", 1, 2),
    game("7", 2, "X", "Y", 0, 2),
]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def games(request, spark):
    return read_input(spark, request.getfixturevalue(request.param), "games")


def collect_decided_games(games):
    return [
        row
        for row in games.collect()
        if row.home_win is not None and row.home_team != row.away_team
    ]


def by_season(rows):
    """Yield each season with its games, teams and game-by-team incidence matrix (+1 home, -1 away)."""
    for season in {row.season for row in rows}:
        season_games = [row for row in rows if row.season == season]
        teams = sorted(
            {team for row in season_games for team in (row.home_team, row.away_team)}
        )
        one_hot = dict(zip(teams, np.eye(len(teams), dtype=int)))
        incidence = np.array(
            [one_hot[row.home_team] - one_hot[row.away_team] for row in season_games]
        )
        yield season, season_games, teams, incidence


def reference_elo(games):
    ratings = defaultdict(lambda: 1500.0)
    for date, daily_games in groupby(
        sorted(collect_decided_games(games), key=lambda row: row.date),
        key=lambda row: row.date,
    ):
        start_of_day_ratings = ratings.copy()
        for row in daily_games:
            home_elo = start_of_day_ratings[row.home_team]
            away_elo = start_of_day_ratings[row.away_team]
            home_win_prob = 1 / (1 + 10 ** ((away_elo - home_elo - 35) / 400))
            ratings[row.home_team] += 20 * (row.home_win - home_win_prob)
            ratings[row.away_team] -= 20 * (row.home_win - home_win_prob)
            yield row.game_id, date, home_elo, away_elo, home_win_prob


def reference_strengths(games):
    for season, season_games, teams, incidence in by_season(
        collect_decided_games(games)
    ):
        wins = (
            incidence == np.array([[1 if row.home_win else -1] for row in season_games])
        ).sum(axis=0)
        participation = np.abs(incidence).astype(float)
        strengths = np.ones(len(teams))
        for _ in range(1500):
            strengths = (wins + 1) / (
                2 / (strengths + 1)
                + participation.T @ (1 / (participation @ strengths))
            )
        for row in zip(
            teams,
            np.abs(incidence).sum(axis=0).tolist(),
            wins.tolist(),
            strengths.tolist(),
        ):
            yield season, *row


def reference_margins(games):
    for season, season_games, teams, incidence in by_season(
        collect_decided_games(games.dropna(subset=["home_score", "away_score"]))
    ):
        design = np.column_stack([np.ones(len(season_games)), incidence])
        margins = [row.home_score - row.away_score for row in season_games]
        ridge = np.diag([0] + [2] * len(teams))
        home_advantage, *ratings = np.linalg.solve(
            design.T @ design + ridge, design.T @ margins
        ).tolist()
        for team, game_count, rating in zip(
            teams, np.abs(incidence).sum(axis=0).tolist(), ratings
        ):
            yield season, team, game_count, rating, home_advantage


def test_elo(games):
    assert_rows(elo_ratings(games), reference_elo(games))


def test_win_strengths(games):
    assert_rows(win_strengths(games), reference_strengths(games), tolerance=1e-5)


def test_margin_ratings(games):
    assert_rows(margin_ratings(games), reference_margins(games), tolerance=1e-5)


def test_elo_when_component_exceeds_task_limit(spark):
    games = frame(spark, "games", TWO_GROUPS)
    assert_rows(elo_ratings(games, games_per_task=2), reference_elo(games))


def test_strengths_when_component_exceeds_task_limit(spark):
    games = frame(spark, "games", TWO_GROUPS)
    assert_rows(
        win_strengths(games, pairings_per_task=1),
        reference_strengths(games),
        tolerance=1e-5,
    )
    assert_rows(
        margin_ratings(games, pairings_per_task=1),
        reference_margins(games),
        tolerance=1e-5,
    )


def test_distributed_solver_matches_single_task_solver_on_large_star_graph(
    spark, configured
):
    rows = [("s", "hub", f"t{i}", 3, (-3, -1, 1, 3)[i % 4]) for i in range(3000)]
    pairings = create_local_dataframe(
        spark,
        rows,
        "season string, team string, opponent string, meetings bigint, net bigint",
    )
    single_task_ratings = solve(pairings, ["net"], saturating=False).collect()
    spark_defaults = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.shuffle.partitions": 200,
    }
    with configured(
        {
            **spark_defaults,
            BROADCAST_ROWS_SETTING: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    ):
        assert_rows(
            solve(pairings, ["net"], saturating=False, pairings_per_task=100),
            single_task_ratings,
            tolerance=1e-6,
        )


def test_solver_converges_on_imbalanced_pairing_with_millions_of_games(spark):
    rows = [
        ("s", "A", "B", 5_000_000, 5_000_000),
        ("s", "B", "C", 3, 1),
        ("s", "C", "D", 9_000_000, 1000),
    ]
    pairings = create_local_dataframe(
        spark,
        rows,
        "season string, team string, opponent string, meetings bigint, net bigint",
    )
    ratings = {
        row.team: row.net_rating
        for row in solve(pairings, ["net"], saturating=True).collect()
    }
    residuals = {team: -2 * np.tanh(rating) for team, rating in ratings.items()}
    for _, team, opponent, meetings, net in rows:
        pairing_residual = net - meetings * np.tanh(ratings[team] - ratings[opponent])
        residuals[team] += pairing_residual
        residuals[opponent] -= pairing_residual
    assert list(residuals.values()) == pytest.approx([0] * 4, abs=1e-5)


def test_labels_connected_components_when_edges_exceed_in_memory_limit(spark):
    chain_edges = [("one", f"c{i}", f"c{i + 1}") for i in range(400)]
    star_edges = [("one", "hub", f"h{i}") for i in range(200)]
    isolated_edges = [("two", "c0", "c1"), ("two", "c2", "c3"), ("two", "self", "self")]
    pairings = create_local_dataframe(
        spark,
        chain_edges + star_edges + isolated_edges,
        "season string, team string, opponent string",
    )
    component_sizes = (
        label_connected_teams(pairings, ["season"], links_in_memory=10)
        .groupBy("season", "leader")
        .count()
    )
    assert_rows(
        component_sizes.drop("leader"),
        [("one", 401), ("one", 201), ("two", 2), ("two", 2), ("two", 1)],
    )

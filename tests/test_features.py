"""Test features for a six-game league against hand-computed results."""

import logging

import pytest

from matchup_analytics.ingest.form_table import open_form_table, refresh_form_table
from matchup_analytics.operators import form, history, season
from matchup_analytics.operators.games import explode_appearances, build_game_log
from matchup_analytics.plans import reports
from tests.builders import SEASON, frame, game
from tests.compare import assert_rows

# Covers a season boundary, two games on the same date, a tie, a team without statistics and an unfinished game.
LEAGUE_GAMES = [
    game("g1", -174, "AAA", "BBB", 4, 3, season="20232024"),
    game("g2", 7, "BBB", "AAA", 2, 1),
    game("g3", 9, "AAA", "CCC", 5, 0),
    game("g4", 9, "BBB", "AAA", 2, 2),
    game("g5", 11, "AAA", "BBB", 1, 3),
    game("g6", 13, "DDD", "AAA"),
]

MEASURES = ("goals_for", "goals_against", "cf_pct", "xgf_pct", "hdcf", "hdca")
TOTALS = {
    "AAA": (12, 8, 0.625, 0.75, 6.0, 2.0),
    "BBB": (6, 9, 0.5, 0.5, 0.0, 0.0),
    "DDD": (3, 3, 0.5, 0.5, 1.0, 3.0),
}


@pytest.fixture
def games(spark):
    return frame(spark, "games", LEAGUE_GAMES)


@pytest.fixture
def stats(spark):
    rows = [
        {
            "game_id": f"{SEASON}_{team}",
            "team": team,
            "season": SEASON,
            **dict(zip(MEASURES, values)),
        }
        for team, values in TOTALS.items()
    ]
    return frame(spark, "team_game_stats", rows)


def test_per_game_rates_use_completed_games_in_season(games, stats):
    assert_rows(
        season.team_metrics(games, stats).select(
            "team", "games_played", "gf_per_game", "ga_per_game", "hdcf_pct"
        ),
        [
            ("AAA", 4, 3.0, 2.0, 0.75),
            ("BBB", 3, 2.0, 3.0, None),
            ("DDD", None, None, None, 0.25),
        ],
    )


def test_diff_features_are_home_minus_away_and_null_counts_are_logged(
    games, stats, caplog
):
    caplog.set_level(logging.INFO, "matchup_analytics")
    assert_rows(
        season.build_and_audit_features(games, stats).select(
            "game_id", *season.SEASON_FEATURES[10:]
        ),
        [
            ("g1", None, None, None, None, None),
            ("g2", -0.125, -0.25, None, -1.0, 1.0),
            ("g3", None, None, None, None, None),
            ("g4", -0.125, -0.25, None, -1.0, 1.0),
            ("g5", 0.125, 0.25, None, 1.0, -1.0),
        ],
    )
    assert "Built 5 rows" in caplog.text and "'hdcf_pct_diff': 5" in caplog.text


def test_swapping_home_and_away_negates_diff_features(games, stats):
    diff_columns = season.SEASON_FEATURES[10:]
    swapped_df = games.withColumns(
        {"home_team": games.away_team, "away_team": games.home_team}
    )
    negated_df = season.season_features(games, stats).selectExpr(
        "game_id", *(f"-{name}" for name in diff_columns)
    )
    assert_rows(
        season.season_features(swapped_df, stats).select("game_id", *diff_columns),
        negated_df.collect(),
    )


def test_same_day_games_have_same_rolling_form(games):
    assert_rows(
        form.rolling_form(games, window=2, team="AAA").drop("team"),
        [
            ("g1", "home", None, None, None, 0),
            ("g2", "away", 1.0, 4.0, 3.0, 1),
            ("g3", "home", 0.5, 2.5, 2.5, 2),
            ("g4", "away", 0.5, 2.5, 2.5, 2),
            ("g5", "home", 1.0, 3.5, 1.0, 2),
        ],
    )


def test_form_excludes_scores_of_unfinished_games(spark):
    abandoned = game("abandoned", 0, "AAA", "BBB", 2, 1, home_win=None)
    games = frame(spark, "games", [abandoned, game("next", 1, "AAA", "BBB")])
    upcoming_df = form.compute_upcoming_form(games).select(
        "home_rolling_gf_per_game", "home_rolling_games_available"
    )
    assert_rows(upcoming_df, [(None, 0)] * 2)
    decayed_df = history.with_decayed_form(explode_appearances(games)).select(
        "decayed_gf_per_game", "history_games"
    )
    assert_rows(decayed_df, [(None, 0)] * 4)


def test_rejects_zero_window_and_half_life(games):
    with pytest.raises(ValueError, match="at least one game"):
        form.rolling_form(games, window=0)
    with pytest.raises(ValueError, match="positive"):
        history.decayed_form(games, half_life=0)


def test_unknown_team_returns_empty_game_log_with_same_schema(games):
    game_log = build_game_log(games, "aaa")
    assert game_log.collect() == [] and game_log.dtypes == build_game_log(games).dtypes


@pytest.mark.parametrize("shift", [0, 3040, -700_000, 2_000_000])
def test_decayed_form_is_numerically_stable_for_extreme_dates(spark, shift):
    # With a shift of 3040 the first two games straddle a decay era boundary; the third is centuries later.
    rows = [
        game("1", shift, "AAA", "BBB", 6, 0),
        game("2", shift + 30, "AAA", "BBB", 0, 3),
        game("3", shift + 200_000, "AAA", "BBB", home_win=True),
        game("4", shift + 200_001, "AAA", "BBB", 1, 0),
    ]
    assert_rows(
        history.decayed_form(frame(spark, "games", rows))
        .where("team = 'AAA'")
        .drop("team", "perspective"),
        [
            ("1", 0, None, None, None),
            ("2", 1, 1.0, 6.0, 0.0),
            ("3", 2, 1 / 3, 2.0, 2.0),
            ("4", 3, 1.0, 2.0, 2.0),
        ],
    )


def test_incremental_form_refresh_matches_full_rebuild(spark, games, tmp_path):
    updates_by_id = {
        "g1": {**LEAGUE_GAMES[0], "season": "20222023"},
        "g2": {**LEAGUE_GAMES[1], "home_team": "EEE"},
        "g3": {**LEAGUE_GAMES[2], "home_win": None},
        "g7": game("g7", 8, "DDD", "BBB", 1, 0),
    }
    corrections = frame(spark, "games", updates_by_id.values())
    corrected_games = frame(
        spark,
        "games",
        ({row["game_id"]: row for row in LEAGUE_GAMES} | updates_by_id).values(),
    )
    table = open_form_table(games, str(tmp_path / "kept"))

    changes = refresh_form_table(table, games, corrections)
    assert {row.change for row in changes.collect()} == {"added", "changed", "removed"}
    assert_rows(
        table.read(),
        open_form_table(corrected_games, str(tmp_path / "rebuilt")).read().collect(),
    )

    version = table.version
    assert refresh_form_table(table, games, corrections).collect() == []
    assert table.version == version


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (reports.completed_games, ["date"]),
        (reports.parameterized_sql, ["date"]),
        (reports.team_stats, ["season", "team"]),
        (reports.all_teams, ["team"]),
    ],
)
def test_report_rows_are_sorted(spark, awkward_dir, job, columns):
    sort_keys = [
        [row[name] for name in columns] for row in job(spark, awkward_dir).collect()
    ]
    assert sort_keys and sort_keys == sorted(sort_keys)

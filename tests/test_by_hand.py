"""Test jobs on a six-game league against hand-computed results covering ties, nulls and boundary values."""

import math

import pytest

from matchup_analytics.plans.catalog import JOBS
from tests.builders import (
    NOON,
    SEASON,
    day,
    directory,
    entry,
    fetch,
    game,
    minutes_after_noon,
    quote,
    summary,
    write_input_tables,
)
from tests.compare import assert_rows

MIDNIGHT = 12 * 60

GAMES = [
    game("g1", 0, "A", "B", 3, 2, went_to_ot=True),
    game("g2", 1, "B", "C", 4, 1),
    game("g3", 1, "C", "A", 2, 2),
    game("g4", 8, "B", "A", 5, 1),
    game("g5", 9, "A", "B"),
    game("g6", 9, "C", "e.", home_win=True),
]


def team_totals(team, goals_for, goals_against, **metrics):
    key = {"game_id": f"{SEASON}_{team}", "team": team, "season": SEASON}
    return {**key, "goals_for": goals_for, "goals_against": goals_against, **metrics}


def make_rows(column_names, *rows):
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


def make_submission(submission_id, at_minute, row):
    return {
        **row,
        "submission_id": submission_id,
        "submitted_at": minutes_after_noon(at_minute),
    }


ODDS = [
    ("g1", "x", -150, 130, 0.6, 0.4, NOON),
    ("g1", "X", -150, 160, math.nan, 0.5, NOON),
    ("g1", "y", 99, None, None, None, NOON),
    ("g2", "x", 100, 100, 0.5, 0.5, minutes_after_noon(MIDNIGHT + 24 * 60)),
    ("zz", "x", 200, 50, 0.3, None, NOON),
]

TABLES = {
    "games": GAMES,
    "team_directory": directory("A", "B", "C", "A"),
    "team_game_stats": [
        team_totals("A", 6, 9, cf_pct=0.5, xgf_pct=0.5, hdcf=1.0, hdca=3.0),
        team_totals("B", 10, 5, cf_pct=math.nan, xgf_pct=0.4, hdcf=0.0, hdca=0.0),
        team_totals("E", 1, 1),
    ],
    "odds": make_rows(
        "game_id bookmaker home_ml away_ml home_implied_prob away_implied_prob fetched_at",
        *ODDS,
    ),
    "market_odds": make_rows(
        "game_id source home_prob away_prob fetched_at",
        ("g1", "m", 0.3, 0.1, NOON),
        ("g3", "m", 58.0, 42.0, NOON),
    ),
    "odds_quotes": [
        *[quote(1, 0, 100, 100, "g1", "x")] * 2,
        quote(2, 10, -300, 300, "g1", "x"),
        quote(4, 40, 300, -300, "g1", "x"),
        quote(3, 40, -300, 300, "g1", "x"),
        quote(5, MIDNIGHT, 100, 100, "g1", "x"),
        quote(6, 0, -150, 150, "g1", "X"),
        quote(7, -5, 400, -400, "g1", "y"),
        quote(8, -4, 99, 100, "g1", "y"),
        quote(9, 0, 100, 100, "g1", None),
    ],
    "market_quotes": make_rows(
        "tick_id game_id source home_prob away_prob fetched_at",
        (1, "g1", "m", 0.7, None, minutes_after_noon(5)),
        (2, "g1", "m", 1.1, 0.0, minutes_after_noon(9)),
        (3, "g3", "m", 0.5, 0.5, minutes_after_noon(-1)),
        (4, "g9", "m", 0.0, 1.0, NOON),
    ),
    "game_submissions": [
        make_submission(1, 1, game("g5", 9, "A", "B", 1, 0, went_to_ot=None)),
        make_submission(3, 2, game("g5", 9, "A", "B", 2, 0)),
        make_submission(2, 2, game("g5", 9, "A", "B", 1, 0)),
        make_submission(4, 3, GAMES[0]),
        make_submission(5, 3, {**GAMES[1], "date": None}),
    ],
    "schedule_fetches": [
        *[fetch(1, entry(1), src_team="A", http_status=503)] * 2,
        fetch(2, src_team="A", run_no=2),
        fetch(3, entry(1), entry("1", 1), src_team="B"),
        fetch(4, src_team="B", run_no=2, http_status=None),
    ],
    "summary_files": [summary(1, body="team,situation")],
}

NO_MEETINGS = (0, 0, None, None)
NO_EARLIER_GAME = (None, False, 0)
HOME_RATES = (5, 0.8, 0.2, 3.5, 1.5)
WON_AT_MINUS_150 = (1, 1, 5 / 3, 5 / 3)
LOST = (1, 0, 0.0, 0.0)

EXPECTED_ROWS = {
    "consensus_odds": [("g1", 0.6, 0.45, 3), ("g2", 0.5, 0.5, 1), ("zz", 0.3, None, 1)],
    "coverage_summary": [(5, 1, 3, 1, 3, 3)],
    "feature_null_audit": [
        *(("home_hdcf_pct", 4), ("home_gf_per_game", 2), ("home_ga_per_game", 2)),
        *(("away_cf_pct", 3), ("away_xgf_pct", 2), ("away_hdcf_pct", 3)),
        *(("away_gf_per_game", 2), ("away_ga_per_game", 2)),
        *(("cf_pct_diff", 5), ("xgf_pct_diff", 3), ("hdcf_pct_diff", 5)),
        *(("gf_per_game_diff", 3), ("ga_per_game_diff", 3)),
    ],
    "season_standings": [
        (SEASON, "B", "L1", 3, 2, 0, 1, 5, 11, 5, 1),
        (SEASON, "A", "L1", 3, 2, 1, 0, 4, 6, 9, 2),
        (SEASON, "C", "L1", 3, 1, 2, 0, 2, 3, 6, 3),
        (SEASON, "e.", "unknown", 1, 0, 1, 0, 0, 0, 0, 1),
    ],
    "strength_of_schedule": [
        (SEASON, "A", 3, 2 / 3, 5 / 6, 13 / 18),
        (SEASON, "B", 3, 2 / 3, 5 / 6, 13 / 18),
        (SEASON, "C", 3, 1 / 3, 0.5, 5 / 9),
        (SEASON, "e.", 1, 0.0, 0.0, 0.5),
    ],
    "head_to_head_history": [
        ("g1", "A", "B", *NO_MEETINGS),
        ("g2", "B", "C", *NO_MEETINGS),
        ("g3", "C", "A", *NO_MEETINGS),
        ("g4", "B", "A", 1, 0, -1.0, day(0)),
        ("g5", "A", "B", 2, 1, -1.5, day(8)),
        ("g6", "C", "e.", *NO_MEETINGS),
    ],
    "rest_and_congestion": [
        *(
            ("g1", "home", "A", *NO_EARLIER_GAME, 0),
            ("g1", "away", "B", *NO_EARLIER_GAME, 0),
        ),
        *(("g2", "home", "B", 1, True, 1, 0), ("g2", "away", "C", *NO_EARLIER_GAME, 1)),
        *(("g3", "home", "C", *NO_EARLIER_GAME, 1), ("g3", "away", "A", 1, True, 1, 0)),
        *(("g4", "home", "B", 7, False, 1, 0), ("g4", "away", "A", 7, False, 1, 0)),
        *(("g5", "home", "A", 1, True, 1, 0), ("g5", "away", "B", 1, True, 1, 0)),
        *(
            ("g6", "home", "C", 8, False, 0, 0),
            ("g6", "away", "e.", *NO_EARLIER_GAME, 0),
        ),
    ],
    "team_streaks": [
        *(
            ("A", 1, True, 2, day(0), day(1), False),
            ("A", 2, False, 1, day(8), day(8), True),
        ),
        *(
            ("B", 1, False, 1, day(0), day(0), False),
            ("B", 2, True, 2, day(1), day(8), True),
        ),
        *(
            ("C", 1, False, 2, day(1), day(1), False),
            ("C", 2, True, 1, day(9), day(9), True),
        ),
        ("e.", 1, False, 1, day(9), day(9), True),
    ],
    "home_advantage_totals": [
        ("league_season", "L1", SEASON, *HOME_RATES),
        ("league", "L1", "all", *HOME_RATES),
        ("season", "all", SEASON, *HOME_RATES),
        ("total", "all", "all", *HOME_RATES),
    ],
    "stats_reconciliation": [
        (SEASON, "A", 3, 6, 9, 6, 9, "match"),
        (SEASON, "B", 3, 11, 5, 10, 5, "mismatch"),
        (SEASON, "C", 3, 3, 6, None, None, "no_stats"),
        (SEASON, "e.", 1, 0, 0, None, None, "no_stats"),
        (SEASON, "E", 0, 0, 0, 1, 1, "no_games"),
    ],
    "reconcile_team_codes": [
        ("A", "A", "listed", 4, 1, 0),
        ("B", "B", "listed", 4, 1, 0),
        ("C", "C", "listed", 3, 0, 0),
        ("e.", "E", "unlisted", 1, 0, 1),
        ("E", "E", "unlisted", 0, 1, 0),
    ],
    "stored_integrity_audit": [
        ("games", "win_without_score", "g6", 1),
        ("odds", "after_game", "g2", 1),
        ("odds", "unknown_game", "zz", 1),
    ],
    "best_prices": [
        ("g1", -150, "X", 160, "X", 0.6 + 100 / 260, True),
        ("g2", 100, "x", 100, "x", 1.0, False),
    ],
    "flat_stake_returns": [
        *(
            (SEASON, bookmaker, strategy, *WON_AT_MINUS_150)
            for bookmaker in "xX"
            for strategy in ("home", "favourite")
        ),
        *(
            (SEASON, bookmaker, strategy, *LOST)
            for bookmaker in "xX"
            for strategy in ("away", "underdog")
        ),
    ],
    "consensus_calibration": [(SEASON, 5, 2, 2, (4 / 7 + 0.5) / 2, 1.0)],
    "market_vs_consensus": [
        ("g1", "m", 0.75, 4 / 7, 3, 0.75 - 4 / 7),
        ("g3", "m", None, None, 0, None),
    ],
    "forecaster_accuracy": [
        ("bookmaker", "x", SEASON, 1, 0.16, -math.log(0.6)),
        ("market", "m", SEASON, 1, 0.0625, -math.log(0.75)),
    ],
    "closing_consensus": [("g1", 3, 0.35, 0.25, minutes_after_noon(40))],
    "line_movement": [
        (
            "g1",
            "x",
            5,
            3,
            0.5,
            0.5,
            0.25,
            0.75,
            (0.5 * 10 + 0.75 * 30 + 0.25 * 680) / 720,
        ),
        ("g1", "X", 1, 0, *[0.6] * 5),
        ("g1", "y", 1, 0, *[0.2] * 5),
    ],
    "upsert_latest_odds": [
        ("g1", "x", 100, 100, 0.5, 0.5, minutes_after_noon(MIDNIGHT)),
        ("g1", "X", -150, 150, 0.6, 0.4, NOON),
        *ODDS[2:],
    ],
    "upsert_latest_market_odds": [
        ("g1", "m", 0.7, None, minutes_after_noon(5)),
        ("g3", "m", 58.0, 42.0, NOON),
        ("g9", "m", 0.0, 1.0, NOON),
    ],
    "game_version_history": [
        *(
            (*row.values(), 1, None, None, True)
            for row in GAMES
            if row["game_id"] != "g5"
        ),
        (*GAMES[4].values(), 1, None, minutes_after_noon(1), False),
        (
            *game("g5", 9, "A", "B", 1, 0).values(),
            2,
            minutes_after_noon(1),
            minutes_after_noon(2),
            False,
        ),
        (*game("g5", 9, "A", "B", 2, 0).values(), 3, minutes_after_noon(2), None, True),
    ],
    "schedule_copy_conflicts": [(1, "1", 2, 2, 1, True)],
    "source_failures": [
        ("schedule", SEASON, "A", "http_error", 1, True),
        ("schedule", SEASON, "B", "no_response", 1, True),
        ("schedule", SEASON, "C", "never_fetched", 0, False),
        ("summary", SEASON, "L1", "unreadable", 1, False),
    ],
    "ingest_completeness": [
        ("schedule", SEASON, "A", "loaded", 2, 2),
        ("schedule", SEASON, "B", "stale", 2, 1),
        ("schedule", SEASON, "C", "never_fetched", None, None),
        ("summary", SEASON, "L1", "failed", 1, None),
    ],
}


@pytest.fixture(scope="module")
def league_dir(tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("league"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_job_returns_expected_rows(spark, league_dir, name):
    options = (
        {"seasons": [SEASON]}
        if name in ("source_failures", "ingest_completeness")
        else {}
    )
    assert_rows(JOBS[name](spark, league_dir, **options), EXPECTED_ROWS[name])


@pytest.mark.parametrize(
    "at_minute, decided",
    [
        (2, []),
        (3, ["g1"]),
        (MIDNIGHT + 1439, ["g1"]),
        (MIDNIGHT + 1440, ["g1", "g2", "g3"]),
    ],
)
def test_games_as_of_masks_future_results(spark, league_dir, at_minute, decided):
    null_results = dict.fromkeys(["home_score", "away_score", "home_win", "went_to_ot"])
    expected = [
        (row if row["game_id"] in decided else row | null_results).values()
        for row in GAMES
    ]
    assert_rows(
        JOBS["games_as_of"](spark, league_dir, str(minutes_after_noon(at_minute))),
        expected,
    )

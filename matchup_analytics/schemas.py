"""Schemas, keys and constraints of the stored tables, and schemas of the input tables."""

from __future__ import annotations

from matchup_analytics.store.spec import ByPeriod, BySeason, TableSpec

GAMES = TableSpec(
    name="games",
    columns={
        "game_id": "string",
        "season": "string",
        "date": "date",
        "home_team": "string",
        "away_team": "string",
        "home_score": "int",
        "away_score": "int",
        "home_win": "boolean",
        "went_to_ot": "boolean",
    },
    key=("game_id",),
    not_null=("season", "date", "home_team", "away_team"),
    defaults={"went_to_ot": False},
    layout=BySeason(),
    spread_by="game_id",
)

TEAM_GAME_STATS = TableSpec(
    name="team_game_stats",
    columns={
        "game_id": "string",
        "team": "string",
        "season": "string",
        "is_home": "boolean",
        "goals_for": "int",
        "goals_against": "int",
        "shots_for": "int",
        "shots_against": "int",
        "cf_pct": "double",
        "xgf_pct": "double",
        "hdcf": "double",
        "hdca": "double",
    },
    key=("game_id", "team"),
    not_null=("season",),
    layout=BySeason(),
    spread_by="game_id",
)

ODDS = TableSpec(
    name="odds",
    columns={
        "game_id": "string",
        "bookmaker": "string",
        "home_ml": "int",
        "away_ml": "int",
        "home_implied_prob": "double",
        "away_implied_prob": "double",
        "fetched_at": "timestamp_ntz",
    },
    key=("game_id", "bookmaker"),
    not_null=("fetched_at",),
    layout=ByPeriod("fetched_at", "year"),
    spread_by="game_id",
)

MARKET_ODDS = TableSpec(
    name="market_odds",
    columns={
        "game_id": "string",
        "source": "string",
        "home_prob": "double",
        "away_prob": "double",
        "fetched_at": "timestamp_ntz",
    },
    key=("game_id", "source"),
    not_null=("fetched_at",),
    layout=ByPeriod("fetched_at", "year"),
    spread_by="game_id",
)

STORED_TABLES = {
    spec.name: spec for spec in (GAMES, TEAM_GAME_STATS, ODDS, MARKET_ODDS)
}

_RESPONSE_COLUMNS = {
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "body": "string",
}
_DELIVERY_COLUMNS = {"fetched_at": "timestamp_ntz", "received_at": "timestamp_ntz"}

INPUT_COLUMNS = {
    **{name: spec.columns for name, spec in STORED_TABLES.items()},
    "team_directory": {
        "list_pos": "bigint",
        "abbr": "string",
        "team_name": "string",
        "league": "string",
    },
    "schedule_fetches": {
        "fetch_id": "bigint",
        "run_no": "int",
        "src_season": "string",
        "src_team": "string",
        **_RESPONSE_COLUMNS,
    },
    "summary_files": {
        "file_id": "bigint",
        "run_no": "int",
        "src_season": "string",
        "league": "string",
        **_RESPONSE_COLUMNS,
    },
    "odds_quotes": {
        "quote_id": "bigint",
        "game_id": "string",
        "bookmaker": "string",
        "home_ml": "int",
        "away_ml": "int",
        **_DELIVERY_COLUMNS,
    },
    "market_quotes": {
        "tick_id": "bigint",
        "game_id": "string",
        "source": "string",
        "home_prob": "double",
        "away_prob": "double",
        **_DELIVERY_COLUMNS,
    },
    "game_submissions": {
        "submission_id": "bigint",
        **GAMES.columns,
        "submitted_at": "timestamp_ntz",
    },
    "game_removals": {
        "request_id": "bigint",
        "game_id": "string",
        "reason": "string",
        "requested_at": "timestamp_ntz",
    },
}

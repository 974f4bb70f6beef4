"""Core filters and transformations for the games table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from matchup_analytics.schemas import GAMES

SIDES = ("home", "away")
RESULT_COLUMNS = ("home_score", "away_score", "home_win", "went_to_ot")

# Sort key for a team's appearances. The order within a date is arbitrary but deterministic.
GAME_ORDER = ("date", "game_id", "perspective")


def filter_completed(games: DataFrame) -> DataFrame:
    """Return games that have a result, with ``home_win`` cast to a 0/1 label."""
    return games.where("home_win IS NOT NULL").withColumn(
        "home_win", expr("int(home_win)")
    )


def get_unfinished_games(games: DataFrame) -> DataFrame:
    """Return games that have no result yet."""
    return games.where("home_win IS NULL")


def mask_results_after(games: DataFrame, cutoff_date: Column) -> DataFrame:
    """Set the result columns to null for games after ``cutoff_date``, so that they appear unplayed."""
    return games.withColumns(
        {name: when(col("date") <= cutoff_date, col(name)) for name in RESULT_COLUMNS}
    )


def get_valid_matchups(games: DataFrame) -> DataFrame:
    """Return completed games between two different teams, since only these indicate relative strength."""
    return filter_completed(games).where("home_team <> away_team")


def apply_corrections(games: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert ``corrections`` into ``games`` by ``game_id``."""
    return games.join(corrections, "game_id", "left_anti").unionByName(corrections)


def explode_appearances(games: DataFrame) -> DataFrame:
    """Explode each game into a home row and an away row in a single scan. A tie counts as an away win."""
    return games.selectExpr(
        "*", "explode(array('home', 'away')) AS perspective"
    ).selectExpr(
        "*",
        "if(perspective = 'home', home_team, away_team) AS team",
        "if(perspective = 'home', away_team, home_team) AS opponent",
        "if(perspective = 'home', home_score, away_score) AS goals_for",
        "if(perspective = 'home', away_score, home_score) AS goals_against",
        "if(perspective = 'home', int(home_win), 1 - int(home_win)) AS team_win",
    )


def get_team_results(games: DataFrame, team: str | None = None) -> DataFrame:
    """Return appearances in completed games. The optional team filter is pushed down to the scan."""
    if team is None:
        return explode_appearances(filter_completed(games))
    team_games = games.where((col("home_team") == team) | (col("away_team") == team))
    return explode_appearances(filter_completed(team_games)).where(col("team") == team)


def build_game_log(games: DataFrame, team: str | None = None) -> DataFrame:
    """Return completed games from each team's perspective. If ``team`` is given, filter to it and sort by date."""
    game_log = get_team_results(games, team).select(
        "team", *GAMES.columns, "perspective", "goals_for", "goals_against", "team_win"
    )
    return game_log if team is None else game_log.orderBy(*GAME_ORDER)


def teams(games: DataFrame) -> DataFrame:
    """Return the distinct team codes across completed and unfinished games."""
    return games.selectExpr("explode(array(home_team, away_team)) AS team").distinct()


def get_game_by_id(games: DataFrame, game_id: str) -> DataFrame:
    """Return the game that exactly matches ``game_id``, or an empty DataFrame if there is none."""
    return games.where(col("game_id") == game_id)

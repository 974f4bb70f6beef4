"""Reporting and data quality jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchup_analytics.operators import (
    games,
    history,
    quality,
    season,
    standings,
    team_codes,
)
from matchup_analytics.schemas import STORED_TABLES
from matchup_analytics.sources.inputs import read_input, read_inputs, read_stored_inputs
from matchup_analytics.sources.summaries import read_lines
from matchup_analytics.store.database import run_sql

GAMES_OF_TEAM = """
    SELECT game_id, season, date, home_team, away_team, home_score, away_score,
           int(home_win) AS home_win, went_to_ot, perspective, goals_for, goals_against, team_win
    FROM (SELECT * FROM games WHERE home_win IS NOT NULL AND (home_team = :team OR away_team = :team))
    LATERAL VIEW stack(2,
        'home', home_team, home_score, away_score, int(home_win),
        'away', away_team, away_score, home_score, int(NOT home_win)
    ) AS perspective, team, goals_for, goals_against, team_win
    WHERE team = :team
    ORDER BY date, game_id, perspective
"""


def completed_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """List completed games in date order, with the home win as a 0/1 label."""
    return games.filter_completed(read_input(spark, data_dir, "games")).orderBy(
        "date", "game_id"
    )


def team_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """List team statistics by season and team, with each row's share of high-danger chances."""
    stats = season.with_chance_share(read_input(spark, data_dir, "team_game_stats"))
    return stats.orderBy("season", "team", "game_id").drop("game_id")


def team_game_log(
    spark: SparkSession, data_dir: str, team: str | None = None
) -> DataFrame:
    """List completed games from each team's perspective, one row per team and game."""
    return games.build_game_log(read_input(spark, data_dir, "games"), team)


def parameterized_sql(
    spark: SparkSession, data_dir: str, team: str = "OVK1"
) -> DataFrame:
    """List one team's completed games using a SQL query with a named parameter."""
    return run_sql(
        spark, read_stored_inputs(spark, data_dir), GAMES_OF_TEAM, {"team": team}
    )


def all_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct teams in the games table, in sorted order."""
    return games.teams(read_input(spark, data_dir, "games")).orderBy("team")


def game_lookup(
    spark: SparkSession, data_dir: str, game_id: str = "2025020000019999"
) -> DataFrame:
    """Look up a game by ID."""
    return games.get_game_by_id(read_input(spark, data_dir, "games"), game_id)


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the games, seasons, teams and games with odds in the store."""
    return quality.coverage(
        *read_inputs(spark, data_dir, "games", "team_game_stats", "odds")
    )


def stats_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile season goal totals with the stored games to find rates distorted by incomplete loads."""
    return quality.reconcile_goals(
        *read_inputs(spark, data_dir, "games", "team_game_stats")
    )


def stored_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inconsistent games, duplicate fixtures and team-seasons, and orphaned or post-game odds."""
    return quality.integrity_audit(*read_inputs(spark, data_dir, *STORED_TABLES))


def reconcile_team_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map team code variants to canonical codes, and count the game sides that newly match a statistics row."""
    return team_codes.reconcile_codes(
        *read_inputs(spark, data_dir, "games", "team_game_stats", "team_directory")
    )


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standings for each league and season."""
    return standings.standings(*read_inputs(spark, data_dir, "games", "team_directory"))


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every team's history into winning and losing streaks."""
    return history.streaks(read_input(spark, data_dir, "games"))


def home_advantage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute home win rate, overtime rate and mean goals by league and season, with subtotals."""
    return standings.home_advantage(
        *read_inputs(spark, data_dir, "games", "team_directory")
    )


def strength_of_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's strength of schedule to distinguish teams with equal records."""
    return standings.schedule_strength(read_input(spark, data_dir, "games"))


def situation_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the season summaries into even-strength, power-play and penalty-kill columns."""
    return standings.situation_splits(
        read_lines(read_input(spark, data_dir, "summary_files"))
    )

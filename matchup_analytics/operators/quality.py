"""Data quality checks for the stored tables: coverage, integrity and cross-table reconciliation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, expr, lit, when

from matchup_analytics.operators.games import filter_completed, get_team_results
from matchup_analytics.operators.season import filter_season_totals

# Row-level integrity rules for the games table. Each condition matches a violation.
_GAME_RULES = {
    "same_teams": "home_team = away_team",
    "win_against_score": "home_win <> (home_score > away_score)",
    "win_without_score": "home_win IS NOT NULL AND (home_score IS NULL OR away_score IS NULL)",
}


def coverage(games: DataFrame, stats: DataFrame, odds: DataFrame) -> DataFrame:
    """Return a single row with exact counts of the stored games, seasons, teams and games with odds."""
    table_counts = [
        filter_completed(games).selectExpr(
            "count(*) AS completed_games", "count(DISTINCT season) AS game_seasons"
        ),
        stats.selectExpr(
            "count(*) AS stats_rows",
            "count(DISTINCT season) AS stats_seasons",
            "count(DISTINCT team) AS stats_teams",
        ),
        odds.selectExpr("count(DISTINCT game_id) AS odds_games"),
    ]
    all_counts = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        table_counts,
    )
    return all_counts.agg(*(F.max(name).alias(name) for name in all_counts.columns))


def reconcile_goals(games: DataFrame, stats: DataFrame) -> DataFrame:
    """Reconcile season goal totals against sums over the stored games. Mismatches distort per-game rates."""
    game_totals = (
        get_team_results(games)
        .groupBy("season", "team")
        .agg(
            count("*").alias("games_played"),
            F.sum("goals_for").alias("game_goals_for"),
            F.sum("goals_against").alias("game_goals_against"),
        )
    )
    reported_totals = filter_season_totals(stats).selectExpr(
        "season",
        "team",
        "game_id",
        "goals_for AS stats_goals_for",
        "goals_against AS stats_goals_against",
    )
    status_expr = """CASE
        WHEN game_id IS NULL THEN 'no_stats'
        WHEN games_played = 0 THEN 'no_games'
        WHEN game_goals_for = stats_goals_for AND game_goals_against = stats_goals_against THEN 'match'
        ELSE 'mismatch'
    END AS status"""
    return (
        game_totals.join(reported_totals, ["season", "team"], "full")
        .fillna(0, ["games_played", "game_goals_for", "game_goals_against"])
        .selectExpr("*", status_expr)
        .drop("game_id")
    )


def integrity_audit(
    games: DataFrame, stats: DataFrame, odds: DataFrame, market_odds: DataFrame
) -> DataFrame:
    """Count rows that satisfy the key constraints but would corrupt features, per table, rule and game."""
    violated_rules = array(
        *(when(expr(condition), rule) for rule, condition in _GAME_RULES.items())
    )
    game_violations = games.where(
        " OR ".join(f"({condition})" for condition in _GAME_RULES.values())
    ).select(
        lit("games").alias("table_name"),
        explode(violated_rules).alias("rule"),
        "game_id",
    )
    duplicate_games = _find_duplicates(
        games, ["date", "home_team", "away_team"]
    ).selectExpr("'games' AS table_name", "'same_fixture' AS rule", "game_id")
    duplicate_stats = _find_duplicates(stats, ["season", "team"]).selectExpr(
        "'team_game_stats' AS table_name", "'repeated_team_season' AS rule", "game_id"
    )
    prices = odds.selectExpr("'odds' AS table_name", "game_id", "fetched_at").union(
        market_odds.selectExpr("'market_odds' AS table_name", "game_id", "fetched_at")
    )
    price_checks = prices.join(
        games.select("game_id", "date"), "game_id", "left"
    ).selectExpr(
        "table_name",
        """CASE WHEN date IS NULL THEN 'unknown_game'
                WHEN CAST(fetched_at AS date) > date THEN 'after_game' END AS rule""",
        "game_id",
    )
    return (
        reduce(
            DataFrame.unionByName,
            [game_violations, duplicate_games, duplicate_stats, price_checks],
        )
        .where("rule IS NOT NULL")
        .groupBy("table_name", "rule", "game_id")
        .agg(count("*").alias("bad_rows"))
    )


def _find_duplicates(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return all rows with duplicate ``key_cols``, using group counts to avoid a pairwise self-join."""
    return df.join(
        df.groupBy(*key_cols).count().where("count > 1"), list(key_cols), "left_semi"
    )

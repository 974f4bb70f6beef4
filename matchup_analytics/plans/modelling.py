"""Team rating and predictive modelling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matchup_analytics.models import (
    betting,
    goals,
    profiles,
    projection,
    recalibration,
    walk_forward,
    win_models,
)
from matchup_analytics.operators import components
from matchup_analytics.ratings import elo, strengths
from matchup_analytics.runtime import resolve_output_dir
from matchup_analytics.settings import SEASONS
from matchup_analytics.sources.inputs import read_input, read_inputs
from matchup_analytics.store.table import save_table


def competition_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the matchup graph; ratings are only comparable within a component."""
    return components.find_competition_groups(read_input(spark, data_dir, "games"))


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both teams' pre-game Elo ratings and the expected result for each game."""
    return elo.elo_ratings(read_input(spark, data_dir, "games"))


def paired_win_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's season strength from pairwise win/loss results."""
    return strengths.win_strengths(read_input(spark, data_dir, "games"))


def goal_margin_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate teams in goals per game, adjusted for opponents and home advantage."""
    return strengths.margin_ratings(read_input(spark, data_dir, "games"))


def similar_team_seasons(
    spark: SparkSession, data_dir: str, neighbours: int = 5
) -> DataFrame:
    """Find each team-season's nearest neighbours among other teams' seasons."""
    team_profiles = profiles.build_team_profiles(
        *read_inputs(spark, data_dir, "games", "team_game_stats")
    )
    return profiles.find_similar_seasons(team_profiles, neighbours)


def team_style_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster team-seasons by possession, chance quality and scoring."""
    team_profiles = profiles.build_team_profiles(
        *read_inputs(spark, data_dir, "games", "team_game_stats")
    )
    return profiles.cluster_team_styles(team_profiles, clusters)


def home_win_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline home-win model on the season features, and score the latest seasons."""
    return win_models.score_season_baseline(
        *read_inputs(spark, data_dir, "games", "team_game_stats")
    )


def pregame_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast home wins from pre-game features, with bookmaker probabilities for comparison."""
    return win_models.pregame_forecasts(
        *read_inputs(spark, data_dir, "games", "team_game_stats", "odds")
    )


def forecast_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions for each pre-game forecast, and rank features by overall importance."""
    return win_models.explain_forecasts(
        *read_inputs(spark, data_dir, "games", "team_game_stats")
    )


def score_upcoming_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on all results, save the model, and write forecasts for every game without a result."""
    return win_models.forecast_upcoming(
        read_input(spark, data_dir, "games"), resolve_output_dir(spark, output_dir)
    )


def walk_forward_window_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the rolling form window with walk-forward validation by season."""
    return walk_forward.tune_window(read_input(spark, data_dir, "games"))


def model_edge_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the profitability of the model's forecasts against the best stored lines."""
    return betting.backtest_edge_strategy(
        *read_inputs(spark, data_dir, "games", "odds")
    )


def closing_line_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the closing line value of the backtest's bets against the closing consensus."""
    return betting.closing_line_value(
        *read_inputs(spark, data_dir, "games", "odds", "odds_quotes")
    )


def upcoming_value_bets(
    spark: SparkSession, data_dir: str, as_of: str | None = None
) -> DataFrame:
    """List upcoming games where the backtested model has an edge, with the line and bookmaker."""
    return betting.select_upcoming_bets(
        *read_inputs(spark, data_dir, "games", "odds"), as_of
    )


def season_projection(
    spark: SparkSession, data_dir: str, season: str = SEASONS[-1]
) -> DataFrame:
    """Project the rest of a season to get each team's expected points and probability of finishing first."""
    games, directory = read_inputs(spark, data_dir, "games", "team_directory")
    return projection.project_season(
        games, score_upcoming_games(spark, data_dir), directory, season
    )


def consensus_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate the bookmaker consensus for later seasons using outcomes from earlier seasons."""
    return recalibration.recalibrate(*read_inputs(spark, data_dir, "odds", "games"))


def goal_rate_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast home and away goals for every game, and write each team's attack and defence ratings."""
    games = read_input(spark, data_dir, "games")
    model = goals.fit_goal_model(games)
    save_table(
        model.teams, resolve_output_dir(spark, output_dir), "team_goal_rates", ("team",)
    )
    is_test = col("date") >= goals.FIRST_TEST_DATE
    return model.forecast(games).select(
        "game_id",
        is_test.alias("is_test"),
        "expected_home_goals",
        "expected_away_goals",
    )

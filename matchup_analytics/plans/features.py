"""Jobs that build game features for modelling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchup_analytics.operators import form, history, model_inputs, season
from matchup_analytics.operators.season import AUDITED_FEATURES, SEASON_FEATURES
from matchup_analytics.runtime import resolve_output_dir
from matchup_analytics.settings import FORM_WINDOW
from matchup_analytics.sources.inputs import read_input, read_inputs
from matchup_analytics.store.spec import BySeason
from matchup_analytics.store.table import save_table


def season_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 15 home, away and difference features for each completed game from team season statistics."""
    return season.build_and_audit_features(*_read_games_and_stats(spark, data_dir))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only ``game_id`` and the season features, in model input order, for each completed game."""
    return season.season_features(*_read_games_and_stats(spark, data_dir)).select(
        "game_id", *SEASON_FEATURES
    )


def feature_null_audit(
    spark: SparkSession, data_dir: str, features: Sequence[str] = AUDITED_FEATURES
) -> DataFrame:
    """Report which season features have missing values, and how many."""
    return season.null_audit(
        season.season_features(*_read_games_and_stats(spark, data_dir)), features
    )


def per_game_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute team game counts and goals for and against per game for each statistics row."""
    return season.team_metrics(*_read_games_and_stats(spark, data_dir)).select(
        "game_id",
        "team",
        "season",
        "home_games",
        "away_games",
        "games_played",
        "gf_per_game",
        "ga_per_game",
    )


def prior_season_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each game's teams on prior-season statistics, avoiding look-ahead bias."""
    return season.prior_season_features(*_read_games_and_stats(spark, data_dir))


def rolling_form(
    spark: SparkSession,
    data_dir: str,
    window: int = FORM_WINDOW,
    team: str | None = None,
) -> DataFrame:
    """Compute each team's pre-game win rate and goals over a rolling window of its previous games."""
    return form.rolling_form(read_input(spark, data_dir, "games"), window, team)


def rolling_matchup_features(
    spark: SparkSession, data_dir: str, window: int = FORM_WINDOW
) -> DataFrame:
    """Build home and away rolling form features for each completed game."""
    return form.matchup_form(read_input(spark, data_dir, "games"), window)


def rolling_form_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute form over short, medium and long windows, overall and by side, for feature comparison."""
    return form.compute_form_variants(read_input(spark, data_dir, "games"))


def upcoming_game_form(
    spark: SparkSession, data_dir: str, window: int = FORM_WINDOW
) -> DataFrame:
    """Build form features for games without a result, matching those used in training."""
    return form.compute_upcoming_form(read_input(spark, data_dir, "games"), window)


def season_to_date_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's season-to-date record before each game."""
    return history.season_to_date(read_input(spark, data_dir, "games"))


def decayed_form(
    spark: SparkSession, data_dir: str, half_life: float = history.HALF_LIFE_DAYS
) -> DataFrame:
    """Compute each team's exponentially weighted form over its full history, with ``half_life`` in days."""
    return history.decayed_form(read_input(spark, data_dir, "games"), half_life)


def rest_and_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's rest and schedule congestion before every game, played or scheduled."""
    return history.rest_and_congestion(read_input(spark, data_dir, "games"))


def head_to_head_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the two teams' prior head-to-head results for each game."""
    return history.head_to_head(read_input(spark, data_dir, "games"))


def game_model_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per completed game with season strength, form, consensus and market prices."""
    tables = read_inputs(
        spark, data_dir, "games", "team_game_stats", "odds", "market_odds"
    )
    features = model_inputs.game_model_inputs(*tables)
    return save_table(
        features,
        resolve_output_dir(spark, output_dir),
        "game_model_inputs",
        ("game_id",),
        BySeason(),
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the season features with ``home_win`` and each other to find predictive and redundant features."""
    games, stats = _read_games_and_stats(spark, data_dir)
    features = season.season_features(games, season.filter_season_totals(stats))
    return model_inputs.correlations(features, (*SEASON_FEATURES, "home_win"))


def _read_games_and_stats(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_inputs(spark, data_dir, "games", "team_game_stats")

"""Team season statistics and the matchup features derived from them."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from matchup_analytics.functions.numbers import nan_to_null, safe_divide, share
from matchup_analytics.operators.games import filter_completed, get_team_results
from matchup_analytics.operators.matchups import (
    attach_sides,
    diff_columns,
    side_columns,
    with_diffs,
)
from matchup_analytics.runtime import checkpoint
from matchup_analytics.schemas import GAMES

log = logging.getLogger(__name__)

# Shares of shot attempts, expected goals and high-danger chances, and goals for and against per game.
METRICS = ("cf_pct", "xgf_pct", "hdcf_pct", "gf_per_game", "ga_per_game")

# The 15 season features, in model input order.
SEASON_FEATURES = (*side_columns(METRICS), *diff_columns(METRICS))

AUDITED_FEATURES = tuple(
    name for name in SEASON_FEATURES if name not in ("home_cf_pct", "home_xgf_pct")
)


def with_chance_share(stats: DataFrame) -> DataFrame:
    """Replace NaN statistics with null and add ``hdcf_pct``, the team's share of high-danger chances."""
    cleaned = stats.withColumns(
        {name: nan_to_null(name) for name in ("cf_pct", "xgf_pct", "hdcf", "hdca")}
    )
    return cleaned.withColumn("hdcf_pct", share(col("hdcf"), col("hdca")))


def filter_season_totals(stats: DataFrame) -> DataFrame:
    """Keep only season-total rows. Unlike single-game rows, these are unique per team and season."""
    return stats.where("game_id = concat(season, '_', team)")


def game_counts(games: DataFrame) -> DataFrame:
    """Count completed home, away and total games per season and team, in one scan and one shuffle."""
    return (
        get_team_results(games)
        .groupBy("season", "team")
        .agg(
            expr("count_if(perspective = 'home') AS home_games"),
            expr("count_if(perspective = 'away') AS away_games"),
            F.count("*").alias("games_played"),
        )
    )


def team_metrics(games: DataFrame, stats: DataFrame) -> DataFrame:
    """Return each statistics row with its team's game counts and all five metrics.

    Per-game rates divide season totals by the number of stored games, so an incomplete load inflates them.
    """
    rates = {
        "gf_per_game": safe_divide("goals_for", "games_played"),
        "ga_per_game": safe_divide("goals_against", "games_played"),
    }
    return (
        with_chance_share(stats)
        .join(game_counts(games), ["season", "team"], "left")
        .withColumns(rates)
    )


def season_features(games: DataFrame, stats: DataFrame) -> DataFrame:
    """Join both teams' season metrics to each completed game and add their differences.

    The metrics cover the whole season, so they introduce look-ahead bias. Multiple statistics rows for a
    team and season fan out the join; pass ``filter_season_totals(stats)`` to get one row per game.
    """
    return _build_matchup_features(games, team_metrics(games, stats))


def prior_season() -> Column:
    """Return the season before each row's ``season``, or null if ``season`` is not exactly eight digits."""
    season = col("season")
    return when(
        season.rlike(r"\A[0-9]{8}\z"), (season.try_cast("int") - 10001).cast("string")
    )


def prior_season_features(games: DataFrame, stats: DataFrame) -> DataFrame:
    """Compute the differences between the teams' prior-season metrics for each game, completed or not."""
    metrics = team_metrics(games, filter_season_totals(stats)).withColumnRenamed(
        "season", "prior_season"
    )
    matchups = attach_sides(
        games.withColumn("prior_season", prior_season()),
        metrics,
        ["prior_season"],
        METRICS,
    )
    return with_diffs(matchups, METRICS).select(
        "game_id", "season", "prior_season", *diff_columns(METRICS)
    )


def null_audit(
    features: DataFrame, feature_cols: Sequence[str] = AUDITED_FEATURES
) -> DataFrame:
    """Count null or NaN values per feature, omitting features that have none."""
    null_counts = features.agg(
        *(_null_count(name).alias(name) for name in feature_cols)
    )
    return null_counts.unpivot([], list(feature_cols), "feature", "null_count").where(
        "null_count > 0"
    )


def build_and_audit_features(games: DataFrame, stats: DataFrame) -> DataFrame:
    """Build the season features and log their row count and missing value counts.

    The audit and the result reuse the checkpointed team metrics. The wide feature rows are never persisted.
    """
    features = _build_matchup_features(
        games, checkpoint(team_metrics(games, stats).select("season", "team", *METRICS))
    )
    row_count, *null_counts = features.agg(
        F.count("*"), *map(_null_count, SEASON_FEATURES)
    ).first()
    log.info("Built %d rows of season features", row_count)
    if missing := {
        name: count for name, count in zip(SEASON_FEATURES, null_counts) if count
    }:
        log.warning("Season features with missing values: %s", missing)
    return features


def _build_matchup_features(games: DataFrame, metrics: DataFrame) -> DataFrame:
    matchups = attach_sides(filter_completed(games), metrics, ["season"], METRICS)
    return with_diffs(matchups, METRICS).select(*GAMES.columns, *SEASON_FEATURES)


def _null_count(name: str) -> Column:
    return expr(f"count_if({name} IS NULL OR isnan({name}))")

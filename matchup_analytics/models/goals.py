"""Expected goals model based on each team's attack and defence ratings.

A team's expected goals are the home or away mean, times its attack rating, times its opponent's defence rating.
A rating of 1 is average, and a lower defence rating is better. This is Maher's Poisson model (1982), with time
decay as in Dixon and Coles (1997) and a prior of a few pseudo-games that shrinks every team toward the average.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, greatest, lit, when

from matchup_analytics.operators.games import explode_appearances
from matchup_analytics.operators.matchups import attach_sides, side_columns
from matchup_analytics.runtime import checkpoint

FIRST_TEST_DATE = dt.date(2026, 1, 1)

HALF_LIFE_DAYS = 365
PRIOR_GAMES = 10
OPPONENT_ADJUSTMENTS = 2

_RATES = ("attack", "defence")

# Keeps forecasts positive when the training data contains no goals.
_MIN_GOALS = 1e-3


@dataclass(frozen=True)
class GoalModel:
    """Mean home and away goals (their ratio is the home advantage) and per-team ``attack`` and ``defence`` ratings."""

    home_goals: float
    away_goals: float
    teams: DataFrame

    def forecast(self, games: DataFrame) -> DataFrame:
        """Add expected home and away goals. Teams not seen in training default to average ratings."""
        rated_games = attach_sides(games, self.teams, [], _RATES).fillna(
            1.0, side_columns(_RATES)
        )
        return rated_games.select(
            *games.columns,
            (expr("home_attack * away_defence") * self.home_goals).alias(
                "expected_home_goals"
            ),
            (expr("away_attack * home_defence") * self.away_goals).alias(
                "expected_away_goals"
            ),
        )


def fit_goal_model(
    games: DataFrame,
    cutoff_date: dt.date = FIRST_TEST_DATE,
    half_life_days: float = HALF_LIFE_DAYS,
    prior_games: float = PRIOR_GAMES,
) -> GoalModel:
    """Fit the model on games before ``cutoff_date`` that have both scores."""
    training = games.where(col("date") < cutoff_date).dropna(
        subset=["home_score", "away_score"]
    )
    weight = F.pow(0.5, datediff(lit(cutoff_date), "date") / half_life_days)
    pairings = checkpoint(
        explode_appearances(training)
        .groupBy("team", "opponent", "perspective")
        .agg(
            F.sum(weight).alias("games"),
            F.sum(weight * greatest("goals_for", lit(0))).alias("scored"),
            F.sum(weight * greatest("goals_against", lit(0))).alias("conceded"),
        )
    )
    means = dict(
        pairings.groupBy("perspective")
        .agg(expr("try_divide(sum(scored), sum(games))"))
        .collect()
    )
    home_goals, away_goals = (
        max(means.get(side) or 0.0, _MIN_GOALS) for side in ("home", "away")
    )
    prior_goals = prior_games * (home_goals + away_goals) / 2

    def estimate_rate(
        goals_col: str, home_mean: float, away_mean: float, opponent_rate_col: str
    ) -> Column:
        venue_mean = when(col("perspective") == "home", home_mean).otherwise(away_mean)
        expected = F.sum(col("games") * venue_mean * col(opponent_rate_col))
        return (F.sum(goals_col) + prior_goals) / (expected + prior_goals)

    rates = (
        estimate_rate("scored", home_goals, away_goals, "defence").alias("attack"),
        estimate_rate("conceded", away_goals, home_goals, "attack").alias("defence"),
    )
    teams = (
        pairings.withColumns(dict.fromkeys(_RATES, lit(1.0)))
        .groupBy("team")
        .agg(*rates)
    )
    for _ in range(OPPONENT_ADJUSTMENTS):
        teams = (
            pairings.join(teams.withColumnRenamed("team", "opponent"), "opponent")
            .groupBy("team")
            .agg(*rates)
        )
    return GoalModel(home_goals, away_goals, checkpoint(teams))

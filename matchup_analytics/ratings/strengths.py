"""Per-season team strength ratings based on wins and goal margins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from matchup_analytics.operators.games import explode_appearances, get_valid_matchups
from matchup_analytics.ratings.solver import PAIRINGS_PER_TASK, solve
from matchup_analytics.runtime import checkpoint


def win_strengths(
    games: DataFrame, pairings_per_task: int = PAIRINGS_PER_TASK
) -> DataFrame:
    """Compute Bradley-Terry strengths per season, where the odds of winning are the ratio of the teams' strengths.

    A prior of one win and one loss against strength 1 keeps estimates finite for unbeaten and winless teams.
    """
    pairings, totals = _aggregate_outcomes(
        get_valid_matchups(games), net_wins="2 * team_win - 1"
    )
    ratings = solve(
        pairings, ["net_wins"], saturating=True, pairings_per_task=pairings_per_task
    )
    # Expected wins minus losses per game are tanh of half the difference in log strength.
    return totals.join(ratings, ["season", "team"]).selectExpr(
        "season",
        "team",
        "games_played",
        "(games_played + net_wins) DIV 2 AS wins",
        "exp(2 * net_wins_rating) AS strength",
    )


def margin_ratings(
    games: DataFrame, pairings_per_task: int = PAIRINGS_PER_TASK
) -> DataFrame:
    """Compute ridge regression ratings in goals per game, with one home advantage term per season.

    Only home advantage couples a season's connected components. Ratings are linear in it, so each component
    is solved independently, once for margins and once for venues, and home advantage is derived from season totals.
    """
    pairings, totals = _aggregate_outcomes(
        get_valid_matchups(games).dropna(subset=["home_score", "away_score"]),
        margin="bigint(goals_for) - goals_against",
        venue="if(perspective = 'home', 1, -1)",
        home_margin="bigint(home_score) - away_score",
    )
    ratings = solve(
        pairings,
        ["margin", "venue"],
        saturating=False,
        pairings_per_task=pairings_per_task,
    )
    team_ratings = checkpoint(totals.join(ratings, ["season", "team"]))
    home_advantage = team_ratings.groupBy("season").agg(
        F.expr("""sum(home_margin / 2 - venue * margin_rating)
               / sum(games_played / 2 - venue * venue_rating) AS home_edge""")
    )
    return team_ratings.join(home_advantage, "season").selectExpr(
        "season",
        "team",
        "games_played",
        "margin_rating - home_edge * venue_rating AS rating",
        "home_edge",
    )


def _aggregate_outcomes(
    games: DataFrame, **outcomes: str
) -> tuple[DataFrame, DataFrame]:
    """Sum the outcome expressions per season, returning totals by team pair and by team."""
    appearances = explode_appearances(games)
    sum_exprs = [F.expr(f"sum({expr}) AS {name}") for name, expr in outcomes.items()]
    pairings = appearances.where("team < opponent").groupBy(
        "season", "team", "opponent"
    )
    totals = appearances.groupBy("season", "team").agg(
        count("*").alias("games_played"), *sum_exprs
    )
    return checkpoint(pairings.agg(count("*").alias("meetings"), *sum_exprs)), totals

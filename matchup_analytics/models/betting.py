"""Select bets from model forecasts, both for backtesting and for upcoming games."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    when,
)

from matchup_analytics.functions.prices import gain
from matchup_analytics.models.logistic import TrainingSet, fit, score_by_key
from matchup_analytics.models.walk_forward import fit_per_season
from matchup_analytics.models.win_models import RESULT_FEATURES, result_features, score
from matchup_analytics.operators.games import filter_completed, mask_results_after
from matchup_analytics.operators.odds import best_prices, filter_prices_by_game_date
from matchup_analytics.operators.quotes import closing_consensus
from matchup_analytics.runtime import checkpoint, spread

log = logging.getLogger(__name__)

FIRST_BETTING_SEASON = "20222023"


def with_best_bet(rows: DataFrame) -> DataFrame:
    """Add ``edge``, the better side's expected profit per unit staked, given ``model_prob`` and the best lines.

    ``bet_side`` is that side (home on a tie), or ``none`` if the edge is not positive.
    """
    home_edge, away_edge = _edges(col("model_prob"))
    edge = greatest(home_edge, away_edge)
    side = (
        when(edge <= 0, "none").when(home_edge >= away_edge, "home").otherwise("away")
    )
    return rows.withColumns({"edge": edge, "bet_side": side})


def backtest_edge_strategy(
    games: DataFrame, odds: DataFrame, first_season: str = FIRST_BETTING_SEASON
) -> DataFrame:
    """Backtest a one-unit stake on every positive edge at the best line, using models trained on prior seasons.

    Seasons with no training data default to a win probability of 0.5.
    """
    features_df = checkpoint(
        result_features(filter_completed(games)).select(
            "game_id", "season", "home_win", *RESULT_FEATURES
        )
    )
    models = {
        (training_set.before_season,): model
        for training_set, model in fit_per_season(
            features_df, [RESULT_FEATURES], first_season
        ).items()
    }
    best_lines = _get_best_lines(odds, games.where(col("season") >= first_season))
    side = col("bet_side")
    home_won = col("home_win") == 1
    profit = (
        when(side == "none", 0.0)
        .when((side == "home") & home_won, gain("best_home_ml"))
        .when((side == "away") & ~home_won, gain("best_away_ml"))
        .otherwise(-1.0)
    )
    bets = checkpoint(
        score_by_key(features_df, ["season"], RESULT_FEATURES, models)
        .withColumn("model_prob", coalesce("home_win_prob", lit(0.5)))
        .join(best_lines, "game_id")
        .transform(with_best_bet)
        .withColumns({"home_win": home_won, "profit": profit})
        .select(
            "game_id",
            "season",
            "home_win",
            "best_home_ml",
            "best_away_ml",
            "model_prob",
            "bet_side",
            "profit",
        )
    )
    totals = bets.groupBy("season").agg(count_if(side != "none"), F.sum("profit"))
    for season, n_bets, total_profit in sorted(totals.collect()):
        log.info("Season %s: %d bets, profit %.2f", season, n_bets, total_profit)
    return bets


def closing_line_value(
    games: DataFrame, odds: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Return backtested games that have a closing consensus, with each bet's expected profit under that consensus."""
    closing_df = closing_consensus(quotes, games).selectExpr(
        "game_id", "mean_home_prob AS closing_home_prob"
    )
    home_value, away_value = _edges(col("closing_home_prob"))
    side = col("bet_side")
    clv_df = checkpoint(
        backtest_edge_strategy(games, odds)
        .drop("home_win", "profit")
        .join(closing_df, "game_id")
        .withColumn(
            "closing_value",
            when(side == "home", home_value).when(side == "away", away_value),
        )
        .withColumn("beat_close", F.round("closing_value", 9) > 0)
    )
    totals = clv_df.groupBy("season").agg(
        count("beat_close"), avg("closing_value"), expr("avg(int(beat_close))")
    )
    for row in sorted(totals.collect()):
        log.info(
            "Season %s: %d bets, mean closing value %s, share that beat the close %s",
            *row,
        )
    return clv_df


def select_upcoming_bets(
    games: DataFrame, odds: DataFrame, as_of: str | None = None
) -> DataFrame:
    """Train on games up to ``as_of`` and return the bets the backtested strategy would place on later games.

    ``as_of`` is an ISO date string and defaults to the date of the latest result. If an earlier date is given, results
    and lines after it are excluded.
    """
    if as_of is None:
        (as_of,) = filter_completed(games).selectExpr("string(max(date))").first()
    else:
        odds = odds.where(col("fetched_at").cast("date") <= lit(as_of).cast("date"))
    as_of_date = lit(as_of).cast("date")
    masked_games = mask_results_after(games, as_of_date)
    is_upcoming = col("date") > as_of_date
    game_columns = ("game_id", "date", "home_team", "away_team")
    features_df = checkpoint(
        result_features(masked_games).select(
            *game_columns, "season", "home_win", *RESULT_FEATURES
        )
    )
    return (
        score(
            features_df.where(is_upcoming),
            fit(filter_completed(features_df), TrainingSet(RESULT_FEATURES)),
        )
        .withColumnRenamed("home_win_prob", "model_prob")
        .join(_get_best_lines(odds, games.where(is_upcoming)), "game_id")
        .transform(with_best_bet)
        .where("bet_side <> 'none'")
        .selectExpr(
            *game_columns,
            "model_prob",
            "bet_side",
            "if(bet_side = 'home', home_bookmaker, away_bookmaker) AS bookmaker",
            "if(bet_side = 'home', best_home_ml, best_away_ml) AS line",
            "edge",
        )
    )


def _get_best_lines(odds: DataFrame, games: DataFrame) -> DataFrame:
    """Return the best prices available by each game's date."""
    # Force a sort-merge join: games compress so well that Spark would otherwise broadcast millions of rows.
    return best_prices(
        filter_prices_by_game_date(
            spread(odds, ["game_id"], odds.count() + games.count()), games.hint("merge")
        )
    )


def _edges(home_prob: Column) -> tuple[Column, Column]:
    """Return the expected profit per unit staked on the home and away sides at their best lines."""
    return (
        home_prob * (1 + gain("best_home_ml")) - 1,
        (1 - home_prob) * (1 + gain("best_away_ml")) - 1,
    )

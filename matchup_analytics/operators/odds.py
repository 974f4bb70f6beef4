"""Consensus prices, best lines and accuracy metrics for stored bookmaker and prediction market odds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    floor,
    least,
    lit,
    when,
    zeroifnull,
)

from matchup_analytics.functions.numbers import nan_to_null, share, squared_error
from matchup_analytics.functions.prices import (
    gain,
    implied_probability,
    is_probability,
    is_valid_line,
)
from matchup_analytics.operators.games import SIDES, filter_completed

CALIBRATION_BINS = 10

# Prevents floating-point error from pushing a probability on a bin edge into the lower bin.
BIN_EDGE_EPSILON = 1e-9


def consensus(odds: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the bookmakers' mean implied probabilities per game (margin included), plus any ``extra_aggs``.

    Each bookmaker has one stored row per game, so a row count avoids the second shuffle of a distinct count.
    """
    mean_aggs = [
        avg(nan_to_null(name)).alias(name)
        for name in ("home_implied_prob", "away_implied_prob")
    ]
    return odds.groupBy("game_id").agg(
        *mean_aggs, count("*").alias("num_bookmakers"), *extra_aggs
    )


def fair_consensus(odds: DataFrame) -> DataFrame:
    """Compute the margin-free home ``consensus_prob`` per game; null unless both sides have a positive consensus."""
    home_prob = col("home_implied_prob")
    away_prob = col("away_implied_prob")
    fair_prob = when((home_prob > 0) & (away_prob > 0), share(home_prob, away_prob))
    return consensus(odds).select(
        "game_id", fair_prob.alias("consensus_prob"), "num_bookmakers"
    )


def market_consensus(market_odds: DataFrame) -> DataFrame:
    """Average the prediction markets' home prices per game, excluding invalid probabilities."""
    return (
        market_odds.where(is_probability("home_prob"))
        .groupBy("game_id")
        .agg(
            avg("home_prob").alias("market_home_prob"), count("*").alias("num_markets")
        )
    )


def best_prices(odds: DataFrame) -> DataFrame:
    """Return the best line and its bookmaker for each side of a game, and flag arbitrage opportunities."""
    best_offer_aggs = []
    for side in SIDES:
        offer = expr(
            f"struct(-bigint({side}_ml) AS rank, bookmaker, {side}_ml AS line)"
        )
        best_offer_aggs.append(
            F.min(when(is_valid_line(f"{side}_ml"), offer)).alias(side)
        )
    return (
        odds.groupBy("game_id")
        .agg(*best_offer_aggs)
        .where("home IS NOT NULL AND away IS NOT NULL")
        .selectExpr(
            "game_id",
            "home.line AS best_home_ml",
            "home.bookmaker AS home_bookmaker",
            "away.line AS best_away_ml",
            "away.bookmaker AS away_bookmaker",
        )
        .withColumn(
            "combined_prob",
            implied_probability("best_home_ml") + implied_probability("best_away_ml"),
        )
        .withColumn("is_arbitrage", F.round("combined_prob", 12) < 1)
    )


def market_gaps(market_odds: DataFrame, odds: DataFrame) -> DataFrame:
    """Compare each stored market price with the bookmaker consensus, after removing the margin from both."""
    has_valid_prices = is_probability("home_prob") & is_probability("away_prob")
    return (
        market_odds.join(fair_consensus(odds), "game_id", "left")
        .select(
            "game_id",
            "source",
            when(has_valid_prices, share(col("home_prob"), col("away_prob"))).alias(
                "market_prob"
            ),
            "consensus_prob",
            zeroifnull("num_bookmakers").alias("num_bookmakers"),
        )
        .selectExpr("*", "market_prob - consensus_prob AS gap")
    )


def filter_prices_by_game_date(prices: DataFrame, games: DataFrame) -> DataFrame:
    """Keep prices for ``games`` fetched on or before the game date, adding ``season``, ``date`` and ``home_win``."""
    outcomes = games.select("game_id", "season", "date", "home_win")
    return prices.join(outcomes, "game_id").where("CAST(fetched_at AS date) <= date")


def forecaster_accuracy(
    odds: DataFrame, market_odds: DataFrame, games: DataFrame
) -> DataFrame:
    """Compute the Brier score and log loss per season for each bookmaker and prediction market."""
    bookmaker_forecasts = odds.selectExpr(
        "'bookmaker' AS kind",
        "bookmaker AS forecaster",
        "game_id",
        "home_implied_prob AS home_prob",
        "away_implied_prob AS away_prob",
        "fetched_at",
    )
    market_forecasts = market_odds.withColumnRenamed("source", "forecaster").withColumn(
        "kind", lit("market")
    )
    forecasts = bookmaker_forecasts.unionByName(market_forecasts).where(
        "home_prob > 0 AND home_prob < 1 AND away_prob > 0 AND away_prob < 1"
    )
    brier_score = squared_error(
        share(col("home_prob"), col("away_prob")), col("home_win")
    )
    return (
        filter_prices_by_game_date(forecasts, filter_completed(games))
        .groupBy("kind", "forecaster", "season")
        .agg(
            count("*").alias("games"),
            avg(brier_score).alias("brier"),
            expr(
                "avg(-ln(if(home_win = 1, home_prob, away_prob) / (home_prob + away_prob))) AS log_loss"
            ),
        )
    )


def calibration(
    odds: DataFrame, games: DataFrame, num_bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compute the observed home win rate per season and consensus probability bin."""
    bin_index = least(
        floor(col("consensus_prob") * num_bins + BIN_EDGE_EPSILON), lit(num_bins - 1)
    )
    return (
        filter_completed(games)
        .join(fair_consensus(odds).where("consensus_prob IS NOT NULL"), "game_id")
        .groupBy("season", bin_index.cast("int").alias("bin"))
        .agg(
            count("*").alias("games"),
            F.sum("home_win").alias("home_wins"),
            avg("consensus_prob").alias("mean_prob"),
            avg("home_win").alias("home_win_rate"),
        )
    )


def flat_stake_returns(odds: DataFrame, games: DataFrame) -> DataFrame:
    """Backtest a one-unit stake on every home side, away side, favourite or underdog, per season and bookmaker."""
    home_won = col("home_win") == 1
    payouts = {
        "home": when(home_won, 1 + gain("home_ml")).otherwise(0.0),
        "away": when(home_won, 0.0).otherwise(1 + gain("away_ml")),
    }
    strategies_expr = """stack(4,
        'home', home,
        'away', away,
        'favourite', CASE WHEN home_ml < away_ml THEN home WHEN home_ml > away_ml THEN away END,
        'underdog', CASE WHEN home_ml < away_ml THEN away WHEN home_ml > away_ml THEN home END
    ) AS (strategy, payout)"""
    return (
        filter_prices_by_game_date(
            odds.where(is_valid_line("home_ml") & is_valid_line("away_ml")),
            filter_completed(games),
        )
        .withColumns(payouts)
        .selectExpr("season", "bookmaker", strategies_expr)
        .where("payout IS NOT NULL")
        .groupBy("season", "bookmaker", "strategy")
        .agg(
            count("*").alias("bets"),
            expr("count_if(payout > 0) AS wins"),
            F.sum("payout").alias("paid_back"),
            avg("payout").alias("return_rate"),
        )
    )

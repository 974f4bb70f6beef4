"""Jobs that analyse bookmaker odds and prediction-market prices."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from matchup_analytics.operators import feed_profile, odds, quotes
from matchup_analytics.runtime import resolve_output_dir
from matchup_analytics.sources.inputs import read_input, read_inputs
from matchup_analytics.store.spec import ByPeriod
from matchup_analytics.store.table import save_table

log = logging.getLogger(__name__)


def consensus_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the bookmakers' implied win probabilities for each game."""
    stored_odds = read_input(spark, data_dir, "odds")
    if stored_odds.isEmpty():
        log.warning("The odds table is empty, so there is no consensus")
    return odds.consensus(stored_odds)


def best_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best stored home and away moneylines for each game and flag arbitrage opportunities."""
    return odds.best_prices(read_input(spark, data_dir, "odds"))


def market_vs_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored prediction-market probabilities with the bookmaker consensus."""
    return odds.market_gaps(*read_inputs(spark, data_dir, "market_odds", "odds"))


def forecaster_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Brier score and log loss per season for each bookmaker and prediction market."""
    return odds.forecaster_accuracy(
        *read_inputs(spark, data_dir, "odds", "market_odds", "games")
    )


def consensus_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare consensus probabilities with observed home win rates by season and probability bin."""
    return odds.calibration(*read_inputs(spark, data_dir, "odds", "games"))


def flat_stake_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the returns of four naive flat-stake strategies as a baseline for betting models."""
    return odds.flat_stake_returns(*read_inputs(spark, data_dir, "odds", "games"))


def implied_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the feed's moneylines to implied probabilities, with and without the bookmaker's margin."""
    return quotes.quote_probabilities(read_input(spark, data_dir, "odds_quotes"))


def closing_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the bookmakers' closing quotes into a margin-free probability per game."""
    return quotes.closing_consensus(
        *read_inputs(spark, data_dir, "odds_quotes", "games")
    )


def line_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise line movement per game and bookmaker."""
    return quotes.line_movement(read_input(spark, data_dir, "odds_quotes"))


def line_price_periods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Collapse consecutive quotes with unchanged lines into validity intervals and write the history table."""
    periods = quotes.price_periods(read_input(spark, data_dir, "odds_quotes"))
    key = (*quotes.SERIES, "period_no")
    partitioning = ByPeriod("valid_from", "month")
    return save_table(
        periods,
        resolve_output_dir(spark, output_dir),
        "line_price_periods",
        key,
        partitioning,
    )


def market_asof_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each prediction-market tick to the bookmaker consensus as of the tick's timestamp."""
    return quotes.consensus_at_ticks(
        *read_inputs(spark, data_dir, "market_quotes", "odds_quotes")
    )


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct game and quote counts per bookmaker."""
    return feed_profile.feed_coverage(read_input(spark, data_dir, "odds_quotes"))


def approx_bookmaker_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each bookmaker's margin and delivery latency."""
    return feed_profile.bookmaker_quantiles(read_input(spark, data_dir, "odds_quotes"))


def approx_hot_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games that account for a disproportionate share of each week's quotes."""
    return feed_profile.find_hot_games(read_input(spark, data_dir, "odds_quotes"))

"""Merge polled price feeds into tables that store the latest price per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from matchup_analytics.functions.prices import is_probability
from matchup_analytics.ingest.rejections import report_rejected
from matchup_analytics.operators.quotes import (
    QUOTE_ORDER,
    filter_keyed_quotes,
    with_implied_probabilities,
)
from matchup_analytics.operators.sequences import get_latest_per_key
from matchup_analytics.schemas import MARKET_ODDS, ODDS
from matchup_analytics.store.table import Table


def get_latest_odds(quotes: DataFrame) -> DataFrame:
    """Return the latest quote per game and bookmaker in the odds table schema. Supports streaming input."""
    latest_df = get_latest_per_key(
        filter_keyed_quotes(quotes).drop("received_at"), ODDS.key, QUOTE_ORDER
    )
    return with_implied_probabilities(latest_df).select(*ODDS.columns)


def merge_quotes(table: Table, quotes: DataFrame) -> None:
    """Upsert the latest bookmaker quotes into an odds table."""
    report_rejected(
        quotes, ODDS.lacks_required(), "quote_id", "quotes without a game or bookmaker"
    )
    _upsert_unless_older(table, get_latest_odds(quotes))


def merge_ticks(table: Table, ticks: DataFrame) -> None:
    """Upsert the latest valid ticks into a market odds table. Prices must be null or in [0, 1]."""
    has_invalid_price = (
        ~is_probability("home_prob") | ~is_probability("away_prob")
    ).eqNullSafe(True)
    is_rejected = MARKET_ODDS.lacks_required() | has_invalid_price
    report_rejected(
        ticks,
        is_rejected,
        "tick_id",
        "ticks without a key or with a price outside 0 to 1",
    )
    valid_df = ticks.where(~is_rejected).drop("received_at")
    _upsert_unless_older(
        table, get_latest_per_key(valid_df, MARKET_ODDS.key, ["fetched_at", "tick_id"])
    )


def _upsert_unless_older(table: Table, updates_df: DataFrame) -> None:
    table.upsert(updates_df, unless=expr("stored.fetched_at > fetched_at"))

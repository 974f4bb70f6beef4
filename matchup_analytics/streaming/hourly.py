"""Hourly streaming aggregates of the price feeds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, max_by, min_by, struct

from matchup_analytics.functions.prices import fair_home_probability
from matchup_analytics.functions.times import floor_time
from matchup_analytics.operators.quotes import filter_valid_quotes, filter_valid_ticks
from matchup_analytics.settings import STREAM_PERIOD
from matchup_analytics.store.spec import ByPeriod
from matchup_analytics.store.table import Table
from matchup_analytics.streaming.feed_log import FeedLog
from matchup_analytics.streaming.runner import process_available_batches

_CANDLE_KEY = ("game_id", "source", "hour_start")
_GAME_HOUR_KEY = ("game_id", "hour_start")


def maintain_candles(ticks: DataFrame, root: str) -> DataFrame:
    """Maintain a table of open, high, low and close (OHLC) candles per market, game and clock hour."""
    prices = filter_valid_ticks(ticks).select(
        "tick_id", "game_id", "source", "fetched_at", "home_prob"
    )
    return _maintain_hourly_aggregate(
        prices, ("tick_id",), root, "market_candles", _CANDLE_KEY, _aggregate_candles
    )


def maintain_book_market_gap(
    quotes: DataFrame, ticks: DataFrame, root: str
) -> DataFrame:
    """Maintain a table of the market-bookmaker probability gap for each hour in which both priced a game.

    The two streams are unioned and aggregated by game and hour. A stream-stream join would pair every quote
    with every tick in that hour and, without a watermark, could never evict state for either side.
    """
    books = filter_valid_quotes(quotes).select(
        col("quote_id").alias("row_id"),
        lit("book").alias("feed"),
        "game_id",
        "fetched_at",
        fair_home_probability().alias("book_prob"),
    )
    markets = filter_valid_ticks(ticks).selectExpr(
        "tick_id AS row_id",
        "'market' AS feed",
        "game_id",
        "fetched_at",
        "home_prob AS market_prob",
    )
    prices = books.unionByName(markets, allowMissingColumns=True)
    return _maintain_hourly_aggregate(
        prices,
        ("row_id", "feed"),
        root,
        "book_market_gap",
        _GAME_HOUR_KEY,
        _aggregate_book_market_gaps,
    )


def _maintain_hourly_aggregate(
    prices: DataFrame,
    row_key: tuple[str, ...],
    root: str,
    name: str,
    group_key: tuple[str, ...],
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    prices = prices.withColumn("hour_start", floor_time("fetched_at"))
    feed_log = FeedLog(prices, root, f"{name}_log", row_key, "hour_start")
    table = Table.for_rows(
        aggregate(feed_log.table.read()),
        root,
        name,
        group_key,
        ByPeriod("hour_start", STREAM_PERIOD),
    )

    def process_batch(batch_df: DataFrame) -> None:
        table.replace(
            batch_df.select(*group_key).distinct(),
            aggregate(feed_log.complete_groups(batch_df, group_key)),
        )

    process_available_batches(prices, table, process_batch)
    return table.read()


def _aggregate_candles(ticks: DataFrame) -> DataFrame:
    sort_key = struct("fetched_at", "tick_id")
    return ticks.groupBy(*_CANDLE_KEY).agg(
        min_by("home_prob", sort_key).alias("open_prob"),
        F.max("home_prob").alias("high_prob"),
        F.min("home_prob").alias("low_prob"),
        max_by("home_prob", sort_key).alias("close_prob"),
        count("*").alias("ticks"),
    )


def _aggregate_book_market_gaps(prices: DataFrame) -> DataFrame:
    return (
        prices.groupBy(*_GAME_HOUR_KEY)
        .agg(
            count("book_prob").alias("quotes"),
            count("market_prob").alias("ticks"),
            avg("book_prob").alias("book_prob"),
            avg("market_prob").alias("market_prob"),
        )
        .where("quotes > 0 AND ticks > 0")
        .selectExpr("*", "market_prob - book_prob AS gap")
    )

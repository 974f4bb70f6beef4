"""Incremental streaming jobs. Rerunning a job with the same ``output_dir`` processes only new input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchup_analytics.runtime import resolve_output_dir
from matchup_analytics.settings import SEASONS
from matchup_analytics.sources.inputs import (
    read_input,
    stream_input,
    open_working_store,
)
from matchup_analytics.sources.responses import filter_by_seasons
from matchup_analytics.streaming import (
    alerts,
    archive,
    consensus,
    games,
    hourly,
    sessions,
)


def stream_ingest_games(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Sequence[str] = SEASONS,
) -> DataFrame:
    """Upsert newly landed schedules into the games table, including late corrections."""
    store = open_working_store(spark, data_dir, output_dir, "games")
    fetches = filter_by_seasons(
        stream_input(spark, data_dir, "schedule_fetches"), seasons
    )
    directory = read_input(spark, data_dir, "team_directory")
    return games.ingest_schedules(fetches, directory, store["games"], store.root)


def stream_team_form(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each team's rolling form as results and corrections arrive."""
    store = open_working_store(spark, data_dir, output_dir, "games")
    return games.maintain_team_form(
        stream_input(spark, data_dir, "game_submissions"), store["games"], store.root
    )


def stream_quote_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the bookmaker feed exactly once, and count the archived and quarantined quotes per day."""
    quotes = archive.archive_quotes(
        _read_quote_stream(spark, data_dir), resolve_output_dir(spark, output_dir)
    )
    return archive.compute_daily_counts(quotes)


def stream_consensus_odds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain live consensus odds per game from each bookmaker's latest quote."""
    return consensus.maintain_consensus(
        _read_quote_stream(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def stream_line_move_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert for each large line move between a bookmaker's consecutive quotes for a game."""
    return alerts.maintain_line_move_alerts(
        _read_quote_stream(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def stream_feed_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each bookmaker's feed by polling gaps to detect outages."""
    return sessions.maintain_sessions(
        _read_quote_stream(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def stream_market_candles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the prediction-market feed into hourly open, high, low and close (OHLC) candles."""
    return hourly.maintain_candles(
        _read_tick_stream(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def stream_book_market_gap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the hourly probability gap between bookmakers and prediction markets."""
    root = resolve_output_dir(spark, output_dir)
    return hourly.maintain_book_market_gap(
        _read_quote_stream(spark, data_dir), _read_tick_stream(spark, data_dir), root
    )


def _read_quote_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_input(spark, data_dir, "odds_quotes")


def _read_tick_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_input(spark, data_dir, "market_quotes")

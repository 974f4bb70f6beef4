"""Exactly-once ingestion of the bookmaker feed, with invalid quotes quarantined."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, when

from matchup_analytics.functions.prices import is_valid_line
from matchup_analytics.runtime import run_concurrently
from matchup_analytics.streaming.feed_log import FeedLog
from matchup_analytics.streaming.runner import process_available_batches


def is_late_arrival() -> Column:
    """Return a predicate for rows received more than an hour after they were fetched."""
    return expr("received_at > fetched_at + INTERVAL 1 HOUR")


def archive_quotes(quotes_df: DataFrame, root: str) -> DataFrame:
    """Append each quote to the archive or quarantine table, and return the rows of both with their status."""
    status = (
        when(expr("game_id IS NULL OR bookmaker IS NULL"), "missing_key")
        .when(expr("home_ml IS NULL AND away_ml IS NULL"), "suspended")
        .when(is_valid_line("home_ml") & is_valid_line("away_ml"), "ok")
        .otherwise("bad_line")
    )
    labelled_df = quotes_df.withColumn("status", status)
    is_valid = col("status").isin("ok", "suspended")
    archive = FeedLog(labelled_df, root, "quote_archive", ("quote_id",), "fetched_at")
    quarantine = FeedLog(
        labelled_df, root, "quote_quarantine", ("quote_id",), "fetched_at"
    )
    filter_by_log = {archive: is_valid, quarantine: ~is_valid}

    def process_batch(batch_df: DataFrame) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda log: log.record(batch_df.where(filter_by_log[log])),
            list(filter_by_log),
        )

    process_available_batches(labelled_df, archive.table, process_batch)
    return archive.table.read().union(quarantine.table.read())


def compute_daily_counts(ingested_df: DataFrame) -> DataFrame:
    """Count quotes, distinct games and late arrivals by fetch date and status."""
    return ingested_df.groupBy(
        expr("CAST(fetched_at AS date) AS fetch_date"), "status"
    ).agg(
        count("*").alias("quotes"),
        count_distinct("game_id").alias("games"),
        count_if(is_late_arrival()).alias("late_quotes"),
    )

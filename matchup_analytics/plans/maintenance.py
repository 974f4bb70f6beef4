"""Jobs that create, validate and update the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchup_analytics.ingest import form_table, prices, submissions
from matchup_analytics.runtime import resolve_output_dir, create_local_dataframe
from matchup_analytics.schemas import STORED_TABLES
from matchup_analytics.sources.inputs import (
    read_column_types,
    read_input,
    read_inputs,
    open_working_store,
)
from matchup_analytics.store.inserts import insert
from matchup_analytics.store.spec import BySeason
from matchup_analytics.store.table import save_table

# Maps each incoming batch to its target table.
BATCH_TARGETS = {
    "game_submissions": "games",
    "odds_quotes": "odds",
    "market_quotes": "market_odds",
}


def create_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create and populate the four tables, rerun table creation, and describe each stored column."""
    store = open_working_store(spark, data_dir, output_dir, *STORED_TABLES)
    return open_working_store(spark, data_dir, store.root).describe()


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored tables and incoming batches with the declared schemas, column by column."""
    targets = {name: name for name in STORED_TABLES} | BATCH_TARGETS
    rows = [
        (name, check.name, target, check.expected_type, check.found_type, check.status)
        for name, target in targets.items()
        for check in STORED_TABLES[target].compare(
            read_column_types(spark, data_dir, name)
        )
    ]
    column_names = (
        "table_name",
        "column_name",
        "target",
        "expected_type",
        "found_type",
        "status",
    )
    return create_local_dataframe(
        spark, rows, ", ".join(f"{name} string" for name in column_names)
    )


def constrained_insert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert submitted games that satisfy the table's constraints and return each submission's outcome."""
    table = open_working_store(spark, data_dir, output_dir, "games")["games"]
    outcomes = insert(
        table,
        read_input(spark, data_dir, "game_submissions"),
        submissions.SUBMISSION_ORDER,
    )
    stored_games = table.read().selectExpr("game_id", "went_to_ot AS stored_went_to_ot")
    inserted = outcomes.where("outcome = 'inserted'").join(stored_games, "game_id")
    return inserted.unionByName(
        outcomes.where("outcome <> 'inserted'"), allowMissingColumns=True
    ).select("submission_id", "game_id", "outcome", "stored_went_to_ot")


def upsert_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert submitted results and corrections into the games table."""
    table = open_working_store(spark, data_dir, output_dir, "games")["games"]
    return submissions.upsert_submissions(
        table, read_input(spark, data_dir, "game_submissions")
    )


def delete_by_key(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested games from all four tables and return deletion counts per table."""
    store = open_working_store(spark, data_dir, output_dir, *STORED_TABLES)
    return store.delete_games(read_input(spark, data_dir, "game_removals"))


def upsert_latest_odds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each bookmaker's latest quote per game into the odds table."""
    table = open_working_store(spark, data_dir, output_dir, "odds")["odds"]
    prices.merge_quotes(table, read_input(spark, data_dir, "odds_quotes"))
    return table.read()


def upsert_latest_market_odds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each prediction market's latest valid tick per game into the market odds table."""
    table = open_working_store(spark, data_dir, output_dir, "market_odds")[
        "market_odds"
    ]
    prices.merge_ticks(table, read_input(spark, data_dir, "market_quotes"))
    return table.read()


def game_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each game's versions with validity intervals (SCD Type 2), so past features can be reproduced."""
    history = submissions.build_version_history(
        *read_inputs(spark, data_dir, "games", "game_submissions")
    )
    return save_table(
        history,
        resolve_output_dir(spark, output_dir),
        "game_versions",
        ("game_id", "version"),
        BySeason(),
    )


def games_as_of(
    spark: SparkSession, data_dir: str, moment: str = "2026-03-01 00:00:00"
) -> DataFrame:
    """Return a point-in-time snapshot of the games table as of `moment`, for rebuilding historical features."""
    return submissions.get_games_as_of(
        *read_inputs(spark, data_dir, "games", "game_submissions"), moment
    )


def rolling_form_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored form table with submitted results and return the changed rows."""
    games, game_submissions = read_inputs(spark, data_dir, "games", "game_submissions")
    table = form_table.open_form_table(games, resolve_output_dir(spark, output_dir))
    return form_table.refresh_form_table(
        table, games, submissions.get_latest_submissions(game_submissions)
    )

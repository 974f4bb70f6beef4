"""Jobs that read raw source data and load it into a store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit

from matchup_analytics.ingest import diagnostics, loads
from matchup_analytics.operators import season
from matchup_analytics.runtime import run_concurrently, resolve_output_dir
from matchup_analytics.settings import SEASONS
from matchup_analytics.sources import schedules, summaries
from matchup_analytics.sources.inputs import read_input, read_inputs, open_working_store
from matchup_analytics.store.database import Store
from matchup_analytics.store.table import save_table


def ingest_all(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Sequence[str] = SEASONS,
) -> DataFrame:
    """Load team summaries, then games, and return each run's outcome per table and season."""
    return _load_all(spark, data_dir, output_dir, seasons).outcomes()


def ingest_completeness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Sequence[str] = SEASONS,
) -> DataFrame:
    """Run all loads and report each expected source as loaded, stale, not committed, failed or never fetched."""
    return _load_all(spark, data_dir, output_dir, seasons).sources()


def ingest_games(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Sequence[str] = SEASONS,
) -> DataFrame:
    """Load completed regular-season games from raw schedules and return the games table."""
    table = open_working_store(spark, data_dir, output_dir, "games")["games"]
    loads.load_games(
        table,
        *read_inputs(spark, data_dir, "schedule_fetches", "team_directory"),
        seasons,
    )
    return table.read()


def ingest_team_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Sequence[str] = SEASONS,
) -> DataFrame:
    """Load season totals from raw summaries and return the team statistics table."""
    table = open_working_store(spark, data_dir, output_dir, "team_game_stats")[
        "team_game_stats"
    ]
    loads.load_team_stats(table, read_input(spark, data_dir, "summary_files"), seasons)
    return table.read()


def ingest_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_season: str = "20222023",
) -> DataFrame:
    """Interrupt a games load in its first run, resume it, and return per-season totals for both phases."""
    store = open_working_store(spark, data_dir, output_dir, "games")
    fetches, team_directory = read_inputs(
        spark, data_dir, "schedule_fetches", "team_directory"
    )
    (first_run,) = fetches.agg(F.min("run_no")).first()
    loads.resume_games(
        store["games"],
        fetches,
        team_directory,
        stop_after=loads.LoadStep(first_run or 0, stop_season),
    )
    partial_games = store["games"].read().withColumn("phase", lit("stopped"))

    reopened_table = Store(spark, store.root)["games"]
    loads.resume_games(reopened_table, fetches, team_directory)
    return (
        partial_games.union(reopened_table.read().withColumn("phase", lit("finished")))
        .groupBy("phase", "season")
        .agg(
            count("*").alias("games"),
            count("home_win").alias("completed_games"),
            count_if("home_win").alias("home_wins"),
            count_if("went_to_ot").alias("overtime_games"),
            expr(
                "coalesce(sum(home_score), 0) + coalesce(sum(away_score), 0) AS total_goals"
            ),
        )
    )


def season_features_from_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild a store from raw sources only and compute season features for each game."""
    store = Store(spark, resolve_output_dir(spark, output_dir))
    games = store["games"]
    stats = store["team_game_stats"]
    files, fetches, team_directory = read_inputs(
        spark, data_dir, "summary_files", "schedule_fetches", "team_directory"
    )
    loaders = [
        lambda: loads.load_team_stats(stats, files),
        lambda: loads.load_games(games, fetches, team_directory),
    ]
    run_concurrently(spark, lambda loader: loader(), loaders)
    return season.season_features(games.read(), stats.read())


def scan_schedule_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all readable schedules into typed rows, including unfinished and non-regular-season games."""
    return schedules.read_entries(
        read_input(spark, data_dir, "schedule_fetches")
    ).select(*schedules.ENTRY_COLUMNS)


def scan_season_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all readable season summary CSVs into typed rows, using each file's own header."""
    return summaries.read_lines(read_input(spark, data_dir, "summary_files")).select(
        *summaries.LINE_COLUMNS
    )


def source_failures(
    spark: SparkSession, data_dir: str, seasons: Sequence[str] = SEASONS
) -> DataFrame:
    """Report failed or missing sources and whether another fetch attempt succeeded."""
    sources = read_inputs(
        spark, data_dir, "schedule_fetches", "summary_files", "team_directory"
    )
    return diagnostics.source_failures(*sources, seasons)


def invalid_source_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid source records and return them with their rejection reasons."""
    invalid_records = diagnostics.invalid_records(
        *read_inputs(spark, data_dir, "schedule_fetches", "summary_files")
    )
    key = ("kind", "response_id", "record_no")
    return save_table(
        invalid_records, resolve_output_dir(spark, output_dir), "source_quarantine", key
    ).drop("content")


def schedule_copy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games whose duplicate records have conflicting final results within a run."""
    return diagnostics.find_conflicting_duplicates(
        read_input(spark, data_dir, "schedule_fetches")
    )


def _load_all(
    spark: SparkSession, data_dir: str, output_dir: str | None, seasons: Sequence[str]
) -> loads.LoadReport:
    store = open_working_store(spark, data_dir, output_dir, "team_game_stats", "games")
    sources = read_inputs(
        spark, data_dir, "summary_files", "schedule_fetches", "team_directory"
    )
    return loads.load_all(*sources, store.root, seasons)

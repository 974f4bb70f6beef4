"""Intermediate ingestion and season feature steps, exposed as standalone jobs for tracing data lineage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit, struct

from matchup_analytics.ingest import prices, staging
from matchup_analytics.ingest.rejections import report_rejected
from matchup_analytics.operators import matchups, season
from matchup_analytics.operators.games import filter_completed
from matchup_analytics.operators.season import METRICS
from matchup_analytics.operators.sequences import get_latest_per_key
from matchup_analytics.runtime import checkpoint
from matchup_analytics.schemas import GAMES, TEAM_GAME_STATS
from matchup_analytics.settings import SEASONS
from matchup_analytics.sources import schedules, summaries
from matchup_analytics.sources.directory import listed_teams
from matchup_analytics.sources.inputs import read_input, read_inputs, open_working_store
from matchup_analytics.sources.responses import filter_by_seasons


def scan_team_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated team directory, ordered by schedule precedence."""
    return listed_teams(read_input(spark, data_dir, "team_directory")).orderBy(
        "list_pos"
    )


def filter_final_regular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schedule entries eligible for loading: final regular-season games."""
    return _read_eligible_entries(spark, data_dir).select(*schedules.ENTRY_COLUMNS)


def normalize_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize valid schedule entries to the games schema."""
    return (
        _read_eligible_entries(spark, data_dir)
        .where("fault IS NULL")
        .select("fetch_id", "entry_no", *GAMES.columns)
    )


def dedup_games(
    spark: SparkSession, data_dir: str, seasons: Sequence[str] = SEASONS
) -> DataFrame:
    """Return the deduplicated games per run and season, each with its validation error, if any."""
    deduped = _staged_games(spark, data_dir, seasons).where("rows_merged > 0")
    return deduped.selectExpr(
        *staging.STEP_KEY,
        *GAMES.columns,
        "rows_fetched AS copies",
        "fault.reason AS fault",
    )


def filter_situation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary lines eligible for loading: totals over all situations."""
    return _read_eligible_lines(spark, data_dir).select(*summaries.LINE_COLUMNS)


def normalize_team_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize valid summary lines to the team statistics schema."""
    return _get_valid_totals(_read_eligible_lines(spark, data_dir))


def upsert_team_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each team's latest valid totals for every season, reporting invalid lines instead of failing."""
    table = open_working_store(spark, data_dir, output_dir, "team_game_stats")[
        "team_game_stats"
    ]
    lines = checkpoint(
        _read_eligible_lines(spark, data_dir).withColumn(
            "place", struct("file_id", "line_no")
        )
    )
    report_rejected(lines, isnotnull("fault"), "place", "faulty summary lines")
    table.upsert(
        get_latest_per_key(
            _get_valid_totals(lines), TEAM_GAME_STATS.key, summaries.LINE_ORDER
        )
    )
    return table.read()


def ingest_summary(
    spark: SparkSession, data_dir: str, seasons: Sequence[str] = SEASONS
) -> DataFrame:
    """Dry-run a load, counting the rows it would fetch, merge and skip per run and season."""
    staged = {
        "team_game_stats": staging.stage_team_stats(
            filter_by_seasons(read_input(spark, data_dir, "summary_files"), seasons)
        ),
        "games": _staged_games(spark, data_dir, seasons),
    }
    stats, games = (
        staging.summarize_steps(df).withColumn("target", lit(target))
        for target, df in staged.items()
    )
    return stats.union(games).selectExpr(
        "run_no",
        "target",
        "src_season AS season",
        *staging.COUNT_COLUMNS,
        "fault.reason AS first_fault",
    )


def latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote per game and bookmaker, without writing anything."""
    return prices.get_latest_odds(read_input(spark, data_dir, "odds_quotes"))


def games_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every team's completed home, away and total games per season."""
    return season.game_counts(read_input(spark, data_dir, "games"))


def home_game_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed home games per team and season."""
    return (
        games_played(spark, data_dir)
        .where("home_games > 0")
        .select("season", "team", "home_games")
    )


def away_game_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed away games per team and season."""
    return (
        games_played(spark, data_dir)
        .where("away_games > 0")
        .select("season", "team", "away_games")
    )


def stats_with_games_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statistics row with games played, the denominator of its per-game rates."""
    return _load_team_metrics(spark, data_dir).select(
        *TEAM_GAME_STATS.columns, "games_played"
    )


def side_prefixed_stats(
    spark: SparkSession, data_dir: str, side: str = "home"
) -> DataFrame:
    """Return the five metrics of each statistics row, with column names prefixed by ``side``."""
    return matchups.rename_for_side(
        _load_team_metrics(spark, data_dir), side, ["season"], METRICS
    )


def attach_home_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each completed game to its home team's metrics."""
    return _load_games_with_side_metrics(spark, data_dir, "home")


def attach_away_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each completed game to its away team's metrics."""
    return _load_games_with_side_metrics(spark, data_dir, "away")


def matchup_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five home-minus-away metric differences for each completed game."""
    features = season.season_features(
        *read_inputs(spark, data_dir, "games", "team_game_stats")
    )
    return features.select("game_id", *matchups.diff_columns(METRICS))


def _read_eligible_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedules.read_entries(
        read_input(spark, data_dir, "schedule_fetches")
    ).where("eligible")


def _get_valid_totals(lines: DataFrame) -> DataFrame:
    stats = staging.to_season_stats(lines.where("fault IS NULL"))
    return stats.select(*summaries.LINE_ORDER, *TEAM_GAME_STATS.columns)


def _read_eligible_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.read_lines(read_input(spark, data_dir, "summary_files")).where(
        "eligible"
    )


def _staged_games(
    spark: SparkSession, data_dir: str, seasons: Sequence[str]
) -> DataFrame:
    fetches, directory = read_inputs(
        spark, data_dir, "schedule_fetches", "team_directory"
    )
    return staging.stage_games(filter_by_seasons(fetches, seasons), directory)


def _load_team_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return season.team_metrics(
        *read_inputs(spark, data_dir, "games", "team_game_stats")
    )


def _load_games_with_side_metrics(
    spark: SparkSession, data_dir: str, side: str
) -> DataFrame:
    games = filter_completed(read_input(spark, data_dir, "games"))
    joined = matchups.join_side(
        games, _load_team_metrics(spark, data_dir), side, ["season"], METRICS
    )
    return joined.select(*GAMES.columns, *(f"{side}_{metric}" for metric in METRICS))

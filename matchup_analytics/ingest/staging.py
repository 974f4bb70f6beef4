"""Aggregate landed source data into staged rows and load metadata in a single pass.

A staged DataFrame has the columns of its target table, plus:

- ``run_no`` and ``src_season``: the load step that the row belongs to;
- ``rows_fetched``, ``rows_merged`` and ``rows_skipped``: counts of the source records aggregated into the row.
  Only rows with ``rows_merged > 0`` are written to the table;
- ``fault``: the first invalid record among those source records, if any;
- ``skipped``: details of a failed response, if the row represents one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
)

from matchup_analytics.operators.repeats import deduplicate_by_key
from matchup_analytics.schemas import GAMES
from matchup_analytics.sources import schedules, summaries
from matchup_analytics.sources.directory import listed_teams

STEP_KEY = ("run_no", "src_season")
COUNT_COLUMNS = ("rows_fetched", "rows_merged", "rows_skipped")


def stage_games(fetches: DataFrame, directory: DataFrame) -> DataFrame:
    """Stage completed regular-season games from listed teams' schedules, keeping the first record per game and step."""
    teams_df = listed_teams(directory).selectExpr("team AS src_team", "list_pos")
    # Join after parsing so that response bodies are never shuffled, even if the directory is too large to broadcast.
    documents = schedules.parse_documents(deduplicate_by_key(fetches, "fetch_id"))
    entries = schedules.flatten(documents.join(teams_df, "src_team"))
    value_columns = [name for name in GAMES.columns if name != "game_id"]
    error_details = _invalid_record_details(
        "list_pos", "fetch_id", "entry_no", to_json("entry")
    )
    game_record = struct(
        "list_pos", "fetch_id", "entry_no", *value_columns, error_details.alias("fault")
    )
    return (
        entries.groupBy(
            *STEP_KEY,
            "eligible",
            _null_unless_eligible("game_id"),
            _skipped_response_details("fetch_id", "src_team"),
        )
        .agg(count("entry_no").alias("rows_fetched"), F.min(game_record).alias("first"))
        .selectExpr(
            *STEP_KEY,
            "rows_fetched",
            "bigint(eligible) AS rows_merged",
            "if(eligible, rows_fetched - 1, 0) AS rows_skipped",
            "first.fault",
            "skipped",
            "game_id",
            *(f"first.{name}" for name in value_columns),
        )
    )


def stage_team_stats(files: DataFrame) -> DataFrame:
    """Stage season totals, keeping the last record per team and step. Records without a team are skipped."""
    lines = summaries.flatten(
        summaries.parse_files(deduplicate_by_key(files, "file_id"))
    )
    error_details = when(
        isnotnull("team"),
        _invalid_record_details("file_id", "file_id", "line_no", col("line")),
    )
    aggregated_df = (
        lines.groupBy(
            *STEP_KEY,
            "eligible",
            _null_unless_eligible("team"),
            _skipped_response_details("file_id", "league"),
        )
        .agg(
            count("line_no").alias("rows_fetched"),
            F.max(struct("file_id", "line_no", *summaries.MEASURE_COLUMNS)).alias(
                "last"
            ),
            F.min(error_details).alias("fault"),
        )
        .selectExpr(
            *STEP_KEY,
            "rows_fetched",
            "if(team IS NOT NULL, rows_fetched, 0) AS rows_merged",
            "if(eligible AND team IS NULL, rows_fetched, 0) AS rows_skipped",
            "fault",
            "skipped",
            "team",
            "src_season AS season",
            *(f"last.{name}" for name in summaries.MEASURE_COLUMNS),
        )
    )
    return to_season_stats(aggregated_df)


def summarize_steps(staged_df: DataFrame) -> DataFrame:
    """Return one row per step with its row counts, first invalid record, failed response count and first failure."""
    return staged_df.groupBy(*STEP_KEY).agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
        F.min("fault").alias("fault"),
        count("skipped").alias("failures"),
        F.min("skipped").alias("first_failure"),
    )


def to_season_stats(lines: DataFrame) -> DataFrame:
    """Add the statistics table's key to summary rows and cast to its types. Counts are truncated toward zero."""
    counts = {name: col(name).try_cast("int") for name in summaries.COUNTS}
    key = concat("season", lit("_"), "team")
    return lines.withColumns(
        {"game_id": key, "is_home": lit(None).cast("boolean"), **counts}
    )


def _null_unless_eligible(column_name: str) -> Column:
    """Null out a grouping column for ineligible records so they aggregate to one row per step before the shuffle."""
    return when(col("eligible"), col(column_name)).alias(column_name)


def _skipped_response_details(id_column: str, subject_column: str) -> Column:
    details = expr(
        f"struct({id_column} AS response_id, {subject_column} AS subject, failure AS reason)"
    )
    return when(isnotnull("failure"), details).alias("skipped")


def _invalid_record_details(
    precedence_column: str, id_column: str, record_no_column: str, content: Column
) -> Column:
    """Build a struct describing an invalid record, with fields arranged so that it sorts in load order."""
    details = struct(
        col(precedence_column).alias("precedence"),
        col(id_column).alias("response_id"),
        col(record_no_column).alias("record_no"),
        col("fault").alias("reason"),
        content.alias("content"),
    )
    return when(isnotnull("fault"), details)

"""Data quality diagnostics for landed sources across all runs, independent of load outcomes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, expr, size, struct

from matchup_analytics.operators.hot_keys import apply_with_skew_split
from matchup_analytics.runtime import snapshot, spread
from matchup_analytics.settings import SEASONS
from matchup_analytics.sources import schedules, summaries
from matchup_analytics.sources.directory import SOURCE_KEY, expected_sources
from matchup_analytics.sources.responses import FAILURE_REASONS, filter_by_seasons


def source_failures(
    fetches: DataFrame,
    files: DataFrame,
    directory: DataFrame,
    seasons: Sequence[str] = SEASONS,
) -> DataFrame:
    """Report sources that failed or were never fetched, and whether another attempt succeeded."""
    schedule_df = schedules.parse_documents(
        filter_by_seasons(fetches, seasons)
    ).selectExpr(
        "'schedule' AS kind",
        "fetch_id AS response_id",
        "src_season",
        "src_team AS subject",
        "failure",
    )
    summary_df = summaries.parse_files(filter_by_seasons(files, seasons)).selectExpr(
        "'summary' AS kind",
        "file_id AS response_id",
        "src_season",
        "league AS subject",
        "failure",
    )
    # Deduplicate after parsing to avoid shuffling response bodies.
    responses = schedule_df.unionByName(summary_df).distinct()
    failure_counts = [
        count_if(col("failure") == reason).alias(reason) for reason in FAILURE_REASONS
    ]
    return (
        responses.unionByName(
            expected_sources(directory, seasons), allowMissingColumns=True
        )
        .groupBy(*SOURCE_KEY)
        .agg(
            *failure_counts,
            expr("0L AS never_fetched"),
            expr("count(response_id) > count(failure) AS recovered"),
            expr("count(response_id) = 0 AS silent"),
        )
        .unpivot(
            [*SOURCE_KEY, "recovered", "silent"],
            [*FAILURE_REASONS, "never_fetched"],
            "reason",
            "failures",
        )
        .where("failures > 0 OR silent AND reason = 'never_fetched'")
        .select(*SOURCE_KEY, "reason", "failures", "recovered")
    )


def invalid_records(fetches: DataFrame, files: DataFrame) -> DataFrame:
    """Return each invalid source record with its first validation error and its content."""
    entries = schedules.flatten(schedules.parse_documents(fetches)).selectExpr(
        "'schedule'", "fetch_id", "entry_no", "fault", "to_json(entry)"
    )
    lines = summaries.flatten(summaries.parse_files(files)).selectExpr(
        "'summary'", "file_id", "line_no", "fault", "line"
    )
    records = entries.union(lines).toDF(
        "kind", "response_id", "record_no", "reason", "content"
    )
    # Deduplicate after filtering so that only invalid records are shuffled.
    return records.where("reason IS NOT NULL").distinct()


def find_conflicting_duplicates(fetches: DataFrame) -> DataFrame:
    """Find games with conflicting final results within a run, which a load would silently deduplicate."""
    game_key = ("run_no", "game_id")
    result_columns = ("home_score", "away_score", "went_to_ot")
    entries = schedules.read_entries(fetches).where("eligible AND game_id IS NOT NULL")
    # The row count is only known after parsing, so snapshot to avoid parsing the response bodies twice.
    results_df = snapshot(
        entries.select(*game_key, *result_columns, "home_win", "src_team")
    )

    def aggregate_by_game(
        df: DataFrame, count_distinct: Callable[[Column], Column] = F.count_distinct
    ) -> DataFrame:
        return df.groupBy(*game_key).agg(
            count("*").alias("copies"),
            count_distinct(struct(*result_columns)).alias("distinct_results"),
            count_distinct(col("src_team")).alias("reporting_teams"),
            expr("coalesce(min(home_win) < max(home_win), false) AS winner_disputed"),
        )

    def aggregate_non_skewed(df: DataFrame) -> DataFrame:
        # Spark's distinct counts triple the rows and shuffle them twice, which is only worthwhile for hot keys.
        return aggregate_by_game(
            spread(df, game_key, results_df.count()),
            lambda value: size(collect_set(value)).cast("bigint"),
        )

    return apply_with_skew_split(
        results_df, game_key, aggregate_non_skewed, aggregate_by_game
    ).where("distinct_results > 1")

"""Submitted results and corrections. The latest submission for a game overwrites its entire row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_sub, isnull, lit

from matchup_analytics.ingest.rejections import report_rejected
from matchup_analytics.operators.games import apply_corrections, mask_results_after
from matchup_analytics.operators.sequences import get_latest_per_key, collapse_runs
from matchup_analytics.schemas import GAMES
from matchup_analytics.store.table import Table

SUBMISSION_ORDER = ("submitted_at", "submission_id")


def filter_valid_submissions(submissions: DataFrame) -> DataFrame:
    """Drop submissions with nulls in required columns and fill in default values."""
    return GAMES.with_defaults(submissions.where(~GAMES.lacks_required()))


def get_latest_submissions(submissions: DataFrame) -> DataFrame:
    """Return the latest valid submission per game in the games table schema. Supports streaming input."""
    return get_latest_per_key(
        filter_valid_submissions(submissions), GAMES.key, SUBMISSION_ORDER
    ).select(*GAMES.columns)


def upsert_submissions(table: Table, submissions: DataFrame) -> DataFrame:
    """Upsert submissions into a games table and return all its rows with the ``action`` taken on each."""
    report_rejected(
        submissions,
        GAMES.lacks_required(),
        "submission_id",
        "submissions with a required null",
    )
    actions = table.upsert(get_latest_submissions(submissions))
    return table.read().join(actions, "game_id", "left").fillna({"action": "unchanged"})


def build_version_history(games: DataFrame, submissions: DataFrame) -> DataFrame:
    """Build each game's SCD Type 2 history with validity intervals, collapsing consecutive identical versions."""
    valid_df = filter_valid_submissions(submissions)
    submitted_ids = valid_df.select("game_id").distinct()
    # Stored rows have a null submitted_at, so they sort first.
    timeline = valid_df.unionByName(
        games.join(submitted_ids, "game_id", "left_semi"), allowMissingColumns=True
    )
    value_columns = [name for name in GAMES.columns if name != "game_id"]
    versioned_df = collapse_runs(
        timeline, GAMES.key, SUBMISSION_ORDER, value_columns
    ).selectExpr(
        *GAMES.columns,
        "run_no AS version",
        "first_at AS valid_from",
        "next_at AS valid_to",
    )
    unchanged_df = games.join(submitted_ids, "game_id", "left_anti").withColumn(
        "version", lit(1)
    )
    return versioned_df.unionByName(unchanged_df, allowMissingColumns=True).withColumn(
        "is_current", isnull("valid_to")
    )


def get_games_as_of(games: DataFrame, submissions: DataFrame, as_of: str) -> DataFrame:
    """Return a point-in-time view of the games table at the ISO timestamp ``as_of``.

    Only submissions made at or before ``as_of`` apply. Stored results are visible from the day after the game, and
    submitted results from the day of the game. Until then, the game's scores, winner and overtime flag are null.
    """
    as_of_ts = lit(as_of).cast("timestamp_ntz")
    as_of_date = as_of_ts.cast("date")
    corrections = get_latest_submissions(
        submissions.where(col("submitted_at") <= as_of_ts)
    )
    return apply_corrections(
        mask_results_after(games, date_sub(as_of_date, 1)),
        mask_results_after(corrections, as_of_date),
    )

"""Streaming updates to the games and team form tables from schedules and submitted results."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, struct

from matchup_analytics.ingest.submissions import get_latest_submissions
from matchup_analytics.operators.form import compute_current_form
from matchup_analytics.operators.games import (
    GAME_ORDER,
    explode_appearances,
    get_team_results,
)
from matchup_analytics.operators.sequences import get_latest_per_key
from matchup_analytics.runtime import checkpoint
from matchup_analytics.schemas import GAMES
from matchup_analytics.settings import FORM_WINDOW
from matchup_analytics.sources import schedules
from matchup_analytics.sources.directory import listed_teams
from matchup_analytics.store.spec import BySeason, TableSpec
from matchup_analytics.store.table import Table
from matchup_analytics.streaming.runner import (
    process_available_batches,
    process_available_updates,
)

log = logging.getLogger(__name__)

# Tracks the source fetch of each streamed game, so a late-arriving older fetch cannot overwrite it.
GAME_ORIGINS = TableSpec(
    name="game_origins",
    columns={
        "game_id": "string",
        "season": "string",
        "fetched_at": "timestamp_ntz",
        "fetch_id": "bigint",
    },
    key=("game_id",),
    layout=BySeason(),
    spread_by="game_id",
)

_FETCH_ORDER = ("fetched_at", "fetch_id")


def ingest_schedules(
    fetches: DataFrame, directory: DataFrame, games: Table, root: str
) -> DataFrame:
    """Upsert final regular-season games from new schedule fetches of listed teams.

    Each fetch is loaded independently: one that failed or contains an invalid game is logged and skipped entirely.
    """
    origins = Table(games.spark, root, GAME_ORIGINS)
    teams_df = listed_teams(directory).selectExpr("team AS src_team")

    def process_batch(batch_df: DataFrame) -> None:
        incoming_df = _get_latest_games(batch_df, teams_df)
        origin = struct(*_FETCH_ORDER)
        existing_df = origins.read_near(incoming_df.select("game_id")).select(
            "game_id", origin.alias("known")
        )
        # Accept an equal origin so that a batch replayed after a failure still updates the games table.
        is_latest = isnull("known") | (origin >= col("known"))
        updates_df = checkpoint(
            incoming_df.join(existing_df, "game_id", "left").where(is_latest)
        )
        for table in (origins, games):
            table.upsert(updates_df)

    process_available_batches(fetches, origins, process_batch)
    return games.read()


def maintain_team_form(
    submissions: DataFrame, games: Table, root: str, window: int = FORM_WINDOW
) -> DataFrame:
    """Upsert submitted results into ``games`` and maintain a table of each team's form after its latest game.

    The streaming state holds the latest submission per game. Each micro-batch recomputes only the teams that
    appear in its games, before or after correction. A copy of the results is stored bucketed by team to
    avoid a full scan of the games table.
    """
    initial_df = _get_team_results(games.read())
    history = Table.for_rows(
        initial_df, root, "team_results", ("game_id", "perspective"), BySeason(), "team"
    )
    if history.version == 0:
        history.append(initial_df)
    form = Table.for_rows(
        compute_current_form(initial_df, window),
        root,
        "team_form",
        ("team",),
        spread_by="team",
    )
    if form.version == 0:
        form.append(compute_current_form(history.read(), window))

    def process_batch(corrections: DataFrame) -> None:
        existing_df = games.read_near(corrections.select("game_id")).join(
            corrections, "game_id", "left_semi"
        )
        appearances = checkpoint(
            explode_appearances(existing_df.unionByName(corrections)).select(
                "team", "season", "game_id"
            )
        )
        history.replace(appearances, _get_team_results(corrections))
        affected_teams = appearances.select("team")
        form.replace(
            affected_teams,
            compute_current_form(
                history.read_near(affected_teams).join(
                    affected_teams, "team", "left_semi"
                ),
                window,
            ),
        )
        # Upsert games last: once they are overwritten, a replayed batch could not find their previous teams.
        games.upsert(corrections)

    process_available_updates(get_latest_submissions(submissions), form, process_batch)
    return form.read()


def _get_team_results(games: DataFrame) -> DataFrame:
    return get_team_results(games).select(
        "team", "season", *GAME_ORDER, "goals_for", "goals_against", "team_win"
    )


def _get_latest_games(fetches: DataFrame, teams_df: DataFrame) -> DataFrame:
    """Return each game's first eligible entry from its latest valid fetch of a listed team."""
    # Parse bodies before shuffling. A single repartition by fetch then deduplicates repeated fetches and
    # serves both windows, neither of which spans more than one document.
    row_number = F.row_number().over(
        Window.partitionBy("fetch_id", "game_id").orderBy("entry_no")
    )
    deduplicated_df = (
        schedules.flatten(schedules.parse_documents(fetches))
        .where("eligible OR failure IS NOT NULL")
        .join(teams_df, "src_team")
        .selectExpr(
            *_FETCH_ORDER,
            *GAMES.columns,
            "entry_no",
            "coalesce(failure, fault) AS problem",
        )
        .repartition("fetch_id")
        .withColumn("copy_no", row_number)
        .where("copy_no = 1")
        .selectExpr(
            *_FETCH_ORDER,
            *GAMES.columns,
            "min(problem) OVER (PARTITION BY fetch_id) AS problem",
        )
    )
    # Deduplicate valid entries by game, and reduce each invalid fetch to a single row for logging.
    dedup_key = expr("if(problem IS NULL, game_id, string(fetch_id))")
    latest_df = checkpoint(
        get_latest_per_key(
            deduplicated_df.withColumn("subject", dedup_key),
            ["subject", "problem"],
            _FETCH_ORDER,
        )
    )
    skipped_df = (
        latest_df.where("problem IS NOT NULL")
        .groupBy("problem")
        .agg(F.count("*"), F.min("fetch_id"))
    )
    for reason, count, first_fetch_id in skipped_df.collect():
        log.warning(
            "Skipped %d fetches for %s; the first has fetch_id %d",
            count,
            reason,
            first_fetch_id,
        )
    return latest_df.where("problem IS NULL")

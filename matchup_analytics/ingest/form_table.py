"""Materialised table of rolling team form, refreshed incrementally when games are corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from matchup_analytics.operators.form import FORM_COLUMNS, with_form
from matchup_analytics.operators.games import apply_corrections, get_team_results, teams
from matchup_analytics.runtime import checkpoint
from matchup_analytics.settings import FORM_WINDOW
from matchup_analytics.store.spec import BySeason
from matchup_analytics.store.table import Table

_KEY = ("game_id", "perspective")


def open_form_table(games: DataFrame, root: str, window: int = FORM_WINDOW) -> Table:
    """Open the form table under ``root``, populating it from ``games`` if it has never been written."""
    form_df = _build_form_rows(get_team_results(games), window)
    table = Table.for_rows(form_df, root, "rolling_form", _KEY, BySeason())
    if table.version == 0:
        table.append(form_df)
    return table


def refresh_form_table(
    table: Table, games: DataFrame, corrections: DataFrame, window: int = FORM_WINDOW
) -> DataFrame:
    """Apply new and corrected games to the form table, and return its added, changed and removed rows.

    Form is recomputed only for teams in the old or new version of a corrected game.
    ``games`` must include all earlier corrections; including the current batch does not affect the result.
    """
    corrections = checkpoint(corrections)
    stored_df = table.read()
    previous_teams = stored_df.join(corrections, "game_id", "left_semi").select("team")
    affected_teams = checkpoint(previous_teams.union(teams(corrections)).distinct())

    recomputed_df = _build_form_rows(
        get_team_results(apply_corrections(games, corrections)).join(
            affected_teams, "team", "left_semi"
        ),
        window,
    )
    changes_df = checkpoint(
        _pack_form_values(stored_df.join(affected_teams, "team", "left_semi"), "old")
        .join(_pack_form_values(recomputed_df, "new"), list(_KEY), "full")
        .where("old IS DISTINCT FROM new")
    )
    table.replace(
        changes_df.where("old IS NOT NULL").select(*_KEY, "old.season"),
        changes_df.where("new IS NOT NULL").select(*_KEY, "new.season", "new.form.*"),
    )
    return (
        changes_df.where("old.form IS DISTINCT FROM new.form")
        .selectExpr(
            *_KEY,
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
            "coalesce(new.form, old.form) AS form",
        )
        .select(*_KEY, "change", "form.*")
    )


def _build_form_rows(team_results: DataFrame, window: int) -> DataFrame:
    return with_form(team_results, window).select(
        *_KEY, "season", "team", *FORM_COLUMNS
    )


def _pack_form_values(df: DataFrame, alias: str) -> DataFrame:
    """Pack non-key columns into a struct. Form values are ratios of exact integer sums, so exact comparison is safe."""
    return df.select(
        *_KEY,
        struct("season", struct("team", *FORM_COLUMNS).alias("form")).alias(alias),
    )

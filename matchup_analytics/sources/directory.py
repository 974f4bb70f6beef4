"""Lookups on the team directory, which may contain duplicate team codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, min_by

UNKNOWN_LEAGUE = "unknown"

# Identifies a source to load: a team's schedule or a league's summary for one season.
SOURCE_KEY = ("kind", "src_season", "subject")


def listed_teams(directory: DataFrame) -> DataFrame:
    """Deduplicate teams, keeping the position and league of each team's first entry."""
    return (
        directory.where("abbr IS NOT NULL")
        .groupBy(col("abbr").alias("team"))
        .agg(
            F.min("list_pos").alias("list_pos"),
            min_by("league", "list_pos").alias("league"),
        )
    )


def expected_sources(directory: DataFrame, seasons: Sequence[str]) -> DataFrame:
    """Return the team schedules and league summaries expected for each season. May contain duplicates."""
    return (
        directory.selectExpr(
            "stack(2, 'schedule', abbr, 'summary', league) AS (kind, subject)"
        )
        .where("subject IS NOT NULL")
        .withColumn("src_season", explode(lit(list(seasons))))
    )


def with_league(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Add the ``league`` of each row's ``team``."""
    leagues = listed_teams(directory).select("team", "league")
    return df.join(leagues, "team", "left").fillna({"league": UNKNOWN_LEAGUE})

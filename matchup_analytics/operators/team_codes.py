"""Normalization and reconciliation of team codes. All other modules compare codes by exact match."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, translate

from matchup_analytics.operators.games import explode_appearances
from matchup_analytics.sources.directory import listed_teams


def normalize_code(code: Column | str) -> Column:
    """Remove dots and spaces from a team code and uppercase its ASCII letters."""
    return translate(code, string.ascii_lowercase + ". ", string.ascii_uppercase)


def reconcile_codes(
    games: DataFrame, stats: DataFrame, directory: DataFrame
) -> DataFrame:
    """Resolve each team code in use to a canonical code and count the completed game sides that would gain statistics.

    The status is ``listed`` for an exact directory match, ``matched`` for a unique match after normalization,
    ``ambiguous`` for multiple matches (code left unchanged), or ``unlisted`` for no match (code normalized).
    """
    appearances = explode_appearances(games).selectExpr(
        "season", "team", "true AS is_side", "home_win IS NOT NULL AS is_completed"
    )
    usage_counts = (
        appearances.union(stats.selectExpr("season", "team", "false", "false"))
        .groupBy("season", col("team").alias("code"))
        .agg(
            expr("count_if(is_side) AS game_sides"),
            expr("count_if(is_completed) AS completed_sides"),
            expr("count_if(NOT is_side) AS stats_rows"),
        )
    )
    listed_codes = listed_teams(directory).selectExpr(
        "team AS code", "true AS is_listed"
    )
    normalized_lookup = listed_codes.groupBy(normalize_code("code").alias("plain")).agg(
        count("*").alias("namesakes"), F.min("code").alias("namesake")
    )
    return (
        usage_counts.withColumn("plain", normalize_code("code"))
        .join(listed_codes, "code", "left")
        .join(normalized_lookup, "plain", "left")
        .selectExpr(
            "*",
            """CASE WHEN is_listed THEN 'listed' WHEN namesakes = 1 THEN 'matched'
                    WHEN namesakes > 1 THEN 'ambiguous' ELSE 'unlisted' END AS status""",
            "CASE status WHEN 'matched' THEN namesake WHEN 'unlisted' THEN plain ELSE code END AS resolved_code",
        )
        .selectExpr(
            "*",
            "sum(stats_rows) OVER (PARTITION BY season, resolved_code) AS resolved_rows",
        )
        .groupBy("code", "resolved_code", "status")
        .agg(
            F.sum("game_sides").alias("game_sides"),
            F.sum("stats_rows").alias("stats_rows"),
            expr(
                "sum(if(stats_rows = 0 AND resolved_rows > 0, completed_sides, 0)) AS recovered_sides"
            ),
        )
    )

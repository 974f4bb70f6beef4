"""Build the wide feature table for modelling and compute pairwise feature correlations."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from matchup_analytics.operators.form import FORM_DIFFS, matchup_form
from matchup_analytics.operators.matchups import attach_sides, diff_columns, with_diffs
from matchup_analytics.operators.odds import consensus, market_consensus
from matchup_analytics.operators.season import (
    METRICS,
    filter_season_totals,
    team_metrics,
)
from matchup_analytics.runtime import create_local_dataframe


def game_model_inputs(
    games: DataFrame, stats: DataFrame, odds: DataFrame, market_odds: DataFrame
) -> DataFrame:
    """Return one row per completed game with season strength, rolling form and market-implied probabilities."""
    metrics = team_metrics(games, filter_season_totals(stats))
    features_df = attach_sides(
        matchup_form(games), metrics, ["season"], METRICS, fixtures=games
    )
    odds_columns = (
        "home_implied_prob",
        "away_implied_prob",
        "num_bookmakers",
        "market_home_prob",
        "num_markets",
    )
    return (
        with_diffs(features_df, METRICS)
        .join(consensus(odds), "game_id", "left")
        .join(market_consensus(market_odds), "game_id", "left")
        .fillna(0, ["num_bookmakers", "num_markets"])
        .select(
            "game_id",
            "season",
            "date",
            "home_win",
            *diff_columns(METRICS),
            *FORM_DIFFS,
            *odds_columns,
        )
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair, over the rows where both columns are non-null.

    Rows are exploded into column pairs and partially aggregated within the same task, so only one row per
    column pair and task is shuffled.
    """
    sorted_columns = sorted(columns)
    index_pairs = list(combinations(range(len(sorted_columns)), 2))
    pair_structs_sql = ", ".join(
        f"struct({i} AS first, {j} AS second)" for i, j in index_pairs
    )
    pair_stats = (
        # Exploding a single-element wrapper builds the array once per row; a plain column would be rebuilt per pair.
        df.selectExpr(
            f"explode(array(CAST(array({', '.join(sorted_columns)}) AS array<double>))) AS values"
        )
        .selectExpr("values", f"inline(array({pair_structs_sql}))")
        .selectExpr("first", "second", "values[first] AS a", "values[second] AS b")
        .where("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("first", "second")
        .agg(
            count("*").alias("games"),
            expr(
                """CASE WHEN min(a) < max(a) AND min(b) < max(b)
                   THEN try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)) END AS correlation"""
            ),
        )
    )
    pair_labels = [(i, j, sorted_columns[i], sorted_columns[j]) for i, j in index_pairs]
    return (
        create_local_dataframe(
            df.sparkSession,
            pair_labels,
            "first int, second int, variable_a string, variable_b string",
        )
        .join(pair_stats, ["first", "second"], "left")
        .selectExpr(
            "variable_a", "variable_b", "zeroifnull(games) AS games", "correlation"
        )
    )

"""Data profiling for the bookmaker feed, using mergeable aggregates to avoid skew from high-volume bookmakers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    count,
    date_format,
    expr,
    get,
    lit,
    percentile_approx,
    posexplode,
)

from matchup_analytics.functions.prices import overround
from matchup_analytics.functions.times import seconds_between
from matchup_analytics.operators.quotes import filter_valid_quotes


def feed_coverage(quotes: DataFrame, relative_error: float = 0.015) -> DataFrame:
    """Count rows and approximate distinct games and quotes per bookmaker, by month and across ``all`` months."""
    return (
        quotes.where("bookmaker IS NOT NULL")
        .withColumn("month", expr("trunc(CAST(fetched_at AS date), 'month')"))
        .groupingSets([["bookmaker", "month"], ["bookmaker"]], "bookmaker", "month")
        .agg(
            count("*").alias("feed_rows"),
            approx_count_distinct("game_id", relative_error).alias("distinct_games"),
            approx_count_distinct("quote_id", relative_error).alias("distinct_quotes"),
        )
        .withColumn("month", coalesce(date_format("month", "yyyy-MM"), lit("all")))
        .withColumnRenamed("month", "period")
    )


def bookmaker_quantiles(
    quotes: DataFrame,
    percentiles: Sequence[int] = (5, 50, 95, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate overround and delivery delay percentiles per bookmaker, with relative rank error of 1/``accuracy``."""
    metrics = {
        "overround": overround(),
        "delay_seconds": seconds_between("fetched_at", "received_at"),
    }
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        filter_valid_quotes(quotes)
        .select(
            "quote_id",
            "bookmaker",
            *(value.alias(name) for name, value in metrics.items()),
        )
        .distinct()
        .groupBy("bookmaker")
        .agg(
            count("*").alias("quotes"),
            *(
                percentile_approx(name, fractions, accuracy).alias(name)
                for name in metrics
            ),
        )
        .unpivot(["bookmaker", "quotes"], list(metrics), "metric", "estimates")
        .select("*", posexplode("estimates").alias("position", "estimate"))
        .withColumn("percentile", get(lit(list(percentiles)), "position"))
        .select("bookmaker", "metric", "percentile", "quotes", "estimate")
    )


def find_hot_games(quotes: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find games that account for at least ``min_share`` of a week's rows.

    Map-side aggregation reduces the data to one row per week and game before the shuffle, which makes exact
    counts as cheap as a heavy-hitter sketch.
    """
    counts = (
        quotes.where("game_id IS NOT NULL")
        .groupBy(
            expr("trunc(CAST(fetched_at AS date), 'week') AS week_start"), "game_id"
        )
        .agg(count("*").alias("estimated_rows"))
    )
    weekly_totals = counts.groupBy("week_start").agg(
        F.sum("estimated_rows").alias("week_rows")
    )
    # Safe to broadcast: there is only one row per calendar week.
    counts_with_totals = counts.join(broadcast(weekly_totals), "week_start")
    return counts_with_totals.where(
        col("estimated_rows") >= col("week_rows") * min_share
    )

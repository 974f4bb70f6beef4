"""Transformations for the polled bookmaker and prediction market feeds, which can be heavily skewed by game."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, expr, median

from matchup_analytics.functions.numbers import safe_divide
from matchup_analytics.functions.prices import (
    fair_home_probability,
    implied_probability,
    is_probability,
    is_valid_line,
)
from matchup_analytics.functions.times import seconds_between
from matchup_analytics.operators.sequences import (
    get_latest_per_key,
    running_totals,
    collapse_runs,
    with_previous,
)
from matchup_analytics.runtime import checkpoint, spread

# A bookmaker's prices for a game form one time series, ordered by event time rather than arrival time.
SERIES = ("game_id", "bookmaker")
QUOTE_ORDER = ("fetched_at", "quote_id")
LINES = ("home_ml", "away_ml")

# Fixed-point representation of a probability of 1. One unit is finer than double precision at that magnitude.
_FIXED_POINT_SCALE = 2**58


def filter_keyed_quotes(quotes: DataFrame) -> DataFrame:
    """Drop quotes with a null ``game_id`` or ``bookmaker``."""
    return quotes.dropna(subset=list(SERIES))


def filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotes with non-null keys and a valid line on both sides."""
    return filter_keyed_quotes(quotes).where(
        is_valid_line("home_ml") & is_valid_line("away_ml")
    )


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a non-null ``game_id`` and ``source`` and a valid home probability."""
    return ticks.dropna(subset=["game_id", "source"]).where(is_probability("home_prob"))


def with_implied_probabilities(quotes: DataFrame) -> DataFrame:
    """Add each side's implied probability."""
    return quotes.withColumns(
        {
            "home_implied_prob": implied_probability("home_ml"),
            "away_implied_prob": implied_probability("away_ml"),
        }
    )


def quote_probabilities(quotes: DataFrame) -> DataFrame:
    """Compute the implied probabilities, overround and margin-free home probability of each distinct quote."""
    return (
        with_implied_probabilities(
            quotes.select("quote_id", *SERIES, *LINES).distinct()
        )
        .drop(*LINES)
        .selectExpr("*", "home_implied_prob + away_implied_prob AS overround")
        .selectExpr("*", "home_implied_prob / overround AS fair_home_prob")
    )


def closing_consensus(quotes: DataFrame, games: DataFrame) -> DataFrame:
    """Compute each game's mean and median closing fair price, using each bookmaker's last quote through game day."""
    # Only a day's last quote can be the closing quote, so even a hot game joins just one row per bookmaker and day.
    valid_quotes = filter_valid_quotes(quotes).selectExpr(
        *SERIES, "CAST(fetched_at AS date) AS day", *QUOTE_ORDER, *LINES
    )
    # Force a sort-merge join: games compress so well that Spark would otherwise broadcast millions of rows.
    game_dates = games.select("game_id", "date").hint("merge")
    closing_candidates = (
        spread(
            get_latest_per_key(valid_quotes, [*SERIES, "day"], QUOTE_ORDER),
            ["game_id"],
            quotes.count() + games.count(),
        )
        .join(game_dates, "game_id")
        .where("day <= date")
        .drop("day", "date")
    )
    return (
        get_latest_per_key(closing_candidates, SERIES, QUOTE_ORDER)
        .withColumn("fair_prob", fair_home_probability())
        .groupBy("game_id")
        .agg(
            count("*").alias("num_bookmakers"),
            avg("fair_prob").alias("mean_home_prob"),
            median("fair_prob").alias("median_home_prob"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )


def line_movement(quotes: DataFrame) -> DataFrame:
    """Summarize fair price movement from the first quote to the last, per game and bookmaker."""
    lagged_quotes = _with_previous_quote(
        quotes, ["fetched_at", *LINES, "fair_prob"]
    ).withColumn("stood", seconds_between("previous.fetched_at", "fetched_at"))
    close_prob = expr("max(if(is_last, fair_prob, NULL))")
    time_weighted_prob = safe_divide(
        expr("sum(previous.fair_prob * stood)"), F.sum("stood")
    )
    return lagged_quotes.groupBy(*SERIES).agg(
        count("*").alias("quotes"),
        expr(
            "count_if(home_ml <> previous.home_ml OR away_ml <> previous.away_ml) AS price_changes"
        ),
        expr("max(if(previous IS NULL, fair_prob, NULL)) AS open_prob"),
        close_prob.alias("close_prob"),
        F.min("fair_prob").alias("low_prob"),
        F.max("fair_prob").alias("high_prob"),
        coalesce(time_weighted_prob, close_prob).alias("time_weighted_prob"),
    )


def price_periods(quotes: DataFrame) -> DataFrame:
    """Collapse consecutive quotes with unchanged lines into validity intervals, per game and bookmaker."""
    return collapse_runs(
        filter_keyed_quotes(quotes), SERIES, QUOTE_ORDER, LINES
    ).selectExpr(
        *SERIES,
        "run_no AS period_no",
        *LINES,
        "first_at AS valid_from",
        "next_at AS valid_to",
        "length AS polls",
    )


def consensus_at_ticks(ticks: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add to each market tick the mean of the bookmakers' latest fair prices as of its timestamp.

    This avoids joining ticks to quotes. Each quote becomes a delta to its game's price sum and bookmaker
    count, and a running total over the union of deltas and ticks gives the consensus at each tick.
    Prices are summed in fixed point, so adding and later subtracting one leaves no rounding error.
    """
    deltas = checkpoint(
        _with_previous_quote(quotes, ["fair_prob"])
        .where("fair_prob IS DISTINCT FROM previous.fair_prob")
        .selectExpr(
            "game_id",
            *QUOTE_ORDER,
            f"""CAST(bigint(fair_prob * {_FIXED_POINT_SCALE}) - bigint(zeroifnull(previous.fair_prob) * {_FIXED_POINT_SCALE})
                AS decimal(18, 0)) AS price_sum""",
            "bigint(previous IS NULL) AS num_bookmakers",
        )
    )
    tick_cols = ("tick_id", "game_id", "source", "fetched_at", "home_prob")
    tick_events = filter_valid_ticks(ticks).selectExpr(
        *tick_cols, "0BD AS price_sum", "0L AS num_bookmakers"
    )
    events = tick_events.unionByName(deltas, allowMissingColumns=True)
    # Deltas have a null tick_id and nulls sort first, so a tick's total includes quotes with the same timestamp.
    return (
        running_totals(
            events,
            ["game_id"],
            ["fetched_at", "tick_id", "quote_id"],
            ["price_sum", "num_bookmakers"],
        )
        .where("tick_id IS NOT NULL")
        .selectExpr(
            *tick_cols,
            "num_bookmakers",
            f"try_divide(double(price_sum) / {_FIXED_POINT_SCALE}, num_bookmakers) AS consensus_prob",
        )
    )


def _with_previous_quote(quotes: DataFrame, lag_cols: list[str]) -> DataFrame:
    valid_quotes = filter_valid_quotes(quotes).withColumn(
        "fair_prob", fair_home_probability()
    )
    return with_previous(
        valid_quotes.select(*dict.fromkeys([*SERIES, *QUOTE_ORDER, *lag_cols])),
        SERIES,
        QUOTE_ORDER,
        lag_cols,
    )

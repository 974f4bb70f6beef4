"""Rolling form features: a team's win percentage and goal averages over its last N games.

Form is computed per team and date from strictly earlier dates. This prevents target leakage and gives all of
a team's games on the same date the same values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    max_by,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from matchup_analytics.operators.games import (
    GAME_ORDER,
    explode_appearances,
    get_team_results,
)
from matchup_analytics.operators.hot_keys import HotKeys, apply_date_windows
from matchup_analytics.operators.matchups import (
    diff_columns,
    pivot_appearances,
    with_diffs,
)
from matchup_analytics.settings import FORM_WINDOW

# Maps each rate to the appearance log column that it averages.
_RATE_SOURCE_COLUMNS = {
    "rolling_win_pct": "team_win",
    "rolling_gf_per_game": "goals_for",
    "rolling_ga_per_game": "goals_against",
}

FORM_RATES = tuple(_RATE_SOURCE_COLUMNS)
FORM_COLUMNS = (*FORM_RATES, "rolling_games_available")
FORM_DIFFS = tuple(diff_columns(FORM_RATES))


def with_forms(
    appearances: DataFrame,
    window_sizes: Sequence[int],
    group_columns: Sequence[str] = ("team",),
    hot_keys: HotKeys | None = None,
    log_rows: int | None = None,
    hot_days: HotKeys | None = None,
) -> DataFrame:
    """Add a ``forms`` array holding the group's form before each appearance's date, one entry per window size.

    Unfinished appearances also receive form values, but do not count towards any window.
    """
    _validate_windows(window_sizes)
    game_order_window = Window.partitionBy(*group_columns, "finished").orderBy(
        *GAME_ORDER
    )

    def running_total(aggregate: Column, lag: int = 0) -> Column:
        return aggregate.over(
            game_order_window.rowsBetween(Window.unboundedPreceding, -lag)
        )

    def build_post_game_form(window_size: int) -> Column:
        # Subtracting two running totals is O(1) per row, whereas Spark re-aggregates a sliding frame for every row.
        def rolling_total(aggregate: Column) -> Column:
            return running_total(aggregate) - zeroifnull(
                running_total(aggregate, window_size)
            )

        rates = [
            try_divide(
                rolling_total(F.sum(source)), rolling_total(count(source))
            ).alias(name)
            for name, source in _RATE_SOURCE_COLUMNS.items()
        ]
        games_available = rolling_total(count("team_win")).alias(
            "rolling_games_available"
        )
        return struct(lit(window_size).alias("window_size"), *rates, games_available)

    def add_form_column(df: DataFrame) -> DataFrame:
        prior_dates_window = (
            Window.partitionBy(*group_columns)
            .orderBy("day")
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        games_played = when(col("finished"), running_total(count("team_win")))
        post_game_df = df.withColumns(
            {
                "played": games_played,
                "forms": array(*map(build_post_game_form, window_sizes)),
            }
        )
        empty_forms = array(
            *(
                expr(f"struct({window_size}, NULL, NULL, NULL, 0L)")
                for window_size in window_sizes
            )
        )
        default_forms = empty_forms.cast(dict(post_game_df.dtypes)["forms"])
        prior_forms = coalesce(
            max_by("forms", "played").over(prior_dates_window), default_forms
        )
        return post_game_df.withColumn("forms", prior_forms).drop("played")

    def get_latest_games_per_day(df: DataFrame) -> DataFrame:
        return _get_latest_games(
            df, [*group_columns, "day", "finished"], max(window_sizes)
        )

    flagged_df = appearances.withColumn("finished", isnotnull("team_win"))
    return apply_date_windows(
        flagged_df,
        group_columns,
        add_form_column,
        get_latest_games_per_day,
        hot_keys,
        log_rows,
        hot_days,
    ).drop("finished")


def with_form(
    appearances: DataFrame,
    window: int = FORM_WINDOW,
    hot_teams: HotKeys | None = None,
    log_rows: int | None = None,
    hot_days: HotKeys | None = None,
) -> DataFrame:
    """Add the team's rolling form columns to each appearance, using only earlier dates."""
    form_df = with_forms(
        appearances, [window], hot_keys=hot_teams, log_rows=log_rows, hot_days=hot_days
    )
    return form_df.selectExpr(
        *appearances.columns, *(f"forms[0].{name} AS {name}" for name in FORM_COLUMNS)
    )


def rolling_form(
    games: DataFrame, window: int = FORM_WINDOW, team: str | None = None
) -> DataFrame:
    """Return rolling form before each completed game, across seasons, optionally filtered to one team."""
    return with_form(get_team_results(games, team), window).select(
        "game_id", "team", "perspective", *FORM_COLUMNS
    )


def compute_form_variants(
    games: DataFrame, window_sizes: Sequence[int] = (5, 10, 20)
) -> DataFrame:
    """Compute form for several window sizes, over all games and over games on the same side (home or away)."""
    appearance_key = ("game_id", "team", "perspective")
    appearances = get_team_results(games)
    log_rows = appearances.count()
    overall_df, same_side_df = (
        with_forms(
            appearances, window_sizes, group_columns, log_rows=log_rows
        ).selectExpr(*appearance_key, f"'{scope}' AS scope", "inline(forms)")
        for scope, group_columns in (
            ("all", ["team"]),
            ("same_side", ["team", "perspective"]),
        )
    )
    return overall_df.union(same_side_df).select(
        *appearance_key, "window_size", "scope", *FORM_COLUMNS
    )


def compute_matchup_form(
    appearances: DataFrame, game_columns: Sequence[str], window: int = FORM_WINDOW
) -> DataFrame:
    """Return one row per game in an appearance log, with both teams' form and the home-minus-away differences."""
    log_rows = appearances.count()
    form_df = with_form(appearances, window, log_rows=log_rows)
    return with_diffs(
        pivot_appearances(form_df, game_columns, FORM_COLUMNS, log_rows), FORM_RATES
    )


def matchup_form(games: DataFrame, window: int = FORM_WINDOW) -> DataFrame:
    """Return completed games with both teams' form, as training data for a forecasting model."""
    return compute_matchup_form(
        get_team_results(games),
        ("game_id", "season", "date", "home_team", "away_team", "home_win"),
        window,
    )


def compute_upcoming_form(games: DataFrame, window: int = FORM_WINDOW) -> DataFrame:
    """Return games without a result, with the same form columns as completed games."""
    form_df = compute_matchup_form(
        explode_appearances(games),
        ("game_id", "date", "home_team", "away_team", "home_win"),
        window,
    )
    return form_df.where("home_win IS NULL").drop("home_win")


def compute_current_form(
    appearances: DataFrame, window: int = FORM_WINDOW
) -> DataFrame:
    """Compute each team's form after its latest result in the appearance log."""
    _validate_windows([window])
    return (
        _get_latest_games(appearances, ["team"], window)
        .groupBy("team")
        .agg(
            F.max("date").alias("last_game_date"),
            *(avg(source).alias(name) for name, source in _RATE_SOURCE_COLUMNS.items()),
            count("*").alias("rolling_games_available"),
        )
    )


def _get_latest_games(
    appearances: DataFrame, group_columns: Sequence[str], games: int
) -> DataFrame:
    """Return the latest ``games`` rows per group. Spark also applies this limit before the shuffle, reducing skew."""
    recency_rank = row_number().over(
        Window.partitionBy(*group_columns).orderBy(*map(desc, GAME_ORDER))
    )
    return (
        appearances.withColumn("recency", recency_rank)
        .where(col("recency") <= games)
        .drop("recency")
    )


def _validate_windows(window_sizes: Sequence[int]) -> None:
    if not window_sizes or min(window_sizes) < 1:
        raise ValueError(
            f"A form window must hold at least one game, got {list(window_sizes)}"
        )

"""Point-in-time features from the history of a team, or a pair of teams, before each game."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    last,
    try_divide,
    when,
    zeroifnull,
)

from matchup_analytics.operators.games import (
    GAME_ORDER,
    explode_appearances,
    get_team_results,
)
from matchup_analytics.operators.hot_keys import HotKeys, Transform, apply_date_windows
from matchup_analytics.operators.sequences import collapse_runs

HALF_LIFE_DAYS = 30.0

# Weights reset after this many half-lives, well before they could overflow a double.
_HALF_LIVES_PER_EPOCH = 256

_DECAYED_SOURCE_COLUMNS = {
    "decayed_win_pct": "team_win",
    "decayed_gf_per_game": "goals_for",
    "decayed_ga_per_game": "goals_against",
}

# Each appearance's contribution to the sum and count of every mean. Unfinished appearances contribute nothing.
_RESULT_MEASURES = {
    **{
        f"{name}_sum": f"if(team_win IS NULL, NULL, {name})"
        for name in _DECAYED_SOURCE_COLUMNS.values()
    },
    **{
        f"{name}_count": f"int(team_win IS NOT NULL AND {name} IS NOT NULL)"
        for name in _DECAYED_SOURCE_COLUMNS.values()
    },
}

_APPEARANCE_KEY = ("game_id", "perspective", "team")


def season_to_date(games: DataFrame) -> DataFrame:
    """Return each team's season-to-date record and goal rates before each of its completed games."""
    group_columns = ("team", "season")
    prior_window = _prior_dates_window(*group_columns)
    features = {
        "games_before": _window_sum("team_win_count", prior_window),
        "wins_before": _window_sum("team_win_sum", prior_window),
        "gf_per_game": _mean("goals_for", prior_window),
        "ga_per_game": _mean("goals_against", prior_window),
    }
    features_df = _apply_additive_windows(
        get_team_results(games),
        group_columns,
        _RESULT_MEASURES,
        lambda df: df.withColumns(features),
    )
    return features_df.select(*_APPEARANCE_KEY, "season", *features)


def with_decayed_form(
    appearances: DataFrame,
    half_life: float = HALF_LIFE_DAYS,
    hot_teams: HotKeys | None = None,
    log_rows: int | None = None,
    hot_days: HotKeys | None = None,
) -> DataFrame:
    """Add exponentially weighted means of the team's earlier results, with a half-life of ``half_life`` days.

    Only weight ratios matter, so increasing newer weights is equivalent to decaying older ones, which lets a
    running sum replace a self-join. To avoid overflow, time is split into epochs (``era``) that each reset the
    weight to 1 and carry over the previous epoch's totals. Older epochs are negligible at double precision.
    """
    if half_life <= 0:
        raise ValueError(f"The half-life must be positive, got {half_life}")
    elapsed_half_lives = col("day") / half_life
    current_epoch_window = Window.partitionBy("team", "era").orderBy("day")
    previous_epoch_window = (
        Window.partitionBy("team").orderBy("era").rangeBetween(-1, -1)
    )
    prior_window = _prior_dates_window("team")

    def decayed_sum(name: str) -> Column:
        weighted_sum = expr(f"sum({name} * weight)")
        return (
            zeroifnull(weighted_sum.over(current_epoch_window))
            + zeroifnull(weighted_sum.over(previous_epoch_window))
            * 2.0**-_HALF_LIVES_PER_EPOCH
        )

    # A mean changes only on dates with a new observation, so forward-fill it between those dates.
    end_of_day_means = {
        name: when(
            col(f"{source}_count") > 0,
            decayed_sum(f"{source}_sum") / decayed_sum(f"{source}_count"),
        )
        for name, source in _DECAYED_SOURCE_COLUMNS.items()
    }
    start_of_day_means = {
        name: last(name, ignorenulls=True).over(prior_window)
        for name in _DECAYED_SOURCE_COLUMNS
    }

    def add_decayed_means(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("era", floor(elapsed_half_lives / _HALF_LIVES_PER_EPOCH))
            .withColumn(
                "weight",
                F.pow(2.0, elapsed_half_lives - col("era") * _HALF_LIVES_PER_EPOCH),
            )
            .withColumns(end_of_day_means)
            .withColumns(
                {
                    **start_of_day_means,
                    "history_games": _window_sum("team_win_count", prior_window),
                }
            )
            .drop("era", "weight")
        )

    return _apply_additive_windows(
        appearances,
        ["team"],
        _RESULT_MEASURES,
        add_decayed_means,
        hot_teams,
        log_rows,
        hot_days,
    )


def decayed_form(games: DataFrame, half_life: float = HALF_LIFE_DAYS) -> DataFrame:
    """Return each team's exponentially decayed form before each of its completed games."""
    return with_decayed_form(get_team_results(games), half_life).select(
        *_APPEARANCE_KEY, "history_games", *_DECAYED_SOURCE_COLUMNS
    )


def rest_and_congestion(games: DataFrame) -> DataFrame:
    """Return each team's rest days and recent game counts, for both played and scheduled games."""
    team_window = Window.partitionBy("team").orderBy("day")
    rest_days = col("day") - F.max("day").over(_prior_dates_window("team"))

    def cumulative_games(lag_days: int) -> Column:
        return _window_sum(
            "games", team_window.rangeBetween(Window.unboundedPreceding, -lag_days)
        )

    features = {
        "rest_days": rest_days,
        "back_to_back": rest_days.eqNullSafe(1),
        "games_last_7_days": cumulative_games(1) - cumulative_games(8),
        "other_games_same_day": cumulative_games(0) - cumulative_games(1) - 1,
    }
    features_df = _apply_additive_windows(
        explode_appearances(games),
        ["team"],
        {"games": "1"},
        lambda df: df.withColumns(features),
    )
    return features_df.select(*_APPEARANCE_KEY, *features)


def head_to_head(games: DataFrame) -> DataFrame:
    """Return the home team's prior head-to-head record for each game between two different teams."""
    # Aggregate from the perspective of the team whose code sorts first, then invert when the other team is at home.
    fixtures = games.where("home_team <> away_team").selectExpr(
        "*",
        "least(home_team, away_team) AS first_team",
        "greatest(home_team, away_team) AS second_team",
        "home_team < away_team AS first_hosts",
        "if(home_win IS NULL, NULL, bigint(home_score) - away_score) AS home_margin",
    )
    measures = {
        "played": "int(home_win IS NOT NULL)",
        "won": "int(home_win = first_hosts)",
        "margin_sum": "if(first_hosts, home_margin, -home_margin)",
        "margin_count": "int(home_margin IS NOT NULL)",
    }
    pair_key = ["first_team", "second_team"]
    prior_window = _prior_dates_window(*pair_key)
    features = {
        "meetings": _window_sum("played", prior_window),
        "first_wins": _window_sum("won", prior_window),
        "first_margin": _mean("margin", prior_window),
        "last_meeting": date_from_unix_date(
            expr("max(if(played > 0, day, NULL))").over(prior_window)
        ),
    }
    return _apply_additive_windows(
        fixtures, pair_key, measures, lambda df: df.withColumns(features)
    ).selectExpr(
        "game_id",
        "home_team",
        "away_team",
        "meetings",
        "if(first_hosts, first_wins, meetings - first_wins) AS home_team_wins",
        "if(first_hosts, first_margin, 0 - first_margin) AS mean_goal_margin",
        "last_meeting",
    )


def streaks(games: DataFrame) -> DataFrame:
    """Return one row per winning or losing streak for each team."""
    return collapse_runs(
        get_team_results(games), ["team"], GAME_ORDER, ["team_win"]
    ).selectExpr(
        "team",
        "run_no AS streak_no",
        "team_win = 1 AS won",
        "length AS games",
        "first_at AS first_date",
        "last_at AS last_date",
        "next_at IS NULL AS is_current",
    )


def _apply_additive_windows(
    df: DataFrame,
    group_columns: Sequence[str],
    measures: Mapping[str, str],
    annotate: Transform,
    hot_keys: HotKeys | None = None,
    log_rows: int | None = None,
    hot_days: HotKeys | None = None,
) -> DataFrame:
    """Apply windows over additive ``measures``, which allows hot groups to be pre-aggregated into daily sums."""

    def aggregate_by_day(hot_df: DataFrame) -> DataFrame:
        return hot_df.groupBy(*group_columns, "day").agg(
            *(F.sum(name).alias(name) for name in measures)
        )

    measures_df = df.selectExpr(
        "*", *(f"{expression} AS {name}" for name, expression in measures.items())
    )
    return apply_date_windows(
        measures_df,
        group_columns,
        annotate,
        aggregate_by_day,
        hot_keys,
        log_rows,
        hot_days,
    ).drop(*measures)


def _prior_dates_window(*group_columns: str) -> WindowSpec:
    return (
        Window.partitionBy(*group_columns)
        .orderBy("day")
        .rangeBetween(Window.unboundedPreceding, -1)
    )


def _window_sum(measure: str, window_spec: WindowSpec) -> Column:
    return zeroifnull(F.sum(measure).over(window_spec))


def _mean(name: str, window_spec: WindowSpec) -> Column:
    return try_divide(
        F.sum(f"{name}_sum").over(window_spec), F.sum(f"{name}_count").over(window_spec)
    )
